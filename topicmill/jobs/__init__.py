"""Batch jobs that write output. Each can be rerun after a failure."""
