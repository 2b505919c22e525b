"""Produce, consume and inspect partitioned message logs with Spark."""

__version__ = "0.1.0"
