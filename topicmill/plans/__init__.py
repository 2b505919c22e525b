"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)``.

The queries connect the library's jobs and reports to the tables, and write any job output to a new
scratch directory. The ``*_SQL`` constant next to a query is a reference implementation in plain
DuckDB SQL that is not designed to scale; the tests compare the two results.
"""
