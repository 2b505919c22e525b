"""Expressions that control how Spark evaluates a query without changing its result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, spark_partition_id, struct, transform


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project the given columns while blocking predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse every row twice. It does not do this for generator output, and filters on all other
    columns are still pushed down to the scan.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def task_bucket() -> Column:
    """Return a grouping key that assigns scan tasks to 128 buckets for a two-stage sketch merge.

    With a single stage, one task would have to merge a large sketch from every scan task.
    """
    return (spark_partition_id() % 128).alias("task_group")
