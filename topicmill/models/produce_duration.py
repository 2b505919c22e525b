"""Per-topic estimates of the fixed and per-message cost of a produce request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from topicmill.functions.times import MILLISECOND, micros_between
from topicmill.reports.writes import deduplicate_outcomes


def fit_produce_duration(outcomes: DataFrame) -> DataFrame:
    """Fit a per-topic linear regression of duration on size, using fully acknowledged requests.

    A request of ``n`` messages is expected to take ``base_ms + n * per_message_ms``. The
    regression columns are null unless the topic has at least two distinct request sizes.
    """
    is_acknowledged = col("ok").eqNullSafe(True) & col("finished_at").isNotNull()
    elapsed_us = micros_between(F.min("started_at"), F.max("finished_at"))
    requests = (
        deduplicate_outcomes(
            outcomes, "topic", "request_id", "ok", "started_at", "finished_at"
        )
        .groupBy("topic", "request_id")
        .agg(
            count("*").alias("size"),
            (elapsed_us / MILLISECOND).alias("millis"),
            bool_and(is_acknowledged).alias("acknowledged"),
        )
        .filter("acknowledged")
    )
    size_varies = F.min("size") < F.max("size")
    duration_varies = F.min("millis") < F.max("millis")
    return requests.groupBy("topic").agg(
        count("*").alias("requests"),
        when(size_varies, regr_intercept("millis", "size")).alias("base_ms"),
        when(size_varies, regr_slope("millis", "size")).alias("per_message_ms"),
        when(size_varies & duration_varies, regr_r2("millis", "size")).alias(
            "r_squared"
        ),
    )
