"""Day-ahead forecast of hourly traffic per topic.

Traffic has daily seasonality with occasional bursts, so each hour's forecast is a weighted median
of the topic's counts on preceding days, within a window around that hour of day. A large window
radius (the ``reach`` column) reduces noise for low-volume topics but smooths out sharp peaks. The
radius is selected by backtesting on the day before the forecast.

Every day on which the topic had records is included, regardless of age. A day's weight decays
exponentially with age and scales with its number of active hours, so that a few isolated records
are not mistaken for a full day of low traffic.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_micros,
)

from topicmill.functions.numbers import floor_div, zero_if_null
from topicmill.functions.times import HOUR, time_bucket_index
from topicmill.sources.scratch import checkpoint

_NEWEST_WEIGHT = 16


def forecast_topic_traffic(
    log: DataFrame,
    day: date,
    half_life_days: int = 28,
    window_radii: Sequence[int] = (0, 1, 2, 3),
) -> DataFrame:
    """Return ``forecast_records`` and ``actual_records`` for each hour of the UTC ``day``.

    Covers the topics that have records before that day, and trains only on those records.
    """
    start_hour = (day - date(1970, 1, 1)).days * 24
    hour = col("hour")
    hourly_counts = checkpoint(
        log.groupBy("topic", time_bucket_index("record_ts", HOUR).alias("hour")).count()
    )
    history = (
        hourly_counts.filter(hour < start_hour)
        .groupBy("topic", (24 * floor_div(hour, 24)).alias("midnight"))
        .agg(count("*").alias("active_hours"))
    )
    target_days = explode(lit([start_hour - 24, start_hour]).cast("array<bigint>"))
    target_rows = history.select("topic", target_days, lit(0))
    decay = F.pow(0.5, (start_hour - col("midnight")) / (24 * half_life_days))
    weight = F.max("active_hours") * greatest(ceil(_NEWEST_WEIGHT * decay), lit(1))
    series = checkpoint(
        history.union(target_rows)
        .groupBy("topic", "midnight")
        .agg(weight.alias("weight"))
        .withColumn("hour", explode(sequence("midnight", col("midnight") + 23)))
        .join(hourly_counts, ["topic", "hour"], "left")
        .select(
            "topic", "hour", "weight", zero_if_null("count").alias("actual_records")
        )
    )

    abs_error = F.sum(F.abs(col("forecast_records") - col("actual_records")))
    backtest = _forecast(series, start_hour - 24, window_radii).filter("weight > 0")
    best = (
        backtest.groupBy("reach")
        .agg(abs_error.alias("error"))
        .orderBy("error", "reach")
        .first()
    )
    return _forecast(
        series, start_hour, [best.reach if best else window_radii[0]]
    ).select(
        "topic",
        timestamp_micros(hour * HOUR).alias("hour_start"),
        "forecast_records",
        "actual_records",
    )


def _forecast(
    series: DataFrame, start_hour: int, window_radii: Sequence[int]
) -> DataFrame:
    """Forecast the 24 hours from ``start_hour`` for each window radius and join the actuals."""
    radius = col("reach")
    forecast_hour = start_hour + pmod(col("hour") + col("shift"), lit(24))
    return (
        series.filter((col("hour") < start_hour) & (col("weight") > 0))
        .withColumn("reach", explode(lit(list(window_radii))))
        .withColumn("shift", explode(sequence(-radius, radius)))
        .groupBy("topic", "reach", forecast_hour.alias("hour"))
        .agg(percentile("actual_records", 0.5, col("weight")).alias("forecast_records"))
        .join(series, ["topic", "hour"])
    )
