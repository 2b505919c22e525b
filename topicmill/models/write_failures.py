"""Write failure probability by topic and hour of day.

Failures are rare, so most (topic, hour) pairs have too few to estimate a rate directly. The model
uses a prior whose odds multiply a topic effect and an hour effect, and moves toward a pair's
observed rate as its write count grows. Training is one aggregation; the model is a small table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, sequence

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.times import utc_hour_of_day
from topicmill.operators.joins import join_lookup
from topicmill.reports.writes import deduplicate_outcomes
from topicmill.sources.scratch import checkpoint

_MODEL_SCHEMA = "topic string, hour int, failure_probability double"

# Pseudo-counts: the number of writes at which an observed rate has the same weight as its prior.
_EFFECT_PRIOR_WEIGHT = 100
_PAIR_PRIOR_WEIGHT = 150


def train_failure_model(outcomes: DataFrame) -> DataFrame:
    """Estimate failure probability per topic and hour, with a null-topic fallback for unseen topics."""
    labeled = outcomes.filter("ok IS NOT NULL").withColumn(
        "hour", utc_hour_of_day("started_at")
    )
    counts = checkpoint(
        deduplicate_outcomes(labeled, "topic", "hour", "ok")
        .groupBy("topic", "hour")
        .agg(count("*").alias("writes"), count_if(~col("ok")).alias("failures"))
    )
    failures = F.sum("failures")
    writes = F.sum("writes")
    global_rate = lit(
        counts.agg(_smoothed_rate(failures, writes, lit(0.5), 2)).first()[0]
    )

    all_hours = outcomes.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS hour"
    )
    hour_rates = (
        all_hours.unionByName(counts, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            _smoothed_rate(failures, writes, global_rate, _EFFECT_PRIOR_WEIGHT).alias(
                "hour_rate"
            )
        )
    )
    topic_rates = counts.groupBy("topic").agg(
        _smoothed_rate(failures, writes, global_rate, _EFFECT_PRIOR_WEIGHT).alias(
            "topic_rate"
        )
    )
    odds = _odds(col("topic_rate")) * _odds(col("hour_rate")) / _odds(global_rate)
    pair_rate = _smoothed_rate(
        col("failures"), col("writes"), odds / (1 + odds), _PAIR_PRIOR_WEIGHT
    )
    return (
        topic_rates.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(counts, ["topic", "hour"], "left")
        .join(hour_rates, "hour")
        .select("topic", "hour", pair_rate.alias("failure_probability"))
        .union(hour_rates.select(lit(None), "hour", "hour_rate"))
    )


def load_failure_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a model saved as Parquet."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def score_writes(outcomes: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each write's ``failure_probability`` using only its topic and start time."""
    writes = deduplicate_outcomes(
        outcomes, "topic", utc_hour_of_day("started_at").alias("hour")
    )
    fallback_rates = model.filter("topic IS NULL").selectExpr(
        "hour", "failure_probability AS fallback"
    )
    return (
        writes.transform(join_lookup, model, ["topic", "hour"], "left")
        .transform(join_lookup, fallback_rates, ["hour"], "left")
        .select(
            "message_id",
            "topic",
            coalesce("failure_probability", "fallback").alias("failure_probability"),
        )
    )


def _smoothed_rate(
    failures: Column, writes: Column, prior: Column, prior_weight: int
) -> Column:
    return (zero_if_null(failures) + prior_weight * prior) / (
        zero_if_null(writes) + prior_weight
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
