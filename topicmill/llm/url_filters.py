"""URL filtering against allowlists and blocklists of any size.

Reversing a host's labels turns subdomain matching into prefix matching: ``net.example.www.``
starts with ``net.``. One prefix join finds the rule hosts that match each URL's host or a parent
domain, and a second finds the rules for those hosts whose path is a prefix of the URL's path.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode_outer,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
)

from topicmill.llm.columns import ascii_lower, nested_literal
from topicmill.llm.prefix_join import join_matching_prefixes
from topicmill.sources.scratch import stage_as_parquet

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from ``(host, path, verdict)`` tuples. Load large lists from files."""
    records = [
        {"host": host, "path": path, "verdict": verdict}
        for host, path, verdict in rules
    ]
    schema = "array<struct<host string, path string, verdict string>>"
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, schema))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule`` and ``verdict`` for each ``(page_id, url)`` row.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from the end of the
    host to a ``?`` or ``#``. A ``(host, path, verdict)`` rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken
    by the longer host and then in favour of ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rules with no host or verdict
    are ignored, and a rule with no path matches all paths. Duplicate rows and null ids are
    evaluated like any other row, and URLs are never truncated. Extra columns are ignored, and
    empty input produces empty output.
    """
    url = make_valid_utf8(coalesce(col("url").cast("string"), lit("")))
    # Materialize the row ids, since a recomputed task could otherwise assign different ones.
    urls = stage_as_parquet(
        pages.select(
            monotonically_increasing_id().alias("row_id"),
            "page_id",
            ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
    )
    unique_rules = stage_as_parquet(_deduplicate_rules(rules))

    host_prefixes = unique_rules.select(
        _host_key("host").alias("key"), col("host").alias("value")
    ).distinct()
    host_matches = stage_as_parquet(
        join_matching_prefixes(urls.withColumn("key", _host_key("host")), host_prefixes)
        .withColumn("listed_host", explode_outer("stack"))
        .select(*urls.columns, _path_key("listed_host").alias("key"))
    )
    path_prefixes = unique_rules.select(
        _path_key("host").alias("key"), _ranked_rule().alias("value")
    )
    return (
        join_matching_prefixes(host_matches, path_prefixes)
        .groupBy(*urls.columns)
        .agg(F.max(array_max("stack")).alias("best"))
        .withColumn("verdict", coalesce("best.verdict", lit(default)))
        .select("page_id", "host", "path", "best.rule", "verdict")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _ranked_rule() -> Column:
    rule = concat("host", "path")
    lengths = length(rule).alias("length"), length("host").alias("host_length")
    return struct(*lengths, rule.alias("rule"), "verdict")


def _host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key(host_col: str) -> Column:
    return concat(coalesce(host_col, lit("")), lit("#"), "path")
