"""Log template mining, for detecting new or rare kinds of log line.

Tokens containing digits are masked by regex, which reduces the lines to far fewer *shapes* (masked
lines). The value of a ``name=value`` pair or JSON field is masked only if its key has high
cardinality. A shape that is a prefix of a much more frequent one, such as a line truncated during
log shipping, is counted with the full shape. Finally, a token position is treated as a variable
if many distinct tokens occur there between the same neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    get,
    left,
    lit,
    log2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from topicmill.functions.times import DAY, micros_between
from topicmill.operators.joins import join_lookup
from topicmill.operators.log_lines import once_per_line
from topicmill.sources.scratch import checkpoint

WILDCARD = "<*>"

_VALUE_WITH_DIGIT = r'=[^\s"=0-9]*+[0-9][^\s"]*+'
_WORD_WITH_DIGIT = r"(?<![\w.µ-])[A-Za-z_.µ-]*+[0-9][\w.µ-]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_VALUE_PAIR = rf'(?<![\w.-])[\w.-]++=[^\s"]*+|"(?!msg")[\w.-]++":"{_STRING_BODY}'
_PAIR_KEY = r'\A[^=:]*+(?:=|:")'
_JSON_HEAD = rf'\A\{{"level":"([^"]*)","service":"([^"]*)","msg":"({_STRING_BODY})"?'
_JSON_FIELD = rf',"([\w.-]++)":(?:"({_STRING_BODY})"|([^,"}}]*+))'
# A shape counts as truncated only if the full shape is at least this many times as frequent.
_FULL_TO_TRUNCATED_RATIO = 20


def mine_log_templates(
    logs: DataFrame,
    min_variants: int = 8,
    rare_share: float = 0.001,
    new_within: int = DAY,
) -> DataFrame:
    """Return one row per app and template, with line and pod counts, time range and an example.

    ``is_rare`` is true if the template accounts for less than ``rare_share`` of all lines.
    ``is_new`` is true if it first appeared at most ``new_within`` microseconds before the latest
    line in the input.
    """
    # Masking values is cheap and collapses most lines, so the costlier regexes run on fewer rows.
    shape = regexp_replace("log_line", _VALUE_WITH_DIGIT, f"={WILDCARD}").alias("shape")
    shape_stats = checkpoint(
        once_per_line(
            logs.filter("log_line IS NOT NULL"), "app", "pod", "logged_at", shape
        )
        .groupBy("app", "shape", "pod")
        .agg(
            count("*").alias("lines"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min("line_id").alias("line_id"),
        )
        .withColumn("shape", _mask_line(col("shape")))
    )
    shape_stats = checkpoint(
        _mask_variable_values(shape_stats, _find_variable_keys(logs, min_variants))
    )
    shapes = checkpoint(
        shape_stats.groupBy("app", "shape").agg(F.sum("lines").alias("lines"))
    )
    templates = checkpoint(
        _learn_templates(checkpoint(_resolve_truncated_shapes(shapes)), min_variants)
    )

    is_truncated = col("is_cut")
    share = col("lines") / shape_stats.agg(F.sum("lines")).scalar()
    age = micros_between("first_seen", shape_stats.agg(F.max("last_seen")).scalar())
    return (
        join_lookup(shape_stats, templates, ["app", "shape"])
        .groupBy("app", "template")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(when(is_truncated, col("lines")).otherwise(0)).alias("cut_lines"),
            count_distinct("pod").alias("pods"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(when(~is_truncated, col("line_id"))).alias("example_line_id"),
        )
        .withColumns(
            {"share": share, "is_rare": share < rare_share, "is_new": age <= new_within}
        )
    )


def _mask_line(line: Column) -> Column:
    """Mask tokens that contain digits and deduplicate repeated stack trace lines."""
    masked = regexp_replace(line, _WORD_WITH_DIGIT, WILDCARD)
    return array_join(array_distinct(split(masked, "\n")), "\n")


def _extract_pairs(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_KEY_VALUE_PAIR), 0)


def _pair_key(pair: Column) -> Column:
    return regexp_extract(pair, _PAIR_KEY, 0)


def _find_variable_keys(logs: DataFrame, min_variants: int) -> DataFrame:
    """Return each app's keys whose approximate cardinality is at least ``min_variants``."""
    return checkpoint(
        logs.select("app", explode_outer(_extract_pairs("log_line")).alias("pair"))
        .groupBy("app", _pair_key(col("pair")).alias("name"))
        .agg(approx_count_distinct("pair").alias("variants"))
        .filter(col("variants") >= min_variants)
    )


def _mask_variable_values(
    shape_stats: DataFrame, variable_keys: DataFrame
) -> DataFrame:
    def mask_segment(text: Column, pair: Column) -> Column:
        masked_pair = concat(_pair_key(pair), lit(WILDCARD))
        is_variable = array_contains("names", _pair_key(pair))
        return concat_ws("", text, when(is_variable, masked_pair).otherwise(pair))

    hashed = shape_stats.withColumn("key", sha1("shape"))
    shape_keys = hashed.select(
        "app",
        "key",
        explode(transform(_extract_pairs("shape"), _pair_key)).alias("name"),
    )
    keys_to_mask = (
        join_lookup(shape_keys, variable_keys, ["app", "name"])
        .groupBy("app", "key")
        .agg(collect_set("name").alias("names"))
    )
    segments = zip_with(
        split("shape", _KEY_VALUE_PAIR), _extract_pairs("shape"), mask_segment
    )
    return (
        hashed.join(keys_to_mask, ["app", "key"], "left")
        .withColumn("shape", array_join(segments, ""))
        .select(*shape_stats.columns)
    )


def _resolve_truncated_shapes(shapes: DataFrame) -> DataFrame:
    """Flag truncated shapes as ``is_cut`` and tokenize each shape's full form into ``words``.

    JSON lines are converted to plain text before tokenizing.

    To avoid comparing all pairs of shapes, the join key is a shape's *head*: its longest prefix
    whose length is a power of two. Frequent shapes with the same head are truncated to the shape's
    length and then matched by hash.
    """

    def prefix_hash(length: Column) -> Column:
        return xxhash64("app", left("shape", length.cast("int")))

    length = F.length("shape")
    max_exponent = floor(log2(length + 0.5))
    head_lengths = shapes.select(
        prefix_hash(F.pow(2, max_exponent)).alias("head"), length.alias("length")
    )
    full_shapes = (
        shapes.filter(col("lines") >= _FULL_TO_TRUNCATED_RATIO)
        .withColumn("power", explode(sequence(lit(0), max_exponent)))
        .withColumn("head", prefix_hash(F.pow(2, "power")))
        .join(head_lengths.distinct(), "head")
        .groupBy(prefix_hash(col("length")).alias("start"))
        .agg(F.max(struct("lines", "shape")).alias("whole"))
    )
    is_truncated = coalesce(
        col("whole.lines") >= col("lines") * _FULL_TO_TRUNCATED_RATIO, lit(False)
    )
    full_shape = when(is_truncated, col("whole.shape")).otherwise(col("shape"))
    return (
        shapes.withColumn("start", prefix_hash(length))
        .join(full_shapes, "start", "left")
        .select(
            "app",
            "shape",
            is_truncated.alias("is_cut"),
            split(_json_to_plain_text(full_shape), " ").alias("words"),
        )
    )


def _json_to_plain_text(line: Column) -> Column:
    """Convert a JSON line to the plain-text log format, with extra fields as ``name=value``."""
    with_header = regexp_replace(
        regexp_replace(line, r"\}\z", ""), _JSON_HEAD, "$1 [$2] $3"
    )
    with_fields = regexp_replace(with_header, _JSON_FIELD, " $1=$2$3")
    return when(line.rlike(_JSON_HEAD), with_fields).otherwise(line)


def _learn_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Derive each shape's ``template`` by masking tokens at high-cardinality positions."""
    position = col("place")
    context = xxhash64(
        "app",
        size("words"),
        position,
        get("words", position - 1),
        get("words", position + 1),
    )
    shapes = shapes.withColumn("digest", sha2(concat_ws("\n", "app", "shape"), 256))
    tokens = shapes.select("*", posexplode("words").alias("place", "word")).select(
        "digest", "place", "word", context.alias("context")
    )
    variable_contexts = (
        tokens.groupBy("context")
        .agg(count_distinct("word").alias("variants"))
        .filter(col("variants") >= min_variants)
    )
    variable_positions = (
        join_lookup(tokens, checkpoint(variable_contexts), ["context"])
        .groupBy("digest")
        .agg(collect_set("place").alias("places"))
    )
    masked_tokens = transform(
        "words",
        lambda token, i: when(array_contains("places", i), WILDCARD).otherwise(token),
    )
    return shapes.join(variable_positions, "digest", "left").select(
        "app", "shape", "is_cut", array_join(masked_tokens, " ").alias("template")
    )
