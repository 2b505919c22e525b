"""Information-theoretic PII redaction: mask identifiers and the terms that could reveal them.

Masking an address is not enough if a nearby surname co-occurs only with that address. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016),
a term's *disclosure risk* for an entity is their pointwise mutual information, normalised by the
entity's information content::

    log(P(entity | term) / P(entity)) / -log(P(entity))

The risk is 1 if the term uniquely identifies the entity and 0 if they are independent.
Probabilities are estimated from document frequencies over the whole corpus, and
``P(entity | term)`` is smoothed towards ``P(entity)``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from topicmill.functions.evaluation import with_pushdown_barrier, bind_once
from topicmill.llm.columns import (
    extract_matches,
    pack_columns,
    unpack_columns,
    sanitized_text,
)
from topicmill.llm.identifiers import IDENTIFIER_TYPES, IdentifierType, find_identifiers
from topicmill.llm.spans import running_max_ends, find_spans, replace_spans
from topicmill.operators.joins import join_lookup, prefilter_for_join
from topicmill.sources.scratch import stage_as_parquet

REDACTION_MARKER = "[REDACTED]"
_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}+"


@dataclass(frozen=True)
class PrivacyPolicy:
    """The identifier types to protect and the maximum disclosure risk allowed.

    A term and an entity co-occur if they appear in the same document, at any distance.
    ``smoothing`` is a pseudo-count of documents added to each term, in which the entity occurs at
    its prior rate. It affects rare terms the most. With the defaults, a term and an entity that
    both appear only in the same document exceed the threshold in a corpus of about 50 or more.
    A term is generalised to its first ``general_chars`` characters followed by an asterisk.
    """

    identifiers: tuple[IdentifierType, ...] = IDENTIFIER_TYPES
    max_disclosure: float = 0.9
    smoothing: float = 0.5
    general_chars: int = 3


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``(start, end, kind, replacement)`` for each row.

    Offsets are in code points. Spans are sorted by start, then by the policy's order of kinds. An
    identifier is replaced with its kind, such as ``[EMAIL]``. A word whose disclosure risk for an
    identifier exceeds the threshold becomes a ``term`` span wherever it occurs in a text containing
    that identifier. It is generalised if the generalised form is within the threshold, and redacted
    otherwise. A text without identifiers therefore has no spans.

    Null texts are treated as empty, and long texts are not truncated. Rows with identical texts get
    the same spans regardless of id, and each counts towards the probabilities. Other columns are
    ignored. Empty input gives empty output.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return _with_spans(texts, policy).select("doc_id", "spans")


def sanitize(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Replace the spans from ``find_personal_data`` in each text, keeping all rows and columns."""
    annotated = _with_spans(pack_columns(docs, text=sanitized_text()), policy)
    masked = when(size("spans") > 0, replace_spans(col("text"), col("spans")))
    return unpack_columns(annotated, docs, masked)


def _with_spans(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    keyed = df.withColumn("text_key", unhex(md5("text")))
    revealing_terms = stage_as_parquet(
        _find_revealing_terms(keyed.select("text", "text_key"), policy)
    )
    spans = _redaction_spans(col("text"), col("replacements"), policy)
    joined = join_lookup(keyed, revealing_terms, ["text_key"], "left")
    return joined.select(*df.columns, with_pushdown_barrier(spans=spans))


def _find_revealing_terms(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return a ``replacements`` map, keyed by term, for each text that has revealing terms."""
    n_documents = texts.count()
    term = col("term")
    generalised = col("general")

    def exceeds_threshold(joint_count: Column) -> Column:
        return (
            _disclosure_risk(joint_count, n_documents, policy) > policy.max_disclosure
        )

    pii_texts = stage_as_parquet(_texts_with_identifiers(texts, policy))
    text_terms = pii_texts.select("text_key", "copies", explode("terms").alias("term"))
    term_counts = join_lookup(
        text_terms,
        stage_as_parquet(_term_document_frequencies(texts, text_terms, policy)),
        ["term"],
    )
    pairs = join_lookup(
        term_counts,
        stage_as_parquet(_group_equivalent_entities(pii_texts)),
        ["text_key"],
    )
    # The joint count is at most the smaller document frequency, so this prunes no revealing pair.
    pairs = stage_as_parquet(
        pairs.filter(exceeds_threshold(least("with_entity", "with_term")))
    )
    risky_pairs = stage_as_parquet(
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"))
        .filter(exceeds_threshold(col("with_both")))
        .select("entity", "term")
    )

    # A generalised form generalises to itself, so a revealing one is grouped with its source terms.
    replacement = when(~bool_or(term == generalised), generalised).otherwise(
        REDACTION_MARKER
    )
    entries = collect_list(struct("term", "replacement"))
    return (
        join_lookup(pairs, risky_pairs, ["entity", "term"])
        .withColumn("general", _generalise_term(term, policy))
        .groupBy("text_key", "general")
        .agg(collect_set("term").alias("terms"), replacement.alias("replacement"))
        .withColumn("term", explode("terms"))
        .filter(~term.eqNullSafe(generalised))
        .groupBy("text_key")
        .agg(map_from_entries(entries).alias("replacements"))
    )


def _texts_with_identifiers(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return ``copies``, ``entities`` and ``terms`` for each distinct text with an identifier."""
    text = col("text")
    entities = array_distinct(find_identifiers(text, policy.identifiers)["entity"])
    return (
        texts.select("*", with_pushdown_barrier(entities=entities))
        .filter(size("entities") > 0)
        .groupBy("text_key")
        .agg(
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ["entities", "text"]),
        )
        .withColumn("terms", _with_generalised_terms(_extract_terms(text), policy))
        .drop("text")
    )


def _term_document_frequencies(
    texts: DataFrame, target_terms: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return the corpus-wide document frequency of each target ``term`` as ``with_term``."""
    target_terms = stage_as_parquet(target_terms.select("term").distinct())
    corpus_terms = texts.select(
        explode(_with_generalised_terms(_extract_terms(col("text")), policy)).alias(
            "term"
        )
    )
    by_term = prefilter_for_join(corpus_terms, target_terms, ["term"]).groupBy("term")
    return by_term.agg(count("*").alias("with_term")).join(target_terms, "term")


def _group_equivalent_entities(pii_texts: DataFrame) -> DataFrame:
    """Return ``(text_key, entity, with_entity)`` with one representative per group of entities.

    Entities that occur in exactly the same texts have the same disclosure risks. Grouping them
    avoids pairing every address in a long list with every term.
    """
    text_entities = pii_texts.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "text_key")) for seed in range(2))
    )
    representatives = stage_as_parquet(
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), fingerprint.alias("texts"))
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return join_lookup(text_entities.drop("copies"), representatives, ["entity"])


def _disclosure_risk(
    joint_count: Column, n_documents: int, policy: PrivacyPolicy
) -> Column:
    # Add one pseudo-document without the entity to keep its information content above zero.
    prior = col("with_entity") / (n_documents + 1)
    posterior = (joint_count + policy.smoothing * prior) / (
        col("with_term") + policy.smoothing
    )
    return log(posterior / prior) / -log(prior)


def _extract_terms(text: Column) -> Column:
    return transform(
        array_distinct(extract_matches(text, _TERM)), lambda word: lower(word)
    )


def _generalise_term(term: Column, policy: PrivacyPolicy) -> Column:
    """Return the term's prefix plus an asterisk, or null if that would mask no characters."""
    generalised = concat(substring(term, 1, policy.general_chars), lit("*"))
    return when(length(term) > policy.general_chars, generalised)


def _with_generalised_terms(terms: Column, policy: PrivacyPolicy) -> Column:
    def add_generalised(terms: Column) -> Column:
        generalised = transform(terms, lambda term: _generalise_term(term, policy))
        return array_compact(array_union(terms, generalised))

    return bind_once(terms, add_generalised)


def _redaction_spans(
    text: Column, replacements: Column, policy: PrivacyPolicy
) -> Column:
    def build_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        sort_fields = (
            match["start"].alias("start"),
            rank.alias("rank"),
            match["end"].alias("end"),
        )
        return struct(
            *sort_fields, kind.alias("kind"), replacement.alias("replacement")
        )

    def build_identifier_span(mention: Column) -> Column:
        label = concat(lit("["), upper(mention["kind"]), lit("]"))
        return build_span(mention, mention["rank"], mention["kind"], label)

    def build_term_span(word: Column) -> Column:
        return build_span(
            word, term_rank, lit("term"), replacements[lower(word["value"])]
        )

    def drop_covered_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["rank"] < term_rank)
                | (span["end"] > max_ends[i]),
            )

        return transform(
            bind_once(running_max_ends(spans), filter_spans),
            lambda span: span.dropFields("rank"),
        )

    term_rank = lit(len(policy.identifiers))
    identifier_spans = transform(
        find_identifiers(text, policy.identifiers), build_identifier_span
    )
    word_spans = transform(find_spans(text, _TERM), build_term_span)
    revealing_spans = F.filter(word_spans, lambda span: span["replacement"].isNotNull())
    term_spans = when(replacements.isNotNull(), revealing_spans).otherwise(array())
    return bind_once(
        sort_array(concat(identifier_spans, term_spans)), drop_covered_terms
    )
