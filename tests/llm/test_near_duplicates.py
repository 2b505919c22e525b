import random
from itertools import combinations

from tests.llm.corpora import (
    ascii_lower,
    create_docs_df,
    generate_words,
    generate_text,
    split_words,
)
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm import near_duplicates, region_sweep
from topicmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text: str | None) -> set:
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for (i, left_set), (j, right_set) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_ids = [min(rows[member][0] for member in cluster) for cluster in clusters]
    return sort_rows(
        (doc_id, len(shingle_set), cluster_id, doc_id == cluster_id)
        for (doc_id, _), shingle_set, cluster_id in zip(rows, shingle_sets, cluster_ids)
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(words)
    for word in generate_words(rng.random(), num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], [word], [word, edited[pos]]])
    return edited


def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, as_if_large
):
    rng = random.Random(0)
    base_words = generate_words("crowd", 150)
    chain = [generate_words("chain", 100)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    variants = [
        apply_random_edits(base_words, rng.randint(0, 4), rng) for _ in range(250)
    ]
    borderline = generate_words("limit", 104)
    long_doc = generate_words("long", 30_000)
    texts = [
        *chain,
        *variants,
        borderline,
        borderline[:89],
        borderline[16:],
        long_doc,
        apply_random_edits(long_doc, 300, rng),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, None, "", " \n", "Two words", "two\tWORDS ", "words two"]
    texts += ["É", "é", "a " * 9, "a " * 5]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    monkeypatch.setattr(region_sweep, "TILE_SHINGLES", 8_000)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 200)
    result_df = find_near_duplicates(create_docs_df(spark, rows), similarity=0.85)
    assert collect_sorted(result_df) == brute_force_clusters(rows, 85)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    text_c = generate_text(3, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} more"),
        (None, text_a),
        (6, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, None), (9, "")]
    docs = create_docs_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, text_c), (5, text_a), (6, text_b), (7, None), (8, None), (9, "")]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected


def test_empty_input(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []
