import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tests.llm.corpora import create_docs_df, create_df, generate_text
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm import decontamination, hashing
from topicmill.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEM = "Wo liegt Überlingen, und wie heißt der große See daneben?"


def create_benchmark_df(spark, items):
    return create_df(spark, items, {"item_id": pa.int64(), "text": pa.string()})


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize("joined", [False, True])
def test_items_of_all_sizes_match_brute_force(spark, monkeypatch, request, joined):
    rng = random.Random(0)
    items = [
        (n, generate_text(f"item {n}", rng.choice([5, 9, 20, 21, 37, 70, 400])))
        for n in range(60)
    ]
    rows = []
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        prefix = words[: rng.randint(len(words) * 3 // 4, len(words))]
        split_idx = rng.randint(0, len(prefix))
        parts = (
            prefix[: split_idx + 4],
            generate_text(doc_id, rng.choice([0, 500])).split(),
            prefix[split_idx:],
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    sum(parts, generate_text(-doc_id, rng.randint(0, 99)).split())
                ),
            )
        )
    rows += [
        (200, f"{generate_text('long', 100_000)} {items[1][1]}"),
        (None, items[2][1]),
        rows[0],
    ]
    rows += [(201, None), (202, ""), (203, "too short")]
    items += [items[0], (60, items[1][1]), (61, None), (62, ""), (63, "too short")]

    if joined:
        # An index that is too large to broadcast must never be collected into a single process.
        request.getfixturevalue("as_if_large")
        monkeypatch.delattr(decontamination, "_build_index")
    actual = find_contamination(
        create_docs_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    shingles_by_item = {
        item_id: shingles(text) for item_id, text in items if shingles(text)
    }

    def find_contained_items(doc_shingles: set) -> list[tuple]:
        scores = [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in shingles_by_item.items()
        ]
        return [item_score for item_score in scores if item_score[1] >= 0.8]

    expected = sort_rows(
        (doc_id, find_contained_items(shingles(text))) for doc_id, text in rows
    )
    assert (
        sort_rows((row.doc_id, list(map(tuple, row["items"]))) for row in actual)
        == expected
    )
    assert 80 < sum(bool(matches) for _, matches in expected) < 180


def test_drop_contaminated_ignores_case_and_punctuation_and_preserves_schema(
    spark, as_if_large
):
    reformatted_item = "»WO LIEGT ÜBERLINGEN – und wie heißt\nder “große” See daneben«"
    rows = [
        (1, reformatted_item),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs = create_docs_df(spark, rows)
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, [(None, BENCHMARK_ITEM)])
    )
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, ""),
        (2, ""),
    ]


def test_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        create_docs_df(spark, [(1, BENCHMARK_ITEM)]), create_benchmark_df(spark, [])
    )
    assert collect_sorted(result_df) == [(1, [])]
    assert (
        find_contamination(
            create_docs_df(spark, []), create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )


def test_memory_is_bounded_when_items_and_texts_share_a_prompt():
    prompt = generate_text("prompt", 16)
    items = [f"{prompt} {generate_text(seed, 16)}" for seed in range(4000)]
    batch = pa.record_batch({"item_id": list(range(len(items))), "text": items})
    num_hashes_by_size = {32: decontamination._required_num_hashes(32, 28, 0.8, 1e-6)}
    minhash_batches = decontamination._add_minhashes(
        decontamination._build_item_shingle_sets(batch, 5), num_hashes_by_size
    )
    index = decontamination._build_index(
        pa.Table.from_batches(minhash_batches), num_hashes_by_size
    )
    texts = pa.array(
        [f"{prompt} {generate_text(-seed, 40)}" for seed in range(1, 300)] + [items[7]]
    )
    text_shingles = hashing.shingles(hashing.tokenize_normalized(texts).hashes(), 5)

    tracemalloc.start()
    try:
        matched_indices = [
            text_idx
            for text_idx, candidates in decontamination._find_candidates(
                text_shingles, index
            )
            if 7 in candidates
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(texts) - 1 in matched_indices
    assert peak_bytes < 16 * 2**20
