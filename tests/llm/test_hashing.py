import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, split_words
from topicmill.llm import hashing

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "abcdefgh", "\0", "\1", "é", "😀", " ", "\n", "\x1c"]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, shingle_size):
    sliced_texts = pa.array(["before", *texts, "after"])[1:-1]
    hashes_per_text = hashing.shingles(
        hashing.tokenize_whitespace(sliced_texts).hashes(), shingle_size
    ).lists()
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        pairs.update(
            zip(
                (tuple(words[i : i + shingle_size]) for i in starts),
                hashes,
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_chunks_cover_all_texts_and_have_bounded_size():
    texts = pa.array([""] * 5000 + ["x" * 2 * hashing.CHUNK_BYTES] * 2 + ["y"])
    chunk_ranges = [
        range(len(texts))[chunk] for chunk in hashing.iter_chunk_slices(texts)
    ]
    assert [i for chunk_range in chunk_ranges for i in chunk_range] == list(
        range(len(texts))
    )
    assert max(map(len, chunk_ranges)) < 5000 and chunk_ranges[-2:] == [
        range(5001, 5002),
        range(5002, 5003),
    ]
