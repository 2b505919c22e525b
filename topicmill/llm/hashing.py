"""Vectorised word and shingle hashing that operates directly on Arrow buffers.

All hashes are 64-bit. Words or shingles with the same hash are treated as equal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE_BYTE = 0x20
_WHITESPACE_TO_SPACE = bytes(
    _SPACE_BYTE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)
)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Ragged array with one list per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, index: int) -> np.ndarray:
        """Return the list at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def lists(self) -> list[np.ndarray]:
        """Return all lists as separate arrays."""
        return [self.of(index) for index in range(len(self.bounds) - 1)]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at ``indices``, in the given order."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        positions = np.repeat(starts, sizes) + segment_positions(sizes)
        return Ragged(self.values[positions], sizes_to_bounds(sizes))

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        deduped = [sorted_unique(values) for values in self.lists()]
        return Ragged(
            np.concatenate([self.values[:0], *deduped]),
            sizes_to_bounds(list(map(len, deduped))),
        )


class TokenizedTexts(NamedTuple):
    """Normalised text bytes, the byte offsets of each word, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Hash each word, or only its first ``max_bytes`` bytes, reading in 8-byte blocks."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        block_counts = (lengths + 7) >> 3
        block_offsets = 8 * segment_positions(block_counts)
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = unaligned_view[np.repeat(self.starts, block_counts) + block_offsets]
        remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
        blocks &= _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        block_hashes = mix64(
            blocks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER
        )
        return Ragged(
            segment_sums(Ragged(block_hashes, sizes_to_bounds(block_counts))),
            self.bounds,
        )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, sized to fit the CPU cache and bound per-task memory use."""
    _, offsets = get_text_buffers(texts)
    cumulative_bytes = offsets + 256 * np.arange(len(offsets))
    start = 0
    while start < len(texts):
        end = min(
            int(
                np.searchsorted(cumulative_bytes, cumulative_bytes[start] + CHUNK_BYTES)
            ),
            len(texts),
        )
        yield slice(start, end)
        start = end


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, (offsets - offsets[0]).astype(np.int64)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase ASCII letters, preserving byte offsets."""
    content, offsets = get_text_buffers(texts)
    return _split_words(
        _translate_bytes(content, _WHITESPACE_TO_SPACE.lower()), offsets
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and split on whitespace and on ASCII, Latin-1 and typographic punctuation."""
    content, offsets = get_text_buffers(pc.utf8_lower(texts))
    data = _translate_bytes(content, _PUNCTUATION_TO_SPACE)
    latin1_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    data[
        np.concatenate(
            [
                latin1_punct,
                latin1_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = _SPACE_BYTE
    return _split_words(data, offsets)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` words. A shorter, non-empty text forms a single shingle."""
    sizes = words.sizes()
    padded = np.zeros(len(words.values) + width * (len(sizes) + 1), np.uint64)
    starts = words.bounds[:-1] + width * np.arange(len(sizes))
    padded[np.repeat(starts, sizes) + segment_positions(sizes)] = words.values
    combined = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(combined)]
    shingle_counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    hashes = mix64(
        combined[np.repeat(starts, shingle_counts) + segment_positions(shingle_counts)]
    )
    return Ragged(hashes, sizes_to_bounds(shingle_counts))


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``words[start:end]`` in constant time using polynomial prefix sums."""
    inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(words), base)) for base in (_HASH_MULTIPLIER, inverse)
    )
    prefix_sums = _prefix_sums(words * powers)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different pseudo-random permutation of hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    ) | np.uint64(1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def segment_sums(segments: Ragged) -> np.ndarray:
    """Sum each list of hashes, wrapping on overflow."""
    return np.diff(_prefix_sums(segments.values)[segments.bounds])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert list sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, e.g. sizes 2 and 3 give 0, 1, 0, 1, 2."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def _prefix_sums(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])


def _translate_bytes(content: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(content).translate(table) + b" " * 8, np.uint8)


def _split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    in_word = data != _SPACE_BYTE
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))
