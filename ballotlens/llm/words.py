"""Vectorized word splitting and hashing of Arrow batches within a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Translation table that lowercases A-Z, preserves a-z, digits and non-ASCII bytes, and maps separators to zero.
_WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WIDE_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes each to bound task memory. Individual texts are never split."""
    _, offsets = text_bytes(texts)
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_bounds(batch[column], size):
            yield batch[row_slice]


def fold_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII punctuation with spaces, as ``Words`` does not split on it."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATOR, " ")


class Words:
    """The words of non-null texts, in order. A word is a run of ASCII letters, digits and non-ASCII characters.

    ASCII letters are lowercased. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        # Pad with one leading separator, and eight trailing ones so a 64-bit read from any letter stays in bounds.
        self._letters = b"\0" + data.tobytes().translate(_WORD_BYTES) + bytes(8)
        is_word_byte = np.frombuffer(self._letters, np.uint8) != 0
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = np.ascontiguousarray(self._edges[::2])
        self.lengths = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, offsets + 1)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self._read(self._starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = self._read(
            self._starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def stem_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``size`` bytes (``size`` <= 8) and hashes of those prefixes."""
        word_indices = np.flatnonzero(self.lengths >= size)
        return word_indices, self._read(self._starts[word_indices], size) * GOLDEN_GAMMA

    def index_in(self, vocabulary: list[str]) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if there is no exact match."""
        offsets = np.append(self._edges, len(self._letters))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._letters)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return (
            pc.index_in(words_and_separators, pa.array(vocabulary, pa.large_string()))
            .fill_null(-1)
            .to_numpy()[::2]
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        strided_view = np.ndarray(
            len(self._letters) - 7, "<u8", self._letters, strides=1
        )
        return strided_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
