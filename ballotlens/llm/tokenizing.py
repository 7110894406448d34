"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from ballotlens.llm.frames import valid_utf8_text
from ballotlens.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
    text_bytes,
    text_slices,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

SLICE_BYTES = 2 << 20
ENCODE_BATCH_SIZE = 1 << 17
CHUNKS_PER_RUN = 256
REMEMBERED_CHUNKS = 1_000_000

# Byte classes: non-ASCII or control, whitespace, letter, and digit or punctuation.
_OTHER, _SPACE, _LETTER, _MARK = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if code in b" \t\n\r"
        else (
            _LETTER if bytes([code]).isalpha() else _MARK if 32 < code < 127 else _OTHER
        )
    )
    for code in range(256)
)


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer file under ``TOKENIZER_DIR``."""
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise RuntimeError(
            f"Pass the path of a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE}."
        )
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER)


def tokenize_into_pieces(
    documents: DataFrame,
    max_length: int,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the document id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) of each piece.

    Each text is tokenized in full and followed by ``eos_token_id``; a null or empty text yields only that token.
    Only documents longer than ``max_length`` are split: the first piece holds the remainder and the rest are full.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core; tokenizers would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in text_slices(batches, SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield _build_piece_batch(
                batch["id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts_df = documents.select(
        col(id_col).alias("id"), valid_utf8_text(text_col).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    end = (
        lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    start = np.maximum(end - max_length, 0)
    packed_ids = _build_variable_width_array(
        pa.large_binary(), lengths_to_offsets(end - start) * ID_TYPE.itemsize, ids
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, names=["id", "piece", "start", "length", "ids"])


def _build_variable_width_array(
    kind: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _find_safe_splits(data: np.ndarray, added_tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask of the byte offsets at which a byte-level tokenizer is guaranteed to split.

    These are the start and end of the data, whitespace after non-whitespace, and an ASCII non-letter after an
    ASCII letter. Offsets inside the tokenizer's added tokens are excluded.
    """
    text = data.tobytes()
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    follows_non_space = prev_class >= _LETTER
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    follows_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    split_mask = np.ones(len(data) + 1, bool)
    split_mask[1:-1] = (follows_non_space & (next_class == _SPACE)) | (
        (prev_class == _LETTER) & (next_class == _MARK)
    )
    for token in added_tokens:
        for match in re.finditer(re.escape(token), text):
            split_mask[match.start() + 1 : match.end()] = False
    return split_mask


class Encoder:
    """Caching tokenizer wrapper that produces the same token ids, without adding special tokens.

    Plain byte-level BPE encodes each word independently, so texts are split at safe boundaries and each distinct
    chunk is tokenized once, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_chunks = _is_plain_byte_level(tokenizer)
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_chunks:
            return self._encode_whole(texts)
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._forget()
        data, offsets = text_bytes(texts)
        split_mask = _find_safe_splits(data, self._added)
        split_mask[offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        chunks = _build_variable_width_array(
            pa.large_string(), chunk_offsets, data
        ).dictionary_encode()
        cache_indices = self._numbers_of(chunks.dictionary)[chunks.indices.to_numpy()]
        token_counts = np.diff(self._bounds)[cache_indices]
        return (
            self._ids[concat_ranges(self._bounds[cache_indices], token_counts)],
            lengths_to_offsets(token_counts)[np.searchsorted(chunk_offsets, offsets)],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, ID_TYPE), np.zeros(1, np.int64)

    def _numbers_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        self._remember(chunks.take(cache_misses))
        return cache_indices

    def _remember(self, chunks: pa.Array) -> None:
        """Encode chunks and add them to the cache.

        Chunks separated by safe splits are encoded together, and each chunk's ids are recovered from byte offsets.
        """
        data, offsets = text_bytes(chunks)
        unsafe_offsets = offsets[~_find_safe_splits(data, self._added)[offsets]]
        run_offsets = np.unique(
            np.concatenate([offsets[::CHUNKS_PER_RUN], unsafe_offsets, offsets[-1:]])
        )
        ids, _ = self._encode_whole(
            _build_variable_width_array(pa.large_string(), run_offsets, data)
        )
        chunk_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + chunk_ends])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, ID_TYPE)
            for row_slice in slice_bounds(texts, ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether every input byte maps to exactly one token, in order, and no token spans a safe split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not isinstance(model, models.BPE)
    ):
        return False
    if pre_tokenizer.add_prefix_space or not pre_tokenizer.use_regex:
        return False
    if model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix:
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or token.single_word or not token.content.isascii()
        for token in added_tokens
    ):
        return False
    return all(
        tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
    )
