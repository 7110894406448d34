"""Licence notice detection using a positional index of each notice's rarest words.

The first pass computes the document frequency of every word in the notices. Each notice is then indexed by the
positions of its key phrase words with the highest inverse document frequency (IDF). The second pass looks up those
words, keeps candidates where they occur at the expected relative offsets, and verifies the key phrases.
Neither pass shuffles any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ballotlens.llm.frames import valid_utf8_text
from ballotlens.llm.license_notices import NOTICES, Notice
from ballotlens.llm.words import Words, lengths_to_offsets, text_slices

INDEXED_WORDS = 3
# A packed position stores a word's offset within its text in these low bits and the row index in the high bits.
POSITION_BITS = 32

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MATCH_FIELDS = "label: string, start: long, length: long, score: double"


@dataclass(frozen=True)
class _Template:
    """A notice encoded as vocabulary ids, with the positions of its key phrases and indexed words."""

    label: str
    words: np.ndarray
    shares: np.ndarray
    phrases: list[range]
    postings: list[int]


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    slack: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and ``matches``, an array of ``(label, start, length, score)`` in text order.

    A match contains every key phrase of its notice within ``slack`` words of the expected position. Spans use
    zero-based word offsets, and the score is the IDF-weighted fraction of the notice that is present. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are scanned in full, and null is
    treated as empty. Ids are passed through, so duplicate rows give duplicate results. Other columns are ignored.
    """
    texts = documents.select(
        col(id_col).alias("id"), valid_utf8_text(text_col).alias("text")
    )
    parsed = [_parse_notice(notice) for notice in notices]
    vocabulary = sorted({word for words, _ in parsed for word in words})
    idf = _inverse_document_frequencies(texts, vocabulary)
    templates = [
        _build_template(notice.label, *parts, vocabulary, idf)
        for notice, parts in zip(notices, parsed)
    ]
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, matches array<struct<{_MATCH_FIELDS}>>"
    return texts.mapInArrow(
        partial(_scan, vocabulary, templates, slack), schema
    ).withColumnRenamed("id", id_col)


def _parse_notice(notice: Notice) -> tuple[list[str], list[range]]:
    """Tokenize a notice and return its words and the position ranges of its key phrases."""
    words, phrases = [], []
    for idx, segment in enumerate(re.split("[{}]", notice.wording)):
        tokens = _WORD.findall(segment.encode().lower().decode())
        if idx % 2 and tokens:
            phrases.append(range(len(words), len(words) + len(tokens)))
        words += tokens
    if not phrases:
        raise ValueError(f"The notice for {notice.label} has no key phrase in braces.")
    return words, phrases


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: list[str]
) -> np.ndarray:
    """Compute a positive IDF per word over all documents. An extra counter after the vocabulary counts documents."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in text_slices(batches):
            doc_freqs[-1] += len(batch)
            for word_id, positions in enumerate(
                _positions_by_word(Words(batch["text"]), vocabulary)
            ):
                doc_freqs[word_id] += np.count_nonzero(
                    np.diff(positions >> POSITION_BITS, prepend=-1)
                )
        yield pa.record_batch({"word": np.arange(len(doc_freqs)), "holders": doc_freqs})

    partial_counts = texts.select("text").mapInArrow(
        count_document_frequencies, "word long, holders long"
    )
    totals = dict(partial_counts.groupBy("word").agg(F.sum("holders")).collect())
    *doc_freqs, n_documents = (
        totals.get(word_id, 0) for word_id in range(len(vocabulary) + 1)
    )
    return np.log((n_documents + 1) / (np.array(doc_freqs) + 0.5))


def _build_template(
    label: str,
    words: list[str],
    phrases: list[range],
    vocabulary: list[str],
    idf: np.ndarray,
) -> _Template:
    word_ids = np.array([vocabulary.index(word) for word in words])
    weights = idf[word_ids]
    rarest_first = sorted(
        (position for phrase in phrases for position in phrase),
        key=lambda i: -weights[i],
    )
    return _Template(
        label, word_ids, weights / weights.sum(), phrases, rarest_first[:INDEXED_WORDS]
    )


def _positions_by_word(words: Words, vocabulary: list[str]) -> list[np.ndarray]:
    """Return the packed positions of each vocabulary word in ascending order."""
    word_ids = words.index_in(vocabulary)
    hits = np.flatnonzero(word_ids >= 0)
    rows = np.searchsorted(words.bounds, hits, "right") - 1
    positions = (rows << POSITION_BITS) + hits - words.bounds[rows]
    counts = np.bincount(word_ids[hits], minlength=len(vocabulary))
    return np.split(
        positions[np.argsort(word_ids[hits], kind="stable")], np.cumsum(counts)[:-1]
    )


def _occurs_near(positions: np.ndarray, expected: np.ndarray, slack: int) -> np.ndarray:
    return np.searchsorted(positions, expected - slack) < np.searchsorted(
        positions, expected + slack, "right"
    )


def _match_template(
    template: _Template, positions_by_word: list[np.ndarray], slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed position of the template's rarest word in each match, along with the match scores."""
    posting_lists = [positions_by_word[word_id] for word_id in template.words]
    anchor_offset, *other_offsets = template.postings
    starts = posting_lists[anchor_offset] - anchor_offset
    for offset in other_offsets:
        starts = starts[_occurs_near(posting_lists[offset], starts + offset, slack)]
    if not len(starts):
        return starts, np.zeros(0)
    for phrase in template.phrases:
        phrase_starts = posting_lists[phrase.start]
        for step, offset in enumerate(phrase):
            phrase_starts = phrase_starts[
                _occurs_near(posting_lists[offset], phrase_starts + step, 0)
            ]
        starts = starts[
            _occurs_near(
                phrase_starts,
                starts + phrase.start,
                0 if anchor_offset in phrase else slack,
            )
        ]
    is_missing = np.array(
        [
            ~_occurs_near(positions, starts + offset, slack)
            for offset, positions in enumerate(posting_lists)
        ]
    )
    return starts + anchor_offset, 1 - template.shares @ is_missing


def _scan(
    vocabulary: list[str],
    templates: list[_Template],
    slack: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([template.label for template in templates])
    anchor_offsets = np.array([template.postings[0] for template in templates])
    lengths = np.array([len(template.words) for template in templates])
    for batch in text_slices(batches):
        words = Words(batch["text"])
        positions_by_word = _positions_by_word(words, vocabulary)
        anchors, scores = zip(
            *(
                _match_template(template, positions_by_word, slack)
                for template in templates
            )
        )
        template_ids = np.repeat(
            np.arange(len(templates)), [len(hits) for hits in anchors]
        )
        rows, positions = np.divmod(np.concatenate(anchors), 1 << POSITION_BITS)
        starts = np.maximum(positions - anchor_offsets[template_ids], 0)
        ends = np.minimum(
            positions - anchor_offsets[template_ids] + lengths[template_ids],
            words.counts[rows],
        )
        matches = pa.StructArray.from_arrays(
            [labels.take(template_ids), starts, ends - starts, np.concatenate(scores)],
            ["label", "start", "length", "score"],
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch))).astype(
            np.int32
        )
        matches_by_row = pa.ListArray.from_arrays(
            offsets, matches.take(np.lexsort((starts, rows)))
        )
        yield pa.record_batch(
            {"id": batch["id"], "n_words": words.counts, "matches": matches_by_row}
        )
