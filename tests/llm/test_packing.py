"""Test token IDs against the reference tokenizer, and sequence packing against its bounds."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ballotlens.llm import queries, tokenizing
from ballotlens.llm.bin_genetics import Island, bin_count_lower_bound
from ballotlens.llm.packing import EvolutionConfig, pack_documents, pack_pieces
from ballotlens.llm.tokenizing import Encoder, default_tokenizer_path
from ballotlens.sources.tables import inline_table
from tests.comparing import run_sql
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns

TEXT_FRAGMENTS = [
    *"ab'sS1.<|> \n\t\r\x0b\x1c\0é×漢🙂 \u0085 ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "endoftext",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(default_tokenizer_path()), request.param)
    )
    return tokenizer, Encoder(tokenizer)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(packed, capacity):
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (end_offsets - ordered.length == ordered.offset).all()
    assert end_offsets.max() <= capacity


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_CHUNKS", 200)
        ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_evolution_beats_best_fit_decreasing_and_keeps_packings_valid():
    lengths = np.random.default_rng(1).integers(20, 101, 250)
    island = Island(lengths, 150, 5, np.random.default_rng(2))
    island.found()
    initial_bin_count = island.population[0].max() + 1
    island.evolve(150)
    assert (
        bin_count_lower_bound(lengths, 150)
        <= island.population[0].max() + 1
        < initial_bin_count
    )
    for packing in (
        *island.population,
        island.cross(island.population[-1], island.population[0]),
    ):
        bin_loads = np.bincount(packing, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 150


@pytest.mark.parametrize(
    ("lengths", "bins"), [([6, 6, 6], 3), ([5, 5], 1), ([7, 7, 7, 4, 4], 4), ([1], 1)]
)
def test_bin_count_lower_bound(lengths, bins):
    assert bin_count_lower_bound(np.array(lengths), 10) == bins


def test_packs_each_row_exactly_once_across_pools(spark):
    rng = random.Random(1)
    rows = [(index // 2, rng.randint(1, 100), 7) for index in range(3000)]
    pieces = with_clashing_columns(
        inline_table(spark, rows, "name long, length int, offset int")
    )
    packed = pack_pieces(pieces, 100, EvolutionConfig(pool_pieces=500)).toPandas()
    assert sorted(zip(packed.name, packed.length)) == sorted(row[:2] for row in rows)
    assert set(packed["item"]) == {"own item"}
    assert_contiguous_packing(packed, 100)
    assert packed.sequence_id.nunique() < 1.04 * packed.length.sum() / 100


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            inline_table(spark, [(0,), (None,), (11,), (10,)], "length int"), 10
        )


def test_packing_round_trips_token_ids_for_edge_case_rows(spark, tokenizer):
    rows = [*edge_case_rows(), (20, " a" * 63), (21, " a" * 64)]
    expected, actual = [], []
    for doc_id, text, *_ in rows:
        ids = [*encode_text(tokenizer, text), 0]
        end_offsets = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected += [
            (doc_id, i, max(end - 64, 0), ids[max(end - 64, 0) : end])
            for i, end in enumerate(end_offsets)
        ]
    for sequence in pack_documents(make_documents(spark, rows), 64).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 64
        actual += [
            (p.doc_id, p.piece, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0


def test_job_checksums_every_piece_and_uses_at_most_one_extra_sequence(
    spark, sample_dir, tokenizer
):
    ids_by_doc = {
        row["doc_id"]: [*encode_text(tokenizer, row["text"]), 0]
        for row in run_sql("FROM documents", sample_dir)
    }
    packed = queries.packed_pieces(spark, sample_dir).toPandas()
    assert packed.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in packed.itertuples():
        assert (
            zlib.crc32(
                np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
            )
            == piece.ids_crc32
        )
    assert_contiguous_packing(packed, 2048)
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 2048) + 1
