"""Tests for tokenization kernels, connected components and tiling against reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ballotlens.llm.graph import component_roots
from ballotlens.llm.tiles import TILE, assign_tiles, tile_pairs
from ballotlens.llm.words import Words, fold_unicode, text_slices
from ballotlens.sources.tables import inline_table
from tests.llm.corpus import connected_component_labels


@given(st.lists(st.text(alphabet="aaaaAb9 .\n\0éÉ漢", max_size=60), max_size=6))
def test_tokenization_matches_regex(texts):
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
        for text in texts
    ]
    all_words = [word for words in expected for word in words]
    vocabulary = sorted(set(all_words))
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])

    assert words.counts.tolist() == list(map(len, expected))
    assert [vocabulary[index] for index in words.index_in(vocabulary)] == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_fold_unicode_lowercases_and_replaces_punctuation_with_spaces():
    assert fold_unicode(pa.array(["“ÉTÉ”—Ñu"])).to_pylist() == [" été  ñu"]


def test_text_slices_preserve_all_rows_in_order():
    batch = pa.record_batch({"text": ["", "a" * 50, "b", "", "c" * 9, "d"]})
    slices = list(text_slices([batch, batch[:0]], size=10))
    assert (
        pa.Table.from_batches(slices)["text"].to_pylist() == batch["text"].to_pylist()
    )
    assert len(slices) == 3


@pytest.mark.parametrize("shape", ["none", "chains and stars"])
def test_connected_components_match_reference(spark, shape):
    rng = random.Random(1)
    edges = [(7, 7)]
    if shape != "none":
        edges += [*pairwise(rng.sample(range(100), 100)), *pairwise(range(200, 240))]
        edges += [(999, leaf) for leaf in range(300, 400)] * 2
    expected = connected_component_labels(range(1000), edges)
    roots = dict(
        component_roots(inline_table(spark, edges, "a long, b long")).collect()
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_tiling_emits_cross_group_pairs_once_and_scales_linearly_for_large_group(spark):
    members = [(0, node, -1 if node < 300 else node // 2, 1) for node in range(315)]
    members += [(1, node, node, 1) for node in range(35)] + [
        (2, node, -1, 1) for node in range(50)
    ]
    tiles = assign_tiles(
        inline_table(spark, members, "bucket long, node long, clan long, load long"), 10
    ).toPandas()

    pair_counts = Counter()
    for (bucket, *_), tile in tiles.groupby(list(TILE)):
        left, right, pair_mask = tile_pairs(pa.Table.from_pandas(tile))
        nodes = tile.node.to_numpy()
        pair_counts.update(
            (bucket, *sorted((nodes[left[i]], nodes[right[j]])))
            for i, j in zip(*pair_mask.nonzero())
        )
    assert pair_counts == Counter(
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    )
    assert (tiles.clan == -1).sum() == 2 * 300
    assert tiles.groupby(list(TILE)).size().max() < 40
