"""Helpers for building test documents. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ballotlens.sources.tables import inline_table

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = "id key row size copies group kept count shard slot piece length item node label p toxic host".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough that unrelated texts share no phrases."""
    return [
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns that must not affect results."""
    df = inline_table(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CLASHING_NAMES if name not in df.columns}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    long_text = random_text(random.Random(0), 60_000)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, "naïve 漢字 🙂 text\0with odd characters", "books"),
        (4, "naïve 漢字 🙂 text\0with odd characters", "books"),
        (4, "another text under the same id", "books"),
        (None, "a text without an id", None),
        (2**62, long_text, "web"),
    ]


def connected_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
