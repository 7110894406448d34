"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
Null text is treated as empty, columns other than ``doc_id``, ``text`` and ``source`` pass through unchanged, and
empty input produces empty output. See the operator docstrings for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlens.llm.exact_dedup import drop_duplicates
from ballotlens.llm.mixing import apply_mix
from ballotlens.llm.near_dedup import drop_near_duplicates
from ballotlens.llm.recipe import (
    build_mix_plan,
    build_packing_manifest,
    read_corpus_table,
    train_toxicity_model,
)
from ballotlens.llm.toxicity import drop_toxic
from ballotlens.runtime import resolve_output_folder
from ballotlens.sources.parquet_tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id for each text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to reach the target source weights. Upsampled rows keep their id."""
    return apply_mix(docs, build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated rows, into training sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is written under its stage name in ``output_dir`` (default: a new folder in the shared directory).
    """
    output_root = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
