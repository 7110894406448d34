"""Queries that apply each operator, with production settings, to a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from ballotlens.llm.chat_format import format_finished_turns
from ballotlens.llm.embedding_dedup import find_similar_vectors
from ballotlens.llm.exact_dedup import find_duplicates
from ballotlens.llm.frames import document_key, text_or_empty
from ballotlens.llm.html_extraction import extract_main_text
from ballotlens.llm.license_notices import FAMILY_NAMES
from ballotlens.llm.license_scan import scan_licenses
from ballotlens.llm.near_dedup import find_near_duplicates
from ballotlens.llm.packing import pack_documents
from ballotlens.llm.recipe import (
    PART_TURNS,
    SHARDS,
    build_mix_plan,
    build_packing_manifest,
    read_corpus_table,
    train_toxicity_model,
)
from ballotlens.llm.sharding import assign_shards
from ballotlens.llm.toxicity import score_toxicity


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93 and keep the first per connected component."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation for training in parts of 1,024 turns, with a loss mask over assistant messages."""
    return format_finished_turns(
        read_corpus_table(spark, data_dir, "conversations"), part_turns=PART_TURNS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2,048-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed 2,048-token sequences, including their token ids."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group. The smallest id identifies the group and is the one kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).select(
        _doc_id(),
        col("keep_id").alias("class_id"),
        col("group_size").alias("class_size"),
        "kept",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, with a text checksum for auditing."""
    documents = read_corpus_table(spark, data_dir, "documents")
    checksums = documents.select(
        document_key("doc_id", "text"),
        sha2(text_or_empty("text"), 256).alias("text_sha256"),
    )
    dedup_results = find_duplicates(documents).join(checksums.distinct(), "key")
    return dedup_results.select(
        _doc_id(), "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a source mix sized at 150% of the corpus."""
    plan = build_mix_plan(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = col("copies") * col("size")
    return plan.select(
        _doc_id(),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def build_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license notices. The base columns count only matches of license family names."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    families = [notice.label for notice in FAMILY_NAMES]
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["label"].isin(families))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, with a checksum of its text."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and score all documents."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    # Scores are about 1% of the input size, so rebalance to avoid writing a small file per task.
    return scores.hint("rebalance", "doc_id")


def _doc_id() -> Column:
    return col("key.id").alias("doc_id")


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(array_sort(array_distinct(labels_col)), ",")
