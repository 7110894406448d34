"""Production settings shared by the standalone jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ballotlens.llm.mixing import cyclic_weights, plan_mix
from ballotlens.llm.packing import SEQUENCE_TOKENS, pack_pieces
from ballotlens.llm.tokenizing import tokenize_into_pieces
from ballotlens.llm.toxicity import CATEGORY_CUES, ToxicityModel, fit_toxicity
from ballotlens.sources.tables import table_path

PART_TURNS = 1024
SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

# Each task holds several off-heap copies of an Arrow batch, and text workloads gain nothing from the 64 MB default.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full corpus table, and apply any ``TEXT_SETTINGS`` not already set on the session."""
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier chain (insult, degradation, overall toxicity) on the labelled documents in ``data_dir``."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_toxicity(documents, labels, cues=CATEGORY_CUES)


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    return plan_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_VOLUME, MAX_REPEATS
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(documents, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
