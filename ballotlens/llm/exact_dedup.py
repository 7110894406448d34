"""Exact deduplication using deterministic block ids, implemented entirely with DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the ``name`` column).
Adjacent ids are then paired and assigned new ids until each document has only one. Two documents get the same
final id only if they are byte-for-byte equal; content hashes are used only for partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from ballotlens.llm.frames import (
    document_key,
    select_canonical_documents,
    let,
    materialize,
    replicate_documents,
    text_or_empty,
)
from ballotlens.operators.joins import union_all
from ballotlens.sources.tables import inline_table

BLOCK_BYTES = 1024

# Hot keys (frequent block contents) get their ids from a broadcast lookup table to avoid partition skew.
# They are detected by sampling 1 in HOT_KEY_SAMPLING_RATE occurrences. The lookup affects partitioning, not results.
HOT_KEY_SAMPLING_RATE = 32
MIN_HOT_KEY_OCCURRENCES = 3
MAX_HOT_KEYS = 10_000


def assign_text_ids(
    documents: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(key, identity)``; identities match if and only if the texts do, treating null as empty."""
    blocks = _split_into_blocks(documents, block_bytes, id_col, text_col)
    completed_dfs = []
    while True:
        block_ids = materialize(_assign_content_ids(blocks), compact_by="key")
        text_id = struct(lit(len(completed_dfs)).alias("height"), "name")
        completed_dfs.append(
            block_ids.where(col("width") == 1).select("key", text_id.alias("identity"))
        )
        pending_df = block_ids.where(col("width") > 1)
        if pending_df.isEmpty():
            return union_all(completed_dfs)
        blocks = _pair_adjacent_blocks(pending_df)


def find_duplicates(
    documents: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(key, keep_id, group_size, kept)`` per document, keeping the largest id in each duplicate group.

    Texts are compared in full without normalization, and null is treated as empty. Null ids sort lowest. Rows with
    the same id and text count as one document. Other columns are ignored, and empty input gives empty output.
    """
    text_ids = assign_text_ids(documents, block_bytes, id_col, text_col)
    return select_canonical_documents(
        text_ids.withColumnRenamed("identity", "group"), F.max("key")
    )


def drop_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct text, as selected by ``find_duplicates``, with all columns unchanged."""
    decisions = find_duplicates(documents, id_col=id_col, text_col=text_col)
    return replicate_documents(documents, decisions, col("kept"), id_col, text_col)


def _split_into_blocks(
    documents: DataFrame, block_bytes: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(key, width, position, content)`` per block, where ``width`` is the document's block count."""
    text = text_or_empty(text_col)
    n_blocks = greatest(ceil(octet_length(text) / block_bytes), lit(1)).cast("int")
    starts = sequence(lit(1), (col("width") - 1) * block_bytes + 1, lit(block_bytes))
    blocks = let(
        col("data"),
        lambda data: transform(
            starts, lambda start: substring(data, start, block_bytes)
        ),
    )
    binary_df = documents.select(
        document_key(id_col, text_col),
        n_blocks.alias("width"),
        text.cast("binary").alias("data"),
    )
    return binary_df.select(
        "key", "width", posexplode(blocks).alias("position", "content")
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent block ids; a trailing unpaired id is paired with null."""
    is_left = col("position") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    n_blocks = shiftright(col("width") + 1, 1)
    position = shiftright("position", 1)
    return block_ids.groupBy(
        "key", n_blocks.alias("width"), position.alias("position")
    ).agg(pair.alias("content"))


def _assign_content_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block's content with its hot key id, or the row id of its first occurrence in sorted order."""
    occurrence_hash = xxhash64("key", "position")
    hot_keys = _assign_hot_key_ids(
        blocks.where(pmod(occurrence_hash, lit(HOT_KEY_SAMPLING_RATE)) == 0)
    )
    is_rare = col("listed_name").isNull()
    keyed_df = blocks.join(broadcast(hot_keys), "content", "left").withColumns(
        {
            "route": when(is_rare, xxhash64("content")).otherwise(occurrence_hash),
            "content": when(is_rare, col("content")),
        }
    )
    sorted_df = keyed_df.repartition("route").sortWithinPartitions(
        "route", "content", "key", "position"
    )
    first_row_id = F.min("place").over(Window.partitionBy("route", "content"))
    return sorted_df.withColumn("place", monotonically_increasing_id()).select(
        "key", "width", "position", coalesce("listed_name", first_row_id).alias("name")
    )


def _assign_hot_key_ids(sample_df: DataFrame) -> DataFrame:
    """Assign negative ids to the most frequent contents in the sample, up to ``MAX_HOT_KEYS``."""
    counts = (
        sample_df.groupBy("content")
        .count()
        .where(col("count") >= MIN_HOT_KEY_OCCURRENCES)
    )
    hot_keys = counts.orderBy(desc("count"), "content").limit(MAX_HOT_KEYS).collect()
    schema = StructType(
        [sample_df.schema["content"], StructField("listed_name", LongType())]
    )
    return inline_table(
        sample_df.sparkSession,
        [(row.content, -1 - rank) for rank, row in enumerate(hot_keys)],
        schema,
    )
