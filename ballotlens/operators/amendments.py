"""Apply corrections, late-arriving expenses and withdrawals, and update category totals incrementally.

Each ledger entry stores the revision of its latest amendment, and a withdrawn expense is kept as a
tombstone. This makes the result independent of how amendments are batched, ordered or replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ballotlens.domain import KEY, PERIOD
from ballotlens.functions.numeric import MONEY, to_money
from ballotlens.operators.ledger import Category, clean_category
from ballotlens.runtime import (
    checkpoint,
    get_shuffle_partitions,
    estimate_partition_count,
)

EXPENSE_VALUES = (KEY, PERIOD, "category", "amount")
_REVISION_TYPE = "struct<filed_at:timestamp, amendment_id:bigint>"


def original_entries(expenses_df: DataFrame) -> DataFrame:
    """Build one unamended ledger entry per expense, as filed, deduplicating in partitions of bounded size."""
    metadata_cols = {
        "in_ledger": lit(True),
        "withdrawn": lit(False),
        "revision": lit(None).cast(_REVISION_TYPE),
    }
    n_partitions = max(
        estimate_partition_count(expenses_df),
        get_shuffle_partitions(expenses_df.sparkSession),
    )
    partitioned_df = expenses_df.select("expense_id", *EXPENSE_VALUES).repartition(
        n_partitions, "expense_id"
    )
    return partitioned_df.dropDuplicates(["expense_id"]).withColumns(metadata_cols)


def get_latest_amendments(amendments_df: DataFrame) -> DataFrame:
    """Return the latest amendment for each expense by ``filed_at``, breaking ties by highest ``amendment_id``."""
    revision = struct("filed_at", "amendment_id")
    amendment = struct(*EXPENSE_VALUES, "withdrawn", revision.alias("revision"))
    latest_df = amendments_df.groupBy("expense_id").agg(
        max_by(amendment, revision).alias("last")
    )
    return latest_df.select("expense_id", "last.*")


def _entry_contribution() -> Column:
    """Return a struct of an entry's contribution to the totals; the amount is null if it is withdrawn."""
    return struct(
        PERIOD, "category", when(~col("withdrawn"), col("amount")).alias("amount")
    )


def changed_entries(entries_df: DataFrame, amendments_df: DataFrame) -> DataFrame:
    """Return the entries to upsert for a batch of amendments, with their previous contributions in ``replaces``.

    A bucketed semi-join first filters the ledger to the amended expenses, so no batch shuffles the ledger.
    """
    # Checkpointing drops the batch's partitioning, so the planner cannot prefer it over the ledger's bucketing.
    latest_df = checkpoint(get_latest_amendments(amendments_df))
    existing_df = entries_df.join(latest_df, "expense_id", "left_semi").select(
        "expense_id",
        "in_ledger",
        col("revision").alias("stored_revision"),
        _entry_contribution().alias("replaces"),
    )
    return (
        latest_df.join(existing_df, "expense_id", "left")
        .where(
            col("stored_revision").isNull() | (col("revision") > col("stored_revision"))
        )
        .withColumn("in_ledger", coalesce("in_ledger", lit(False)))
        .select(*entries_df.columns, "replaces")
    )


def late_entries(entries_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Return the entries to upsert for late-arriving expenses.

    ``filed`` holds the contribution as originally filed, and ``replaces`` the entry's previous contribution.
    An expense that arrives after its own amendment keeps the amended values.
    """
    new_df = original_entries(expenses_df).join(
        entries_df.where("in_ledger"), "expense_id", "left_anti"
    )
    values = struct(*EXPENSE_VALUES, "withdrawn", "revision")
    inserted_df = entries_df.where(~col("in_ledger"))
    amended_df = inserted_df.select(
        "expense_id", values.alias("amended"), _entry_contribution().alias("replaces")
    )
    return (
        new_df.join(amended_df, "expense_id", "left")
        .withColumns(
            {"current": coalesce("amended", values), "filed": _entry_contribution()}
        )
        .select("expense_id", "in_ledger", "current.*", "replaces", "filed")
    )


def current_expenses(entries_df: DataFrame) -> DataFrame:
    """Return the expenses that are not withdrawn, with their ``origin``: original, updated or inserted."""
    origin = (
        when(col("revision").isNull(), "original")
        .when(col("in_ledger"), "updated")
        .otherwise("inserted")
    )
    return entries_df.where(~col("withdrawn")).select(
        "expense_id", *EXPENSE_VALUES, origin.alias("origin")
    )


def _sum_contributions(
    contributions_df: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Count and sum contributions per election and cleaned category; a ``sign`` of -1 marks a retraction."""
    signed_amount = when(col("sign") > 0, col("amount")).otherwise(-col("amount"))
    return (
        contributions_df.where(col("amount").isNotNull())
        .groupBy(PERIOD, clean_category(categories).alias("category"))
        .agg(
            F.sum("sign").alias("n_after"),
            F.sum(signed_amount).cast(MONEY).alias("amount_after"),
        )
    )


def initial_totals(entries_df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Compute the pre-amendment count and spend per election and category, with equal before and after values."""
    totals_df = _sum_contributions(entries_df.withColumn("sign", lit(1)), categories)
    return totals_df.withColumns(
        {"n_before": col("n_after"), "amount_before": col("amount_after")}
    )


def update_totals(
    totals_df: DataFrame, changes_df: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Apply a batch of ``changed_entries`` or ``late_entries`` to the totals without rescanning the ledger."""
    signed_contributions = array(
        _entry_contribution().withField("sign", lit(1)),
        col("replaces").withField("sign", lit(-1)),
    )
    deltas_df = _sum_contributions(
        changes_df.select(inline(signed_contributions)), categories
    )
    if "filed" in changes_df.columns:
        unamended_df = initial_totals(changes_df.select("filed.*"), categories).drop(
            "n_after", "amount_after"
        )
        deltas_df = deltas_df.unionByName(unamended_df, allowMissingColumns=True)
    return (
        totals_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(PERIOD, "category")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_before", "n_after")
            ],
            *[
                to_money(F.sum(name)).alias(name)
                for name in ("amount_before", "amount_after")
            ],
        )
        .where((col("n_before") > 0) | (col("n_after") > 0))
    )


def filing_batches(amendments_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split amendments into consecutive ``filed_at`` ranges with roughly equal row counts."""
    if n_batches == 1:
        return [amendments_df]
    probabilities = [i / n_batches for i in range(1, n_batches)]
    cutoffs = amendments_df.select(
        unix_micros("filed_at").alias("time")
    ).approxQuantile("time", probabilities, 0.01)
    batches, remaining_df = [], amendments_df
    for cutoff in cutoffs:
        within_cutoff = col("filed_at") <= timestamp_micros(lit(int(cutoff)))
        batches.append(remaining_df.where(within_cutoff))
        remaining_df = amendments_df.where(~within_cutoff)
    return [*batches, remaining_df]
