"""Clean raw expense filings into a ledger and aggregate spend per candidate."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    lower,
    pmod,
    trim,
    when,
    xxhash64,
)

from ballotlens.domain import CATCH_ALL_CATEGORY, KEY, PERIOD
from ballotlens.functions.numeric import MONEY, sum_columns, to_money
from ballotlens.functions.sql_text import string_literal
from ballotlens.operators.joins import collect_small, find_hot_keys, salted_left_join
from ballotlens.runtime import estimate_partition_count

BILLION = 10**9
MAX_CATEGORIES = 200
# Number of sum aggregation buffers that use about as much memory as one ledger row.
SUMS_PER_NARROW_ROW = 2


class Category(NamedTuple):
    """A spend category with its code, report sort order and display name."""

    code: str
    order: int
    display_name: str


def list_categories(categories_df: DataFrame) -> list[Category]:
    """Collect the categories in report order. Queries inline them as literals to avoid a join."""
    rows = collect_small(
        categories_df.select("category", "category_ord", "display_name"),
        "categories",
        MAX_CATEGORIES,
    )
    return sorted((Category(*row) for row in rows), key=lambda category: category.order)


def _category_index(categories: Sequence[Category]) -> Column:
    """Return the 1-based index of a filing's category in ``categories``, or 0 if it is null or unknown."""
    codes = lit([category.code for category in categories])
    return coalesce(array_position(codes, lower(trim("category"))), lit(0)).cast("int")


def _category_code(index: Column, categories: Sequence[Category]) -> Column:
    return lit([CATCH_ALL_CATEGORY, *(category.code for category in categories)])[index]


def clean_category(categories: Sequence[Category]) -> Column:
    """Trim and lowercase ``category``, mapping null or unknown values to the catch-all category."""
    return _category_code(_category_index(categories), categories)


def clean_ledger(expenses: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Drop null amounts, deduplicate by ``expense_id`` and normalize categories. Supports streaming input.

    The category is encoded as an integer for the shuffle: rows stay narrow and fixed-width, so Spark deduplicates
    with a hash aggregate instead of a sort. That aggregate keeps nearly every input row in memory,
    so a large ledger is repartitioned first to bound the size of each task.
    """
    encoded_df = expenses.where(col("amount").isNotNull()).withColumn(
        "category", _category_index(categories)
    )
    if (
        not expenses.isStreaming
        and (n_partitions := estimate_partition_count(expenses)) > 1
    ):
        encoded_df = encoded_df.repartition(
            max(n_partitions, expenses.sparkSession.sparkContext.defaultParallelism),
            "expense_id",
        )
    return encoded_df.dropDuplicates(["expense_id"]).withColumn(
        "category", _category_code(col("category"), categories)
    )


def validate_ledger(
    expenses: DataFrame, candidates: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Deduplicate expenses and add ``n_copies``, a ``recoded`` flag for unknown categories, and a ``status``.

    The status is the first that applies of ``no_amount``, ``unknown_candidate`` and ``ok``.
    """
    passthrough_columns = [
        name for name in expenses.columns if name not in ("expense_id", "category")
    ]
    deduplicated_df = expenses.groupBy("expense_id").agg(
        *[first(name).alias(name) for name in passthrough_columns],
        first(_category_index(categories)).alias("slot"),
        count("*").alias("n_copies"),
    )
    candidate_keys = candidates.select(KEY, lit(True).alias("is_known"))
    joined_df = salted_left_join(
        deduplicated_df,
        candidate_keys,
        KEY,
        find_hot_keys(expenses, KEY),
        spread_by="expense_id",
    )
    return joined_df.select(
        "expense_id",
        *passthrough_columns,
        _category_code(col("slot"), categories).alias("category"),
        (col("slot") == 0).alias("recoded"),
        "n_copies",
        when(col("amount").isNull(), "no_amount")
        .when(col("is_known").isNull(), "unknown_candidate")
        .otherwise("ok")
        .alias("status"),
    )


def category_sums(codes: Sequence[str], in_cents: bool = False) -> list[Column]:
    """Build one sum of ``amount`` per category, aliased to its code and null if it has no expenses.

    For decimal(18,2) amounts, ``in_cents`` gives the same sums using integer buffers, which are half the size
    in a shuffle. Billions of cents and the remainder are summed separately, so nine billion amounts of any size
    can be added without overflow.
    """

    def sum_category(code: str) -> Column:
        # FILTER updates only the matching category's buffer, whereas sum(when(...)) rewrites all of them.
        filter_clause = f"filter (where category = {string_literal(code)})"
        if not in_cents:
            return expr(f"sum(amount) {filter_clause}")
        cents = "cast(amount * 100 as bigint)"
        billions = f"sum({cents} div {BILLION}) {filter_clause}"
        remainder = f"sum({cents} % {BILLION}) {filter_clause}"
        return expr(
            f"(cast({billions} as decimal(19,0)) * {BILLION} + {remainder}) * 0.01"
        )

    return [sum_category(code).cast(MONEY).alias(code) for code in codes]


def with_ledger_spend(
    candidates: DataFrame, ledger: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Add each candidate's spend per category, ``n_expenses`` and ``total_spend``.

    A ledger partition has about as many candidates as rows, so map-side aggregation would only widen the rows.
    Instead, the narrow rows are repartitioned by candidate, so each task aggregates and joins a bounded number
    of candidates. Hot keys from large campaigns are salted and aggregated in two stages to avoid skew.
    """
    n_partitions = max(
        estimate_partition_count(candidates)
        * math.ceil(len(codes) / SUMS_PER_NARROW_ROW),
        candidates.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = col(KEY).isin(find_hot_keys(ledger, KEY))
    salt = when(is_hot, pmod(xxhash64("expense_id"), lit(n_partitions))).otherwise(0)
    spend = (
        ledger.where(col(KEY).isNotNull())
        .select(KEY, "category", "amount", salt.alias("part"))
        .repartition(n_partitions, KEY, "part")
        .groupBy(KEY, "part")
        .agg(*category_sums(codes), count("*").alias("n_expenses"))
        .repartition(n_partitions, KEY)
        .groupBy(KEY)
        .agg(
            *[F.sum(code).cast(MONEY).alias(code) for code in codes],
            F.sum("n_expenses").alias("n_expenses"),
        )
    )
    totals = {
        "n_expenses": coalesce("n_expenses", lit(0)),
        "total_spend": to_money(sum_columns(to_money(col(code)) for code in codes)),
    }
    return (
        candidates.drop(*codes)
        .repartition(n_partitions, KEY)
        .join(spend, KEY, "left")
        .withColumns(totals)
    )


def with_candidate_columns(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Sum the ledger by candidate, election and category, then left-join the candidate columns.

    Aggregating before the join leaves at most a few rows per candidate, regardless of expense count.
    """
    sums = ledger.groupBy(KEY, PERIOD, "category").agg(F.sum("amount").alias("amount"))
    return sums.join(candidates, KEY, "left")
