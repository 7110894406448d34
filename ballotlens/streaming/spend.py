"""Streaming spend aggregations over expense filings.

Filings may arrive months late and may be resent at any time, so there is no watermark: late expenses
count toward their original period, and duplicates are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    date_sub,
    element_at,
    inline,
    lit,
    struct,
    weekday,
    when,
)

from ballotlens.domain import CATCH_ALL_CATEGORY, KEY, PERIOD, SPEND_FEATURES
from ballotlens.functions.numeric import to_money, percent, ratio
from ballotlens.operators.ledger import (
    Category,
    category_sums,
    clean_category,
    clean_ledger,
)
from ballotlens.plans.inputs import read_categories
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.streaming.feeds import (
    write_stream_snapshot,
    write_stream_upsert,
    stream_table,
)


def _stream_expenses(
    spark: SparkSession, data_dir: str, also: Sequence[str], work_dir: str
) -> DataFrame:
    return stream_table(
        spark,
        data_dir,
        "expenses",
        ["expense_id", "category", "amount", *also],
        work_dir,
    )


def _running_totals(filings: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Count and sum expenses per election and category; the null-category row holds the distinct candidate count.

    Structured Streaming does not support distinct counts, so each filing is exploded into an expense fact and
    a candidate fact, and both are deduplicated in one step. That step shuffles every fact, so only expense
    facts carry the amount and the category, with the category encoded as an index into the list of codes.
    """

    def build_fact(
        id_col: str, is_expense: bool, category_index: Column, amount: Column
    ) -> Column:
        fields = {
            "fact_id": col(id_col),
            "is_expense": lit(is_expense),
            "slot": category_index,
            "amount": amount,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    codes = lit([CATCH_ALL_CATEGORY, *(category.code for category in categories)])
    category_index = array_position(codes, clean_category(categories)).cast("int")
    facts = array(
        build_fact("expense_id", True, category_index, col("amount")),
        build_fact(KEY, False, lit(0), lit(0)),
    )
    return (
        filings.where(col("amount").isNotNull())
        .select(PERIOD, inline(facts))
        .where(col("fact_id").isNotNull())
        .dropDuplicates([PERIOD, "is_expense", "fact_id"])
        .groupBy(
            PERIOD,
            when(col("is_expense"), element_at(codes, col("slot"))).alias("category"),
        )
        .agg(count("*").alias("n_facts"), F.sum("amount").alias("amount"))
    )


def _with_means_and_shares(totals: DataFrame) -> DataFrame:
    election_window = Window.partitionBy(PERIOD)
    is_candidate_count = col("category").isNull()
    n_candidates = F.sum(when(is_candidate_count, col("n_facts")).otherwise(0)).over(
        election_window
    )
    return totals.select(
        PERIOD,
        "category",
        col("n_facts").alias("n_expenses"),
        to_money(col("amount")).alias("amount"),
        n_candidates.alias("n_candidates"),
        ratio(col("amount"), n_candidates).alias("mean_amount"),
        percent(col("amount"), F.sum("amount").over(election_window)).alias("share"),
    ).where(~is_candidate_count)


def stream_spend_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain totals, shares and mean spend per candidate for each election and category."""
    work_dir = f"{settings.output(spark, 'stream_spend_totals')}/spend_totals"
    totals = _running_totals(
        _stream_expenses(spark, data_dir, [KEY, PERIOD], work_dir),
        read_categories(spark, data_dir),
    )
    return write_stream_snapshot(totals, work_dir, _with_means_and_shares)


def stream_weekly_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain weekly spend per category, assigning late filings to the week of the expense date."""
    work_dir = f"{settings.output(spark, 'stream_weekly_spend')}/weekly_spend"
    dated_expenses = _stream_expenses(
        spark, data_dir, [PERIOD, "spent_on", "filed_at"], work_dir
    ).where(col("spent_on").isNotNull())
    weekly_spend = (
        clean_ledger(dated_expenses, read_categories(spark, data_dir))
        .groupBy(
            PERIOD,
            date_sub("spent_on", weekday("spent_on")).alias("week_start"),
            "category",
        )
        .agg(
            count("*").alias("n_expenses"),
            F.sum("amount").alias("amount"),
            F.max("filed_at").alias("last_filed_at"),
        )
    )
    return write_stream_snapshot(weekly_spend, work_dir)


def stream_candidate_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each candidate's spend per category, upserting only the candidates updated in each micro-batch."""
    work_dir = f"{settings.output(spark, 'stream_candidate_spend')}/candidate_spend"
    candidate_expenses = _stream_expenses(
        spark, data_dir, [KEY, "filed_at"], work_dir
    ).where(col(KEY).isNotNull())
    spend = (
        clean_ledger(candidate_expenses, read_categories(spark, data_dir))
        .groupBy(KEY)
        .agg(
            *category_sums(SPEND_FEATURES, in_cents=True),
            count("*").alias("n_expenses"),
            F.max("filed_at").alias("last_filed_at"),
        )
    )
    return write_stream_upsert(spend, KEY, work_dir)
