"""Spend by category: totals, comparisons between two elections, and derived metrics.

Only ``category_totals`` and ``approx_category_totals`` scan the ledger. The other functions operate
on a few rows per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from ballotlens.domain import KEY, PERIOD
from ballotlens.functions.formatting import format_money, format_percent
from ballotlens.functions.numeric import (
    MONEY,
    sum_columns,
    to_money,
    percent,
    ratio,
    round_half_even,
)
from ballotlens.functions.sql_text import quoted
from ballotlens.operators.ledger import Category

# Code and display name of the row that sums all categories.
TOTAL = "total"
TOTAL_DISPLAY_NAME = "TOTAL GERAL"

REPORT_ORDER = ("is_total", "category_ord")

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def category_totals(
    ledger: DataFrame,
    categories: Sequence[Category],
    periods: Sequence[int] = (),
    by: Sequence[str] = (),
    count_candidates: bool = True,
) -> DataFrame:
    """Aggregate the ledger in one pass into one row per category, plus a total row, for each group.

    Each row has its ``amount``, the group's ``total`` and the group's distinct count of ``candidates``.
    With ``periods``, these columns are pivoted by election, e.g. ``amount_2020``.
    """
    group_cols = [*by, PERIOD] if periods else list(by)
    dimensions = ["category", KEY] if count_candidates else ["category"]
    subtotals = (
        ledger.groupingSets(
            [[*group_cols, dimension] for dimension in dimensions],
            *group_cols,
            *dimensions,
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "place",
            array_position(
                lit([category.code for category in categories]), col("category")
            ),
        )
    )

    period_filters = {f"_{period}": f"{PERIOD} = {period:d}" for period in periods} or {
        "": "true"
    }
    category_filters = [
        f"place = {position}" for position, _ in enumerate(categories, start=1)
    ] + ["category is not null"]
    aggregates, measures = [], []
    for suffix, in_period in period_filters.items():
        amounts = ", ".join(
            f"coalesce(sum(amount) filter (where {in_period} and {in_category}), 0)"
            for in_category in category_filters
        )
        aggregates.append(
            f"cast(array({amounts}) as array<{MONEY}>) as amounts{suffix}"
        )
        measures += [
            f"amounts{suffix}[slot] as amount{suffix}",
            f"element_at(amounts{suffix}, -1) as total{suffix}",
        ]
        if count_candidates:
            aggregates.append(
                f"count({KEY}) filter (where {in_period}) as candidates{suffix}"
            )
            measures.append(f"candidates{suffix}")

    return (
        subtotals.groupBy(*by)
        .agg(*map(F.expr, aggregates))
        .select("*", posexplode(_row_labels(categories)).alias("slot", "labels"))
        .selectExpr(*map(quoted, by), "labels.*", *measures)
    )


def _row_labels(categories: Sequence[Category]) -> Column:
    labels = [(*category, False) for category in categories] + [
        (TOTAL, None, TOTAL_DISPLAY_NAME, True)
    ]
    label_type = "array<struct<category:string, category_ord:int, display_name:string, is_total:boolean>>"
    return array(*[struct(*map(lit, label)) for label in labels]).cast(label_type)


def with_declared_totals(
    totals: DataFrame, declared_totals: Mapping[int, Decimal]
) -> DataFrame:
    """Override computed totals with ``declared_totals``, in the total row and as the denominator for shares."""
    overrides = {}
    for period, amount in declared_totals.items():
        total = lit(amount).cast(MONEY)
        overrides[f"total_{period}"] = total
        overrides[f"amount_{period}"] = when(col("is_total"), total).otherwise(
            col(f"amount_{period}")
        )
    return totals.withColumns(overrides)


def with_candidate_means(totals: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Add ``mean_<year>``, spend averaged over all of the election's candidates, not only those in the category."""
    return totals.withColumns(
        {
            f"mean_{period}": ratio(
                col(f"amount_{period}"), col(f"candidates_{period}")
            )
            for period in periods
        }
    )


def with_shares(totals: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Add ``share_<year>``, the percentage of the election's total, rounded to two decimal places."""
    return totals.withColumns(
        {
            f"share_{period}": round_half_even(
                percent(col(f"amount_{period}"), col(f"total_{period}")), 2
            )
            for period in periods
        }
    )


def with_growth(totals: DataFrame, base: int, current: int) -> DataFrame:
    """Add ``growth_abs`` and ``growth_pct`` (two decimal places; null if the base election has no spend)."""
    base_amount = col(f"amount_{base}")
    growth = col(f"amount_{current}") - base_amount
    return totals.withColumns(
        {
            "growth_abs": growth.cast(MONEY),
            "growth_pct": round_half_even(percent(growth, base_amount), 2),
        }
    )


def compare_elections(totals: DataFrame, base: int, current: int) -> DataFrame:
    """Add means, shares and growth to the ``category_totals`` of two elections."""
    periods = (base, current)
    return with_growth(
        with_shares(with_candidate_means(totals, periods), periods), base, current
    )


def comparison_columns(base: int, current: int) -> list[str]:
    """List the measure columns of an election comparison in report order."""
    measures = ("amount", "candidates", "mean", "share")
    return [
        f"{measure}_{period}" for measure in measures for period in (base, current)
    ] + ["growth_abs", "growth_pct"]


def filter_detail_rows(report: DataFrame) -> DataFrame:
    """Return the category rows, excluding the total row."""
    return report.where(~col("is_total"))


def unpivot_by_election(totals: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Unpivot each row into one row per election, with that election's ``amount`` and ``total``."""
    election_structs = [
        struct(
            lit(period).alias(PERIOD),
            col(f"amount_{period}").alias("amount"),
            col(f"total_{period}").alias("total"),
        )
        for period in periods
    ]
    return totals.select("*", inline(array(*election_structs)))


def _extreme_category_aggregates(
    name_col: str, base: int, current: int
) -> dict[str, Column]:
    """Build aggregates that select the categories with the highest and lowest growth and the top shares.

    Nulls are ignored and ties are broken by report order.
    """

    def argmin(value: Column) -> Column:
        is_eligible = ~col("is_total") & value.isNotNull()
        return min_by(name_col, when(is_eligible, struct(value, "category_ord")))

    return {
        "highest_growth": argmin(-col("growth_pct")),
        "lowest_growth": argmin(col("growth_pct")),
        f"top_share_{base}": argmin(-col(f"share_{base}")),
        f"top_share_{current}": argmin(-col(f"share_{current}")),
    }


def extreme_categories(
    report: DataFrame, base: int, current: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's categories with the highest and lowest growth and the top share in each election."""
    return report.groupBy(*by).agg(
        *[
            expr.alias(name)
            for name, expr in _extreme_category_aggregates(
                "category", base, current
            ).items()
        ]
    )


def summarize(report: DataFrame, base: int, current: int) -> DataFrame:
    """Return a comparison's 13 formatted summary metrics as ``ordinal``, ``metric`` and ``metric_value``."""

    def get_total(measure: str) -> Column:
        return F.max(when(col("is_total"), col(measure)))

    extremes = _extreme_category_aggregates("display_name", base, current)
    metrics = {
        f"Gasto total em {base}": format_money(get_total(f"amount_{base}")),
        f"Gasto total em {current}": format_money(get_total(f"amount_{current}")),
        "Variação do gasto total": format_money(get_total("growth_abs")),
        "Variação percentual do gasto total": format_percent(get_total("growth_pct")),
        f"Candidatos em {base}": get_total(f"candidates_{base}").cast("string"),
        f"Candidatos em {current}": get_total(f"candidates_{current}").cast("string"),
        f"Gasto médio por candidato em {base}": format_money(get_total(f"mean_{base}")),
        f"Gasto médio por candidato em {current}": format_money(
            get_total(f"mean_{current}")
        ),
        "Variação do gasto médio": format_money(
            get_total(f"mean_{current}") - get_total(f"mean_{base}")
        ),
        "Categoria que mais cresceu": extremes["highest_growth"],
        "Categoria que menos cresceu": extremes["lowest_growth"],
        f"Maior categoria em {base}": extremes[f"top_share_{base}"],
        f"Maior categoria em {current}": extremes[f"top_share_{current}"],
    }
    return (
        report.agg(array(*metrics.values()).alias("figures"))
        .select(posexplode("figures").alias("slot", "metric_value"))
        .select(
            (col("slot") + 1).alias("ordinal"),
            lit(list(metrics))[col("slot")].alias("metric"),
            "metric_value",
        )
    )


def chart_series(report: DataFrame, base: int, current: int) -> DataFrame:
    """Return one row per category and election with spend in millions, growth and a positive-growth flag."""
    return unpivot_by_election(filter_detail_rows(report), (base, current)).select(
        "category",
        PERIOD,
        "display_name",
        "category_ord",
        (col("amount").cast("double") / 1e6).alias("amount_millions"),
        "growth_pct",
        coalesce(col("growth_pct") > 0, lit(False)).alias("is_up"),
    )


def format_report(report: DataFrame, base: int, current: int) -> DataFrame:
    """Format a comparison's measures as display strings: whole reais, percentages and plain counts."""

    def format_measure(measure: str) -> Column:
        if measure.startswith("candidates"):
            return col(measure).cast("string")
        return (
            format_percent
            if measure.startswith(("share", "growth_pct"))
            else format_money
        )(col(measure))

    return report.withColumns(
        {
            measure: format_measure(measure)
            for measure in comparison_columns(base, current)
        }
    )


def with_election_growth(totals: DataFrame) -> DataFrame:
    """Compute each category's growth since the previous election from ``category_totals`` grouped by election."""
    window = Window.partitionBy("category").orderBy(PERIOD)
    previous_amount = lag("amount").over(window)
    return totals.withColumn(
        "mean_amount", ratio(col("amount"), col("candidates"))
    ).select(
        PERIOD,
        "category",
        "amount",
        "mean_amount",
        lag(PERIOD).over(window).alias("previous_year"),
        (col("amount") - previous_amount).cast(MONEY).alias("growth_abs"),
        percent(col("amount") - previous_amount, previous_amount).alias("growth_pct"),
        (col("mean_amount") - lag("mean_amount").over(window)).alias("mean_growth"),
    )


def reconcile_declared_spend(
    totals: DataFrame, candidates: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Compute category spend as a share of declared spend, and the unitemized ``gap``, per election."""
    declared_totals = (
        candidates.where(col(PERIOD).isin(*periods))
        .groupBy(PERIOD)
        .agg(F.sum("declared_spend").alias("declared"), count("*").alias("roster_size"))
    )
    declared_amount = to_money(col("declared"))
    n_candidates = coalesce("roster_size", lit(0))
    amount = when(col("is_total"), declared_amount).otherwise(col("amount"))
    return (
        unpivot_by_election(totals, periods)
        .join(declared_totals, PERIOD, "left")
        .select(
            PERIOD,
            "category",
            amount.alias("amount"),
            n_candidates.alias("n_candidates"),
            ratio(amount, n_candidates).alias("mean_amount"),
            round_half_even(percent(amount, declared_amount), 2).alias("share"),
            when(col("is_total"), declared_amount - col("total"))
            .cast(MONEY)
            .alias("gap"),
        )
    )


def spend_by_group(
    candidate_spend: DataFrame, category_codes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the spender count, amount, mean per candidate and share for each candidate group and category.

    ``candidate_spend`` has one row per candidate and one column per category, null if there are no expenses.
    """
    category_aggs = [
        struct(
            lit(code).alias("category"),
            count(code).alias("n_spenders"),
            to_money(F.sum(code)).alias("amount"),
        )
        for code in category_codes
    ]
    group_totals = candidate_spend.groupBy(*by).agg(
        count("*").alias("n_candidates"),
        sum_columns(to_money(F.sum(code)) for code in category_codes).alias("total"),
        array(*category_aggs).alias("categories"),
    )
    return group_totals.select("*", inline("categories")).select(
        *by,
        "category",
        "n_candidates",
        "n_spenders",
        "amount",
        ratio(col("amount"), col("n_candidates")).alias("mean_amount"),
        percent(col("amount"), col("total")).alias("share"),
    )


def approx_category_totals(ledger: DataFrame) -> DataFrame:
    """Compute exact spend and an approximate distinct count of spenders per election, by category and in total.

    HyperLogLog sketches are shuffled instead of candidate IDs, and the total row merges the category sketches.
    """
    subtotals = ledger.groupBy(PERIOD, "category").agg(
        F.sum("amount").alias("amount"),
        hll_sketch_agg(KEY, SKETCH_BITS).alias("spenders"),
    )
    return (
        subtotals.groupingSets([[PERIOD, "category"], [PERIOD]], PERIOD, "category")
        .agg(
            to_money(F.sum("amount")).alias("amount"),
            hll_sketch_estimate(hll_union_agg("spenders")).alias("approx_candidates"),
        )
        .withColumn("category", coalesce("category", lit(TOTAL)))
        .withColumn("mean_amount", ratio(col("amount"), col("approx_candidates")))
    )
