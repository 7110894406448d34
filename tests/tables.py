"""Builders for test input tables, and readers for job output files.

All names, amounts and malformed lines here are synthetic.
"""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ballotlens.domain import FEATURES, SPEND_FEATURES
from ballotlens.sources.tables import inline_table, table_schema

START = datetime(2024, 9, 1, tzinfo=UTC)
UNKNOWN_CANDIDATE = 999_999
INTEGER_FEATURES = ("habitantes", "nr_partido", "eleitores", "vagas")

CATEGORIES = [
    {
        "category": code,
        "category_ord": 10 * (9 - index),
        "display_name": f"Gasto nº {index}, geral",
    }
    for index, code in enumerate(SPEND_FEATURES)
]

BALLOT_NAMES = [
    *[None, "", " ", "  Zé da Feira ", "\ttab\t"],
    *['Ana "Aninha"', '"', '""', "Rui, o Bom", "barra\\", '\\"'],
    *["duas\nlinhas", "a\r\nb", "a\rb", "\r", "\n"],
    *["#1", "NA", "null", "candidate_id", "x" * 20_000],
]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the input table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema(table_name))), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each named input table to Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def get_single_data_file(folder: Path, suffix: str = "csv") -> Path:
    """Return the path of the only data file in an output directory."""
    (path,) = folder.glob(f"*.{suffix}")
    return path


def read_report(folder: Path) -> list[dict]:
    """Read the rows of a single-file CSV report in order."""
    with get_single_data_file(folder).open(encoding="utf-8-sig", newline="") as file:
        return list(csv.DictReader(file))


def make_labelled_rows(
    spark: SparkSession, values: Iterable, labels: Iterable
) -> DataFrame:
    """Build a labelled training DataFrame, using the row index as the candidate ID."""
    records = [
        (key, int(label), list(map(float, row)))
        for key, (row, label) in enumerate(zip(values, labels))
    ]
    return inline_table(
        spark, records, "candidate_id bigint, eleito int, features array<double>"
    )


def make_expense(
    expense_id: int,
    amount: object,
    category: str | None = "diversos",
    year: int = 2024,
    **overrides: object,
) -> dict:
    """Build an expense row with defaults for unspecified fields."""
    return {
        "expense_id": expense_id,
        "candidate_id": 1,
        "election_year": year,
        "category": category,
        "amount": None if amount is None else Decimal(str(amount)),
        "spent_on": date(year, 9, 1),
        "filed_at": START,
        **overrides,
    }


def random_forest_nodes(
    rng: random.Random, n_trees: int, depth: int, features: list[int], scale: float = 1
) -> list[dict]:
    """Build unbalanced trees that split on few features, so paths reuse them. The last tree is a single leaf."""
    nodes = []

    def build_subtree(tree_id: int, node_no: int, levels: int) -> tuple[int, int]:
        if levels == 0 or (node_no > 1 and rng.random() < 0.2):
            feature = -1
            threshold = 0.0
            counts = (rng.randint(0, 9), rng.randint(1, 9))
        else:
            feature = rng.choice(features)
            threshold = rng.randint(1, 4) * scale
            counts = tuple(
                map(
                    sum,
                    zip(
                        build_subtree(tree_id, 2 * node_no, levels - 1),
                        build_subtree(tree_id, 2 * node_no + 1, levels - 1),
                    ),
                )
            )
        nodes.append(
            {
                "tree_id": tree_id,
                "node_no": node_no,
                "feature_idx": feature,
                "threshold": float(threshold),
            }
            | dict(zip(("n_lost", "n_won"), counts))
        )
        return counts

    for tree_index in range(n_trees):
        build_subtree(7 * tree_index, 1, depth if tree_index < n_trees - 1 else 0)
    return nodes


def _make_candidates(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(240):
        row = {
            "candidate_id": 2**60 + index if index % 40 == 0 else 7 * index - 100,
            "election_year": (2020, 2024, 2020, 2024, 2020, 2016, 2012)[index % 7],
            "municipality_id": rng.choice([1, 1, 1, 2, 2, 3, 4, 99, None]),
            "ballot_name": BALLOT_NAMES[index % len(BALLOT_NAMES)],
            "runs_for_mayor": rng.choice([True, False, None]),
            "declared_spend": rng.choice(
                [None, Decimal("0.01"), Decimal(rng.randint(0, 10**6)) / 100]
            ),
        }
        for name in FEATURES:
            row[name] = (
                rng.randint(0, 5000)
                if name in INTEGER_FEATURES
                else rng.uniform(-500, 5000)
            )
        row["eleito"] = int(row["total_receita"] + rng.gauss(0, 900) > 3000)
        row["eleitores"] = 5000 - row["habitantes"] + rng.randint(0, 99)
        for name in FEATURES:
            if rng.random() < 0.06:
                row[name] = (
                    None
                    if name in INTEGER_FEATURES
                    else rng.choice([None, math.nan, math.inf, -math.inf, 0.0])
                )
        row |= {"idhm": rng.choice([0.1, None]), "diversos": row["midia_propaganda"]}
        if row["municipality_id"] == 2:
            row["pib_per_capita"] = None
        if row["municipality_id"] == 3 or row["election_year"] == 2012:
            row["eleito"] = 0
        if index % 23 == 0:
            row["eleito"] = rng.choice([None, 2, -1])
        rows.append(row)
    rows[1]["municipality_id"] = 5
    return rows


def _make_expenses(rng: random.Random, candidate_ids: list[int]) -> list[dict]:
    categories = [
        *SPEND_FEATURES[:7],
        " MIDIA_propaganda  ",
        "\tapoio_politico",
        "mídia_propaganda",
        "",
        None,
        "total",
    ]
    rows = []
    for expense_id in range(600):
        year = rng.choice([2012, 2020, 2020, 2024, 2024])
        rows.append(
            make_expense(
                expense_id,
                rng.choice(
                    [None, 0, "-12.34", *[Decimal(rng.randint(1, 10**7)) / 100] * 6]
                ),
                rng.choice(categories),
                year,
                candidate_id=rng.choice(
                    [
                        None,
                        UNKNOWN_CANDIDATE,
                        *candidate_ids[:1] * 3,
                        *rng.sample(candidate_ids, 4),
                    ]
                ),
                spent_on=rng.choice(
                    [None, *[date(year, 8, 1) + timedelta(rng.randint(0, 40))] * 9]
                ),
                filed_at=START
                + timedelta(days=rng.randint(-900, 90), microseconds=expense_id),
            )
        )
    offsetting_rows = [
        make_expense(
            900 + sign,
            50 * sign,
            "aquisicoes_bens",
            2020,
            candidate_id=candidate_ids[2],
        )
        for sign in (1, -1)
    ]
    null_candidate_rows = [make_expense(950, 5, year=2008, candidate_id=None)]
    rows += [
        *offsetting_rows,
        *null_candidate_rows,
        make_expense(951, 7, "aquisicoes_bens"),
        *rows[:60],
        *rows[5:6] * 200,
    ]
    rng.shuffle(rows)
    return rows


def _make_amendments(rng: random.Random) -> list[dict]:
    rows = [
        make_expense(
            rng.choice([*range(40), *range(2000, 2010)]),
            rng.choice([None, "-3.50", rng.randint(1, 999)]),
            rng.choice([None, "Pesquisa_Eleitoral ", "comunicacao_correspondencia"]),
            rng.choice([2020, 2024, 2028]),
            candidate_id=rng.choice([None, 5]),
            filed_at=START + timedelta(weeks=rng.randint(-60, -57)),
            amendment_id=amendment_id,
            withdrawn=rng.random() < 0.3,
        )
        for amendment_id in rng.sample(range(1000), 130)
    ]
    return rows + rows[:15]


def _make_model_scores(rng: random.Random, candidates: list[dict]) -> list[dict]:
    rows = []
    for candidate in [*candidates, {"candidate_id": UNKNOWN_CANDIDATE, "eleito": 1}]:
        label_signal = 0.25 * (candidate["eleito"] == 1)
        scores = {
            "Árvore Só": rng.random() * 0.7 + label_signal,
            "Margem": round(rng.random() * 0.7 + label_signal, 1),
            "Comitê, A": 0.45
            + rng.random() * 1e-9
            + label_signal * (rng.random() < 0.9),
            "Empate": 0.5,
            "margem": rng.choice([0.0, -0.0, 1.0]),
        }
        for model, p1 in scores.items():
            margin = {
                "Margem": rng.gauss(4 * label_signal, 1),
                "Empate": 2.0,
                "margem": 1e6 + 4e3 * label_signal,
            }.get(model)
            if rng.random() < 0.9:
                rows.append(
                    {
                        "candidate_id": candidate["candidate_id"],
                        "model_name": model,
                        "cv_fold": (
                            rng.choice([0, 1, 2, 3, 4, None])
                            if model != "Empate"
                            else None
                        ),
                        "p1": (
                            p1
                            if rng.random() < 0.9
                            else rng.choice([None, math.nan, -1.0, 1.5])
                        ),
                        "margin": (
                            margin
                            if rng.random() < 0.9
                            else rng.choice([math.nan, math.inf])
                        ),
                        "scored_at": START,
                    }
                )
    return rows + rows[:100]


def _make_feature_files() -> list[dict]:
    header = "candidate_id,ballot_name,idhm,NR_PARTIDO,vagas,diversos,habitantes,eleito"
    files = {
        (1, 2020): [
            "\N{BYTE ORDER MARK}" + header,
            '1,"Rui, o ""Bom""",0.5,+13,True,,1e3,1',
            ' 002 ,x," .5 ",5.,False,NA,-2E-2,0.0',
            "",
            " ",
            header,
            "3,cut short,0.5",
            "4,x,1,1,True,NaN,1,1,too long",
            '5,"never closed,1,1,True,,1,1',
            '6,stray " quote,1,1,True,,1,1',
            '7,"closed" early,1,1,True,,1,1',
            ",no id,text,1,True,,1,1",
            "1234567890123456789,long id,text,1,True,,1,1",
            "٨,other digits,text,1,True,,1,1",
            '8,"' + 'a,""' * 20_000 + '",1,1,True,"",1,2',
        ],
        (1, 2024): [
            '"eleito", IDHM ,candidate_id,idhm,vagas,diversos,habitantes',
            '1,"0,5",9,7,1e999,0x1F,1d',
            "1e0,Infinity,9,,1,1_0,.",
        ],
        (2, 2020): ['candidate_id,"broken', "1,2"],
        (2, 2024): [header],
        (3, 2020): ["idhm,eleito", "1,1"],
        (4, 2016): [header, "1,x,1,1,1,1,1,1"],
        (5, 2020): [
            "candidate_id,idhm,vagas,diversos,eleito",
            "1,1,1,True,1",
            "2,2,2,3,0",
        ],
        (5, 2024): ["candidate_id,idhm,vagas,diversos,eleito", "3,,True,1,"],
    }
    lines = [
        {
            "delivery_id": delivery_id,
            "election_year": year,
            "line_no": line_no,
            "line_text": text,
        }
        for (delivery_id, year), file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    headerless_line = {
        "delivery_id": 6,
        "election_year": 2024,
        "line_no": 10**12,
        "line_text": "1,2",
    }
    return [*lines, headerless_line]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with nulls, NaN, infinities, duplicates, ties, constants, hot keys and orphaned rows."""
    rng = random.Random(7)
    candidates = _make_candidates(rng)
    model_kinds = {
        "Margem": "Individual",
        "Árvore Só": "Individual",
        "Empate": "Ensemble",
        "Comitê, A": "Ensemble",
        "Mudo": "Ensemble",
    }
    return {
        "candidates": candidates,
        "expenses": _make_expenses(rng, [row["candidate_id"] for row in candidates]),
        "expense_amendments": _make_amendments(rng),
        "feature_files": _make_feature_files(),
        "model_scores": _make_model_scores(rng, candidates),
        "model_registry": [
            {"model_name": name, "model_kind": kind, "model_ord": order}
            for order, (name, kind) in enumerate(model_kinds.items())
        ],
        "forest_nodes": random_forest_nodes(
            rng, n_trees=5, depth=5, features=[0, 3, 12, 17], scale=1000
        ),
        "elimination_rankings": [
            {"feature_idx": index, "ranking": max(1, index % 18 // 2 - 4)}
            for index in (-1, *range(1, 19), 2**40)
        ],
        "municipalities": [
            {
                "municipality_id": municipality_id,
                "municipality_name": "Vila",
                "state_code": state,
            }
            for municipality_id, state in enumerate(["N", "S", "L", "N", "O"], start=1)
        ],
        "spend_categories": CATEGORIES,
    }
