"""Input table schemas and readers, and a helper for building DataFrames from literal records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballotlens.domain import SPEND_FEATURES
from ballotlens.errors import SchemaError

TABLE_COLUMNS = {
    "expenses": (
        "expense_id bigint, candidate_id bigint, election_year int, category string, "
        "amount decimal(18,2), spent_on date, filed_at timestamp"
    ),
    "expense_amendments": (
        "amendment_id bigint, expense_id bigint, withdrawn boolean, candidate_id bigint, "
        "election_year int, category string, amount decimal(18,2), filed_at timestamp"
    ),
    "candidates": (
        "candidate_id bigint, election_year int, municipality_id bigint, ballot_name string, "
        "runs_for_mayor boolean, declared_spend decimal(18,2), "
        + "".join(f"{name} double, " for name in SPEND_FEATURES)
        + "idhm double, pib_per_capita double, habitantes bigint, total_receitas_brutas_ibge double, "
        "nr_partido bigint, eleitores bigint, vagas bigint, total_receita double, eleito int"
    ),
    "feature_files": "delivery_id bigint, election_year int, line_no bigint, line_text string",
    "model_scores": (
        "candidate_id bigint, model_name string, cv_fold int, p1 double, margin double, scored_at timestamp"
    ),
    "model_registry": "model_name string, model_kind string, model_ord int",
    "forest_nodes": "tree_id bigint, node_no bigint, feature_idx int, threshold double, n_lost bigint, n_won bigint",
    "elimination_rankings": "feature_idx bigint, ranking int",
    "municipalities": "municipality_id bigint, municipality_name string, state_code string",
    "spend_categories": "category string, category_ord int, display_name string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def table_schema(table: str) -> StructType:
    """Return the schema of an input table's required columns."""
    return StructType.fromDDL(TABLE_COLUMNS[table])


def validate_schema(df: DataFrame, expected_schema: StructType, source: str) -> None:
    """Raise a ``SchemaError`` listing any expected columns that are missing or have the wrong type."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table, optionally limited to ``columns``, and validate its schema."""
    expected_schema = table_schema(table)
    if columns is not None:
        expected_schema = StructType([expected_schema[name] for name in columns])
    df = spark.read.parquet(table_path(data_dir, table))
    validate_schema(df, expected_schema, table)
    return df.select(*expected_schema.names)


def inline_table(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from literal records.

    Converting via Arrow yields a local relation, which has a known size and needs no Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, schema=to_arrow_schema(schema)), schema
    )
