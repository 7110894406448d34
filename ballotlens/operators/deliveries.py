"""Parse delivered CSV lines into typed columns, using each file's own header.

Input rows have ``delivery_id``, ``election_year``, ``line_no`` and ``line_text``; line 0 is the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    array_size,
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    reverse,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ballotlens.domain import KEY, LABEL, PERIOD
from ballotlens.functions.csv_text import (
    BOOLEAN_TEXTS,
    BYTE_ORDER_MARK,
    MISSING_TEXTS,
    decimal_number,
    field_text,
    identifier,
    split_fields,
)
from ballotlens.runtime import checkpoint

FILE_KEY = ["delivery_id", PERIOD]
LINES_PER_BLOCK = 20_000

# Bit flags for type inference, combined with bitwise OR over a column's header and values.
NAMED, NUMBER, BOOLEAN, TEXT = 1, 2, 4, 8


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each header's field count (``width``) and the 1-based positions of ``columns`` (``places``).

    A missing column has position 0. Both outputs are null if the header cannot be parsed.
    """
    header = regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "")
    names = transform(split_fields(header), lambda field: lower(field_text(field)))
    positions = transform(
        lit(list(columns)),
        lambda name: array_position("names", lower(name)).cast("int"),
    )
    return (
        lines.where(col("line_no") == 0)
        .select(*FILE_KEY, names.alias("names"))
        .select(
            *FILE_KEY, array_size("names").alias("width"), positions.alias("places")
        )
    )


def _join_headers(
    lines: DataFrame, headers: DataFrame, lines_per_block: int
) -> DataFrame:
    """Join non-empty data lines to their header, salting the join key by block to avoid skew from large files."""
    data_lines = lines.where(col("line_no") > 0).withColumn(
        "block", floor(col("line_no") / lines_per_block)
    )
    header_per_block = (
        data_lines.select(*FILE_KEY, "block").distinct().join(headers, FILE_KEY)
    )
    return data_lines.where(col("line_text") != "").join(
        header_per_block, [*FILE_KEY, "block"], "left"
    )


def _read_lines(
    lines: DataFrame, headers: DataFrame, lines_per_block: int
) -> DataFrame:
    """Add each line's ``fields``, candidate id (the field at ``places[0]``) and validation ``status``."""
    split_df = _join_headers(lines, headers, lines_per_block).withColumn(
        "fields", split_fields(col("line_text"))
    )
    is_well_formed = coalesce(array_size("fields") == col("width"), lit(False))
    keyed_df = split_df.withColumn(
        KEY, when(is_well_formed, identifier(_field_text_at(col("places")[0])))
    )
    status = (
        when(~is_well_formed, "malformed")
        .when(col(KEY).isNull(), "bad_id")
        .otherwise("ok")
    )
    return keyed_df.withColumn("status", status)


def _field_text_at(place: Column) -> Column:
    return field_text(get("fields", place - 1))


def parse_lines(
    lines: DataFrame, features: Sequence[str], lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse each non-empty data line into a typed row with a ``status`` of ok, malformed or bad_id.

    Only valid rows have an id, features and a label; only invalid rows keep their ``line_text``. Fields
    that are not finite decimal numbers become null, as do labels other than 0 or 1.
    """
    parsed_df = _read_lines(
        lines, _parse_headers(lines, [KEY, LABEL, *features]), lines_per_block
    )
    is_valid = col(KEY).isNotNull()
    numbers = col("numbers")
    # Use an array transform: one expression per feature generates a method too large for the JVM to compile.
    typed_df = parsed_df.withColumn(
        "numbers",
        when(is_valid, transform(transform("places", _field_text_at), decimal_number)),
    )
    return typed_df.select(
        *FILE_KEY,
        "line_no",
        "status",
        KEY,
        *[numbers[index].alias(name) for index, name in enumerate(features, start=2)],
        when(numbers[1] == 0, 0).when(numbers[1] == 1, 1).alias(LABEL),
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def column_types(
    lines: DataFrame,
    columns: Sequence[str],
    periods: Sequence[int],
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Infer ``type_<year>`` per delivery and ``column_name`` from the valid lines of each election's file.

    The inferred type is one of absent, empty, numeric, boolean or text.
    """
    headers = checkpoint(_parse_headers(lines, [KEY, *columns]))
    exploded_positions = posexplode(F.slice("places", 2, len(columns))).alias(
        "slot", "place"
    )
    text = col("text")
    type_flag = (
        when(text.isNull() | text.isin(*MISSING_TEXTS), 0)
        .when(decimal_number(text).isNotNull(), NUMBER)
        .when(text.isin(*BOOLEAN_TEXTS), BOOLEAN)
        .otherwise(TEXT)
    )
    # Null out the positions of invalid lines so they explode to no rows. A filter would parse each line twice.
    value_flags = (
        _read_lines(lines.where(col(PERIOD).isin(*periods)), headers, lines_per_block)
        .withColumn("places", when(col(KEY).isNotNull(), col("places")))
        .select(*FILE_KEY, "fields", exploded_positions)
        .withColumn("text", _field_text_at(col("place")))
        .select(*FILE_KEY, "slot", type_flag.alias("seen"))
    )
    header_flags = (
        lines.select(*FILE_KEY)
        .distinct()
        .join(headers, FILE_KEY, "left")
        .withColumn(
            "places", coalesce("places", array_repeat(lit(0), len(columns) + 1))
        )
        .select(*FILE_KEY, exploded_positions)
        .select(
            *FILE_KEY, "slot", when(col("place") > 0, NAMED).otherwise(0).alias("seen")
        )
    )

    def infer_type(period: int) -> Column:
        flags = bit_or(when(col(PERIOD) == period, col("seen")).otherwise(0))
        return (
            when(flags == 0, "absent")
            .when(flags == NAMED, "empty")
            .when(flags == NAMED | NUMBER, "numeric")
            .when(flags == NAMED | BOOLEAN, "boolean")
            .otherwise("text")
        )

    type_columns = {f"type_{period}": infer_type(period) for period in periods}
    return (
        value_flags.unionByName(header_flags)
        .groupBy("delivery_id", "slot")
        .agg(*[column.alias(name) for name, column in type_columns.items()])
        .select(
            "delivery_id",
            lit(list(columns))[col("slot")].alias("column_name"),
            *type_columns,
        )
    )


def with_column_actions(
    types_df: DataFrame, train_period: int, test_period: int
) -> DataFrame:
    """Add each column's action (use, skip, drop or error) to the ``column_types`` output as ``verdict``."""
    train_type = col(f"type_{train_period}")
    test_type = col(f"type_{test_period}")
    label_action = when(
        (train_type == "numeric") & (test_type == "numeric"), "use"
    ).otherwise("error")
    feature_action = (
        when(train_type == "absent", "skip")
        .when(test_type == "absent", "error")
        .when(train_type.isin("boolean", "text"), "drop")
        .when((train_type == "empty") | (test_type == "text"), "error")
        .otherwise("use")
    )
    return types_df.withColumn(
        "verdict",
        when(col("column_name") == LABEL, label_action).otherwise(feature_action),
    )


def _to_bitmask(conditions: Column) -> Column:
    """Pack an array of up to 63 booleans into a long, with the first element as the least significant bit."""
    return aggregate(
        reverse(conditions),
        lit(0).cast("long"),
        lambda acc, flag: 2 * acc + flag.cast("long"),
    )


def labelled_records(
    lines: DataFrame, features: Sequence[str], lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return typed records for the valid lines whose label is 0 or 1.

    Bit i is set in ``numbers`` if feature i is numeric, and in ``texts`` if it is neither numeric nor missing.
    """
    parsed_df = _read_lines(
        lines, _parse_headers(lines, [KEY, LABEL, *features]), lines_per_block
    )
    fields = when(
        col(KEY).isNotNull(),
        transform(F.slice("places", 2, len(features) + 1), _field_text_at),
    )
    typed_df = parsed_df.withColumn("fields", fields).withColumn(
        "values", transform("fields", decimal_number)
    )
    texts, values = (F.slice(name, 2, len(features)) for name in ("fields", "values"))
    is_text = zip_with(
        texts,
        values,
        lambda text, value: value.isNull()
        & ~coalesce(text, lit("")).isin(*MISSING_TEXTS),
    )
    # Checkpoint before filtering; otherwise predicate pushdown would parse every line a second time.
    records = checkpoint(
        typed_df.select(
            *FILE_KEY,
            "line_no",
            KEY,
            when(col("values")[0] == 0, 0).when(col("values")[0] == 1, 1).alias(LABEL),
            *[
                col("values")[index].alias(name)
                for index, name in enumerate(features, start=1)
            ],
            _to_bitmask(transform(values, lambda value: value.isNotNull())).alias(
                "numbers"
            ),
            _to_bitmask(is_text).alias("texts"),
        )
    )
    return records.where(col(LABEL).isNotNull())


def summarize_files(
    lines: DataFrame, records: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each file's row, column, record and winner counts, with bitmasks of feature presence and value types."""
    row_counts = lines.groupBy(*FILE_KEY).agg(
        count_if((col("line_no") > 0) & (col("line_text") != "")).alias("n_rows")
    )
    present_mask = _to_bitmask(transform("places", lambda place: place > 0))
    headers = _parse_headers(lines, features).select(
        *FILE_KEY, col("width").alias("n_columns"), present_mask.alias("named")
    )
    record_stats = records.groupBy(*FILE_KEY).agg(
        count("*").alias("n_records"),
        F.sum(LABEL).alias("n_won"),
        *[bit_or(name).alias(name) for name in ("numbers", "texts")],
    )
    return (
        row_counts.join(headers, FILE_KEY, "left")
        .join(record_stats, FILE_KEY, "left")
        .fillna(0)
    )


def validate_deliveries(
    file_stats: DataFrame, features: Sequence[str], train_period: int, test_period: int
) -> DataFrame:
    """Validate each delivery in the ``summarize_files`` output.

    Returns record counts, the kept, absent and dropped features, and a rejection ``reason`` (null if valid).
    ``kept`` is a bitmask of the features that are present and numeric in the training file.
    """

    def get_stat(period: int, name: str) -> Column:
        return zeroifnull(F.max(when(col(PERIOD) == period, col(name))))

    def format_feature_names(mask: Column) -> Column:
        return concat_ws(
            ", ",
            *[
                when(bit_get(mask, lit(bit)) == 1, name)
                for bit, name in enumerate(features)
            ],
        )

    def clear_bits(bits: Column, mask: Column) -> Column:
        return bits.bitwiseAND(bitwise_not(mask))

    train_stat = partial(get_stat, train_period)
    test_stat = partial(get_stat, test_period)
    usable_mask = clear_bits(train_stat("named"), train_stat("texts"))
    delivery_stats = file_stats.groupBy("delivery_id").agg(
        train_stat("n_records").alias("n_train"),
        test_stat("n_records").alias("n_test"),
        train_stat("n_won").alias("n_won"),
        usable_mask.alias("kept"),
        bitwise_not(train_stat("named")).alias("absent"),
        train_stat("texts").alias("dropped"),
        clear_bits(train_stat("named"), test_stat("named")).alias("lacking"),
        clear_bits(usable_mask, train_stat("numbers")).alias("valueless"),
        usable_mask.bitwiseAND(test_stat("texts")).alias("unreadable"),
    )
    reason = (
        when(
            (col("n_won") == 0) | (col("n_won") == col("n_train")),
            "training lacks a class",
        )
        .when(col("n_test") == 0, "no test records")
        .when(col("kept") == 0, "no usable feature")
    )
    error_messages = {
        "lacking": "absent in test",
        "valueless": "no training value",
        "unreadable": "not numeric in test",
    }
    for name, message in error_messages.items():
        reason = reason.when(
            col(name) != 0, concat(lit(f"{message}: "), format_feature_names(col(name)))
        )
    feature_lists = [
        format_feature_names(col(name)).alias(name) for name in ("absent", "dropped")
    ]
    return delivery_stats.select(
        "delivery_id",
        "n_train",
        "n_test",
        "kept",
        *feature_lists,
        reason.alias("reason"),
    )
