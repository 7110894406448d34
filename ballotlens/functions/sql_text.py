"""Helpers for formatting identifiers and values in SQL expression strings.

Expressions that repeat for every feature or category are built as SQL strings, because a string needs
one JVM call where the Column API needs dozens.
"""


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite_sql(column: str, fallback: str = "null") -> str:
    """Build SQL that returns the column as a double if it is finite, and ``fallback`` otherwise."""
    value = f"double({quoted(column)})"
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"if(abs({value}) < double('Infinity'), {value}, {fallback})"
