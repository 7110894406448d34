"""DuckDB reference queries for ``plans.files``."""

from ballotlens.domain import FEATURES
from ballotlens.plans.inputs_sql import per_feature

_PARSED_LINES = """
split_lines AS (
    SELECT delivery_id, election_year, line_no,
           if(line_no = 0, regexp_replace(line_text, '^' || chr(65279), ''), line_text) || ',' AS closed,
           CASE WHEN regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)*') THEN [
               trim(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), ' ')
               FOR part IN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM feature_files
),
headers AS (
    SELECT delivery_id, election_year, [lower(field) FOR field IN fields] AS header FROM split_lines WHERE line_no = 0
),
read_lines AS (
    SELECT *, CASE
        WHEN NOT coalesce(len(fields) = len(header), false) THEN 'malformed'
        WHEN regexp_full_match(fields[list_position(header, 'candidate_id')], '[0-9]{1,18}') THEN 'ok'
        ELSE 'bad_id' END AS status
    FROM split_lines LEFT JOIN headers USING (delivery_id, election_year)
    WHERE line_no > 0 AND closed <> ','
)"""


def _extract_field(name: str) -> str:
    return f"if(status = 'ok', fields[list_position(header, {name})], NULL)"


def _parse_number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


_PARSED_FEATURE_COLUMNS = per_feature(
    _parse_number(_extract_field("'{name}'")) + " AS {name}"
)

FEATURE_FILES_LOAD = f"""WITH {_PARSED_LINES}
SELECT delivery_id, election_year, line_no, status, {_extract_field("'candidate_id'")}::BIGINT AS candidate_id, {_PARSED_FEATURE_COLUMNS},
       CASE {_parse_number(_extract_field("'eleito'"))} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS eleito
FROM read_lines"""

FEATURE_FILES_SCHEMA_CHECK = f"""WITH {_PARSED_LINES},
wanted AS (SELECT delivery_id, unnest({[*FEATURES, "eleito"]}) AS column_name FROM feature_files GROUP BY delivery_id),
texts AS (
    SELECT delivery_id, election_year, column_name, {_extract_field("column_name")} AS given
    FROM read_lines JOIN wanted USING (delivery_id)
    WHERE given NOT IN ('', 'NA', 'NaN')
),
named AS (
    SELECT delivery_id, election_year, column_name, CASE count(given)
        WHEN 0 THEN 'empty' WHEN count({_parse_number("given")}) THEN 'numeric'
        WHEN count(*) FILTER (given IN ('True', 'False')) THEN 'boolean' ELSE 'text' END AS found
    FROM headers JOIN wanted USING (delivery_id) LEFT JOIN texts USING (delivery_id, election_year, column_name)
    WHERE list_contains(header, column_name) GROUP BY delivery_id, election_year, column_name
)
SELECT *, CASE
    WHEN column_name = 'eleito' THEN if(type_2020 = 'numeric' AND type_2024 = 'numeric', 'use', 'error')
    WHEN type_2020 = 'absent' THEN 'skip' WHEN type_2024 = 'absent' THEN 'error'
    WHEN type_2020 IN ('boolean', 'text') THEN 'drop' WHEN type_2020 = 'empty' OR type_2024 = 'text' THEN 'error'
    ELSE 'use' END AS verdict
FROM (
    SELECT delivery_id, column_name,
           coalesce(max(found) FILTER (election_year = 2020), 'absent') AS type_2020,
           coalesce(max(found) FILTER (election_year = 2024), 'absent') AS type_2024
    FROM wanted LEFT JOIN named USING (delivery_id, column_name) GROUP BY delivery_id, column_name
)"""

CANDIDATES_CSV_EXPORT = f"""
SELECT * REPLACE (nullif(ballot_name, '') AS ballot_name,
                  {per_feature("if(isnan({name}::DOUBLE), NULL, {name}) AS {name}")})
FROM candidates"""
