"""DuckDB SQL equivalents of the staging queries, used to validate the Spark jobs."""

from __future__ import annotations

from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, TEXT, Dimension

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x1c-\x1f\x{85}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def watermark_sql(table: str) -> str:
    return f"(SELECT coalesce(max(max_update_dt), TIMESTAMP '1899-01-01') FROM load_marks WHERE table_name = '{table}')"


def cleaned_source_sql(dimension: Dimension) -> str:
    columns = (
        (
            f"{strip_sql(field.name)} AS {field.name}"
            if field.dataType == TEXT
            else field.name
        )
        for field in dimension.entity
    )
    return f"SELECT {', '.join(columns)}, coalesce(update_dt, create_dt) AS changed_at FROM {dimension.source_table}"


def changed_rows_sql(dimension: Dimension) -> str:
    return f"""
SELECT * EXCLUDE (changed_at), date_trunc('second', changed_at + INTERVAL 500 MILLISECOND) AS update_dt
FROM ({cleaned_source_sql(dimension)})
WHERE changed_at > {watermark_sql(dimension.history_table)}"""


CHANGED_CLIENTS = changed_rows_sql(CLIENTS)
CHANGED_ACCOUNTS = changed_rows_sql(ACCOUNTS)
CHANGED_CARDS = changed_rows_sql(CARDS)

_LINES = f"""
SELECT file_name,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       [CASE WHEN field IN ('', '""') THEN NULL
             WHEN field LIKE '"%"' THEN {strip_sql('''replace(field[2:-2], '""', '"')''')}
             ELSE {strip_sql("field")} END
        FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
FROM drop_lines
WHERE starts_with(file_name, 'transaction') AND {strip_sql("line")} <> ''"""


def _typed(lines_sql: str) -> str:
    """Build SQL that casts ``fields`` to typed columns. The fields must be in the standard column order."""
    return rf"""
SELECT *, list_count(fields[1:7]) - list_count(
    [trans_id, trans_date::VARCHAR, amt::VARCHAR, card_num, oper_type, oper_result, terminal]) AS bad_values
FROM (
    SELECT if(length(fields[1]) <= 20, fields[1], NULL) AS trans_id,
           if(regexp_full_match(fields[2], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?'),
              try_strptime(fields[2][1:19], '%Y-%m-%d %H:%M:%S') + to_seconds((fields[2][21:21] >= '5')::INT),
              NULL) AS trans_date,
           if(length(fields[4]) <= 20, fields[4], NULL) AS card_num,
           if(length(fields[5]) <= 20, fields[5], NULL) AS oper_type,
           if(regexp_full_match(fields[3], '-?\d{{1,15}}([.,]\d+)?'),
              try_cast(replace(fields[3], ',', '.') AS DECIMAL(18, 2)), NULL) AS amt,
           if(length(fields[6]) <= 20, fields[6], NULL) AS oper_result,
           if(length(fields[7]) <= 10, fields[7], NULL) AS terminal,
           file_name, fields
    FROM ({lines_sql}))"""


STAGED_TRANSACTIONS = f"""
SELECT * EXCLUDE (fields, bad_values)
FROM ({_typed(f"SELECT * FROM ({_LINES}) WHERE NOT is_header")})
QUALIFY NOT bool_or(bad_values > 0 OR len(fields) > 7) OVER (PARTITION BY file_name)"""

_FIELDS_BY_HEADER = f"""
SELECT line.file_name,
       [line.fields[list_position(header.fields, name)] FOR name IN
        ['transaction_id', 'transaction_date', 'amount', 'card_num', 'oper_type', 'oper_result', 'terminal']] AS fields
FROM ({_LINES}) line JOIN ({_LINES}) header ON line.file_name = header.file_name
WHERE header.is_header AND NOT line.is_header"""

ALIGNED_TRANSACTIONS = f"""
SELECT * EXCLUDE (fields) REPLACE (bad_values::INT AS bad_values) FROM ({_typed(_FIELDS_BY_HEADER)})"""
