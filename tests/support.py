"""Helpers for comparing Spark results with DuckDB and building small test inputs."""

from __future__ import annotations

import io
import re
import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger import schemas
from nightledger.queries import streams_sql, warehouse_sql
from nightledger.replay.capture import CAPTURED_SCHEMAS
from nightledger.sources.drop_folder import DropFolder
from tests import workbooks

_CONNECTION_LOCK = threading.Lock()
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "integer": "int",
}
_POST_LOAD_SQL = {
    "clients_hist": warehouse_sql.MERGED_CLIENTS,
    "accounts_hist": warehouse_sql.MERGED_ACCOUNTS,
    "cards_hist": warehouse_sql.MERGED_CARDS,
    "terminals_hist": warehouse_sql.MERGED_TERMINALS,
    "fact_transactions": warehouse_sql.LOADED_TRANSACTIONS,
    "fact_blacklist": warehouse_sql.LOADED_BLACKLIST,
}
_TABLE_OVERRIDES_BY_STATE = {
    "stored": {},
    "loaded": _POST_LOAD_SQL,
    "streamed": _POST_LOAD_SQL
    | {
        "fact_transactions": f"FROM fact_transactions UNION ALL ({streams_sql.TRANSACTIONS_APPENDED_BY_FILE_DATE})",
        "fact_blacklist": f"FROM fact_blacklist UNION ALL ({streams_sql.ENTRIES_APPENDED_BY_FILE_DATE})",
    },
}


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_capture(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as a Parquet capture and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in CAPTURED_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.pop(name, []), schema), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def make_drop_folder(
    spark: SparkSession, parent: Path, files: Mapping[str, str | bytes]
) -> DropFolder:
    """Write ``files`` to ``parent/drop`` and return a ``DropFolder`` that archives to ``parent/archive``."""
    (parent / "drop").mkdir(exist_ok=True)
    for name, content in files.items():
        (parent / "drop" / name).parent.mkdir(exist_ok=True)
        (parent / "drop" / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return DropFolder(spark, parent / "drop", parent / "archive")


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.rglob("*") if path.is_file())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan whose input includes ``column``."""
    return len(
        re.findall(
            rf"^\(\d+\) Exchange\nInput .*\b{column}#",
            get_physical_plan(df),
            re.MULTILINE,
        )
    )


def _store(connection, name: str, table: pa.Table) -> None:
    connection.register("given_rows", table)
    connection.execute(f"CREATE TABLE {name} AS SELECT * FROM given_rows")


@cache
def _get_database(folder: str, state: str):
    connection = duckdb.connect()
    for name in CAPTURED_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    workbook_files = connection.sql(
        "SELECT file_name, content FROM drop_workbooks"
    ).fetchall()
    for name, parse in (
        ("stg_terminals", workbooks.terminal_rows),
        ("stg_blacklist", workbooks.blacklist_rows),
    ):
        rows = [row for file in workbook_files for row in parse(*file) or []]
        _store(connection, name, to_arrow_table(rows, schemas.STAGING_SCHEMAS[name]))
    for name, statement in _TABLE_OVERRIDES_BY_STATE[state].items():
        columns = (
            "* REPLACE (effective_to::TIMESTAMP AS effective_to)"
            if name.endswith("_hist")
            else "*"
        )
        connection.execute(
            f"CREATE OR REPLACE TABLE {name} AS SELECT {columns} FROM ({statement})"
        )
    return connection


@cache
def _get_connection(folder: str, state: str, thread: int):
    with _CONNECTION_LOCK:
        return _get_database(folder, state).cursor()


def database_of(folder: str):
    """Return a DuckDB connection to a capture's tables and both workbook feeds, parsed by :mod:`tests.workbooks`."""
    return _get_connection(folder, "stored", threading.get_ident())


def loaded_database_of(folder: str):
    """Like :func:`database_of`, but with history and fact tables in their expected state after the nightly load."""
    return _get_connection(folder, "loaded", threading.get_ident())


def get_streamed_database(folder: str):
    """Like :func:`loaded_database_of`, but with facts appended one file date at a time, as in the streaming jobs."""
    return _get_connection(folder, "streamed", threading.get_ident())


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    missing = list((expected_rows - actual_rows).elements())
    surplus = list((actual_rows - expected_rows).elements())
    if missing or surplus:
        raise AssertionError(
            f"{len(missing)} missing, such as {missing[:3]}; {len(surplus)} surplus: {surplus[:3]}"
        )


def assert_matches_sql(actual: DataFrame, connection, statement: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, which must be non-empty."""
    expected = connection.sql(statement)
    assert actual.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    rows = expected.fetchall()
    assert rows, "the data gives this query nothing to find"
    assert_same_rows(actual, rows)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type.removesuffix('[]'))}>"
    return _SPARK_TYPE_NAMES.get(duckdb_type.lower(), duckdb_type.lower())


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext but has its own SQL configuration."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
