"""Ad hoc jobs that repair tables or report warehouse statistics."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger import schemas
from nightledger.functions.literals import literal
from nightledger.functions.money import total
from nightledger.functions.text import strip_string_columns
from nightledger.operators.appending import mark_first_per_key
from nightledger.operators.frames import aggregate, create_local_df, union_all
from nightledger.operators.history import merge_changes, repair_history
from nightledger.operators.periods import IS_OPEN
from nightledger.operators.skew import skew_aware_join, filter_by_keys
from nightledger.quality.histories import compare_with_sources
from nightledger.schemas import Dimension
from nightledger.storage.scratch import checkpointed, materialize_to_parquet
from nightledger.storage.tables import OverwriteTable, TransactionTable
from nightledger.storage.warehouse import Warehouse


def rebuild_transactions(
    stored: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Deduplicate by ``trans_id`` into a new table at ``path``, quarantining all other rows with a reason.

    Returns a daily reconciliation summary computed from the two written tables.
    """
    spark = stored.sparkSession
    rebuilt = TransactionTable(spark, path)
    if rebuilt.exists():
        raise ValueError(f"{path} holds a table already")
    classified = checkpointed(
        mark_first_per_key(stored, "trans_id").selectExpr(
            *stored.columns,
            "CASE WHEN trans_id IS NULL THEN 'no id' WHEN NOT is_first THEN 'duplicate' END AS reason",
        )
    )
    quarantine = OverwriteTable(spark, quarantine_path, classified.schema)
    quarantine.replace(classified.where("reason IS NOT NULL"))
    rebuilt.append(classified.where("reason IS NULL"))
    return aggregate(
        union_all([rebuilt.read(), quarantine.read()]),
        ["to_date(trans_date) AS trans_day"],
        "count_if(reason IS NULL) AS kept_rows",
        "count_if(reason = 'duplicate') AS duplicate_rows",
        "count_if(reason = 'no id') AS no_id_rows",
        f"{total('amt', where='reason IS NULL')} AS kept_amt",
    )


def repair_stored_history(
    warehouse: Warehouse, dimension: Dimension, quarantine_path: str
) -> None:
    """Repair and overwrite a dimension's history table, quarantining unusable rows with a reason."""
    table = warehouse.replaced(dimension.history_table)
    repaired, rejected = repair_history(table.read(), dimension)
    OverwriteTable(warehouse.spark, quarantine_path, rejected.schema).replace(rejected)
    table.replace(repaired)


def resync_history(
    warehouse: Warehouse, dimension: Dimension, source: DataFrame, run_time: datetime
) -> DataFrame:
    """Load the source rows that incremental extracts missed, and return all stored versions of their keys.

    The rows take effect at ``run_time`` or at the start of their key's open version, if later. Nothing is deleted.
    """
    table = warehouse.replaced(dimension.history_table)
    key = dimension.key
    history = table.read()
    stale_keys = materialize_to_parquet(
        compare_with_sources([(dimension, source, history)]).selectExpr(
            f"business_key AS {key}"
        )
    )
    versions = filter_by_keys(history, stale_keys, key)
    open_version_starts = aggregate(
        versions.where(IS_OPEN), [key], "max(effective_from) AS opened_at"
    )
    missed_rows = filter_by_keys(
        source.selectExpr(*strip_string_columns(dimension.entity)), stale_keys, key
    )
    staged = skew_aware_join(missed_rows, open_version_starts, key, "left").selectExpr(
        *dimension.columns, f"greatest({literal(run_time)}, opened_at) AS update_dt"
    )
    merged = merge_changes(
        versions, materialize_to_parquet(staged), stale_keys, dimension, run_time
    ).history
    table.replace(
        union_all([skew_aware_join(history, stale_keys, key, "left_anti"), merged])
    )
    return filter_by_keys(table.read(), stale_keys, key)


def describe_tables(
    warehouse: Warehouse, table_names: Iterable[str] = tuple(schemas.WAREHOUSE_SCHEMAS)
) -> DataFrame:
    """Return each table's ``row_count``, latest update or transaction time (``latest_dt``), and stored watermark."""
    table_names = list(table_names)
    tables = create_local_df(
        warehouse.spark,
        [(name,) for name in table_names],
        schemas.build_schema(table_name=schemas.TEXT),
    )
    row_timestamps = (
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            "true AS is_row",
            f"{_time_column(name)} AS moment",
        )
        for name in table_names
    )
    watermarks = warehouse.read(schemas.LOAD_WATERMARKS).join(
        tables, "table_name", "left_semi"
    )
    return aggregate(
        union_all([tables, watermarks, *row_timestamps]),
        ["table_name"],
        "count(is_row) AS row_count",
        "max(moment) AS latest_dt",
        "max(max_update_dt) AS max_update_dt",
    )


def count_published_rows(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows visible to plain SQL in each target table of ``database``, by effective or event date."""
    time_cols = {
        dimension.history_table: "effective_from" for dimension in schemas.DIMENSIONS
    } | {
        schemas.FACT_TRANSACTIONS: "trans_date",
        schemas.FACT_BLACKLIST: "entry_dt",
        schemas.FRAUD_REPORT: "report_dt",
    }
    return union_all(
        spark.sql(
            f"""SELECT '{name}' AS table_name, to_date({time_col}) AS row_day, count(*) AS row_count
                      FROM {database}.{name} GROUP BY row_day"""
        )
        for name, time_col in time_cols.items()
    )


def _time_column(table: str) -> str:
    columns = schemas.WAREHOUSE_SCHEMAS[table].fieldNames()
    return next(
        (name for name in ("update_dt", "trans_date") if name in columns),
        "CAST(NULL AS TIMESTAMP_NTZ)",
    )
