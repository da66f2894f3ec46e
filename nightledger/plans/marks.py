"""Watermark updates that determine where the next incremental load resumes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from nightledger import schemas
from nightledger.operators.frames import aggregate, union_all
from nightledger.storage.warehouse import Warehouse

# Maps each fact staging table to its target table and watermark expression.
_FACT_WATERMARKS = {
    schemas.STG_TRANSACTIONS: (schemas.FACT_TRANSACTIONS, "to_date(trans_date)"),
    schemas.STG_BLACKLIST: (schemas.FACT_BLACKLIST, "update_dt"),
}


def advance_watermarks(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    reported_days: Collection[date],
) -> None:
    """Advance the watermarks of the report and of the targets loaded from ``staged``, which is keyed by staging table.

    Deletions are ignored: they may carry the run timestamp, and a watermark that high would skip source rows.
    """
    watermark_sources = [
        (schemas.FRAUD_REPORT, "report_dt", warehouse.report.read_days(reported_days))
    ]
    watermark_sources += [
        (*_FACT_WATERMARKS[table], df)
        for table, df in staged.items()
        if table in _FACT_WATERMARKS
    ]
    watermark_sources += [
        (
            dimension.history_table,
            "effective_from",
            warehouse.read(dimension.history_table).where("NOT deleted_flg"),
        )
        for dimension in schemas.DIMENSIONS
        if dimension.staging_table in staged
    ]
    timestamps = union_all(
        df.selectExpr(
            f"'{target}' AS table_name",
            f"CAST({watermark_expr} AS TIMESTAMP_NTZ) AS moment",
        )
        for target, watermark_expr, df in watermark_sources
    )
    warehouse.raise_marks(
        dict(aggregate(timestamps, ["table_name"], "max(moment)").collect())
    )
