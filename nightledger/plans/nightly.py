"""The nightly pipeline: stage incoming files and source changes, load histories and facts, and write the report.

Every step is idempotent. Watermarks advance and files are archived only after all data is written,
so a failed run can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime
from enum import Enum

from nightledger import schemas
from nightledger.operators.frames import collect_distinct_days
from nightledger.plans.loading import load_staged
from nightledger.plans.marks import advance_watermarks
from nightledger.plans.reporting import ReportSettings, write_report_days
from nightledger.plans.staging import refresh_staging
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.extracts import SourceSystem
from nightledger.sources.intake import IS_ACCEPTED
from nightledger.storage.scratch import scratch_scope
from nightledger.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)

_LOADED_TABLES = (
    schemas.STG_TRANSACTIONS,
    schemas.STG_BLACKLIST,
    *(dim.staging_table for dim in schemas.DIMENSIONS),
)


class Step(Enum):
    """Pipeline steps, in execution order."""

    STAGE = "staged files and source changes"
    LOAD = "merged histories and appended facts"
    REPORT = "wrote the report"
    MARK = "advanced the marks"
    ARCHIVE = "archived the loaded files"


def _log_step(step: Step) -> None:
    _log.info("nightly load: %s", step.value)


def run_nightly_load(
    drop_folder: DropFolder,
    sources: SourceSystem,
    warehouse: Warehouse,
    run_time: datetime,
    settings: ReportSettings = ReportSettings(),
    after_step: Callable[[Step], None] = _log_step,
) -> list[date]:
    """Run the nightly pipeline and return the days for which the report was written.

    ``after_step`` is called after each completed step and may raise to abort the run.
    """
    # Finish any interrupted archiving first. Otherwise, the leftover part of a terminal snapshot
    # could be mistaken for a complete one.
    if warehouse.loaded_files.exists():
        drop_folder.archive(warehouse.loaded_files.read())

    with scratch_scope(warehouse.spark):
        refresh_staging(drop_folder, sources, warehouse)
        after_step(Step.STAGE)

        load_staged(warehouse, run_time)
        after_step(Step.LOAD)

        # Report on the staged days, not the appended ones: on a rerun, the transactions are already stored.
        staged = {table: warehouse.read(table) for table in _LOADED_TABLES}
        report_days = collect_distinct_days(
            staged[schemas.STG_TRANSACTIONS], "trans_date"
        )
        write_report_days(warehouse, report_days, settings)
        after_step(Step.REPORT)

    advance_watermarks(warehouse, staged, report_days)
    warehouse.loaded_files.replace(warehouse.file_audit.read().where(IS_ACCEPTED))
    after_step(Step.MARK)

    drop_folder.archive(warehouse.loaded_files.read())
    after_step(Step.ARCHIVE)
    return report_days
