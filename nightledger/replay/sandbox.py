"""An isolated drop folder and warehouse in shared scratch space, seeded from a capture."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from nightledger.operators.frames import union_all
from nightledger.plans.loading import load_changes, load_terminals
from nightledger.plans.nightly import Step, run_nightly_load
from nightledger.replay.capture import DROP_LINES, DROP_WORKBOOKS, Capture
from nightledger.schemas import SOURCE_DIMENSIONS, TERMINALS, Dimension
from nightledger.session import run_concurrently
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import CSV, TERMINAL_FEED, XLSX
from nightledger.storage.scratch import scratch_path
from nightledger.storage.warehouse import STORED_TABLES, Warehouse, get_seed_paths


class Sandbox:
    """A writable environment for running jobs without modifying the capture.

    The warehouse is seeded with the captured tables listed in ``stored``. All other tables and
    the drop folder start empty.
    """

    def __init__(
        self, capture: Capture, stored: Collection[str] = STORED_TABLES
    ) -> None:
        self.capture = capture
        self.spark = capture.spark
        self._root = scratch_path(self.spark, "sandbox")
        self._stored = stored

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.path("warehouse"),
            get_seed_paths(self.capture.folder, self._stored),
        )

    @property
    def drop(self) -> DropFolder:
        return DropFolder(
            self.spark, self.path("drop"), self.path("archive"), by_kind=True
        )

    def deliver_files(
        self, file_kinds: Collection[str] = (CSV, XLSX), where: str = "true"
    ) -> None:
        """Write the captured files whose ``file_name`` matches the ``where`` predicate to the drop folder."""
        self.drop.put(
            union_all(
                self.file_pieces(file_kind).where(where) for file_kind in file_kinds
            )
        )

    def file_pieces(self, file_kind: str) -> DataFrame:
        """Return the captured files of ``file_kind`` as chunks, in the schema that ``DropFolder.put`` expects."""
        table, *columns = {
            CSV: (
                DROP_LINES,
                "line_no AS piece_no",
                "CAST(concat(line, chr(10)) AS BINARY) AS content",
            ),
            XLSX: (DROP_WORKBOOKS, "1L AS piece_no", "content"),
        }[file_kind]
        return self.capture.read(table).selectExpr(
            f"'{file_kind}' AS file_kind", "file_name", *columns
        )

    def load_history(self, dimension: Dimension) -> None:
        """Run the nightly history merge for one dimension."""
        if dimension is TERMINALS:
            load_terminals(self.warehouse, self.capture.staged(TERMINAL_FEED))
        else:
            load_changes(
                self.warehouse,
                dimension,
                *self.capture.extracted(dimension),
                self.capture.run_time,
            )

    def load_source_histories(self) -> None:
        run_concurrently(
            self.spark,
            [partial(self.load_history, dimension) for dimension in SOURCE_DIMENSIONS],
        )

    def run_nightly_load(
        self, after_step: Callable[[Step], None] = lambda step: None
    ) -> list[date]:
        capture = self.capture
        return run_nightly_load(
            self.drop,
            capture.sources,
            self.warehouse,
            capture.run_time,
            after_step=after_step,
        )

    def run_nightly_load_until(self, last_step: Step) -> None:
        """Run the nightly load and simulate a crash after ``last_step``."""

        def inject_failure(step: Step) -> None:
            if step is last_step:
                raise _SimulatedFailure

        with suppress(_SimulatedFailure):
            self.run_nightly_load(inject_failure)


class _SimulatedFailure(Exception):
    """Raised to abort a run when simulating a crash."""
