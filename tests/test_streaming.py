"""Streams that die after a batch has written everything, but before Spark has recorded the batch as done."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from nightledger.queries import fraud_sql, streams
from nightledger.sources.feeds import TRANSACTION_FEED
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming import alerts, ingestion, loads, reports
from nightledger.streaming.runner import Progress, start_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_drop_folder,
    list_file_names,
    get_streamed_database,
)


def test_files_are_judged_once_and_archived_only_when_stored(spark, tmp_path):
    # The bad and the empty file are made up for the test.
    files = {
        "transactions_1.txt": "h\n1\n;",
        "transactions_bad.txt": "h\n2;never",
        "transactions_empty.txt": "",
    }
    drop = make_drop_folder(spark, tmp_path, files)
    progress = Progress(tmp_path / "progress")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    audit = warehouse.streamed_files(TRANSACTION_FEED.prefix)

    def fail(rows, tag: str) -> None:
        raise OSError("the disk is full")

    with pytest.raises(StreamingQueryException, match="the disk is full"):
        ingestion.start_ingest(
            drop, TRANSACTION_FEED, audit, fail, progress
        ).awaitTermination()
    assert list_file_names(tmp_path / "drop") == sorted(files)

    make_drop_folder(spark, tmp_path, {"transactions_2.txt": "h\n1\n3\n"})
    loads.start_load(drop, TRANSACTION_FEED, warehouse, progress).awaitTermination()
    assert_same_rows(warehouse.transactions.read().select("trans_id"), [("1",), ("3",)])
    assert_same_rows(
        warehouse.rejects("stg_transactions").read().select("reason"), [("no key",)]
    )
    assert Counter(row.status for row in audit.read().collect()) == {
        "accepted": 2,
        "rejected": 2,
    }
    assert list_file_names(tmp_path / "archive") == [
        "transactions_1.txt",
        "transactions_2.txt",
    ]


@pytest.fixture(scope="module")
def power_cuts():
    """Each stream dies once, at the end of its second batch, and is started again."""
    tags_by_stream = defaultdict(list)

    def start_and_die_once(stream, progress, handle):
        tags = tags_by_stream[progress.path]

        def handle_then_die(batch, tag: str) -> None:
            handle(batch, tag)
            tags.append(tag)
            if len(tags) == 2:
                raise OSError("the power went out")

        if len(tags) == 1:
            with pytest.raises(StreamingQueryException, match="the power went out"):
                start_batches(stream, progress, handle_then_die).awaitTermination()
        elif tags:
            assert tags[0] != tags[1] == tags[2]
        return start_batches(stream, progress, handle_then_die)

    with pytest.MonkeyPatch.context() as patch:
        for module in (alerts, ingestion, reports):
            patch.setattr(module, "start_batches", start_and_die_once)
        yield


@pytest.mark.usefixtures("side_by_side")
def test_the_continuous_warehouse_ends_with_the_report_of_a_backfill(
    spark, unruly, power_cuts
):
    report = streams.stream_warehouse_load(spark, unruly)
    assert_matches_sql(
        report, get_streamed_database(unruly), fraud_sql.BACKFILLED_REPORT
    )
