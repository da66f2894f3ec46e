"""Tests for drop folder ingestion using files on disk. The malformed files are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from nightledger.plans.staging import stage_files
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import TERMINAL_FEED, TRANSACTION_FEED
from nightledger.sources.intake import IS_ACCEPTED, FeedBatch
from nightledger.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_drop_folder,
    list_file_names,
    new_session,
)
from tests.workbooks import build_workbook, build_workbook_from_xml

CSV_LINE = "007;2024-01-30 10:00:00;1046,40;K1 ;withdraw;reject;T1"
PARSED_ROW = (
    "007",
    datetime(2024, 1, 30, 10),
    "K1",
    "withdraw",
    Decimal("1046.40"),
    "reject",
    "T1",
)
MARCH_1 = datetime(2024, 3, 1)

RICH_SHEET = build_workbook_from_xml(
    '<row r="3"><c t="s"><v>0</v></c><c><v>7</v></c><c t="str"><f>A1</f><v>x</v></c><c r="F3" s="1"/></row>'
    '<row><c r="A4" s="1"/></row>',
    "<si><r><t>T</t></r><r><rPr><b/></rPr><t>9</t></r><rPh><t>tee</t></rPh></si>",
)
FILE_CASES = {
    "transactions_good.txt": (
        f"\ufeff\r\n\u00a0\r\nany header\r\n{CSV_LINE}\r\n\r\n{CSV_LINE}\r\n8;;;\t",
        "accepted",
        3,
    ),
    "transactions [headless] 5%+я.csv": (f"{CSV_LINE}\n{CSV_LINE}\n", "accepted", 1),
    "transactions_header_only.txt": ("a;b;c;d;e;f;g;h\n", "accepted", 0),
    "transactions_amount.txt": (f"h\n{CSV_LINE}\n1;;abc\n", "amt is not an amount", 0),
    "transactions_blank_date.txt": (
        "h\n1; ;5\n",
        "trans_date is not a date and time",
        0,
    ),
    "transactions_doomsday.txt": (
        "h\n1;9999-12-31 23:59:59.999\n",
        "trans_date is not a date and time",
        0,
    ),
    "transactions_long.txt": (
        f"h\n{CSV_LINE}234567890\n",
        "terminal is longer than 10 characters",
        0,
    ),
    "transactions_wide.txt": (f"h\n{CSV_LINE};\n", "a row has over 7 fields", 0),
    "transactions_zero_bytes.txt": ("", "the file is empty", 0),
    "transactions_white.txt": (" \n\t\n", "the file is empty", 0),
    "transactions_plain.gz": ("h\r\n21\r\n", "accepted", 1),
    "transactions_packed.gz": (gzip.compress(b"h\n22"), "accepted", 1),
    "transactions_cut.gz": (
        gzip.compress(b"h\n1\n" * 9_999)[:-12],
        "the file is unreadable",
        0,
    ),
    "transactions_10:30.txt": ("\ufeff\nh\n23\n", "accepted", 1),
    "transactions_return.txt": ("h\n24\r;;\n", "accepted", 1),
    "transactions_latin.txt": (b"h\xe9\n1\n", "the file is not valid UTF-8", 0),
    "transactions_latin:2.txt": (b"h\n1\n\xff", "the file is not valid UTF-8", 0),
    "terminals_10:30_01032024.xlsx": (build_workbook([["id"]]), "accepted", 0),
    "Transactions.txt": (f"h\n{CSV_LINE}\n", "ignored", 0),
    "_hidden": ("x", "ignored", 0),
    "terminals_01032024.txt": ("id\nT1\n", "ignored", 0),
    "transactions_01032024.xlsx": (build_workbook([["id"], ["1"]]), "ignored", 0),
    "terminals_a_01032024.xlsx": (
        build_workbook([["id"], [" T1", None, " ", "<a & b>"], [], [None, "POS"]]),
        "accepted",
        2,
    ),
    "terminals_b_01032024.xlsx": (RICH_SHEET, "accepted", 1),
    "terminals_old_29022024.xlsx": (
        build_workbook([["id"], ["T0"]], inline=True),
        "accepted",
        1,
    ),
    "terminals_31022024.xlsx": (
        build_workbook([["id"]]),
        "the name does not end in a real date",
        0,
    ),
    "terminals_cut_01032024.xlsx": (
        build_workbook([["id"], ["T2"]])[:-30],
        "the workbook is unreadable",
        0,
    ),
    "terminals_xml_01032024.xlsx": (
        build_workbook_from_xml('<row r="2"><c><v>1</v></c></row><row>'),
        "unreadable",
        0,
    ),
    "terminals_zero_01032024.xlsx": (b"", "the file is empty", 0),
    "passport_blacklist_01032024.xlsx": (
        build_workbook([["date"], [45350.5, "01 "], ["2024-02-01", None]]),
        "accepted",
        2,
    ),
    "passport_blacklist_text_01032024.xlsx": (
        build_workbook([["date"], ["45350", "02"]]),
        "entry_dt is not a date",
        0,
    ),
    "passport_blacklist_wide_01032024.xlsx": (
        build_workbook([["date"], [1, "03", "x"]]),
        "a row has over 2 fields",
        0,
    ),
}


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> Warehouse:
    folder = tmp_path_factory.mktemp("with space")
    warehouse = Warehouse(spark, folder / "warehouse")
    stage_files(
        make_drop_folder(
            spark, folder, {name: case[0] for name, case in FILE_CASES.items()}
        ),
        warehouse,
    )
    return warehouse


def test_audit_records_status_for_each_file(staged):
    audit = {row.file_name: row for row in staged.file_audit.read().collect()}
    assert audit.keys() == FILE_CASES.keys()
    for name, (_, status_or_reason, row_count) in FILE_CASES.items():
        if status_or_reason in ("accepted", "ignored"):
            assert (audit[name].status, audit[name].reason) == (
                status_or_reason,
                None,
            ), name
        else:
            assert (
                audit[name].status == "rejected"
                and status_or_reason in audit[name].reason
            ), name
        assert audit[name].staged_rows == row_count, name


def test_only_accepted_text_files_are_staged(staged):
    valid_file = "transactions_good.txt"
    sparse_row = ("8", None, "", None, None, None, None, valid_file)
    expected = [
        (*PARSED_ROW, valid_file),
        (*PARSED_ROW, valid_file),
        sparse_row,
        (*PARSED_ROW, "transactions [headless] 5%+я.csv"),
    ]
    for trans_id, name in enumerate(
        ["plain.gz", "packed.gz", "10:30.txt", "return.txt"], 21
    ):
        expected.append((str(trans_id), *[None] * 6, f"transactions_{name}"))
    assert_same_rows(staged.read("stg_transactions"), expected)


def test_only_accepted_workbooks_are_staged(staged):
    assert_same_rows(
        staged.read("stg_terminals").drop("file_name"),
        [
            ("T1", None, "", "<a & b>", MARCH_1),
            (None, "POS", None, None, MARCH_1),
            ("T9", "7", "x", None, MARCH_1),
            ("T0", None, None, None, datetime(2024, 2, 29)),
        ],
    )
    assert_same_rows(staged.read("stg_terminals_del"), [("T1",), ("T9",)])
    assert_same_rows(
        staged.read("stg_blacklist").drop("file_name"),
        [
            ("01", datetime(2024, 2, 28, 12), MARCH_1),
            (None, datetime(2024, 2, 1), MARCH_1),
        ],
    )


def test_large_file_is_split_across_partitions_and_only_header_is_skipped(
    spark, tmp_path
):
    session = new_session(spark, {"spark.sql.files.maxPartitionBytes": "2k"})
    content = "\n" * 3000 + "".join(f"{trans_id};;1\n" for trans_id in range(2001))
    lines_df = make_drop_folder(session, tmp_path, {"transactions.txt": content}).read(
        TRANSACTION_FEED
    )
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(
        FeedBatch(lines_df, TRANSACTION_FEED).rows().select("trans_id"),
        [(str(n),) for n in range(1, 2001)],
    )


def test_spark_reader_failure_rejects_only_affected_file(spark, tmp_path):
    valid_workbook = build_workbook([["id"], ["T1"]])
    session = new_session(
        spark, {"spark.sql.sources.binaryFile.maxLength": str(len(valid_workbook))}
    )
    files = {
        "terminals_a_01032024.xlsx": valid_workbook,
        "terminals_b_01032024.xlsx": bytes(2 * len(valid_workbook)),
    }
    batch = make_drop_folder(session, tmp_path, files).intake(TERMINAL_FEED)
    assert_same_rows(
        batch.verdicts().select("file_name", "status"),
        list(zip(files, ["accepted", "rejected"])),
    )
    assert_same_rows(batch.rows().select("terminal_id"), [("T1",)])


def test_parts_directory_is_treated_as_single_file(spark, tmp_path):
    drop_folder = make_drop_folder(
        spark,
        tmp_path,
        {
            "transactions.txt.parts/part-2": "header\n1\n",
            "transactions.txt.parts/part-10": "2\n",
            "transactions_bad.txt.parts/part-0": "header\n3\n",
            "transactions_bad.txt.parts/part-1": "4;never\n",
            "transactions_of_last_year/transactions.txt": "header\n5\n",
            "part-0": "header\n6\n",
        },
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    stage_files(drop_folder, warehouse, [TRANSACTION_FEED])
    staged_df = warehouse.read("stg_transactions").select("trans_id", "file_name")
    assert_same_rows(staged_df, [("1", "transactions.txt"), ("2", "transactions.txt")])
    drop_folder.archive(warehouse.file_audit.read().where(IS_ACCEPTED))
    assert list_file_names(tmp_path / "archive") == ["part-10", "part-2"]


def test_missing_folder_truncates_staging_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    stage_files(
        make_drop_folder(spark, tmp_path, {"transactions.txt": f"h\n{CSV_LINE}"}),
        warehouse,
        [TRANSACTION_FEED],
    )
    stage_files(
        DropFolder(spark, tmp_path / "nowhere", tmp_path / "archive"),
        warehouse,
        [TRANSACTION_FEED],
    )
    assert warehouse.read("stg_transactions").isEmpty()


def test_archive_is_idempotent_and_skips_modified_files(spark, tmp_path):
    drop_folder = make_drop_folder(
        spark, tmp_path, {"same.txt": "1", "resent.txt": "1"}
    )
    listing = drop_folder.listing()
    (tmp_path / "drop" / "resent.txt").write_text("22")
    drop_folder.archive(listing)
    drop_folder.archive(listing)
    assert (
        list_file_names(tmp_path / "drop"),
        list_file_names(tmp_path / "archive"),
    ) == (["resent.txt"], ["same.txt"])


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    pieces_df = spark.sql(
        "SELECT 'csv' file_kind, '../escaped' file_name, 1 piece_no, binary('x') content"
    )
    with pytest.raises(PySparkException, match="does not name a file inside"):
        make_drop_folder(spark, tmp_path, {}).put(pieces_df)
    assert list_file_names(tmp_path) == []
