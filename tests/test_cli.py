from __future__ import annotations

from datetime import date, datetime

from nightledger.cli import main
from nightledger.replay.capture import Capture
from nightledger.schemas import OPEN_END
from nightledger.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_drop_folder,
    list_file_names,
    write_capture,
)

CREATED_AT = datetime(2024, 1, 1)


def test_nightly_without_drop_folder_then_watch_and_backfill(spark, tmp_path, capsys):
    sources = write_capture(
        tmp_path / "sources",
        source_cards=[("K", "A", CREATED_AT, None)],
        source_accounts=[("A", date(2024, 1, 31), "C", CREATED_AT, None)],
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse_args = ["--warehouse", warehouse.root]
    folder_args = ["--drop", f"{tmp_path}/drop", "--archive", f"{tmp_path}/archive"]

    main(["nightly", *warehouse_args, *folder_args, "--sources", sources], spark)
    assert_same_rows(
        warehouse.read("cards_hist"), [("K", "A", CREATED_AT, OPEN_END, False)]
    )
    assert warehouse.report.read().isEmpty()

    make_drop_folder(
        spark, tmp_path, {"transactions.txt": "header\n1;2024-02-01 10:00:00;5;K\n"}
    )
    main(["watch", *warehouse_args, *folder_args, "--feed", "transaction"], spark)
    main(["backfill", *warehouse_args], spark)
    assert_same_rows(
        warehouse.report.read().select("event_type"), [("outdated contract",)]
    )
    assert list_file_names(tmp_path / "archive") == ["transactions.txt"]

    main(["tidy", *warehouse_args], spark)
    main(["status", *warehouse_args], spark)
    assert "|fact_transactions|1 " in capsys.readouterr().out


def test_create_persists_seed_watermarks_and_transactions(spark, unruly, tmp_path):
    main(["create", "--warehouse", str(tmp_path), "--seed", unruly], spark)
    warehouse = Warehouse(spark, tmp_path)
    capture = Capture(spark, unruly)
    assert warehouse.marks() == capture.marks
    assert_same_rows(warehouse.transactions.read(), capture.transactions)


def test_nightly_tolerates_bad_files_and_rows(spark, tmp_path):
    # The invalid files are synthetic.
    valid = {
        "transactions_10:30.txt": "h\n1\r;\n",
        "transactions_last.txt": "h\n2;9999-12-31 23:59:59\n",
    }
    invalid = {
        "transactions_cut.gz": b"\x1f\x8b\x08",
        "transactions_beyond.txt": "h\n3;9999-12-31 23:59:59.999\n",
    }
    make_drop_folder(spark, tmp_path, valid | invalid)
    sources = write_capture(
        tmp_path / "sources", source_cards=[("K", "A", datetime.max, None)]
    )
    folder_args = [
        f"--{name}={tmp_path}/{name}" for name in ("warehouse", "drop", "archive")
    ]
    main(["nightly", *folder_args, "--sources", sources], spark)
    assert_same_rows(
        Warehouse(spark, tmp_path / "warehouse").transactions.read().select("trans_id"),
        [("1",), ("2",)],
    )
    assert (
        list_file_names(tmp_path / "archive"),
        list_file_names(tmp_path / "drop"),
    ) == (sorted(valid), sorted(invalid))
