"""Jobs run end to end over small hand-made table folders."""

import datetime

import pytest

from zaiko.plans import history, ingest
from zaiko.sources import schemas


def t(day):
    return datetime.datetime(2026, 2, day, 9)


def write_tables(spark, folder, uploads=(), sheet_rows=(), stock=(), master=()):
    frames = {
        "uploads": (list(uploads), schemas.UPLOADS),
        "sheet_rows": (list(sheet_rows), schemas.SHEET_ROWS),
        "stock_counts": (list(stock), schemas.STOCK_COUNTS),
        "product_master": (list(master), schemas.PRODUCT_MASTER),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def folder(scratch):
    return f"{scratch}/tables"


def test_stores_not_compared_reasons(spark, folder):
    uploads = [
        # T1: one file and one empty slot.
        (1, "T1", 1, "a.csv", "table", 1, t(1), None, None),
        (2, "T1", 2, None, "table", None, None, None, None),
        # W1: one workbook that loads, one that cannot be opened, one without a code column.
        (3, "W1", 1, "a.xlsx", "workbook", 1, t(1), None, None),
        (4, "W1", 2, "b.xlsx", "workbook", 1, t(2), None, None),
        (5, "W1", 3, "c.xlsx", "workbook", 1, t(3), None, None),
        # T2: two files, so it is compared and not listed.
        (6, "T2", 1, "x.csv", "table", 1, t(1), None, None),
        (7, "T2", 2, "y.csv", "table", 1, t(2), None, None),
    ]
    sheet_rows = [
        (3, 0, "s", 0, ["JAN", "qty"]), (3, 0, "s", 1, ["1", "2"]), (3, 1, "m", 0, ["JAN", "商品名"]), (3, 1, "m", 1, ["1", "A"]),
        (5, 0, "s", 0, ["name", "qty"]), (5, 1, "m", 0, ["JAN", "商品名"]),
    ]
    write_tables(spark, folder, uploads, sheet_rows)
    got = {r["store_code"]: r.asDict() for r in ingest.stores_not_compared(spark, folder).collect()}
    assert set(got) == {"T1", "W1"}
    assert (got["T1"]["valid_snapshots"], got["T1"]["empty_slots"], got["T1"]["failed_uploads"], got["T1"]["errors"]) == (1, 1, 0, [])
    assert (got["W1"]["valid_snapshots"], got["W1"]["empty_slots"], got["W1"]["failed_uploads"], got["W1"]["errors"]) == (
        1, 0, 2, ["main_code", "open"])
    assert got["W1"]["source"] == "workbook"


def test_reupload_changes_compare_replacing_with_replaced(spark, folder):
    uploads = [
        (1, "T1", 1, "first.csv", "table", 1, t(1), None, None),
        (2, "T1", 1, "again.csv", "table", 1, t(3), None, None),
        (3, "T1", 2, "b.csv", "table", 1, t(2), None, None),
    ]
    stock = [(1, 1, "1", "5", None), (1, 2, "2", "3", None), (2, 1, "1", "7", None), (2, 2, "3", "1", None), (3, 1, "1", "1", None)]
    master = [(u, 1, "1", "Apple", None) for u in (1, 2, 3)] + [(u, 2, "2", "Bread", None) for u in (1, 2, 3)]
    write_tables(spark, folder, uploads, stock=stock, master=master)
    got = {(r["slot_no"], r["product"]): (r["old_qty"], r["new_qty"], r["diff"]) for r in ingest.reupload_changes(spark, folder).collect()}
    unknown = "（不明：マスター未登録）"
    assert got == {(1, "Apple"): (5, 7, 2), (1, "Bread"): (3, 0, -3), (1, unknown): (0, 1, 1)}


def test_history_saves_a_comparable_store_without_products(spark, folder):
    uploads = [(1, "T1", 1, "a.csv", "table", 1, t(1), None, None), (2, "T1", 2, "b.csv", "table", 1, t(2), None, None)]
    write_tables(spark, folder, uploads)
    runs = history.history_save(spark, folder).collect()
    assert [(r["store_code"], r["file_names"], r["file_count"], r["product_count"], r["run_seq"]) for r in runs] == [
        ("T1", ["a.csv", "b.csv"], 2, 0, 1)
    ]
