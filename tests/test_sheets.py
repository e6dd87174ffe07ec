"""Sheet choice, header binding and load checks on small hand-made workbooks."""

import datetime

from pyspark.sql import functions as F

from zaiko.operators.compare import COMPARISON_COLUMNS
from zaiko.plans.flows import WorkbookFlow
from zaiko.sources import schemas
from zaiko.sources.tables import Inventory

MASTER = [["JAN", "商品名"], ["1", "Apple"], ["2", "Bread"]]


def flow_of(spark, workbooks, overrides=None):
    """workbooks: {upload_id: [(sheet_name, rows)]}; one store, slot = upload order."""
    overrides = overrides or {}
    uploads, rows = [], []
    for slot, (uid, sheets) in enumerate(sorted(workbooks.items()), start=1):
        main, master = overrides.get(uid, (None, None))
        uploads.append((uid, "W1", slot, f"f{uid}.xlsx", "workbook", 10, datetime.datetime(2026, 1, slot), main, master))
        for sheet_no, (name, sheet) in enumerate(sheets):
            for row_no, cells in enumerate(sheet):
                rows.append((uid, sheet_no, name, row_no, cells))
    inv = Inventory(
        uploads=spark.createDataFrame(uploads, schemas.UPLOADS),
        sheet_rows=spark.createDataFrame(rows, schemas.SHEET_ROWS),
        stock_counts=spark.createDataFrame([], schemas.STOCK_COUNTS),
        product_master=spark.createDataFrame([], schemas.PRODUCT_MASTER),
    )
    return WorkbookFlow(inv)


def roles(flow):
    return {r["upload_id"]: (r["main_sheet_no"], r["master_sheet_no"]) for r in flow.roles.collect()}


def bindings(flow):
    return {(r["upload_id"], r["sheet_role"], r["role"]): (r["position"], r["header"]) for r in flow.bindings.collect()}


def errors(flow):
    return {r["upload_id"]: r["error_code"] for r in flow.status.collect()}


def test_master_sheet_by_name_and_fallbacks(spark):
    stock = [["JAN", "qty"], ["1", "3"]]
    flow = flow_of(
        spark,
        {
            1: [("在庫", stock), ("メモ", [["memo"]]), ("商品マスタ", MASTER)],
            2: [("MASTER", [["JAN", "qty", "商品名"], ["1", "2", "Apple"]]), ("data", stock)],
            3: [("a", stock), ("b", MASTER), ("c", MASTER)],
            4: [("a", [["JAN", "qty", "商品名"], ["1", "2", "Apple"]])],
        },
    )
    assert roles(flow) == {1: (0, 2), 2: (0, 0), 3: (0, 1), 4: (0, 0)}


def test_overrides_pick_sheets_by_exact_name(spark):
    stock = [["JAN", "qty"], ["1", "3"]]
    flow = flow_of(
        spark,
        {1: [("x", MASTER), ("data", stock)], 2: [("x", stock), ("y", MASTER)]},
        overrides={1: ("data", "x"), 2: ("nothing", None)},
    )
    assert roles(flow)[1] == (1, 0)
    assert roles(flow)[2][0] is None
    assert errors(flow) == {1: None, 2: "read_main"}


def test_alias_order_beats_position_and_last_normalised_header_wins(spark):
    flow = flow_of(
        spark,
        {
            1: [("s", [["barcode", "JAN", "qty"], ["1", "2", "3"]]), ("m", MASTER)],
            2: [("s", [["JAN", "Qty", " qty "], ["1", "2", "3"]]), ("m", MASTER)],
            3: [("s", [["JAN", "qty", "qty"], ["1", "2", "3"]]), ("m", MASTER)],
        },
    )
    b = bindings(flow)
    assert b[(1, "main", "code")] == (1, "JAN")
    assert b[(2, "main", "qty")] == (2, " qty ")
    assert b[(3, "main", "qty")] == (1, "qty")


def test_missing_columns_reject_only_that_workbook(spark):
    good = [("s", [["JAN", "qty"], ["1", "4"]]), ("m", MASTER)]
    flow = flow_of(
        spark,
        {
            1: good,
            2: [("s", [["name", "note"], ["x", "y"]]), ("m", MASTER)],
            3: [("s", [["JAN", "note"], ["1", "y"]]), ("m", MASTER)],
            4: [("s", [["JAN", "qty"], ["1", "4"]]), ("m", [["JAN", "price"], ["1", "100"]])],
            5: [("s", [["JAN", "qty"], ["2", "7"]]), ("m", [["price", "商品名"], ["100", "Apple"]])],
            6: good,
        },
    )
    assert errors(flow) == {1: None, 2: "main_code", 3: "main_qty", 4: "master_product", 5: "master_code", 6: None}
    cmp = flow.comparison.select(*COMPARISON_COLUMNS).collect()
    assert [(r["product"], [q["slot_no"] for q in r["quantities"]]) for r in cmp] == [("Apple", [1, 6])]


def test_no_shelf_columns_give_warehouse_label(spark):
    flow = flow_of(spark, {1: [("s", [["JAN", "qty"], ["1", "4"]]), ("m", MASTER)], 2: [("s", [["JAN", "qty"], ["1", "5"]]), ("m", MASTER)]})
    assert [r["shelf"] for r in flow.comparison.collect()] == ["倉庫"]


def test_oldest_sheet_without_rows_makes_every_product_new(spark):
    flow = flow_of(spark, {1: [("s", [["JAN", "qty"]]), ("m", MASTER)], 2: [("s", [["JAN", "qty"], ["1", "4"], ["2", "1"]]), ("m", MASTER)]})
    rows = flow.comparison.collect()
    assert len(rows) == 2 and all(r["is_new"] for r in rows)


def test_one_valid_workbook_gives_no_comparison(spark):
    flow = flow_of(spark, {1: [("s", [["JAN", "qty"], ["1", "4"]]), ("m", MASTER)], 2: [("s", [["x"]]), ("m", MASTER)]})
    assert flow.comparison.count() == 0
    assert flow.sequence.select(F.max("snapshot_count")).collect()[0][0] == 1


def test_missing_cells_and_na_words(spark):
    # Made-up sheet with blank, empty and NA-word cells.
    sheet = [["JAN", "qty", "棚番"], ["1", "NA", "N/A"], [None, "5", "3"], ["", "5", None], ["NULL", "5", None], ["2", "2.5", "7"], [None, None, None]]
    flow = flow_of(spark, {1: [("s", sheet), ("m", MASTER)]})
    lines = {r["row_no"]: (r["code"], r["qty"], r["shelf"]) for r in flow.lines.collect()}
    assert lines == {1: ("1", 0, None), 5: ("2", 2, "7")}
