"""A small hand-worked inventory: five upload slots of one store, oldest first.

Slot 1 = jan.xlsx, slot 2 left empty, slot 3 = feb.xlsx, slot 4 = broken.xlsx
(a file that cannot be opened: it has no decoded sheets), slot 5 = mar.xlsx.
All three workbooks share the same master. The expected comparison was worked
out by hand from the rules, not by running the code.
"""

from __future__ import annotations

import datetime

from zaiko.sources import schemas
from zaiko.sources.tables import Inventory

STORE = "G001"
UNREGISTERED = "（不明：マスター未登録）"

MASTER = [  # item_code, product, shelf
    ("101", "Apple", "2"),
    ("102", "Apple", "7"),
    ("101", "Apple dup", "9"),
    ("103", None, "1"),
    ("103", "Bread", "10"),
    ("104", "Candy", "A-1"),
    ("105", "Donut", None),
    ("106", "Egg", "1F"),
    ("107", "Flour", "①"),
    ("108", "Grape", "3"),
    ("109", "Honey", "4"),
    ("110", "Ice cream family pack 2L", "5.0"),
]

STOCK = {  # slot -> [(item_code, qty_raw, shelf)]
    1: [
        ("101", "10", None),
        ("102", "6.9", None),
        ("103", "abc", None),
        ("105", "10.9", None),
        ("105", "0.9", "8"),
        ("106", "11", None),
        ("108", "100", None),
        ("109", "20", None),
        ("110", "10000", None),
        ("901", "3", None),
        ("902", "4", None),
        (None, "99", None),
    ],
    3: [("101", "5", None), ("104", "2", None), ("107", "6", None)],
    5: [
        ("101", "17", None),
        ("103", "25", None),
        ("104", "35", None),
        ("105", "20", None),
        ("106", "11", None),
        ("108", "-2.7", "backroom"),
        ("110", "9999", "-"),
        ("903", "5", None),
    ],
}

FILES = {1: "jan.xlsx", 2: None, 3: "feb.xlsx", 4: "broken.xlsx", 5: "mar.xlsx"}

# product -> (shelf, quantities by slot, is_new, delta, rate_label, rate)
EXPECTED = {
    "Apple": ("2", [16, 5, 17], False, 1, "+6.2%", 6.25),
    "Honey": ("4", [20, 0, 0], False, -20, "-100.0%", -100.0),
    "Ice cream family pack 2L": ("5", [10000, 0, 9999], False, -1, "-0.0%", -0.01),
    "Bread": ("10", [0, 0, 25], False, 25, "-", None),
    "Candy": ("A-1", [0, 2, 35], True, 35, "-", None),
    "Donut": ("倉庫", [10, 0, 20], False, 10, "-", 100.0),
    "Egg": ("1F", [11, 0, 11], False, 0, "0.0%", 0.0),
    "Flour": ("①", [0, 6, 0], True, 0, "-", None),
    "Grape": ("倉庫", [100, 0, -2], False, -102, "-102.0%", -102.0),
    UNREGISTERED: ("倉庫", [7, 0, 5], False, -2, "-", -200.0 / 7.0),
}
EXPECTED_ORDER = [
    "Apple",
    "Honey",
    "Ice cream family pack 2L",
    "Bread",
    "Candy",
    "Donut",
    "Egg",
    "Flour",
    "Grape",
    UNREGISTERED,
]


def _upload_id(slot: int) -> int:
    return 9000 + slot


def _uploads(spark, source: str):
    base = datetime.datetime(2026, 1, 1)
    rows = []
    for slot, name in FILES.items():
        at = base + datetime.timedelta(days=slot) if name else None
        rows.append((_upload_id(slot), STORE, slot, name, source, 100 if name else None, at, None, None))
    return spark.createDataFrame(rows, schemas.UPLOADS)


def workbook_inventory(spark) -> Inventory:
    """The fixture as decoded workbooks: sheets [在庫, 商品マスタ]; slot 4 has no sheets."""
    sheet_rows = []
    for slot, lines in STOCK.items():
        uid = _upload_id(slot)
        sheet_rows.append((uid, 0, "在庫", 0, ["JANコード", "個数", "棚番"]))
        for i, (code, qty, shelf) in enumerate(lines, start=1):
            sheet_rows.append((uid, 0, "在庫", i, [code, qty, shelf]))
        sheet_rows.append((uid, 1, "商品マスタ", 0, ["JANコード", "商品名", "棚番"]))
        for i, (code, product, shelf) in enumerate(MASTER, start=1):
            sheet_rows.append((uid, 1, "商品マスタ", i, [code, product, shelf]))
    empty_stock = spark.createDataFrame([], schemas.STOCK_COUNTS)
    empty_master = spark.createDataFrame([], schemas.PRODUCT_MASTER)
    return Inventory(
        uploads=_uploads(spark, "workbook"),
        sheet_rows=spark.createDataFrame(sheet_rows, schemas.SHEET_ROWS),
        stock_counts=empty_stock,
        product_master=empty_master,
    )


def table_inventory(spark) -> Inventory:
    """The fixture as flat tables; slot 4 (the broken file) is left out, it has no flat form."""
    stock, master = [], []
    for slot, lines in STOCK.items():
        uid = _upload_id(slot)
        for i, (code, qty, shelf) in enumerate(lines, start=1):
            stock.append((uid, i, code, qty, shelf))
        for i, (code, product, shelf) in enumerate(MASTER, start=1):
            master.append((uid, i, code, product, shelf))
    uploads = _uploads(spark, "table").where("slot_no <> 4")
    return Inventory(
        uploads=uploads,
        sheet_rows=spark.createDataFrame([], schemas.SHEET_ROWS),
        stock_counts=spark.createDataFrame(stock, schemas.STOCK_COUNTS),
        product_master=spark.createDataFrame(master, schemas.PRODUCT_MASTER),
    )
