"""Barcodes through a store's masters, spellings, report workbooks and forecasts, on made-up tables worked out by hand."""

import io
import re
import zipfile

from pyspark.sql import functions as F

from test_jobs_small import t, write_tables
from zaiko.operators.forecast import forecast_stock
from zaiko.operators.requests import search_finds
from zaiko.plans import masters
from zaiko.sources.workbook_writer import report_workbooks
from zaiko.sources.workbooks import decode_workbook

UNREGISTERED = "（不明：マスター未登録）"


def upload(upload_id, slot, store="S1"):
    return (upload_id, store, slot, f"{upload_id}.csv", "table", 10, t(upload_id % 28 + 1), None, None)


def inventory(spark, folder):
    """Counts 1, 2 and 3 in slots 1, 3 and 4: tea is renamed, rice vanishes, salt appears, oil joins the master."""
    names = {
        1: {"11": "tea", "12": "rice", "13": "jam", "15": "soap"},
        2: {"11": "tea", "13": "jam", "15": "soap"},
        3: {"11": "green tea", "13": "jam", "14": "salt", "16": "oil", "15": "soap", "17": "wax"},
    }
    counted = {1: {"11": 5, "12": 3, "13": 2, "15": 4, "16": 7}, 2: {"11": 6, "99": 1}, 3: {"11": 8, "13": 9, "14": 1, "16": 6}}
    stock = [(u, i, code, str(qty), None) for u, codes in counted.items() for i, (code, qty) in enumerate(codes.items())]
    master = [(u, i, code, name, "2" if code == "13" and u == 2 else None) for u, codes in names.items() for i, (code, name) in enumerate(codes.items())]
    return write_tables(spark, folder, [upload(1, 1), upload(2, 3), upload(3, 4), upload(9, 1, "S2")], stock=stock, master=master)


def test_masters_of_one_store(spark, scratch):
    folder = inventory(spark, scratch)
    causes = {r.product: tuple(r)[2:] for r in masters.change_causes(spark, folder).collect()}
    assert causes == {  # delta, recounted, appeared, vanished, renamed_in, renamed_out
        "tea": (-5, 0, 0, 0, 0, -5),
        "green tea": (8, 0, 0, 0, 8, 0),
        "rice": (-3, 0, 0, -3, 0, 0),
        "jam": (7, 7, 0, 0, 0, 0),
        "soap": (-4, 0, 0, -4, 0, 0),
        "salt": (1, 0, 1, 0, 0, 0),
        "oil": (6, 0, 0, 0, 6, 0),
        UNREGISTERED: (-7, 0, 0, 0, 0, -7),
    }
    periods = {(r.code, r.from_slot_no): (r.to_slot_no, r.product, r.shelf, r.current) for r in masters.master_history(spark, folder).collect()}
    assert periods == {
        ("11", 1): (3, "tea", None, False), ("11", 4): (4, "green tea", None, True), ("12", 1): (1, "rice", None, False),
        ("13", 1): (1, "jam", None, False), ("13", 3): (3, "jam", "2", False), ("13", 4): (4, "jam", None, True),
        ("14", 4): (4, "salt", None, True), ("15", 1): (4, "soap", None, True), ("16", 4): (4, "oil", None, True), ("17", 4): (4, "wax", None, True),
    }
    uncounted = {tuple(r) for r in masters.uncounted_products(spark, folder).collect()}
    assert uncounted == {("S1", "15", "soap", None, 1, 4), ("S1", "17", "wax", None, None, None)}


def test_spellings(spark, scratch):
    names = {1: ["ｶｻﾞﾊﾅ 緑茶 2L", "tea"], 2: ["カザハナ　緑茶　2l", "Tea"], 3: ["カザハナ　緑茶　2l", "rice"]}
    rows = [(u, i, str(i + 1), name, None) for u, own in names.items() for i, name in enumerate(own)]
    folder = write_tables(spark, scratch, [upload(1, 1), upload(2, 2), upload(3, 3)], master=rows)
    assert {tuple(r) for r in masters.name_spellings(spark, folder).collect()} == {
        ("ｶｻﾞﾊﾅ 緑茶 2L", "カザハナ　緑茶　2l", 1), ("カザハナ　緑茶　2l", "カザハナ　緑茶　2l", 2), ("tea", "Tea", 1), ("Tea", "Tea", 1),
    }


def test_report_workbooks_keep_cells_and_colours(spark):
    lines = [
        ["商品名", "棚番", "旧在庫", "新在庫", "増減数", "変動率(%)"],
        ["  <a> & \r\n\x01b ", "倉庫", "12", "0", "-12", "-100.0%"],
        ["=1+1", "1e1", "3", "5", "2", "-"],
        ["c", "7", "3", "3", "0", "-"],
    ]
    rows = [(request, i, cells) for request in (4, 5) for i, cells in enumerate(lines)]
    books = report_workbooks(spark.createDataFrame(rows, "request_id long, line_no int, cells array<string>"), "request_id").collect()
    assert [(b.request_id, b.lines) for b in sorted(books)] == [(4, 4), (5, 4)] and books[0].content == books[1].content
    read = [row[4] for row in decode_workbook(4, bytes(books[0].content))]
    assert read == [[cell.replace("\x01", "") for cell in line] for line in lines]
    with zipfile.ZipFile(io.BytesIO(books[0].content)) as file:
        sheet, styles = (file.read(f"xl/{name}.xml").decode() for name in ("worksheets/sheet1", "styles"))
    fonts, fills = re.findall("<font>.*?</font>", styles), re.findall("<fill>.*?</fill>", styles)
    looks = [(fonts[int(a)], fills[int(b)]) for a, b in re.findall(r'fontId="(\d)" fillId="(\d)" borderId="0" xfId', styles)]
    cells = {place: looks[int(style)] for place, style in re.findall(r'<c r="(\w+)" s="(\d)"', sheet)}
    assert "FFD3D3D3" in cells["A1"][1] and "FFFF0000" in cells["E2"][0] and "FF008000" in cells["E3"][0]
    assert "FFD35400" in cells["B2"][0] and "FFFDEBD0" in cells["B2"][1] and cells["E4"] == cells["A2"] == cells["B3"]


def aligned(spark, rows):
    table = spark.createDataFrame(rows, "store_code string, product string, counts array<long>, first_slot_no int")
    return table.withColumn("quantities", F.transform("counts", lambda q, i: F.struct((i + 1).cast("int").alias("slot_no"), q.alias("qty"))))


def test_backtests_know_nothing_of_the_newest_count(spark):
    rows = [("S1", f"p{i}", [10 + i, 0, 12, 9 + i % 3, i], 1) for i in range(20)] + [("S1", "new", [0, 0, 0, 0, 7], 5), ("S2", "q", [4, 6], 1)]
    before = {r.product: r for r in forecast_stock(aligned(spark, rows)).collect()}
    changed = [(store, product, [*counts[:-1], 1000 - counts[-1]], first) for store, product, counts, first in rows]
    after = {r.product: r for r in forecast_stock(aligned(spark, changed)).collect()}
    assert len(before) == 21 and {p: r.backtest for p, r in before.items()} == {p: r.backtest for p, r in after.items()}
    assert [p for p, r in before.items() if r.backtest is None] == ["new"]
    assert all(r.forecast is not None for r in before.values()) and (before["p3"].prev_qty, before["p3"].qty) == (9, 3)


def test_searches_mean_the_same_in_both_dialects(spark):
    texts = ["１２本", "12本", "茶", "tea", "a b", "a　b", "-", "É"]
    for pattern in (r"\d", r"^\w", r"a\sb", r"^\D+$", r"[\d-]", r"é", r"\\d", r"[^\w]"):
        rows = spark.createDataFrame([(pattern, text) for text in texts], "search string, product string")
        found = rows.select(search_finds("search", "product", F.lit("")).alias("ours"), F.col("product").rlike("(?iu)" + pattern).alias("spark"))
        assert all(r.ours == r.spark for r in found.collect()), pattern
