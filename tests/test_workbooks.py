"""Workbook files decoded on executors, then compared end to end."""

import io
import re
import tracemalloc
import zipfile

import pytest

import golden
from xlsx_builder import write_xlsx
from zaiko.operators.compare import COMPARISON_COLUMNS
from zaiko.plans.flows import WorkbookFlow
from zaiko.sources.tables import Inventory
from zaiko.sources.workbook_writer import ReportWorkbook
from zaiko.sources.workbooks import decode_workbook, decode_workbooks, read_workbook_files, unreadable_files


def _num(text):
    """Numbers as a spreadsheet stores them; other texts stay strings."""
    if text is None:
        return None
    try:
        v = float(text)
    except ValueError:
        return text
    return int(v) if v.is_integer() else v


def golden_workbook(path, slot):
    stock = [["JANコード", "個数", "棚番"]] + [[_num(c), _num(q), s] for c, q, s in golden.STOCK[slot]]
    master = [["JANコード", "商品名", "棚番"]] + [[_num(c), p, s] for c, p, s in golden.MASTER]
    write_xlsx(path, [("在庫", stock), ("商品マスタ", master)])


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for slot, name in golden.FILES.items():
        if not name:
            continue
        folder = root / str(golden._upload_id(slot))
        folder.mkdir()
        if name == "broken.xlsx":
            # Made-up corrupt upload: not a zip archive at all.
            (folder / name).write_bytes(b"this is not a workbook")
        else:
            golden_workbook(str(folder / name), slot)
    return str(root)


def test_decoded_files_give_the_golden_comparison(spark, landing):
    files = read_workbook_files(spark, landing)
    sheet_rows = decode_workbooks(files)
    base = golden.workbook_inventory(spark)
    flow = WorkbookFlow(Inventory(base.uploads, sheet_rows, base.stock_counts, base.product_master))
    rows = {r["product"]: r for r in flow.comparison.select(*COMPARISON_COLUMNS).collect()}
    assert set(rows) == set(golden.EXPECTED)
    for product, (shelf, qtys, is_new, delta, label, _) in golden.EXPECTED.items():
        r = rows[product]
        assert (r["shelf"], [q["qty"] for q in r["quantities"]], r["is_new"], r["delta"], r["rate_label"]) == (
            shelf, qtys, is_new, delta, label), product
    errors = {r["upload_id"]: r["error_code"] for r in flow.status.collect()}
    assert errors[golden._upload_id(4)] == "open"


def test_cell_texts(tmp_path):
    path = str(tmp_path / "cells.xlsx")
    # Made-up cells covering each stored cell kind.
    write_xlsx(
        path,
        [
            ("data", [["JAN", "qty", "商品名"], [4901234567894, 1.5, "りんご"], [101, ("=", "A1", "x"), True], [None, None, None], [102]]),
            ("empty", []),
        ],
        phonetic={"りんご": "リンゴ"},
    )
    rows = list(decode_workbook(7, open(path, "rb").read()))
    by_sheet = {}
    for upload_id, sheet_no, name, row_no, cells in rows:
        assert upload_id == 7
        by_sheet.setdefault((sheet_no, name), []).append((row_no, cells))
    assert by_sheet[(0, "data")] == [
        (0, ["JAN", "qty", "商品名"]),
        (1, ["4901234567894", "1.5", "りんご"]),
        (2, ["101", "x", "True"]),
        (3, [None, None, None]),
        (4, ["102", None, None]),
    ]
    assert by_sheet[(1, "empty")] == [(0, [])]


def test_broken_bytes_give_no_rows():
    assert list(decode_workbook(1, b"PK\x03\x04 broken")) == []
    assert list(decode_workbook(1, b"")) == []


def test_inline_and_rich_text_and_absolute_targets():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="在庫" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/sharedStrings.xml",
            f'<sst {ns}><si><r><t>商品</t></r><r><t>名</t></r><rPh sb="0" eb="2"><t>ショウヒン</t></rPh></si></sst>',
        )
        zf.writestr(
            "xl/worksheets/data.xml",
            f'<worksheet {ns}><sheetData>'
            '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>qty</t></is></c></row>'
            '<row r="3"><c r="B3" t="e"><v>#N/A</v></c><c r="C3"><v>4.0</v></c></row>'
            "</sheetData></worksheet>",
        )
    rows = list(decode_workbook(3, buf.getvalue()))
    # Rows and columns keep their positions in the sheet, so row 1 and column A are blank.
    cells = [[None, None, None], [None, "商品名", "qty"], [None, None, "4"]]
    assert rows == [(3, 0, "在庫", row_no, row) for row_no, row in enumerate(cells)]


def test_bad_files_do_not_stop_the_others(spark, tmp_path):
    """The damaged, encrypted and sheetless files are made up for this test."""
    write_xlsx(str(tmp_path / "good.xlsx"), [("A", [["x", 1.5], [None, None], ["y", 1e20]])])
    good = (tmp_path / "good.xlsx").read_bytes()
    sheet = good.index(b"xl/worksheets/sheet1.xml") + len("xl/worksheets/sheet1.xml")
    damaged = good[:sheet] + b"\xff" * 20 + good[sheet + 20 :]
    encrypted = bytearray(good)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = -1
        while (at := good.find(mark, at + 1)) >= 0:
            encrypted[at + flags] |= 1
    write_xlsx(str(tmp_path / "bare.xlsx"), [])
    files = [(1, damaged), (2, good), (3, bytes(encrypted)), (4, (tmp_path / "bare.xlsx").read_bytes()), (5, None), (6, b"text")]
    files = spark.createDataFrame([(i, None if c is None else bytearray(c)) for i, c in files], "upload_id long, content binary")
    rows = decode_workbooks(files)
    found = [(r.upload_id, r.row_no, r.cells) for r in rows.orderBy("row_no").collect()]
    assert found == [(2, 0, ["x", "1.5"]), (2, 1, [None, None]), (2, 2, ["y", "100000000000000000000"])]
    assert {r.upload_id for r in unreadable_files(files, rows).collect()} == {1, 3, 4, 5, 6}


def test_large_sheets_are_never_held_whole():
    book = ReportWorkbook()
    for i in range(40_000):
        book.add([f"product {i}", "12", str(i), "5", str(i % 3), "-"])
    content = book.content()
    tracemalloc.start()
    try:
        count = sum(len(cells) == 6 for *_, cells in decode_workbook(1, content))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == 40_000 and peak < 3_000_000  # held whole, these rows take over 20 MB


def test_rows_out_of_order_and_gaps(tmp_path):
    """A sheet made up for this test, with its rows stored in the wrong order and one left out."""
    path = str(tmp_path / "odd.xlsx")
    write_xlsx(path, [("Sheet1", [["a"], [None, "b"], [None], ["c", 4]])])
    with zipfile.ZipFile(path) as file:
        parts = {name: file.read(name) for name in file.namelist()}
    for name, data in parts.items():
        if "worksheets/sheet" in name:
            rows = re.findall(rb"<row .*?</row>", data)
            parts[name] = data.replace(b"".join(rows), b"".join(reversed(rows)))
    changed = io.BytesIO()
    with zipfile.ZipFile(changed, "w") as file:
        for name, data in parts.items():
            file.writestr(name, data)
    expected = [["a", None], [None, "b"], [None, None], ["c", "4"]]
    assert [row[4] for row in decode_workbook(1, changed.getvalue())] == expected
    with open(path, "rb") as file:
        assert [row[4] for row in decode_workbook(1, file.read())] == expected
