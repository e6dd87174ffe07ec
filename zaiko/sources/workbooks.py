"""Decode .xlsx / .xlsm workbook files into sheet rows on the executors.

Files are read with Spark's ``binaryFile`` source and decoded by a
``mapInArrow`` function, one file per call, so decoding is spread over the
cluster one workbook per task slot (a workbook's zip cannot be split further).
Output rows have the ``sheet_rows`` schema: one row per sheet row, row 0 being
the sheet's first row (the header), cells as text in column order, blank or
error cells as null. Every sheet yields at least its row 0. A file that is not
a readable workbook yields no rows, which the load check reports as 'open'.

Cell text follows what a spreadsheet shows as the stored value: shared and
inline strings (phonetic readings are skipped), cached results of formulas,
booleans as 'True'/'False', whole numbers as plain digits and other numbers in
their shortest round-trip form.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.sources import schemas

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_R_ID = "{%s}id" % _NS["r"]
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Decoded rows that are handed to Spark together.
ROWS_AT_ONCE = 5_000

_ARROW_SCHEMA = pa.schema(
    [
        ("upload_id", pa.int64()),
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
    ]
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of a string item: plain <t> or rich-text runs, without phonetic runs."""
    parts = []
    for child in node:
        tag = child.tag
        if tag == _M + "t":
            parts.append(child.text or "")
        elif tag == _M + "r":
            t = child.find(_M + "t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _number_text(raw: str) -> str:
    """A stored number as a plain decimal: no exponent and no needless zeros."""
    value = float(raw)
    if not math.isfinite(value):
        return raw
    text = format(Decimal(repr(value)), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(data)
    return [_text_of(si) for si in root.findall(_M + "si")]


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in tab order."""
    workbook = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.findall("rel:Relationship", _NS):
        target = rel.get("Target")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
    sheets = workbook.find(_M + "sheets")
    return [(s.get("name"), targets[s.get(_R_ID)]) for s in sheets.findall(_M + "sheet")]


def _cell_value(cell, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(_M + "is")
        return _text_of(inline) if inline is not None else None
    v = cell.find(_M + "v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return strings[int(raw)]
    if kind == "str":
        return raw
    if kind == "b":
        return "True" if raw == "1" else "False"
    if kind == "e":
        return None
    try:
        return _number_text(raw)
    except ValueError:
        return raw


def _filled_rows(zf: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, its cells that are not blank) of each stored row, one at a time.

    Error cells come out as null but are not blank: they count for the extent.
    """
    index, holder = 0, None
    with zf.open(part) as handle:
        for event, elem in ElementTree.iterparse(handle, ("start", "end")):
            if event == "start":
                if elem.tag == _M + "sheetData":
                    holder = elem
                continue
            if elem.tag != _M + "row":
                continue
            index = int(elem.get("r")) if elem.get("r") else index + 1
            cells: dict[int, str | None] = {}
            position = 0
            for cell in elem.findall(_M + "c"):
                ref = cell.get("r")
                if ref:
                    match = _CELL_REF.match(ref)
                    position = _column_index(match.group(1))
                value = _cell_value(cell, strings)
                if value or cell.get("t") == "e":
                    cells[position] = value
                position += 1
            yield index, cells
            if holder is not None:
                holder.clear()  # forget the rows read so far


def _extent(rows: Iterator[tuple[int, dict]]) -> tuple[int, int, bool]:
    """Last non-blank row, number of columns up to the last non-blank one, and whether the rows are in order."""
    last = width = before = 0
    in_order = True
    for index, cells in rows:
        in_order, before = in_order and index > before, index
        if cells:
            last, width = max(last, index), max(width, max(cells) + 1)
    return last, width, in_order


def _sheet_rows(rows: Iterator[tuple[int, dict]], last: int, width: int, in_order: bool) -> Iterator[list[str | None]]:
    """Rows of one sheet from row 1 to its last non-blank one, blank rows between included."""
    if not last:
        yield []
        return
    if not in_order:  # no program writes such files, but they can be read
        rows = sorted(dict(rows).items())
    done = 0
    for index, cells in rows:
        if index > last:
            break
        for _ in range(done + 1, index):
            yield [None] * width
        yield [cells.get(column) for column in range(width)]
        done = index


def decode_workbook(upload_id: int, content: bytes) -> Iterator[tuple]:
    """Sheet rows of one workbook; nothing when the bytes are not a readable workbook.

    Every sheet is read twice: first for its extent, which also finds damage
    before any row is given out, then row by row. So a large sheet is never held whole.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        strings = _shared_strings(zf)
        sheets = [(name, part, _extent(_filled_rows(zf, part, strings))) for name, part in _sheet_paths(zf)]
    except Exception:  # damaged, encrypted and foreign files fail in many ways, and must not stop the others
        return
    for sheet_no, (name, part, extent) in enumerate(sheets):
        for row_no, cells in enumerate(_sheet_rows(_filled_rows(zf, part, strings), *extent)):
            yield upload_id, sheet_no, name, row_no, cells


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload_id, content in zip(batch.column("upload_id").to_pylist(), batch.column("content"), strict=True):
            rows = decode_workbook(upload_id, content.as_py() or b"")
            while out := list(islice(rows, ROWS_AT_ONCE)):
                cols = list(zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of every workbook in ``files`` (upload_id, content)."""
    return files.select(F.col("upload_id").cast("bigint"), "content").mapInArrow(_decode_batches, schemas.SHEET_ROWS)


def unreadable_files(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """(upload_id, error) of the files that gave no rows; the error is 'open'."""
    missing = files.select("upload_id").join(sheet_rows.select("upload_id").distinct(), "upload_id", "left_anti")
    return missing.withColumn("error", F.lit("open"))


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files of a landing folder laid out as ``<folder>/<upload_id>/<file name>``.

    Returns (upload_id, file_name, content). ``binaryFile`` lists the folder on
    the Spark driver and reads file contents on the executors; the upload id comes
    from the parent folder's name, so equal file names of different uploads
    never mix.
    """
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    parts = F.split(F.col("path"), "/")
    return binary.select(
        F.element_at(parts, -2).try_cast("bigint").alias("upload_id"),
        F.element_at(parts, -1).alias("file_name"),
        "content",
    ).where(F.col("upload_id").isNotNull())
