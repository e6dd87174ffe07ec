"""Report lines as workbook files (.xlsx) that a spreadsheet program opens, with the report's colours."""

from __future__ import annotations

import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame

from zaiko.functions.constants import WAREHOUSE

# Characters that an XML 1.0 document can't hold, not even escaped.
NOT_IN_XML = re.compile(r"[^\t\n\r\x20-퟿-�\U00010000-\U0010FFFF]")
# Characters that can't stand in a document as they are. Few texts have any.
NOT_PLAIN = re.compile(NOT_IN_XML.pattern[:-1].replace(r"\n\r\x20-", r"\n\x20-%'-;=?-") + "]")
# Sheets repeat the same few words in every line, so the quickest level already makes them small.
COMPRESS_LEVEL = 1
# Lines that are compressed together.
LINES_AT_ONCE = 500
# Cell styles, by their place in the style sheet below.
PLAIN, HEADER, LESS, MORE, STORED = range(5)
FONTS = [None, "FF0000", "008000", "D35400"]
FILLS = [None, "D3D3D3", "FDEBD0"]
STYLES = [(0, 0), (0, 1), (1, 0), (2, 0), (3, 2)]  # (font, fill) of each cell style

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOC_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_TYPES = "http://schemas.openxmlformats.org/package/2006/content-types"
_PART = "application/vnd.openxmlformats-officedocument.spreadsheetml"


def _styles() -> str:
    fonts = "".join(f'<font><sz val="11"/>{f"<color rgb=\"FF{c}\"/>" if c else ""}<name val="Calibri"/></font>' for c in FONTS)
    # The first two fills are fixed by the file format.
    solid = "".join(f'<fill><patternFill patternType="solid"><fgColor rgb="FF{c}"/></patternFill></fill>' for c in FILLS[1:])
    fills = f'<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>{solid}'
    cells = "".join(
        f'<xf numFmtId="0" fontId="{font}" fillId="{fill and fill + 1}" borderId="0" xfId="0" applyFont="1" applyFill="1"/>' for font, fill in STYLES
    )
    return (
        f'<styleSheet xmlns="{_MAIN}"><fonts count="{len(FONTS)}">{fonts}</fonts><fills count="{len(FILLS) + 1}">{fills}</fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
        f'<cellXfs count="{len(STYLES)}">{cells}</cellXfs></styleSheet>'
    )


FIXED_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_TYPES}"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_PART}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_PART}.worksheet+xml"/>'
    f'<Override PartName="/xl/styles.xml" ContentType="{_PART}.styles+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_RELS}"><Relationship Id="rId1" Type="{_DOC_RELS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_DOC_RELS}"><sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_RELS}"><Relationship Id="rId1" Type="{_DOC_RELS}/worksheet" Target="worksheets/sheet1.xml"/>'
    f'<Relationship Id="rId2" Type="{_DOC_RELS}/styles" Target="styles.xml"/></Relationships>',
    "xl/styles.xml": _styles(),
}


@lru_cache(maxsize=1024)
def column_letters(index: int) -> str:
    letters = ""
    while index >= 0:
        index, rest = divmod(index, 26)
        letters, index = chr(65 + rest) + letters, index - 1
    return letters


def xml_text(text: str) -> str:
    """The text as it stands in an XML document, without the characters that none can hold."""
    return escape(NOT_IN_XML.sub("", text), {"\r": "&#13;"}) if NOT_PLAIN.search(text) else text


class ReportWorkbook:
    """One workbook, written line by line; only its compressed bytes and the last lines are held."""

    def __init__(self):
        self.buffer = io.BytesIO()
        self.file = zipfile.ZipFile(self.buffer, "w", zipfile.ZIP_DEFLATED)
        for name, text in FIXED_PARTS.items():
            self.file.writestr(self._part(name), '<?xml version="1.0" encoding="UTF-8"?>' + text)
        self.sheet = self.file.open(self._part("xl/worksheets/sheet1.xml"), "w", force_zip64=True)
        self.sheet.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())
        self.lines = 0
        self.waiting: list[str] = []

    def _part(self, name: str) -> zipfile.ZipInfo:
        """Without a date, so that equal reports give equal bytes."""
        part = zipfile.ZipInfo(name)
        part.compress_type, part.compress_level = zipfile.ZIP_DEFLATED, COMPRESS_LEVEL
        return part

    def add(self, cells: list[str | None]) -> None:
        """Add a line: the headers first, then name, shelf, quantities, change and rate."""
        header, change = self.lines == 0, len(cells) - 2
        self.lines += 1
        out = [f'<row r="{self.lines}">']
        for i, text in enumerate(cells):
            if text is None:
                continue
            style = HEADER if header else PLAIN
            if not header and i == change and text != "0":
                style = LESS if text.startswith("-") else MORE
            elif not header and i == 1 and text == WAREHOUSE:
                style = STORED
            if not header and 2 <= i <= change:
                out.append(f'<c r="{column_letters(i)}{self.lines}" s="{style}"><v>{text}</v></c>')
            else:
                out.append(f'<c r="{column_letters(i)}{self.lines}" s="{style}" t="inlineStr"><is><t xml:space="preserve">{xml_text(text)}</t></is></c>')
        out.append("</row>")
        self.waiting.append("".join(out))
        if len(self.waiting) >= LINES_AT_ONCE:
            self._flush()

    def _flush(self) -> None:
        self.sheet.write("".join(self.waiting).encode())
        self.waiting.clear()

    def content(self) -> bytes:
        self._flush()
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.file.close()
        return self.buffer.getvalue()


def report_workbooks(lines: DataFrame, by: str, whole_reports: bool = False) -> DataFrame:
    """(``by``, lines, content): one workbook per report of (``by``, line_no, cells).

    With ``whole_reports`` all lines of a report are in one task already, and are written there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(key, book):
            return pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([book.lines]), pa.array([book.content()], pa.binary())], names=[by, "lines", "content"])

        key, book, kind = None, None, None
        for batch in batches:
            kind = batch.column(by).type
            for of, cells in zip(batch.column(by).to_pylist(), batch.column("cells").to_pylist(), strict=True):
                if book is None or of != key:
                    if book is not None:
                        yield finished(key, book)
                    key, book = of, ReportWorkbook()
                book.add(cells)
        if book is not None:
            yield finished(key, book)

    dealt = lines if whole_reports else lines.repartition(by)
    ordered = dealt.sortWithinPartitions(by, "line_no").select(by, "cells")
    return ordered.mapInArrow(run, lines.select(by).schema.add("lines", "long").add("content", "binary"))


def write_workbook_files(books: DataFrame, by: str, folder: str) -> None:
    """Write each workbook as ``<by>.xlsx`` into a folder that all executors have mounted, and a list of them.

    Spark has no writer for single binary files, so the tasks write them. A file
    appears under its name only when complete, and a repeated task replaces it by the same bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            keys, names = batch.column(by), []
            for key, content in zip(keys.to_pylist(), batch.column("content").to_pylist(), strict=True):
                names.append(f"{key}.xlsx")
                part = f"{folder}/.{uuid.uuid4().hex}"
                with open(part, "wb") as file:
                    file.write(content)
                os.replace(part, f"{folder}/{names[-1]}")
            yield pa.RecordBatch.from_arrays([keys, batch.column("lines"), pa.array(names, pa.string())], names=[by, "lines", "file_name"])

    written = books.mapInArrow(run, books.select(by, "lines").schema.add("file_name", "string"))
    written.write.mode("errorifexists").parquet(f"{folder}/files.parquet")
