"""``.xlsx`` workbooks read in parallel, one task per file.

Spark has no spreadsheet source, so files are listed with the ``binaryFile``
source and each task unpacks its own workbooks (an ``.xlsx`` is a zip of XML
parts) with the standard library, emitting one row per sheet row:
``(path, sheet_index, sheet_name, row_number, cells)``, ``cells`` being the
row's texts by column position. Everything after that — choosing the sheet,
finding the header row, naming columns — is DataFrame code.

Binary ``.xlsb`` and ``.xls`` workbooks are not decoded; export them to
``.xlsx`` first.
"""

from __future__ import annotations

import io
import re
import zipfile
from array import array
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_DDL = "path string, sheet_index int, sheet_name string, row_number int, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class SharedTexts:
    """The texts that a workbook's cells refer to by number, end to end in one buffer."""

    def __init__(self, part: IO[bytes] | None):
        self.texts, self.ends = bytearray(), array("Q", [0])
        for entry in _elements(part, f"{_MAIN}si") if part else ():
            self.texts += "".join(t.text or "" for t in entry.iter(f"{_MAIN}t")).encode()
            self.ends.append(len(self.texts))

    def __getitem__(self, i: int) -> str:
        return self.texts[self.ends[i] : self.ends[i + 1]].decode()


def _cell_text(c: ElementTree.Element, shared: SharedTexts) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
    text = c.findtext(f"{_MAIN}v")
    if not text:
        return None
    if kind == "s":
        return shared[int(text)]
    # Whole numbers stored as floats (ids typed into a sheet) read without ".0".
    return text if kind in ("str", "b", "e") else re.sub(r"^(-?\d+)\.0+$", r"\1", text)


def _elements(part: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """The elements of one name in turn; each is dropped before the next is read."""
    above: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == name:
            yield element
            above[-1].clear()


def read_xlsx(path: str, content: bytes) -> Iterator[tuple]:
    """Yield (path, sheet_index, sheet_name, row_number, cells) for every row of every sheet.

    Sheets are unpacked as they are read, so memory holds the packed file, its shared texts and one row.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = SharedTexts(z.open("xl/sharedStrings.xml") if "xl/sharedStrings.xml" in z.namelist() else None)
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for idx, sheet in enumerate(wb.find(f"{_MAIN}sheets")):
            target = targets[sheet.get(_REL)].lstrip("/")
            with z.open(target if target.startswith("xl/") else f"xl/{target}") as part:
                for row in _elements(part, f"{_MAIN}row"):
                    cells: dict[int, str | None] = {}
                    for c in row.findall(f"{_MAIN}c"):
                        m = _REF.match(c.get("r", ""))
                        pos = _col_index(m.group(1)) if m else len(cells)
                        cells[pos] = _cell_text(c, shared)
                    width = max(cells) + 1 if cells else 0
                    yield (path, idx, sheet.get("name"), int(row.get("r")), [cells.get(i) for i in range(width)])


#: Rows that leave a task together.
ROWS_TOGETHER = 10_000


def _unpack(skip_unreadable: bool):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows = read_xlsx(path, content)
                    while part := list(islice(rows, ROWS_TOGETHER)):
                        yield pd.DataFrame(part, columns=["path", "sheet_index", "sheet_name", "row_number", "cells"])
                except (zipfile.BadZipFile, KeyError):
                    if not skip_unreadable:
                        raise

    return unpack


def scan_workbook_rows(spark: SparkSession, paths: str | list[str], glob: str = "*.xlsx", skip_unreadable: bool = False) -> DataFrame:
    """Every row of every sheet of the workbooks under ``paths``.

    A file that is no ``.xlsx`` workbook inside fails the job, or has no rows with ``skip_unreadable``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(paths)
    return files.select("path", "content").mapInPandas(_unpack(skip_unreadable), ROWS_DDL)


def _named(header: Column, cells: Column, text: str) -> Column:
    pos = F.array_position(header, F.lit(text))
    # Sheets omit trailing empty cells, so a row may be shorter than its header.
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def sheet_table(rows: DataFrame, sheet_index: int, header_row: int, names: dict[str, str]) -> DataFrame:
    """One sheet of each workbook as a table: header at ``header_row`` (1-based), data below.

    Adds ``ordinal``, the 1-based position of each data row below the header,
    so "first listing" rules keep the sheet's order.
    """
    sheet = rows.where(F.col("sheet_index") == sheet_index)
    header = sheet.where(F.col("row_number") == header_row).select("path", F.col("cells").alias("_header"))
    data = sheet.where(F.col("row_number") > header_row).join(header, "path")
    data = data.where(F.exists("cells", lambda c: c.isNotNull() & (c != "")))
    ordinal = F.row_number().over(Window.partitionBy("path").orderBy("row_number")).cast("bigint")
    cols = [_named(F.col("_header"), F.col("cells"), text).alias(name) for text, name in names.items()]
    return data.select("path", "sheet_name", ordinal.alias("ordinal"), *cols)


# Master workbook sheets: position → (header row, id header, store header), as the sheets are laid out.
MASTER_SHEETS = {
    11: (1, "TID", "LOCATION NAME"),
    4: (1, "HDFC TID", "Store Locations"),
    14: (1, "BFL\nDEALER CODE", "Store name"),
    3: (2, "Production Mid", "LOCATION"),
}


class MissingColumn(ValueError):
    """A mapping sheet lacks the column its ids or stores stand in."""


def master_sheets(rows: DataFrame, sheets: dict = MASTER_SHEETS) -> DataFrame:
    """The mapping sheets among the ``rows`` of master workbooks, as ``master_map`` rows.

    Fails when a sheet lacks its id or store column: all its payments would lose their store.
    """
    wanted = F.lit(False)
    for sheet_no, (header_row, *_) in sheets.items():
        wanted |= (F.col("sheet_index") == sheet_no) & (F.col("row_number") == header_row)
    headers = rows.where(wanted).select("path", "sheet_index", "cells").collect()  # one row per sheet
    books = {r["path"] for r in headers} or {"the master workbook"}
    found = {(r["path"], r["sheet_index"]): r["cells"] for r in headers}
    missing = [
        f"sheet {n} of {book} lacks the column {name!r}"
        for book in sorted(books) for n, (_, *names) in sheets.items() for name in names if name not in found.get((book, n), [])
    ]
    if missing:
        raise MissingColumn("; ".join(missing))
    out = None
    for sheet_no, (header_row, key_text, store_text) in sheets.items():
        t = sheet_table(rows, sheet_no, header_row, {key_text: "map_key", store_text: "store"}).select(
            F.lit(sheet_no).alias("sheet_no"), "sheet_name", "ordinal", "map_key", "store",
            F.lit(None).cast("string").alias("remarks"),
        )
        out = t if out is None else out.unionByName(t)
    return out
