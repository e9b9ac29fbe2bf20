"""Staging of landed workbooks (``.xlsx``) as all-text rows.

Workbooks are read as binary files and decoded on the executors, one
workbook per task (a zip archive cannot be split), with the standard library
only. The first sheet is read unless a sheet is named. Cells render as text
the way the extracts' CSV files would show them: cached formula results,
``TRUE``/``FALSE`` for booleans, whole numbers without ``.0``, dates at
midnight as ``YYYY-MM-DD`` and other date-times as ``YYYY-MM-DD HH:MM:SS``,
text trimmed; trailing empty rows are dropped. A workbook without the sheet,
or whose sheet is empty, yields one row with an ``error`` instead of cells.

The decoded rows then go through the same header naming, numbering and
corrupt-row rules as CSV extracts (:func:`tidemark.sources.landing.stage_records`).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landing import StagedLanding, stage_records

ROWS_SCHEMA = "file_name string, sheet string, row_no long, cells array<string>, error string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)


def _is_date_format(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", plain, re.IGNORECASE))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _render_number(text: str, is_date: bool) -> str:
    value = float(text)
    if is_date:
        moment = _EPOCH + dt.timedelta(days=value)
        moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
        if moment.time() == dt.time(0):
            return moment.date().isoformat()
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer() and "e" not in text.lower():
        return str(int(value))
    if value.is_integer():
        return str(int(value))
    return text


def decode_workbook(name: str, content: bytes, sheet: str | None = None) -> list[tuple]:
    """Rows of one workbook sheet as ``(file_name, sheet, row_no, cells, error)`` tuples."""
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
        sheets = wb.findall("m:sheets/m:sheet", _NS)
        chosen = sheets[0] if sheet is None and sheets else next(
            (s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            return [(name, sheet, None, None, "sheet not found")]
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        rid = chosen.get(f"{{{_NS['r']}}}id")
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        date_styles: set[int] = set()
        if "xl/styles.xml" in book.namelist():
            styles = ElementTree.fromstring(book.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                      for f in styles.findall("m:numFmts/m:numFmt", _NS)}
            for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
                    date_styles.add(i)
        data = ElementTree.fromstring(book.read(path))
    except (KeyError, zipfile.BadZipFile, ElementTree.ParseError, StopIteration) as exc:
        return [(name, sheet, None, None, f"unreadable workbook: {exc}")]
    sheet_name = chosen.get("name")
    rows: list[tuple[int, list[str | None]]] = []
    for row in data.findall("m:sheetData/m:row", _NS):
        # Rows and cells may leave out where they are; then they follow the one before.
        number, at = int(row.get("r") or (rows[-1][0] + 1 if rows else 1)), -1
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            at = _column_index(c.get("r")) if c.get("r") else at + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text.strip() == "1" else "FALSE"
            elif kind in ("str", "e"):
                text = v.text
            else:
                text = _render_number(v.text, int(c.get("s", "0")) in date_styles)
            text = text.strip() if text is not None else None
            cells[at] = text if text != "" else None
        width = max(cells) + 1 if cells else 0
        rows.append((number, [cells.get(i) for i in range(width)]))
    while rows and all(v is None for v in rows[-1][1]):
        rows.pop()
    if not rows:
        return [(name, sheet_name, None, None, "empty sheet")]
    # Every row spans the sheet's used width, as a CSV export of the sheet would.
    width = max(len(cells) for _, cells in rows)
    return [(name, sheet_name, r, cells + [None] * (width - len(cells)), None) for r, cells in rows]


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Decode every ``.xlsx`` under ``path`` into sheet rows, each workbook within one task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select(
        F.col("_metadata.file_name").alias("file_name"), "content"
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [row for name, content in zip(batch["file_name"], batch["content"])
                   for row in decode_workbook(name, bytes(content), sheet)]
            yield pd.DataFrame(out, columns=["file_name", "sheet", "row_no", "cells", "error"])

    # The decoder ships with the job, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # One small row per workbook goes to each task; the decode happens there.
    spread = files.repartition(max(spark.sparkContext.defaultParallelism, 1))
    return spread.mapInPandas(decode, ROWS_SCHEMA)


def stage_workbook_rows(rows: DataFrame) -> StagedLanding:
    """Header and data records of decoded sheet rows (rows with an error are left out)."""
    non_empty = rows.where(F.col("error").isNull() & F.exists("cells", lambda c: c.isNotNull()))
    return stage_records(non_empty.select("file_name", F.col("row_no").alias("start_line"),
                                          F.col("cells").alias("fields")))
