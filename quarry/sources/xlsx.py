"""Spreadsheet workbooks (.xlsx), held in a column or in a folder, read as one typed table.

Files are parsed on executors by `mapInPandas` with `zipfile` and `xml.etree` from the standard library: the
first sheet of each workbook, its first row as the header. The long cells then
go through the same type inference as CSV uploads, and are pivoted into one
table whose columns are the union of all headers.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks
from quarry.sources.csv_text import NA_TOKENS, header_names, infer_types

ship_with_tasks(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_SCHEMA = "source_file string, row_number int, ordinal int, column_name string, value string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", NS)
        rid = sheet.get(f"{{{NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", NS) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        data = ElementTree.fromstring(z.read(path))
    rows = []
    for row in data.findall("m:sheetData/m:row", NS):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                val = _text(c.find("m:is", NS))
            elif kind == "b" and v is not None:
                val = "TRUE" if v.text == "1" else "FALSE"
            else:
                val = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _cells(batches: Iterator[pd.DataFrame], na: frozenset) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = [r for r in first_sheet_rows(bytes(content)) if any(v not in (None, "") for v in r)]
            if len(rows) < 2:
                continue
            header = header_names([h or "" for h in rows[0]])
            width = len(header)
            values = [None if v is None or v in na else v for row in rows[1:] for v in (row + [None] * width)[:width]]
            n = len(rows) - 1
            yield pd.DataFrame({"source_file": path, "row_number": [i for i in range(1, n + 1) for _ in header],
                                "ordinal": [*range(width)] * n, "column_name": header * n,
                                "value": pd.Series(values, dtype=object)})


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """(path, content) of every workbook in a folder."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def workbook_cells(files: DataFrame) -> DataFrame:
    """(source_file, row_number, ordinal, column_name, value) for every data cell of every workbook (path, content)."""
    na = frozenset(NA_TOKENS)
    return files.select("path", "content").mapInPandas(lambda it: _cells(it, na), CELL_SCHEMA)


def read_workbooks(files: DataFrame) -> DataFrame:
    """All workbooks (path, content) as one table: source_file, row_number and one typed column
    per distinct header name (bigint, double, boolean or string, inferred over all files)."""
    cells = workbook_cells(files)
    types = infer_types(cells, ["column_name"]).select("column_name", "dtype")
    order = cells.groupBy("column_name").agg(F.min("ordinal").alias("o"))
    columns = [(r["column_name"], r["dtype"]) for r in types.join(order, "column_name").orderBy("o", "column_name").collect()]
    wide = (cells.groupBy("source_file", "row_number")
            .pivot("column_name", [c for c, _ in columns]).agg(F.first("value")))
    cast = {"bigint": "bigint", "double": "double", "string": "string"}
    out = [F.col("source_file"), F.col("row_number")]
    for name, dtype in columns:
        c = F.col(f"`{name}`")
        if dtype == "boolean":
            out.append((F.lower(c) == "true").alias(name))
        else:
            out.append(c.cast(cast[dtype]).alias(name))
    return wide.select(*out)
