"""CSV files held as text in a column (uploads): parsed into a long table of cells.

Each file is parsed on an executor by Python's csv module inside `mapInPandas`
(quoted fields may span lines, which rules out line-based splitting). Files
are independent, so Spark spreads them over tasks; everything after parsing
(null tokens, type inference, profiles) is built-in Spark SQL.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# Field texts read as missing (the common defaults of CSV readers); '?' and '-' are text.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

CELL_SCHEMA = "upload_id long, row_number int, ordinal int, column_name string, value string"


def header_names(raw: list[str]) -> list[str]:
    """Blank names become 'Unnamed: i'; a repeated name gets '.1', '.2', ... in order."""
    names = [n if n.strip() != "" else f"Unnamed: {i}" for i, n in enumerate(raw)]
    seen: dict[str, int] = {}
    used: set[str] = set()
    out = []
    for n in names:
        if n not in used:
            out.append(n)
            used.add(n)
            seen.setdefault(n, 0)
            continue
        k = seen.get(n, 0) + 1
        while f"{n}.{k}" in used:
            k += 1
        seen[n] = k
        out.append(f"{n}.{k}")
        used.add(f"{n}.{k}")
    return out


def parse_csv_text(text: str) -> tuple[list[str], list[list[str]]]:
    """(header, rows) of one CSV text: BOM dropped, blank lines skipped, rows padded or cut."""
    if text.startswith("﻿"):
        text = text[1:]
    csv.field_size_limit(sys.maxsize)  # the default refuses long fields
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r and not (len(r) == 1 and r[0].strip() == "")]
    if not rows:
        return [], []
    header = header_names(rows[0])
    width = len(header)
    body = [(r + [None] * width)[:width] for r in rows[1:]]
    return header, body


def _cells(batches: Iterator[pd.DataFrame], na: frozenset) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, rns, ords, names, vals = [], [], [], [], []
        for uid, text in zip(pdf["upload_id"], pdf["content"]):
            header, body = parse_csv_text(text or "")
            for rn, row in enumerate(body, start=1):
                for j, v in enumerate(row):
                    ids.append(uid)
                    rns.append(rn)
                    ords.append(j)
                    names.append(header[j])
                    vals.append(None if v is None or v in na else v)
        yield pd.DataFrame({"upload_id": pd.Series(ids, dtype="int64"), "row_number": pd.Series(rns, dtype="int32"),
                            "ordinal": pd.Series(ords, dtype="int32"), "column_name": pd.Series(names, dtype=object),
                            "value": pd.Series(vals, dtype=object)})


def csv_cells(files: DataFrame, id_col: str = "upload_id", text_col: str = "content",
              na_tokens: list[str] | None = None) -> DataFrame:
    """One row per file, data row and column: upload_id, row_number, ordinal, column_name, value."""
    na = frozenset(NA_TOKENS if na_tokens is None else na_tokens)
    src = files.select(F.col(id_col).cast("long").alias("upload_id"), F.col(text_col).alias("content"))
    return src.mapInPandas(lambda it: _cells(it, na), CELL_SCHEMA)


def csv_headers(files: DataFrame, id_col: str = "upload_id", text_col: str = "content") -> DataFrame:
    """(upload_id, ordinal, column_name) for every header column, including files without data rows."""
    def run(batches):
        for pdf in batches:
            ids, ords, names = [], [], []
            for uid, text in zip(pdf["upload_id"], pdf["content"]):
                header, _ = parse_csv_text(text or "")
                for j, n in enumerate(header):
                    ids.append(uid)
                    ords.append(j)
                    names.append(n)
            yield pd.DataFrame({"upload_id": pd.Series(ids, dtype="int64"), "ordinal": pd.Series(ords, dtype="int32"),
                                "column_name": pd.Series(names, dtype=object)})
    src = files.select(F.col(id_col).cast("long").alias("upload_id"), F.col(text_col).alias("content"))
    return src.mapInPandas(run, "upload_id long, ordinal int, column_name string")


INT_RE = r"^[+-]?[0-9]+$"
NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Inf|INF|infinity|Infinity)$"


def infer_types(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per column (keys): dtype bigint, double, boolean or string from the present values;
    an all-missing column is double."""
    v = F.col("value")
    present = v.isNotNull()
    in_range = F.expr("try_cast(value AS decimal(38,0))").between(-(2 ** 63), 2 ** 63 - 1)
    is_int = v.rlike(INT_RE) & F.coalesce(in_range, F.lit(False))  # null: more digits than any 64-bit integer
    is_num = v.rlike(NUM_RE)
    is_bool = F.lower(v).isin("true", "false")
    g = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~present).alias("n_missing"),
        F.count_distinct(v).alias("n_distinct"),
        F.count_if(present & ~is_int).alias("bad_int"), F.count_if(present & ~is_num).alias("bad_num"),
        F.count_if(present & ~is_bool).alias("bad_bool"), F.count_if(present).alias("n_present"))
    dtype = (F.when(F.col("n_present") == 0, "double").when(F.col("bad_int") == 0, "bigint")
             .when(F.col("bad_num") == 0, "double").when(F.col("bad_bool") == 0, "boolean").otherwise("string"))
    return g.withColumn("dtype", dtype)


def profile_csv_files(files: DataFrame) -> DataFrame:
    """Per file and column: ordinal, name, inferred dtype, data rows, missing and distinct counts."""
    cells = csv_cells(files)
    typed = infer_types(cells, ["upload_id", "ordinal"])
    heads = csv_headers(files)
    n_rows = cells.groupBy("upload_id").agg(F.max("row_number").alias("rows"))
    return (heads.join(typed, ["upload_id", "ordinal"], "left").join(n_rows, "upload_id", "left")
            .select("upload_id", "ordinal", "column_name", F.coalesce("dtype", F.lit("double")).alias("dtype"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))
