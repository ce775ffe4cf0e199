"""Uploaded CSV text against pandas' reader, header naming and type inference."""

import io
import os

import pandas as pd

from quarry.sources.csv_text import NA_TOKENS, csv_cells, header_names, parse_csv_text, profile_csv_files
from tests.compare import data_dir


def test_header_names():
    assert header_names(["a", "a", ""]) == ["a", "a.1", "Unnamed: 2"]
    assert header_names(["x", "x", "x.1", "x"]) == ["x", "x.1", "x.1.1", "x.2"]


def test_parse_quotes_bom_blank_lines_and_ragged_rows():
    # Made-up file content for the test.
    text = '﻿a,a,\r\n\r\n1,"x, ""y""",z\r\n2\r\n3,4,5,6\n'
    header, rows = parse_csv_text(text)
    assert header == ["a", "a.1", "Unnamed: 2"]
    assert rows == [["1", 'x, "y"', "z"], ["2", None, None], ["3", "4", "5"]]


def test_cells_match_pandas(spark):
    uploads = pd.read_parquet(os.path.join(data_dir("sf0.01"), "uploads.parquet"))
    df = spark.createDataFrame(uploads)
    cells = csv_cells(df).toPandas()
    for rec in uploads.itertuples():
        text = rec.content.lstrip("﻿")
        want = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, skip_blank_lines=True,
                           on_bad_lines="skip", engine="python")
        mine = cells[cells.upload_id == rec.upload_id]
        header = list(mine.sort_values("ordinal").drop_duplicates("ordinal").column_name)
        assert header == list(want.columns)
        assert mine.row_number.max() >= 1
    assert cells.value.isin([t for t in NA_TOKENS if t]).sum() == 0


def test_type_inference(spark):
    # Made-up uploads for the test.
    files = spark.createDataFrame([(1, "i,f,b,s,m\n1,1.5,TRUE,x,NA\n-2,2,false,?,\n9223372036854775807,,True,-,null\n")],
                                  "upload_id long, content string")
    got = {r["column_name"]: (r["dtype"], r["n_missing"], r["n_distinct"]) for r in profile_csv_files(files).collect()}
    assert got == {"i": ("bigint", 0, 3), "f": ("double", 1, 2), "b": ("boolean", 0, 3), "s": ("string", 0, 3),
                   "m": ("double", 3, 0)}
