"""Typed tables from uploaded files. All file contents are made up for the tests."""

import io
import zipfile
from datetime import datetime

from quarry.plans import uploads
from quarry.sources.csv_text import csv_cells
from quarry.sources.xlsx import read_workbooks
from tests.compare import data_dir

HEADER = "ID,year,loan_amount,income,property_value,Upfront_charges,Region,Credit_Score,Status,id"


def files(spark, *contents, names=None):
    rows = [(i, (names or {}).get(i, f"{i}.csv"), datetime(2024, 1, 10 - i), text) for i, text in enumerate(contents)]
    return spark.createDataFrame(rows, "upload_id long, file_name string, uploaded_at timestamp_ntz, content string")


def test_loan_files_keep_every_row_and_set_misfits_aside(spark):
    loans = f"{HEADER}\n+7,2020,1e3,?,61.3%,NA,North ,99999999999999999999,1,8\n,,,,,,,,,\n9\n"
    got = uploads.combine_loan_files(files(spark, loans, loans, "a,b\n1,2\n", names={0: "x.csv", 1: "x.csv"})).orderBy("row_number").collect()
    assert [(r.upload_id, r.row_number, r.id, r.n_rejected) for r in got] == [(1, 1, 7, 3), (1, 2, None, 0), (1, 3, 9, 0)]
    assert (got[0].loan_amount, got[0].region, got[0].income, got[0].credit_score) == (1000.0, "North ", None, None)
    assert {tuple(cell) for cell in got[0].rejected} == {("income", "?"), ("property_value", "61.3%"), ("credit_score", "99999999999999999999")}


def test_uploads_are_described_by_typed_values(spark):
    many = "amount,y\n" + "".join(f"{i},{i}.5\n" for i in range(16)) + "1.0,1.5\n01,1.50\n"
    data = files(spark, many, "a,my class\nx,1\n", "a,b\n", "", "a,b\n" + "".join(f"1,{i}\n" for i in range(21)))
    got = uploads.describe_uploads(data, uploads.type_cells(csv_cells(data))).orderBy("upload_id").collect()
    assert [tuple(r)[1:] for r in got] == [
        (18, 2, 2, 0, "y", "exact", "regression"), (1, 2, 0, 0, "my class", "contains", "classification"),
        (0, 2, 0, 0, "b", "last", "classification"), (0, 0, 0, 0, None, None, None), (21, 2, 0, 0, None, None, None)]


def test_upload_jobs_run(spark):
    base = data_dir("odd")
    n = spark.read.parquet(f"{base}/uploads.parquet").count()
    assert uploads.analyse_uploads(spark, base).count() == n
    assert uploads.load_loan_files(spark, base).where("upload_id is null").count() == 0


def workbook(rows: list[list]) -> bytes:
    """A small workbook with text and number cells."""
    main, office = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    cell = lambda ref, v: f'<c r="{ref}"><v>{v}</v></c>' if isinstance(v, (int, float)) else f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    lines = "".join(f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row) if v is not None) + "</row>"
                    for i, row in enumerate(rows, 1))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="r1" Type="{office}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{lines}</sheetData></worksheet>')
    return buffer.getvalue()


def test_workbooks_become_one_typed_table(spark):
    data = [("a", workbook([["n", "name"], [1, "x"], [None, "NA"], [2.5, None]])), ("b", workbook([["n", "ok"], [3, "TRUE"]])), ("c", workbook([["n"]]))]
    got = read_workbooks(spark.createDataFrame(data, "path string, content binary"))
    assert {tuple(r) for r in got.select("source_file", "row_number", "n", "name", "ok").collect()} == {
        ("a", 1, 1.0, "x", None), ("a", 2, None, None, None), ("a", 3, 2.5, None, None), ("b", 1, 3.0, None, True)}


def test_stored_workbooks_are_read(spark):
    assert uploads.scan_xlsx(spark, data_dir()).count() > 0
