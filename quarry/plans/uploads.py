"""Jobs over analysts' uploaded files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.target import TARGET_KEYWORDS
from quarry.session import write_table
from quarry.sources.csv_text import INT_RE, csv_cells, csv_headers, infer_types, profile_csv_files
from quarry.sources.tables import read_table
from quarry.sources.xlsx import read_workbooks

#: Columns of a loan file and their types.
LOAN_FILE_COLUMNS = {"id": "bigint", "year": "bigint", "loan_amount": "double", "income": "double", "property_value": "double",
                     "upfront_charges": "double", "region": "string", "credit_score": "bigint", "status": "bigint"}
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_LAST_DISTINCT = 20
MAX_CLASSES = 15


def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded CSV file as one long table of cells, NA tokens nulled."""
    return csv_cells(read_table(spark, base_dir, "uploads"))


def scan_xlsx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded workbook's first sheet, as one typed table."""
    path = F.concat_ws("/", F.col("workbook_id").cast("string"), "file_name")
    return read_workbooks(read_table(spark, base_dir, "workbooks").select(path.alias("path"), "content"))


def profile_uploaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred type, missing and distinct counts of each column of each upload, written as a table."""
    return write_table(profile_csv_files(read_table(spark, base_dir, "uploads")), "upload_profiles", spark)


def typed(value: Column, dtype: str) -> Column:
    """A field's text as a number; null if it isn't one of that type. Text stays as it is."""
    if dtype == "string":
        return value
    number = F.when(value.rlike(INT_RE if dtype == "bigint" else DECIMAL), value.try_cast(dtype))
    return number if dtype == "bigint" else F.when(F.abs(number) < float("inf"), number)


def combine_loan_files(files: DataFrame) -> DataFrame:
    """Rows of all loan files among uploads, each with `rejected`: its (column_name, value) that don't fit their type.

    A loan file has all LOAN_FILE_COLUMNS in its header, in any case. Of equal files under one name, the first is read.
    """
    first = files.groupBy("file_name", F.sha2("content", 256)).agg(F.min(F.struct("uploaded_at", "upload_id")).alias("first"))
    cells = csv_cells(files.join(first.select("first.upload_id"), "upload_id", "left_semi"))
    name = F.lower("column_name")
    rows = cells.where(name.isin(*LOAN_FILE_COLUMNS)).groupBy("upload_id", "row_number").agg(
        *[F.min(F.when(name == column, F.struct("ordinal", "value"))).alias(column) for column in LOAN_FILE_COLUMNS])
    rows = rows.dropna(subset=list(LOAN_FILE_COLUMNS))
    unfit = F.filter(F.array(*[
        F.when(F.col(f"{column}.value").isNotNull() & typed(F.col(f"{column}.value"), dtype).isNull(),
               F.struct(F.lit(column).alias("column_name"), F.col(f"{column}.value").alias("value")))
        for column, dtype in LOAN_FILE_COLUMNS.items()]), lambda cell: cell.isNotNull())
    return rows.select("upload_id", "row_number", *[typed(F.col(f"{column}.value"), dtype).alias(column)
                                                    for column, dtype in LOAN_FILE_COLUMNS.items()],
                       F.size(unfit).alias("n_rejected"), unfit.alias("rejected"))


def load_loan_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All uploaded loan files as one typed table; cells that don't fit their column's type go to a table of their own."""
    rows = write_table(combine_loan_files(read_table(spark, base_dir, "uploads")), "loan_file_rows")
    write_table(rows.select("upload_id", "row_number", F.inline("rejected")), "loan_file_rejected_cells")
    return rows.drop("rejected")


def type_cells(cells: DataFrame) -> DataFrame:
    """Cells with their value in the column of their type: as_bigint, as_double, as_boolean or as_string."""
    types = infer_types(cells, ["upload_id", "ordinal"]).select("upload_id", "ordinal", "dtype")
    value, dtype = F.col("value"), F.col("dtype")
    return cells.join(types, ["upload_id", "ordinal"]).select(
        "upload_id", "row_number", "ordinal", "column_name", "dtype",
        F.when(dtype == "bigint", value.try_cast("bigint")).alias("as_bigint"),
        (F.when(dtype == "double", value.try_cast("double")) + F.lit(0.0)).alias("as_double"),  # -0.0 becomes 0.0
        F.when(dtype == "boolean", F.lower(value) == "true").alias("as_boolean"),
        F.when(dtype == "string", value).alias("as_string"))


def describe_uploads(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Size, repeated rows, missing cells, likely target and modelling task of every file, from its typed cells."""
    value = F.coalesce(F.col("as_bigint").cast("string"), F.col("as_double").cast("string"),
                       F.col("as_boolean").cast("string"), F.col("as_string"))
    cells = cells.withColumn("value", value)
    rows = cells.groupBy("upload_id", "row_number").agg(
        F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("ordinal", "value")))), 256).alias("content"),
        F.count_if(F.col("value").isNull()).alias("n_missing"))
    kinds = rows.groupBy("upload_id", "content").agg(F.count("*").alias("n"), F.sum("n_missing").alias("n_missing"))
    sizes = kinds.groupBy("upload_id").agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_duplicates"),
                                           F.sum("n_missing").alias("n_missing"))
    distinct = cells.groupBy("upload_id", "ordinal").agg(F.first("dtype").alias("dtype"), F.count_distinct("value").alias("n_distinct"))
    name = F.lower(F.regexp_replace("column_name", r"^\s+|\s+$", ""))
    held = F.lit(False)
    for keyword in TARGET_KEYWORDS:
        held = held | F.contains(name, F.lit(keyword)) if keyword != "y" else held
    last = F.col("ordinal") == F.max("ordinal").over(Window.partitionBy("upload_id"))
    few = F.coalesce("n_distinct", F.lit(0)) <= MAX_LAST_DISTINCT
    rule = F.when(name.isin(*TARGET_KEYWORDS), 1).when(held, 2).when(last & few, 3)
    columns = csv_headers(files).join(distinct, ["upload_id", "ordinal"], "left").withColumn("rule", rule)
    target = F.min(F.when(F.col("rule").isNotNull(), F.struct("rule", "ordinal", "column_name", "dtype", "n_distinct")))
    targets = columns.groupBy("upload_id").agg(F.count("*").cast("int").alias("n_columns"), target.alias("target"))
    many = F.col("target.dtype").isin("bigint", "double") & (F.col("target.n_distinct") > MAX_CLASSES)
    count = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind).alias(column)
    return files.select("upload_id").join(sizes, "upload_id", "left").join(targets, "upload_id", "left").select(
        "upload_id", count("n_rows", "bigint"), count("n_columns", "int"), count("n_duplicates", "bigint"), count("n_missing", "bigint"),
        F.col("target.column_name").alias("target_column"),
        F.when(F.col("target.rule") == 1, "exact").when(F.col("target.rule") == 2, "contains")
        .when(F.col("target.rule") == 3, "last").alias("rule"),
        F.when(many, "regression").when(F.col("target").isNotNull(), "classification").alias("task"))


def analyse_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each uploaded CSV file holds and could be used to predict. The typed cells of all files are written as a table."""
    files = read_table(spark, base_dir, "uploads")
    return describe_uploads(files, write_table(type_cells(csv_cells(files)), "upload_cells"))
