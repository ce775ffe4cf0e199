"""Tables stored as folders, very long integers and constant groups."""

import os

from quarry.operators.target import welch_ttest
from quarry.sources.csv_text import infer_types
from quarry.streaming.sources import read_stream, run_to_end


def test_streams_read_files_and_folders(spark, tmp_path):
    base = str(tmp_path)
    spark.range(100).repartition(4).write.parquet(os.path.join(base, "folder.parquet"))
    spark.range(30).coalesce(1).write.parquet(os.path.join(base, "parts"))
    part = next(name for name in os.listdir(os.path.join(base, "parts")) if name.startswith("part"))
    os.link(os.path.join(base, "parts", part), os.path.join(base, "single.parquet"))
    for name, rows in (("folder", 100), ("single", 30)):
        run_to_end(read_stream(spark, base, name), os.path.join(base, f"{name}-out"), os.path.join(base, f"{name}-state"))
        assert spark.read.parquet(os.path.join(base, f"{name}-out")).count() == rows


def test_integers_beyond_64_bits_are_doubles(spark):
    cells = spark.createDataFrame([("a", "1" * 40), ("a", "2"), ("b", "3")], "name string, value string")
    assert {r["name"]: r["dtype"] for r in infer_types(cells, ["name"]).collect()} == {"a": "double", "b": "bigint"}


def test_constant_groups_have_no_t_value(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 1.0), (1, 2.0), (1, 2.0)], "status int, income double")
    row = welch_ttest(df, "income", "status").first()
    assert row["t"] is None and row["df"] is None
