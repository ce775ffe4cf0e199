"""Shared table lists and helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

# The raw tables of the analysis service, in the order reports list them.
SERVICE_TABLES = ["loan_applications", "students", "question_log", "uploads", "model_scores",
                  "valuations", "fs_events", "fs_snapshots", "request_log"]

LOANS = "loan_applications"
STUDENTS = "students"


def loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOANS)


def students(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STUDENTS)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
