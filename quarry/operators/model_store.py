"""Saved preparations, models and results, kept in the shared state folder.

Each training run writes into its own new folder and appends one row to a
registry table; loading picks the newest run for the same source and spec.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_id, state_dir

REGISTRY_SCHEMA = "name string, fingerprint string, run_path string, best_model string, created_at timestamp"


def models_root(spark: SparkSession) -> str:
    return f"{state_dir(spark)}/models"


def fingerprint(df: DataFrame, spec: str) -> str:
    """Identify a training source by its files' paths, sizes and times of change, and the training spec.

    The files are listed and combined by the executors, so a table of any number of files gives one number.
    """
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(F.xxhash64(file).alias("file")).distinct()
    seen = files.agg(F.sum(F.col("file").cast("decimal(38, 0)")), F.count("*")).first()
    return hashlib.sha1(f"{tuple(map(str, seen))}\n{spec}".encode()).hexdigest()


def new_run_path(spark: SparkSession, name: str) -> str:
    return f"{models_root(spark)}/{name}/run={new_run_id()}"


def register(spark: SparkSession, name: str, fp: str, run_path: str, best_model: str) -> None:
    row = [(name, fp, run_path, best_model, datetime.now(timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{models_root(spark)}/_registry")


def latest_run(spark: SparkSession, name: str, fp: str):
    """The newest registry row for (name, fingerprint), or None."""
    path = f"{models_root(spark)}/_registry"
    try:
        reg = spark.read.schema(REGISTRY_SCHEMA).parquet(path)
        return (reg.where((F.col("name") == name) & (F.col("fingerprint") == fp))
                .orderBy(F.desc("created_at")).first())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def saved_result(df: DataFrame, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that `build` makes from a source: made and saved once, and again whenever the source's files change."""
    spark, source = df.sparkSession, fingerprint(df, name)
    known = latest_run(spark, name, source)
    if known is not None:
        return spark.read.parquet(known["run_path"])
    path = new_run_path(spark, name)
    build().write.parquet(path)
    register(spark, name, source, path, "")
    return spark.read.parquet(path)
