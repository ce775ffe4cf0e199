"""Reading stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def normalise_nan(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so it counts as missing and never poisons avg or max."""
    if not any(isinstance(f.dataType, (DoubleType, FloatType)) for f in df.schema.fields):
        return df
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A small table stored as one unsplittable row group is read by one task;
    every later per-row step would then run on one core. Such a scan is small
    by construction, so one shuffle is cheap. Apply it after projecting the
    columns a computation needs. Scans that already have enough splits (every
    large table) are left untouched.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, nan_as_null: bool = True,
               balance: bool = False) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, with NaN read as NULL unless disabled (`balance` spreads it)."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if balance:
        df = spread(df)
    return normalise_nan(df) if nan_as_null else df
