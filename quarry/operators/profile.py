"""Profiling aggregations: sizes, missing values, moments, quartiles, modes, distinct
counts, top values, correlations, outliers, histograms and box figures.

A full profile takes a fixed number of passes however wide the table is:
one global aggregate for counts, moments and quantile sketches, and one
frequency table `(column, value, count)` per value type that feeds distinct
counts, modes, exact quartiles, top values and outlier counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DecimalType,
                               DoubleType, FloatType, IntegerType, LongType, MapType, ShortType,
                               ByteType, StringType, StructType, TimestampNTZType, TimestampType)

from quarry.functions.stats import q, sample_kurtosis, sample_skewness, sample_std
from quarry.operators.quantiles import bracket_exprs, frequency_table
from quarry.operators.schema import int_float_columns, role_of, string_columns
from quarry.session import ship_with_tasks

QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["q25", "median", "q75"]

#: A smaller part of a column's sum of squares is a rounding error and no variance.
ROUNDING = 1e-12
PROFILE_SCHEMA = (
    "column_name string, ordinal int, dtype string, role string, n_missing bigint, "
    "pct_missing double, n_distinct bigint, mean double, std double, min double, q25 double, "
    "median double, q75 double, max double, skew double, kurtosis double, mode double, "
    "n_zeros bigint, n_negatives bigint, lower_bound double, upper_bound double, n_outliers bigint")


def _long(df: DataFrame, names: list[str], cast: str) -> DataFrame:
    """Unpivot `names` into (column_name, v) with v cast to `cast`; nulls are dropped."""
    cols = [q(n).cast(cast).alias(f"c{i}") for i, n in enumerate(names)]
    wide = df.select(*cols)
    long_df = wide.unpivot([], [f"c{i}" for i in range(len(names))], "slot", "v")
    mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"c{i}"), F.lit(n))])
    return long_df.where(F.col("v").isNotNull()).select(mapping[F.col("slot")].alias("column_name"), "v")


def _long_keys(df: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, v) with v a 128-bit fingerprint of the value's text, for distinct counts.

    Long texts (free-text notes run to thousands of characters) then cost
    sixteen bytes each in the shuffle; two independent 64-bit hashes make a
    collision among even 10^12 distinct values a chance of about 10^-15.
    """
    long_df = _long(df, names, "string")
    return long_df.select("column_name", F.struct(F.xxhash64("v").alias("a"),
                                                  F.xxhash64(F.lit("\u0001"), "v").alias("b")).alias("v"))


def _rows(one_row: DataFrame, structs: list) -> DataFrame:
    """Explode a list of same-typed structs of a one-row aggregate into rows."""
    return one_row.select(F.inline(F.array(*structs)))


def numeric_moments(df: DataFrame, names: list[str], with_brackets: bool = True) -> DataFrame:
    """(column_name, n, mean, std, min, max, n_zeros, n_negatives, skew, kurtosis[, __lo, __hi]).

    Computed on the long form (column_name, v): one pass whose aggregate list
    does not grow with the table's width, grouped by column name, so the
    partial aggregation keeps one small buffer per column and partition.
    Every column in `names` gets a row, with NULL statistics when it has no values.
    """
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, n bigint")
    c = F.col("v")
    parts = [F.count(c).alias("n"), F.avg(c).alias("mean"), sample_std(c).alias("std"), F.min(c).alias("min"),
             F.max(c).alias("max"), F.count_if(c == 0).cast("bigint").alias("n_zeros"),
             F.count_if(c < 0).cast("bigint").alias("n_negatives"),
             sample_skewness(c).alias("skew"), sample_kurtosis(c).alias("kurtosis")]
    if with_brackets:
        parts += list(bracket_exprs(c, QUARTILES))
    stats = _long(df, names, "double").groupBy("column_name").agg(*parts)
    order = df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, __o int")
    filled = order.join(stats, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    for col in ("n_zeros", "n_negatives"):
        filled = filled.withColumn(col, F.coalesce(col, F.lit(0)).cast("bigint"))
    return filled.orderBy("__o").drop("__o")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column with the full set of profile statistics (see PROFILE_SCHEMA).

    Numeric means integer or floating; strings are categorical; every other type
    gets only missing and distinct counts. Runs a fixed number of passes however
    wide the table is; the result, one row per column, is assembled from
    per-column statistics.
    """
    from quarry.operators.numeric_stats import numeric_stats
    spark = df.sparkSession
    fields = df.schema.fields
    num = int_float_columns(df)
    others = [f.name for f in fields if f.name not in set(num)]
    counts = df.agg(F.count(F.lit(1)).alias("N"),
                    *[F.count_if(q(f.name).isNull()).alias(f"m{i}") for i, f in enumerate(fields)]).first()
    n_rows = counts["N"]
    nd_other = {}
    if others:
        nd_other = {r["column_name"]: r["nd"] for r in
                    frequency_table(_long_keys(df, others), ["column_name"])
                    .groupBy("column_name").agg(F.count(F.lit(1)).alias("nd")).collect()}
    stats = numeric_stats(df, num)
    rows = []
    for i, f in enumerate(fields):
        n_missing = counts[f"m{i}"]
        base = [f.name, i, f.dataType.simpleString(),
                "numeric" if f.name in stats else role_of(f.dataType),
                n_missing, (100.0 * n_missing / n_rows) if n_rows else None]
        if f.name in stats:
            s = stats[f.name]
            rows.append(tuple(base + [s.get("n_distinct", 0), s.get("mean"), s.get("std"), s.get("min"),
                                      s.get("q0.25"), s.get("q0.5"), s.get("q0.75"), s.get("max"), s.get("skew"),
                                      s.get("kurtosis"), s.get("mode"), s.get("n_zeros", 0),
                                      s.get("n_negatives", 0), s.get("lower_bound"), s.get("upper_bound"),
                                      s.get("n_outliers", 0)]))
        else:
            rows.append(tuple(base + [nd_other.get(f.name, 0)] + [None] * 15))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def logical_size_expr(df: DataFrame):
    """Logical bytes per row: fixed widths for numbers and times, UTF-8 length for text."""
    parts = []
    for f in df.schema.fields:
        c = q(f.name)
        dt = f.dataType
        if isinstance(dt, (LongType, DoubleType, TimestampType, TimestampNTZType)):
            w = F.lit(8)
        elif isinstance(dt, (IntegerType, FloatType, DateType)):
            w = F.lit(4)
        elif isinstance(dt, ShortType):
            w = F.lit(2)
        elif isinstance(dt, (BooleanType, ByteType)):
            w = F.lit(1)
        elif isinstance(dt, DecimalType):
            w = F.lit(16)
        elif isinstance(dt, (StringType, BinaryType)):
            w = F.octet_length(c)
        elif isinstance(dt, ArrayType) and isinstance(dt.elementType, (DoubleType, LongType)):
            w = F.size(c) * 8
        else:
            w = F.octet_length(F.to_json(c)) if isinstance(dt, (ArrayType, MapType, StructType)) \
                else F.octet_length(c.cast("string"))
        parts.append(F.when(c.isNotNull(), w).otherwise(0).cast("bigint"))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def overview(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns, n_duplicates, n_missing, size_bytes."""
    n_missing = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        n_missing = n_missing + F.count_if(q(f.name).isNull()).cast("bigint")
    base = df.agg(F.count(F.lit(1)).alias("n_rows"), n_missing.alias("n_missing"),
                  F.sum(logical_size_expr(df)).alias("size_bytes"))
    n_dups = duplicate_count(df).select("n_duplicates").scalar()
    return (base
            .select(F.col("n_rows").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("n_columns"),
                    n_dups.cast("bigint").alias("n_duplicates"), F.col("n_missing").cast("bigint"),
                    F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes")))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_duplicates (rows equal in every column to an earlier row).

    Grouping by every column treats nulls as equal; repeats are combined on the
    map side, so a hot repeated row never lands whole in one task.
    """
    groups = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("k"))
    return groups.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_duplicates, pct_duplicates) for one table."""
    return duplicate_count(df).select(
        F.lit(table_name).alias("table_name"), "n_rows", "n_duplicates",
        F.try_divide(100.0 * F.col("n_duplicates"), F.col("n_rows")).alias("pct_duplicates"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with any null: column_name, n_missing, pct_missing, rank, total_missing."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("N"),
                    *[F.count_if(q(f.name).isNull()).cast("bigint").alias(f"m{i}")
                      for i, f in enumerate(fields)])
    rows = _rows(counts, [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"),
                                   F.col(f"m{i}").alias("n_missing"), F.col("N").alias("N"))
                          for i, f in enumerate(fields)])
    w_all = Window.partitionBy()
    ranked = (rows.withColumn("total_missing", F.sum("n_missing").over(w_all))
              .where(F.col("n_missing") > 0)
              .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_missing"), "ordinal"))))
    return ranked.select("column_name", "n_missing",
                         F.try_divide(100.0 * F.col("n_missing"), F.col("N")).alias("pct_missing"),
                         F.col("rank").cast("int"), F.col("total_missing").cast("bigint"))


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, std, min, q25, median, q75, max per numeric column (exact quartiles)."""
    from quarry.operators.numeric_stats import numeric_stats
    names = columns if columns is not None else int_float_columns(df)
    stats = numeric_stats(df, names, with_modes=False, with_fences=False)
    rows = [(n, stats[n].get("n", 0), stats[n].get("mean"), stats[n].get("std"), stats[n].get("min"),
             stats[n].get("q0.25"), stats[n].get("q0.5"), stats[n].get("q0.75"), stats[n].get("max")) for n in names]
    return df.sparkSession.createDataFrame(rows, "column_name string, count bigint, mean double, std double, "
                                                 "min double, q25 double, median double, q75 double, max double")


def spark_order(df: DataFrame, names: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, __ord int")


def value_frequencies(df: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, value, count) for the given columns, values as stored text."""
    long_df = _long(df, names, "string")
    return frequency_table(long_df, ["column_name"]).withColumnRenamed("v", "value") \
        .withColumnRenamed("cnt", "count")


def ranked_values(freq: DataFrame, k: int | None) -> DataFrame:
    """Rank values per column by count descending, then value ascending; keep ranks <= k.

    The row_number filter is planned as a per-partition group limit before the
    shuffle, so only k rows per column and partition travel.
    """
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = freq.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def categorical_summary(df: DataFrame, k: int = 10) -> DataFrame:
    """For each string column, its top k values: column_name, rank, value, count, n_distinct."""
    names = string_columns(df)
    freq = value_frequencies(df, names)
    nd = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    top = ranked_values(freq, k)
    return (top.join(nd, "column_name")
            .select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
                    F.col("n_distinct").cast("bigint")))


def top_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The n most frequent non-null values of one column: rank, value, count."""
    freq = value_frequencies(df, [column])
    return ranked_values(freq, n).select(F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))


def category_shares(df: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """Top k values of each column with count and pct of all rows."""
    n = df.agg(F.count(F.lit(1))).scalar()
    freq = value_frequencies(df, columns)
    top = ranked_values(freq, k)
    return top.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
                      F.try_divide(100.0 * F.col("count"), n).alias("pct"))


def correlation_pairs(names: list[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]


def _joint_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the rows that have both columns of each pair: rows, x, y, x * x, y * y and x * y."""
    known = ~np.isnan(values)
    x, present = np.where(known, values, 0.0), known.astype(float)
    sums, squares = x.T @ present, (x * x).T @ present
    return np.stack([present.T @ present, sums, sums.T, squares, squares.T, x.T @ x])


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every pair col1 before col2, over rows where both are present.

    Each task adds up matrix products of its rows, with every column taken from its mean, and sends one row per pair, so
    neither rows nor shuffle grow with the number of pairs times that of rows. r is null where a column doesn't vary.
    """
    names = columns if columns is not None else int_float_columns(df)
    pairs = correlation_pairs(names)
    schema = "col1 string, col2 string, n_pairs bigint, r double"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    numbers = df.select(*[q(name).cast("double").alias(f"c{i}") for i, name in enumerate(names)])
    means = numbers.agg(*[F.avg(name).alias(name) for name in numbers.columns]).first()
    centred = numbers.select(*[(F.col(name) - F.lit(means[name] or 0.0)).alias(name) for name in numbers.columns])
    first, second = np.array(pairs).T

    def add(batches):
        total = None
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
            total = _joint_sums(values) if total is None else total + _joint_sums(values)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first))), *[pa.array(part[first, second]) for part in total]],
                                             ["pair", "n", "x", "y", "xx", "yy", "xy"])

    ship_with_tasks(sys.modules[__name__])
    parts = centred.mapInArrow(add, "pair long, n double, x double, y double, xx double, yy double, xy double")
    sums = parts.groupBy("pair").agg(*[F.sum(name).alias(name) for name in ("n", "x", "y", "xx", "yy", "xy")])
    vx, vy = (F.col(f"{c}{c}") - F.try_divide(F.col(c) * F.col(c), F.col("n")) for c in "xy")
    varies = (vx > ROUNDING * F.col("xx")) & (vy > ROUNDING * F.col("yy"))
    r = F.when(varies, (F.col("xy") - F.try_divide(F.col("x") * F.col("y"), F.col("n"))) / F.sqrt(vx * vy))
    meta = df.sparkSession.createDataFrame([(k, names[i], names[j]) for k, (i, j) in enumerate(pairs)], "pair long, col1 string, col2 string")
    return (meta.join(sums, "pair", "left")
            .select("pair", "col1", "col2", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"), r.alias("r"))
            .orderBy("pair").drop("pair"))


def high_correlations(df: DataFrame, threshold: float = 0.5, strong: float = 0.8,
                      columns: list[str] | None = None) -> DataFrame:
    """Pairs with abs(r) > threshold, strongest first, flagged strong above `strong`."""
    names = columns if columns is not None else int_float_columns(df)
    pos = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))]) if names else None
    cm = correlation_matrix(df, names)
    kept = cm.where(F.abs("r") > threshold)
    if pos is not None:
        kept = kept.withColumn("i1", pos[F.col("col1")]).withColumn("i2", pos[F.col("col2")])
    w = Window.orderBy(F.desc(F.abs("r")), "i1", "i2")
    return kept.select(F.row_number().over(w).cast("int").alias("rank"), "col1", "col2", "r",
                       (F.abs("r") > strong).alias("strong"))


def iqr_bounds(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """(lower_bound, upper_bound): the 1.5·IQR fences of one column from exact quartiles."""
    from quarry.operators.numeric_stats import numeric_stats
    s = numeric_stats(df, [column], with_modes=False, with_fences=True)[column]
    return s.get("lower_bound"), s.get("upper_bound")


def outlier_rows(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows whose `column` lies strictly outside the IQR fences, with the fences attached.

    The fences are two numbers computed first, so the row filter is a plain
    projection and filter on the scan: no join, no shuffle.
    """
    lo_v, hi_v = iqr_bounds(df, column)
    lo, hi = F.lit(lo_v).cast("double"), F.lit(hi_v).cast("double")
    c = q(column).cast("double")
    return (df.select(*[q(k) for k in keep], c.alias(column))
            .where((c < lo) | (c > hi))
            .select(*[q(k) for k in keep], q(column), lo.alias("lower_bound"), hi.alias("upper_bound")))


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """All (x, y) points where both are present; nothing sampled or rounded."""
    return (df.select(q(x).cast("double").alias("x"), q(y).cast("double").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts in `bins` equal-width bins over [min, max]; the last bin holds max.

    Empty bins are included; a constant column gives one bin 0 with every value.
    """
    spark = df.sparkSession
    c = q(column).cast("double")
    vals = df.select(c.alias("x")).where(F.col("x").isNotNull())
    m = vals.agg(F.min("x")).scalar()
    M = vals.agg(F.max("x")).scalar()
    width = (M - m) / bins
    idx = F.when(M == m, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("x") - m) / width).cast("int")))
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .where(m.isNotNull() & ((M > m) | (F.col("bin") == 0))))
    lower = F.when(M == m, m).otherwise(m + F.col("bin") * width)
    upper = (F.when(M == m, m)
             .when(F.col("bin") == bins - 1, M)
             .otherwise(m + (F.col("bin") + 1) * width))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def box_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and points beyond them."""
    from quarry.operators.numeric_stats import numeric_stats
    names = columns if columns is not None else int_float_columns(df)
    stats = numeric_stats(df, names, with_modes=False, with_fences=True)
    rows = [(n, stats[n].get("q0.25"), stats[n].get("q0.5"), stats[n].get("q0.75"), stats[n].get("whisker_low"),
             stats[n].get("whisker_high"), stats[n].get("n_outliers", 0)) for n in names]
    return df.sparkSession.createDataFrame(rows, "column_name string, q25 double, median double, q75 double, "
                                                 "whisker_low double, whisker_high double, n_beyond bigint")


def outlier_summary(df: DataFrame) -> DataFrame:
    """Numeric columns with values outside the IQR fences, most of them first, with the share of all rows."""
    from quarry.operators.numeric_stats import numeric_stats
    names, n = int_float_columns(df), df.count()
    stats = numeric_stats(df, names, with_modes=False, with_fences=True)
    found = sorted((-stats[name]["n_outliers"], i, name) for i, name in enumerate(names) if stats[name].get("n_outliers"))
    rows = [(rank, name, stats[name]["lower_bound"], stats[name]["upper_bound"], -less, 100.0 * -less / n)
            for rank, (less, _, name) in enumerate(found, 1)]
    return df.sparkSession.createDataFrame(rows, "rank int, column_name string, lower_bound double, upper_bound double, "
                                                 "n_outliers bigint, pct_outliers double")


def numeric_modes(df: DataFrame) -> DataFrame:
    """Most frequent value of each numeric column, the smallest on ties; null for columns without values."""
    names = int_float_columns(df)
    counted = frequency_table(_long(df, names, "double"), ["column_name"])
    modes = counted.groupBy("column_name").agg(F.min_by("v", F.struct((-F.col("cnt")).alias("less"), "v")).alias("mode"))
    return spark_order(df, names).join(modes, "column_name", "left").select("column_name", "mode")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Number of different non-null values of every column."""
    counted = _long_keys(df, df.columns).distinct().groupBy("column_name").agg(F.count("*").alias("n_distinct"))
    return spark_order(df, df.columns).join(counted, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))


def shape_label(skew):
    return (F.when(skew.isNull(), F.lit(None).cast("string"))
            .when(F.abs(skew) > 2, "high").when(F.abs(skew) > 1, "moderate").otherwise("near normal"))


def direction_label(skew):
    return (F.when(skew.isNull(), F.lit(None).cast("string"))
            .when(skew > 0, "right").when(skew < 0, "left").otherwise("none"))


def distribution_shape(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Skew (G1) of each numeric column with a shape and a direction label."""
    names = columns if columns is not None else int_float_columns(df)
    moments = numeric_moments(df, names, with_brackets=False)
    return moments.select("column_name", "skew", shape_label(F.col("skew")).alias("shape"),
                          direction_label(F.col("skew")).alias("direction"))


def column_stat(df: DataFrame, column: str) -> DataFrame:
    """mean, max, min, median, std and distinct count of one column, one row each."""
    from quarry.operators.numeric_stats import numeric_stats
    st = numeric_stats(df, [column], probs=[0.5], with_modes=True, with_fences=False)[column]
    rows = [("mean", st.get("mean")), ("max", st.get("max")), ("min", st.get("min")), ("median", st.get("q0.5")),
            ("std", st.get("std")), ("distinct", float(st.get("n_distinct", 0)))]
    return df.sparkSession.createDataFrame(rows, "statistic string, value double")


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first n rows in `order_by` order with their position; a top-n, not a full sort."""
    w = Window.orderBy(*[q(c) for c in order_by])
    return (df.orderBy(*[q(c) for c in order_by]).limit(n)
            .withColumn("row_number", F.row_number().over(w).cast("int"))
            .select("row_number", *[q(c) for c in df.columns]))


def first_distinct(df: DataFrame, column: str, order_by: list[str], time_col: str, k: int = 10) -> DataFrame:
    """The k distinct values (null included) whose first row comes earliest in `order_by` order."""
    key = F.struct(*[q(c).alias(f"o{i}") for i, c in enumerate(order_by)])
    firsts = (df.select(q(column).alias("value"), key.alias("key"), q(time_col).alias("t"))
              .groupBy("value").agg(F.min_by("t", "key").alias("first_t"), F.min("key").alias("key")))
    w = Window.orderBy("key")
    return (firsts.orderBy("key").limit(k)
            .select(F.row_number().over(w).cast("int").alias("position"), "value",
                    F.col("first_t").alias("first_received_at")))


def approx_quantiles(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quartiles: rank error at most n/accuracy."""
    names = columns if columns is not None else int_float_columns(df)
    structs = [F.struct(F.lit(n).alias("column_name"), F.count(q(n)).cast("bigint").alias("n"),
                        F.percentile_approx(q(n).cast("double"), QUARTILES, accuracy).alias("qs"))
               .alias(f"s{i}") for i, n in enumerate(names)]
    rows = _rows(df.agg(*structs), [F.col(f"s{i}") for i in range(len(names))])
    return rows.select("column_name", "n", F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("median"),
                       F.col("qs")[2].alias("q75"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts of every column with exact non-null counts, one pass."""
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = q(f.name)
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        structs.append(F.struct(F.lit(f.name).alias("column_name"), F.count(c).cast("bigint").alias("n_nonnull"),
                                F.approx_count_distinct(c, rsd).cast("bigint").alias("n_distinct_approx"))
                       .alias(f"s{i}"))
    return _rows(df.agg(*structs), [F.col(f"s{i}") for i in range(len(structs))])
