"""Per-column numeric statistics computed in a fixed number of passes.

Pass 1 aggregates the long form (column_name, v) once: counts, moments,
extremes and a quantile sketch per column. If distinct counts and modes are
wanted, pass 2 builds the frequency table (column_name, v, count) and derives
them, exact quartiles, whiskers and outlier counts from it. Otherwise quartiles
and outliers come from the rows, without a shuffle of all values. Only per-column
results (bounded by the number of columns) come back to the driver; every
pass over rows runs on the executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import sample_kurtosis, sample_skewness, sample_std
from quarry.operators.quantiles import DEFAULT_ACCURACY, frequency_table, quantiles_from_brackets, selected_quantiles

QUARTILES = [0.25, 0.5, 0.75]
MOMENT_FIELDS = ["n", "mean", "std", "min", "max", "n_zeros", "n_negatives", "skew", "kurtosis"]


def long_values(df: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, v) for the non-null values of `names`, as double."""
    from quarry.operators.profile import _long
    return _long(df, names, "double")


def moments_pass(long_df: DataFrame, probs: list[float] | None, accuracy: int = DEFAULT_ACCURACY) -> dict:
    c = F.col("v")
    parts = [F.count(c).alias("n"), F.avg(c).alias("mean"), sample_std(c).alias("std"), F.min(c).alias("min"),
             F.max(c).alias("max"), F.count_if(c == 0).alias("n_zeros"), F.count_if(c < 0).alias("n_negatives"),
             sample_skewness(c).alias("skew"), sample_kurtosis(c).alias("kurtosis")]
    margin = 4.0 / accuracy
    if probs:
        brackets = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
        parts.append(F.percentile_approx(c, brackets, accuracy).alias("br"))
    rows = long_df.groupBy("column_name").agg(*parts).collect()
    return {r["column_name"]: r.asDict() for r in rows}


def numeric_stats(df: DataFrame, names: list[str], probs: list[float] | None = None,
                  with_modes: bool = True, with_fences: bool = True,
                  accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict]:
    """Statistics per column: moments, n_distinct, mode, quantiles q{p}, fences, whiskers, outliers.

    Columns without values get NULL statistics and zero counts.
    """
    probs = QUARTILES if probs is None else probs
    out: dict[str, dict] = {n: {"n": 0, "n_zeros": 0, "n_negatives": 0, "n_outliers": 0, "n_distinct": 0}
                            for n in names}
    if not names:
        return out
    spark = df.sparkSession
    from quarry.functions.stats import q
    from quarry.sources.tables import spread
    # The projected columns are read once, spread over the cores and kept for both passes.
    base = spread(df.select(*[q(n) for n in names])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _numeric_stats(base, names, probs, with_modes, with_fences, accuracy, out)
    finally:
        base.unpersist()


def _numeric_stats(df, names, probs, with_modes, with_fences, accuracy, out):
    spark = df.sparkSession
    long_df = long_values(df, names)
    mom = moments_pass(long_df, probs, accuracy)
    for name, r in mom.items():
        out[name].update({k: r[k] for k in MOMENT_FIELDS})
    if with_modes:
        freq = frequency_table(long_df, ["column_name"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for r in (freq.groupBy("column_name")
                      .agg(F.count(F.lit(1)).alias("nd"),
                           F.min_by("v", F.struct((-F.col("cnt")).alias("c"), F.col("v").alias("x"))).alias("mode"))
                      .collect()):
                out[r["column_name"]].update({"n_distinct": r["nd"], "mode": r["mode"]})
            _add_quantiles(spark, freq, mom, probs, with_fences, out)
        finally:
            freq.unpersist()
    else:
        _add_quantiles(spark, long_df, mom, probs, with_fences, out)
    return out


def _add_quantiles(spark, values, mom, probs, with_fences, out):
    """Add quantiles, fences, whiskers and outliers from a frequency table, or from the rows if there is none."""
    counted = "cnt" in values.columns
    k = len(probs or [])
    rows = [(name, r["n"], r["br"][:k], r["br"][k:]) for name, r in mom.items() if k and r["n"]]
    if rows:
        brackets = spark.createDataFrame(rows, "column_name string, n bigint, __lo array<double>, __hi array<double>")
        found = (quantiles_from_brackets(values, brackets, ["column_name"], probs, few_keys=True) if counted
                 else selected_quantiles(values, brackets, ["column_name"], probs))
        for r in found.collect():
            out[r["column_name"]][f"q{r['p']}"] = r["quantile"]
    bounds = []
    for name, s in out.items():
        q1, q3 = s.get("q0.25"), s.get("q0.75")
        if with_fences and q1 is not None and q3 is not None:
            s["lower_bound"] = q1 - 1.5 * (q3 - q1)
            s["upper_bound"] = q3 + 1.5 * (q3 - q1)
            bounds.append((name, s["lower_bound"], s["upper_bound"]))
    if bounds:
        b = spark.createDataFrame(bounds, "column_name string, lo double, hi double")
        outside = (F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))
        n = F.col("cnt") if counted else F.lit(1)
        for r in (values.join(F.broadcast(b), "column_name").groupBy("column_name")
                  .agg(F.sum(F.when(outside, n).otherwise(0)).alias("n_out"),
                       F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("wl"),
                       F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("wh"))
                  .collect()):
            out[r["column_name"]].update({"n_outliers": r["n_out"], "whisker_low": r["wl"], "whisker_high": r["wh"]})
