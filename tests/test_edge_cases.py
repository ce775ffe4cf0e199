"""Small hand-made inputs with known answers: moments, quantiles, correlation, t-test,
imputation, NaN, constants, empty inputs and awkward column names."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import features as FE
from quarry.operators import profile as P
from quarry.operators import target as T
from quarry.operators.quantiles import bracket_exprs, exact_quantiles
from quarry.sources.tables import normalise_nan


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {dtype}")


def prof(spark, values, name="x"):
    return {r["column_name"]: r.asDict() for r in P.column_profile(one_col(spark, values, name)).collect()}[name]


def test_skewed_column_statistics(spark):
    p = prof(spark, [1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 100.0])
    assert p["mean"] == pytest.approx(16.4286, abs=1e-4)
    assert p["std"] == pytest.approx(36.8640, abs=1e-4)
    assert (p["q25"], p["median"], p["q75"]) == (2.0, 3.0, 3.5)
    assert p["mode"] == 2.0
    assert p["skew"] == pytest.approx(2.6420, abs=1e-4)
    assert p["kurtosis"] == pytest.approx(6.9849, abs=1e-4)
    assert p["n_outliers"] == 1


def test_constant_column(spark):
    p = prof(spark, [5.0] * 5)
    assert p["skew"] == 0 and p["kurtosis"] == 0 and p["std"] == 0
    df = spark.createDataFrame([(5.0, float(i)) for i in range(5)], "a double, b double")
    r = P.correlation_matrix(df).first()
    assert r["r"] is None and r["n_pairs"] == 5
    h = P.histogram(one_col(spark, [5.0] * 5), "x", 30).collect()
    assert [(x["bin"], x["count"]) for x in h] == [(0, 5)]


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (None, 1.0), (7.0, 6.0)], "a double, b double")
    r = P.correlation_matrix(df).first()
    assert r["n_pairs"] == 3
    assert r["r"] == pytest.approx(0.8910, abs=1e-4)


def test_welch_ttest_known_values(spark):
    rows = [(0, float(v)) for v in [1, 2, 3, 4, 5]] + [(1, float(v)) for v in [2, 4, 6, 8, 10]]
    df = spark.createDataFrame(rows, "g int, x double")
    r = T.welch_ttest(df, "x", "g").first()
    assert r["t"] == pytest.approx(-1.8974, abs=1e-4)
    assert r["df"] == pytest.approx(5.8824, abs=1e-4)
    assert r["p_value"] == pytest.approx(0.1075, abs=1e-4)
    assert r["significant"] is False


def test_welch_needs_exactly_two_groups(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 3.0), (1, 4.0), (2, 5.0), (2, 6.0)], "g int, x double")
    assert T.welch_ttest(df, "x", "g").count() == 0


def test_median_imputation_averages_middle_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])], "id int, x double")
    out = {r["id"]: r["x"] for r in FE.impute_median(df, ["x"], ["id"]).collect()}
    assert out[4] == 2.5


def test_nan_reads_as_missing(spark):
    df = normalise_nan(one_col(spark, [1.0, float("nan")]))
    p = {r["column_name"]: r for r in P.column_profile(df).collect()}["x"]
    assert p["n_missing"] == 1 and p["mean"] == 1.0


def test_empty_and_all_null_inputs(spark):
    empty = spark.createDataFrame([], "x double, s string")
    rows = {r["column_name"]: r for r in P.column_profile(empty).collect()}
    assert rows["x"]["n_missing"] == 0 and rows["x"]["mean"] is None and rows["x"]["pct_missing"] is None
    nulls = spark.createDataFrame([(None, "a"), (None, "b")], "x double, s string")
    rows = {r["column_name"]: r for r in P.column_profile(nulls).collect()}
    assert rows["x"]["n_missing"] == 2 and rows["x"]["median"] is None and rows["x"]["n_outliers"] == 0
    one = prof(spark, [3.0])
    assert one["std"] is None and one["skew"] is None and one["median"] == 3.0


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1.0, 2.0, "a"), (2.0, 4.5, "b"), (3.0, 1.0, "a")], "`a.b` double, `c d` double, `e``f` string")
    rows = {r["column_name"]: r for r in P.column_profile(df).collect()}
    assert rows["a.b"]["mean"] == 2.0 and rows["c d"]["max"] == 4.5 and rows["e`f"]["n_distinct"] == 2
    assert P.correlation_matrix(df).count() == 1


def test_exact_quantiles_match_sorted_interpolation(spark):
    import random
    rnd = random.Random(7)
    # Large enough that the sketch bracket is used instead of the whole column.
    values = [float(rnd.randint(0, 5000)) for _ in range(60000)] + [1e9] * 3
    df = spark.createDataFrame([("k", v) for v in values], "k string, v double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, ["k"], [0.1, 0.25, 0.5, 0.75, 0.999]).collect()}
    s = sorted(values)
    for p, q in got.items():
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert q == pytest.approx(s[lo] + (s[hi] - s[lo]) * (pos - lo))


def test_quantiles_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 20001).select((F.col("id") % 997).cast("double").alias("x"))
    a = P.describe(df).first().asDict()
    b = P.describe(df.repartition(13)).first().asDict()
    assert a == b


def test_histogram_counts_sum_to_non_null(spark):
    df = one_col(spark, [float(i % 17) for i in range(1000)] + [None] * 5)
    h = P.histogram(df, "x", 10).collect()
    assert len(h) == 10 and sum(r["count"] for r in h) == 1000
    assert h[-1]["upper"] == 16.0


def test_only_values_near_a_quantile_are_counted_one_by_one(spark):
    """Quartiles of many values equal numpy's, and the shuffle carries few of the values."""
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=70_000), np.repeat([0.5, -0.25], 9_000)])
    df = spark.createDataFrame(pd.DataFrame({"k": "a", "v": values})).unionByName(spark.sql("select 'b' as k, double(id % 7) as v from range(50)"))
    got = {(r["k"], r["p"]): r["quantile"] for r in exact_quantiles(df, ["k"], [0.25, 0.5, 0.75], few_keys=True).collect()}
    for p in (0.25, 0.5, 0.75):
        assert got["a", p] == pytest.approx(np.quantile(values, p), abs=1e-12)
        assert got["b", p] == np.quantile(np.arange(50) % 7, p)


def test_correlations_leave_out_nulls_by_pair_and_columns_that_do_not_vary(spark):
    rows = [(1.0, 2.0, 0.1, None), (2.0, None, 0.1, None), (3.0, 5.0, 0.1, None), (4.0, 7.0, 0.1, 1.0), (None, 1.0, 0.1, 2.0)]
    got = {(r["col1"], r["col2"]): (r["n_pairs"], r["r"]) for r in P.correlation_matrix(
        spark.createDataFrame(rows, "a double, b double, c double, d double")).collect()}
    assert got["a", "b"] == (3, pytest.approx(np.corrcoef([1, 3, 4], [2, 5, 7])[0, 1])) and got["b", "d"] == (2, pytest.approx(-1.0))
    assert got["a", "c"] == (4, None) and got["a", "d"] == (1, None)


def test_features_are_chosen_without_counting_every_text(spark, monkeypatch):
    """The choice is that of the full report, also at its limits, and only texts with few values are counted one by one."""
    df = spark.range(4000).selectExpr(
        "id", "if(id % 9 = 0, null, id % 2) as y", "concat('n', id) as note", "string(id % 50) as fifty", "string(id % 51) as more",
        "if(id % 2 = 0, null, 'a') as half", "if(id % 4 < 3, null, 1.5D) as rare", "cast(null as string) as nothing", "current_date() as day",
        "'x' as `odd name.1`")
    report = {r["column_name"] for r in FE.prune_features(df, "y").where("kept").collect()}
    counted = []
    real = FE._long
    monkeypatch.setattr(FE, "_long", lambda table, names, cast: counted.extend(names) or real(table, names, cast))
    monkeypatch.setattr(FE, "_long_keys", None)
    assert FE.kept_features(df, "y") == [c for c in df.columns if c in report]
    assert {"fifty", "odd name.1"} <= report and not {"note", "more", "rare", "nothing", "day"} & report
    assert "note" not in counted and "fifty" in counted
    assert FE.kept_features(df.where("false"), "y") == ["id", "note", "fifty", "more", "half", "rare", "nothing", "odd name.1"]


def test_bounds_of_quantiles_share_one_sketch(spark):
    df = spark.range(1, 100_001).select(F.col("id").cast("double").alias("v"))
    bounds = df.agg(*bracket_exprs(F.col("v"), [0.25, 0.5]))
    assert bounds._jdf.queryExecution().sparkPlan().toString().count("partial_percentile_approx(") == 1
    row = bounds.first()
    assert len(row["__lo"]) == len(row["__hi"]) == 2
    assert all(lo < p * 100_000 < hi for lo, p, hi in zip(row["__lo"], [0.25, 0.5], row["__hi"]))
    assert tuple(df.where("v < 0").agg(*bracket_exprs(F.col("v"), [0.5])).first()) == (None, None)
