"""Target-aware and grouped aggregations: target detection, task inference, class
balance, group comparison, Welch's t-test, correlations with the target and
conditional rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import pearson, q, student_t_two_sided_p
from quarry.operators.profile import _long_keys
from quarry.operators.quantiles import exact_quantiles, wide_pivot
from quarry.operators.schema import INTEGRAL, FLOATING, int_float_columns

# Name keywords that mark a likely target column, in priority order.
TARGET_KEYWORDS = ["target", "label", "class", "status", "default", "outcome", "result", "placement",
                   "placed", "survived", "churn", "fraud", "diagnosis", "y", "output", "pass", "fail"]


def pick_target_by_name(columns: list[str]) -> tuple[str | None, str | None]:
    """(column, rule) from names alone: 'exact' match first, then 'contains' (not 'y')."""
    names = [c.strip().lower() for c in columns]
    for c, n in zip(columns, names):
        if n in TARGET_KEYWORDS:
            return c, "exact"
    for c, n in zip(columns, names):
        if any(k in n for k in TARGET_KEYWORDS if k != "y"):
            return c, "contains"
    return None, None


def task_expr(is_numeric: bool, n_distinct):
    return F.when(F.lit(is_numeric) & (n_distinct > 15), "regression").otherwise("classification")


def detect_target(df: DataFrame, table_name: str, max_last_distinct: int = 20) -> DataFrame:
    """One row: table_name, target_column, rule ('exact', 'contains', 'last') and task.

    Names decide the first two rules without reading data; the fallback to the
    last column and the task need one distinct count of a single column.
    """
    column, rule = pick_target_by_name(df.columns)
    if column is None:
        column, rule = df.columns[-1], "last"
    dt = df.schema[column].dataType
    is_num = isinstance(dt, INTEGRAL + FLOATING)
    nd = df.agg(F.count_distinct(q(column)).alias("nd"))
    keep = (F.col("nd") <= max_last_distinct) if rule == "last" else F.lit(True)
    return nd.select(
        F.lit(table_name).alias("table_name"),
        F.when(keep, F.lit(column)).alias("target_column"),
        F.when(keep, F.lit(rule)).alias("rule"),
        F.when(keep, task_expr(is_num, F.col("nd"))).alias("task"))


def infer_task(df: DataFrame) -> DataFrame:
    """Every column taken as a target: column_name, n_distinct, task."""
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = q(f.name)
        if not isinstance(f.dataType, INTEGRAL + FLOATING) and f.dataType.typeName() in ("array", "map", "struct"):
            c = F.to_json(c)
        structs.append((f.name, isinstance(f.dataType, INTEGRAL + FLOATING), c))
    # Distinct counts via one frequency table rather than many distinct aggregates.
    names = [s[0] for s in structs]
    freq = _long_keys(df, names).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("k"))
    nd = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    meta = df.sparkSession.createDataFrame([(n, i, num) for i, (n, num, _) in enumerate(structs)],
                                           "column_name string, ordinal int, is_num boolean")
    return (meta.join(nd, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.when(F.col("is_num") & (F.coalesce("n_distinct", F.lit(0)) > 15), "regression")
                    .otherwise("classification").alias("task"), "ordinal")
            .orderBy("ordinal").drop("ordinal"))


def class_counts(df: DataFrame, target: str) -> DataFrame:
    """(target value, count) over non-null target values."""
    return df.where(q(target).isNotNull()).groupBy(q(target).alias(target)).agg(F.count(F.lit(1)).alias("count"))


def target_distribution(df: DataFrame, target: str) -> DataFrame:
    """Count and percent of all rows (nulls included in N) per non-null class."""
    n = df.agg(F.count(F.lit(1))).scalar()
    return class_counts(df, target).select(
        target, F.col("count").cast("bigint"), F.try_divide(100.0 * F.col("count"), n).alias("pct"))


def imbalance_ratio(df: DataFrame, target: str, significant: float = 3.0, moderate: float = 1.5) -> DataFrame:
    """Largest over smallest class count with a label; no row under two classes."""
    cc = class_counts(df, target)
    return (cc.agg(F.count(F.lit(1)).cast("int").alias("n_classes"),
                   F.max("count").cast("bigint").alias("majority_count"),
                   F.min("count").cast("bigint").alias("minority_count"))
            .where(F.col("n_classes") >= 2)
            .withColumn("ratio", F.col("majority_count") / F.col("minority_count"))
            .withColumn("level", F.when(F.col("ratio") > significant, "significant")
                        .when(F.col("ratio") > moderate, "moderate").otherwise("balanced")))


def group_comparison(df: DataFrame, feature: str, target: str) -> DataFrame:
    """Mean, median, sample std and count of a feature per non-null target value."""
    base = df.where(q(target).isNotNull()).select(q(target).alias("g"), q(feature).cast("double").alias("v"))
    stats = base.groupBy("g").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                  F.count("v").cast("bigint").alias("count"))
    med = wide_pivot(exact_quantiles(base, ["g"], [0.5]), ["g"], [0.5], ["median"])
    return (stats.join(med, "g", "left")
            .select(F.col("g").alias(target), "mean", "median", "std", "count"))


def welch_ttest(df: DataFrame, feature: str, target: str, alpha: float = 0.05) -> DataFrame:
    """Welch's two-sample t-test of a feature between exactly two target groups.

    group_a is the lower target value; t = (mean_a - mean_b) / sqrt(va/na + vb/nb);
    df by Welch-Satterthwaite; two-sided p from Student's t. No row unless there
    are exactly two groups, each with more than one value.
    """
    g = (df.where(q(target).isNotNull() & q(feature).isNotNull())
         .groupBy(q(target).alias("g"))
         .agg(F.count(F.lit(1)).alias("n"), F.avg(q(feature).cast("double")).alias("m"),
              F.var_samp(q(feature).cast("double")).alias("v")))
    one = g.agg(F.count(F.lit(1)).alias("k"), F.min("g").alias("group_a"), F.max("g").alias("group_b"),
                F.min_by("n", "g").alias("n_a"), F.max_by("n", "g").alias("n_b"),
                F.min_by("m", "g").alias("m_a"), F.max_by("m", "g").alias("m_b"),
                F.min_by("v", "g").alias("v_a"), F.max_by("v", "g").alias("v_b"))
    se_a = F.col("v_a") / F.col("n_a")
    se_b = F.col("v_b") / F.col("n_b")
    t = F.try_divide(F.col("m_a") - F.col("m_b"), F.sqrt(se_a + se_b))  # null for two constant groups
    dof = F.try_divide((se_a + se_b) ** 2, se_a ** 2 / (F.col("n_a") - 1) + se_b ** 2 / (F.col("n_b") - 1))
    out = (one.where((F.col("k") == 2) & (F.col("n_a") > 1) & (F.col("n_b") > 1))
           .select("group_a", "group_b", F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                   t.alias("t"), dof.alias("df")))
    p_value = F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.coalesce("t", F.lit(0.0)), F.coalesce("df", F.lit(1.0))))
    return out.withColumn("p_value", p_value).withColumn("significant", F.col("p_value") < alpha)


def strength_label(r):
    a = F.abs(r)
    return (F.when(a > 0.5, "strong").when(a > 0.3, "moderate").when(a > 0.1, "weak").otherwise("negligible"))


def target_correlation(df: DataFrame, target: str) -> DataFrame:
    """Pearson r of each other numeric column with the target, strongest first.

    Each row is expanded into one (column, x, target) row per column with a value,
    and r is aggregated grouped by column, so the aggregate list does not grow
    with the table's width.
    """
    names = [c for c in int_float_columns(df) if c != target]
    y = q(target).cast("double")
    cols = [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("ordinal"), q(n).cast("double").alias("x"))
            for i, n in enumerate(names)]
    long_df = (df.where(y.isNotNull()).select(y.alias("y"), F.inline(F.array(*cols)))
               .where(F.col("x").isNotNull()))
    rows = (long_df.groupBy("column_name", "ordinal").agg(pearson(F.col("x"), F.col("y")).alias("r"))
            .where(F.col("r").isNotNull()))
    w = Window.orderBy(F.desc(F.abs("r")), "ordinal")
    return rows.select("column_name", "r", F.row_number().over(w).cast("int").alias("rank"),
                       strength_label(F.col("r")).alias("strength"),
                       F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"))


def conditional_probability(df: DataFrame, target: str, n_columns: int = 5, n_classes: int = 2,
                            min_gap: float = 3.0, limit: int = 10) -> DataFrame:
    """Class rates at or above versus below each column's median, keeping large gaps.

    Columns are the first `n_columns` numeric columns (the target uses up a
    slot); classes the `n_classes` most frequent target values.
    """
    first = int_float_columns(df)[:n_columns]
    names = [c for c in first if c != target]
    tdt = df.schema[target].dataType.simpleString()
    # Long form keeping the target beside each value.
    cols = [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("ordinal"),
                     q(n).cast("double").alias("x")) for i, n in enumerate(names)]
    long_df = df.select(q(target).alias("t"), F.inline(F.array(*cols))).where(F.col("x").isNotNull())
    med = wide_pivot(exact_quantiles(long_df.select("column_name", F.col("x").alias("v")), ["column_name"],
                                     [0.5], few_keys=True), ["column_name"], [0.5], ["median"])
    grouped = (long_df.join(F.broadcast(med), "column_name")
               .groupBy("column_name", "ordinal", "t", "median")
               .agg(F.count_if(F.col("x") >= F.col("median")).alias("a"),
                    F.count_if(F.col("x") < F.col("median")).alias("b")))
    w_tot = Window.partitionBy("column_name")
    grouped = (grouped.withColumn("tot_a", F.sum("a").over(w_tot))
               .withColumn("tot_b", F.sum("b").over(w_tot)))
    classes = (class_counts(df, target)
               .withColumn("class_rank", F.row_number().over(Window.orderBy(F.desc("count"), target)))
               .where(F.col("class_rank") <= n_classes)
               .select(F.col(target).alias("t"), "class_rank"))
    rates = (grouped.join(F.broadcast(classes), "t")
             .select("column_name", "ordinal", "class_rank", F.col("t").cast(tdt).alias(target), "median",
                     F.try_divide(100.0 * F.col("a"), F.col("tot_a")).alias("rate_above"),
                     F.try_divide(100.0 * F.col("b"), F.col("tot_b")).alias("rate_below")))
    kept = rates.where(F.col("rate_above").isNotNull() & F.col("rate_below").isNotNull()
                       & (F.abs(F.col("rate_above") - F.col("rate_below")) > min_gap))
    w = Window.orderBy("ordinal", "class_rank")
    return (kept.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= limit)
            .select("position", "column_name", target, "median", "rate_above", "rate_below"))


def target_drivers(df: DataFrame, target: str, n_features: int = 6) -> DataFrame:
    """Per-class mean and count of the first numeric features (target excluded)."""
    names = [c for c in int_float_columns(df) if c != target][:n_features]
    aggs = [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("ordinal"),
                     F.avg(q(n).cast("double")).alias("mean"),
                     F.count(q(n)).cast("bigint").alias("count")).alias(f"s{i}") for i, n in enumerate(names)]
    g = df.where(q(target).isNotNull()).groupBy(q(target).alias(target)).agg(*aggs)
    return (g.select(target, F.inline(F.array(*[F.col(f"s{i}") for i in range(len(names))])))
            .select(target, "column_name", "mean", "count"))


def value_count(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows equal to a value (exactly as stored) and the rest, nulls among the rest."""
    out = df.agg(F.count(F.lit(1)).alias("N"), F.count_if(q(column) == F.lit(value)).alias("n_equal"))
    return out.select(F.lit(column).alias("column_name"), F.lit(value).alias("value"),
                      F.col("n_equal").cast("bigint"),
                      F.try_divide(100.0 * F.col("n_equal"), F.col("N")).alias("pct_equal"),
                      (F.col("N") - F.col("n_equal")).cast("bigint").alias("n_not_equal"),
                      F.try_divide(100.0 * (F.col("N") - F.col("n_equal")), F.col("N")).alias("pct_not_equal"))


def rate_by_group(df: DataFrame, key: str, target: str, positive=1) -> DataFrame:
    """Rows, known-target rows, positive rows and positive rate per key.

    Partial aggregation combines a hot key on the map side before the shuffle.
    """
    return (df.groupBy(q(key).alias(key))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                 F.count(q(target)).cast("bigint").alias("n_known"),
                 F.count_if(q(target) == F.lit(positive)).cast("bigint").alias("n_default"))
            .withColumn("default_rate", F.try_divide(F.col("n_default").cast("double"), F.col("n_known"))))


def words(c):
    """Maximal runs of letters or digits of the trimmed, lower-cased text."""
    return F.filter(F.split(F.lower(F.trim(c)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def has_word(c, vocab: list[str]):
    """True when the text has one of the words; NULL text never matches."""
    return F.coalesce(F.arrays_overlap(words(c), F.array(*[F.lit(v) for v in vocab])), F.lit(False))
