"""Exact quantiles by linear interpolation, computed without gathering a group in one task.

Spark's exact `percentile` keeps every distinct value of a group in one buffer,
which does not hold for a column with billions of distinct values. Here:

1. a frequency table `(keys, v, cnt)` is built with a partially aggregated shuffle;
2. a mergeable sketch (`percentile_approx`) brackets each wanted rank: its rank
   error is at most n/accuracy, so the bracket [p - m, p + m] of sketch values,
   with m several times that error, contains the exact order statistics;
3. rows below the bracket are only counted; rows inside it (about 2m·n of them)
   are ranked with a window partitioned by (keys, p), so no task ever sees a
   whole column.

With few keys, the brackets are sent to the rows before step 1, so that only values
inside them are shuffled at all.

The result equals DuckDB's `quantile_cont` and Spark's `percentile`.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
SMALL_FACTOR = 4


def frequency_table(long_df: DataFrame, keys: list[str], value_col: str = "v") -> DataFrame:
    """(keys, v, cnt) over non-null values; the shuffle carries one row per distinct value."""
    return (long_df.where(F.col(value_col).isNotNull())
            .groupBy(*keys, F.col(value_col).alias("v"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def bracket_exprs(value: F.Column, probs: list[float], accuracy: int = DEFAULT_ACCURACY):
    """Aggregate expressions giving the sketch brackets for `probs` (use in any agg). Both read the same sketch."""
    margin = 4.0 / accuracy
    lo = [max(0.0, p - margin) for p in probs]
    hi = [min(1.0, p + margin) for p in probs]
    bounds = F.percentile_approx(value, lo + hi, accuracy)
    return (F.slice(bounds, 1, len(probs)).alias("__lo"),
            F.slice(bounds, len(probs) + 1, len(probs)).alias("__hi"))


def bracket_targets(brackets: DataFrame, keys: list[str], probs: list[float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per key and probability: its place `pi` in `probs`, its rank and the bounds of its bracket."""
    small = F.col("n") < SMALL_FACTOR * accuracy
    targets = (brackets.where(F.col("n") > 0)
               .select(*keys, "n", F.posexplode(F.arrays_zip("__lo", "__hi")).alias("pi", "b"))
               .select(*keys, "n", "pi",
                       F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("pi") + 1).alias("p"),
                       F.when(small, F.lit(float("-inf"))).otherwise(F.col("b.__lo")).alias("lo"),
                       F.when(small, F.lit(float("inf"))).otherwise(F.col("b.__hi")).alias("hi")))
    return (targets
               .withColumn("pos", F.col("p") * (F.col("n") - 1))
               .withColumn("i_lo", F.floor("pos"))
               .withColumn("i_hi", F.ceil("pos")))


def quantiles_from_brackets(freq: DataFrame, brackets: DataFrame, keys: list[str],
                            probs: list[float], few_keys: bool = True,
                            accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles from a frequency table and per-key brackets.

    `brackets` has columns keys, n (non-null count), __lo and __hi (arrays aligned
    with `probs`). Returns (keys, p, quantile); keys without values give no row.
    `few_keys` says the key groups are bounded (column names, or none at all), so
    the per-key targets are broadcast; otherwise the planner and AQE decide.

    With n of at least SMALL_FACTOR·accuracy values the bracket spans at least
    4n/accuracy ranks on each side, more than the sketch's rank error plus the
    two ranks by which its rank convention can differ from interpolation. Below
    that, the whole (small) key is the bracket.
    """
    if not keys:
        freq = freq.withColumn("__k", F.lit(0))
        brackets = brackets.withColumn("__k", F.lit(0))
        out = quantiles_from_brackets(freq, brackets, ["__k"], probs, True, accuracy)
        return out.drop("__k")
    targets = bracket_targets(brackets, keys, probs, accuracy)
    if few_keys:
        targets = F.broadcast(targets)
    joined = freq.join(targets, keys)
    below = (joined.groupBy(*keys, "pi")
             .agg(F.sum(F.when(F.col("v") < F.col("lo"), F.col("cnt")).otherwise(0)).alias("below")))
    return ranked_quantiles(joined, below, keys)


def ranked_quantiles(joined: DataFrame, below: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, p, quantile) from counted values beside their targets and the number of values below each bracket."""
    w = Window.partitionBy(*keys, "pi").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (joined.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
              .withColumn("cum", F.sum("cnt").over(w))
              .join(below, keys + ["pi"])
              .withColumn("last", F.col("below") + F.col("cum") - 1)
              .withColumn("first", F.col("last") - F.col("cnt") + 1))
    picked = (ranked.groupBy(*keys, "pi", "p", "pos", "i_lo")
              .agg(F.max(F.when((F.col("first") <= F.col("i_lo")) & (F.col("i_lo") <= F.col("last")),
                                F.col("v"))).alias("v_lo"),
                   F.max(F.when((F.col("first") <= F.col("i_hi")) & (F.col("i_hi") <= F.col("last")),
                                F.col("v"))).alias("v_hi")))
    return picked.select(*keys, "p",
                         (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("i_lo")))
                         .alias("quantile"))


def selected_quantiles(vals: DataFrame, brackets: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles straight from the rows (keys, v), for a bounded number of keys and ascending `probs`.

    The brackets go to the rows. A value inside one is counted by itself; of all others only the number between two
    brackets is kept, so the shuffle carries about 8 / accuracy of the values for each quantile, however many there are.
    """
    targets = bracket_targets(brackets, keys, probs).withColumn("lo_of", F.struct("pi", "lo", "hi"))
    by_key = targets.groupBy(*keys).agg(F.sort_array(F.collect_list("lo_of")).alias("spans"))
    beside = vals.where("v is not null").join(F.broadcast(by_key), keys)
    spans = [F.col("spans")[i] for i in range(len(probs))]
    inside = reduce(or_, [(F.col("v") >= span["lo"]) & (F.col("v") <= span["hi"]) for span in spans])
    passed = reduce(add, [(F.col("v") >= span["lo"]).cast("int") for span in spans])
    counted = (beside.select(*keys, F.when(inside, F.col("v")).alias("v"), F.when(~inside, passed).alias("passed"))
               .groupBy(*keys, "v", "passed").agg(F.count("*").alias("cnt")))
    joined = counted.join(F.broadcast(targets), keys)
    # Brackets are in the order of their quantiles, so a value outside is below one if it has passed no more than those before.
    under = F.coalesce(F.col("v") < F.col("lo"), F.col("passed") <= F.col("pi"))
    below = joined.groupBy(*keys, "pi").agg(F.sum(F.when(under, F.col("cnt")).otherwise(0)).alias("below"))
    return ranked_quantiles(joined.where("v is not null"), below, keys)


def exact_quantiles(long_df: DataFrame, keys: list[str], probs: list[float], value_col: str = "v",
                    accuracy: int = DEFAULT_ACCURACY, few_keys: bool = False) -> DataFrame:
    """Exact quantiles of `value_col` per key group: (keys, p, quantile)."""
    vals = long_df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).cast("double").alias("v"))
    brackets = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *bracket_exprs(F.col("v"), probs, accuracy))
    if few_keys and keys:
        return selected_quantiles(vals, brackets, keys, probs)
    return quantiles_from_brackets(frequency_table(vals, keys), brackets, keys, probs, few_keys)


def wide_quantiles(long_df: DataFrame, keys: list[str], probs: list[float], names: list[str],
                   value_col: str = "v", accuracy: int = DEFAULT_ACCURACY,
                   few_keys: bool = False) -> DataFrame:
    """Like `exact_quantiles` but with one column per probability, named by `names`."""
    qs = exact_quantiles(long_df, keys, probs, value_col, accuracy, few_keys or not keys)
    return (qs.groupBy(*keys)
            .agg(*[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(nm)
                   for p, nm in zip(probs, names)]))


def median_of(df: DataFrame, column: str, keys: list[str] | None = None) -> DataFrame:
    """Exact median (average of the two middle values) of one column per key."""
    keys = keys or []
    long_df = df.select(*keys, F.col(f"`{column}`").cast("double").alias("v"))
    return wide_quantiles(long_df, keys, [0.5], ["median"])


def wide_pivot(qs: DataFrame, keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Turn (keys, p, quantile) into one column per probability."""
    return (qs.groupBy(*keys)
            .agg(*[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(nm)
                   for p, nm in zip(probs, names)]))
