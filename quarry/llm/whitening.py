"""Whitening of embeddings by principal components, with each distinct vector worked on once.

Equal vectors are grouped and counted first; the counts are the weights of every sum. The covariance comes from one matrix
product of centred vectors per task, added up by Spark. Only sums of the size of one vector or one covariance matrix pass
through the driver. The whitened vectors are then joined back to their rows. Vectors that make up more than a
thousandth of all rows, of which there can be no more than a thousand, are sent to the rows; the others are joined by shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks, write_table

#: Vectors with more than this share of all rows are joined by broadcast, so at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
#: Components with less than this share of the variance are rounding errors and can't be scaled to one.
LEAST_SHARE = 1e-12
#: Entries are bounded to this many steps, which keeps their sums within 64 bits.
MOST_STEPS = float(1 << 40)
RESULTS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def whole_steps(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries of a vector in whole steps above an offset; null if the vector or an entry is null, infinite or not a number.

    Entries of more than 2**40 steps count as that many.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    bounded = F.transform(vector, lambda c: F.greatest(F.least(c.cast("double") * steps, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)))
    return F.when(usable & (F.size(vector) > 0), F.transform(bounded, lambda c: F.floor(c) + offset))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], as_type: str) -> np.ndarray:
    """Sum of one array per batch, entry by entry: within each task by numpy, over the tasks by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = vectors.mapInArrow(add, f"place long, value {as_type}")
    exact = F.col("value").cast("decimal(38, 0)") if as_type == "long" else F.col("value")
    rows = parts.groupBy("place").agg(F.sum(exact).alias("value")).collect()
    return np.array([row["value"] for row in sorted(rows)])


def apart(x: np.ndarray, n: int, totals: list[int]) -> np.ndarray:
    """n * x - totals, exactly: as 64-bit numbers if they fit, else as Python's."""
    middle, rest = (np.array(values) for values in zip(*(divmod(total, n) for total in totals)))
    steps = x - middle
    if n * float(np.abs(steps).max(initial=0)) >= 2.0 ** 62:
        steps, rest = steps.astype(object), rest.astype(object)
    return n * steps - rest


def squared_lengths(rows: np.ndarray) -> pa.Array:
    """Exact sums of squares of whole numbers; null where they don't fit 64 bits."""
    rough = np.square(rows.astype(float)).sum(axis=1)
    if rough.max(initial=0) < 2.0 ** 62:
        return pa.array(np.square(rows).sum(axis=1).astype(np.int64))
    exact = (sum(int(v) ** 2 for v in row) if about < 2.0 ** 64 else 1 << 63 for row, about in zip(rows, rough))
    return pa.array([total if total < 1 << 63 else None for total in exact], pa.int64())


def whiten(rows: DataFrame, vector: str, components: int = 32) -> DataFrame:
    """One line per row and component: the row's other columns and those of RESULTS, which replace columns of the same names.

    `vector` holds whole numbers. Rows without one, or with one of another length than most have, are left out; the other n
    rows are fitted to. Components are numbered from 1 by falling variance and those without variance left out.
    `deviation` is the exact sum of (n * x - sum of all x) ** 2 over the entries (null beyond 64 bits), `explained` a component's
    share of the variance and `identity_error` the largest difference of the whitened rows' covariance from the identity.
    """
    ship_with_tasks(sys.modules[__name__])
    vectors = rows.where(F.col(vector).isNotNull())
    distinct = write_table(vectors.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("copies")), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).collect()
    n, length = max(((row["rows"], row["length"]) for row in lengths), default=(0, 0))
    others = [F.col(f"`{name}`") for name in rows.columns if name not in (vector, *RESULTS)]
    if not n:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in RESULTS.items()]
        return rows.where("false").select(*others, *nothing)
    distinct = distinct.where(F.size("x") == length)

    totals = [int(v) for v in summed(distinct, lambda b: b["copies"].to_numpy() @ matrix(b["x"]), "long")]

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        centred = apart(matrix(batch["x"]), n, totals).astype(float) / n
        return (centred.T * batch["copies"].to_numpy()) @ centred / n

    spread = summed(distinct, covariance, "double").reshape(length, length)
    variances, directions = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_SHARE * max(np.trace(spread), 0)]
    scaled = directions[:, order] / np.sqrt(variances[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differences = apart(matrix(batch["x"]), n, totals)
            white = differences.astype(float) / n @ scaled
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["x"], batch["copies"], squared_lengths(differences),
                                              pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["x", "copies", "deviation", "white"])

    done = write_table(distinct.mapInArrow(project, "x array<long>, copies long, deviation long, white array<double>"), "whitened_vectors")
    error = 0.0
    if len(order):
        again = summed(done, lambda b: (matrix(b["white"]).T * b["copies"].to_numpy()) @ matrix(b["white"]) / n, "double")
        error = float(np.abs(again.reshape(len(order), -1) - np.eye(len(order))).max())

    keyed = vectors.select(F.struct(*others).alias("row"), F.col(vector).alias("x"))
    hot = F.broadcast(done.where(F.col("copies") > HOT_SHARE * n))
    joined = keyed.join(hot, "x").unionByName(
        keyed.join(hot, "x", "left_anti").join(done.where(F.col("copies") <= HOT_SHARE * n), "x"))
    shares = F.array(*[F.lit(float(share)) for share in variances[order] / np.trace(spread)]) if len(order) else F.array().cast("array<double>")
    lines = joined.select("row", "deviation", F.posexplode("white").alias("place", "whitened"))
    return lines.select("row.*", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 32 whitened components of every usable embedding."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return whiten(embeddings.select("vec_id", whole_steps(F.col("embedding")).alias("x")), "x")
