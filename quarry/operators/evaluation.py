"""Evaluation operators over any table of labels, predictions and scores.

They need no trained model: a log of a deployed model's outputs works as well
as fresh test predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def class_grid(df: DataFrame, group: list[str], label: str, pred: str) -> DataFrame:
    """(group, class) for every class appearing as a label or a prediction."""
    return (df.select(*group, F.col(label).alias("c")).unionByName(df.select(*group, F.col(pred).alias("c")))
            .where(F.col("c").isNotNull()).distinct())


def confusion_matrix(df: DataFrame, group: list[str], label: str = "label",
                     pred: str = "prediction") -> DataFrame:
    """Counts for every (actual, predicted) cell of each group's class grid, empty cells as 0."""
    cells = df.groupBy(*group, F.col(label).alias("actual"), F.col(pred).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    classes = class_grid(df, group, label, pred)
    grid = (classes.withColumnRenamed("c", "actual")
            .join(classes.withColumnRenamed("c", "predicted"), group))
    return (grid.join(cells, group + ["actual", "predicted"], "left")
            .select(*group, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def per_class_scores(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """(group, class, tp, n_pred, support, precision, recall, f1) with 0/0 read as 0."""
    classes = class_grid(df, group, label, pred)
    tp = (df.where(F.col(label) == F.col(pred)).groupBy(*group, F.col(label).alias("c"))
          .agg(F.count(F.lit(1)).alias("tp")))
    npred = df.groupBy(*group, F.col(pred).alias("c")).agg(F.count(F.lit(1)).alias("n_pred"))
    sup = df.groupBy(*group, F.col(label).alias("c")).agg(F.count(F.lit(1)).alias("support"))
    j = (classes.join(tp, group + ["c"], "left").join(npred, group + ["c"], "left")
         .join(sup, group + ["c"], "left").fillna(0, ["tp", "n_pred", "support"]))
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    j = j.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return j.withColumn("f1", f1)


def class_report(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted averages."""
    pc = per_class_scores(df, group, label, pred)
    per = pc.select(*group, F.col("c").cast("string").alias("class_label"), "precision", "recall", "f1",
                    F.col("support").cast("bigint"))
    tot = F.sum("support")
    macro = pc.groupBy(*group).agg(F.lit("macro avg").alias("class_label"), F.avg("precision").alias("precision"),
                                   F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                                   tot.cast("bigint").alias("support"))
    weighted = pc.groupBy(*group).agg(
        F.lit("weighted avg").alias("class_label"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), tot), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), tot), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), tot), F.lit(0.0)).alias("f1"),
        tot.cast("bigint").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def classification_metrics(df: DataFrame, group: list[str], label: str = "label",
                           pred: str = "prediction") -> DataFrame:
    """(group, metric, value) for accuracy and support-weighted precision, recall and F1."""
    pc = per_class_scores(df, group, label, pred)
    tot = F.sum("support")
    w = pc.groupBy(*group).agg(
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), tot), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), tot), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), tot), F.lit(0.0)).alias("f1"),
        tot.alias("n"))
    acc = df.groupBy(*group).agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))
    j = acc.join(w, group)
    return j.select(*group, "n", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                    for m in ["accuracy", "precision", "recall", "f1"]])))


def counted_scores(cells: dict[tuple, int]) -> dict[object, dict[str, float]]:
    """Support, precision, recall and f1 of each class from counts by (actual, predicted); 0/0 counts as 0."""
    scores = {}
    for c in sorted({c for cell in cells for c in cell}):
        support = sum(n for (actual, _), n in cells.items() if actual == c)
        predicted = sum(n for (_, guess), n in cells.items() if guess == c)
        right = cells.get((c, c), 0)
        scores[c] = {"support": support, "precision": right / max(predicted, 1), "recall": right / max(support, 1),
                     "f1": 2 * right / max(support + predicted, 1)}
    return scores


def counted_metrics(cells: dict[tuple, int]) -> dict[str, float]:
    """Accuracy and the support-weighted precision, recall and f1 from counts by (actual, predicted)."""
    scores, n = counted_scores(cells).values(), max(sum(cells.values()), 1)
    weighted = {name: sum(c["support"] * c[name] for c in scores) / n for name in ("precision", "recall", "f1")}
    return {"accuracy": sum(count for (actual, guess), count in cells.items() if actual == guess) / n} | weighted


def running_totals(df: DataFrame, group: list[str], order_col: str, values: list[str], descending: bool,
                   inclusive: bool = True, buckets: int = 1024) -> DataFrame:
    """Add `cum_<v>`: the sum of each value column over rows of the group ordered by `order_col`
    up to this row (or before it, when not inclusive).

    Rows are split into equal-width buckets of `order_col` per group; each bucket is
    summed in its own window, and offsets come from the small table of bucket
    totals. A group's rows are never gathered into one task.
    """
    rng = df.groupBy(*group).agg(F.min(order_col).alias("__lo"), F.max(order_col).alias("__hi"))
    b = F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col(order_col) - F.col("__lo")) / (F.col("__hi") - F.col("__lo")) * buckets),
                F.lit(buckets - 1))).cast("int")
    key = -F.col("__b") if descending else F.col("__b")
    d = df.join(rng, group).withColumn("__b", b)
    totals = d.groupBy(*group, "__b").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    wb = Window.partitionBy(*group).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__b", *[F.coalesce(F.sum(f"__t_{v}").over(wb), F.lit(0)).alias(f"__o_{v}")
                                            for v in values])
    order = F.desc(order_col) if descending else F.asc(order_col)
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*group, "__b").orderBy(order).rowsBetween(*frame)
    out = d.join(offsets, group + ["__b"])
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"__o_{v}") + F.coalesce(F.sum(v).over(w), F.lit(0)))
    return out.drop("__lo", "__hi", "__b", *[f"__o_{v}" for v in values])


def roc_curve(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """TPR and FPR at every distinct score threshold, plus a (0, 0) start with null threshold.

    Scores are grouped first, then running sums over descending thresholds are
    computed in score buckets, so no model's thresholds meet in one task.
    """
    by_t = (df.groupBy(*group, F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    totals = by_t.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("Q"))
    cum = running_totals(by_t, group, "threshold", ["pos", "neg"], descending=True).join(totals, group)
    pts = cum.select(*group, "threshold", (F.col("cum_neg") / F.col("Q")).alias("fpr"),
                     (F.col("cum_pos") / F.col("P")).alias("tpr"))
    start = df.select(*group).distinct().select(*group, F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def auc_rank(df: DataFrame, group: list[str], label_is_pos, score: str = "score") -> DataFrame:
    """P(score of a positive > score of a negative), ties counting one half, per group.

    Computed from score counts: for each distinct score, negatives strictly
    below plus half the negatives tied, weighted by the positives at that score.
    """
    by_s = (df.groupBy(*group, F.col(score).alias("s"))
            .agg(F.count_if(label_is_pos).alias("pos"), F.count_if(~label_is_pos).alias("neg")))
    below = running_totals(by_s, group, "s", ["neg"], descending=False, inclusive=False)
    return below.groupBy(*group).agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("cum_neg") + 0.5 * F.col("neg"))),
                     F.sum("pos").cast("double") * F.sum("neg")).alias("auc"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))


def regression_metrics(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """n, R², MSE, MAE and RMSE per group over rows with both values; R² null for a constant label."""
    both = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    e = F.col(label) - F.col(pred)
    out = both.groupBy(*group).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                   F.sum(e * e).alias("sse"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                                   (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("sst"))
    return out.select(*group, "n",
                      F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
                      "mse", "mae", F.sqrt("mse").alias("rmse"))
