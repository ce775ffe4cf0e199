"""Monitoring jobs over deployed model outputs (model_scores) and valuation models (valuations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation as E
from quarry.sources.tables import read_table

GROUP = ["model_name"]


def evaluated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores with a known label, each score_id once (repeats of a score_id are copies)."""
    return read_table(spark, base_dir, "model_scores").where(F.col("label").isNotNull()).dropDuplicates(["score_id"])


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
cls AS (SELECT DISTINCT model_name, c FROM (SELECT model_name, label AS c FROM s UNION ALL SELECT model_name, prediction FROM s)),
cells AS (SELECT model_name, label AS actual, prediction AS predicted, count(*) AS n FROM s GROUP BY 1, 2, 3)
SELECT a.model_name, a.c AS actual, p.c AS predicted, CAST(coalesce(cells.n, 0) AS BIGINT) AS count
FROM cls a JOIN cls p ON a.model_name = p.model_name
LEFT JOIN cells ON cells.model_name = a.model_name AND cells.actual = a.c AND cells.predicted = p.c
"""

_PER_CLASS_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
cls AS (SELECT DISTINCT model_name, c FROM (SELECT model_name, label AS c FROM s UNION ALL SELECT model_name, prediction FROM s)),
pc AS (
  SELECT cls.model_name, cls.c,
    (SELECT count(*) FROM s WHERE s.model_name = cls.model_name AND s.label = cls.c AND s.prediction = cls.c) AS tp,
    (SELECT count(*) FROM s WHERE s.model_name = cls.model_name AND s.prediction = cls.c) AS n_pred,
    (SELECT count(*) FROM s WHERE s.model_name = cls.model_name AND s.label = cls.c) AS support
  FROM cls
), sc AS (
  SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM pc
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM sc
)
"""

CLASS_REPORT_SQL = _PER_CLASS_SQL + """
SELECT model_name, CAST(c AS VARCHAR) AS class_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name
"""

ROC_CURVE_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
bin AS (SELECT model_name FROM s GROUP BY model_name
        HAVING count(DISTINCT label) = 2 AND min(label) = 0 AND max(label) = 1),
t AS (SELECT s.model_name, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg
      FROM s JOIN bin USING (model_name) GROUP BY 1, 2),
c AS (SELECT model_name, threshold,
             sum(pos) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS tp,
             sum(neg) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS fp,
             sum(pos) OVER (PARTITION BY model_name) AS p, sum(neg) OVER (PARTITION BY model_name) AS q
      FROM t)
SELECT model_name, threshold, fp / q AS fpr, tp / p AS tpr FROM c
UNION ALL
SELECT model_name, NULL::DOUBLE, 0.0, 0.0 FROM bin
"""

MODEL_MONITORING_SQL = _PER_CLASS_SQL + """,
acc AS (SELECT model_name, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n
        FROM s GROUP BY model_name),
w AS (SELECT model_name, sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
             sum(f1 * support) / sum(support) AS f1 FROM f GROUP BY model_name),
info AS (SELECT model_name, count(DISTINCT label) AS k, min(label) AS lo, max(label) AS hi FROM s GROUP BY model_name),
bin_scores AS (SELECT s.model_name, 0 AS c, s.score AS p, s.label = 1 AS pos FROM s JOIN info USING (model_name)
               WHERE info.k = 2 AND info.lo = 0 AND info.hi = 1),
multi_scores AS (SELECT s.model_name, c.c, s.probability[c.c + 1] AS p, s.label = c.c AS pos
                 FROM s JOIN info USING (model_name)
                 JOIN (SELECT DISTINCT model_name, label AS c FROM s) c ON c.model_name = s.model_name
                 WHERE NOT (info.k = 2 AND info.lo = 0 AND info.hi = 1) AND info.k > 1),
allsc AS (SELECT * FROM bin_scores UNION ALL SELECT * FROM multi_scores),
ranked AS (SELECT *, rank() OVER (PARTITION BY model_name, c ORDER BY p)
                     + (count(*) OVER (PARTITION BY model_name, c, p) - 1) / 2.0 AS r FROM allsc),
auc_c AS (SELECT model_name, c, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn,
                 (sum(r) FILTER (WHERE pos) - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
                 / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) AS auc
          FROM ranked GROUP BY model_name, c),
auc AS (SELECT model_name, sum(auc * np) / sum(np) AS roc_auc FROM auc_c GROUP BY model_name),
m AS (SELECT acc.model_name, acc.n, acc.accuracy, w.precision, w.recall, w.f1, auc.roc_auc
      FROM acc JOIN w USING (model_name) LEFT JOIN auc USING (model_name))
SELECT model_name, 'accuracy' AS metric, accuracy AS value, CAST(n AS BIGINT) AS n_rows FROM m UNION ALL
SELECT model_name, 'precision', precision, CAST(n AS BIGINT) FROM m UNION ALL
SELECT model_name, 'recall', recall, CAST(n AS BIGINT) FROM m UNION ALL
SELECT model_name, 'f1', f1, CAST(n AS BIGINT) FROM m UNION ALL
SELECT model_name, 'roc_auc', roc_auc, CAST(n AS BIGINT) FROM m
"""

VALUATION_METRICS_SQL = """
SELECT model_name, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(appraised_value) > 0
            THEN 1 - sum(power(appraised_value - estimated_value, 2)) / (var_pop(appraised_value) * count(*)) END AS r2,
       avg(power(appraised_value - estimated_value, 2)) AS mse,
       avg(abs(appraised_value - estimated_value)) AS mae,
       sqrt(avg(power(appraised_value - estimated_value, 2))) AS rmse
FROM valuations WHERE appraised_value IS NOT NULL AND estimated_value IS NOT NULL
GROUP BY model_name
"""


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against predicted class counts per scoring model, empty cells included."""
    return E.confusion_matrix(evaluated_scores(spark, base_dir), GROUP)


def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per scoring model, with averages."""
    return E.class_report(evaluated_scores(spark, base_dir), GROUP)


def binary_models(scores: DataFrame) -> DataFrame:
    return (scores.groupBy(*GROUP)
            .agg(F.count_distinct("label").alias("k"), F.min("label").alias("lo"), F.max("label").alias("hi"))
            .where((F.col("k") == 2) & (F.col("lo") == 0) & (F.col("hi") == 1)).select(*GROUP))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points at every distinct score of each binary scoring model."""
    s = evaluated_scores(spark, base_dir)
    return E.roc_curve(s.join(F.broadcast(binary_models(s)), GROUP), GROUP)


def model_monitoring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, weighted precision, recall, F1 and ROC AUC per scoring model."""
    s = evaluated_scores(spark, base_dir)
    metrics = E.classification_metrics(s, GROUP)
    info = (s.groupBy(*GROUP).agg(F.count_distinct("label").alias("k"), F.min("label").alias("lo"),
                                  F.max("label").alias("hi")))
    is_binary = (F.col("k") == 2) & (F.col("lo") == 0) & (F.col("hi") == 1)
    labelled = s.join(F.broadcast(info), GROUP)
    binary = labelled.where(is_binary).select(*GROUP, F.lit(0).alias("c"), F.col("score").alias("p"),
                                              (F.col("label") == 1).alias("pos"))
    classes = s.select(*GROUP, F.col("label").alias("c")).distinct()
    multi = (labelled.where(~is_binary & (F.col("k") > 1)).join(F.broadcast(classes), GROUP)
             .select(*GROUP, "c", F.element_at("probability", F.col("c") + 1).alias("p"),
                     (F.col("label") == F.col("c")).alias("pos")))
    per_c = E.auc_rank(binary.unionByName(multi), GROUP + ["c"], F.col("pos"), "p")
    auc = per_c.groupBy(*GROUP).agg(F.try_divide(F.sum(F.col("auc") * F.col("n_pos")), F.sum("n_pos")).alias("roc_auc"))
    roc_rows = (metrics.select(*GROUP, "n").distinct().join(auc, GROUP, "left")
                .select(*GROUP, "n", F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value")))
    return (metrics.unionByName(roc_rows)
            .select(*GROUP, "metric", "value", F.col("n").cast("bigint").alias("n_rows")))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R², MSE, MAE and RMSE of each valuation model against surveyor appraisals."""
    v = read_table(spark, base_dir, "valuations")
    return E.regression_metrics(v, GROUP, "appraised_value", "estimated_value")


ROC_AUC_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
bin AS (SELECT model_name FROM s GROUP BY model_name
        HAVING count(DISTINCT label) = 2 AND min(label) = 0 AND max(label) = 1),
r AS (SELECT s.model_name, s.label, rank() OVER (PARTITION BY s.model_name ORDER BY score)
             + (count(*) OVER (PARTITION BY s.model_name, score) - 1) / 2.0 AS rk
      FROM s JOIN bin USING (model_name))
SELECT model_name,
       (sum(rk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
       / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) AS roc_auc,
       CAST(count(*) AS BIGINT) AS n_rows
FROM r GROUP BY model_name
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of each binary scoring model (ties count one half)."""
    s = evaluated_scores(spark, base_dir)
    b = s.join(F.broadcast(binary_models(s)), GROUP)
    auc = E.auc_rank(b, GROUP, F.col("label") == 1, "score")
    return auc.select(*GROUP, F.col("auc").alias("roc_auc"), (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_rows"))
