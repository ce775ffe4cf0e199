"""Model jobs: prepare features, train and compare candidates, save the best,
and score tables with the saved preparation and model.

Training runs are saved in the shared state folder and registered by source
and spec, so the jobs that read a fitted model (coefficients, test scores,
importances, batch and stream scoring) reuse one fit instead of refitting.
"""

from __future__ import annotations

import json
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stats import q
from quarry.operators import evaluation as E
from quarry.operators import features as FE
from quarry.operators import model_store as S
from quarry.operators import models as M
from quarry.operators import trees as T
from quarry.plans.common import loans, students
from quarry.plans.loan_features import recent_values
from quarry.session import write_table
from quarry.sources.tables import spread


class Run:
    """A saved training run: its preparation, candidate models and metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.meta = json.loads(spark.read.json(f"{path}/meta").first()["spec"])
        self.prep = FE.FeaturePrep.load(spark, f"{path}/prep")

    @property
    def best(self) -> str:
        return self.meta["best"]

    def model(self, name: str):
        return M.model_loader(name).load(f"{self.path}/models/{name}")

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/metrics")

    def predictions(self) -> DataFrame:
        """model, label, pred and score (probability of the last class) of every test row by every classifier."""
        return self.spark.read.parquet(*[f"{self.path}/predictions/{name}" for name in self.meta["fitted"]])

    def prepared(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return self.prep.transform(df, keep)


def _save_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "spec string").coalesce(1).write.mode("errorifexists").json(path)


def labelled_split(df: DataFrame, target: str, id_col: str) -> DataFrame:
    """Rows with a known target and their is_test flag by the md5 rule on the id."""
    labelled = df.where(q(target).isNotNull())
    n = labelled.agg(F.count(F.lit(1))).scalar()
    flag = F.when(n < 10, F.raise_error(F.lit("fewer than 10 labelled rows to split")))
    return labelled.withColumn("is_test", F.coalesce(flag.cast("boolean"), FE.hash_test_flag(q(id_col))))


def prepare(df: DataFrame, target: str, id_col: str) -> tuple[FE.FeaturePrep, DataFrame]:
    """Fit the preparation on training rows; return it and (id, is_test, label, features) for all labelled rows."""
    features = FE.kept_features(df, target)
    split = labelled_split(df, target, id_col)
    prep = FE.fit_preparation(split.where(~F.col("is_test")), features, target)
    out = split.select(q(id_col).alias(id_col), "is_test", q(target).alias("label"),
                       prep.features_array(split).alias("features"))
    return prep, out


def confusion_cells(predictions: DataFrame) -> dict[str, dict[tuple[int, int], int]]:
    """By model: number of rows of each (label, predicted class)."""
    cells: dict[str, dict[tuple[int, int], int]] = {}
    for row in predictions.groupBy("model", "label", "pred").count().collect():
        cells.setdefault(row["model"], {})[row["label"], row["pred"]] = row["count"]
    return cells


def train_run(spark: SparkSession, df: DataFrame, target: str, id_col: str, name: str, task: str,
              params: M.TreeParams | None = None) -> Run:
    """Fit the three candidates of `task`, pick the best on test rows, save everything, register it."""
    params = params or M.TreeParams()
    prep, prepared = prepare(df, target, id_col)
    label_values = None
    if task == "classification":
        classes = FE.encode_target(df, target).orderBy("class_index").collect()
        label_values = [r["class_value"] for r in classes]
        index = F.create_map(*[x for i, v in enumerate(label_values) for x in (F.lit(v), F.lit(float(i)))])
        prepared = prepared.withColumn("y", index[F.col("label")])
    else:
        prepared = prepared.withColumn("y", F.col("label").cast("double"))
    # Iterative fitters reread the training frame many times: keep it, spread over the cores.
    data = M.persisted(spread(prepared.select("is_test", F.col("y").alias("label"), "features")))
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    n_train = train.count()
    binned = T.binned(train, len(prep.features), n_train)
    path = S.new_run_path(spark, name)
    candidates = M.CLASSIFIERS if task == "classification" else M.REGRESSORS
    n_classes = len(label_values) if label_values else None

    def fit_one(cand):
        """Fit, evaluate and save one candidate; a failure is recorded, not raised."""
        try:
            if task == "classification":
                model = M.fit_classifier(cand, train, n_classes, n_train, params, binned)
                scored = M.class_probabilities(model, test).select(
                    F.lit(cand).alias("model"), F.col("label").cast("int").alias("label"), "pred",
                    F.element_at("proba", -1).alias("score"))
                scored.write.parquet(f"{path}/predictions/{cand}")
                scores = E.counted_metrics(confusion_cells(spark.read.parquet(f"{path}/predictions/{cand}"))[cand])
                primary = scores.get("accuracy")
            else:
                model = M.fit_regressor(cand, train, params, binned)
                pred = M.regression_predictions(model, test).select(F.lit(cand).alias("model"), "label", "pred")
                m = E.regression_metrics(pred, ["model"], "label", "pred").first()
                scores = {k: m[k] for k in ("r2", "mse", "mae", "rmse")}
                primary = scores.get("r2")
            model.save(f"{path}/models/{cand}")
            return primary, [(cand, k, float(v) if v is not None else None) for k, v in scores.items()]
        except Exception as error:  # a failed candidate is reported; the others still compete
            warnings.warn(f"{cand} could not be fitted: {error}", stacklevel=2)
            return None, [(cand, "error", None)]

    # The candidates are independent fits over one kept frame; running them
    # side by side keeps the cluster busy while each waits on its own small jobs.
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        results = list(pool.map(fit_one, candidates))
    fitted = [(cand, primary) for cand, (primary, _) in zip(candidates, results)]
    rows = [row for _, rs in results for row in rs]
    binned.blocks.unpersist()
    data.unpersist()
    best = None
    best_score = None
    for cand, score in fitted:
        if score is not None and (best_score is None or score > best_score):
            best, best_score = cand, score
    if best is None:
        raise RuntimeError(f"No candidate could be fitted: {', '.join(candidates)}")
    metrics = spark.createDataFrame(rows, "model string, metric string, value double").withColumn(
        "is_best", F.col("model") == F.lit(best))
    metrics.coalesce(1).write.parquet(f"{path}/metrics")
    prep.label_values = label_values
    prep.save(spark, f"{path}/prep")
    _save_json(spark, {"task": task, "target": target, "id": id_col, "best": best,
                       "n_classes": len(label_values) if label_values else None,
                       "fitted": [cand for cand, score in fitted if score is not None],
                       "label_values": label_values, "features": prep.features}, f"{path}/meta")
    S.register(spark, name, S.fingerprint(df, spec_of(name, task, params)), path, best or "")
    return Run(spark, path)


def spec_of(name: str, task: str, params: M.TreeParams) -> str:
    return json.dumps({"name": name, "task": task, "trees": "binned", **params.__dict__}, sort_keys=True)


def get_run(spark: SparkSession, df: DataFrame, target: str, id_col: str, name: str, task: str,
            params: M.TreeParams | None = None) -> Run:
    """The newest saved run for this source and spec, training one if there is none."""
    params = params or M.TreeParams()
    row = S.latest_run(spark, name, S.fingerprint(df, spec_of(name, task, params)))
    if row is not None:
        return Run(spark, row["run_path"])
    return train_run(spark, df, target, id_col, name, task, params)


# --- loan applications: status (classification) ------------------------------------------------

def default_run(spark: SparkSession, base_dir: str, retrain: bool = False) -> Run:
    df = loans(spark, base_dir)
    if retrain:
        return train_run(spark, df, "status", "id", "default_status", "classification")
    return get_run(spark, df, "status", "id", "default_status", "classification")


def property_value_run(spark: SparkSession, base_dir: str) -> Run:
    return get_run(spark, loans(spark, base_dir), "property_value", "id", "property_value", "regression")


def result_run(spark: SparkSession, base_dir: str) -> Run:
    return get_run(spark, students(spark, base_dir), "result", "student_id", "student_result", "classification")


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled applications as standardised feature arrays, fitted on training rows only."""
    _, out = prepare(loans(spark, base_dir), "status", "id")
    return out.select("id", "is_test", F.col("label").cast("int"), "features")


def train_default_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train three status classifiers, keep the best by test accuracy, report test metrics.

    Saves the preparation and models, and writes the metrics and the forest's
    feature importances as tables.
    """
    run = default_run(spark, base_dir, retrain=True)
    metrics = run.metrics().where(F.col("metric") != "error").select("model", "metric", "value", "is_best")
    write_table(importances(run), "feature_importance", spark)
    return write_table(metrics, "default_model_metrics", spark)


def evaluate_default_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, scores per class and ROC AUC of each status classifier on the test rows.

    Everything comes from the test predictions saved by training. The points of the ROC curves are written as a table.
    """
    predictions = default_run(spark, base_dir).predictions()
    write_table(E.roc_curve(predictions, ["model"]), "candidate_roc_points", spark)
    areas = {row["model"]: row["auc"] for row in E.auc_rank(predictions, ["model"], F.col("label") == 1).collect()}
    rows = []
    for name, cells in confusion_cells(predictions).items():
        scores = E.counted_scores(cells)
        for label in sorted({actual for actual, _ in cells}):
            rows.append((name.replace("_", " ").title(), label, scores[label]["support"], cells.get((label, 0), 0), cells.get((label, 1), 0),
                         scores[label]["precision"], scores[label]["recall"], scores[label]["f1"], areas[name]))
    return spark.createDataFrame(rows, "model string, label int, support bigint, predicted_0 bigint, predicted_1 bigint, "
                                       "precision double, recall double, f1 double, roc_auc double")


def importances(run: Run) -> DataFrame:
    """Impurity importances of the run's forest (its boosted model if the forest failed)."""
    try:
        model = run.model("random_forest")
    except Exception:
        model = run.model("gradient_boosting")
    values = (model.importance / (model.importance.sum() or 1.0)).tolist()
    rows = [(f, float(v), i) for i, (f, v) in enumerate(zip(run.prep.features, values))]
    df = run.spark.createDataFrame(rows, "feature string, importance double, ordinal int")
    from pyspark.sql import Window
    return (df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "ordinal")).cast("int"))
            .select("feature", "importance", "rank"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each feature in the status forest, largest first."""
    return importances(default_run(spark, base_dir))


def coefficients(run: Run, name: str) -> DataFrame:
    model = run.model(name)
    coef = model.coefficients.toArray().tolist()
    rows = [(f, float(c)) for f, c in zip(run.prep.features, coef)] + [("(intercept)", float(model.intercept))]
    return run.spark.createDataFrame(rows, "term string, coefficient double")


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression of status (C = 1)."""
    return coefficients(default_run(spark, base_dir), "logistic_regression")


def _binary_test_scores(run: Run, df: DataFrame, name: str) -> DataFrame:
    split = labelled_split(df, run.meta["target"], run.meta["id"]).where(F.col("is_test"))
    scored = M.positive_probability(run.model(name), run.prepared(split, [run.meta["id"], run.meta["target"]]))
    return scored.select(F.col(run.meta["id"]).alias("id"), q(run.meta["target"]).cast("int").alias("label"),
                         F.col("probability_1").alias("probability"), F.col("prediction_1").alias("prediction"))


def forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row scores of the 100-tree status forest."""
    return _binary_test_scores(default_run(spark, base_dir), loans(spark, base_dir), "random_forest")


def boosted_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row scores of the 100-round boosted status classifier."""
    return _binary_test_scores(default_run(spark, base_dir), loans(spark, base_dir), "gradient_boosting")


def _regression_test_scores(run: Run, df: DataFrame, name: str) -> DataFrame:
    split = labelled_split(df, run.meta["target"], run.meta["id"]).where(F.col("is_test"))
    scored = M.regression_predictions(run.model(name), run.prepared(split, [run.meta["id"], run.meta["target"]]))
    return scored.select(F.col(run.meta["id"]).alias("id"), q(run.meta["target"]).cast("double").alias("label"),
                         F.col("pred").alias("prediction"))


def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of property_value on the prepared features."""
    return coefficients(property_value_run(spark, base_dir), "linear_regression")


def forest_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the 100-tree property_value forest."""
    return _regression_test_scores(property_value_run(spark, base_dir), loans(spark, base_dir), "random_forest")


def boosted_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the 100-round boosted property_value regressor."""
    return _regression_test_scores(property_value_run(spark, base_dir), loans(spark, base_dir), "gradient_boosting")


def train_property_value_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three property_value regressors compared on test R², MSE, MAE and RMSE."""
    run = train_run(spark, loans(spark, base_dir), "property_value", "id", "property_value", "regression")
    return run.metrics().where(F.col("metric") != "error").select("model", "metric", "value", "is_best")


def train_result_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three classifiers of the multi-class student result compared on test metrics."""
    run = train_run(spark, students(spark, base_dir), "result", "student_id", "student_result", "classification")
    return run.metrics().where(F.col("metric") != "error").select("model", "metric", "value", "is_best")


def score_table(run: Run, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score every row with the run's preparation and best model: probability of class 1 and prediction."""
    prepared = run.prep.transform(df, keep, fill_text_mode=True)
    scored = M.positive_probability(run.model(run.best), prepared)
    return scored.select(*keep, F.col("probability_1").alias("probability"), F.col("prediction_1").alias("prediction"))


def score_loan_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every application with the saved best status model and write the scores as a table."""
    run = default_run(spark, base_dir)
    return write_table(score_table(run, loans(spark, base_dir), ["id", "received_at"]), "loan_scores", spark)


def scenario_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score a typical recent application (medians and modes of the 30 latest rows)."""
    run = default_run(spark, base_dir)
    df = loans(spark, base_dir)
    base = recent_values(df, run.prep.features)
    row = base.agg(*[F.first(F.when(F.col("column_name") == f,
                                    F.col("value_text") if run.prep.kinds[f] == "text" else F.col("value_double")),
                             ignorenulls=True).alias(f) for f in run.prep.features])
    prepared = run.prep.transform(row, [], fill_text_mode=True)
    scored = M.positive_probability(run.model(run.best), prepared)
    return scored.select(F.col("prediction_1").alias("prediction"), F.col("probability_1").alias("probability"),
                         F.lit(run.best).alias("model"))
