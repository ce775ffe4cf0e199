"""Model training and scoring: linear models by Spark MLlib, forests and boosted trees by `trees`.

Three candidates per task, as in a baseline modelling service: logistic
regression, a random forest and gradient-boosted trees for classification;
least squares, a random forest and gradient-boosted trees for regression.
Every fit is distributed; the training frame is persisted once and shared by
all candidates, and so are its binned blocks by both tree models.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import trees as T

CLASSIFIERS = ["logistic_regression", "random_forest", "gradient_boosting"]
REGRESSORS = ["linear_regression", "random_forest", "gradient_boosting"]


@dataclass
class TreeParams:
    n_trees: int = 100
    max_depth: int = 10
    n_rounds: int = 100
    boost_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    """Add the MLlib vector form `fv` of an array<double> feature column."""
    return df.withColumn("fv", array_to_vector(F.col(col)))


def fit_classifier(name: str, train: DataFrame, n_classes: int, n_train: int,
                   params: TreeParams | None = None, binned: T.Binned | None = None):
    """Fit one candidate on `train` (columns features and label as double 0..K-1); `binned` holds the same rows for trees."""
    p = params or TreeParams()
    if name == "logistic_regression":
        # Inverse regularisation strength C = 1: minimise 0.5||w||² + Σ log-loss, i.e. regParam = 1/n on the mean loss.
        est = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=1000, tol=1e-12,
                                 regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
                                 family="binomial" if n_classes <= 2 else "multinomial")
        return est.fit(with_vector(train))
    if name == "random_forest":
        return T.fit_forest(binned, max(n_classes, 2), p.n_trees, p.max_depth, math.ceil(math.sqrt(len(binned.cuts))), p.seed)
    if name == "gradient_boosting":
        return T.fit_boosted(binned, n_classes, p.n_rounds, p.boost_depth, p.learning_rate)
    raise ValueError(f"unknown classifier {name}")


def fit_regressor(name: str, train: DataFrame, params: TreeParams | None = None, binned: T.Binned | None = None):
    """Fit one regression candidate on `train` (columns features and label); `binned` holds the same rows for trees."""
    p = params or TreeParams()
    if name == "linear_regression":
        return LinearRegression(featuresCol="fv", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                                standardization=False, solver="normal").fit(with_vector(train))
    if name == "random_forest":
        return T.fit_forest(binned, None, p.n_trees, p.max_depth, len(binned.cuts), p.seed)
    if name == "gradient_boosting":
        return T.fit_boosted(binned, None, p.n_rounds, p.boost_depth, p.learning_rate)
    raise ValueError(f"unknown regressor {name}")


def class_probabilities(model, df: DataFrame) -> DataFrame:
    """Add `proba` (array<double>, one entry per class) and `pred` (int, the argmax)."""
    if isinstance(model, T.TreeModel):
        out = df.withColumn("tree_totals", model.totals(F.col("features")))
        share = F.col("tree_totals")
        if model.boosted:
            share = F.transform(share, lambda m: 1.0 / (1.0 + F.exp(-2.0 * m)))
        if model.boosted and model.value.shape[2] == 1:
            proba = F.array(1.0 - share[0], share[0])
        else:
            total = F.aggregate(share, F.lit(0.0), lambda acc, x: acc + x)
            proba = F.transform(share, lambda x: x / total)
        out = out.withColumn("proba", proba).drop("tree_totals")
    else:
        out = model.transform(with_vector(df)).withColumn("proba", vector_to_array(F.col("probability")))
    best = F.array_position(F.col("proba"), F.array_max(F.col("proba"))) - 1
    return out.withColumn("pred", best.cast("int"))


def positive_probability(model, df: DataFrame) -> DataFrame:
    """Binary scoring: `probability` of class 1 and `prediction` = 1 when it exceeds 0.5."""
    out = class_probabilities(model, df)
    return (out.withColumn("probability_1", F.col("proba")[1])
            .withColumn("prediction_1", (F.col("proba")[1] > 0.5).cast("int")))


def regression_predictions(model, df: DataFrame) -> DataFrame:
    if isinstance(model, T.TreeModel):
        return df.withColumn("pred", model.totals(F.col("features"))[0])
    return model.transform(with_vector(df)).withColumnRenamed("prediction", "pred")


def model_loader(name: str):
    """The model class that can load a saved candidate."""
    return {"logistic_regression": LogisticRegressionModel, "linear_regression": LinearRegressionModel}.get(name, T.TreeModel)


def persisted(df: DataFrame) -> DataFrame:
    """Keep a training frame in memory and disk; recomputed from its lineage if an executor is lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
