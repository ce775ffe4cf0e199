"""Model jobs: coefficients against direct numerical optima, report laws, saved-model reuse,
and batch against stream scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import loan_models as LM
from quarry.plans.common import loans
from quarry.streaming import scoring
from tests.compare import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def run(spark, base):
    return LM.default_run(spark, base)


def training_arrays(spark, base, target):
    _, prepared = LM.prepare(loans(spark, base), target, "id")
    rows = prepared.where(~F.col("is_test")).select("features", "label").collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([float(r["label"]) for r in rows])
    return x, y


def test_logistic_coefficients_are_the_l2_optimum(spark, base, run):
    x, y = training_arrays(spark, base, "status")
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    penalty = np.ones(xb.shape[1])
    penalty[-1] = 0.0  # the intercept is not penalised
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + penalty * w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    got = {r["term"]: r["coefficient"] for r in LM.logistic_regression(spark, base).collect()}
    want = dict(zip(run.prep.features + ["(intercept)"], w))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6), term


def test_least_squares_coefficients_are_the_minimum_norm_solution(spark, base):
    x, y = training_arrays(spark, base, "property_value")
    xb = np.hstack([x, np.ones((len(x), 1))])
    w, *_ = np.linalg.lstsq(xb, y, rcond=None)
    run = LM.property_value_run(spark, base)
    got = {r["term"]: r["coefficient"] for r in LM.linear_regression(spark, base).collect()}
    want = dict(zip(run.prep.features + ["(intercept)"], w))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6), term


def test_training_report_laws(spark, base, run):
    m = run.metrics().toPandas()
    acc = m[m.metric == "accuracy"]
    assert acc.is_best.sum() == 1
    test = LM.labelled_split(loans(spark, base), "status", "id").where("is_test")
    counts = [r["count"] for r in test.groupBy("status").count().collect()]
    majority = max(counts) / sum(counts)
    assert (acc.value > majority).all()


def test_importances_are_a_distribution(spark, base, run):
    imp = LM.feature_importance(spark, base).toPandas()
    assert (imp.importance >= 0).all()
    assert imp.importance.sum() == pytest.approx(1.0)
    assert list(imp["rank"]) == sorted(imp["rank"])
    year = imp[imp.feature == "year"]
    assert year.empty or year.importance.iloc[0] == 0


def test_scores_cover_every_row_and_reload_identically(spark, base, run):
    first = LM.score_loan_applications(spark, base).toPandas().sort_values(["id", "received_at"])
    again = LM.score_table(LM.default_run(spark, base), loans(spark, base), ["id", "received_at"]) \
        .toPandas().sort_values(["id", "received_at"])
    assert len(first) == loans(spark, base).count()
    assert np.allclose(first.probability.values, again.probability.values)
    assert ((first.probability >= 0) & (first.probability <= 1)).all()


def test_stream_scoring_equals_batch(spark, base, run):
    stream = scoring.score_application_stream(spark, base).toPandas()
    batch = LM.score_table(run, loans(spark, base), ["id", "received_at"]).toPandas()
    key = ["id", "received_at", "probability"]
    assert len(stream) == len(batch)
    assert stream.sort_values(key).reset_index(drop=True)[key].equals(batch.sort_values(key).reset_index(drop=True)[key])


def test_scenario_is_scored_like_a_table_row(spark, base, run):
    s = LM.scenario_prediction(spark, base).first()
    assert s["model"] == run.best and 0 <= s["probability"] <= 1
    assert s["prediction"] == int(s["probability"] > 0.5)
