"""Answers to comparison and prediction questions, and the evaluation they rest on. The questions are made up for the test."""

import pytest

from quarry.plans import loan_models as LM
from quarry.plans.common import loans
from tests.compare import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, base):
    return LM.default_run(spark, base)


def ask(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "question_id long, text string")


def test_candidates_are_measured_on_the_test_rows(spark, base, run):
    rows = LM.evaluate_default_candidates(spark, base).collect()
    tested = LM.labelled_split(loans(spark, base), "status", "id").where("is_test").groupBy("status").count().collect()
    accuracy = {row.model: row.value for row in run.metrics().where("metric = 'accuracy'").collect()}
    assert {row.model for row in rows} == {"Logistic Regression", "Random Forest", "Gradient Boosting"} and len(rows) == 6
    for row in rows:
        assert row.support == row.predicted_0 + row.predicted_1 == dict(map(tuple, tested))[row.label] and row.roc_auc > 0.5
        own = {r.label: r for r in rows if r.model == row.model}
        right, wrong = (row.predicted_1, own[0].predicted_1) if row.label else (row.predicted_0, own[1].predicted_0)
        assert row.recall == pytest.approx(right / row.support) and row.precision == pytest.approx(right / max(right + wrong, 1))
        assert accuracy[row.model.lower().replace(" ", "_")] == pytest.approx((own[0].predicted_0 + own[1].predicted_1) / (own[0].support + own[1].support))


def test_a_changed_table_gets_a_new_model(spark, tmp_path):
    from quarry.operators.model_store import fingerprint
    path = str(tmp_path / "table")
    prints = []
    for rows in (10, 10_000):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        prints += [fingerprint(spark.read.parquet(path), "a"), fingerprint(spark.read.parquet(path), "a"), fingerprint(spark.read.parquet(path), "b")]
    assert len(set(prints)) == 4
