"""The quality classifier on held-out labelled texts, on made-up texts and on odd rows."""

import os
import random

import numpy as np

from quarry.llm import quality_classifier
from quarry.llm.quality_classifier import NGrams, document_quality_scores, learn_quality, quality_score

LABELS = "doc_id long, quality int"


def test_held_out_texts_are_told_apart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_quality_scores(spark, base)
    rows = scored.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, ranks = rows.quality == 1, rows.score.rank()
    pairs = good.sum() * (~good).sum()
    assert (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / pairs > 0.995
    assert rows.predicted[good].mean() > 0.99 and rows.predicted[~good].mean() < 0.1


def test_n_grams_are_those_of_a_text():
    find = NGrams()
    assert len(find("")) == len(find(None)) == 0
    assert len(find("ab")) == 3 + 1 and len(find("a a")) == 2 + 2 + 1 + 1 + 1
    assert set(find("ab")) <= set(find("ab cd")) and len(set(find("x" * 5000))) == len(find("x" * 5000)) == 4


def test_descent_reaches_the_least_loss():
    rng = np.random.default_rng(3)
    texts = [np.sort(rng.choice(40, 12, replace=False)) for _ in range(60)]
    good = np.array([text[:6].sum() + rng.normal() * 8 < 52 for text in texts])
    values = [np.full(12, 12 ** -0.5)] * 60
    weights, intercept = quality_classifier.fit_hinge(texts, values, good)

    def loss(w, b):
        margins = np.array([v @ w[t] + b for t, v in zip(texts, values)]) * np.where(good, 1, -1)
        return (w @ w + b * b) / 2 + quality_classifier.COST * np.maximum(0, 1 - margins).sum()

    least = loss(weights, intercept)
    for _ in range(300):
        step = np.zeros_like(weights)
        step[:40] = rng.normal(size=40) * 0.05
        assert loss(weights + step, intercept + rng.normal() * 0.05) > least - 1e-2


def test_odd_rows_get_a_score(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["sun", "moon", "star", "sky", "of", "the"], k=20)) for _ in range(60)]
    texts += [text.replace(" ", " ## ") for text in texts[:40]]  # deliberately corrupted texts
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, ""), (None, "no key"), (3, texts[3])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(100)] + [(None, 1), (5, None), (500, 0), (5, 1)], LABELS)
    model = learn_quality(docs, labels)
    rows = docs.select("doc_id", quality_score(docs.text, model, spark).alias("score")).collect()
    assert len(rows) == 104 and all(0 <= row.score <= 1 for row in rows)
    assert all((row.score > 0.5) == (row.doc_id < 60) for row in rows if row.doc_id is not None and row.doc_id < 100)


def test_without_both_kinds_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert learn_quality(docs, spark.createDataFrame([(1, 1), (2, 1)], LABELS)) is None
    assert learn_quality(docs.where("false"), spark.createDataFrame([], LABELS)) is None
    assert {row.score for row in docs.select(quality_score(docs.text, None, spark).alias("score")).collect()} == {0.5}
