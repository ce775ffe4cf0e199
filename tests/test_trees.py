"""Forests and boosted trees on binned features, over small made-up tables."""

import numpy as np
import pytest

from quarry.operators import trees as T


def table(spark, x, y):
    rows = [([float(v) for v in features], float(label)) for features, label in zip(x, y)]
    return spark.createDataFrame(rows, "features array<double>, label double").repartition(4).persist()


def fitted(model, x, spark):
    rows = spark.createDataFrame([(i, [float(v) for v in features]) for i, features in enumerate(x)], "i int, features array<double>")
    found = rows.select("i", model.totals(rows.features).alias("total")).orderBy("i").collect()
    return np.array([r["total"] for r in found])


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=900), rng.integers(0, 5, 900), np.zeros(900)])
    return x, np.where(x[:, 1] == 3, 40.0, 0.0) + 3 * (x[:, 0] > 0.5)


def test_one_boosting_round_finds_the_best_cuts(spark, numbers):
    x, y = numbers
    model = T.fit_boosted(T.binned(table(spark, x, y), 3, len(y)), None, 1, 3, 0.1)
    assert np.abs(fitted(model, x, spark)[:, 0] - y).mean() < 0.2  # the three cuts explain all but values beside 0.5
    assert model.importance[2] == 0


def test_boosting_leaves_less_error_with_each_round(spark, numbers):
    x, y = numbers
    data = T.binned(table(spark, x, y + x[:, 0]), 3, len(y))
    errors = [((fitted(T.fit_boosted(data, None, rounds, 2, 0.3), x, spark)[:, 0] - y - x[:, 0]) ** 2).mean() for rounds in (1, 5, 12)]
    assert errors[0] > errors[1] > errors[2]


def test_forest_gives_class_shares_and_reloads_identically(spark, numbers, tmp_path):
    x, _ = numbers
    y = (x[:, 1] % 3).astype(int)
    model = T.fit_forest(T.binned(table(spark, x, y), 3, len(y)), 3, 20, 7, 2, 42)
    shares = fitted(model, x, spark)
    assert np.allclose(shares.sum(1), 1.0) and (shares.argmax(1) == y).all()
    model.save(str(tmp_path / "forest"))
    assert (fitted(T.TreeModel.load(str(tmp_path / "forest")), x, spark) == shares).all()


def test_regression_forest_stays_within_the_labels(spark, numbers):
    x, y = numbers
    found = fitted(T.fit_forest(T.binned(table(spark, x, y), 3, len(y)), None, 20, 7, 3, 42), x, spark)[:, 0]
    assert found.min() >= y.min() - 1e-9 and found.max() <= y.max() + 1e-9
    assert np.abs(found - y).mean() < 0.5


def test_boosting_tells_several_classes_apart(spark, numbers):
    x, _ = numbers
    y = (x[:, 1] % 3).astype(int)
    margins = fitted(T.fit_boosted(T.binned(table(spark, x, y), 3, len(y)), 3, 11, 3, 0.1), x, spark)
    assert (margins.argmax(1) == y).all()


def test_places_agree_with_a_walk_down_the_tree():
    rng = np.random.default_rng(1)
    bins, feature = rng.integers(0, 9, (4, 500)).astype(np.uint8), rng.integers(0, 4, 127).astype(np.int16)
    cut = np.where(rng.random(127) < 0.2, T.NEVER, rng.integers(0, 8, 127)).astype(np.uint8)
    for row, got in enumerate(T.places(bins, feature, cut, 7)):
        node = 0
        for _ in range(7):
            node = 2 * node + 1 + int(bins[feature[node], row] > cut[node])
        assert got == node - 127


def test_leaves_hold_the_means_of_their_drawn_rows(spark, numbers):
    x, y = numbers
    data = T.binned(table(spark, x, y + x[:, 0]), 3, len(y))
    model = T.fit_forest(data, None, 5, 6, 3, 42)  # all features at each node: larger children are not counted themselves
    blocks = data.blocks.collect()
    for tree in range(5):
        sums = np.zeros((2, 64))
        for number, bins, label in blocks:
            rows, weight = T.drawn(T.draws(), 42, tree, number, len(label))
            leaf = T.places(bins, model.feature[tree], model.cut[tree], 6, rows)
            np.add.at(sums[0], leaf, weight)
            np.add.at(sums[1], leaf, weight * label[rows])
        filled = sums[0] > 0
        assert np.allclose(5 * model.value[tree, filled, 0], sums[1, filled] / sums[0, filled])


def test_boosting_gives_the_same_trees_however_often_sums_are_kept(spark, numbers, monkeypatch):
    x, y = numbers
    data = T.binned(table(spark, x, y + x[:, 0]), 3, len(y))
    found = []
    for rounds in (1, 4, 50):
        monkeypatch.setattr(T, "ROUNDS_KEPT", rounds)
        found.append(T.fit_boosted(data, None, 9, 3, 0.1).value)
    assert np.allclose(found[0], found[1]) and np.allclose(found[1], found[2])
