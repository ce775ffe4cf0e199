"""Whitened embeddings against numpy over made-up vectors, with repeated, broken and missing ones among them."""

import numpy as np

from quarry.llm import whitening

NAN, INF = float("nan"), float("inf")


def whitened(spark, vectors, components=32):
    vectors = [v and [c if c is None else float(c) for c in v] for v in vectors]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<float>").repartition(3)
    found = whitening.whiten(df.select("vec_id", whitening.whole_steps(df.v).alias("x")), "x", components)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return found.collect()


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(4)
    plain = (rng.normal(size=(300, 6)) * [3, 2, 1, .7, .4, .2]).astype(np.float32)
    vectors = np.concatenate([plain, np.repeat(plain[:1], 150, axis=0), plain[5:25]])
    odd = [None, [], [1.0, None, 0, 0, 0, 0], [NAN] * 6, [0, 0, 0, 0, 0, INF], [0, -INF, 0, 0, 0, 0], [1.0, 2.0]]
    rows = whitened(spark, vectors.tolist() + odd, components=4)
    n = len(vectors)
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1] / np.sqrt(variances[::-1])
    got = np.full((n, 4), np.nan)
    for row in rows:
        got[row.vec_id, row.component - 1] = row.whitened
        difference = [n * int(v) - int(total) for v, total in zip(x[row.vec_id], x.sum(axis=0))]
        assert (row.n, row.deviation) == (n, sum(v * v for v in difference)) and row.identity_error < 1e-9
        assert abs(row.explained - variances[-row.component] / variances.sum()) < 1e-12
    assert len(rows) == 4 * n
    for component in range(4):
        assert min(np.abs(got[:, component] - sign * want[:, component]).max() for sign in (1, -1)) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    assert whitened(spark, [[1.0, 2.0]] * 5) == []
    assert whitened(spark, []) == [] and whitened(spark, [None, []]) == []
    flat = whitened(spark, [[1.0, 2.0], [3.0, 2.0]] * 4)
    assert {row.component for row in flat} == {1} and {round(abs(row.whitened), 12) for row in flat} == {1.0}


def test_huge_entries_do_not_overflow(spark):
    rows = whitened(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])
    assert {row.deviation for row in rows if row.vec_id < 2} == {None} and all(np.isfinite(row.whitened) for row in rows)


def test_columns_with_clashing_names_are_kept(spark):
    df = spark.sql("select array(id, id * id) as v, id as x, 'a' as copies, 'b' as n from range(9)")
    rows = whitening.whiten(df, "v").collect()
    assert len(rows) == 18 and {row.copies for row in rows} == {"a"} and {row.x for row in rows} == set(range(9))
