"""Runs of repeated words against a brute-force search, on small made-up texts with odd ones among them."""

import hashlib
import random
from fractions import Fraction

from quarry.llm import periodic_runs


def runs_by_definition(words):
    """Try every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place < len(words) - period:
            start = place
            while place < len(words) - period and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            place += place == start
    return sorted(found)


def made_up_words(rng):
    letters = "abcde"[:rng.choice((1, 2, 3, 5))]
    parts = [[rng.choice(letters) for _ in range(rng.randint(1, 9))] for _ in range(3)]
    words = []
    for _ in range(rng.randint(0, 5)):
        words += rng.choice(parts) * rng.choice((1, 1, 2, 3, 4, 5, 6)) + [rng.choice(letters)] * rng.choice((0, 0, 1, 9))
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        words = made_up_words(rng)
        assert periodic_runs.find_runs(words) == runs_by_definition(words), words


def test_runs_across_a_sweep_of_old_catchers():
    period = [f"w{i}" for i in range(1500)]
    assert periodic_runs.find_runs(["x"] * 3 + period * 5 + ["y"]) == [(3, 7500, 1500)]


def test_long_texts_take_little_more_than_linear_time():
    assert periodic_runs.find_runs(["b"] + ["a"] * 200_000) == [(1, 200_000, 1)]
    assert periodic_runs.find_runs((["a"] * 400 + ["b"]) * 400)[1] == (0, 160_400, 401)


def test_summary_of_odd_rows(spark):
    rng = random.Random(2)
    texts = [" ".join(made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " \n ", "a\x0ba a\ta a\ra", "a\xa0a " * 9, "é è " * 4 + "ha " * 8, "one two three"]
    df = spark.createDataFrame([(i, text, 5, "x") for i, text in enumerate(texts)], "doc_id long, text string, length int, runs string")
    got = {row.doc_id: row for row in periodic_runs.run_summary(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = periodic_runs.WORD.findall(text or "")
        runs = runs_by_definition(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        left = " ".join(word for place, word in enumerate(words) if place not in dropped)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        assert tuple(got[i]) == (i, len(runs), *best, milli, *(hashlib.sha256(s.encode()).hexdigest() for s in (lines, left))), text


def test_other_columns_are_kept_and_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([(1, "ha " * 6, "x", 7)], "doc_id long, text string, `a.b` string, start int")
    row = periodic_runs.collapse_runs(df).collect()[0]
    assert (row.doc_id, row["a.b"], row.start, row.collapsed) == (1, "x", 7, "ha") and tuple(row.runs[0]) == (0, 6, 1)
    assert not periodic_runs.run_summary(df.where("false")).collect()
