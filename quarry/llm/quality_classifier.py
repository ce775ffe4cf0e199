"""Quality of texts, judged by a linear classifier of their n-grams that is learned from labelled texts.

A text is the set of its n-grams: of up to three bytes, of one and two words, and of five words seen only as "the same as
the word before" or not, which shows words said over and over. Each n-gram weighs as much as the log ratio of its
frequencies in good and bad texts, and each set is scaled to length one. A linear model with hinge loss is fitted to these
sets by dual coordinate descent, one labelled text after the other. Every fifth labelled text is left out of the fit and
used to turn the model's margins into probabilities.

The fit works on a bounded number of labelled texts, chosen by a hash of their id. Scoring reads every whole text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import Words, mix
from quarry.session import ship_with_tasks

#: About this many labelled texts are learned from; with fewer, all are.
SAMPLE_TEXTS = 10_000
#: N-grams are hashed to 2 ** BITS numbers.
BITS = 18
BYTES, SAME_WORDS = 3, 5
#: Upper bound of a text's pull on the model, and when to stop going through the texts.
COST, ROUNDS, TOLERANCE = 1.0, 40, 1e-3


class NGrams:
    """Numbers of the different n-grams of a text."""

    def __init__(self):
        self.words = Words(fold=False)
        self.place = np.zeros(1 << BITS, np.int64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
        found, gram = [], np.zeros(len(data), np.uint64)
        for size in range(min(BYTES, len(data))):
            gram = gram[:len(data) - size] * np.uint64(256) + data[size:]
            found.append(gram + np.uint64(size << 32))
        words = self.words(text)
        same = np.zeros(len(words), np.uint64)
        same[1:] = words[1:] == words[:-1]
        pattern = np.full(max(0, len(words) - SAME_WORDS + 1), 1 << 40, np.uint64)
        for i in range(SAME_WORDS):
            pattern += same[i:i + len(pattern)] << np.uint64(i)
        found += [pattern, words, mix(words[:-1]) + words[1:]]
        numbers = (mix(np.concatenate(found)) >> np.uint64(64 - BITS)).astype(np.int64)
        order = np.arange(len(numbers))
        self.place[numbers] = order
        return numbers[self.place[numbers] == order]


def log_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """By n-gram: log of its share in good texts by its share in bad ones, each count begun at one."""
    counts = np.ones((2, 1 << BITS))
    for text, label in zip(texts, good):
        counts[int(label)][text] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def scaled(text: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """A text's entries: the ratios of its n-grams, scaled to length one."""
    values = ratios[text]
    return values / max(np.sqrt(values @ values), 1e-12)


def fit_hinge(texts: list[np.ndarray], values: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least hinge loss, by dual coordinate descent."""
    weights, intercept = np.zeros(1 << BITS), 0.0
    pulls, signs = np.zeros(len(texts)), np.where(good, 1.0, -1.0)
    lengths = [value @ value + 1 for value in values]
    shuffle = np.random.default_rng(0)
    for _ in range(ROUNDS):
        largest = 0.0
        for i in shuffle.permutation(len(texts)):
            slope = signs[i] * (values[i] @ weights[texts[i]] + intercept) - 1
            pull = min(max(pulls[i] - slope / lengths[i], 0.0), COST)
            if step := (pull - pulls[i]) * signs[i]:
                weights[texts[i]] += step * values[i]
                intercept += step
                pulls[i] = pull
                largest = max(largest, abs(step))
        if largest < TOLERANCE:
            break
    return weights, intercept


def fit_probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins and labels, with labels drawn in from 0 and 1."""
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        given = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        bend = (inputs * np.maximum(given * (1 - given), 1e-6)) @ inputs.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, inputs @ (wanted - given) - 1e-3 * curve)
        curve += step / max(1.0, np.abs(step).max() / 5)
    return float(curve[0]), float(curve[1])


def fit(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """The weight of every n-gram (its log ratio, then its weight in the margin) and, last, intercept, slope and offset."""
    ratios = log_ratios(texts, good)
    values = [scaled(text, ratios) for text in texts]
    aside = np.arange(len(texts)) % 5 == 4
    if min(good[aside].sum(), (~good[aside]).sum()) < 5:
        aside[:] = False  # too few to leave any out
    kept = np.flatnonzero(~aside)
    weights, intercept = fit_hinge([texts[i] for i in kept], [values[i] for i in kept], good[kept])
    judges = np.flatnonzero(aside) if aside.any() else kept
    margins = np.array([values[i] @ weights[texts[i]] + intercept for i in judges])
    return np.concatenate([ratios, weights, [intercept], fit_probability(margins, good[judges])])


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> np.ndarray | None:
    """A model from rows of `labels` (1 is good, 0 bad) and the texts of the same key; None if either kind is missing.

    Rows without a key, label or text teach nothing. One task fits the model, on the n-grams that other tasks found.
    """
    ship_with_tasks(sys.modules[__name__])
    known = labels.select(F.col(key).alias("key"), (F.col(label) == 1).alias("good")).where("key is not null and good is not null")
    share = min(1.0, SAMPLE_TEXTS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))

    @F.pandas_udf("binary")
    def n_grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = NGrams()
        for texts in batches:
            yield pd.Series([find(value).astype(np.int32).tobytes() for value in texts], dtype=object)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values(["key", "good", "grams"])
        good = rows["good"].to_numpy(bool)
        if good.any() and not good.all():
            yield pd.DataFrame({"model": [fit([np.frombuffer(grams, np.int32) for grams in rows["grams"]], good).tobytes()]})

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), "key").select("key", "good", n_grams("text").alias("grams"))
    models = found.repartition(1).mapInPandas(train, "model binary").collect()
    return np.frombuffer(models[0]["model"]) if models else None


def quality_score(text: Column, model: np.ndarray | None, spark: SparkSession) -> Column:
    """Probability that a text is good; null texts count as empty ones, and without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)
    ship_with_tasks(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = NGrams()
        ratios, weights, (intercept, slope, offset) = np.split(shared.value, [1 << BITS, 2 << BITS])
        for texts in batches:
            sets = map(find, texts)
            margins = np.array([scaled(grams, ratios) @ weights[grams] + intercept for grams in sets])
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * margins + offset, -700, 700))), dtype="float64")

    return score(text)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; the rest are marked as held out.

    A document is taken as good from a probability of 0.3 on, since losing a good text costs more than keeping a bad one.
    """
    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))

    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
