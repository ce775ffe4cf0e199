"""Expectation-maximisation over the votes of weak labelers, from a table of vote patterns.

Each labeler votes 1, 0 or not at all (null). Rows with equal votes are counted by Spark first, so what is fitted here
has at most 3 ** labelers lines, whatever the number of rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vote_patterns(rows: DataFrame, votes: dict[str, Column]) -> list[tuple[tuple[int | None, ...], int]]:
    """Count rows by their votes."""
    counted = rows.select(*[vote.cast("int").alias(name) for name, vote in votes.items()]).groupBy(*votes).count()
    return [(tuple(row)[:-1], row["count"]) for row in counted.collect()]


def fit_reliabilities(patterns: list[tuple[tuple[int | None, ...], int]], n: int, prior: float,
                      rates: tuple[float, float], belief: float = 0.02, rounds: int = 60) -> tuple[float, list[dict[int | None, float]]]:
    """Estimate how often each labeler votes 1 on rows of either class, and the log-odds that its votes carry.

    `prior` is the expected share of class 1, `rates` are the expected shares of votes of 1 in class 0 and class 1.
    These expectations count as much as a `belief` part of the rows, so they weigh alike in small and large tables. A
    vote for a class never counts against that class. Rows on which all votes agree are taken to be of that class, which
    keeps the two classes in place. Returns the prior log-odds of class 1 and, for each of the `n` labelers, the log-odds of
    a vote of 1, of 0 and of none (0).
    """
    def log_odds(classes, one):
        weights = [{1: max(0.0, math.log(p1 / p0)), 0: min(0.0, math.log((1 - p1) / (1 - p0))), None: 0.0} for p0, p1 in one]
        return math.log(classes[1] / classes[0]), weights

    expected = [1 - prior, prior]
    odds, weights = log_odds(expected, [rates] * n)
    strength = belief * sum(count for _, count in patterns)
    for _ in range(rounds if strength else 0):
        classes = [strength * share for share in expected]
        votes = [[strength, strength] for _ in range(n)]
        ones = [[strength * rate for rate in rates] for _ in range(n)]
        for pattern, count in patterns:
            cast = set(pattern) - {None}
            p = float(cast.pop()) if len(cast) == 1 else posterior(odds, weights, pattern)
            for cls, part in enumerate(((1 - p) * count, p * count)):
                classes[cls] += part
                for j, vote in enumerate(pattern):
                    if vote is not None:
                        votes[j][cls] += part
                        ones[j][cls] += part * vote
        odds, weights = log_odds(classes, [[a / b for a, b in zip(*pair)] for pair in zip(ones, votes)])
    return odds, weights


def posterior(odds: float, weights: list[dict[int | None, float]], pattern: tuple[int | None, ...]) -> float:
    """Probability of class 1 given the votes of one row."""
    score = odds + sum(w[vote] for w, vote in zip(weights, pattern, strict=True))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, score))))


def fit_classifier(patterns: list[tuple[tuple[int | None, ...], int]], targets: list[float], n: int,
                   rounds: int = 400, rate: float = 1.0) -> tuple[float, list[dict[int | None, float]]]:
    """Logistic regression of class 1 on the votes, fitted to each pattern's estimated probability."""
    bias, weights = 0.0, [{1: 0.0, 0: 0.0, None: 0.0} for _ in range(n)]
    total = sum(count for _, count in patterns)
    for _ in range(rounds if total else 0):
        steps = [(pattern, rate * count / total * (target - posterior(bias, weights, pattern)))
                 for (pattern, count), target in zip(patterns, targets, strict=True)]
        for pattern, step in steps:
            bias += step
            for j, vote in enumerate(pattern):
                if vote is not None:
                    weights[j][vote] += step
    return bias, weights


def probability(odds: float, weights: list[dict[int | None, float]], votes: list[Column]) -> Column:
    """The same probability as a column."""
    parts = [F.when(vote == 1, w[1]).when(vote == 0, w[0]).otherwise(0.0) for vote, w in zip(votes, weights, strict=True)]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, parts, F.lit(float(odds)))))
