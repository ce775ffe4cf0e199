"""Runs of repeated words: stretches of a text that say the same few words at least four times over.

The words of a text are appended one by one. Whenever two neighbouring blocks of 1, 2, 4, 8, ... words are complete, a
catcher waits for these words to return. It compares them with the latest words as often as the last one of them
returns; their first return, at a distance of more than half and at most all of their length, completes a square, i.e. a
stretch said twice. The square is grown to the left at once and to the right with each further word, which merges it with
the later squares of the same run. Shorter distances are left to catchers of shorter blocks.

A run of period q and length 4 * q or more holds such a pair of blocks and its return wherever it starts, and the first
return is then at distance q, so that each of these runs is found, once, with its smallest period. Comparing takes constant
time by running fingerprints, and at most three catchers of each size wait at any time, so a text of n words takes
n * log(n) steps at worst.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run is reported from this many words on, if it holds its period this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Running fingerprints are polynomials in BASE modulo PRIME.
BASE, PRIME = 0x5851F42D4C957F2D, (1 << 61) - 1
#: Catchers whose words can no longer return are thrown away after this many words.
SWEEP_WORDS = 4096


def find_runs(words: Iterable[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, by start and period; words are numbered from 0."""
    codes: dict[str, int] = {}
    text: list[int] = []
    totals, powers = [0], {1: BASE}
    waiting: dict[int, list[tuple[int, int]]] = {}
    growing: list[list[int]] = []
    found = []
    for last, word in enumerate(words):
        code = codes.setdefault(word, len(codes) + 1)
        if growing:
            growing = [run for run in growing if text[last - run[1]] == code]
            for run in growing:
                run[2] = last + 1
        if last and text[-1] == code and all(period != 1 for _, period, _ in growing):
            growing.append([last - 1, 1, last + 1])
            found.append(growing[-1])
        text.append(code)
        totals.append((totals[-1] * BASE + code) % PRIME)

        if code in waiting:
            still = []
            for end, size in waiting[code]:
                distance = last - end
                if distance > size:
                    continue
                power = powers[size]
                if (totals[last + 1] - totals[last + 1 - size] * power - totals[end + 1] + totals[end + 1 - size] * power) % PRIME:
                    still.append((end, size))
                elif 2 * distance > size and all(period != distance for _, period, _ in growing):
                    start = end + 1 - size
                    if text[start:end + 1] == text[last + 1 - size:]:
                        while start and text[start - 1] == text[start - 1 + distance]:
                            start -= 1
                        growing.append([start, distance, last + 1])
                        found.append(growing[-1])
            waiting[code] = still

        block, count = 1, last + 1
        catchers = waiting.setdefault(code, [])
        while count % block == 0 and 2 * block <= count:
            if 2 * block not in powers:
                powers[2 * block] = powers[block] ** 2 % PRIME
            block *= 2
            catchers.append((last, block))
        if count % SWEEP_WORDS == 0:
            alive = ((key, [c for c in some if last - c[0] < c[1]]) for key, some in waiting.items())
            waiting = {key: some for key, some in alive if some}
    return sorted((start, end - start, period) for start, period, end in found
                  if end - start >= max(LEAST_WORDS, LEAST_TIMES * period))


def without_repetition(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words left when each run says its period only once."""
    kept, place = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[place:first]
        place = max(place, end)
    return kept + words[place:]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `runs` (structs of start, length and period) and `collapsed`, the words outside repetition, joined by spaces.

    Null and empty texts have no runs and collapse to an empty text; whole texts of any length are read. Columns of these
    two names are replaced, all others kept; an empty table gives an empty one.
    """
    ship_with_tasks(sys.modules[__name__])

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            results = []
            for value in texts:
                words = WORD.findall(value or "")
                runs = find_runs(words)
                results.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], " ".join(without_repetition(words, runs))))
            yield pd.DataFrame(results, columns=["runs", "collapsed"])

    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("runs", "collapsed")]
    both = docs.select(*kept, collapse(F.col(f"`{text}`")).alias("__collapse"))
    return both.select(*kept, "__collapse.runs", "__collapse.collapsed")


def run_summary(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: doc_id, the number of runs, the run that repeats most often, and digests of all runs and of the rest.

    The run that repeats most often has the greatest length by period; ties go to the first start, then the shortest
    period. `exponent_milli` is that ratio in thousandths. Without runs its four columns are null.
    """
    collapsed = collapse_runs(docs.select("doc_id", F.col(f"`{text}`").alias("text")))
    ranked = F.transform("runs", lambda run: F.struct((-run["length"] / run["period"]).alias("order"), run["start"].alias("start"),
                                                      run["period"].alias("period"), run["length"].alias("length")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    summary = collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(ranked).alias("most"),
                               F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return summary.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                          F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
