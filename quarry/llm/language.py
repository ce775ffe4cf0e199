"""Language identification by cross-parsing.

For each language, a suffix automaton is built over common words of labelled texts. A word is cut greedily into the
longest phrases that occur in a language's words; the language that needs the fewest phrases per character for all the
words of a text wins. Whole texts are read, and the phrase counts of words are remembered within a task, up to a bound.

Texts that are null or have no letter are of language `und` with score 0, as is every text if nothing is labelled.
The score is the share of phrases saved against the second-best language (1 if there is none). Ties go to the first
language in alphabetical order.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

#: Texts per language that are learned from, chosen by a hash, and the characters kept of their most common words.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 60_000
UNKNOWN = "und"
REMEMBERED_WORDS = 400_000
#: Bits for one language's phrase count in a text.
COUNT_BITS = 48
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts exactly the substrings of a text; state 0 is the start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new, state = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and char not in steps[state]:
            steps[state][char] = new
            state = link[state]
        if state >= 0:
            target = steps[state][char]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and steps[state].get(char) == target:
                    steps[state][char] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return steps


def count_phrases(word: str, steps: list[dict[str, int]]) -> int:
    """Number of longest matches that a word is cut into; a character never seen is a phrase of its own."""
    phrases, state = 1, 0
    for char in word:
        following = steps[state].get(char)
        if following is None:
            phrases += state != 0
            following = steps[0].get(char, 0)
            phrases += following == 0
        state = following
    return phrases


class PhraseCounts(dict):
    """By word: the phrase counts of all languages, packed into one number so that counts of words can be summed."""

    def __init__(self, samples: list[str]):
        super().__init__()
        self.automata = [suffix_automaton(sample) for sample in samples]

    def __missing__(self, word: str) -> int:
        self[word] = packed = sum(count_phrases(f" {part} ", steps) << COUNT_BITS * i
                                  for part in LETTERS.findall(word) for i, steps in enumerate(self.automata))
        return packed


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> list[tuple[str, str]]:
    """Languages in order, each with its most common words from a bounded sample of texts."""
    order = Window.partitionBy("lang").orderBy("order", "text")
    sample = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("order"))
              .where("lang is not null and text is not null")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    counted = sample.select("lang", word).groupBy("lang", "word").count()
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "word").rowsBetween(Window.unboundedPreceding, 0)
    kept = counted.withColumn("chars", F.sum(F.length("word") + 1).over(best)).where(F.col("chars") <= SAMPLE_CHARS)
    words: dict[str, list] = {}
    for row in kept.collect():
        words.setdefault(row["lang"], []).append((-row["count"], row["word"]))
    return [(name, f" {' '.join(w for _, w in sorted(words[name]))} ") for name in sorted(words)]


def language_of(text: Column, languages: list[tuple[str, str]], spark: SparkSession) -> Column:
    """A struct of `lang` and `score` for a text."""
    ship_with_tasks(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [name for name, _ in shared.value]
        phrases = PhraseCounts([sample for _, sample in shared.value])

        def best(text: str | None) -> tuple[str, float]:
            if len(phrases) > REMEMBERED_WORDS:
                phrases.clear()
            total = sum(map(phrases.__getitem__, (text or "").lower().split()))
            if not total:
                return UNKNOWN, 0.0
            counts = sorted((total >> COUNT_BITS * i & (1 << COUNT_BITS) - 1, name) for i, name in enumerate(names))
            return counts[0][1], 1 - counts[0][0] / counts[1][0] if len(counts) > 1 else 1.0

        for texts in batches:
            yield pd.DataFrame([best(text) for text in texts], columns=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest are marked as held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), languages, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
