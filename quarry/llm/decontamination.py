"""Benchmark items inside training texts, with up to a fifth of their words changed.

An item of n words may differ in k = n // 5 words (inserted, deleted or replaced; none for five words). Cut into k + 1 pieces, at least one
piece is then left unchanged, so exact hits of pieces give all candidates; the words around each are verified by Myers'
bit-parallel edit distance. Words are compared without case, in every script, and without punctuation.

In scripts written without spaces, such as Chinese, Japanese and Thai, each character counts as a word. Items of fewer
than five words are found as exact copies. They are often ordinary phrases, so a text is not dropped for them. Null and empty texts hold no items. Items are
taken in blocks of bounded size, each of which is sent to every task and searched in all texts.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import words as word_functions
from quarry.llm.words import PUNCTUATION, WHITE_SPACE, Words, shingles
from quarry.session import ship_with_tasks

#: A text is dropped for items of so many words.
MIN_WORDS = 5
#: An item may differ in one of so many words.
WORDS_PER_EDIT = 5
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 16_000_000
#: Words of a piece that are looked up first; no piece is shorter.
KEY_WORDS = 3
#: White space, punctuation and symbols beyond ASCII.
GAPS = re.compile("[%s\U0001F000-\U0001FAFF]" % "".join(
    c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c)[0] in "PSZ" or c == "\x85"))
#: Characters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Tai, kana and Chinese characters.
UNSPACED = re.compile("[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u1950-\u19DF\u1A20-\u1AAF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF"
                      "\u3400-\u4DBF\u4E00-\u9FFF\uA9E0-\uA9FF\uAA60-\uAADF\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF]")


def without_case(text: str | None) -> str:
    """The text with equal letters for both cases, so that ÉTÉ is été, STRASSE is straße and ILIK is ılık."""
    return (text or "").casefold().replace("ı", "i").replace("i\u0307", "i")


def spaced(text: str | None) -> str:
    """The text without case, with ASCII white space or punctuation between all its words."""
    text = without_case(text)
    return text if text.isascii() else UNSPACED.sub(r" \g<0> ", GAPS.sub(" ", text))


def best_match(pattern: np.ndarray, text: np.ndarray) -> int:
    """Least number of word edits between the pattern and any part of the text (Myers' algorithm)."""
    n = len(pattern)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern.tolist()):
        places[word] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score, best = full, 0, n, n
    for word in text.tolist():
        equal = places.get(word, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up = up << 1 & full
        down = down << 1 & full
        across = equal | minus
        plus, minus = down | (full & ~(across | up)), up & across
    return best


class Benchmark:
    """Search index over the pieces of a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.words = Words(WHITE_SPACE + PUNCTUATION)
        self.items, self.sizes, keys, pieces = [], set(), [], []
        for item_id, text in items:
            found = self.words(spaced(text))
            n = len(found)
            if not n:
                continue
            edits, size = max(0, min(n // WORDS_PER_EDIT, n // KEY_WORDS - 1)), min(n, KEY_WORDS)
            self.sizes.add(size)
            cuts = [n * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                keys.append(shingles(found[start:start + size], size)[0])
                pieces.append((len(self.items), start, end))
            self.items.append((item_id, found, edits))
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.keys, self.pieces = np.array(keys, np.uint64)[order], [pieces[i] for i in order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """Items that the text holds: (item id, words in the item, words edited)."""
        found = self.words(spaced(text))
        areas = defaultdict(list)
        for size in self.sizes:
            keys = shingles(found, size)
            maybe = np.flatnonzero(self.seen[keys >> np.uint64(44)])
            first, last = (np.searchsorted(self.keys, keys[maybe], side=side) for side in ("left", "right"))
            hit = first < last
            for place, a, b in zip(maybe[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                for item, start, end in self.pieces[a:b]:
                    _, pattern, edits = self.items[item]
                    if np.array_equal(found[place:place + end - start], pattern[start:end]):
                        begin = place - start - edits
                        areas[item].append((max(0, begin), begin + len(pattern) + 2 * edits))
        out = []
        for item, spans in sorted(areas.items()):
            item_id, pattern, edits = self.items[item]
            joined = []
            for begin, end in sorted(spans):
                if joined and begin <= joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([begin, end])
            best = min(best_match(pattern, found[begin:end]) for begin, end in joined)
            if best <= edits:
                out.append((item_id, len(pattern), best))
        return out


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of at most BLOCK_CHARS characters (or one longer item)."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_id), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(row[1]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    if block:
        yield block


def searcher(shared):
    """A column function that finds the items of one broadcast block."""
    @F.pandas_udf("items array<long>, lengths array<int>, edits array<int>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = Benchmark(shared.value)
        for texts in batches:
            hits = [list(map(list, zip(*index.search(text)))) or [[], [], []] for text in texts]
            yield pd.DataFrame(hits, columns=["items", "lengths", "edits"])

    return search


def leaked_items(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text") -> Column:
    """An array of (item_id, item_words, edited_words) for the benchmark items that a text holds."""
    for module in (word_functions, sys.modules[__name__]):
        ship_with_tasks(module)
    found = [F.array().cast("array<struct<item_id:bigint,item_words:int,edited_words:int>>")]
    for block in item_blocks(benchmark, item_id, item_text):
        hits = searcher(benchmark.sparkSession.sparkContext.broadcast(block))(text)
        found.append(F.arrays_zip(hits["items"].alias("item_id"), hits["lengths"].alias("item_words"),
                                  hits["edits"].alias("edited_words")))
    return F.concat(*found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item of MIN_WORDS words or more."""
    return docs.where(~F.exists(leaked_items(F.col(f"`{text}`"), benchmark), lambda hit: hit["item_words"] >= MIN_WORDS))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with the number of edited words."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return docs.select("doc_id", F.explode(leaked_items(F.col("text"), benchmark)).alias("hit")).select("doc_id", "hit.*")
