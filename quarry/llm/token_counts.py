"""Token counts of byte-level BPE vocabularies, without producing token ids.

A text is cut into pieces by the vocabulary's split pattern. Each piece starts as one symbol per byte, held in a
linked list; a heap yields the lowest-ranked adjacent pair, which is merged, until no known pair is left. The piece's
count is its number of bytes less its number of merges. Counts of pieces are remembered within a task, up to a bound.

Null and empty texts have 0 tokens. The result keeps every row, repeated rows included.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

#: White space as in Unicode; Python's own \s has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                 rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: White space after a space, or a space at the end. Without these, every space begins a piece, so a text can be cut there.
SPACE_RUN = re.compile(r" (?:\s|\Z)")
#: Pieces whose counts a task remembers.
REMEMBERED_PIECES = 300_000
#: Texts of more characters are cut one piece at a time, so that no list of all pieces is held.
LONG_TEXT = 1 << 20


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, and that byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_merges(path: str) -> tuple[dict[tuple[int, int], tuple[int, int]], list[int], list[str]]:
    """From a tokenizer's .json file: merges as (left, right) -> (rank, merged symbol), the symbol of each byte,
    and the strings that always count as one token."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[left], vocab[right]] = rank, vocab[left + right]
    symbols = [0] * 256
    for char, byte in byte_symbols().items():
        symbols[byte] = vocab[char]
    return merges, symbols, [token["content"] for token in spec.get("added_tokens", [])]


class PieceCounts(dict):
    """Token count by piece, worked out when a piece is first asked for."""

    def __init__(self, merges, symbols):
        super().__init__()
        self.merges, self.symbols = merges, symbols

    def __missing__(self, piece: str) -> int:
        symbol = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        n, merges = len(symbol), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], i, symbol[i], symbol[i + 1], found[1]) for i in range(n - 1)
                if (found := merges.get((symbol[i], symbol[i + 1])))]
        heapify(heap)
        count = n
        while heap:
            _, i, left, right, merged = heappop(heap)
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue  # one of the two was merged with another neighbour meanwhile
            symbol[i], symbol[j] = merged, -1
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbol[k])):
                    heappush(heap, (found[0], i, merged, symbol[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((symbol[h], merged))):
                heappush(heap, (found[0], h, symbol[h], merged, found[1]))
        self[piece] = count
        return count


class ChunkCounts(dict):
    """Token count by what stands between two spaces, the first space included if `lead` is one."""

    def __init__(self, counts: PieceCounts, lead: str):
        super().__init__()
        self.counts, self.lead, self.pattern = counts, lead, regex.compile(SPLIT_PATTERN)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = count = sum(map(self.counts.__getitem__, self.pattern.findall(self.lead + chunk)))
        return count


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A column function: the number of tokens of a text under the vocabulary in a tokenizer's .json file."""
    ship_with_tasks(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(read_merges(tokenizer_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges, symbols, whole = shared.value
        counts, pattern = PieceCounts(merges, symbols), regex.compile(SPLIT_PATTERN)
        first, later = ChunkCounts(counts, ""), ChunkCounts(counts, " ")
        cut = regex.compile("|".join(map(regex.escape, sorted(whole, key=len, reverse=True))) or r"(?!)")

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            for known in (counts, first, later):
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
            parts = cut.split(text)
            total = len(parts) - 1
            for part in parts:
                if not SPACE_RUN.search(part):
                    start, *rest = part.split(" ")
                    total += first[start] + sum(map(later.__getitem__, rest))
                    continue
                pieces = pattern.findall(part) if len(part) < LONG_TEXT else (m[0] for m in pattern.finditer(part))
                total += sum(map(counts.__getitem__, pieces))
            return total

        for texts in batches:
            yield pd.Series([tokens(text) for text in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens); columns of these names are replaced."""
    column: Column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    counted = docs.withColumn("n_bytes", F.octet_length(column).cast("long"))
    counted = counted.withColumn("n_tokens", token_counter(docs.sparkSession, tokenizer_path)(column))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, marking those over a 1,024-token context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
