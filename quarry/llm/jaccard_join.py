"""Groups of texts whose sets of word n-grams have a Jaccard similarity over a threshold, found exactly.

Equal sets are one from the start. The elements of a set lie on a circle in the order of their hashes. The inverted lists
hold blocks of up to eight neighbours, taken at fixed positions of the circle, and every set skips all lists but those of
its own blocks. Sets that share only a common passage hardly ever have a block in common. Sets that link do in each list
with a probability of similarity ** 8, and there are enough lists for all of them to fail with odds below MISSED; small sets
are laid out in several orders for it. Sets that meet in lists, directly or through others, form clusters. Within a
cluster, the set most like the others is compared with all first. The sets that it links to are one component already, so
their answers to each other follow from its answers, and only the rest are compared further. Clusters beyond a task's size
are split into blocks of sets, and each pair of blocks is a task.

Texts without words, null or empty, have an empty set and link with nothing. Rows with equal ids and different texts
stay apart unless their texts link. Rows without an id get no component. Set fingerprints have 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil, log, log1p, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import words as word_functions
from quarry.llm.components import connected_components
from quarry.llm.words import Words, mix, shingles
from quarry.session import ship_with_tasks, write_table

#: Sets and their elements that one comparison task holds at most, on average.
TASK_SETS = 1500
TASK_ELEMENTS = 250_000
#: Elements compared in one matrix product.
PRODUCT_WIDTH = 2048
#: Elements in a block, and the odds that two sets right at the threshold share none.
BLOCK = 8
MISSED = 1e-9


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct n-grams; the whole sequence is one if there are fewer words."""
    return np.unique(shingles(words, size) if len(words) >= size else shingles(words, max(1, len(words))))


def fingerprint(elements: np.ndarray) -> int:
    """One number for a set."""
    return int(mix(mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


class Blocks:
    """Names the blocks of a set, some of which any linked set has too. `percent` is the threshold."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lists = 1 << ceil(log2(max(8, log(MISSED) / log1p(-min(0.99, (percent / 100) ** BLOCK)))))

    def layout(self, n: int) -> tuple[int, int]:
        """Elements in a block and blocks on a circle, for sets of n elements."""
        return max(1, min(BLOCK, n // 4)), min(self.lists, max(4, 1 << (n // BLOCK).bit_length() - 1 if n >= BLOCK else 0))

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """A key for each block, in the set's own layout and in those of smaller sets that it may link to."""
        n, out = len(elements), []
        least = -(-n * self.percent // 100)
        for length, places in sorted({self.layout(size) for size in (range(least, n + 1) if n < 8 * BLOCK else (least, n))}):
            orders = np.arange(self.lists // places, dtype=np.uint64)[:, None]
            lead = orders << np.uint64(56)  # one sort serves all orders
            circle = np.sort(((mix(elements + mix(orders + np.uint64(1))) >> np.uint64(8)) | lead).ravel())
            starts = np.arange(places, dtype=np.uint64) * np.uint64((1 << 56) // places) | lead
            first = np.searchsorted(circle, starts.ravel()).reshape(starts.shape)
            base = np.arange(len(orders))[:, None] * n
            near = (first - base)[:, :, None] + np.arange(length)
            out.append(mix(mix(circle[near % n + base[:, :, None]]).sum(axis=2, dtype=np.uint64) + np.uint64(length)).ravel())
        return np.unique(np.concatenate(out))


def meet(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the lowest set of each, and the distinct pairs of any other set with the lowest of its list."""
    order = np.lexsort((prints, key))
    key, prints = key[order], prints[order]
    first = np.concatenate(([True], key[1:] != key[:-1]))
    lowest = prints[np.flatnonzero(first)[np.cumsum(first) - 1]]
    return key[first], prints[first], np.unique(np.stack((prints, lowest), 1)[prints != lowest], axis=0)


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component."""
    m, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(m), sizes)
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lead = int(np.argmax(np.bincount(owner, counts[element], m) / np.sqrt(sizes)))
    shared = np.cumsum(counts > 1) - 1
    use = counts[element] > 1
    owner, element = owner[use], shared[element[use]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]

    def linked(rows: np.ndarray) -> np.ndarray:
        common = np.zeros((len(rows), m), np.float32)
        for low in range(0, int(shared[-1]) + 1, PRODUCT_WIDTH):
            a, b = np.searchsorted(element, (low, low + PRODUCT_WIDTH))
            held = np.zeros((m, PRODUCT_WIDTH), np.float32)
            held[owner[a:b], element[a:b] - low] = 1
            common += held[rows] @ held.T
        common = common.astype(np.int64)
        return 100 * common >= percent * (sizes[rows][:, None] + sizes - common)

    first = np.arange(m)
    near = linked(np.array([lead]))[0]
    near[lead] = True
    first[near] = first[near].min()
    rest = np.flatnonzero(~near)
    if len(rest):
        links = linked(rest)
        before = None
        while before is None or (before != first).any():
            before = first.copy()
            first[rest] = np.minimum(first[rest], np.where(links, first, m).min(axis=1))
            first = np.minimum(first, np.where(links, first[rest][:, None], m).min(axis=0))
            first[near] = first[near].min()
    return first


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; a component is named by its smallest id.

    `size` is the number of words in an n-gram, `percent` the least similarity that links two texts.
    """
    for module in (word_functions, sys.modules[__name__]):
        ship_with_tasks(module)
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    @F.pandas_udf("n_shingles long, print long")
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = Words()
        for texts in batches:
            sets = (shingle_set(words(text), size) for text in texts)
            yield pd.DataFrame([(len(s), fingerprint(s)) for s in sets], columns=["n_shingles", "print"])

    def block_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, blocks = Words(), Blocks(percent)
        for batch in batches:
            keys = {}
            for one in batch["text"]:
                found = shingle_set(words(one), size)
                if len(found) and (name := fingerprint(found)) not in keys:
                    keys[name] = blocks.keys(found)
            if not keys:
                continue
            prints = np.repeat(np.fromiter(keys, np.int64, len(keys)), [len(k) for k in keys.values()])
            key, prints, pairs = meet(np.concatenate(list(keys.values())), prints)
            # One set stands for a list; those that met it here get a list of two, so no list grows with a group of copies.
            pair = mix(mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)) if len(pairs) else key[:0]
            key, prints = np.concatenate((key, pair, pair)), np.concatenate((prints, pairs[:, 0], pairs[:, 1]))
            bucket = (key >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            key, prints = key[order], prints[order]
            yield pd.DataFrame([(i, key[a:b].tobytes(), prints[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b],
                               columns=["bucket", "keys", "prints"])

    def meetings(lists: pd.DataFrame) -> pd.DataFrame:
        key, prints = (np.concatenate([np.frombuffer(part, kind) for part in lists[name]])
                       for name, kind in (("keys", np.uint64), ("prints", np.int64)))
        return pd.DataFrame(meet(key, prints)[2], columns=["a", "b"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        words, out = Words(), []
        for _, cluster in group.groupby("component"):
            sets = {}
            for name, one in zip(cluster["node"], cluster["text"]):
                found = shingle_set(words(one), size)
                if fingerprint(found) == name:
                    sets[name] = found
            if len(sets) > 1:
                names = np.fromiter(sets, np.int64, len(sets))
                out.append(np.stack((names, names[link(list(sets.values()), percent)]), 1))
        return pd.DataFrame(np.concatenate(out) if out else np.zeros((0, 2), np.int64), columns=["a", "b"])

    summaries = write_table(docs.select("doc_id", summary("text").alias("s")).select("doc_id", "s.*"), "shingle_sets")
    sets = summaries.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    lists = docs.where("doc_id is not null").select("text").mapInPandas(block_lists, "bucket int, keys binary, prints binary")
    clusters = connected_components(lists.groupBy("bucket").applyInPandas(meetings, "a long, b long"))

    members = clusters.join(sets, F.col("node") == F.col("print")).drop("print")
    parts = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / TASK_SETS, F.sum("n_shingles") / TASK_ELEMENTS)).alias("parts"))
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "parts"))
    other = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: (i != F.col("part")) | (F.col("parts") == 1))
    members = members.select("*", F.explode(other).alias("other"))
    # Small clusters share tasks; each pair of parts of a large one has its own.
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(4 * buckets))).otherwise(
        F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")))
    tasks = members.select("doc_id", "node", "component", task.alias("task")).join(docs, "doc_id")
    links = connected_components(tasks.groupBy("task").applyInPandas(compare, "a long, b long"))

    linked = sets.join(links, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    named = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(named, "component").select("print", "component_id")
    full = summaries.withColumn("print", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("print")))
    return full.join(named, "print", "left").select(F.col("doc_id").alias(doc_id), "n_shingles",
                                                    F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group, the text with the smallest id stays.

    Of rows with equal ids and texts one stays. Rows without an id belong to no group and stay.
    """
    groups = similar_groups(docs.where(F.col(f"`{doc_id}`").isNotNull()), doc_id, text, size, percent)
    first = groups.where(F.col(f"`{doc_id}`") == F.col("component_id")).select(F.col(f"`{doc_id}`"))
    kept = docs.join(first, doc_id, "left_semi").dropDuplicates([doc_id, text])
    return kept.unionByName(docs.where(F.col(f"`{doc_id}`").isNull())).select(*[F.col(f"`{name}`") for name in docs.columns])
