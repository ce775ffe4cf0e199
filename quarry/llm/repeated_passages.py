"""Passages of 50 bytes or more that an earlier document holds already, found exactly.

Texts are parsed without prefixes into phrases: the least rolling hash of the 24-byte strings inside a 50-byte string is
its trigger, and a phrase is a run of 50-byte strings with one trigger. Equal passages are cut alike, so most of a
repeated passage is found as whole phrases in the dictionary of all phrases with their first documents. Only phrases that
share a trigger with a different phrase are opened: the 50-byte strings of the dictionary's first occurrences are sorted
by fingerprint, each with its first document. Both orders together decide for every position of the corpus whether an
earlier document has the same 50 bytes.

Texts are held in portions of bounded size, and each portion names a phrase once, so a passage that a third of all
documents share costs one entry for each portion. Null texts are empty. Rows with equal ids don't count as repeats of
each other, and rows without an id come after all others. Nothing is removed from texts of under 50 bytes.
"""

from __future__ import annotations

import sys
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import words as word_functions
from quarry.llm.words import Words
from quarry.session import ship_with_tasks, write_table

LENGTH = 50
TRIGGER = 24
#: Bytes of text that are parsed together, on average.
PORTION_BYTES = 4_000_000
LAST = int(np.iinfo(np.int64).max)


def parse(data: bytes, hashes: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running totals of a text and its phrases: trigger, fingerprint, first and last start of a 50-byte string."""
    total, n = hashes.totals(data), len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return total, none.view(np.uint64), none.view(np.uint64), none, none
    least, width = total[TRIGGER:] - total[:-TRIGGER], 1
    least *= hashes.inverses[:len(least)]
    least ^= least >> np.uint64(31)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    inside = LENGTH - TRIGGER + 1
    while 2 * width <= inside:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[inside - width:inside - width + n])
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    last = np.concatenate((first[1:] - 1, [n - 1]))
    return total, least[first], hashes.spans(total, first, last + LENGTH), first, last


def in_order(texts: pd.DataFrame) -> list[tuple[int, bytes]]:
    """Ids and bytes of a portion's texts, smallest id first."""
    return sorted(((int(i), (t or "").encode("utf-8", "surrogatepass")) for i, t in zip(texts["doc_id"], texts["text"])),
                  key=lambda pair: pair[0])


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where each new value begins in sorted keys."""
    return np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)


def packed(frame: dict[str, np.ndarray], by: np.ndarray, name: str, extra: dict) -> pd.DataFrame:
    """One row for each value of `by`, with the arrays' parts as bytes."""
    order = np.argsort(by, kind="stable")
    values, cuts = np.unique(by[order], return_index=True)
    cuts, ordered = [*cuts.tolist(), len(by)], {key: array[order] for key, array in frame.items()}
    rows = [{name: int(value)} | extra | {key: array[a:b].tobytes() for key, array in ordered.items()}
            for value, a, b in zip(values, cuts, cuts[1:])]
    return pd.DataFrame(rows, columns=[name, *extra, *frame])


def joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(part, kind) for part in column]) if len(column) else np.zeros(0, kind)


class Lookup:
    """Least value by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, keys))
        first = firsts(keys[order])
        self.keys, self.values = keys[order][first], values[order][first]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys; LAST where there is none."""
        if not len(self.keys):
            return np.full(len(keys), LAST)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], LAST)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and removed_spans (starts and ends in turn)."""
    for module in (word_functions, sys.modules[__name__]):
        ship_with_tasks(module)
    spark = docs.sparkSession
    # Missing ids are replaced here, as pandas would turn a column with nulls into floats, which round large ids.
    docs = docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(LAST)).alias("doc_id"), F.col(f"`{text}`").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions, buckets = size // PORTION_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("portion", F.pmod(F.xxhash64("doc_id", "text"), F.lit(portions)))

    def list_phrases(texts: pd.DataFrame) -> pd.DataFrame:
        hashes, found = Words(fold=False), []
        for i, data in in_order(texts):
            _, trigger, phrase, _, _ = parse(data, hashes)
            found.append((trigger, phrase, np.full(len(phrase), i)))
        trigger, phrase, ids = map(np.concatenate, zip(*found))
        order = np.lexsort((ids, phrase))
        order = order[firsts(phrase[order])]
        trigger, phrase, ids = trigger[order], phrase[order], ids[order]
        names, place = np.unique(ids, return_inverse=True)
        out = packed({"triggers": (trigger >> np.uint64(8)).astype(np.uint32), "phrases": phrase, "places": place.astype(np.int32)},
                     (trigger >> np.uint64(40)) % np.uint64(buckets), "bucket", {"portion": int(texts["portion"].iloc[0])})
        ids = []
        for i, places in enumerate(out["places"]):
            used, place = np.unique(np.frombuffer(places, np.int32), return_inverse=True)
            out.at[i, "places"] = place.astype(np.uint16 if len(used) < 1 << 16 else np.uint32).tobytes()
            ids.append(names[used].tobytes())
        return out.assign(ids=ids)

    def compare_phrases(lists: pd.DataFrame) -> pd.DataFrame:
        phrase, trigger = joined(lists["phrases"], np.uint64), joined(lists["triggers"], np.uint32)
        ids = np.concatenate([np.frombuffer(i, np.int64)[np.frombuffer(p, np.uint16 if len(i) < 8 << 16 else np.uint32)]
                              for i, p in zip(lists["ids"], lists["places"])])
        portion = np.repeat(lists["portion"].to_numpy(), [len(p) // 8 for p in lists["phrases"]])
        order = np.lexsort((ids, phrase, trigger))
        phrase, trigger, ids, portion = phrase[order], trigger[order], ids[order], portion[order]
        new_trigger = firsts(trigger)
        first = firsts(phrase) | new_trigger
        earliest = ids[np.flatnonzero(first)[np.cumsum(first) - 1]]
        kinds = np.add.reduceat(first, np.flatnonzero(new_trigger))[np.cumsum(new_trigger) - 1]
        known, opened = earliest < ids, first & (kinds > 1)
        use = known | opened
        return packed({"keys": phrase[use], "ids": np.where(known, earliest, LAST)[use]}, portion[use], "portion", {})

    def open_phrases(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        hashes, found = Words(fold=False), []
        keys, ids = joined(marks["keys"], np.uint64), joined(marks["ids"], np.int64)
        opened = np.sort(keys[ids == LAST])
        if len(opened):
            done = np.zeros(len(opened), bool)
            for i, data in in_order(texts):
                total, _, phrase, first, last = parse(data, hashes)
                at = np.minimum(np.searchsorted(opened, phrase), len(opened) - 1)
                use = np.flatnonzero((opened[at] == phrase) & ~done[at])
                done[at[use]] = True
                if len(use):
                    starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[use], last[use])])
                    strings = np.unique(hashes.spans(total, starts, starts + LENGTH))
                    found.append((strings, np.full(len(strings), i)))
        if not found:
            return pd.DataFrame({"bucket": [], "portion": [], "keys": [], "ids": []})
        strings, ids = map(np.concatenate, zip(*found))
        return packed({"keys": strings, "ids": ids}, (strings >> np.uint64(20)) % np.uint64(buckets), "bucket",
                      {"portion": int(texts["portion"].iloc[0])})

    def compare_strings(lists: pd.DataFrame) -> pd.DataFrame:
        keys, ids = joined(lists["keys"], np.uint64), joined(lists["ids"], np.int64)
        portion = np.repeat(lists["portion"].to_numpy(), [len(k) // 8 for k in lists["keys"]])
        earliest = Lookup(keys, ids)(keys)
        use = earliest < ids
        return packed({"keys": keys[use], "ids": earliest[use]}, portion[use], "portion", {})

    def cut(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        hashes, out = Words(fold=False), []
        keys, ids = joined(marks["keys"], np.uint64), joined(marks["ids"], np.int64)
        elsewhere, here = Lookup(keys, ids), {}
        for i, data in in_order(texts):
            total, _, phrase, first, last = parse(data, hashes)
            known = elsewhere(phrase) < i
            known |= np.fromiter((here.setdefault(name, i) < i for name in phrase.tolist()), bool, len(phrase))
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, first[known], 1)
            np.add.at(change, last[known] + LENGTH, -1)
            rest = np.flatnonzero(~known)
            if len(rest) and len(keys):
                starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[rest], last[rest])])
                starts = starts[elsewhere(hashes.spans(total, starts, starts + LENGTH)) < i]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + LENGTH, -1)
            removed = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], removed.view(np.int8), [0]))))
            out.append((i, len(data), int(removed.sum()), len(edges) // 2,
                        sha256(np.frombuffer(data, np.uint8)[~removed].tobytes()).hexdigest(), edges.tolist()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed_spans"])

    lists = docs.groupBy("portion").applyInPandas(
        list_phrases, "bucket long, portion long, triggers binary, phrases binary, places binary, ids binary")
    marks = write_table(lists.groupBy("bucket").applyInPandas(compare_phrases, "portion long, keys binary, ids binary"), "phrase_marks")
    strings = docs.groupBy("portion").cogroup(marks.groupBy("portion")).applyInPandas(
        open_phrases, "bucket long, portion long, keys binary, ids binary")
    found = strings.groupBy("bucket").applyInPandas(compare_strings, "portion long, keys binary, ids binary")
    return docs.groupBy("portion").cogroup(marks.unionByName(found).groupBy("portion")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed_spans array<long>"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(LAST))).withColumnRenamed("doc_id", doc_id)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document repeats from earlier ones, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("removed_spans")
