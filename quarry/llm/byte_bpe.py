"""Byte-level BPE encoding as a tree reduction, and decoding.

Encodings form a monoid: the encoding of a text is found from those of its two halves by encoding a window around
their boundary anew. The window grows until both of its outer borders are stable. A border between two tokens is
stable if the two, encoded together, come out unchanged; a sequence is the encoding of its bytes exactly if all of
its borders are stable, so tokens outside the window keep. Decoding joins the tokens' bytes up the same kind of tree.

Null and empty texts have no tokens and decode to no bytes. Texts of any length are encoded whole. Every row is kept,
repeated rows included, and an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import islice

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import token_counts
from quarry.llm.token_counts import LONG_TEXT, SPACE_RUN, SPLIT_PATTERN
from quarry.session import ship_with_tasks

#: Bytes that are encoded directly, as a leaf of the tree.
LEAF = 6
#: Windows of up to this many bytes are encoded without a heap.
SHORT = 32
NO_TOKEN = 1 << 62
#: Tokens that are decoded directly.
DECODED_AT_ONCE = 64
#: Pieces whose encodings a task remembers.
REMEMBERED_PIECES = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a .tiktoken file: a base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_short(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a few bytes by merging the lowest-ranked pair, leftmost first, until none is left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    pairs = [ranks.get(data[i:i + 2], NO_TOKEN) for i in range(len(data) - 1)]
    while pairs and (lowest := min(pairs)) != NO_TOKEN:
        i = pairs.index(lowest)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_TOKEN)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_TOKEN)
    return [ranks[part] for part in parts]


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a leaf or a window. Long windows keep their pairs in a heap, so that time grows little more than in proportion."""
    if data in ranks:
        return [ranks[data]]
    n = len(data)
    if n <= SHORT:
        return merge_short(data, ranks)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # a part is data[i:end[i]]; merged parts have end 0
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := data[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(data[i:end[stop]])) is not None:
                heappush(heap, (rank, i, end[stop]))
        if (h := before[i]) >= 0 and (rank := ranks.get(data[h:stop])) is not None:
            heappush(heap, (rank, h, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[data[i:end[i]]])
        i = end[i]
    return out


class Merged(dict):
    """By short string of bytes: its encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, data: bytes) -> list[int]:
        self[data] = ids = merge(data, self.ranks)
        return ids


class Stable(dict):
    """By pair of neighbouring tokens: whether they stay as they are when encoded together."""

    def __init__(self, merged: Merged, tokens: dict[int, bytes]):
        super().__init__()
        self.merged, self.tokens = merged, tokens

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = stays = tuple(self.merged[self.tokens[pair[0]] + self.tokens[pair[1]]]) == pair
        return stays


class Codec:
    """Encoder and decoder of one vocabulary.

    The encodings of leaves and windows and the stability of pairs of tokens are remembered; words share most of them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.merged = Merged(ranks)
        self.stable = Stable(self.merged, self.tokens)

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence: those of its halves, joined."""
        if len(ids) <= DECODED_AT_ONCE:
            return b"".join([self.tokens[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode(self, data: bytes) -> list[int]:
        """Token ids of a piece of text."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= LEAF:
            return self.merged[data]
        middle = len(data) // 2
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two neighbours' bytes together, from their encodings."""
        if not left or not right or self.stable[left[-1], right[0]]:
            return left + right
        a = b = 1
        while True:
            window = self.merged[self.decode(left[-a:] + right[:b])]
            grow_left = a < len(left) and not self.stable[left[-a - 1], window[0]]
            grow_right = b < len(right) and not self.stable[window[-1], right[b]]
            if not grow_left and not grow_right:
                return left[:max(0, len(left) - a)] + window + right[b:]
            a, b = min(len(left), a * (1 + grow_left)), min(len(right), b * (1 + grow_right))


class Pieces(dict):
    """By piece of text, as the pattern splits it: its ids as text, and the bytes that these decode to."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> tuple[str, bytes]:
        ids = self.codec.encode(piece.encode("utf-8", "surrogatepass"))
        self[piece] = out = ",".join(map(str, ids)), self.codec.decode(ids)
        return out


class Encoded(dict):
    """By chunk of text (after `lead`): its ids as text, and the bytes that these decode to."""

    def __init__(self, pieces: Pieces, lead: str = ""):
        super().__init__()
        self.pieces, self.lead, self.pattern = pieces, lead, regex.compile(SPLIT_PATTERN)

    def __missing__(self, chunk: str) -> tuple[str, bytes]:
        found = self.pattern.findall(self.lead + chunk)
        if len(found) == 1:
            out = self.pieces[found[0]]
        else:
            parts = [self.pieces[piece] for piece in found]
            out = ",".join([ids for ids, _ in parts]), b"".join([data for _, data in parts])
        self[chunk] = out
        return out


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Add n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256 (of the decoded bytes).

    With `keep_ids`, the ids themselves are added as `token_ids`. Columns of these names are replaced.
    """
    for module in (token_counts, sys.modules[__name__]):
        ship_with_tasks(module)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids string" * keep_ids

    @F.pandas_udf(fields)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec, pattern = Codec(shared.value), regex.compile(SPLIT_PATTERN)
        pieces = Pieces(codec)
        first, later = Encoded(pieces), Encoded(pieces, " ")

        def parts(text: str) -> Iterator[list[tuple[str, bytes]]]:
            """Encoded chunks in order: cut at spaces where these begin a piece, else piece by piece."""
            if text and not SPACE_RUN.search(text):
                start, *rest = text.split(" ")
                yield [first[start], *map(later.__getitem__, rest)]
            elif text:
                matches = pattern.finditer(text)
                while some := [first[match[0]] for match in islice(matches, LONG_TEXT)]:
                    yield some

        def row(text: str | None) -> tuple:
            for known in (first, later, pieces, codec.merged, codec.stable):
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
            ids_hash, bytes_hash, n, kept = sha256(), sha256(), 0, []
            for part in parts(text or ""):
                ids, decoded = zip(*part)
                joined = ",".join(filter(None, ids))
                ids_hash.update((b"," if n else b"") + joined.encode())
                bytes_hash.update(b"".join(decoded))
                n += joined.count(",") + bool(joined)
                kept += [joined] * keep_ids
            return (n, ids_hash.hexdigest(), bytes_hash.hexdigest()) + (",".join(kept),) * keep_ids

        for texts in batches:
            yield pd.DataFrame([row(text) for text in texts], columns=[f.split()[0] for f in fields.split(", ")])

    names = [field.split()[0] for field in fields.split(", ")]
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in names]
    both = docs.select(F.struct(*kept).alias("row"), encode(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("new"))
    results = [F.col(f"new.{name}") for name in names[:3]]
    if keep_ids:
        ids = F.col("new.token_ids")
        results.append(F.when(ids != "", F.split(ids, ",").cast("array<int>")).otherwise(F.array().cast("array<int>")).alias("token_ids"))
    return both.select("row.*", *results)


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the encoded and the decoded form of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
