"""Forests and boosted trees grown level by level on binned features.

Training rows are kept as blocks that hold one byte a feature. A pass over the
blocks counts, for all trees at once, the labels per node, feature and bin; the
counts are added up on the executors and only the chosen splits come back. The
time a row takes is that of a few array steps, and the memory a few dozen bytes.
"""

from __future__ import annotations

import io
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

BINS = 64
NEVER = 255  # a cut that no bin exceeds: every row goes left
BLOCK_ROWS = 32768
PART_ROWS = 4_000_000  # rows whose blocks one task holds, some 100 MB
PIECE_CELLS = 1 << 17  # counts sent to another task in one piece
TREES_TOGETHER = 4  # trees whose counts one task holds
COLUMN_LEVELS = 5
ROUNDS_KEPT = 4


@dataclass
class Binned:
    """Training rows as kept blocks (number, bins by feature, labels), with the cuts between each feature's bins."""
    blocks: RDD
    cuts: list[np.ndarray]


@dataclass
class TreeModel:
    """Fitted trees in heap order; tree t adds to output t modulo `outputs`, or to all outputs in a forest."""
    cuts: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    importance: np.ndarray
    boosted: bool

    def totals(self, features: Column) -> Column:
        """Sum of the trees' values per output for an array<double> column of features."""
        model = self

        @F.arrow_udf("array<double>")
        def add(x: pa.Array) -> pa.Array:
            out = model.sums(bins_of(matrix(x, len(model.cuts)), model.cuts))
            ends = np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

        return add(features)

    def sums(self, bins: np.ndarray) -> np.ndarray:
        depth = int(self.feature.shape[1] + 1).bit_length() - 1
        out = np.zeros((bins.shape[1], self.value.shape[2]))
        for start in range(0, bins.shape[1], BLOCK_ROWS):
            part = np.ascontiguousarray(bins[:, start:start + BLOCK_ROWS])
            for feature, cut, value in zip(self.feature, self.cut, self.value):
                out[start:start + BLOCK_ROWS] += value[places(part, feature, cut, depth)]
        return out

    def save(self, path: str) -> None:
        data = io.BytesIO()
        np.savez_compressed(data, feature=self.feature, cut=self.cut, value=self.value, importance=self.importance,
                            boosted=self.boosted, cuts=np.concatenate(self.cuts), sizes=[len(c) for c in self.cuts])
        SparkSession.active().createDataFrame([(data.getvalue(),)], "trees binary").coalesce(1).write.parquet(path)

    @staticmethod
    def load(path: str) -> TreeModel:
        with np.load(io.BytesIO(SparkSession.active().read.parquet(path).first()["trees"])) as data:
            cuts = np.split(data["cuts"], np.cumsum(data["sizes"])[:-1])
            return TreeModel(cuts, data["feature"], data["cut"], data["value"], data["importance"], bool(data["boosted"]))


def matrix(x: pa.Array, n_features: int) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)


def bins_of(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Bin of each value, one line per feature: the number of cuts below it."""
    return np.stack([np.searchsorted(c, x[:, i]).astype(np.uint8) for i, c in enumerate(cuts)])


def feature_cuts(train: DataFrame, n_features: int) -> list[np.ndarray]:
    """Cuts of each feature: between all its values if they are few, else at quantiles over all rows."""
    cols = [F.col("features")[i] for i in range(n_features)]
    steps = [i / BINS for i in range(1, BINS)]
    found = train.agg(*[F.percentile_approx(c, steps, 2000).alias(f"q{i}") for i, c in enumerate(cols)],
                      *[F.approx_count_distinct(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    few = [i for i in range(n_features) if found[f"n{i}"] <= 2 * BINS]
    values = train.agg(F.lit(0), *[F.collect_set(cols[i]).alias(f"v{i}") for i in few]).first() if few else {}
    cuts = []
    for i in range(n_features):
        distinct = np.unique(values[f"v{i}"]) if i in few else []
        if i in few and len(distinct) <= BINS:
            cuts.append((distinct[1:] + distinct[:-1]) / 2 if len(distinct) else np.zeros(0))
        else:
            cuts.append(np.unique(found[f"q{i}"]))
    return cuts


def binned(train: DataFrame, n_features: int, n_rows: int) -> Binned:
    """Keep `train` (features array<double>, label double) as blocks of binned rows."""
    cuts = feature_cuts(train, n_features)

    def pack(batches):
        part, held, number = TaskContext.get().partitionId(), [], 0

        def block():
            return pa.RecordBatch.from_pydict({
                "number": [(part << 24) + number], "label": [np.concatenate([y for _, y in held]).tobytes()],
                "bins": [np.concatenate([b for b, _ in held], axis=1).tobytes()]})

        for batch in batches:
            if batch.num_rows:
                held.append((bins_of(matrix(batch.column(0), n_features), cuts), batch.column(1).to_numpy()))
            if sum(len(y) for _, y in held) >= BLOCK_ROWS:
                yield block()
                held, number = [], number + 1
        if held:
            yield block()

    packed = train.select("features", "label").mapInArrow(pack, "number long, label binary, bins binary").rdd
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = max(min(cores, -(-n_rows // BLOCK_ROWS)), -(-n_rows // PART_ROWS), 1)
    blocks = packed.coalesce(parts).map(lambda r: (
        r["number"], np.frombuffer(r["bins"], np.uint8).reshape(n_features, -1), np.frombuffer(r["label"])))
    return Binned(blocks.persist(StorageLevel.MEMORY_AND_DISK), cuts)


def places(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Place, within the level `depth` of one tree, that each row (or each of `rows`) reaches."""
    n = bins.shape[1]
    place = np.zeros(n, np.uint8)
    for level in range(min(depth, COLUMN_LEVELS)):  # few nodes: compare whole columns
        right = np.zeros(n, bool)
        for i in range(1 << level):
            node = (1 << level) - 1 + i
            if cut[node] != NEVER:
                right |= (place == i) & (bins[feature[node]] > cut[node])
        place = 2 * place + right
    place = (place if rows is None else place[rows]).astype(np.int64)
    if depth > COLUMN_LEVELS:  # many nodes: look up each row's own
        flat, start, rows = bins.ravel(), feature.astype(np.int64) * n, np.arange(n) if rows is None else rows
        for level in range(COLUMN_LEVELS, depth):
            node = place + ((1 << level) - 1)
            place = 2 * place + (flat[start[node] + rows] > cut[node])
    return place


def best_splits(counts: np.ndarray, regression: bool):
    """Best split per node from counts (node, feature, bin, statistic): gain, feature place, cut, left and right statistics.

    Statistics are weights per class, or the weight and the weighted sum of a number. The gain is the fall of Gini
    impurity or variance, times the weight; a node that no split improves has gain 0 and both sides hold all of it.
    """
    left = np.cumsum(counts, axis=2)
    total = left[:, :1, -1:]
    right = total - left

    def purity(s):
        weight = s[..., 0] if regression else s.sum(-1)
        squares = s[..., 1] ** 2 if regression else (s ** 2).sum(-1)
        return np.where(weight > 0.5, squares / np.maximum(weight, 0.5), 0.0), weight > 0.5

    (a, some_left), (b, some_right), (whole, _) = purity(left), purity(right), purity(total)
    gain = np.where(some_left & some_right, a + b - whole, 0.0).reshape(len(counts), -1)
    best = gain.argmax(1)
    nodes = np.arange(len(counts))
    gain = gain[nodes, best]
    gain[gain <= 1e-12 * whole.ravel()] = 0.0
    place, cut = np.divmod(best, counts.shape[2])
    split = (gain > 0)[:, None]
    total = total[:, 0, 0]
    return gain, place, cut, np.where(split, left[nodes, place, cut], total), np.where(split, right[nodes, place, cut], total)


def node_features(seed: int, tree: int, level: int, n_nodes: int, n_features: int, n_chosen: int) -> np.ndarray:
    """The features that each node of a level may split on."""
    if n_chosen == n_features:
        return np.tile(np.arange(n_features), (n_nodes, 1))
    order = np.random.default_rng((seed, 1, tree, level)).random((n_nodes, n_features)).argsort(1)
    return order[:, :n_chosen]


def draws() -> np.ndarray:
    """How often a row is drawn into a bootstrap sample (Poisson with mean 1), for each 16-bit random number."""
    steps = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 9)]))
    return np.searchsorted(steps, np.arange(65536) / 65536, side="right").astype(np.uint8)


def drawn(times: np.ndarray, seed: int, tree: int, number: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block in a tree's bootstrap sample, and how often each was drawn according to `times`."""
    weight = times[np.random.default_rng((seed, 0, tree, number)).integers(0, 65536, n, dtype=np.uint16)]
    rows = np.flatnonzero(weight > 0)
    return rows, weight[rows]


def fit_forest(data: Binned, n_classes: int | None, n_trees: int, depth: int, n_chosen: int, seed: int) -> TreeModel:
    """Trees on bootstrap samples; each node chooses among `n_chosen` features. Without classes, labels are numbers.

    If every node chooses among all features, only the smaller child of each node is counted, and the other one has the rest.
    """
    n_features, regression = len(data.cuts), n_classes is None
    stats = 2 if regression else n_classes
    cells = n_chosen * BINS * stats
    feature = np.zeros((n_trees, (1 << depth) - 1), np.int16)
    cut = np.full(feature.shape, NEVER, np.uint8)
    held = np.zeros((n_trees, 1, stats))
    importance = np.zeros((n_trees, n_features))
    open_nodes = counted = np.ones((n_trees, 1), bool)
    piece = max(1, PIECE_CELLS // cells)
    before = None  # open nodes of the level before, and their counts

    for level in range(depth):
        width = 1 << level
        grown = feature[:, :width - 1], cut[:, :width - 1]
        following, next_open = np.repeat(held, 2, axis=1), np.zeros((n_trees, 2 * width), bool)
        next_counted = np.zeros_like(next_open)
        if open_nodes.any():
            found, before = _forest_splits(data.blocks, grown, open_nodes, counted, before, level, n_features, n_chosen, stats,
                                           regression, piece, seed)
            for (tree, start), gain, which, at, left, right in found:
                nodes = np.flatnonzero(open_nodes[tree])[start:start + len(gain)]
                split = gain > 0
                feature[tree, width - 1 + nodes[split]] = which[split]
                cut[tree, width - 1 + nodes[split]] = at[split]
                np.add.at(importance[tree], which[split], gain[split])
                for side, part in enumerate((left, right)):
                    following[tree, 2 * nodes + side] = part
                    mixed = part[:, 0] > 1 if regression else part.max(1) < part.sum(1)
                    next_open[tree, 2 * nodes + side] = split & mixed
                rows = [part[:, 0] if regression else part.sum(1) for part in (left, right)]
                wanted = next_open[tree, 2 * nodes] | next_open[tree, 2 * nodes + 1]
                next_counted[tree, 2 * nodes + (rows[1] < rows[0])] = wanted
        counted = next_counted if n_chosen == n_features else next_open
        held, open_nodes = following, next_open
    if before is not None:
        before[1].unpersist()
    value = held[..., 1:] / held[..., :1] if regression else held / held.sum(-1, keepdims=True)
    importance /= np.maximum(importance.sum(1, keepdims=True), 1e-300)
    return TreeModel(data.cuts, feature, cut, value / n_trees, importance.sum(0), False)


def _forest_splits(blocks: RDD, grown, open_nodes, counted, before, level, n_features, n_chosen, stats, regression, piece, seed):
    """Best splits of all open nodes of a level, in pieces of (tree, first node), and the level's counts if the next one needs them."""
    context = blocks.context
    shared = context.broadcast((*grown, counted))
    cells = n_chosen * BINS * stats

    # A number's weight and weighted sum are added up in one step, as the two parts of a complex number.
    kind, width = (complex, BINS) if regression else (np.int32, BINS * stats)

    def coded(bins, label):
        """What to add to a node's place for each feature's value: the bin, with the class if there are classes."""
        if regression:
            return bins
        small = np.uint8 if width <= 256 else np.uint16 if width <= 65536 else np.int64
        return bins.astype(small) * small(stats) + label.astype(small)

    def count(part):
        (feature, cut, is_open), times = shared.value, draws()
        part = [(number, bins, coded(bins, label), label) for number, bins, label in part]
        for tree in np.flatnonzero(is_open.any(1)).tolist() if part else []:
            slots = np.where(is_open[tree], np.cumsum(is_open[tree]) - 1, -1)
            n_open = int(is_open[tree].sum())
            chosen = np.ascontiguousarray(node_features(seed, tree, level, n_open, n_features, n_chosen).T)
            counts = np.zeros((n_chosen, n_open * width), kind)
            for number, bins, codes, label in part:
                n = bins.shape[1]
                rows, weight = drawn(times, seed, tree, number, n)
                slot = slots[places(bins, feature[tree], cut[tree], level, rows)]
                if n_open < len(slots):
                    inside = slot >= 0
                    slot, rows, weight = slot[inside], rows[inside], weight[inside]
                flat, base = codes.ravel(), slot * width
                weight = weight + 1j * (weight * label[rows]) if regression else weight.astype(kind)
                for i in range(n_chosen):
                    code = codes[i][rows] if n_chosen == n_features else flat[(chosen[i] * n)[slot] + rows]
                    np.add.at(counts[i], base + code, weight)
            counts = (counts.view(float) if regression else counts).reshape(n_chosen, n_open, -1).transpose(1, 0, 2).ravel()
            for start in range(0, n_open, piece):
                some = counts[start * cells:(start + piece) * cells]
                filled = np.flatnonzero(some)
                dense = 2 * len(filled) > len(some)
                yield (tree, start), (len(some), None if dense else filled.astype(np.int32), some.copy() if dense else some[filled])

    def choose(pieces):
        sums = {}
        for key, (size, filled, values) in pieces:
            total = sums.setdefault(key, np.zeros(size))
            total[slice(None) if filled is None else filled] += values
        for (tree, start), counts in sums.items():
            counts = counts.reshape(-1, n_chosen, BINS, stats)
            gain, place, cut, left, right = best_splits(counts, regression)
            n_open = int(shared.value[2][tree].sum())
            chosen = node_features(seed, tree, level, n_open, n_features, n_chosen)[start:start + piece]
            yield (tree, start), gain, chosen[np.arange(len(place)), place], cut, left, right

    pieces = blocks.mapPartitions(count)
    if n_chosen < n_features:
        found = pieces.partitionBy(blocks.getNumPartitions()).mapPartitions(choose).collect()
        shared.unpersist()
        return found, None

    above = None if before is None else before[0]

    def gather(pieces):
        """The counts of each tree of a partition."""
        sums = {}
        for (tree, start), (size, filled, values) in pieces:
            if tree not in sums:
                sums[tree] = np.zeros(int(shared.value[2][tree].sum()) * cells)
            total = sums[tree][start * cells:start * cells + size]
            total[slice(None) if filled is None else filled] += values
        yield {tree: total.reshape(-1, n_features, BINS, stats) for tree, total in sums.items()}

    def complete(pair):
        """The counts of all open nodes: one that was not counted has what its sibling leaves of their parent's."""
        found, parents = pair
        for tree, counts in found.items():
            nodes = np.flatnonzero(open_nodes[tree])
            own = shared.value[2][tree][nodes]
            counts = counts[(np.cumsum(shared.value[2][tree]) - 1)[np.where(own, nodes, nodes ^ 1)]]
            parent = (np.cumsum(above[tree]) - 1)[nodes[~own] >> 1]
            counts[~own] = parents[tree][parent] - counts[~own]
            found[tree] = counts
        return found

    def split(trees):
        for tree, counts in trees.items():
            for start in range(0, len(counts), piece):
                yield (tree, start), *best_splits(counts[start:start + piece], regression)

    trees = pieces.partitionBy(-(-len(open_nodes) // TREES_TOGETHER), lambda key: key[0]).mapPartitions(gather)
    if before is not None:
        trees = trees.zip(before[1]).map(complete)
    trees.persist(StorageLevel.MEMORY_AND_DISK)
    found = trees.flatMap(split).collect()
    shared.unpersist()
    if before is not None:
        before[1].unpersist()
    return found, (open_nodes, trees)


def fit_boosted(data: Binned, n_classes: int | None, n_rounds: int, depth: int, rate: float) -> TreeModel:
    """Trees that each fit the loss gradient left by those before: log-loss of a class against the rest, or squares.

    Two classes need one series of trees, more need one a class; the series grow side by side.
    """
    n_features = len(data.cuts)
    series = 1 if n_classes is None or n_classes <= 2 else n_classes
    trees, pending, importance = [], [], np.zeros(n_features)

    def margins(bins, sums, added):
        sums = sums.copy()
        for tree in added:
            for s, (feature, cut, value) in enumerate(tree):
                sums[s] += value[places(bins, feature, cut, depth)]
        return sums

    def gradient(label, sums, s, first):
        if n_classes is None:
            return label if first else 2.0 * (label - sums)
        sign = np.where(label == (1 if series == 1 else s), 1.0, -1.0)
        return sign if first else 4.0 * sign / (1.0 + np.exp(np.minimum(2.0 * sign * sums, 700.0)))

    def level_counts(state, growing, level, counted, added, first):
        width = 1 << level
        weigh = level > 0 or first  # the first node always holds the same rows

        def count(part):
            counts = np.zeros((series, n_features, width * BINS, 2))
            for bins, label, sums in part:
                sums = margins(bins, sums, added)
                for s, (feature, cut, _) in enumerate(growing):
                    place, values, y, total = places(bins, feature, cut, level), bins, label, sums[s]
                    if level:
                        rows = np.flatnonzero(counted[s][place])
                        place, values, y, total = place[rows], values.take(rows, axis=1), y[rows], total[rows]
                    left, base = gradient(y, total, s, first), place * BINS
                    for i in range(n_features):
                        cell = base + values[i]
                        if weigh:
                            counts[s, i, :, 0] += np.bincount(cell, minlength=width * BINS)
                        counts[s, i, :, 1] += np.bincount(cell, left, width * BINS)
            yield counts

        counts = state.mapPartitions(count).reduce(lambda a, b: a + b)
        return counts.reshape(series, n_features, width, BINS, 2).transpose(0, 2, 1, 3, 4)

    state = data.blocks.map(lambda b: (b[1], b[2], np.zeros((series, len(b[2])))))
    kept, past, weights = None, None, None
    for step in range(n_rounds):
        growing = [(np.zeros((1 << depth) - 1, np.int16), np.full((1 << depth) - 1, NEVER, np.uint8), None) for _ in range(series)]
        counts, counted = None, np.ones((series, 1), bool)
        for level in range(depth):
            width, nodes, before = 1 << level, np.arange(1 << level), counts
            counts = level_counts(state, growing, level, counted, list(pending), step == 0)
            if not level:
                weights = counts[..., 0].copy() if step == 0 else weights
                counts[..., 0] = weights
                if past is not None:  # the sums kept last were worked out in this pass
                    past.unpersist()
                    past = None
            else:  # only the smaller child of each node was counted: the other one has the rest
                rest = np.repeat(before, 2, axis=1) - counts[:, nodes ^ 1]
                counts = np.where(counted[:, :, None, None, None], counts, rest)
            counted = np.ones((series, 2 * width), bool)
            for s, (feature, cut, _) in enumerate(growing):
                gain, which, at, left, right = best_splits(counts[s], True)
                split = gain > 0
                feature[width - 1 + nodes[split]], cut[width - 1 + nodes[split]] = which[split], at[split]
                np.add.at(importance, which[split], gain[split])
                sides = np.stack([left, right], 1).reshape(-1, 2)
                smaller = left[:, 0] <= right[:, 0]
                counted[s] = np.stack([smaller, ~smaller], 1).ravel()
                growing[s] = feature, cut, sides[:, 1] / np.maximum(sides[:, 0], 1.0) * (1.0 if step == 0 else rate)
        trees.append(growing)
        pending.append(growing)
        if len(pending) == ROUNDS_KEPT and step + 1 < n_rounds:
            done = list(pending)
            state = state.map(lambda b, done=done: (b[0], b[1], margins(b[0], b[2], done))).persist(StorageLevel.MEMORY_AND_DISK)
            past, kept, pending = kept, state, []
    for held in (past, kept):
        if held is not None:
            held.unpersist()
    flat = [tree for growing in trees for tree in growing]
    value = np.zeros((len(flat), 1 << depth, series))
    for i, (_, _, leaf) in enumerate(flat):
        value[i, :, i % series] = leaf
    return TreeModel(data.cuts, np.stack([t[0] for t in flat]), np.stack([t[1] for t in flat]), value, importance, True)
