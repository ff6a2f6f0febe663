"""Feature importance of a regression forest whose work grows with the rows, not with its nodes.

Feature values become bins, and the rows are packed into blocks. Nodes with many rows are
split from histograms that every block contributes to; the rows of each smaller node are
brought together, and one task grows the whole subtree below it. So no task holds more than
a block or a small node, whatever the size of the table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope import config
from sellerscope.config import ForestSettings
from sellerscope.session import cut

# Workers run these functions, and read their settings, without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(config)

# Trees whose samples one task draws from a block.
TREES_PER_TASK = 20
# From so many rows a node on, a histogram is cheaper than sorting.
DENSE = 128


def importance_by_tree(data: DataFrame, features: Sequence[str], settings: ForestSettings) -> np.ndarray:
    """Impurity decrease that each feature brings to each tree (trees x features).

    ``data`` has the features without nulls and a ``label``. Each tree learns from its own
    sample with replacement. Nodes are numbered like a heap: 1 is the root, 2 n and 2 n + 1
    are the children of n.
    """
    data = cut(data.select(*features, "label"))
    rows = data.count()
    wanted = [i / settings.max_bins for i in range(1, settings.max_bins)]
    bounds = [np.unique(q) for q in data.approxQuantile(list(features), wanted, 0.25 / settings.max_bins)]
    blocks = math.ceil(rows / settings.rows_per_block) or 1
    # Sorted, so that a block is the same in every run.
    dealt = data.repartition(blocks, *features, "label").sortWithinPartitions(*features, "label")
    packed = cut(dealt.mapInPandas(_pack(features, bounds), "bins binary, label binary").withColumn("block", F.spark_partition_id()))
    groups = packed.sparkSession.range(math.ceil(settings.num_trees / TREES_PER_TASK)).withColumnRenamed("id", "part")
    work = packed.crossJoin(F.broadcast(groups)).repartition(blocks * math.ceil(settings.num_trees / TREES_PER_TASK))

    gains = np.zeros((settings.num_trees, len(features)))
    splits: dict[int, list[tuple[int, int, int]]] = {tree: [] for tree in range(settings.num_trees)}
    large = {(tree, 1) for tree in splits} if rows > settings.rows_per_node else set()
    closed = set()
    while large:
        sums = work.mapInPandas(_histograms(settings, len(features), splits, large), "tree int, node long, sums binary")
        found = sums.groupBy("tree", "node").applyInPandas(
            _split_large(settings, len(features)), "tree int, node long, feature int, bin int, gain double, left double, right double"
        ).collect()  # one row per large node
        closed |= large - {(r.tree, r.node) for r in found}
        large = set()
        for r in found:
            gains[r.tree, r.feature] += r.gain
            splits[r.tree].append((r.node, r.feature, r.bin))
            for child, size in ((2 * r.node, r.left), (2 * r.node + 1, r.right)):
                if child.bit_length() > settings.max_depth:
                    closed.add((r.tree, child))
                elif size > settings.rows_per_node:
                    large.add((r.tree, child))

    samples = work.mapInPandas(_samples(settings, len(features), splits, closed), "tree int, node long, block int, bins binary, weight binary, label binary")
    grown = samples.repartition(settings.num_trees * math.ceil(blocks / 4), "tree", "node").groupBy("tree", "node").applyInPandas(
        _grow_small(settings, len(features)), "tree int, feature int, gain double"
    )
    # One row per tree and feature.
    for r in grown.groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).collect():
        gains[r.tree, r.feature] += r.gain
    return gains


# ---------------------------------------------------------------- rows in blocks

def _pack(features: Sequence[str], bounds: list[np.ndarray]) -> Callable:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf for pdf in batches if len(pdf)]
        if parts:
            rows = pd.concat(parts)
            if rows["label"].isna().any():
                raise ValueError("the label of a forest must not be null")
            kind = np.min_scalar_type(max(map(len, bounds)))
            bins = np.array([np.searchsorted(b, rows[f].to_numpy()) for f, b in zip(features, bounds)]).astype(kind)
            yield pd.DataFrame({"bins": [bins.tobytes()], "label": [rows["label"].to_numpy(np.float32).tobytes()]})

    return pack


def _unpack(bins: bytes, label: bytes, features: int) -> tuple[np.ndarray, np.ndarray]:
    y = np.frombuffer(label, np.float32)
    return np.frombuffer(bins, f"u{len(bins) // (len(y) * features)}").reshape(features, -1), y


def _drawn(batches: Iterator[pd.DataFrame], settings: ForestSettings, features: int, splits: dict) -> Iterator[tuple]:
    """The sample that each tree draws from each block, with the nodes its rows have reached."""
    for pdf in batches:
        for block, part, bins, label in zip(pdf["block"], pdf["part"], pdf["bins"], pdf["label"]):
            bins, y = _unpack(bins, label, features)
            for tree in range(part * TREES_PER_TASK, min((part + 1) * TREES_PER_TASK, settings.num_trees)):
                weight = np.random.default_rng([settings.seed, tree, block]).poisson(1.0, len(y)).astype(np.uint8)
                drawn = np.flatnonzero(weight)
                own, node = bins[:, drawn], np.ones(len(drawn), np.int64)
                for parent, feature, last in splits[tree]:
                    here = np.flatnonzero(node == parent)
                    node[here] = 2 * parent + (own[feature, here] > last)
                yield tree, block, node, own, weight[drawn], y[drawn]


# ---------------------------------------------------------------- large nodes

def _histograms(settings: ForestSettings, features: int, splits: dict, large: set) -> Callable:
    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, _, node, bins, weight, y in _drawn(batches, settings, features, splits):
            for wanted in sorted(n for t, n in large if t == tree):
                here = np.flatnonzero(node == wanted)
                w = weight[here].astype(float)
                total = w * y[here]
                sums = [np.bincount(own, v, settings.max_bins) for own in bins[:, here] for v in (w, total)]
                yield pd.DataFrame({"tree": [tree], "node": [wanted], "sums": [np.array(sums).tobytes()]})

    return histograms


def _split_large(settings: ForestSettings, features: int) -> Callable:
    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s) for s in pdf["sums"]).reshape(features, 2, -1)
        cells = ((np.arange(settings.max_bins), w, s) for w, s in sums)
        gain, feature, last = (v[0] for v in _best_splits(cells, sums[0, 0].sum(keepdims=True), sums[0, 1].sum(keepdims=True), settings))
        left = sums[feature, 0, : last + 1].sum()
        row = (pdf["tree"].iat[0], pdf["node"].iat[0], feature, last, gain, left, sums[0, 0].sum() - left)
        return pd.DataFrame([row] if gain > 0 else [], columns=["tree", "node", "feature", "bin", "gain", "left", "right"])

    return split


# ---------------------------------------------------------------- small nodes

def _samples(settings: ForestSettings, features: int, splits: dict, closed: set) -> Callable:
    def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, block, node, bins, weight, y in _drawn(batches, settings, features, splits):
            for n in np.unique(node).tolist():
                if (tree, n) not in closed:
                    here = node == n
                    yield pd.DataFrame({"tree": [tree], "node": [n], "block": [block], "bins": [bins[:, here].tobytes()],
                                        "weight": [weight[here].tobytes()], "label": [y[here].tobytes()]})

    return samples


def _grow_small(settings: ForestSettings, features: int) -> Callable:
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        parts = [_unpack(b, y, features) for b, y in zip(pdf["bins"], pdf["label"])]
        weight = np.frombuffer(b"".join(pdf["weight"]), np.uint8).astype(float)
        depth = int(pdf["node"].iat[0]).bit_length() - 1
        gains = _grow(np.hstack([b for b, _ in parts]), weight, np.concatenate([y for _, y in parts]), settings, depth)
        return pd.DataFrame({"tree": pdf["tree"].iat[0], "feature": range(features), "gain": gains})

    return grow


def _grow(bins: np.ndarray, weight: np.ndarray, y: np.ndarray, settings: ForestSettings, depth: int) -> np.ndarray:
    """Grow a subtree, all nodes of a level at once; rows lie together by node."""
    gains, total, starts = np.zeros(len(bins)), weight * y, np.zeros(1, int)
    while len(weight) and depth < settings.max_depth:
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(weight))))
        cells = _counted if len(weight) > DENSE * len(starts) else _sorted
        first = node * settings.max_bins
        gain, feature, last = _best_splits(
            (cells(first + b, weight, total) for b in bins),
            np.add.reduceat(weight, starts), np.add.reduceat(total, starts), settings,
        )
        np.add.at(gains, feature, gain)
        rows = np.flatnonzero(gain[node] > 0)
        node = node[rows]
        child = 2 * node + (bins[feature[node], rows] > last[node])
        # Numbers of 16 bits or less are sorted much faster.
        order = np.argsort(child.astype(np.min_scalar_type(2 * len(starts))), kind="stable")
        rows, starts = rows[order], _starts(child[order])
        if len(rows):
            # A node needs rows for two leaves to be split again.
            sizes = np.diff(np.append(starts, len(rows)))
            again = np.add.reduceat(weight[rows], starts) >= 2 * settings.min_rows_per_leaf
            rows, sizes = rows[np.repeat(again, sizes)], sizes[again]
            starts = np.cumsum(sizes) - sizes
        bins, weight, total = bins[:, rows], weight[rows], total[rows]
        depth += 1
    return gains


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _counted(key: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple:
    w, s = np.bincount(key, weight), np.bincount(key, total)
    used = np.flatnonzero(w)
    return used, w[used], s[used]


def _sorted(key: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple:
    packed = np.sort((key << 32) | np.arange(len(key)))
    key, order = packed >> 32, packed & 0xFFFFFFFF
    starts = _starts(key)
    return key[starts], np.add.reduceat(weight[order], starts), np.add.reduceat(total[order], starts)


def _best_splits(cells: Iterator[tuple], weight: np.ndarray, total: np.ndarray, settings: ForestSettings) -> tuple:
    """Per node the largest decrease of the squared error, its feature and the last bin on the left.

    ``cells`` gives for each feature the filled cells (node x bins + bin) in order, with the
    sums of weights and labels. Nodes without a split have a decrease of 0.
    """
    gain, feature, last = np.zeros(len(weight)), np.zeros(len(weight), int), np.zeros(len(weight), int)
    least = 1e-9 * np.maximum(1.0, total**2 / weight)  # smaller ones are rounding errors
    for f, (key, w, s) in enumerate(cells):
        node = key // settings.max_bins
        first = _starts(node)
        left, left_total = np.cumsum(w), np.cumsum(s)
        left -= (left[first] - w[first])[node]
        left_total -= (left_total[first] - s[first])[node]
        right = weight[node] - left
        fits = np.flatnonzero((left >= settings.min_rows_per_leaf) & (right >= settings.min_rows_per_leaf))
        if not len(fits):
            continue
        key, node, left, left_total = key[fits], node[fits], left[fits], left_total[fits]
        decrease = left_total**2 / left + (total[node] - left_total) ** 2 / right[fits] - total[node] ** 2 / weight[node]
        first = _starts(node)
        most = np.maximum.reduceat(decrease, first)
        at = np.flatnonzero(decrease == np.repeat(most, np.diff(np.append(first, len(node)))))
        at = at[np.searchsorted(at, first)]
        at = at[decrease[at] > np.maximum(gain, least)[node[at]]]
        gain[node[at]], feature[node[at]], last[node[at]] = decrease[at], f, key[at] % settings.max_bins
    return gain, feature, last
