"""Hard negatives for contrastive training, found by a vertical scan of the vectors' dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace

#: Components of all vectors, and of all anchors, that meet in one task.
BLOCK_VALUES, ANCHOR_VALUES = 1 << 20, 1 << 17
#: Dimensions read before the candidates are narrowed again.
STEP = 8


class Block:
    """Vectors stored by dimension, sorted by id, with the least and largest value of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(rows[order].T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, narrow: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates left by ``narrow``.

        The anchor's largest components are read first. What the other dimensions can still add
        lies between their least and largest contributions; ``narrow`` gets the candidates and
        the bounds of their scores and says which stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        low, high = (np.append(np.cumsum(part[::-1])[::-1], 0.0) for part in (ends.min(axis=0), ends.max(axis=0)))
        places = np.flatnonzero(candidates)
        scores = np.zeros(len(places))
        for at in range(0, len(order), STEP):
            if not len(places):
                break
            read = order[at : at + STEP]
            part = self.columns[read] if len(places) == len(self.ids) else self.columns[read[:, None], places]
            scores = scores + anchor[read] @ part
            left = min(at + STEP, len(order))
            stay = narrow(places, scores + low[left], scores + high[left])
            places, scores = places[stay], scores[stay]
        return places, scores


def _best(places: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Indices of the highest scores, ties by place."""
    return np.lexsort((places, -scores))[:count]


def _reach(bounds: np.ndarray, count: int) -> float:
    """A score that at least ``count`` candidates are sure to reach."""
    return np.partition(bounds, len(bounds) - count)[len(bounds) - count] if len(bounds) >= count else -np.inf


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing places at the end of shorter ones are zero."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _narrow_positives(count: int):
    return lambda places, low, high: high >= _reach(low, count)


def _narrow_windows(windows: np.ndarray, count: int):
    """Keeps what can stand among the first of some window."""

    def narrow(places, low, high):
        stay = np.zeros(len(places), bool)
        for least, most in windows:
            possible = (high >= least) & (low <= most)
            sure = np.where((low >= least) & (high <= most), low, -np.inf)
            stay |= possible & (high >= _reach(sure, count))
        return stay

    return narrow


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], scan: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``scan`` to each pair of a block of rows and a block of anchors.

    Either side is dealt into blocks by its ids, so no block grows with the table or with a
    label, and a task holds one pair of blocks.
    """
    own = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.withColumn("a", own("id", blocks[0])).withColumn("b", every(blocks[1]))
    right = anchors.withColumn("b", own("anchor", blocks[1])).withColumn("a", every(blocks[0]))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(scan, schema)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best rows of each key by score, then id, numbered from 1."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    nearest: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are not too close.

    ``anchors`` is a condition on the rows of ``vectors``. A score is the inner product of two
    rows whose components are ``floor(scale * x)``, hence a whole number and the same on every
    cluster. An anchor's positives are the best ``positives`` other rows of its label; its
    negatives for one of them the best ``negatives`` rows of other labels whose score is between
    ``nearest`` hundredths of the positive's. Equal scores rank by smaller id. If the positive's
    score is below zero no score is in that range.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``. Rows without an id or label, and vectors that are null, empty or hold
    a null or non-finite component, take no part. Shorter vectors count as ending in zeros. Of
    rows that repeat an id, the one with the smallest label and then vector counts. Other columns
    are not read. Every row is compared with every anchor; the scan only skips dimensions that
    can no longer change the result. Scores are exact below 2**53.
    """
    work = Workspace(vectors.sparkSession, "negatives")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), parts.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).alias("row")
    )
    rows = work.stage(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").withColumn("label", F.xxhash64("label")))
    chosen = rows.where("is_anchor").select(F.col("id").alias("anchor"), F.col("label").alias("own"), F.col("vector").alias("values"))
    rows = rows.drop("is_anchor")
    size, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    blocks = (-(-size * width // BLOCK_VALUES) or 1, -(-chosen.count() * width // ANCHOR_VALUES) or 1)

    def pairs(left: pa.Table, right: pa.Table) -> Iterator[tuple[Block, int, int, int, np.ndarray]]:
        """The block of rows, and each anchor's place in its table with its id, label and vector."""
        if left.num_rows and right.num_rows:
            block = Block(left["id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], width))
            values = _matrix(right["values"], width)
            for k, (anchor, own) in enumerate(zip(right["anchor"].to_pylist(), right["own"].to_pylist())):
                yield block, k, anchor, own, values[k]

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for block, _, anchor, own, vector in pairs(left, right):
            places, scores = block.scan(vector, (block.labels == own) & (block.ids != anchor), _narrow_positives(positives))
            best = _best(places, scores, positives)
            found.append((np.full(len(best), anchor), block.ids[places[best]], scores[best].astype(np.int64)))
        return _table(found, ["anchor", "id", "score"])

    def other_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for block, k, anchor, own, vector in pairs(left, right):
            wanted = right["positives"][k].as_py()
            # Whole numbers: 100 * score lies between the two products exactly.
            windows = np.array([(-(-nearest[0] * p["score"] // 100), nearest[1] * p["score"] // 100) for p in wanted], float)
            places, scores = block.scan(vector, block.labels != own, _narrow_windows(windows, negatives))
            for positive, (least, most) in zip(wanted, windows):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[_best(places[inside], scores[inside], negatives)]
                same = lambda value: np.full(len(best), value, np.int64)
                found.append((same(anchor), same(positive["id"]), same(positive["score"]), block.ids[places[best]], scores[best].astype(np.int64)))
        return _table(found, ["anchor", "positive", "positive_score", "id", "score"])

    near = _first(_meet(rows, chosen, blocks, same_label, "anchor long, id long, score long"), ["anchor"], positives)
    known = near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    chosen = work.stage(chosen.join(known, "anchor"))
    far = _meet(rows, chosen, blocks, other_label, "anchor long, positive long, positive_score long, id long, score long")
    return _first(far, ["anchor", "positive", "positive_score"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else ([] for _ in names)
    return pa.table([pa.array(np.concatenate([*column, np.zeros(0, np.int64)]).astype(np.int64)) for column in columns], names=names)
