"""Near-duplicate vectors through the order of their nearest reference points."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.cells import meeting_cells
from sellerscope.llm.components import connected_components
from sellerscope.llm.minhash import reachable
from sellerscope.llm.wordhash import mix
from sellerscope.llm.workspace import Workspace

#: Reference points: PIVOTS_PER_ROOT times the square root of the number of vectors, within these bounds.
PIVOTS_PER_ROOT = 4
FEWEST_PIVOTS, MOST_PIVOTS = 16, 16_384
#: Nearest reference points that describe a vector, and how many of them two vectors must share to be compared.
NEAREST = 12
SHARED = 2
#: Reference points closer than this to another one are left out, so that one dense group has few of them.
PIVOTS_APART = 0.7
#: Vectors of one list that are compared with each other at once.
ROWS_TOGETHER = 1024
_COLUMNS = 256


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: filled, finite and not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, whatever their size."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_points(vectors: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` directions, chosen from the vectors by their hashes."""
    rows = vectors.orderBy(F.xxhash64("vector"), "key").limit(count).select("vector").collect()
    size = max((len(r[0]) for r in rows), default=1)
    points = np.array([r[0] for r in rows if len(r[0]) == size], np.float64).reshape(-1, size)
    kept, n = np.empty_like(points), 0
    for point in directions(points) if len(points) else points:
        if not (kept[:n] @ point > PIVOTS_APART).any():
            kept[n] = point
            n += 1
    return kept[:n].astype(np.float32)


def nearest_points(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Numbers of the NEAREST reference points of each vector."""
    closeness = directions(vectors).astype(np.float32) @ points.T
    if len(points) <= NEAREST:
        return np.broadcast_to(np.arange(len(points)), closeness.shape)
    return np.argpartition(-closeness, NEAREST - 1, axis=1)[:, :NEAREST]


def near_vectors(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, computed in double precision.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept``
    (whether the row's id is that one). Vectors that are null, empty or zero or hold null or
    non-finite values link with nothing, nor do vectors of different lengths or rows without
    an id, which are kept. Rows that repeat an id count one by one and share its group. Other
    columns are not read.

    Equal vectors are compared once, with the number of their copies. Every vector enters the
    lists of its nearest reference points. Two vectors that share enough of these are compared
    in the list of the first one they share, and only there.
    """
    work = Workspace(table.sparkSession, "near-vectors")
    table = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    linkable = usable("vector") & F.col("id").isNotNull()
    prints = [F.when(linkable, F.xxhash64("vector", F.lit(k))).alias(name) for k, name in enumerate(("print_a", "print_b"))]
    printed = table.select("id", *prints, "vector")
    vectors = work.stage(
        printed.where("print_a is not null")
        .groupBy("print_a", "print_b")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    points = reference_points(vectors, min(MOST_PIVOTS, max(FEWEST_PIVOTS, PIVOTS_PER_ROOT * math.isqrt(vectors.count()))))
    shared_points = table.sparkSession.sparkContext.broadcast(points)

    def describe(batches):
        points = shared_points.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                column = part.column("vector")
                sizes = np.diff(column.offsets.to_numpy())
                if (sizes == points.shape[1]).all():
                    nearest = nearest_points(as_matrix(column), points).tolist()
                else:
                    nearest = [
                        nearest_points(np.array([v]), points)[0].tolist() if len(v) == points.shape[1] else [-len(v)]
                        for v in column.to_pylist()
                    ]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(nearest, pa.list_(pa.int64()))], ["key", "nearest"])

    described = work.stage(vectors.select("key", "vector").mapInArrow(describe, "key long, nearest array<long>"))
    lists = described.select(F.explode("nearest").alias("group"), "key", F.lit(8 * points.shape[1]).alias("size"))
    cells = meeting_cells(work, lists.select("group", F.struct("key", F.col("group").alias("point")).alias("id"), "size"), ROWS_TOGETHER)
    gathered = (
        cells.select("cell", "block", "within", "id.*")
        .join(described.join(vectors.select("key", "first", "copies", "vector"), "key"), "key")
        .repartition("cell")
        .sortWithinPartitions("cell", "point")
    )

    def compare(batches):
        for members in one_list_at_a_time(batches):
            found = links_in_list(members, cosine)
            if len(found):
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = work.stage(gathered.mapInArrow(compare, "key long, first long, links long, root long"))
    degrees = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = vectors.select("key", "first", "copies", "print_a", "print_b")
    rows = work.stage(printed.drop("vector").join(known, ["print_a", "print_b"], "left"))
    # Different vectors under one id are tied together by it.
    repeated = rows.where("key is not null").groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("most")).where("a < most")
    ties = rows.join(repeated.select("id", "a"), "id").select("a", F.col("first").alias("b"))
    groups = connected_components(work, found.select(F.col("first").alias("a"), F.col("root").alias("b")).unionByName(ties))
    return (
        rows.join(degrees, "key", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def one_list_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows regrouped so that each batch holds one list's cell."""
    pending, current = [], None
    for batch in batches:
        names = np.stack([batch.column(c).to_numpy() for c in ("cell", "point")])
        edges = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for start, end in pairwise(edges):
            if start == end:
                continue
            if pending and tuple(names[:, start]) != current:
                yield pa.concat_batches(pending)
                pending = []
            current = tuple(names[:, start])
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)


def links_in_list(members: pa.RecordBatch, cosine: float) -> pd.DataFrame:
    """Per linked member of one list's cell: its number of links there and the smallest id it reaches.

    Shared reference points are first counted in folded columns, which never gives too few.
    A pair that shares an earlier point than the list's own belongs to that point's list.
    """
    keys, ids, copies, blocks, points = (members.column(c).to_numpy() for c in ("key", "first", "copies", "block", "point"))
    nearest = as_matrix(members.column("nearest"))
    folded = np.zeros((len(ids), _COLUMNS), np.float32)
    np.add.at(folded, (np.arange(len(ids))[:, None], (mix(nearest.astype(np.uint64)) % np.uint64(_COLUMNS)).astype(int)), 1)
    enough = min(SHARED, nearest.shape[1])
    units = directions(as_matrix(members.column("vector")))
    near = (folded @ folded.T >= enough) & (units @ units.T >= cosine)
    if not members.column("within")[0].as_py():
        near &= blocks[:, None] != blocks[None, :]
    rows, others = np.nonzero(np.triu(near, 1))
    near[:] = False
    for first in range(0, len(rows), 1 << 16):
        a, b = rows[first : first + (1 << 16)], others[first : first + (1 << 16)]
        same = nearest[a, :, None] == nearest[b, None, :]
        earlier = (same & (nearest[a, :, None] < points[0])).any(axis=(1, 2))
        linked = ~earlier & (same.any(axis=2).sum(axis=1) >= enough)
        near[a[linked], b[linked]] = near[b[linked], a[linked]] = True
    found = near.any(axis=1)
    links = near[found] @ copies
    return pd.DataFrame({"key": keys[found], "first": ids[found], "links": links.astype(np.int64), "root": reachable(ids, near)[found]})
