"""Near-duplicate documents by fast similarity sketches, banding and exact comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.cells import meeting_cells
from sellerscope.llm.components import connected_components
from sellerscope.llm.wordhash import WordHasher, mix, shingle_sets, text_slices
from sellerscope.llm.workspace import Workspace

BANDS = 40
#: Chance that a pair exactly at the wanted similarity shares no band.
MISSED = 1e-6
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketch(values: np.ndarray, bins: int) -> np.ndarray:
    """One minimum per bin, every bin filled.

    Round by round all values are hashed into random bins; a bin keeps the smallest hash of
    the first round that reached it. After ``bins`` such rounds, round ``bins + i`` puts all
    values into bin i, so none stays empty. Two sets agree in a bin with the probability of
    their Jaccard similarity.
    """
    kept = np.full(bins, _EMPTY)
    at_once = max(1, -(-6 * bins // len(values)))
    first = 0
    while first < 2 * bins and (kept == _EMPTY).any():
        rounds = np.arange(first, min(first + at_once, 2 * bins), dtype=np.uint64)[:, None]
        hashes = mix(values[None, :] ^ mix(rounds + np.uint64(1)))
        places = np.where(rounds < bins, ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(bins)) >> np.uint64(32), rounds - np.uint64(bins))
        np.minimum.at(kept, places.astype(np.int64).ravel(), ((rounds << np.uint64(48)) | (hashes >> np.uint64(16))).ravel())
        first += at_once
    return kept


def band_rows(percent: int) -> int:
    """The most rows a band may have for a pair at ``percent`` to be missed with chance MISSED at most."""
    return max(1, int(math.log(1 - MISSED ** (1 / BANDS)) / math.log(percent / 100)))


def _sets(batch: pa.RecordBatch, words: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(batch.column("text")):
        yield from shingle_sets(*hasher(data, offsets), words)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether the document is that one). Letters A-Z count
    as lower case. A text with fewer than ``words`` words has its whole sequence as its only
    shingle; null, empty and blank texts have none and link with nothing. A row without an id
    is kept. Rows that repeat an id share its group. Other columns are not read.

    Equal sets are joined first, so copies are compared once. Sketches then propose groups,
    and inside the cells of a group all full sets are compared exactly.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = band_rows(percent)

    def sketch(batches):
        hasher = WordHasher()
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            counts, prints, bands = [], [], []
            for found in _sets(batch, words, hasher):
                counts.append(len(found))
                if len(found):
                    prints.append((found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(found))))
                    minima = similarity_sketch(found, BANDS * rows).reshape(BANDS, rows)
                    bands.append(mix((minima * factors).sum(axis=1, dtype=np.uint64) ^ salt).view(np.int64))
                else:
                    prints.append((0, 0))
                    bands.append(salt[:0].view(np.int64))
            a, b = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(a.copy()), pa.array(b.copy()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "print_a", "print_b", "bands"],
            )

    prints = work.stage(docs.mapInArrow(sketch, "id long, n_shingles long, print_a long, print_b long, bands array<long>"))
    filled = prints.where("n_shingles > 0 and id is not null")
    copies = work.stage(
        filled.groupBy("print_a", "print_b").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    )
    alone = filled.join(copies, ["print_a", "print_b"], "left").where("first is null or first = id")
    keys = alone.select("id", F.explode("bands").alias("band"))
    shared = work.stage(
        keys.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("most")).where("a < most").drop("most")
    )
    proposed = connected_components(work, keys.join(shared, "band").select("a", F.col("id").alias("b")))
    sizes = filled.groupBy("id").agg((8 * F.max("n_shingles")).alias("size"))
    members = proposed.select(F.col("component").alias("group"), F.col("node").alias("id")).unionByName(
        proposed.select(F.col("component").alias("group"), F.col("component").alias("id")).distinct()
    )
    cells = meeting_cells(work, members.join(sizes, "id"))

    def compare(batches):
        hasher = WordHasher()

        def rows():
            for batch in batches:
                yield from zip(batch.column("cell").to_pylist(), batch.column("id").to_pylist(), _sets(batch, words, hasher))

        found = []
        for _, cell in groupby(rows(), itemgetter(0)):
            _, ids, sets = zip(*cell)
            found += linked_in_cell(ids, sets, percent)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
                found = []
        yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    gathered = cells.join(docs, "id").repartition("cell").sortWithinPartitions("cell")
    links = connected_components(work, gathered.mapInArrow(compare, "a long, b long"))
    first = F.coalesce("first", "id")
    return (
        prints.select("id", "n_shingles", "print_a", "print_b")
        .join(copies, ["print_a", "print_b"], "left")
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, first).otherwise(F.col("id")).alias("first"))
        .join(links.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def linked_in_cell(ids: tuple[int, ...], sets: tuple[np.ndarray, ...], percent: int) -> list[dict[str, int]]:
    """Links from each member to the smallest id it can reach inside the cell, from the exact overlap of all sets."""
    ids, sizes = np.array(ids), np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    columns = np.cumsum(fresh) - 1
    common = np.bincount(columns)[columns] > 1
    columns, owners = columns[common], owners[common]
    overlap = np.zeros((len(ids), len(ids)), np.float64)
    if len(columns):
        columns = np.cumsum(np.r_[True, columns[1:] != columns[:-1]]) - 1
        width = max(1, (4 << 20) // len(ids))
        for first in range(0, int(columns[-1]) + 1, width):
            here = slice(*np.searchsorted(columns, [first, first + width]))
            present = np.zeros((len(ids), min(width, int(columns[-1]) + 1 - first)), np.float32)
            present[owners[here], columns[here] - first] = 1
            overlap += present @ present.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = 100 * overlap >= percent * union
    return [{"a": int(a), "b": int(b)} for a, b in zip(reachable(ids, linked), ids) if a != b]


def reachable(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each member reaches over the links of a square matrix."""
    rows, columns = np.nonzero(linked)
    smallest = ids.copy()
    while True:
        before = smallest.copy()
        np.minimum.at(smallest, rows, before[columns])
        if (smallest == before).all():
            return smallest
