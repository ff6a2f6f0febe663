"""Token sequences written in training order, as shards of records of equal length."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sellerscope.llm.wordhash import mix
from sellerscope.llm.workspace import Workspace

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level encoding from the lines of a rank file."""
    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def shuffled(index: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A keyed permutation of 0..total-1: a four-round Feistel network, walked until the value is in range."""
    half = max(1, (max(1, total - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(np.array([seed * 4 + turn + 1], np.uint64))) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking[walking] = out[walking] >= total
    return out.astype(np.int64)


def training_shards(
    docs: DataFrame,
    *,
    ranks_path: str | None = None,
    end_token: int = 50_256,
    length: int = 1024,
    per_shard: int = 512,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole documents, pack them into sequences and lay these out in a shuffled training order.

    Returns one row per shard: ``shard``, ``first_slot``, ``n_sequences``, ``stride`` (bytes of
    a sequence), ``doc_ids`` and ``doc_tokens`` (per sequence the documents in it and their
    numbers of tokens) and ``data``, the sequences' tokens as little-endian 16-bit numbers.
    So slot s lies in shard s // per_shard at byte (s % per_shard) * stride.

    Every document is followed by ``end_token``; a document may run on into the next sequences
    of its input partition, whose last one is filled up with ``end_token``. Null and empty texts
    are an end token alone. Repeated rows are written as often as they occur; without rows there
    are no shards. ``ranks_path`` names a rank file with fewer than 65,536 tokens that the driver
    reads; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR. Other columns are not read.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "training-order")
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    stride, end = 2 * length, np.array([end_token], "<u2").tobytes()
    row = pa.schema([("number", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())), ("tokens", pa.binary())])

    def encode(batches):
        encoding, number = load_encoding(ranks.value), 0
        full, room = [], stride
        ids, counts, parts = [], [], []

        def close():
            nonlocal number, room, ids, counts, parts
            full.append((number, ids, counts, b"".join(parts)))
            number, room, ids, counts, parts = number + 1, stride, [], [], []

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), row)], schema=row)
            full.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                tokens = array("H", encoding.encode_ordinary(text or "")).tobytes() + end
                at = 0
                while at < len(tokens):
                    part = tokens[at : at + room]
                    ids.append(doc)
                    counts.append(len(part) // 2)
                    parts.append(part)
                    at += len(part)
                    room -= len(part)
                    if not room:
                        close()
                if len(full) >= 1000:
                    yield flush()
        if parts:
            parts.append(end * (room // 2))
            close()
        if full:
            yield flush()

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sequences = work.stage(
        docs.mapInArrow(encode, "number long, doc_ids array<long>, doc_tokens array<int>, tokens binary").withColumn("task", F.spark_partition_id())
    )
    sizes = sequences.groupBy("task").count().orderBy("task").collect()
    total = sum(r[1] for r in sizes)
    firsts = dict(zip((r[0] for r in sizes), np.cumsum([0, *(r[1] for r in sizes)]).tolist()))

    @F.pandas_udf(LongType())
    def slot(task: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(shuffled((task.map(firsts) + number).to_numpy(), total, seed))

    placed = sequences.withColumn("slot", slot("task", "number")).withColumn("shard", F.floor(F.col("slot") / per_shard))

    def pack(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            for part in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1) if len(shards) else []:
                here = batch.slice(int(part[0]), len(part))
                if waiting and waiting[0].column("shard")[0] != here.column("shard")[0]:
                    yield _shard(waiting, stride)
                    waiting = []
                waiting.append(here)
        if waiting:
            yield _shard(waiting, stride)

    return (
        placed.select("shard", "slot", "doc_ids", "doc_tokens", "tokens")
        .repartitionByRange("shard")
        .sortWithinPartitions("shard", "slot")
        .mapInArrow(pack, "shard long, first_slot long, n_sequences int, stride int, doc_ids array<array<long>>, doc_tokens array<array<int>>, data binary")
    )


def _shard(parts: list[pa.RecordBatch], stride: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts)
    column = lambda name: rows.column(name).to_pylist()
    return pa.RecordBatch.from_arrays(
        [
            pa.array([column("shard")[0]], pa.int64()),
            pa.array([column("slot")[0]], pa.int64()),
            pa.array([rows.num_rows], pa.int32()),
            pa.array([stride], pa.int32()),
            pa.array([column("doc_ids")], pa.list_(pa.list_(pa.int64()))),
            pa.array([column("doc_tokens")], pa.list_(pa.list_(pa.int32()))),
            pa.array([b"".join(column("tokens"))], pa.binary()),
        ],
        ["shard", "first_slot", "n_sequences", "stride", "doc_ids", "doc_tokens", "data"],
    )


def read_sequences(shards: DataFrame, first: int, last: int, per_shard: int = 512) -> Iterator[np.ndarray]:
    """The tokens of slots ``first`` to ``last`` (exclusive), in order; start again at any slot to resume."""
    wanted = shards.where(F.col("shard").between(first // per_shard, (last - 1) // per_shard)).orderBy("shard")
    for row in wanted.select("first_slot", "n_sequences", "stride", "data").toLocalIterator():
        for k in range(max(first, row[0]) - row[0], min(last - row[0], row[1])):
            yield np.frombuffer(row[3], "<u2", row[2] // 2, k * row[2])
