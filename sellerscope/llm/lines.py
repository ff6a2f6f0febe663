"""Removal of lines that many documents share."""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace

_BLANKS = b" \t\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer white space and ASCII case, or none if it is shorter than ``min_chars``."""
    line = line.strip(_BLANKS)
    if len(line) < min_chars or (not line.isascii() and len(line.decode()) < min_chars):
        return None
    return blake2b(line.translate(_LOWER), digest_size=16).digest()


def drop_shared_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the document with the largest id.

    Lines are compared without outer white space and ASCII case; those under ``min_chars``
    characters always stay. Returns one row per input row: the id, ``n_lines`` (before
    dropping), ``n_dropped`` and ``text``, the other lines in their order. Null and empty
    texts are one empty line. A row without an id is not counted and stays whole; rows that
    repeat an id count as one document. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "shared-lines")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def keys(batches):
        for batch in batches:
            found = [list({line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}) for text in batch.column("text").to_pylist()]
            ids = pa.array([i for i, own in zip(batch.column("id").to_pylist(), found) for _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array([key for own in found for key in own], pa.binary())], ["id", "line"])

    lines = work.stage(docs.where("id is not null").mapInArrow(keys, "id long, line binary"))
    held = lines if min_docs < 2 else lines.distinct() if _repeats(docs) else lines
    shared = work.stage(held.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= min_docs).drop("docs"))
    # Always sort-merge joins, so that the plan is the same for every size of the corpus.
    drops = work.stage(lines.join(shared.hint("merge"), "line").where("id < last").groupBy("id").agg(F.collect_set("line").alias("drops")))

    def rebuild(batches):
        for batch in batches:
            totals, dropped, texts = [], [], []
            for text, drops in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                own = (text or "").encode().split(b"\n")
                gone = frozenset(drops or ())
                kept = [line for line in own if line_key(line, min_chars) not in gone] if gone else own
                totals.append(len(own))
                dropped.append(len(own) - len(kept))
                texts.append(b"\n".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())], [id_col, "n_lines", "n_dropped", "text"])

    return docs.join(drops.hint("merge"), "id", "left").mapInArrow(rebuild, f"`{id_col}` long, n_lines long, n_dropped long, text string")


def _repeats(docs: DataFrame) -> bool:
    """Whether an id occurs in more than one row."""
    return not docs.where("id is not null").groupBy("id").count().where("count > 1").isEmpty()
