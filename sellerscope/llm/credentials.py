"""Credentials in texts, told apart from examples by how many owners hold them."""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
_NAMED = ("passw", "secret", "token", "key")


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of everything in ``text`` that looks like a credential."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMED):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    for run in LONG_RUN.finditer(text):
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX_RUN.finditer(text, *run.span())]
        value = run[0]
        if value != value.lower() and value != value.upper() and any(c.isdigit() for c in value):
            if not any(start < run.end() and end > run.start() for start, _, end, _ in found):
                found.append((run.start(), 3, run.end(), value))
    return sorted(found)


def find_credentials(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source", example_owners: int = 3
) -> DataFrame:
    """Credentials of every document, each with the number of repositories and owners that hold its value.

    Returns one row per input row: the id and ``spans``, an array of (start, kind, end,
    repositories, owners, live) by start and kind; positions count characters, ends are
    exclusive. An owner is the part of the repository's name before the first slash. A value
    held by ``example_owners`` owners or more is a copied example, any other looks live.
    Kinds: ``assign`` (a value given to a name such as password), ``access`` (an access key
    id), ``hex`` (a long hexadecimal run) and ``owned``, a long run of mixed letters and digits,
    which counts only while it looks live. Null and empty texts have no spans; a null
    repository counts as no owner. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "credentials")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(repository_col).cast("string").alias("repository"))
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])

    def scan(batches):
        for batch in batches:
            found = [
                [{"start": start, "kind": kind, "end": end, "value": blake2b(value.encode(), digest_size=16).digest()} for start, kind, end, value in candidates(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("repository"), pa.array(found, pa.list_(kind))], ["id", "repository", "found"])

    scanned = work.stage(
        docs.mapInArrow(scan, "id long, repository string, found array<struct<start int, kind int, end int, value binary>>").withColumn("row", F.monotonically_increasing_id())
    )
    each = scanned.select("row", "repository", F.explode("found").alias("span"))
    holders = work.stage(
        each.select(F.col("span.value").alias("value"), "repository", F.substring_index("repository", "/", 1).alias("owner"))
        .distinct()
        .groupBy("value")
        .agg(F.count("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    )
    names = F.array(*map(F.lit, KINDS))
    judged = (
        each.select("row", "span", F.col("span.value").alias("value"))
        .join(holders, "value")
        .withColumn("live", F.col("owners") < example_owners)
        .where(F.col("live") | (F.col("span.kind") < KINDS.index("owned")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "repositories", "owners", "live"))).alias("spans"))
    )
    named = F.transform(
        "spans",
        lambda s: F.struct(s["start"].alias("start"), names[s["kind"]].alias("kind"), s["end"].alias("end"), *(s[c].alias(c) for c in ("repositories", "owners", "live"))),
    )
    return scanned.select("row", "id").join(judged, "row", "left").select(F.col("id").alias(id_col), F.coalesce(named, F.array()).alias("spans"))
