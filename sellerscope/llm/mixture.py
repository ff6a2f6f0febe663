"""A training mixture with fixed shares for its sources, dealt out to shards of equal make-up."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.wordhash import WordHasher, text_slices
from sellerscope.llm.workspace import Workspace

#: Words of a block, and the most blocks of a source; the blocks of larger sources grow.
BLOCK_WORDS = 1 << 16
MOST_BLOCKS = 4096


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Share the total of ``sizes`` by weight, giving no source more than ``most_repeats`` times its size.

    What a source cannot take goes to the others by their weights.
    """
    sizes, weights = np.array(sizes, float), np.array(weights, float)
    shares, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        rest = max(0.0, sizes.sum() - shares[~free].sum())
        shares[free] = rest * weights[free] / weights[free].sum()
        over = free & (shares > most_repeats * sizes)
        if not over.any():
            break
        shares[over] = most_repeats * sizes[over]
        free &= ~over
    return shares.tolist()


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """Deal blocks of several sources to shards: halve the shards, drawing one half's blocks without replacement."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(drawn, left, random) + split_quotas(quotas - drawn, shards - left, random)


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    shards: int = 64,
    seed: int = 17,
) -> DataFrame:
    """Choose how often each document enters a mixture as large as the input, and in which shards.

    Sources in the order of their names, null last, get the weights in turn. Returns one row
    per input row: the id, ``size`` (words between white space), ``source_size``, ``target``
    (the words its source should give) and ``shards``, one entry for each time the document is
    taken. A source gives its target to within half a document; no document is taken more than
    ``most_repeats`` times. The same rows and seed give the same mixture. Null, empty and blank
    texts have size 0 and are taken like the texts around them. Other columns are not read.

    Documents are dealt into blocks of their source by the id's hash. The driver sees one row
    per source: it draws how many blocks of each source go to each shard.
    """
    work = Workspace(docs.sparkSession, "mixture")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))

    def measure(batches):
        hasher = WordHasher()
        for batch in batches:
            sizes = [np.diff(np.searchsorted(hasher.spans(data, offsets)[0], offsets)) for _, data, offsets in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64())], ["id", "source", "size"])

    sized = work.stage(docs.mapInArrow(measure, "id long, source string, size long"))
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([r[1] for r in totals], [weights[k % len(weights)] for k in range(len(totals))], most_repeats)
    blocks = [min(MOST_BLOCKS, -(-r[1] // BLOCK_WORDS) or 1) for r in totals]
    quotas = np.array([-(-int(b * t) // r[1]) if r[1] else b for b, t, r in zip(blocks, wanted, totals)], np.int64)
    dealt = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if totals else np.zeros((shards, 0), int)
    plan = docs.sparkSession.createDataFrame(
        [(r[0], r[1], t, b, dealt[:, k].tolist()) for k, (r, t, b) in enumerate(zip(totals, wanted, blocks))],
        "source string, source_size long, target double, blocks int, ends array<long>",
    )

    order = F.xxhash64("id", F.lit(seed))
    same_source = F.col("d.source").eqNullSafe(F.col("p.source"))
    placed = (
        sized.alias("d").join(F.broadcast(plan.alias("p")) if len(totals) <= 100_000 else plan.alias("p"), same_source)
        .select("d.*", "source_size", "target", "blocks", "ends", order.alias("order"), F.pmod(order, F.col("blocks").cast("long")).alias("block"))
    )
    parts = placed.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    parts = work.stage(
        parts.withColumn("full", full)
        .withColumn("need", F.col("target") - F.col("full") * F.col("source_size") - before)
        .select(F.col("source").alias("of"), F.col("block").alias("part"), "words", "full", "need")
    )
    located = placed.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part"))).drop("of", "part")
    cut = (F.col("need") > 0) & (F.col("need") < F.col("words"))
    whole = located.where(~cut).withColumn("extra", F.col("need") >= F.greatest("words", F.lit(1)))
    earlier = F.sum("size").over(Window.partitionBy("source", "block").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    partly = located.where(cut).withColumn("extra", earlier + F.col("size") / 2 <= F.col("need"))
    taken = whole.unionByName(partly).withColumn("copies", F.least(F.col("full") + F.col("extra").cast("long"), F.lit(most_repeats)).cast("int"))
    shard = lambda copy: F.least(F.size(F.filter("ends", lambda end: end <= F.col("block") + copy * F.col("blocks"))), F.lit(shards - 1))
    repeats = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard)).otherwise(F.array().cast("array<int>"))
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target", repeats.alias("shards"))


def take_mixture(docs: DataFrame, mixture: DataFrame, *, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mixture's documents, repeats included, shard by shard and shuffled within each shard.

    Rows are matched by ``id_col``; give those without an id a key of their own before mixing.
    """
    places = mixture.select(F.col(id_col).alias("id"), F.posexplode("shards").alias("copy", "shard")).distinct()
    # The documents travel in one struct, so that none of their columns clashes with these.
    return (
        docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc"))
        .join(places, "id")
        .repartitionByRange("shard")
        .sortWithinPartitions("shard", F.xxhash64("id", "copy", F.lit(seed)))
        .select("doc.*")
    )
