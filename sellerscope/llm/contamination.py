"""Benchmark passages in training documents, found through a positional inverted index.

Everything here is a DataFrame plan. Postings are kept only for the rarest words of each
passage, and their lists are intersected where the same shift brings a document and a
benchmark text into line: of a few words more than a near match may miss, all others must
stand in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of a passage's words that must stand in place for a proximity match.
NEAR = 0.8
#: Rarest words of a passage that must stand in place together before a document's text is compared.
TOGETHER = 3
#: The benchmark's tables are broadcast up to this many rows; larger ones are joined by shuffling.
BROADCAST_ROWS = 500_000


def words(text: str) -> F.Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lower = F.when(F.length(value) == F.octet_length(value), F.lower(value)).otherwise(F.translate(value, UPPER, LOWER))
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = 13
) -> DataFrame:
    """Runs of ``window`` benchmark words that occur in each document.

    Returns one row per input document: the id, ``n_words``, ``n_hit`` (words inside an
    occurring run), ``items`` (ids of the benchmark items with such runs, sorted) and
    ``near_items`` (items with a run of which at least four fifths of the words stand in
    place). An item with fewer words is one run; an item without
    words never occurs. Null and empty documents have no words. Rows that repeat a document
    id share the search but are measured one by one. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "passages")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), words("text").alias("passage")).where("size(passage) > 0")
    entries = items.groupBy("passage").agg(F.collect_set("item").alias("items")).withColumn("length", F.least(F.size("passage"), F.lit(window)))
    entries = work.stage(entries.withColumn("entry", F.monotonically_increasing_id()).withColumn("missing", F.col("length") - F.ceil(NEAR * F.col("length")).cast("int")))

    terms = entries.select("entry", "length", "missing", (F.size("passage") - F.col("length")).alias("last"), F.posexplode("passage").alias("at", "term"))
    occurrences = docs.select("id", F.posexplode(words("text")).alias("position", "term"))
    vocabulary = work.stage(terms.select("term").distinct())
    counts = work.stage(occurrences.select("term").join(_small(vocabulary), "term").groupBy("term").agg(F.count("*").alias("n")))

    run = Window.partitionBy("entry", "start")
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.least("at", "last"))
    together = F.least(F.col("length") - F.col("missing"), F.lit(TOGETHER))
    # A word that no document holds is missing everywhere.
    anchors = work.stage(
        terms.join(counts, "term", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .select("*", together.alias("together"), F.explode(starts).alias("start"))
        .withColumn("absent", F.count_if(F.col("n") == 0).over(run))
        .withColumn("rank", F.row_number().over(run.orderBy("n", "term", "at")))
        .where((F.col("absent") <= F.col("missing")) & (F.col("rank") <= F.col("missing") + F.col("together")) & (F.col("n") > 0))
        .select("entry", "at", "term", "together")
        .distinct()
    )
    aligned = (
        occurrences.where("id is not null")
        .join(_small(anchors), "term")
        .groupBy("id", "entry", (F.col("position") - F.col("at")).alias("shift"), "together")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.col("together"))
    )
    places = aligned.join(_small(entries), "entry").groupBy("id").agg(F.collect_list(F.struct("shift", "length", "passage", "items")).alias("places"))
    # Always a sort-merge join, so that the plan is the same for every size of the corpus.
    held = docs.join(work.stage(places).hint("merge"), "id", "left").select("id", words("text").alias("words"), F.coalesce("places", F.array()).alias("places"))

    in_place = lambda p: F.transform(p["passage"], lambda word, k: F.coalesce((F.get("words", p["shift"] + k) == word).cast("int"), F.lit(0)))
    runs = lambda p: F.transform(
        F.sequence(F.greatest(-p["shift"], F.lit(0)), F.size(p["passage"]) - p["length"]),
        lambda start: F.struct(
            (p["shift"] + start).alias("start"),
            F.aggregate(F.slice(p["same"], start + 1, p["length"]), F.lit(0), lambda total, one: total + one).alias("same"),
        ),
    )
    compared = F.transform("places", lambda p: F.struct(p["shift"].alias("shift"), p["length"].alias("length"), p["passage"].alias("passage"), p["items"].alias("items"), in_place(p).alias("same")))
    inside = F.filter(compared, lambda p: F.size(p["passage"]) - p["length"] >= -p["shift"])
    measured = held.select("id", F.size("words").alias("n_words"), inside.alias("places")).select(
        "id", "n_words", F.transform("places", lambda p: F.struct(p["length"].alias("length"), p["items"].alias("items"), runs(p).alias("runs"))).alias("places")
    )
    exact_runs = lambda p: F.filter(p["runs"], lambda r: r["same"] == p["length"])
    covered = F.flatten(F.flatten(F.transform("places", lambda p: F.transform(exact_runs(p), lambda r: F.sequence(r["start"], r["start"] + p["length"] - 1)))))
    exact = F.filter("places", lambda p: F.exists(p["runs"], lambda r: r["same"] == p["length"]))
    near = F.filter("places", lambda p: F.exists(p["runs"], lambda r: r["same"] >= NEAR * p["length"]))
    of_items = lambda places: F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda p: p["items"]))))
    return measured.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        of_items(exact).alias("items"),
        of_items(near).alias("near_items"),
    )
