"""One function per corpus job: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.llm.contamination import find_passages
from sellerscope.llm.credentials import KINDS, find_credentials
from sellerscope.llm.lines import drop_shared_lines
from sellerscope.llm.main_text import extract_main_text
from sellerscope.llm.minhash import near_duplicates
from sellerscope.llm.mixture import mix_sources
from sellerscope.llm.pivots import near_vectors
from sellerscope.llm.quality import score_quality
from sellerscope.llm.repetition import measure_repetition
from sellerscope.llm.surrogates import replace_personal_data
from sellerscope.llm.training_order import training_shards

#: Scores from here up count as good text.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return near_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, with digests of their places, and how many look live."""
    base = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_credentials(_table(spark, folder, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after lines found in three or more of them were dropped, as digests."""
    kept = drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def contaminated() -> F.Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mixture with fixed shares for its sources."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document and whether it counts as good."""
    scores = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in shuffled training order."""
    return training_shards(_table(spark, folder, "documents"))


#: Setting that holds the secret key of the surrogates. Jobs with the same key make the same replacements.
SURROGATE_KEY = "spark.sellerscope.surrogateKey"


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data.

    The key comes from the session's settings. Without one a new key is drawn and forgotten, so
    that nobody can redo the mapping, nor carry it on in a later job.
    """
    return replace_personal_data(_table(spark, folder, "documents"), spark.conf.get(SURROGATE_KEY, None) or token_hex(32))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by length and by how much they repeat themselves."""
    measured = measure_repetition(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "line_share", "run_shares",
    )
