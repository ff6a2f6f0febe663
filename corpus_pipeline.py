"""Turns raw documents into token shards for training: filter, de-duplicate, decontaminate, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.llm.contamination import find_passages
from sellerscope.llm.minhash import near_duplicates
from sellerscope.llm.mixture import mix_sources, take_mixture
from sellerscope.llm.quality import score_quality
from sellerscope.llm.queries import GOOD_SCORE, contaminated
from sellerscope.llm.training_order import training_shards
from sellerscope.llm.workspace import Workspace


def _keep(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among those of ``judged``; rows without an id stay."""
    return docs.join(judged.select("doc_id").distinct(), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, scores.where(F.col("score") >= GOOD_SCORE))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs)
    kept = _keep(docs, groups.where("kept"))
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _keep(docs, found.where(~contaminated()))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, shuffled; those without an id are told apart by their content."""
    key = "key" + "_" * max(map(len, docs.columns))
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("source", "text")))
    return take_mixture(keyed, mix_sources(keyed, id_col=key), id_col=key).drop(key)


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences in training order."""
    return training_shards(docs)


STAGES = [
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
    ("tokens", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.stage(stage(spark, docs, sf_dir))
    return docs
