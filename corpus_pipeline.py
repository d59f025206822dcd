"""From raw documents to token ids: reject poor texts, copies and benchmark leaks, then encode.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns their token ids. Between stages
the documents are written to the session's shared folder, so a lost executor
costs at most one stage's tasks. Documents with a null id cannot be told apart
by an operator's result and pass through the filtering stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import bpe_tree, grace_dedup, shingle_join, site_quality, string_tiling
from wordmill.llm.fitting import stored
from wordmill.sources.storage import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``dropped``, which is written first so that its size is known."""
    return docs.join(stored(dropped.select("doc_id"), "pipeline"), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that text and site evidence together call poor."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _without(docs, site_quality.site_quality(docs, labels).where("NOT kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside, and one row of each document."""
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "pipeline")
    once = _without(docs, repeated).unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
    return _without(once, grace_dedup.exact_duplicates(docs).where("NOT kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, shingle_join.near_duplicates(docs).where("component_id <> doc_id"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, in any order of its parts."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, string_tiling.tiled_matches(docs, benchmark).select("doc_id").distinct())


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the ids of its text as little-endian unsigned 32-bit numbers, and how many they are."""
    return bpe_tree.encode_documents(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", clean_of_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
