"""Prepare a folder of documents for training a language model: from all documents to encoded text.

Each stage gets the documents that the one before it kept, and returns them with the same columns; the last one
adds the encoded text. `run` writes every stage's result to the session's shared working folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import decontaminate, language_id, near_duplicates, quality, segmentations
from cohortspark.llm.batches import stored
from cohortspark.operators.lookups import broadcast_bounded


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit none of the languages the documents are labelled with. Where no document
    is labelled there is nothing to tell them by, and all stay."""
    models = language_id.train(docs)
    if models is None:
        return docs
    found = language_id.predict(docs, models, keep=docs.columns, unpacked=False)
    return found.where(~F.col("rejected")).select("kept.*")


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are mostly marks, repeats, capitals or fragments."""
    found = quality.predict(docs, quality.train(docs), keep=docs.columns, unpacked=False)
    return found.where(~F.col("rejected")).select("kept.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words agree to at least 80 in 100."""
    groups = stored(near_duplicates.group_near_duplicates(docs), "pipeline")
    extra = stored(groups.where(~F.col("kept")).select("doc_id").distinct(), "pipeline")
    left = docs.join(broadcast_bounded(extra), "doc_id", "left_anti").select(*docs.columns)
    # Rows that repeat a document's id are copies of it; most tables have none.
    again = stored(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "pipeline")
    if again.isEmpty():
        return left
    first = left.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(first)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = decontaminate.find_passages(decontaminate.build_index(docs), benchmark).where(F.size("hits") > 0)
    kind = docs.schema["doc_id"].dataType.simpleString()
    hit = "hit" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    found = stored(hits.select(F.col("id").cast(kind).alias(hit)).distinct(), "pipeline")
    left = docs.join(found, F.col("doc_id") == F.col(hit), "left_anti")
    if found.where(F.col(hit).isNull()).isEmpty():
        return left
    # Documents without an id can't be told apart by it; they are searched again, each by its text.
    unnamed = docs.where("doc_id is null").withColumn(hit, F.sha2("text", 256))
    again = decontaminate.find_passages(decontaminate.build_index(unnamed, hit), benchmark).where(F.size("hits") > 0)
    clean = unnamed.join(stored(again.select(F.col("id").alias(hit)).distinct(), "pipeline"), hit, "left_anti")
    return left.where("doc_id is not null").unionByName(clean.select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add two different segmentations of each text into subwords, as column `samples`."""
    if "samples" in docs.columns:
        raise ValueError("the documents have a column 'samples' already, the name of the encoded texts")
    return segmentations.sample_segmentations(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline", row_group_mb=128)
    return docs
