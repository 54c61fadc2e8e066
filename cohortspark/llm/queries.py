"""The corpus operators applied to whole tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (alignment, cover_trees, decontaminate, language_id, near_duplicates, quality, reputation,
               segmentations, sharding, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words do."""
    index = decontaminate.build_index(_table(spark, root, "documents"))
    return decontaminate.summarize(decontaminate.find_passages(index, _table(spark, root, "benchmark")))


SHARDS = 16


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its place there, with the shard it would have after adding one."""
    text = F.coalesce("text", F.lit(""))
    key, equal = F.col("doc_id"), [1.0] * (SHARDS + 1)
    records = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(key, equal[1:]).alias("shard"),
        sharding.shard_of(key, equal).alias("grown_shard"))
    return sharding.number_slots(records).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


URL_RULES = (reputation.Rule("block", "net"), reputation.Rule("allow", "example.net", "/en/"),
             reputation.Rule("block", "example.com", "/de/"), reputation.Rule("allow", "org", "/fr/"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by the list of rules or its host's reputation. The number in a page's path
    is that of the document made from it, whose quality label is the page's outcome."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    number = F.regexp_extract(reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    made = pages.select(reputation.host_of(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    labels = _table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    return reputation.judge(pages, made.join(labels, "doc_id"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"))
    models = language_id.train(documents.where(~F.coalesce("held_out", F.lit(True))))
    return language_id.predict(documents, models, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", F.col("lang").alias("lang_pred"), "score", "bits", "rejected")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, by runs of two words."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"), size=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return cover_trees.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the votes of simple labellers on all documents."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return quality.predict(documents, quality.train(documents), keep=["doc_id"])


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two different segmentations of every document into subwords."""
    return segmentations.sample_segmentations(_table(spark, root, "documents").select("doc_id", "text"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the four strongest components of all distinct ones, each scaled to variance 1."""
    vectors = _table(spark, root, "embeddings")
    model = whitening.fit(vectors)
    learned = [[], 0, None] if model is None else [model.explained.tolist(), model.count, model.error]
    explained = F.lit(learned[0]).cast("array<double>")
    return whitening.whiten(vectors, model, keep=["vec_id"]).select("kept.*", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(learned[1]).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"), explained[F.col("at")].alias("explained"), F.lit(learned[2]).cast("double").alias("identity_error"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how usual their links are."""
    return alignment.align_corpus(_table(spark, root, "documents"))
