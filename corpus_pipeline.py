"""From raw documents to packed training sequences.

Each stage takes the documents the stage before it kept and returns those it
keeps, with the columns of ``documents``; the last one returns the packed pieces.
Copies are decided row by row, so rows without an id or with a repeated one count
like any other.
``run`` writes every stage to the shared work folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm import bin_packing, exact_dedup, near_dedup, quality, secret_scan
from matchtally.llm.common import read, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, taught by the ``labels`` table, rejects."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a ``row_key`` that no other row has."""
    return staged(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def _first_of_each(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The row of each group that comes first by ``order``, then by id, without its key; ``groups`` has ``row_key, group``."""
    rank = F.struct(*order, F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    ranked = docs.select("row_key", rank.alias("rank")).join(groups, "row_key")
    kept = ranked.groupBy("group").agg(F.min("rank").alias("rank")).select("rank.row_key")
    return docs.join(kept, "row_key", "left_semi").drop("row_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the longest original, then the smallest id."""
    docs = _keyed(docs)
    groups = exact_dedup.exact_copies(docs, "row_key").select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group"))
    return _first_of_each(docs, groups, (-F.length(F.coalesce("text", F.lit("")))).alias("shortness"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id."""
    docs = _keyed(docs)
    groups = near_dedup.near_copies(docs, "row_key").select(F.col("doc_id").alias("row_key"), F.col("class_id").alias("group"))
    return _first_of_each(docs, groups)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets within the texts; every document stays."""
    return secret_scan.redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return bin_packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
