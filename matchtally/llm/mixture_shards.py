"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within each source and numbered. A row's place divided
by its source's size is its fractional rank; sorted by it, every stretch of the corpus
holds each source in proportion. The sorted rows are cut into shards whose row counts
differ by at most one, and a row's slot is its place within its shard. Each source starts
at its own hashed phase, so sources of one or two rows spread over all shards too.

Everything is DataFrame code. Only ids, sizes and checksums are sorted, never texts, and
both sorts are global, so a source with most of the rows takes as many tasks as its share.

* a null source is a source of its own; null ids and texts are ordinary values;
* an empty text has size 1, a null text too;
* equal rows are interchangeable, so repeated rows may swap their slots;
* an empty table gives no rows; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import placed, read, staged
from matchtally.operators.sequence import scan

SHARDS = 8
SEED = 20260301
# A source's phase is one of this many steps of a row.
PHASES = 1_000_003


def mixture_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, source, size, text_crc32, shard, slot`` and the columns in ``carry``."""
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *carry)
    rows = staged(slim.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shard-rows")
    total = max(rows.count(), 1)
    ties = ["shuffled", "doc_id", "text_crc32", "size"]
    phase = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(PHASES)) / F.lit(PHASES)
    ranked = placed(rows, "source", ties).withColumn("fraction", (F.col("place") + phase) / F.col("members"))
    mixed = scan(ranked, ["fraction", *ties, "source"], carry=[], position="_at").withColumn("_at", F.col("_at") - 1)
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return mixed.withColumn("shard", F.expr(f"_at * {shards} div {total}")).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("_at") - first).alias("slot"), *carry)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write whole documents to ``path``, one folder per shard, each shard's files in slot order."""
    keyed = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "shard-documents")
    places = mixture_shards(keyed, shards, seed, ("_row",)).select("_row", "shard", "slot")
    ordered = keyed.join(places, "_row").drop("_row").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def run_mixture_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of ``documents`` with equal row counts and the same mixture of sources."""
    out = mixture_shards(read(spark, root, "documents"))
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
