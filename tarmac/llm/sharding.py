"""Splits documents into shards of limited size by extendible hashing.

A directory maps prefixes of a document's hash to shards. A shard that would exceed the limit is
split on the next bit, and only that one, so shards stay few and every other document keeps its
place. Only built-in Spark functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookup import broadcast_if_small
from tarmac.sources.workspace import scratch_dir, shared_dir

SHARD_BYTES = 64 << 20
# Bits counted in one pass: a pass sees the sizes of at most 2 ** STEP parts of each bucket.
STEP = 16


def _place(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Adds ``shard`` to rows with ``n_bytes`` and the 64-bit hashes ``high`` and ``low``."""
    placed, pending = [], rows.withColumn("prefix", F.lit(""))
    for step in range(128 // STEP):
        word = "high" if step * STEP < 64 else "low"
        part = F.expr(f"cast(shiftrightunsigned({word}, {64 - STEP - step * STEP % 64}) & {(1 << STEP) - 1} as int)")
        pending = pending.withColumn("part", part)
        cells = pending.groupBy("prefix", "part").agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n"))
        # Sizes of all buckets on the way from this step's first bit to its last.
        ways = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEP))).alias("depth")).withColumn(
            "bucket", F.expr(f"shiftright(part, {STEP} - depth)")
        )
        buckets = ways.groupBy("prefix", "depth", "bucket").agg(F.sum("n_bytes").alias("total"), F.sum("n").alias("rows"))
        fits = (F.col("total") <= max_bytes) | (F.col("rows") == 1)
        directory = (
            ways.join(buckets, ["prefix", "depth", "bucket"])
            .groupBy("prefix", "part")
            .agg(F.min(F.when(fits, F.col("depth"))).alias("depth"))
            .select(
                "prefix",
                "part",
                F.lpad(F.conv(F.col("part").cast("string"), 10, 2), STEP, "0").alias("bits"),
                "depth",
            )
            .checkpoint()
        )
        full = directory.where("depth is null").isEmpty()
        small, _ = broadcast_if_small(directory)
        found = pending.join(small, ["prefix", "part"])
        shard = F.concat("prefix", F.expr("substring(bits, 1, depth)"))
        placed.append(found.where("depth is not null").withColumn("shard", shard).drop("prefix", "part", "bits", "depth"))
        if full:
            break
        pending = found.where("depth is null").withColumn("prefix", F.concat("prefix", "bits")).drop("part", "bits", "depth")
    whole = placed[0]
    for part in placed[1:]:
        whole = whole.unionByName(part)
    return whole


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and size of each document with its hashes; the second tells exact copies apart."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id", "text").alias("high"),
        F.xxhash64(F.monotonically_increasing_id()).alias("low"),
    )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shard of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``shard``, a string of hash bits, empty
    if one shard holds everything. No shard's texts exceed ``max_bytes``, except for a single
    document that does so itself. A missing text has no bytes.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    path = scratch_dir(spark, "shard-keys")
    _keyed(docs).write.parquet(path)  # written once, so that every pass sees the same hashes
    return _place(spark.read.parquet(path), max_bytes).select("doc_id", "n_bytes", "shard")


def run_document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of the whole ``documents`` table."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
