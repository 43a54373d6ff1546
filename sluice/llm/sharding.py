"""Dealing documents into shards that all have the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and numbered; a row's
number divided by its source's size is its fractional rank.  In the order of
these ranks every stretch holds each source in proportion, so the shards are
equal cuts of that order.

Numbers over a whole table come from counts per bucket, prefix sums over these
counts, and row numbers inside the buckets.  Rows and buckets are both about the
square root of the table, so neither a large source nor the sums fill a task.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import cut_lineage


def mixed_shards(docs: DataFrame, shards: int = 8, by: str = "source", seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text
    and one for its end), ``text_crc32``, ``shard`` and ``slot``, the place in the
    shard, gapless from 0.

    Shards differ by one row at most.  Rows without a source form a source of
    their own, a null text counts as empty, and repeated rows stay apart.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", F.to_json(F.struct(F.col(by).alias("of"))).alias("stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("h", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shard-rows")
    n = rows.count()
    buckets = isqrt(n) + 1
    ties = "h", "doc_id", "text_crc32", "size"

    def bucket(fraction):
        return F.least(F.floor(fraction * buckets), F.lit(buckets - 1))

    rows = rows.withColumn("bucket", bucket(F.col("h") / F.lit(2.0**64) + 0.5))
    sizes = rows.groupBy("stratum", "bucket").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("stratum")
    sizes = sizes.select("stratum", "bucket", F.sum("n").over(whole).alias("total"),
                         (F.sum("n").over(whole.orderBy("bucket")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy(*ties))
    ranked = rows.join(sizes, ["stratum", "bucket"]).withColumn("rank", (F.col("before") + number - 0.5) / F.col("total"))
    ranked = cut_lineage(ranked.select("rank", *ties, bucket(F.col("rank")).alias("bucket")), "shard-ranks")

    sizes = ranked.groupBy("bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("rank", *ties))
    placed = ranked.join(sizes, "bucket").withColumn("position", F.col("before") + number - 1)
    return placed.withColumn("shard", F.expr(f"position * {shards} div {max(n, 1)}").cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"position - (shard * {n}L + {shards - 1}) div {shards}").alias("slot"))
