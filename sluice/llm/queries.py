"""The operators with production parameters, each over the whole of its table.

Every function takes a session and the folder of the tables.  Tokenizer files
lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (byte_repeats, decontamination, line_rules, packing, quality, sharding, similarity, substrings, tokens,
                        toxicity, urls)
from sluice.llm.samples import held_out

#: Explicit decisions about addresses: a host with its subdomains, and the start of the path.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, to find those that exceed a model's context."""
    return tokens.count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def page_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to admit, by address alone."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's quality rules and whether to keep it."""
    return line_rules.judge_lines(table(spark, folder, "documents")).drop("cleaned")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with the corpus's mixture of sources."""
    dealt = sharding.mixed_shards(table(spark, folder, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one; a third of the ids never trains."""
    docs, kept_out = table(spark, folder, "documents"), held_out(3, 1)
    model = quality.train_quality(docs, table(spark, folder, "labels").where(~kept_out))
    scored = docs.select("doc_id", kept_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the ids never trains."""
    docs, kept_out = table(spark, folder, "documents"), held_out(4, 2)
    field = toxicity.train_toxicity(docs, table(spark, folder, "labels").where(~kept_out))
    scored = docs.select("doc_id", kept_out.alias("held_out"), toxicity.toxicity(F.col("text"), field).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"))


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others,
    and how many near copies each has itself."""
    return similarity.alike_groups(table(spark, folder, "documents")).drop("text_hash", "set_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    left = substrings.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), line_rules.SPACES, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the bytes that earlier documents have."""
    left = byte_repeats.remove_byte_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
