"""Bounded samples of labelled documents for training on the Spark driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """About ``per_class`` documents at most of each class, chosen by a hash of
    their ids: ``text``, ``label`` (0 or 1) and ``weight``, the labelled documents
    that each one stands for.  Rows without an id, a text or a label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    place = F.xxhash64("doc_id", F.lit("sample")) / 2.0**64 + 0.5
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col("label") == value) & (place * size < per_class))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(known.where(chosen)), "doc_id").select("text", "label").toPandas()
    rows = rows.drop_duplicates().sort_values(["text", "label"], ignore_index=True)
    counts = rows["label"].value_counts()
    rows["weight"] = rows["label"].map(lambda v: sizes[v] / counts[v]).astype(float)
    return rows


def held_out(modulus: int, remainder: int):
    """Whether a document's ``doc_id`` belongs to the fold that is kept from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
    return F.coalesce(fold == remainder, F.lit(False))
