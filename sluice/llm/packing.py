"""Packing of documents into training sequences by concatenation and cutting.

The first pass encodes every document once, in the order of the input's
partitions, and notes how many tokens each partition holds.  Prefix sums over
these few totals place every document in one endless row of tokens.  The
second pass cuts that row into windows of equal length; only the last one is
not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tokens import worker_encoder
from sluice.session import cut_lineage

_ENCODED = "doc_id long, part long, first long, tokens long, ids binary"


def id_bytes(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Token ids of every document (little-endian, 4 bytes each) with ``end_id``
    behind them, the number of its partition, and the tokens before it there."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path, id_bytes)
        part, first, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        for batch in batches:
            ids = [b"".join(encoder.encode(t)) + end if t else end for t in batch["text"]]
            tokens = pd.Series([len(x) // 4 for x in ids], dtype="int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "part": part,
                                "first": first + tokens.cumsum() - tokens, "tokens": tokens, "ids": ids})
            first += int(tokens.sum())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, _ENCODED)


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    One row per piece: where it starts in its document and how many tokens it
    has, its ``ids``, the document's tokens (with the end token), and the
    sequence and place that hold it.  A null or empty text is its end token
    alone; an empty table gives no rows.
    """
    encoded = cut_lineage(encode_documents(docs, tokenizer_path, end_id), "token-ids")
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per input partition, summed in one task and sent to all.
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    at, tokens = F.col("at"), F.col("tokens")
    placed = encoded.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("first"))
    last = at + tokens - 1

    def piece(k):
        start = F.greatest(k * length - at, F.lit(0))
        size = F.least((k + 1) * length - at, tokens) - start
        return F.struct(start.alias("start"), size.alias("length"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
                        k.alias("sequence_id"), (at + start - k * length).alias("offset"))

    windows = F.sequence(F.floor(at / length), F.floor(last / length))
    return (placed.select("doc_id", tokens.alias("doc_tokens"),
                          F.explode(F.transform(windows, piece)).alias("piece"))
            .select("doc_id", "piece.*", "doc_tokens"))
