"""Key-value stores and search indexes.

The store client is any object with ``set(key, value)`` or
``hset(name, field, value)`` (and optionally ``pipeline()`` returning one
with ``execute()``); the index client has ``bulk(lines)``.  Both overwrite by
key, so replaying a batch is harmless.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import DataFrame

from sluice.sinks.batched import deliver


def _pipelined(client, apply):
    pipe = client.pipeline() if hasattr(client, "pipeline") else None
    target = pipe if pipe is not None else client
    apply(target)
    if pipe is not None:
        pipe.execute()


def write_kv(df: DataFrame, open_client: Callable[[], object], batch_size: int = 500) -> None:
    """``SET key value`` for each ``(key, value)`` row."""
    def send(client, batch):
        _pipelined(client, lambda c: [c.set(k, v) for k, v in batch])
    deliver(df.select("key", "value"), open_client, send, batch_size)


def write_hash(df: DataFrame, open_client: Callable[[], object], batch_size: int = 500) -> None:
    """``HSET hash_name field value`` for each row."""
    def send(client, batch):
        _pipelined(client, lambda c: [c.hset(n, f, v) for n, f, v in batch])
    deliver(df.select("hash_name", "field", "value"), open_client, send, batch_size)


def bulk_lines(index: str, doc_id: str, document: str) -> list[str]:
    """The two lines of a bulk ``index`` action."""
    return [json.dumps({"index": {"_index": index, "_id": doc_id}}, separators=(",", ":")), document]


def write_index(df: DataFrame, open_client: Callable[[], object], bulk_size: int = 2) -> None:
    """Index ``(index_name, doc_id, document)`` rows in bulk requests of
    ``bulk_size`` documents; the same id overwrites."""
    def send(client, batch):
        lines = [line for n, i, d in batch for line in bulk_lines(n, i, d)]
        client.bulk("\n".join(lines) + "\n")
    deliver(df.select("index_name", "doc_id", "document"), open_client, send, bulk_size)
