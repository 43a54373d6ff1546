"""Batched delivery from executors to an external client.

Every task opens one client from a factory, sends rows in batches of a set
size (and, for long-lived streams, at least every ``flush_seconds``), and
closes the client in a ``finally``.  Writers built on it are idempotent when
the target overwrites by key, so a retried task or a replayed batch leaves
the same result.
"""

from __future__ import annotations

import time
from typing import Callable, Iterable

from pyspark.sql import DataFrame


def deliver(df: DataFrame, open_client: Callable[[], object],
            send: Callable[[object, list], None], batch_size: int = 500,
            flush_seconds: float | None = None,
            close: Callable[[object], None] | None = None) -> None:
    """Send ``df``'s rows (as tuples) with ``send(client, batch)`` from each task."""
    def run(rows: Iterable) -> None:
        client = open_client()
        try:
            batch, started = [], time.monotonic()
            for row in rows:
                batch.append(tuple(row))
                due = flush_seconds is not None and time.monotonic() - started >= flush_seconds
                if len(batch) >= batch_size or due:
                    send(client, batch)
                    batch, started = [], time.monotonic()
            if batch:
                send(client, batch)
        finally:
            if close is not None:
                close(client)
            elif hasattr(client, "close"):
                client.close()
    df.foreachPartition(run)
