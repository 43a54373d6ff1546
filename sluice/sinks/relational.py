"""Relational database tables: append and insert-or-update by key.

Appends use Spark's JDBC writer.  Upserts take a payload with one row per
key (the last write, as built in :mod:`sluice.plans.publish`) and run one
insert-or-update statement per batch through a DB-API connection opened on
each executor; replaying the same rows leaves the same table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from sluice.sinks.batched import deliver


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000) -> None:
    """Append every row to ``table`` through JDBC, ``batch_size`` rows per
    round trip.  Connection settings come in ``url`` and ``properties``."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)



def upsert_statement(table: str, columns: list[str], key: str, dialect: str = "sqlite") -> str:
    """Insert-or-update statement with ``?`` placeholders for ``columns``."""
    cols = ", ".join(columns)
    marks = ", ".join("?" for _ in columns)
    updates = ", ".join(f"{c} = excluded.{c}" for c in columns if c != key)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in columns if c != key)
        return f"INSERT INTO {table} ({cols}) VALUES ({marks.replace('?', '%s')}) ON DUPLICATE KEY UPDATE {updates}"
    return f"INSERT INTO {table} ({cols}) VALUES ({marks}) ON CONFLICT ({key}) DO UPDATE SET {updates}"


def upsert_rows(df: DataFrame, connect: Callable[[], object], table: str, key: str,
                columns: list[str], dialect: str = "sqlite", batch_size: int = 5,
                flush_seconds: float = 5.0) -> None:
    """Insert-or-update ``df`` (one row per key) into ``table``, flushing
    every ``batch_size`` rows or ``flush_seconds``, committing each batch."""
    statement = upsert_statement(table, columns, key, dialect)

    def send(conn, batch):
        cur = conn.cursor()
        cur.executemany(statement, batch)
        conn.commit()

    deliver(df.select(*columns), connect, send, batch_size, flush_seconds)
