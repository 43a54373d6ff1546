"""Compare a job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb

TABLES = ["user_behavior", "sensor_readings", "sensor_lines", "text_lines", "order_events", "receipts",
          "login_events", "marketing_events", "sensor_changes", "topic_messages"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
