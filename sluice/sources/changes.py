"""Database change records (``op``, ``before``, ``after``, ``position``,
``topic`` = ``server.database.table``): snapshot-then-changes selection,
flat JSON records, and the current table contents."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, functions as F

#: Change operation codes and their names.
OPERATIONS = {"r": "read", "c": "create", "u": "update", "d": "delete"}


def with_table_names(changes: DataFrame) -> DataFrame:
    """Add ``database`` and ``table_name``: parts 1 and 2 (from 0) of the
    dotted topic."""
    parts = F.split(F.col("topic"), "\\.", -1)
    return changes.withColumn("database", F.get(parts, 1)).withColumn("table_name", F.get(parts, 2))


def row_image() -> F.Column:
    """The row a change is about: the after image, or the before image for
    deletes."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def snapshot_then_changes(changes: DataFrame, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """Snapshot records of the listed ``(database, table)`` pairs, then only
    their changes positioned after the table's snapshot.  Exact copies appear
    once.  The per-table snapshot positions have at most one row per listed
    table, so they are broadcast."""
    tables = list(tables)
    named = with_table_names(changes)
    listed = F.lit(False)
    for db, table in tables:
        listed = listed | ((F.col("database") == db) & (F.col("table_name") == table))
    rows = named.where(listed).select(
        "position", "topic", "op", "before", "after", "ts_ms", "database", "table_name").distinct()
    snapshots = (rows.where(F.col("op") == "r").groupBy("database", "table_name")
                 .agg(F.max("position").alias("_snapshot_at")))
    joined = rows.join(F.broadcast(snapshots), ["database", "table_name"], "left")
    keep = (F.col("op") == "r") | F.col("_snapshot_at").isNull() | (F.col("position") > F.col("_snapshot_at"))
    return joined.where(keep).select("position", "database", "table_name", "op",
                                     row_image().getField("id").alias("id"), "before", "after")


def flatten_changes(changes: DataFrame) -> DataFrame:
    """One flat record per change: ``position``, ``operation`` (read, create,
    update, delete), ``database``, ``table_name`` and ``data``, the row image
    as JSON text with null fields left out."""
    op = F.col("op")
    operation = F.lit(None).cast("string")
    for code, name in reversed(list(OPERATIONS.items())):
        operation = F.when(op == code, F.lit(name)).otherwise(operation)
    return with_table_names(changes).select(
        "position", operation.alias("operation"), "database", "table_name",
        F.to_json(row_image()).alias("data"))


def current_rows(changes: DataFrame) -> DataFrame:
    """Current contents of the replicated tables: per ``(database,
    table_name, id)``, the change with the highest position decides; a delete
    removes the key.  Replayed copies change nothing.  ``max_by`` on
    fixed-width columns is hash-aggregated and partially combined before the
    shuffle, so a very busy key costs no more than the others."""
    named = with_table_names(changes).withColumn("id", row_image().getField("id"))
    deleted = F.when(F.col("op") == "d", 1).otherwise(0)
    last = named.groupBy("database", "table_name", "id").agg(
        F.max("position").alias("position"), F.max_by(deleted, "position").alias("_deleted"),
        F.max_by(F.col("after.ts"), "position").alias("ts"), F.max_by(F.col("after.vc"), "position").alias("vc"))
    return last.where(F.col("_deleted") == 0).select("database", "table_name", "id", "ts", "vc", "position")
