"""Per-key running state over rows in arrival order, emitted for every row.

These are the batch forms of keyed-state jobs: previous value, running sum,
running average, a retract/add changelog, first-seen lookups, a last-write
fold and a running top-k.  All but the top-k are built-in window and
aggregate expressions over the bucketed scans in :mod:`sluice.operators.scan`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from sluice.operators.scan import BUCKET, Running, add_bucket, running


def previous_value(df: DataFrame, key: str, arrival: str, value: str, name: str = "prev",
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row in arrival order."""
    return running(df, [key], [arrival],
                   [Running(name, "last", F.col(value), inclusive=False)], rows_per_bucket)


def jump_flags(df: DataFrame, key: str, arrival: str, value: str, threshold: int,
               rows_per_bucket: int | None = None) -> DataFrame:
    """Rows with non-null ``value`` plus ``prev_vc`` and ``alert``: the value
    moved by more than ``threshold`` since the key's previous row.  A key's
    first row never alerts."""
    rows = df.where(F.col(value).isNotNull())
    marked = previous_value(rows, key, arrival, value, "prev_vc", rows_per_bucket)
    alert = F.coalesce(F.abs(F.col(value).cast("long") - F.col("prev_vc")) > threshold, F.lit(False))
    return marked.withColumn("alert", alert)


def running_totals(df: DataFrame, key: str, arrival: str, value: str,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Rows with non-null ``value`` plus ``run_sum`` (bigint) and ``run_rows``
    over the key's rows up to and including each row."""
    rows = df.where(F.col(value).isNotNull())
    return running(rows, [key], [arrival],
                   [Running("run_sum", "sum", F.col(value).cast("long")),
                    Running("run_rows", "count", F.lit(1))], rows_per_bucket)


def retract_changelog(df: DataFrame, key: str, arrival: str, value: str,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Changelog of a running sum: the first row adds its sum; a row that
    changes the sum retracts the old result and adds the new one; a row that
    leaves it unchanged emits nothing.  Columns: key, arrival, ``is_add``,
    ``vc_sum``."""
    totals = running_totals(df, key, arrival, value, rows_per_bucket)
    s, v = F.col("run_sum"), F.col(value).cast("long")
    change = F.struct(F.lit(True).alias("is_add"), s.alias("vc_sum"))
    retract = F.struct(F.lit(False).alias("is_add"), (s - v).alias("vc_sum"))
    changes = (F.when(F.col("run_rows") == 1, F.array(change))
               .when(v != 0, F.array(retract, change))
               .otherwise(F.array().cast("array<struct<is_add:boolean,vc_sum:bigint>>")))
    return totals.select(key, arrival, F.inline(changes))


def first_seen(df: DataFrame, keys: list[str], arrival: str, carry: list[str]) -> DataFrame:
    """For every row, the ``carry`` columns of its key's row with the lowest
    ``arrival``, prefixed ``first_``.  Null key parts match each other.

    The first rows come from grouped ``min``/``min_by`` on fixed-width
    columns (hash aggregation, partially aggregated before the shuffle) and
    are joined back; adaptive execution splits a hot key's partition on the
    big side.
    """
    firsts = df.groupBy(*keys).agg(
        F.min(arrival).alias(f"first_{arrival}"),
        *[F.min_by(c, arrival).alias(f"first_{c}") for c in carry])
    firsts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], f"first_{arrival}",
                           *[f"first_{c}" for c in carry])
    cond = [df[k].eqNullSafe(firsts[f"_k_{k}"]) for k in keys]
    joined = df.join(firsts, on=cond, how="inner")
    return joined.drop(*[f"_k_{k}" for k in keys])


def first_rows(df: DataFrame, keys: list[str], arrival: str, carry: list[str]) -> DataFrame:
    """One row per key: the key's row with the lowest ``arrival``."""
    return df.groupBy(*keys).agg(F.min(arrival).alias(arrival),
                                 *[F.min_by(c, arrival).alias(c) for c in carry])


def last_write_fold(df: DataFrame, key: str, arrival: str, time: str, value: str) -> DataFrame:
    """Per key: ``last_ts`` of the latest arrival, ``vc_sum`` of non-null
    values (bigint) and ``rows``."""
    return df.groupBy(key).agg(
        F.max_by(time, arrival).alias("last_ts"),
        F.sum(F.col(value).cast("long")).alias("vc_sum"),
        F.count(F.lit(1)).alias("rows"))


def latest_rows(df: DataFrame, key: str, arrival: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the highest ``arrival`` (last write wins); one
    ``max_by`` per column keeps the aggregation buffers fixed-width."""
    picked = df.groupBy(key).agg(*[F.max_by(c, arrival).alias(c) for c in columns if c != key])
    return picked.select(*columns)


def _top_k_carry(k: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_b")
        best: list[int] = []
        out = []
        for bucket, tops in zip(pdf["_b"], pdf["_top"]):
            out.append(list(best))
            best = sorted(best + [int(x) for x in tops], reverse=True)[:k]
        return pd.DataFrame({"_k": pdf["_k"].values, "_b": pdf["_b"].values, "_carry": out})
    return scan


def running_top_k(df: DataFrame, key: str, arrival: str, value: str, k: int,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """After each row with non-null ``value``, the key's ``k`` largest values
    so far, descending, equal values kept.

    Rows are cut into arrival buckets.  Inside a bucket the largest value so far is
    a running maximum; what a row cannot keep at one rank, the smaller of its value
    and the one held, it passes to the next.  The buckets' top values, at most ``k``
    for each, are merged into what later buckets start from.
    """
    rows = add_bucket(df.where(F.col(value).isNotNull()).select(key, arrival, value),
                      [arrival], rows_per_bucket)
    ranked = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(F.col(value).desc())))
    tops = (ranked.where(F.col("_r") <= k).groupBy(key, BUCKET)
            .agg(F.collect_list(value).alias("_top"))
            .select(F.col(key).alias("_k"), F.col(BUCKET).alias("_b"), "_top"))
    key_type, value_type = (df.schema[c].dataType.simpleString() for c in (key, value))
    carry = tops.groupBy("_k").applyInPandas(
        _top_k_carry(k), f"_k {key_type}, _b long, _carry array<{value_type}>")

    part = Window.partitionBy(key, BUCKET).orderBy(arrival)
    so_far, before = (part.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    scanned = rows.withColumn("_passed", F.col(value))
    for rank in range(k):
        scanned = scanned.select("*", F.max("_passed").over(so_far).alias(f"_top{rank}"),
                                 F.max("_passed").over(before).alias("_held"))
        passed = F.when(F.col("_held").isNotNull(), F.least("_held", "_passed"))
        scanned = scanned.withColumn("_passed", passed).drop("_held")
    joined = scanned.join(carry, (F.col(key) == F.col("_k")) & (F.col(BUCKET) == F.col("_b")))
    known = F.filter(F.concat("_carry", F.array(*[f"_top{rank}" for rank in range(k)])), lambda v: v.isNotNull())
    return joined.select(arrival, key, F.slice(F.sort_array(known, asc=False), 1, k).alias("topk"))


def top_k_per_key(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Per key, the ``k`` largest non-null values counted with repetition and
    ranked 1..k (equal values take consecutive ranks).  The rank filter is a
    window group limit, so each map task forwards at most ``k`` rows per key."""
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn("rnk", F.row_number().over(w))
    return ranked.where(F.col("rnk") <= k).select(key, value, "rnk")
