"""Time windows, event-time watermarks with late-data rules, sessions and
count windows, computed on bounded inputs so that batch results are exact and
do not depend on how the rows are partitioned.

Event-time rules follow a periodic watermark: when a row arrives, the
watermark is the largest event time among rows that arrived before it, minus
the allowed disorder.  A row belongs to a window ``[start, end)`` unless the
watermark has already passed ``end - 1 ms`` plus the allowed lateness; rows
that arrive after that are dropped as late.
"""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.operators.scan import ORDINALS_PER_BUCKET, Running, flagged_runs, row_index, running

WM = "wm"
WINDOW_START = "_w_start"
WINDOW_END = "_w_end"


def with_watermark(df: DataFrame, arrival: str, event_ms: str, delay_ms: int,
                   name: str = WM, rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``event_ms`` among rows with a smaller
    ``arrival`` number, minus ``delay_ms`` (null for the first row).  One
    global scan, spread over arrival-order buckets."""
    scanned = running(df, [], [arrival],
                      [Running("_max_before", "max", F.col(event_ms), inclusive=False)],
                      rows_per_bucket)
    return scanned.withColumn(name, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def window_starts(t: Column, size: int, slide: int | None = None) -> Column:
    """Array of the starts of every epoch-aligned window ``[s, s + size)``
    holding ``t``; ``slide`` defaults to ``size`` (tumbling)."""
    slide = slide or size
    last = t - F.pmod(t, F.lit(slide))
    count = -(-size // slide)
    first = last - F.lit((count - 1) * slide)
    starts = F.sequence(first, last, F.lit(slide).cast("bigint"))
    return F.filter(starts, lambda s: s + F.lit(size) > t)


def assign_windows(df: DataFrame, t: str, size: int, slide: int | None = None) -> DataFrame:
    """One row per (row, window holding it) with ``_w_start``/``_w_end``."""
    if slide in (None, size):  # one window each
        start = F.col(t).cast("bigint") - F.pmod(F.col(t).cast("bigint"), F.lit(size))
        return (df.where(F.col(t).isNotNull()).withColumn(WINDOW_START, start)
                .withColumn(WINDOW_END, F.col(WINDOW_START) + F.lit(size)))
    return (df.withColumn(WINDOW_START, F.explode(window_starts(F.col(t).cast("bigint"), size, slide)))
              .withColumn(WINDOW_END, F.col(WINDOW_START) + F.lit(size)))


def counted_rows(df: DataFrame, arrival: str, event_ms: str, size_ms: int,
                 slide_ms: int | None = None, delay_ms: int = 0, lateness_ms: int = 0,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Rows paired with each event-time window that still accepts them.

    A row counts in a window unless the watermark at its arrival is at or past
    ``end - 1 ms + lateness_ms``.  A row may count in one sliding window and
    be dropped from another.
    """
    marked = with_watermark(df, arrival, event_ms, delay_ms, rows_per_bucket=rows_per_bucket)
    windows = assign_windows(marked, event_ms, size_ms, slide_ms)
    keep = F.col(WM).isNull() | (F.col(WM) < F.col(WINDOW_END) - F.lit(1) + F.lit(lateness_ms))
    return windows.where(keep)


def late_status(wm: Column, end_ms: Column, lateness_ms: int) -> Column:
    """'on_time', 'late' (counted, updates the window) or 'dropped'."""
    deadline = end_ms - F.lit(1)
    return (F.when(wm.isNull() | (wm < deadline), F.lit("on_time"))
            .when(wm < deadline + F.lit(lateness_ms), F.lit("late"))
            .otherwise(F.lit("dropped")))


def ms_window_columns() -> list[Column]:
    """``window_start``/``window_end`` timestamps from the millisecond bounds."""
    return [F.timestamp_millis(F.col(WINDOW_START)).alias("window_start"),
            F.timestamp_millis(F.col(WINDOW_END)).alias("window_end")]


def sessions(df: DataFrame, keys: Sequence[str], t: str, gap: Column, tiebreak: str,
             rows_per_bucket: int | None = None) -> DataFrame:
    """Gap sessions per key over the numeric time ``t``.

    Rows sorted by ``(t, tiebreak)``; a session starts when ``t`` exceeds the
    previous row's by more than ``gap`` (same unit), so rows exactly one gap
    apart stay together.  One row per session: keys, ``start`` (first ``t``),
    ``end`` (last ``t`` plus the gap) and ``cnt``.
    """
    order = [t, tiebreak]
    rows = df.withColumn("_gap", gap)
    value = F.struct(F.col(t).alias("t"), F.col("_gap").alias("gap"))
    new_session = lambda prev, cur: F.when(prev.isNull() | (cur["t"] - prev["t"] > cur["gap"]), 1).otherwise(0)
    numbered = flagged_runs(rows, keys, order, value, new_session, "_session", rows_per_bucket)
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min(t).alias("start"), (F.max(t) + F.max("_gap")).alias("end"),
                 F.count(F.lit(1)).alias("cnt"))
            .drop("_session"))


def count_windows_tumbling(df: DataFrame, keys: Sequence[str], arrival: str, size: int,
                           value: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, consecutive groups of ``size`` rows in ``arrival`` order; an
    unfinished last group never fires.  One row per full group: keys,
    ``window_no``, ``first_seq``, ``last_seq`` and ``vc_sum``."""
    numbered = row_index(df, keys, [arrival], "_rn", rows_per_bucket)
    grouped = (numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size).cast("long") + 1)
               .groupBy(*keys, "window_no")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min(arrival).alias("first_seq"),
                    F.max(arrival).alias("last_seq"), F.sum(value).cast("long").alias("vc_sum")))
    return grouped.where(F.col("_rows") == size).drop("_rows")


def count_windows_sliding(df: DataFrame, keys: Sequence[str], arrival: str, size: int,
                          slide: int, value: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, at every ``slide``-th row, the last up to ``size`` rows.

    A key's rows are cut into stretches of equal length, each of which also gets the
    last ``size - 1`` rows before it.  So a row frame inside a stretch sees every
    window whole, and a hot key spreads over its stretches.  One row per firing:
    keys, ``seq`` of the firing row, ``rows`` and ``vc_sum``.
    """
    width = max(rows_per_bucket or ORDINALS_PER_BUCKET, size)
    numbered = row_index(df, keys, [arrival], "_rn", rows_per_bucket).select(*keys, arrival, value, "_rn")
    own = F.floor((F.col("_rn") - 1) / width)
    after = F.floor((F.col("_rn") + size - 2) / width)  # the stretch of the last window that holds the row
    bordered = numbered.withColumn("_own", own).withColumn("_stretch", F.explode(F.sequence(own, after)))
    frame = Window.partitionBy(*keys, "_stretch").orderBy("_rn").rowsBetween(1 - size, Window.currentRow)
    summed = bordered.select(*keys, F.col(arrival).alias("seq"), F.count(F.lit(1)).over(frame).alias("rows"),
                             F.sum(value).over(frame).cast("long").alias("vc_sum"), "_rn", "_own", "_stretch")
    return summed.where((F.col("_own") == F.col("_stretch")) & (F.col("_rn") % slide == 0)).drop("_rn", "_own", "_stretch")


def apply_per_window(windowed: DataFrame, group: Sequence[str], fields: Sequence[str],
                     fn: Callable[[tuple, list[dict]], dict], schema: str) -> DataFrame:
    """Call ``fn(group_values, rows)`` once per window with every row of the
    window (as dicts of ``fields``), in the manner of a window process
    function.  Rows are gathered per window by ``collect_list`` (a window is
    bounded by its time span), and whole batches of windows go through one
    pandas call, so there is no per-group round trip to Python.
    """
    gathered = windowed.groupBy(*group).agg(
        F.collect_list(F.struct(*[F.col(f) for f in fields])).alias("_rows"))
    out_cols = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys = list(zip(*[pdf[g] for g in group]))
            results = [fn(k, [dict(r) for r in rows]) for k, rows in zip(keys, pdf["_rows"])]
            yield pd.DataFrame(results, columns=out_cols)

    return gathered.mapInPandas(run, schema)
