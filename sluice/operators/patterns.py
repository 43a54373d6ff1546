"""Sequence patterns over ordered rows, on complete (bounded) inputs.

* ``order_timeouts``: a start event directly followed by an end event within a
  time limit, else a timeout (keyed, strict ``next``).
* ``failure_streaks``: every contiguous sub-run of at least two consecutive
  failures spanning less than a time bound (keyed, ``times(2+).consecutive``),
  found by a range join on time slots.
* ``adjacent_pairs``: directly neighbouring rows, in one global order, that
  both satisfy a condition (unkeyed ``next``).
* ``greedy_repeat_then``: one to three A rows followed directly by a B row,
  matched greedily (unkeyed).

Neighbours and row numbers come from bucketed scans, never from one window over
a key or over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.session import cut_lineage
from sluice.operators.scan import BUCKET, Running, add_bucket, next_row, row_index, running


def order_timeouts(events: DataFrame, key: str, time: str, arrival: str, kind: str,
                   start: str, end: str, limit: int, rows_per_bucket: int | None = None) -> DataFrame:
    """For each ``start`` row, look at the key's next row in ``(time, arrival)``
    order: an ``end`` row less than ``limit`` later is ``matched``; any other
    row less than ``limit`` later ends the attempt with no output; a next row
    ``limit`` or more later, or none, is a ``timeout``.  Columns: key,
    ``create_seq``, ``create_time``, ``pay_time``, ``status``."""
    rows = events.select(key, arrival, time, kind)
    following = F.struct(F.col(kind).alias("kind"), F.col(time).alias("time"))
    starts = next_row(rows, [key], [time, arrival], following, "_next", rows_per_bucket).where(F.col(kind) == start)
    nk, nt = F.col("_next.kind"), F.col("_next.time")
    gap = nt - F.col(time)
    status = (F.when(nt.isNull() | (gap >= limit), F.lit("timeout"))
              .when(nk == end, F.lit("matched")))
    return (starts.withColumn("status", status).where(F.col("status").isNotNull())
            .select(key, F.col(arrival).alias("create_seq"), F.col(time).alias("create_time"),
                    F.when(F.col("status") == "matched", nt).cast("long").alias("pay_time"),
                    "status"))


def failure_streaks(events: DataFrame, key: str, time: str, arrival: str, kind: str,
                    fail: str, within: int, min_rows: int = 2,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Every contiguous sub-run of at least ``min_rows`` consecutive ``fail``
    rows of one key (no other row of the key between them, in
    ``(time, arrival)`` order) whose last time minus first time is below
    ``within``.  Times are integers.  Columns: key, ``first_seq``,
    ``last_seq``, ``first_time``, ``last_time``, ``fails``.

    Row numbers and failure-run numbers come from one bucketed scan per key.
    Matching is a range join on time slots ``within`` wide: a row can only
    end a match started in its own slot or the one before, so each row is
    compared with its neighbours in time, never with a whole run.
    """
    fails = cut_lineage(_failure_runs(events, key, time, arrival, kind, fail, rows_per_bucket)).withColumn(
        "_slot", F.floor(F.col(time) / F.lit(within)).cast("long"))
    starts = fails.select(key, "_run", "_slot", F.col("_rn").alias("_i"),
                          F.col(arrival).alias("first_seq"), F.col(time).alias("first_time"))
    ends = fails.select(key, "_run", F.explode(F.array(F.col("_slot"), F.col("_slot") - 1)).alias("_slot"),
                        F.col("_rn").alias("_j"), F.col(arrival).alias("last_seq"),
                        F.col(time).alias("last_time"))
    pairs = starts.join(ends, [key, "_run", "_slot"]).where(
        (F.col("_j") - F.col("_i") + 1 >= min_rows)
        & (F.col("last_time") - F.col("first_time") < within))
    return pairs.select(key, "first_seq", "last_seq", "first_time", "last_time",
                        (F.col("_j") - F.col("_i") + 1).cast("long").alias("fails"))


def _failure_runs(events: DataFrame, key: str, time: str, arrival: str, kind: str, fail: str,
                  rows_per_bucket: int | None) -> DataFrame:
    """The ``fail`` rows with their run's number and their row number in the key."""
    marked = add_bucket(events.select(key, time, arrival, kind), [time, arrival], rows_per_bucket)
    scanned = running(marked, [key], [time, arrival],
                      [Running("_run", "sum", F.when(F.col(kind) == fail, 0).otherwise(1)),
                       Running("_rn", "count", F.lit(1))], bucket=BUCKET)
    return scanned.where(F.col(kind) == fail)


def failure_streak_counts(events: DataFrame, key: str, time: str, arrival: str, kind: str,
                          fail: str, within: int, rows_per_bucket: int | None = None) -> DataFrame:
    """Per key, the number of :func:`failure_streaks` of two rows or more
    (``matches``) with their first and last times, without building them.

    A streak is a pair of failures, so the failures of one time pair with each
    other and with those up to ``within`` before it, counted per time."""
    runs = _failure_runs(events, key, time, arrival, kind, fail, rows_per_bucket)
    times = runs.groupBy(key, "_run", time).agg(F.count("*").alias("n"))
    before = Window.partitionBy(key, "_run").orderBy(time).rangeBetween(1 - within, -1)
    n, earlier = F.col("n"), F.coalesce(F.sum("n").over(before), F.lit(0))
    counted = times.select(key, time, (F.expr("n * (n - 1) div 2") + n * earlier).alias("matches"),
                           F.coalesce(F.min(time).over(before), F.col(time)).alias("first_time"))
    return counted.where("matches > 0").groupBy(key).agg(
        F.sum("matches").alias("matches"), F.min("first_time").alias("first_time"), F.max(time).alias("last_time"))


def global_index(df: DataFrame, order: list[str], name: str,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` over the whole table, from a
    bucketed scan."""
    return row_index(df, [], order, name, rows_per_bucket)


def adjacent_pairs(df: DataFrame, order: list[str], condition: Column, carry: list[str],
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Pairs of neighbouring rows in ``order`` where both rows satisfy
    ``condition``; overlapping pairs are all reported.  Columns ``first_<c>``
    and ``second_<c>`` for each carried column."""
    rows = df.select(*set(order + carry), condition.alias("_hit"))
    paired = next_row(rows, [], order, F.struct("_hit", *carry), "_next", rows_per_bucket)
    return paired.where(F.col("_hit") & F.col("_next._hit")).select(
        *[F.col(c).alias(f"first_{c}") for c in carry], *[F.col(f"_next.{c}").alias(f"second_{c}") for c in carry])


def greedy_repeat_then(df: DataFrame, order: list[str], arrival: str, is_a: Column, is_b: Column,
                       max_repeat: int = 3, rows_per_bucket: int | None = None) -> DataFrame:
    """Matches of ``A{1,max_repeat}`` (other rows may lie between the As)
    followed directly by a B row, with greedy repetition.

    For each A row ``r`` whose next row ``n`` is a B row, and each ``j`` up to
    ``max_repeat`` with at least ``j`` A rows up to ``r``, the last ``j`` A rows
    up to ``r`` and ``n`` form a match, except when ``n`` is itself an A row
    and ``j < max_repeat`` (the greedy loop would have taken ``n`` as an A).
    Columns: ``a_seqs``, ``a_count``, ``b_seq``.
    """
    rows = df.select(*set(order + [arrival]), is_a.alias("_a"), is_b.alias("_b"))
    rows = add_bucket(rows, order, rows_per_bucket)
    following = F.struct(F.col(arrival).alias("seq"), F.col("_a").alias("a"), F.col("_b").alias("b"))
    a_rows = next_row(rows, [], order, following, "_next", bucket=BUCKET).where("_a")
    a_rows = cut_lineage(row_index(a_rows, [], order, "_aidx", bucket=BUCKET).select(
        "_aidx", arrival, "_next"))
    result = a_rows.where("_next.b").select("_aidx", F.col(arrival).alias("_s0"), F.col("_next.seq").alias("_n_seq"),
                                            F.col("_next.a").alias("_n_a"))
    prev = a_rows.select("_aidx", F.col(arrival).alias("_ps"))
    for back in range(1, max_repeat):
        shifted = prev.select((F.col("_aidx") + back).alias("_aidx"), F.col("_ps").alias(f"_s{back}"))
        result = result.join(shifted, "_aidx", "left")
    candidates = []
    for j in range(1, max_repeat + 1):
        seqs = [F.col(f"_s{b}") for b in reversed(range(j))]
        present = F.lit(True)
        for s in seqs:
            present = present & s.isNotNull()
        allowed = present if j == max_repeat else present & ~F.col("_n_a")
        candidates.append(F.when(allowed, F.struct(F.array(*seqs).cast("array<bigint>").alias("a_seqs"),
                                                   F.lit(j).alias("a_count"),
                                                   F.col("_n_seq").alias("b_seq"))))
    matches = result.select(F.explode(F.filter(F.array(*candidates), lambda m: m.isNotNull())).alias("m"))
    return matches.select("m.*")
