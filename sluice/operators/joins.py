"""Joins of two event streams: tagged unions, window joins and payment
reconciliation.

Reconciliation pairs payments with receipts by payment id, with no time
limit.  Both sides are merged per id in ``(time, payments first, seq)``
order.  In the consuming form a row matches the other side's waiting row and
clears it, or else becomes its own side's waiting row, replacing any earlier
one; in the retaining form the side seen first is kept forever and every row
of the other side reports.  Both are window computations partitioned by the
payment id, as prefix scans per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sluice.functions.timecols import window_floor
from sluice.session import cut_lineage
from sluice.operators.scan import ORDINALS_PER_BUCKET, Running, add_ordinal_bucket, flagged_runs, running

PAY, RECEIPT = 0, 1


def tagged_union(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str,
                 tag: str = "side") -> DataFrame:
    """Rows of two record types in one stream with a common schema: columns
    missing on one side are null there, and ``tag`` names the source."""
    return (left.withColumn(tag, F.lit(left_tag))
            .unionByName(right.withColumn(tag, F.lit(right_tag)), allowMissingColumns=True))


def window_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                size_seconds: int) -> DataFrame:
    """Inner join of rows with equal ``key`` in the same epoch-aligned window
    of ``size_seconds``.  The window start is part of the join key, so even a
    hot key's rows are spread over its windows."""
    size_us = size_seconds * 1_000_000
    lw = left.withColumn("window_start", F.timestamp_micros(window_floor(F.unix_micros(left_time), size_us)))
    rw = right.withColumn("window_start", F.timestamp_micros(window_floor(F.unix_micros(right_time), size_us)))
    return lw.join(rw, [key, "window_start"])


def _merged(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    p = pays.select("tx_id", F.lit(PAY).alias("side"), "seq", "event_time", "order_id",
                    F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select("tx_id", F.lit(RECEIPT).alias("side"), "seq", "event_time",
                        F.lit(None).cast("long").alias("order_id"), "pay_channel")
    return p.unionByName(r)


def reconcile_consuming(pays: DataFrame, receipts: DataFrame,
                        rows_per_bucket: int | None = None) -> DataFrame:
    """One row per match of the consuming reconciliation: ``tx_id``,
    ``order_id``, ``pay_seq``, ``receipt_seq``, ``pay_time``,
    ``receipt_time``, ``pay_channel``.

    Per id, the merged rows form runs of one side.  A run's first row matches
    the previous run's last row exactly when that row is still waiting.  The
    last row of a run of two or more rows always waits; a single-row run
    waits exactly when the row before it did not, so waiting alternates along
    a stretch of single-row runs from the last longer run (or the start).

    Two bucketed scans per id do the work (run numbers and each row's
    predecessor over the rows, then the previous run's length and the last
    longer run over the runs), so an id with very many rows is still spread
    over many tasks.  Runs are described by fixed-width values (hash
    aggregation); the receipt's channel is joined back on its unique seq.
    """
    merged = _merged(pays, receipts)
    order = ["event_time", "side", "seq"]
    row = F.struct("side", "seq", "event_time", "order_id")
    numbered = flagged_runs(merged, ["tx_id"], order, row,
                            lambda prev, cur: F.when(prev.isNull() | (prev["side"] != cur["side"]), 1).otherwise(0),
                            "_run", rows_per_bucket, previous="_prev")
    # A run's first row carries the previous run's last row, so one hash
    # aggregation of fixed-width values describes each run.
    start = F.col("_run_flag") == 1
    picked = [F.max(F.when(start, F.col(c))).alias(f"_first_{c}") for c in ("side", "seq", "event_time", "order_id")]
    picked += [F.max(F.when(start, F.col(f"_prev.{c}"))).alias(f"_prev_{c}")
               for c in ("side", "seq", "event_time", "order_id")]
    runs = numbered.groupBy("tx_id", "_run").agg(F.count(F.lit(1)).alias("_len"), *picked)
    runs = cut_lineage(add_ordinal_bucket(runs, "_run", rows_per_bucket or ORDINALS_PER_BUCKET, "_run_bucket"))
    # The previous run's length and the last longer run before it decide
    # whether the previous run's last row is still waiting.
    prior = running(runs, ["tx_id"], ["_run"],
                    [Running("_prev_len", "last", F.col("_len"), inclusive=False),
                     Running("_prev_anchor", "max", F.when(F.col("_len") >= 2, F.col("_run")), inclusive=False)],
                    bucket="_run_bucket")
    prev_run = F.col("_run") - 1
    dist = prev_run - F.coalesce(F.col("_prev_anchor"), F.lit(0))
    prev_waits = (F.when(F.col("_prev_len").isNull(), False)
                  .when(F.col("_prev_len") >= 2, True)
                  .when(F.col("_prev_anchor").isNull(), F.pmod(dist, F.lit(2)) == 1)
                  .otherwise(F.pmod(dist, F.lit(2)) == 0))
    paired = prior.where(prev_waits)

    def pick(side: int, field: str):
        return F.when(F.col("_first_side") == side, F.col(f"_first_{field}")).otherwise(F.col(f"_prev_{field}"))

    matches = paired.select("tx_id", pick(PAY, "order_id").alias("order_id"), pick(PAY, "seq").alias("pay_seq"),
                            pick(RECEIPT, "seq").alias("receipt_seq"), pick(PAY, "event_time").alias("pay_time"),
                            pick(RECEIPT, "event_time").alias("receipt_time"))
    channels = receipts.select(F.col("seq").alias("receipt_seq"), "pay_channel")
    return matches.join(channels, "receipt_seq").select(
        "tx_id", "order_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel")


def reconcile_retaining(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per row of the side that did not come first for its id:
    ``tx_id``, ``side`` ('pay' or 'receipt'), ``seq``, ``event_time``.  The
    first side per id is a partially aggregated ``min_by``, joined back."""
    merged = _merged(pays, receipts)
    firsts = merged.groupBy("tx_id").agg(
        F.min_by("side", F.struct("event_time", "side", "seq")).alias("_first_side"))
    emitting = merged.join(firsts, "tx_id").where(F.col("side") != F.col("_first_side"))
    return emitting.select("tx_id", F.when(F.col("side") == PAY, "pay").otherwise("receipt").alias("side"),
                           "seq", "event_time")
