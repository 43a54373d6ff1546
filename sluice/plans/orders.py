"""Jobs over the order log (``order_events``), payment receipts
(``receipts``) and the login log (``login_events``): typed ingestion with
quarantine, order-timeout patterns, payment reconciliation and failed-login
streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions.timecols import hour_start_from_seconds
from sluice.operators import joins, patterns
from sluice.sources.tables import read_table

PAY_LIMIT_SECONDS = 900
LOGIN_WINDOW_SECONDS = 2


def has_tx(col: str = "tx_id"):
    return F.col(col).isNotNull() & (F.col(col) != "")


# --- ingestion ------------------------------------------------------------------

def split_order_log(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) order events.  A payment without a payment id is
    quarantined with its reason; kept rows turn a blank id into null and gain
    ``event_ts``."""
    bad = (F.col("event_type") == "pay") & ~has_tx()
    kept = orders.where(~F.coalesce(bad, F.lit(False))).select(
        "seq", "order_id", "event_type", F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"),
        "event_time", F.timestamp_seconds("event_time").alias("event_ts"))
    quarantined = orders.where(F.coalesce(bad, F.lit(False))).withColumn(
        "reason", F.lit("payment without payment id"))
    return kept, quarantined


def order_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order log as a typed table; payments lacking a payment id are set
    aside (see :func:`split_order_log`)."""
    orders = read_table(spark, base_dir, "order_events", "seq", "order_id", "event_type", "tx_id", "event_time")
    return split_order_log(orders)[0]


ORDER_LOG_INGEST_SQL = """
SELECT seq, order_id, event_type, nullif(tx_id, '') AS tx_id, event_time,
       to_timestamp(0) + to_microseconds(event_time * 1000000) AS event_ts
FROM order_events WHERE NOT (event_type = 'pay' AND (tx_id IS NULL OR tx_id = ''))
"""


def split_receipt_log(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) receipts; a receipt whose payment id is null,
    empty or only white space is quarantined."""
    bad = F.col("tx_id").isNull() | F.col("tx_id").rlike("^\\s*\\z")
    kept = receipts.where(~bad).select("seq", "tx_id", "pay_channel", "event_time",
                                        F.timestamp_seconds("event_time").alias("event_ts"))
    quarantined = receipts.where(bad).withColumn("reason", F.lit("receipt without payment id"))
    return kept, quarantined


def receipt_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The receipt log as a typed table with an event timestamp."""
    receipts = read_table(spark, base_dir, "receipts", "seq", "tx_id", "pay_channel", "event_time")
    return split_receipt_log(receipts)[0]


RECEIPT_LOG_INGEST_SQL = """
SELECT seq, tx_id, pay_channel, event_time, to_timestamp(0) + to_microseconds(event_time * 1000000) AS event_ts
FROM receipts WHERE tx_id IS NOT NULL AND NOT regexp_full_match(tx_id, '\\s*')
"""


def order_receipt_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events and receipts in one tagged stream with a common schema."""
    orders = read_table(spark, base_dir, "order_events", "seq", "order_id", "event_type", "tx_id", "event_time")
    receipts = read_table(spark, base_dir, "receipts", "seq", "tx_id", "pay_channel", "event_time")
    union = joins.tagged_union(orders, receipts, "order", "receipt")
    return union.select("side", "seq", "tx_id", "order_id", "event_type", "pay_channel", "event_time")


ORDER_RECEIPT_TAGGED_SQL = """
SELECT 'order' AS side, seq, tx_id, order_id, event_type, NULL::VARCHAR AS pay_channel, event_time FROM order_events
UNION ALL
SELECT 'receipt', seq, tx_id, NULL::BIGINT, NULL::VARCHAR, pay_channel, event_time FROM receipts
"""


# --- order timeout pattern ------------------------------------------------------

def order_pay_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, a create directly followed by a pay within 15 minutes is
    matched; a create followed by nothing, or by anything 15 minutes or more
    later, times out."""
    events = read_table(spark, base_dir, "order_events", "seq", "order_id", "event_type", "event_time")
    return patterns.order_timeouts(events, "order_id", "event_time", "seq", "event_type",
                                   "create", "pay", PAY_LIMIT_SECONDS)


ORDER_PAY_TIMEOUT_SQL = """
WITH o AS (SELECT order_id, seq, event_type, event_time,
                  lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))
SELECT order_id, seq AS create_seq, event_time AS create_time,
       CASE WHEN next_time IS NOT NULL AND next_time - event_time < 900 AND next_type = 'pay'
            THEN next_time END AS pay_time,
       CASE WHEN next_time IS NULL OR next_time - event_time >= 900 THEN 'timeout' ELSE 'matched' END AS status
FROM o WHERE event_type = 'create'
  AND (next_time IS NULL OR next_time - event_time >= 900 OR next_type = 'pay')
"""


def order_timeout_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and timed-out orders per UTC hour of order creation."""
    outcomes = order_pay_timeout(spark, base_dir)
    hourly = outcomes.groupBy(hour_start_from_seconds("create_time").alias("window_start")).agg(
        F.count(F.when(F.col("status") == "matched", 1)).alias("matched"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timed_out"))
    return hourly.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "matched", "timed_out")


ORDER_TIMEOUT_HOURLY_SQL = """
WITH o AS (SELECT order_id, seq, event_type, event_time,
                  lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)),
r AS (SELECT event_time AS create_time,
             CASE WHEN next_time IS NULL OR next_time - event_time >= 900 THEN 'timeout' ELSE 'matched' END AS status
      FROM o WHERE event_type = 'create'
        AND (next_time IS NULL OR next_time - event_time >= 900 OR next_type = 'pay'))
SELECT to_timestamp(0) + to_microseconds((create_time - create_time % 3600) * 1000000) AS window_start,
       to_timestamp(0) + to_microseconds((create_time - create_time % 3600 + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE status = 'matched') AS matched, count(*) FILTER (WHERE status = 'timeout') AS timed_out
FROM r GROUP BY create_time - create_time % 3600
"""


# --- payment reconciliation -----------------------------------------------------

def _pays_and_receipts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    pays = read_table(spark, base_dir, "order_events", "seq", "order_id", "event_type", "tx_id", "event_time")
    pays = pays.where((F.col("event_type") == "pay") & has_tx()).drop("event_type")
    receipts = read_table(spark, base_dir, "receipts", "seq", "tx_id", "pay_channel", "event_time").where(has_tx())
    return pays, receipts


def order_receipt_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments reconciled with receipts on payment id; a match consumes the
    waiting row, and a second row from the same side replaces it."""
    return joins.reconcile_consuming(*_pays_and_receipts(spark, base_dir))


_MERGED_PAYMENTS = """
m AS (SELECT tx_id, 0 AS side, seq, event_time, order_id, NULL::VARCHAR AS pay_channel FROM order_events
      WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
      UNION ALL
      SELECT tx_id, 1, seq, event_time, NULL::BIGINT, pay_channel FROM receipts
      WHERE tx_id IS NOT NULL AND tx_id <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, side, seq) AS i FROM m)"""

#: The consuming walk, replayed row by row per payment id with a recursive query.
ORDER_RECEIPT_MATCH_SQL = """
WITH RECURSIVE""" + _MERGED_PAYMENTS + """,
walk AS (
  SELECT tx_id, i, side AS w_side, seq AS w_seq, event_time AS w_time, order_id AS w_order, pay_channel AS w_chan,
         false AS hit, NULL::BIGINT AS p_seq, NULL::BIGINT AS p_time, NULL::BIGINT AS p_order,
         NULL::BIGINT AS r_seq, NULL::BIGINT AS r_time, NULL::VARCHAR AS r_chan
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.tx_id, o.i,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> o.side THEN NULL ELSE o.side END,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> o.side THEN NULL ELSE o.seq END,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> o.side THEN NULL ELSE o.event_time END,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> o.side THEN NULL ELSE o.order_id END,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> o.side THEN NULL ELSE o.pay_channel END,
         w.w_side IS NOT NULL AND w.w_side <> o.side,
         CASE WHEN o.side = 0 THEN o.seq ELSE w.w_seq END,
         CASE WHEN o.side = 0 THEN o.event_time ELSE w.w_time END,
         CASE WHEN o.side = 0 THEN o.order_id ELSE w.w_order END,
         CASE WHEN o.side = 1 THEN o.seq ELSE w.w_seq END,
         CASE WHEN o.side = 1 THEN o.event_time ELSE w.w_time END,
         CASE WHEN o.side = 1 THEN o.pay_channel ELSE w.w_chan END
  FROM walk w JOIN o ON o.tx_id = w.tx_id AND o.i = w.i + 1)
SELECT tx_id, p_order AS order_id, p_seq AS pay_seq, r_seq AS receipt_seq, p_time AS pay_time,
       r_time AS receipt_time, r_chan AS pay_channel
FROM walk WHERE hit
"""


def order_receipt_match_retained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation that keeps the first-seen side: every later row from
    the other side reports its payment id."""
    return joins.reconcile_retaining(*_pays_and_receipts(spark, base_dir))


ORDER_RECEIPT_MATCH_RETAINED_SQL = """
WITH""" + _MERGED_PAYMENTS + """
SELECT tx_id, CASE WHEN side = 0 THEN 'pay' ELSE 'receipt' END AS side, seq, event_time
FROM (SELECT *, first_value(side) OVER (PARTITION BY tx_id ORDER BY i) AS first_side FROM o)
WHERE side <> first_side
"""


def pay_channel_match_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled payments per payment channel and UTC hour of payment."""
    matches = order_receipt_match(spark, base_dir)
    return matches.groupBy("pay_channel", hour_start_from_seconds("pay_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("matches"))


PAY_CHANNEL_MATCH_HOURLY_SQL = """
SELECT pay_channel, to_timestamp(0) + to_microseconds((pay_time - pay_time % 3600) * 1000000) AS window_start,
       count(*) AS matches
FROM (""" + ORDER_RECEIPT_MATCH_SQL + """) GROUP BY pay_channel, pay_time - pay_time % 3600
"""


def order_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each order stands between creation, first payment and first receipt.

    Orders without a payment id have no receipt; their order id joins the key, so
    that they spread over all tasks.
    """
    events = read_table(spark, base_dir, "order_events", "seq", "order_id", "event_type", "tx_id", "event_time")
    kind = F.col("event_type")
    orders = events.groupBy("order_id").agg(
        F.min(F.when(kind == "create", F.col("event_time"))).alias("create_time"),
        F.min(F.when(kind == "pay", F.struct("event_time", "seq", "tx_id"))).alias("_pay"))
    orders = orders.select("order_id", "create_time", F.col("_pay.event_time").alias("pay_time"),
                           F.when(F.col("_pay.tx_id") != "", F.col("_pay.tx_id")).alias("tx_id"))
    orders = orders.withColumn("_spread", F.when(F.col("tx_id").isNull(), F.col("order_id")).otherwise(0))
    receipts = read_table(spark, base_dir, "receipts", "seq", "tx_id", "pay_channel", "event_time").where(has_tx())
    receipts = receipts.groupBy("tx_id").agg(F.min(F.struct("event_time", "seq", "pay_channel")).alias("_receipt"))
    joined = orders.join(receipts.withColumn("_spread", F.lit(0).cast("long")), ["tx_id", "_spread"], "left")
    status = (F.when(F.col("pay_time").isNull(), "unpaid").when(F.col("_receipt").isNull(), "unreceipted")
              .otherwise("settled"))
    return joined.select("order_id", "create_time", "pay_time", "tx_id",
                         F.col("_receipt.event_time").alias("receipt_time"), "_receipt.pay_channel",
                         status.alias("status"),
                         (F.col("pay_time") - F.col("create_time") >= PAY_LIMIT_SECONDS).alias("late"))


ORDER_SETTLEMENT_SQL = """
WITH o AS (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS create_time
           FROM order_events GROUP BY order_id),
p AS (SELECT order_id, event_time AS pay_time, nullif(tx_id, '') AS tx_id FROM order_events WHERE event_type = 'pay'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) = 1),
r AS (SELECT tx_id, event_time AS receipt_time, pay_channel FROM receipts
      QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY event_time, seq) = 1)
SELECT o.order_id, create_time, pay_time, p.tx_id, receipt_time, pay_channel,
       CASE WHEN pay_time IS NULL THEN 'unpaid' WHEN receipt_time IS NULL THEN 'unreceipted' ELSE 'settled' END AS status,
       pay_time - create_time >= 900 AS late
FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.tx_id = p.tx_id
"""


# --- failed-login streaks ----------------------------------------------------------

def login_fail_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of two or more consecutive failed logins of one user spanning
    less than 2 seconds (overlapping sub-runs included)."""
    events = read_table(spark, base_dir, "login_events", "seq", "user_id", "event_type", "event_time")
    return patterns.failure_streaks(events, "user_id", "event_time", "seq", "event_type", "fail",
                                    LOGIN_WINDOW_SECONDS)


LOGIN_FAIL_STREAKS_SQL = """
WITH o AS (SELECT user_id, seq, event_time, event_type,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn,
                  sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END) OVER (PARTITION BY user_id
                      ORDER BY event_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM login_events),
f AS (SELECT * FROM o WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.event_time AS first_time, b.event_time AS last_time,
       CAST(b.rn - a.rn + 1 AS BIGINT) AS fails
FROM f a JOIN f b ON a.user_id = b.user_id AND a.run = b.run AND b.rn > a.rn AND b.event_time - a.event_time < 2
"""


def login_fail_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with failed-login streaks: matches, first and last times."""
    events = read_table(spark, base_dir, "login_events", "seq", "user_id", "event_type", "event_time")
    return patterns.failure_streak_counts(events, "user_id", "event_time", "seq", "event_type", "fail",
                                          LOGIN_WINDOW_SECONDS)


LOGIN_FAIL_USERS_SQL = """
SELECT user_id, count(*) AS matches, min(first_time) AS first_time, max(last_time) AS last_time
FROM (""" + LOGIN_FAIL_STREAKS_SQL + """) GROUP BY user_id
"""


def order_receipt_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts left without a partner by the consuming
    reconciliation: every pay or receipt row (with a payment id) that is in
    no match.  One row per such row: ``side``, ``seq``, ``tx_id``,
    ``event_time``.  An anti-join on each side's unique ``seq``."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    matches = joins.reconcile_consuming(pays, receipts)
    lone_pays = pays.join(matches.select(F.col("pay_seq").alias("seq")), "seq", "left_anti").select(
        F.lit("pay").alias("side"), "seq", "tx_id", "event_time")
    lone_receipts = receipts.join(matches.select(F.col("receipt_seq").alias("seq")), "seq", "left_anti").select(
        F.lit("receipt").alias("side"), "seq", "tx_id", "event_time")
    return lone_pays.unionByName(lone_receipts)


ORDER_RECEIPT_UNMATCHED_SQL = """
WITH x AS (""" + ORDER_RECEIPT_MATCH_SQL + """)
SELECT 'pay' AS side, seq, tx_id, event_time FROM order_events
WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND seq NOT IN (SELECT pay_seq FROM x)
UNION ALL
SELECT 'receipt', seq, tx_id, event_time FROM receipts
WHERE tx_id IS NOT NULL AND tx_id <> '' AND seq NOT IN (SELECT receipt_seq FROM x)
"""
