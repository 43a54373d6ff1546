"""Live forms of the jobs over ordered events: order timeouts, payment reconciliation,
failed-login streaks and rising water levels.

Each gives the rows of its batch job for everything that has landed, in whatever
order it landed (see :mod:`sluice.streaming.corrections`).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.plans.orders import LOGIN_WINDOW_SECONDS, PAY_LIMIT_SECONDS, has_tx
from sluice.plans.sensors import ALERT_DELAY_MS
from sluice.session import work_dir
from sluice.sources.tables import read_table_stream, table_path
from sluice.streaming.corrections import Pattern, Rows, results, start_corrected, with_clock


def _timeouts(rows: Rows, begins: bool, ends: bool) -> Iterator[tuple[int, tuple]]:
    for (time, seq, kind, order), after in zip(rows, rows[1:] + [None]):
        if kind != "create" or (after is None and not ends):
            continue
        if after is None or after[0] - time >= PAY_LIMIT_SECONDS:
            yield (time + PAY_LIMIT_SECONDS) * 1000, (seq, order, time, None, "timeout")
        elif after[2] == "pay":
            yield after[0] * 1000, (seq, order, time, after[0], "matched")


ORDER_TIMEOUTS = Pattern("order_id", ("event_time", "seq", "event_type", "order_id"), 2,
                         "create_seq bigint, order_id bigint, create_time bigint, pay_time bigint, status string", 1,
                         lambda before, row: True, _timeouts, slot=86_400)


def _matches(rows: Rows, begins: bool, ends: bool) -> Iterator[tuple[int, tuple]]:
    waiting = None if begins else rows[0]
    for row in rows if begins else rows[1:]:
        if waiting is None or waiting[1] == row[1]:
            waiting = row
        else:
            pay, receipt = sorted((waiting, row), key=lambda r: r[1])
            yield row[0] * 1000, (pay[2], pay[3], pay[4], receipt[2], pay[0], receipt[0], receipt[5])
            waiting = None


#: After two rows of one side, the second one waits.
PAYMENT_MATCHES = Pattern("tx_id", ("event_time", "side", "seq", "tx_id", "order_id", "pay_channel"), 3,
                          "pay_seq bigint, tx_id string, order_id bigint, receipt_seq bigint, pay_time bigint, "
                          "receipt_time bigint, pay_channel string", 1,
                          lambda before, row: before[1] == row[1], _matches, slot=86_400)


def _reports(rows: Rows, begins: bool, ends: bool) -> Iterator[tuple[int, tuple]]:
    for row in rows:
        if row[1] != rows[0][1]:
            yield row[0] * 1000, (row[1], row[2], row[3], row[0])


#: The side that came first is kept for good, so every row depends on the first one.
RETAINED_MATCHES = Pattern(PAYMENT_MATCHES.key, PAYMENT_MATCHES.columns, 3, "side int, seq bigint, tx_id string, event_time bigint", 2,
                           lambda before, row: False, _reports, slot=86_400)


def _streaks(rows: Rows, begins: bool, ends: bool) -> Iterator[tuple[int, tuple]]:
    fails: Rows = []
    for row in rows:
        if row[2] != "fail":
            fails = []
            continue
        fails = [r for r in fails if row[0] - r[0] < LOGIN_WINDOW_SECONDS]
        for i, first in enumerate(fails):
            yield row[0] * 1000, (first[1], row[1], row[3], first[0], row[0], len(fails) - i + 1)
        fails.append(row)


#: No streak reaches over another login or over too long a pause.
LOGIN_STREAKS = Pattern("user_id", ("event_time", "seq", "event_type", "user_id"), 2,
                        "first_seq bigint, last_seq bigint, user_id bigint, first_time bigint, last_time bigint, fails bigint", 2,
                        lambda before, row: row[2] != "fail" or row[0] - before[0] >= LOGIN_WINDOW_SECONDS, _streaks, slot=600)


def _rises(rows: Rows, begins: bool, ends: bool) -> Iterator[tuple[int, tuple]]:
    level, deadline, setter = None if begins else rows[0][2], None, None
    for time, seq, vc, sensor in rows if begins else rows[1:]:
        if deadline is not None and deadline < time:
            yield deadline, (setter, sensor, deadline)
            deadline = None
        if level is not None and vc <= level:
            deadline = None
        elif deadline is None:
            deadline, setter = time + ALERT_DELAY_MS, seq
        level = vc
    if deadline is not None and ends:
        yield deadline, (setter, rows[-1][3], deadline)


#: A reading that does not rise cancels any deadline.
RISING_ALERTS = Pattern("id", ("ts", "seq", "vc", "id"), 2, "set_seq bigint, id string, deadline bigint", 1,
                        lambda before, row: row[2] <= before[2], _rises, slot=600_000)


def start_order_timeouts(events: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                         disorder: str = "20 seconds"):
    """Keep matched and timed-out orders in ``sink`` from a stream of order events."""
    timed = with_clock(events, F.timestamp_seconds("event_time"), disorder)
    return start_corrected(timed, ORDER_TIMEOUTS, sink, checkpoint, available_now)


def order_timeouts(spark: SparkSession, sink: str, ended: bool = False) -> DataFrame:
    return results(spark, ORDER_TIMEOUTS, sink, ended).select("order_id", "create_seq", "create_time", "pay_time", "status")


def order_pay_timeout_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of each order, kept by the order log read as a stream."""
    run = work_dir(spark, "order-timeouts")
    events = read_table_stream(spark, table_path(base_dir, "order_events"), "order_events")
    start_order_timeouts(events, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return order_timeouts(spark, f"{run}/sink", ended=True)


def start_payment_matches(events: DataFrame, receipts: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                          disorder: str = "20 seconds", pattern: Pattern = PAYMENT_MATCHES):
    """Keep the matches of a stream of order events and a stream of receipts in ``sink``;
    with the pattern ``RETAINED_MATCHES`` those of the reconciliation that keeps the first side."""
    time = F.timestamp_seconds("event_time")
    pays = with_clock(events.where((F.col("event_type") == "pay") & has_tx()), time, disorder).select(
        "event_time", F.lit(0).alias("side"), "seq", "tx_id", "order_id", F.lit(None).cast("string").alias("pay_channel"))
    paid = with_clock(receipts.where(has_tx()), time, disorder).select(
        "event_time", F.lit(1).alias("side"), "seq", "tx_id", F.lit(None).cast("long").alias("order_id"), "pay_channel")
    return start_corrected(pays.union(paid), pattern, sink, checkpoint, available_now)


def payment_matches(spark: SparkSession, sink: str) -> DataFrame:
    return results(spark, PAYMENT_MATCHES, sink, ended=True).select(
        "tx_id", "order_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel")


def retained_matches(spark: SparkSession, sink: str) -> DataFrame:
    return results(spark, RETAINED_MATCHES, sink, ended=True).select(
        "tx_id", F.when(F.col("side") == 0, "pay").otherwise("receipt").alias("side"), "seq", "event_time")


def order_receipt_match_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and their receipts, matched while both logs are read as streams."""
    run = work_dir(spark, "payment-matches")
    events, receipts = (read_table_stream(spark, table_path(base_dir, name), name) for name in ("order_events", "receipts"))
    start_payment_matches(events, receipts, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return payment_matches(spark, f"{run}/sink")


def start_login_streaks(logins: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                        disorder: str = "20 seconds"):
    """Keep the streaks of failed logins in ``sink`` from a stream of logins."""
    timed = with_clock(logins, F.timestamp_seconds("event_time"), disorder)
    return start_corrected(timed, LOGIN_STREAKS, sink, checkpoint, available_now)


def login_streaks(spark: SparkSession, sink: str) -> DataFrame:
    return results(spark, LOGIN_STREAKS, sink, ended=True).select(
        "user_id", "first_seq", "last_seq", "first_time", "last_time", "fails")


def login_fail_streaks_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaks of failed logins, kept by the login log read as a stream."""
    run = work_dir(spark, "login-streaks")
    logins = read_table_stream(spark, table_path(base_dir, "login_events"), "login_events")
    start_login_streaks(logins, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return login_streaks(spark, f"{run}/sink")


def start_rising_alerts(readings: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                        disorder: str = "1 minute"):
    """Keep the alerts of rising levels in ``sink`` from a stream of readings."""
    timed = with_clock(readings.where("vc is not null"), F.timestamp_millis("ts"), disorder)
    return start_corrected(timed, RISING_ALERTS, sink, checkpoint, available_now)


def rising_alerts(spark: SparkSession, sink: str, ended: bool = False) -> DataFrame:
    return results(spark, RISING_ALERTS, sink, ended).select(
        "id", F.timestamp_millis("deadline").alias("alert_time"), "set_seq")


def rising_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of rising water levels, kept by the readings read as a stream."""
    run = work_dir(spark, "rising-alerts")
    readings = read_table_stream(spark, table_path(base_dir, "sensor_readings"), "sensor_readings")
    start_rising_alerts(readings, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return rising_alerts(spark, f"{run}/sink", ended=True)
