"""Live patterns against their batch jobs, with rows that land in any order, and
their reports while the streams run."""

import datetime
import glob
import os

import pytest
from pyspark.sql import Row, functions as F

from sluice.plans import orders, sensors
from sluice.session import STATE_STORE_CONF
from sluice.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from sluice.streaming import deliveries, live_patterns as live
from sluice.streaming.corrections import Corrections
from tests.sql_check import canonical


def _land(df, folder, parts=3):
    """``df`` in files that hold its rows in no order of time."""
    for part in range(parts):
        df.where(F.pmod(F.xxhash64("seq"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("table, start, read, batch", [
    ("order_events", live.start_order_timeouts, lambda s, sink: live.order_timeouts(s, sink, True), orders.order_pay_timeout),
    ("login_events", live.start_login_streaks, live.login_streaks, orders.login_fail_streaks),
    ("sensor_readings", live.start_rising_alerts, lambda s, sink: live.rising_alerts(s, sink, True),
     sensors.rising_alert_event_time)])
def test_rows_in_any_order_give_the_batch_result(spark, data_dir, scratch_dir, table, start, read, batch):
    _land(read_table(spark, f"{data_dir}/odd", table), f"{scratch_dir}/landing")
    rows = read_table_stream(spark, f"{scratch_dir}/landing", table, max_files_per_trigger=1)
    start(rows, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    assert canonical(read(spark, f"{scratch_dir}/sink").collect()) == canonical(batch(spark, f"{data_dir}/odd").collect())


def test_receipts_that_land_after_all_payments_match(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    streams = []
    for name in ("order_events", "receipts"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}")
        streams.append(read_table_stream(spark, f"{scratch_dir}/{name}", name, max_files_per_trigger=1))
    for name in ("order_events", "receipts"):
        _land(read_table(spark, base, name), f"{scratch_dir}/{name}", 2)
        live.start_payment_matches(*streams, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    got = live.payment_matches(spark, f"{scratch_dir}/sink")
    assert canonical(got.collect()) == canonical(orders.order_receipt_match(spark, base).collect())

    live.start_payment_matches(*streams, f"{scratch_dir}/kept", f"{scratch_dir}/kept-checkpoint", available_now=True,
                               pattern=live.RETAINED_MATCHES).awaitTermination()
    got = live.retained_matches(spark, f"{scratch_dir}/kept")
    assert canonical(got.collect()) == canonical(orders.order_receipt_match_retained(spark, base).collect())


def test_a_timeout_is_reported_once_its_limit_has_passed_and_taken_back_by_a_late_payment(spark, scratch_dir):
    def land(*rows):
        """Made-up order events: seq, order, type, time."""
        spark.createDataFrame([(s, o, kind, None, t) for s, o, kind, t in rows], SCHEMAS["order_events"]).coalesce(1) \
            .write.mode("append").parquet(f"{scratch_dir}/landing")
        events = read_table_stream(spark, f"{scratch_dir}/landing", "order_events")
        live.start_order_timeouts(events, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
        return sorted((r["order_id"], r["pay_time"], r["status"]) for r in live.order_timeouts(spark, f"{scratch_dir}/sink").collect())

    assert land((1, 7, "create", 1000), (2, 8, "create", 1500)) == []
    assert land((3, 9, "modify", 1900)) == []
    assert land((4, 9, "modify", 1921)) == [(7, None, "timeout")]
    assert land((5, 7, "pay", 1100)) == [(7, 1100, "matched")]
    assert land((6, 8, "modify", 1600), (7, 9, "modify", 9000)) == [(7, 1100, "matched")]


class _Memory(dict):
    """State of one key, kept in memory."""

    def exists(self):
        return "value" in self

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value

    getValue, containsKey, updateValue = dict.__getitem__, dict.__contains__, dict.__setitem__
    removeKey = dict.__delitem__


class _Handle:
    def getValueState(self, *_):
        return _Memory()

    getMapState = getValueState

    def registerTimer(self, _):
        pass


@pytest.mark.parametrize("pattern, values", [
    (live.ORDER_TIMEOUTS, lambda rng: (rng.choice(["create", "pay", "modify"]), 5)),
    (live.LOGIN_STREAKS, lambda rng: (rng.choice(["fail", "fail", "success"]), 5)),
    (live.RISING_ALERTS, lambda rng: (rng.randrange(30), "s")),
    (live.PAYMENT_MATCHES, lambda rng: ("t", 1, "c"))])
def test_replaying_a_stretch_equals_replaying_all(pattern, values):
    """Random made-up rows of one key arrive in random order, over many slots."""
    import dataclasses
    import random

    class Clock:
        def getCurrentWatermarkInMs(self):
            return 0

    for seed in range(60):
        rng = random.Random(seed)
        scale = rng.choice([1, 3, 300]) * (1000 if pattern is live.RISING_ALERTS else 1)
        rows = [(rng.randrange(40) * scale, *([rng.randrange(2)] if pattern.order == 3 else []), seq, *values(rng)) for seq in range(40)]
        processor = Corrections(dataclasses.replace(pattern, slot=4 * scale))
        processor.init(_Handle())
        held = {}
        shuffled = rng.sample(rows, len(rows))
        while shuffled:
            size = rng.randrange(1, 6)
            batch, shuffled = shuffled[:size], shuffled[size:]
            for row in processor.handleInputRows((1,), iter([dict(zip(pattern.columns, r)) for r in batch]), Clock()):
                held[tuple(row)[:pattern.keys]] = None if row["withdrawn"] else tuple(row)[:-2]
        whole = {result for _, result in pattern.replay([list(r) for r in sorted(rows, key=lambda r: r[:pattern.order])], True, True)}
        assert {r for r in held.values() if r} == whole


#: Made-up rows of each table, and what the live jobs give for them.
TABLES = {
    "login_events": [(1, 5, None, "fail", 7), (2, 5, None, "fail", 8), (3, 5, None, "success", 8)],
    "order_events": [(1, 7, "create", None, 100), (2, 7, "pay", "t1", 200), (3, 8, "create", None, 300)],
    "receipts": [(1, "t1", "card", 205), (2, "t2", "card", 206)],
    "sensor_readings": [(1, "s", 1000, 4, None), (2, "s", 3000, 5, None)],
    "topic_messages": [("sensor_json", 0, n, None, None, bytearray(b'{"id": "s", "vc": 3}')) for n in (1, 1, 2)],
}
LIVE_JOBS = {
    "login_fail_streaks": (live.login_fail_streaks_stream, [(5, 1, 2, 7, 8, 2)]),
    "order_pay_timeout": (live.order_pay_timeout_stream, [(7, 1, 100, 200, "matched"), (8, 3, 300, None, "timeout")]),
    "order_receipt_match": (live.order_receipt_match_stream, [("t1", 7, 2, 1, 200, 205, "card")]),
    "rising_alert": (live.rising_alert_stream, [("s", datetime.datetime(1970, 1, 1, 0, 0, 6), 1)]),
    "topic_sensor_count_sum": (deliveries.topic_sensor_count_sum_stream, [("s", 2, 6)]),
}


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_live_jobs_run_in_a_session_with_the_default_state_store(spark, scratch_dir, name):
    job, expected = LIVE_JOBS[name]
    for table, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(table_path(scratch_dir, table))
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    own = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, default)
    try:
        found = canonical(job(spark, scratch_dir).collect())
        assert spark.conf.get(STATE_STORE_CONF) == default
    finally:
        spark.conf.set(STATE_STORE_CONF, own)
    assert found == canonical([Row(*r) for r in expected])


def test_a_table_in_one_file_of_another_store_is_read_as_a_stream(spark, scratch_dir):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.store.link./in", f"file://{scratch_dir}")
    spark.createDataFrame(TABLES["receipts"], SCHEMAS["receipts"]).coalesce(1).write.parquet(f"{scratch_dir}/receipts")
    file = glob.glob(f"{scratch_dir}/receipts/*.parquet")[0]
    found = []
    stream = read_table_stream(spark, f"viewfs://store/in/receipts/{os.path.basename(file)}", "receipts")
    stream.writeStream.foreachBatch(lambda batch, n: found.extend(batch.collect())).option(
        "checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sorted(tuple(r) for r in found) == TABLES["receipts"]
