"""Jobs whose result SQL cannot state, checked on the real tables against
exact counts, Python decoding or row-by-row loops."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.plans import sensors, shop, topics
from tests.sql_check import canonical, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_unique_estimate_within_five_percent(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    approx = {r.window_start: r.uv_estimate for r in shop.unique_visitors_hourly_approx(spark, base).collect()}
    exact = {r.window_start: r.uv for r in shop.hourly_pv_uv(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for hour, uv in exact.items():
        assert abs(approx[hour] - uv) <= 0.05 * uv


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_text_values_match_python_decoding(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = duck(base).execute("SELECT DISTINCT topic, partition, \"offset\", value FROM topic_messages").fetchall()
    expected = [(t, p, o, None if v is None else bytes(v).decode("utf-8", errors="replace")) for t, p, o, v in rows]
    assert canonical(topics.topic_text_values(spark, base).collect()) == canonical(expected)


def _readings(base):
    return duck(base).execute("SELECT seq, id, ts, vc, epoch_us(arrived_at) FROM sensor_readings").fetchall()


def _rising(rows, order, time_index, delay):
    out, by_id = [], defaultdict(list)
    for r in rows:
        if r[3] is not None:
            by_id[r[1]].append(r)
    for key, items in by_id.items():
        prev = deadline = setter = None
        for r in sorted(items, key=order):
            t = r[time_index]
            if deadline is not None and deadline < t:
                out.append((key, deadline, setter))
                deadline = None
            if prev is None or r[3] > prev:
                if deadline is None:
                    deadline, setter = t + delay, r[0]
            else:
                deadline = None
            prev = r[3]
        if deadline is not None:
            out.append((key, deadline, setter))
    return sorted(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rising_alerts_match_loops_on_tables(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = _readings(base)
    event = sensors.rising_alert_event_time(spark, base).select(
        "id", F.unix_millis("alert_time").alias("t"), "set_seq")
    assert sorted(tuple(r) for r in event.collect()) == _rising(rows, lambda r: (r[2], r[0]), 2, 5000)
    arrival = sensors.rising_alert_processing_time(spark, base).select(
        "id", F.unix_micros("alert_time").alias("t"), "set_seq")
    assert sorted(tuple(r) for r in arrival.collect()) == _rising(rows, lambda r: r[0], 4, 5_000_000)


@pytest.mark.parametrize("folder", FOLDERS)
def test_running_top3_and_alert_feed_on_tables(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    expected, best = {}, defaultdict(list)
    for seq, key, _, vc, _ in sorted(_readings(base)):
        if vc is not None:
            best[key] = sorted(best[key] + [vc], reverse=True)[:3]
            expected[seq] = best[key]
    assert {r.seq: list(r.top3) for r in sensors.running_top3(spark, base).collect()} == expected
    feed = sensors.sensor_alert_feed(spark, base)
    jumps = sensors.jump_alert(spark, base).where("alert").count()
    rises = sensors.rising_alert_event_time(spark, base).count()
    counts = dict(feed.groupBy("kind").count().collect())
    assert counts.get("jump", 0) == jumps and counts.get("rising", 0) == rises
