"""Small made-up inputs with results worked out by hand."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from sluice.functions import udfs
from sluice.operators.patterns import failure_streak_counts
from sluice.operators.running import jump_flags
from sluice.plans import sensor_windows
from sluice.plans.lines import TaskResource, _parse_batch
from sluice.plans.publish import topic_messages
from sluice.sources.topics import json_sensor_readings


def test_json_message_holds_one_object_and_nothing_behind_it(spark):
    texts = ['{"id":"a","ts":1,"vc":2}', '{"id":"a"} junk', '{"id":"a"}{"id":"b"}', '{"id":"a"}]', "[1]", "", "{",
             ' {"id":"b","vc":"3"} ', '{"id":"c","id":"d","ts":5}']
    rows = [("sensor_json", 0, i, bytearray(t.encode())) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    good, bad = json_sensor_readings(messages)
    assert {r["offset"]: (r["ts"], r["vc"]) for r in good.collect()} == {0: (1, 2), 7: (None, None), 8: (5, None)}
    assert {r["offset"] for r in bad.collect()} == {1, 2, 3, 4, 5, 6}


def test_parsed_lines_keep_large_numbers_beside_invalid_lines():
    lines = pd.DataFrame({"line_id": range(4), "value": ["a,9007199254740993,1", "b,x,1", f"c,{2**63},1", f"d,1,{2**31}"]})
    resource = TaskResource()
    resource.open()
    parsed = _parse_batch(resource, lines)
    assert parsed.values.tolist() == [[0, "a", 9007199254740993, 1]]


def test_jump_between_extreme_levels_alerts(spark):
    rows = spark.createDataFrame([(1, "s", -10), (2, "s", 2**31 - 1), (3, "s", 2**31 - 5)], "seq bigint, id string, vc int")
    assert [r["alert"] for r in jump_flags(rows, "id", "seq", "vc", 10).orderBy("seq").collect()] == [False, True, False]


def test_windows_an_hour_apart_at_a_clock_change_stay_apart(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [datetime(2026, 11, 1, 5, 30), datetime(2026, 11, 1, 6, 30)]  # both are 1:30 in New York
    rows = spark.createDataFrame([(i, "s", 0, 5, t) for i, t in enumerate(times)],
                                 "seq bigint, id string, ts bigint, vc int, arrived_at timestamp")
    rows.write.parquet(f"{scratch_dir}/sensor_readings.parquet")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = sensor_windows.window_process_sum(spark, scratch_dir)
        found = found.select("rows", F.unix_seconds("window_end").alias("end")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["rows"] for r in found] == [1, 1] and len({r["end"] for r in found}) == 2


def test_one_user_failing_often_in_a_second_is_counted_exactly(spark):
    many = spark.range(100_000).select(F.col("id").alias("seq"), F.lit(1).alias("user"), F.lit("fail").alias("kind"),
                                       F.lit(50).cast("long").alias("time"))
    few = spark.createDataFrame([(1, 2, "fail", 10), (2, 2, "fail", 11), (3, 2, "fail", 12), (4, 2, "success", 12),
                                 (5, 2, "fail", 13), (6, 3, "fail", 1)], "seq bigint, user int, kind string, time bigint")
    found = failure_streak_counts(many.union(few), "user", "time", "seq", "kind", "fail", 2).collect()
    assert sorted(map(tuple, found)) == [(1, 100_000 * 99_999 // 2, 50, 50), (2, 2, 10, 12)]


def test_user_aggregates_hold_one_key_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(udfs, "MAX_HELD_KEYS", 3)
    rows = spark.range(2000).select((F.col("id") % 500).alias("k"), F.col("id").alias("v"))
    found = udfs.aggregate(rows, "k", "v", "average", "k bigint, mean double").collect()
    assert {r["k"]: r["mean"] for r in found} == {k: k + 750.0 for k in range(500)}


def test_published_messages_keep_their_partition(spark):
    assert "partition" in topic_messages(spark.createDataFrame([("v", 1)], "value string, partition int")).columns
