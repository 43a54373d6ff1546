"""Streaming jobs equal their batch forms however the input is split into
files and micro-batches, and across a stop and restart."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from sluice.plans.text import count_words
from sluice.sources import changes
from sluice.sources.tables import read_table
from sluice.streaming import cdc, late_windows, word_count
from tests.sql_check import canonical


def test_word_count_resumes_without_loss_or_double_counting(spark, data_dir, scratch_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "text_lines", "line_id", "value")
    landing, sink, checkpoint = (f"{scratch_dir}/{p}" for p in ("landing", "sink", "checkpoint"))
    ids = sorted(r.line_id for r in lines.select("line_id").collect())
    cuts = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    for lo, hi in zip(cuts, cuts[1:]):
        part = lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).repartition(3)
        part.write.mode("append").parquet(landing)
        result = word_count.run_word_count(spark, landing, sink, checkpoint, max_files_per_trigger=1)
    assert canonical(result.collect()) == canonical(count_words(lines).collect())


def test_windows_are_reported_when_they_end_and_again_for_late_rows(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/landing")

    def land(*seconds):
        """Made-up readings of one sensor; returns the counts reported by then."""
        with open(f"{scratch_dir}/landing/{len(os.listdir(scratch_dir + '/landing'))}.txt", "w") as file:
            file.writelines(f"a,{s}000,1\n" for s in seconds)
        late_windows.start_late_window_counts(spark, f"{scratch_dir}/landing", f"{scratch_dir}/sink",
                                              f"{scratch_dir}/checkpoint").awaitTermination()
        return {int(r.window_start.timestamp()): r.cnt
                for r in late_windows.current_window_counts(spark, f"{scratch_dir}/sink").collect()}

    assert land(101, 102) == {}
    assert land(106) == {}  # 104 s with 2 s of disorder
    assert land(107) == {100: 2}
    assert land(103) == {100: 3}
    assert land(104, 116) == {100: 4, 105: 2}
    assert land(104) == {100: 5, 105: 2}
    assert land(118) == {100: 5, 105: 2}
    assert land(104) == {100: 5, 105: 2}  # the allowance of 10 s has passed


def test_change_fed_table_matches_batch(spark, data_dir, scratch_dir):
    records = read_table(spark, f"{data_dir}/odd", "sensor_changes")
    landing, state, checkpoint = (f"{scratch_dir}/{p}" for p in ("landing", "state", "checkpoint"))
    stream_schema = records.schema
    for part in range(3):
        records.where(F.pmod(F.col("position"), F.lit(3)) == part).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(stream_schema).option("maxFilesPerTrigger", 2).parquet(landing)
        cdc.start_current_table(stream, state, checkpoint).awaitTermination()
        if part == 1:
            assert cdc.compact(spark, state) is not None
    got = cdc.current_table(spark, state)
    assert canonical(got.collect()) == canonical(changes.current_rows(records).collect())


def test_keyed_running_state_stream_equals_batch(spark, data_dir, scratch_dir):
    from sluice.operators import running
    from sluice.sources.tables import read_table_stream
    from sluice.streaming import keyed_state

    base = f"{data_dir}/odd"
    rows = read_table(spark, base, "sensor_readings", "seq", "id", "ts", "vc", "arrived_at")
    landing = f"{scratch_dir}/landing"
    lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 3 + 1
    for part in range(3):
        rows.where((F.col("seq") >= lo + part * step) & (F.col("seq") < lo + (part + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(landing)
    stream = read_table_stream(spark, landing, "sensor_readings", max_files_per_trigger=1)
    levels = keyed_state.jump_alerts(keyed_state.running_levels(stream))
    query = (levels.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
             .option("checkpointLocation", f"{scratch_dir}/chk").trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out").select("seq", "run_sum", "prev_vc", "alert")
    totals = running.running_totals(rows, "id", "seq", "vc").select("seq", "run_sum")
    flags = running.jump_flags(rows, "id", "seq", "vc", 10).select("seq", "prev_vc", "alert")
    assert canonical(got.collect()) == canonical(totals.join(flags, "seq").collect())


def test_topic_ingest_stream_splits_readings_and_quarantine(spark, data_dir, scratch_dir):
    from sluice.sources import topics as topic_sources
    from sluice.sources.tables import read_table_stream
    from sluice.streaming.topics import read_landed, start_topic_ingest

    base = f"{data_dir}/odd"
    messages = read_table(spark, base, "topic_messages")
    landing = f"{scratch_dir}/landing"
    for part in range(2):
        messages.where(F.col("partition") % 2 == part).write.mode("append").parquet(landing)
    stream = read_table_stream(spark, landing, "topic_messages", max_files_per_trigger=1)
    start_topic_ingest(stream, "json", f"{scratch_dir}/ok", f"{scratch_dir}/bad", f"{scratch_dir}/chk",
                       available_now=True).awaitTermination()
    got = read_landed(spark, f"{scratch_dir}/ok")
    expected, quarantined = topic_sources.json_sensor_readings(messages)
    assert canonical(got.collect()) == canonical(expected.collect())
    assert read_landed(spark, f"{scratch_dir}/bad").count() == quarantined.count()


def test_topic_ingest_keeps_messages_of_a_partition_that_is_hours_behind(spark, scratch_dir):
    from sluice.streaming.topics import read_landed, start_topic_ingest

    # Made-up messages: partition 1 is five hours behind, and one message lands twice.
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    landings = [[(0, 1, "12:00"), (0, 2, "12:01")], [(1, 1, "07:00"), (0, 2, "12:01")], [(1, 2, "07:01")]]
    for messages in landings:
        rows = [("sensor_csv", p, o, None, None, bytearray(f"s,{o},{p}".encode())) for p, o, _ in messages]
        times = {(p, o): f"2026-06-01 {t}:00" for p, o, t in messages}
        stamped = [(*r[:3], datetime.fromisoformat(times[r[1], r[2]]), *r[4:]) for r in rows]
        spark.createDataFrame(stamped, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/landing")
    start_topic_ingest(stream, "csv", f"{scratch_dir}/ok", f"{scratch_dir}/bad", f"{scratch_dir}/chk",
                       available_now=True).awaitTermination()
    got = read_landed(spark, f"{scratch_dir}/ok").collect()
    assert sorted((r["partition"], r["offset"]) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def _landed_readings(spark, base, landing):
    rows = read_table(spark, base, "sensor_readings", "seq", "id", "ts", "vc", "arrived_at")
    lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 3 + 1
    for part in range(3):
        rows.where((F.col("seq") >= lo + part * step) & (F.col("seq") < lo + (part + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(landing)
    return rows


def _run_to_folder(df, out, checkpoint):
    query = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def test_arrival_order_state_streams_equal_batch(spark, data_dir, scratch_dir):
    from sluice.operators import running, windows
    from sluice.sources.tables import read_table_stream
    from sluice.streaming import keyed_state

    rows = _landed_readings(spark, f"{data_dir}/odd", f"{scratch_dir}/landing")
    jobs = {
        "first": (keyed_state.first_seen_stream,
                  running.first_seen(rows, ["id", "vc"], "seq", ["ts"]).select(
                      "seq", "id", "vc", "first_seq", "first_ts")),
        "top": (keyed_state.running_top_k_stream,
                running.running_top_k(rows, "id", "seq", "vc", 3).select("seq", "id", "topk")),
        "count": (keyed_state.count_window_sliding_stream,
                  windows.count_windows_sliding(rows, ["id"], "seq", 5, 2, "vc").select(
                      "id", "seq", "rows", "vc_sum")),
        "tumbling": (keyed_state.count_window_tumbling_stream,
                     windows.count_windows_tumbling(rows, ["id"], "seq", 5, "vc").select(
                         "id", "window_no", "first_seq", "last_seq", "vc_sum")),
    }
    for name, (job, expected) in jobs.items():
        stream = read_table_stream(spark, f"{scratch_dir}/landing", "sensor_readings", max_files_per_trigger=1)
        _run_to_folder(job(stream), f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-chk")
        got = spark.read.parquet(f"{scratch_dir}/{name}").select(*expected.columns)
        assert canonical(got.collect()) == canonical(expected.collect()), name


def test_builtin_streams_equal_batch(spark, data_dir, scratch_dir):
    from sluice.plans import sensors, sensor_windows, topics as topic_jobs
    from sluice.sources.tables import read_table_stream
    from sluice.streaming import relay

    base = f"{data_dir}/sf0.001"
    landing = f"{scratch_dir}/landing"
    _landed_readings(spark, base, landing)
    # A made-up reading a day later moves the watermark past every real row.
    last = read_table(spark, base, "sensor_readings").agg(F.max("seq"), F.max("ts")).first()
    spark.createDataFrame([(last[0] + 1, "flush", last[1] + 86_400_000, 0, None)],
                          "seq bigint, id string, ts bigint, vc int, arrived_at timestamp") \
        .write.mode("append").parquet(landing)
    stream = read_table_stream(spark, landing, "sensor_readings", max_files_per_trigger=1)
    _run_to_folder(relay.event_timer_stream(stream, disorder="1 hour"), f"{scratch_dir}/timers",
                   f"{scratch_dir}/timers-chk")
    got = spark.read.parquet(f"{scratch_dir}/timers").where(F.col("id") != "flush")
    assert canonical(got.collect()) == canonical(sensors.event_timer(spark, base).collect())

    stream = read_table_stream(spark, landing, "sensor_readings", max_files_per_trigger=1)
    timed = stream.withColumn("rt", F.timestamp_millis("ts"))
    _run_to_folder(relay.session_stream(timed, "rt", "5 seconds", "1 hour"), f"{scratch_dir}/sessions",
                   f"{scratch_dir}/sessions-chk")
    got = spark.read.parquet(f"{scratch_dir}/sessions").where(F.col("id") != "flush")
    assert canonical(got.collect()) == canonical(sensor_windows.session_event_time(spark, base).collect())

    messages = read_table(spark, base, "topic_messages")
    messages.write.mode("append").parquet(f"{scratch_dir}/topic")
    topic_stream = read_table_stream(spark, f"{scratch_dir}/topic", "topic_messages")
    _run_to_folder(relay.relay_stream(spark, topic_stream), f"{scratch_dir}/relay", f"{scratch_dir}/relay-chk")
    got = spark.read.parquet(f"{scratch_dir}/relay")
    assert canonical(got.collect()) == canonical(topic_jobs.topic_sql_relay(spark, base).collect())


def test_user_aggregates_on_a_stream_equal_batch(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F2

    from sluice.functions import udfs
    from sluice.plans import sensors, udf_jobs
    from sluice.sources.tables import read_table_stream
    from sluice.streaming import keyed_state

    base = f"{data_dir}/odd"
    _landed_readings(spark, base, f"{scratch_dir}/landing")
    cases = [("avg", udfs.Average(), "id string, vc_avg double, version bigint", udf_jobs.udf_aggregate_avg),
             ("top2", udfs.TopK(2), "id string, vc int, rnk int, version bigint", sensors.top2_per_sensor)]
    for name, acc, schema, batch_job in cases:
        stream = read_table_stream(spark, f"{scratch_dir}/landing", "sensor_readings", max_files_per_trigger=1)
        out = f"{scratch_dir}/{name}"
        _run_to_folder(keyed_state.aggregate_stream(stream, "id", "vc", acc, schema), out, f"{out}-chk")
        written = spark.read.parquet(out)
        newest = written.groupBy("id").agg(F2.max("version").alias("version"))
        got = written.join(newest, ["id", "version"]).drop("version")
        expected = batch_job(spark, base)
        assert canonical(got.select(*expected.columns).collect()) == canonical(expected.collect()), name


def test_wall_clock_rising_alert_fires_after_the_delay(spark, scratch_dir):
    import time

    from sluice.streaming.timers import rising_alert_wall_clock

    landing = f"{scratch_dir}/landing"
    rows = [(1, "a", 0, 1), (2, "a", 0, 2), (3, "b", 0, 5), (4, "b", 0, 4)]
    spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int").write.parquet(landing)
    stream = spark.readStream.schema("seq bigint, id string, ts bigint, vc int").parquet(landing)
    query = (rising_alert_wall_clock(stream, delay_ms=1000).writeStream.format("memory")
             .queryName("wall_clock_alerts").option("checkpointLocation", f"{scratch_dir}/chk")
             .trigger(processingTime="500 milliseconds").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("wall_clock_alerts").count() == 0:
            time.sleep(0.5)
        got = [(r.id, r.set_seq) for r in spark.table("wall_clock_alerts").collect()]
    finally:
        query.stop()
    assert got == [("a", 1)]


def test_window_join_and_csv_file_streams(spark, data_dir, scratch_dir):
    from sluice.plans import sensor_windows
    from sluice.sinks import files
    from sluice.sources import topics as topic_sources
    from sluice.sources.tables import read_table_stream
    from sluice.streaming import relay

    base = f"{data_dir}/sf0.001"
    read_table(spark, base, "sensor_readings").write.parquet(f"{scratch_dir}/readings")
    read_table(spark, base, "topic_messages").write.parquet(f"{scratch_dir}/messages")
    a = read_table_stream(spark, f"{scratch_dir}/readings", "sensor_readings").select(
        F.col("seq").alias("a_seq"), "id", F.col("ts").alias("a_ts"), F.col("vc").alias("a_vc"), "arrived_at")
    messages = read_table_stream(spark, f"{scratch_dir}/messages", "topic_messages")
    decoded, _ = topic_sources.json_sensor_readings(messages, keep=("timestamp",))
    b = decoded.where(F.col("id").isNotNull()).select(
        F.col("partition").alias("b_partition"), F.col("offset").alias("b_offset"), "id",
        F.col("vc").alias("b_vc"), F.col("timestamp").alias("b_time"))
    joined = relay.window_join_stream(a, b, "id", "arrived_at", "b_time", "20 seconds", "1 day").select(
        "a_seq", "b_partition", "b_offset", "id", "a_ts",
        (F.col("a_vc").cast("long") + F.col("b_vc").cast("long")).alias("vc_total"), "window_start")
    _run_to_folder(joined, f"{scratch_dir}/joined", f"{scratch_dir}/joined-chk")
    got = spark.read.parquet(f"{scratch_dir}/joined")
    assert canonical(got.collect()) == canonical(sensor_windows.window_join(spark, base).collect())

    stream = read_table_stream(spark, f"{scratch_dir}/readings", "sensor_readings").select("id", "ts", "vc")
    query = files.stream_delimited(stream, f"{scratch_dir}/csv", f"{scratch_dir}/csv-chk")
    query.processAllAvailable()
    query.stop()
    back = files.read_delimited(spark, f"{scratch_dir}/csv", files.SENSOR_FILE_SCHEMA)
    assert canonical(back.collect()) == canonical(read_table(spark, base, "sensor_readings", "id", "ts", "vc").collect())


def test_side_outputs_stream(spark, data_dir, scratch_dir):
    from sluice.operators.alerts import side_output_flag
    from sluice.sources.tables import read_table_stream
    from sluice.streaming.relay import start_side_outputs

    base = f"{data_dir}/odd"
    rows = read_table(spark, base, "sensor_readings")
    rows.write.parquet(f"{scratch_dir}/landing")
    stream = read_table_stream(spark, f"{scratch_dir}/landing", "sensor_readings")
    flagged = side_output_flag(stream.select("seq", "id", "ts", "vc"), F.col("vc") > 5)
    start_side_outputs(flagged, f"{scratch_dir}/main", f"{scratch_dir}/alerts", f"{scratch_dir}/chk",
                       available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/main").count() == rows.count()
    assert spark.read.parquet(f"{scratch_dir}/alerts").count() == rows.where("vc > 5").count()


def test_word_counts_before_any_batch_are_empty(spark, scratch_dir):
    got = word_count.word_counts(spark, f"{scratch_dir}/no-sink-yet")
    assert got.count() == 0 and got.columns == ["word", "cnt"]


def test_window_fold_stream_equals_batch(spark, data_dir, scratch_dir):
    import datetime

    from sluice.plans import sensor_windows
    from sluice.sources.tables import read_table_stream
    from sluice.streaming.relay import window_fold_stream

    base = f"{data_dir}/sf0.001"
    landing = f"{scratch_dir}/landing"
    rows = _landed_readings(spark, base, landing)
    last = rows.agg(F.max("seq"), F.max("arrived_at")).first()
    # A made-up reading a day later moves the watermark past every real row.
    spark.createDataFrame([(last[0] + 1, "flush", 0, 0, last[1] + datetime.timedelta(days=1))],
                          "seq bigint, id string, ts bigint, vc int, arrived_at timestamp") \
        .write.mode("append").parquet(landing)
    stream = read_table_stream(spark, landing, "sensor_readings", max_files_per_trigger=1)
    _run_to_folder(window_fold_stream(stream, disorder="1 hour"), f"{scratch_dir}/fold", f"{scratch_dir}/fold-chk")
    got = spark.read.parquet(f"{scratch_dir}/fold").where(F.col("id") != "flush")
    assert canonical(got.collect()) == canonical(sensor_windows.window_fold(spark, base).collect())


def test_site_traffic_is_current_after_each_landing_and_across_snapshots(spark, scratch_dir, monkeypatch):
    from sluice.sources.tables import SCHEMAS, read_table_stream
    from sluice.streaming import shop_counts, sinks

    monkeypatch.setattr(sinks.batch_writer, "__defaults__", (2,))  # a snapshot every second batch
    # Made-up clicks: user 1 returns in a later landing, and only 'pv' counts.
    landings = [[(1, "pv"), (2, "pv"), (1, "pv")], [(3, "PV"), (4, None)], [(1, "pv"), (5, "pv")], [(2, "pv")], [(6, "pv")]]
    landing, sink, checkpoint = (f"{scratch_dir}/{p}" for p in ("landing", "sink", "checkpoint"))
    assert tuple(shop_counts.site_traffic(spark, sink).first()) == (0, 0)
    found = []
    for i, clicks in enumerate(landings):
        rows = [(10 * i + k, user, 0, 0, kind, 0) for k, (user, kind) in enumerate(clicks)]
        spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(landing)
        stream = read_table_stream(spark, landing, "user_behavior")
        shop_counts.start_site_traffic(stream, sink, checkpoint, available_now=True).awaitTermination()
        found.append(tuple(shop_counts.site_traffic(spark, sink).first()))
    assert found == [(3, 2), (3, 2), (5, 3), (6, 3), (7, 4)]
    assert len(os.listdir(f"{sink}/snapshots")) == 2
