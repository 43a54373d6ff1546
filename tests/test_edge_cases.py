"""Small hand-built inputs with the awkward shapes: ties, repeats, nulls,
boundaries exactly on a limit, and empty input."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.functions.parsing import parse_sensor_csv
from sluice.functions.strings import split_drop_trailing
from sluice.operators import alerts, joins, patterns, running, windows
from sluice.plans.text import words
from sluice.sources import changes, topics

READING = "seq bigint, id string, ts bigint, vc int"


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def five_readings(spark):
    return readings(spark, [(1, "sensor_1", 1000, 20), (2, "sensor_2", 2000, 10), (3, "sensor_1", 3000, 50),
                            (4, "sensor_2", 4000, 30), (5, "sensor_1", 5000, 50)])


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_running_sum_and_average(spark):
    totals = running.running_totals(five_readings(spark), "id", "seq", "vc")
    assert by_seq(totals, "id", "run_sum", "run_rows") == [
        ("sensor_1", 20, 1), ("sensor_2", 10, 1), ("sensor_1", 70, 2), ("sensor_2", 40, 2), ("sensor_1", 120, 3)]


def test_jump_alert_first_row_never_alerts(spark):
    df = readings(spark, [(1, "a", 0, 10), (2, "a", 1, 20), (3, "a", 2, 31), (4, "a", 3, None)])
    flags = running.jump_flags(df, "id", "seq", "vc", 10)
    assert by_seq(flags, "seq", "prev_vc", "alert") == [(1, None, False), (2, 10, False), (3, 20, True)]


def test_running_top3_keeps_equal_values(spark):
    top = running.running_top_k(five_readings(spark), "id", "seq", "vc", 3)
    got = {r.seq: list(r.topk) for r in top.collect()}
    assert got == {1: [20], 3: [50, 20], 5: [50, 50, 20], 2: [10], 4: [30, 10]}


def test_top2_equal_values_take_both_ranks(spark):
    df = readings(spark, [(1, "a", 0, 7), (2, "a", 1, 7), (3, "a", 2, 3), (4, "b", 0, 5), (5, "b", 1, None)])
    got = sorted(tuple(r) for r in running.top_k_per_key(df, "id", "vc", 2).collect())
    assert got == [("a", 7, 1), ("a", 7, 2), ("b", 5, 1)]


def test_changelog_retracts_and_skips_unchanged(spark):
    df = readings(spark, [(1, "a", 0, 10), (2, "a", 1, 20), (3, "a", 2, 0), (4, "a", 3, 40)])
    log = running.retract_changelog(df, "id", "seq", "vc")
    got = sorted((r.seq, not r.is_add, r.vc_sum) for r in log.collect())
    assert [(s, "-" if retract else "+", v) for s, retract, v in got] == [
        (1, "+", 10), (2, "+", 30), (2, "-", 10), (4, "+", 70), (4, "-", 30)]


def test_first_seen_null_level_is_one_key(spark):
    df = readings(spark, [(1, "a", 10, None), (2, "a", 20, 5), (3, "a", 30, None), (4, "a", 40, 5)])
    got = by_seq(running.first_seen(df, ["id", "vc"], "seq", ["ts"]), "seq", "first_seq", "first_ts")
    assert got == [(1, 1, 10), (2, 2, 20), (3, 1, 10), (4, 2, 20)]


def test_count_windows(spark):
    df = readings(spark, [(i, "a", i, 1) for i in range(1, 10)])
    tumbling = windows.count_windows_tumbling(df, ["id"], "seq", 5, "vc").collect()
    assert [(r.window_no, r.first_seq, r.last_seq, r.vc_sum) for r in tumbling] == [(1, 1, 5, 5)]
    sliding = windows.count_windows_sliding(df, ["id"], "seq", 5, 2, "vc")
    assert by_seq(sliding, "seq", "rows", "vc_sum") == [(2, 2, 2), (4, 4, 4), (6, 5, 5), (8, 5, 5)]


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = readings(spark, [(1, "a", 0, 1), (2, "a", 5000, 1), (3, "a", 11000, 1)])
    found = windows.sessions(df, ["id"], "ts", F.lit(5000).cast("long"), "seq")
    assert sorted((r.start, r.end, r.cnt) for r in found.collect()) == [(0, 10000, 2), (11000, 16000, 1)]


def test_allowed_lateness_counts_late_rows_then_drops(spark):
    df = readings(spark, [(1, "a", 101_000, 1), (2, "a", 107_000, 1), (3, "a", 102_000, 1),
                          (4, "a", 118_000, 1), (5, "a", 104_000, 1)])
    counted = windows.counted_rows(df, "seq", "ts", 5000, None, 2001, 10_000)
    counts = dict(counted.groupBy(windows.WINDOW_START).count().collect())
    assert counts == {100_000: 2, 105_000: 1, 115_000: 1}
    strict = windows.counted_rows(df, "seq", "ts", 5000, None, 2001, 0)
    assert dict(strict.groupBy(windows.WINDOW_START).count().collect()) == {100_000: 1, 105_000: 1, 115_000: 1}


def test_empty_input_keeps_schema(spark):
    empty = readings(spark, [])
    assert running.running_totals(empty, "id", "seq", "vc").count() == 0
    assert windows.counted_rows(empty, "seq", "ts", 5000, None, 2001).count() == 0
    fired = alerts.rising_alerts(empty, "id", ["seq"], F.col("ts"), "seq", "vc", 5000)
    assert fired.count() == 0 and fired.columns == ["_key", "_deadline", "set_seq"]


def test_rising_alert_boundaries(spark):
    single = readings(spark, [(1, "a", 0, 10)])
    fired = alerts.rising_alerts(single, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", 5000).collect()
    assert [(r._deadline, r.set_seq) for r in fired] == [(5000, 1)]
    equal = readings(spark, [(1, "a", 0, 10), (2, "a", 5000, 10)])
    assert alerts.rising_alerts(equal, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", 5000).count() == 0
    rearm = readings(spark, [(1, "a", 0, 1), (2, "a", 1000, 2), (3, "a", 6000, 3), (4, "a", 7000, 1)])
    fired = alerts.rising_alerts(rearm, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", 5000).collect()
    assert sorted((r._deadline, r.set_seq) for r in fired) == [(5000, 1)]


ORDER = "seq bigint, order_id bigint, event_type string, event_time bigint"


def test_order_timeout_limits(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 900),
            (3, 2, "create", 0), (4, 2, "pay", 899),
            (5, 3, "create", 0), (6, 3, "modify", 10), (7, 3, "pay", 20),
            (8, 4, "create", 50),
            (9, 5, "pay", 5)]
    events = spark.createDataFrame(rows, ORDER)
    got = sorted(tuple(r) for r in patterns.order_timeouts(
        events, "order_id", "event_time", "seq", "event_type", "create", "pay", 900).collect())
    assert got == [(1, 1, 0, None, "timeout"), (2, 3, 0, 899, "matched"), (4, 8, 50, None, "timeout")]


def _payments(spark, sides):
    pays, receipts = [], []
    for seq, side in enumerate(sides, start=1):
        if side == "p":
            pays.append(("tx", seq, seq, 100 + seq))
        else:
            receipts.append(("tx", seq, seq, "card"))
    p = spark.createDataFrame(pays, "tx_id string, seq bigint, event_time bigint, order_id bigint")
    r = spark.createDataFrame(receipts, "tx_id string, seq bigint, event_time bigint, pay_channel string")
    return p, r


def test_reconcile_consuming_and_retaining(spark):
    p, r = _payments(spark, "pprr")
    once = [(m.pay_seq, m.receipt_seq) for m in joins.reconcile_consuming(p, r).collect()]
    assert once == [(2, 3)]
    kept = sorted((m.side, m.seq) for m in joins.reconcile_retaining(p, r).collect())
    assert kept == [("receipt", 3), ("receipt", 4)]


def test_failure_streaks_sub_runs(spark):
    rows = [(1, 1, "fail", 7), (2, 1, "fail", 8), (3, 1, "fail", 9), (4, 1, "success", 9),
            (5, 1, "fail", 9), (6, 2, "fail", 0), (7, 2, "fail", 0)]
    events = spark.createDataFrame(rows, "seq bigint, user_id bigint, event_type string, event_time bigint")
    got = sorted((r.first_seq, r.last_seq, r.fails) for r in patterns.failure_streaks(
        events, "user_id", "event_time", "seq", "event_type", "fail", 2).collect())
    assert got == [(1, 2, 2), (2, 3, 2), (6, 7, 2)]


def test_greedy_repeat_then(spark):
    rows = [(1, "sensor_1", 1, 1), (2, "sensor_1", 2, 1), (3, "sensor_1", 3, 30), (4, "sensor_2", 4, 30)]
    df = readings(spark, rows)
    got = sorted((list(r.a_seqs), r.a_count, r.b_seq) for r in patterns.greedy_repeat_then(
        df, ["ts", "seq"], "seq", F.col("id") == "sensor_1", F.col("vc") == 30, 3).collect())
    assert got == [([1, 2, 3], 3, 4), ([2, 3], 2, 4), ([3], 1, 4)]


def test_split_keeps_leading_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_",), ("abc",), ("___",), ("",), ("_a__b",), (None,)], "s string")
    got = [r.p for r in df.select(split_drop_trailing("s", "_").alias("p")).collect()]
    assert got == [["sensor", "1"], ["sensor"], ["abc"], [], [""], ["", "a", "", "b"], None]


def test_words_split_on_single_spaces_only(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",), ("\ta b",), ("Café  café",)], "v string")
    got = [r.w for r in df.select(words("v").alias("w")).collect()]
    assert got == [["a", "", "b"], [""], [], ["\ta", "b"], ["Café", "", "café"]]


def test_strict_sensor_line_parsing(spark):
    lines = [" sensor_4 , 1,2", "s,1,2\r", "s,1.5,2", "s,1,2,extra", "S,-1,2", ",1,2", "s,1",
             "s,99999999999,1", "s,1,99999999999", "s,+1,2", None]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    id_, ts, vc, reason = parse_sensor_csv(F.col("v"))
    got = [(r.id, r.ts, r.vc) if r.reason is None else None
           for r in df.select(id_.alias("id"), ts.alias("ts"), vc.alias("vc"), reason.alias("reason")).collect()]
    assert got == [None, None, None, ("s", 1, 2), ("S", -1, 2), None, None, ("s", 99999999999, 1), None, None, None]


def test_json_topic_decoding(spark):
    # Made-up messages covering each decoding rule.
    values = [b'{"id":"s","ts":1,"vc":2}', b'{"id":"s","ts":1,"vc":"2"}', b'{"id":"s","ts":1,"extra":[1]}',
              b'{"id":"s","ts":1,"vc":null}', b'{"id":"s","ts":1', b'\xff{}', None, b'[1,2]', b'{"id":5,"ts":1,"vc":2}']
    rows = [("sensor_json", 0, i, v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    ok, bad = topics.json_sensor_readings(msgs)
    got = {r.offset: (r.id, r.ts, r.vc) for r in ok.collect()}
    assert got == {0: ("s", 1, 2), 1: ("s", 1, None), 2: ("s", 1, None), 3: ("s", 1, None), 8: (None, 1, 2)}
    assert sorted(r.offset for r in bad.collect()) == [4, 5, 6, 7]


def test_topic_text_replaces_invalid_bytes(spark):
    values = [b"ok", b"a\xffb", b"\xe2\x82", "é".encode(), None]
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows + rows[:1], "topic string, partition int, offset bigint, value binary")
    got = {r.offset: r.value_text for r in topics.text_values(msgs).collect()}
    assert got == {0: "ok", 1: "a�b", 2: "�", 3: "é", 4: None}


CHANGE = ("position bigint, topic string, op string, before struct<id:string,ts:bigint,vc:int>, "
          "after struct<id:string,ts:bigint,vc:int>, ts_ms bigint")


def test_current_rows_follow_the_highest_position(spark):
    t = "srv.plant.sensor"
    rows = [(10, t, "c", None, ("a", 1, 1), 0), (11, t, "u", ("a", 1, 1), ("a", 2, 2), 0),
            (12, t, "d", ("a", 2, 2), None, 0), (13, t, "c", None, ("a", 3, 3), 0),
            (13, t, "c", None, ("a", 3, 3), 0), (9, t, "u", ("a", 0, 0), ("a", 9, 9), 0),
            (14, t, "c", None, ("b", 1, 1), 0), (15, t, "d", ("b", 1, 1), None, 0)]
    df = spark.createDataFrame(rows, CHANGE)
    got = [tuple(r) for r in changes.current_rows(df).collect()]
    assert got == [("plant", "sensor", "a", 3, 3, 13)]


def test_scans_keep_rows_with_null_order_values(spark):
    from sluice.operators.scan import Running, running

    df = spark.createDataFrame([(None, "a", 1), (1, "a", 2), (2, "a", 3), (None, "b", 4)],
                               "seq bigint, id string, vc int")
    out = running(df, ["id"], ["seq"], [Running("s", "sum", F.col("vc"))], rows_per_bucket=1)
    got = sorted((r.id, r.seq if r.seq is not None else -1, r.s) for r in out.collect())
    assert got == [("a", -1, 1), ("a", 1, 3), ("a", 2, 6), ("b", -1, 4)]


def test_late_status_labels(spark):
    df = spark.createDataFrame([(None, 5000), (4998, 5000), (4999, 5000), (15_000, 5000)],
                               "wm bigint, end bigint")
    got = [r.s for r in df.select(windows.late_status(F.col("wm"), F.col("end"), 10_000).alias("s")).collect()]
    assert got == ["on_time", "on_time", "late", "dropped"]


def test_window_function_sees_every_row(spark):
    df = spark.createDataFrame([("a", 0, 1), ("a", 0, None), ("a", 1, 5), ("b", 0, 2)], "id string, w int, vc int")

    def describe(key, rows):
        # Made-up window function: the key, the row count and the levels in order of arrival.
        return {"id": key[0], "w": key[1], "rows": len(rows), "levels": ",".join(str(r["vc"]) for r in rows)}

    out = windows.apply_per_window(df, ["id", "w"], ["vc"], describe, "id string, w int, rows bigint, levels string")
    got = sorted((r.id, r.w, r.rows) for r in out.collect())
    assert got == [("a", 0, 2), ("a", 1, 1), ("b", 0, 1)]


def test_a_long_rise_alerts_once(spark):
    # Levels 1 to 4 rise without a break; 9 and 10 form a run that ends exactly at its deadline.
    rows = [(1, "a", 0, 1), (2, "a", 4000, 2), (3, "a", 8000, 3), (4, "a", 16000, 4), (5, "a", 17000, 0),
            (6, "a", 20000, 9), (7, "a", 22000, 10), (8, "a", 25000, 10), (9, "b", 7, None), (10, "b", 9, 1)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    fired = alerts.rising_alerts_once(df, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", 5000).collect()
    assert sorted(tuple(r) for r in fired) == [("a", 5000, 1), ("b", 5009, 10)]
