"""Randomised inputs checked against plain Python loops that follow each
rule row by row (reconciliation, failure streaks, greedy patterns, rising
timers, running top-k, watermarked windows and sessions)."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import alerts, joins, patterns, running, windows

SEEDS = [1, 2, 3]


def _reconcile_loop(rows):
    """rows: (tx, side, seq, t); consuming walk per id."""
    out = []
    by_tx = defaultdict(list)
    for r in rows:
        by_tx[r[0]].append(r)
    for tx, items in by_tx.items():
        waiting = None
        for tx_, side, seq, t in sorted(items, key=lambda r: (r[3], r[1], r[2])):
            if waiting is not None and waiting[1] != side:
                out.append((tx, waiting[2] if waiting[1] == 0 else seq, seq if side == 1 else waiting[2]))
                waiting = None
            else:
                waiting = (tx, side, seq)
    return sorted(out)


@pytest.mark.parametrize("seed", SEEDS)
def test_reconcile_consuming_matches_walk(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"tx{rnd.randrange(40)}", rnd.randrange(2), seq, rnd.randrange(30)) for seq in range(400)]
    pays = spark.createDataFrame([(tx, seq, t, seq * 10) for tx, side, seq, t in rows if side == 0],
                                 "tx_id string, seq bigint, event_time bigint, order_id bigint")
    recs = spark.createDataFrame([(tx, seq, t, "card") for tx, side, seq, t in rows if side == 1],
                                 "tx_id string, seq bigint, event_time bigint, pay_channel string")
    got = sorted((m.tx_id, m.pay_seq, m.receipt_seq) for m in joins.reconcile_consuming(pays, recs).collect())
    assert got == _reconcile_loop(rows)


def _streaks_loop(rows, within):
    out = []
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[1]].append(r)
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[3], r[0]))
        run = []
        for seq, _, kind, t in items + [(None, user, "end", None)]:
            if kind == "fail":
                run.append((seq, t))
                continue
            for i in range(len(run)):
                for j in range(i + 1, len(run)):
                    if run[j][1] - run[i][1] < within:
                        out.append((run[i][0], run[j][0], j - i + 1))
            run = []
    return sorted(out)


@pytest.mark.parametrize("seed", SEEDS)
def test_failure_streaks_match_loop(spark, seed):
    rnd = random.Random(seed)
    rows = [(seq, rnd.randrange(4), rnd.choice(["fail", "fail", "fail", "success"]), rnd.randrange(60))
            for seq in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, event_type string, event_time bigint")
    got = sorted((r.first_seq, r.last_seq, r.fails) for r in patterns.failure_streaks(
        df, "user_id", "event_time", "seq", "event_type", "fail", 2).collect())
    assert got == _streaks_loop(rows, 2)


def _greedy_loop(rows, k=3):
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    out, a_seen = [], []
    for i, (seq, is_a, t, is_b) in enumerate(ordered):
        if is_a:
            a_seen.append(seq)
            if i + 1 < len(ordered) and ordered[i + 1][3]:
                n = ordered[i + 1]
                for j in range(1, k + 1):
                    if len(a_seen) >= j and (j == k or not n[1]):
                        out.append((tuple(a_seen[-j:]), j, n[0]))
    return sorted(out)


@pytest.mark.parametrize("seed", SEEDS)
def test_greedy_repeat_matches_loop(spark, seed):
    rnd = random.Random(seed)
    rows = [(seq, rnd.random() < 0.4, rnd.randrange(200), rnd.random() < 0.3) for seq in range(600)]
    df = spark.createDataFrame(rows, "seq bigint, a boolean, ts bigint, b boolean")
    got = sorted((tuple(r.a_seqs), r.a_count, r.b_seq) for r in patterns.greedy_repeat_then(
        df, ["ts", "seq"], "seq", F.col("a"), F.col("b"), 3).collect())
    assert got == _greedy_loop(rows)


def _rising_loop(rows, delay):
    out = []
    by_id = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            by_id[r[1]].append(r)
    for key, items in by_id.items():
        prev = deadline = setter = None
        for seq, _, t, v in sorted(items, key=lambda r: (r[2], r[0])):
            if deadline is not None and deadline < t:
                out.append((key, deadline, setter))
                deadline = None
            if prev is None or v > prev:
                if deadline is None:
                    deadline, setter = t + delay, seq
            else:
                deadline = None
            prev = v
        if deadline is not None:
            out.append((key, deadline, setter))
    return sorted(out)


@pytest.mark.parametrize("seed", SEEDS)
def test_rising_alerts_match_loop(spark, seed):
    rnd = random.Random(seed)
    rows = [(seq, f"s{rnd.randrange(3)}", rnd.randrange(0, 40) * 500, rnd.choice([None, 1, 2, 3, 4, 5, 6]))
            for seq in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    fired = alerts.rising_alerts(df, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", 5000)
    got = sorted((r._key, r._deadline, r.set_seq) for r in fired.collect())
    assert got == _rising_loop(rows, 5000)


@pytest.mark.parametrize("seed", SEEDS)
def test_running_top3_matches_loop(spark, seed):
    rnd = random.Random(seed)
    rows = [(seq, f"s{rnd.randrange(3)}", seq, rnd.choice([None, *range(10)])) for seq in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    expected, best = {}, defaultdict(list)
    for seq, key, _, v in rows:
        if v is not None:
            best[key] = sorted(best[key] + [v], reverse=True)[:3]
            expected[seq] = best[key]
    got = {r.seq: list(r.topk) for r in running.running_top_k(df, "id", "seq", "vc", 3).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", SEEDS)
def test_watermarked_windows_match_loop(spark, seed):
    rnd = random.Random(seed)
    rows, clock = [], 100_000
    for seq in range(400):
        clock += rnd.randrange(0, 800)
        late = rnd.choice([0, 0, 0, 1500, 4000, 20_000])
        rows.append((seq, f"s{rnd.randrange(3)}", max(0, clock - late), 1))
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    for size, slide, delay, lateness in [(5000, None, 2001, 0), (6000, 3000, 2001, 0), (5000, None, 2001, 10_000)]:
        expected, high = defaultdict(int), None
        step = slide or size
        for seq, key, ts, _ in rows:
            wm = None if high is None else high - delay
            start = ts - ts % step
            while start + size > ts:
                if wm is None or wm < start + size - 1 + lateness:
                    expected[(key, start)] += 1
                start -= step
            high = ts if high is None else max(high, ts)
        counted = windows.counted_rows(df, "seq", "ts", size, slide, delay, lateness)
        got = {(r.id, r[windows.WINDOW_START]): r["count"]
               for r in counted.groupBy("id", windows.WINDOW_START).count().collect()}
        assert got == dict(expected)


@pytest.mark.parametrize("seed", SEEDS)
def test_sessions_match_loop(spark, seed):
    rnd = random.Random(seed)
    rows = [(seq, f"s{rnd.randrange(3)}", rnd.randrange(0, 120) * 1000, 1) for seq in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    expected = []
    by_id = defaultdict(list)
    for seq, key, ts, _ in rows:
        by_id[key].append(ts)
    for key, times in by_id.items():
        times.sort()
        start = prev = times[0]
        cnt = 0
        for t in times:
            if t - prev > 5000:
                expected.append((key, start, prev + 5000, cnt))
                start, cnt = t, 0
            cnt += 1
            prev = t
        expected.append((key, start, prev + 5000, cnt))
    found = windows.sessions(df, ["id"], "ts", F.lit(5000).cast("long"), "seq")
    assert sorted(tuple(r) for r in found.select("id", "start", "end", "cnt").collect()) == sorted(expected)


def test_one_long_rise_matches_loop(spark):
    rnd = random.Random(5)
    times, t = [], 0
    for _ in range(1500):
        t += rnd.choice([0, 1, 500, 4999, 5000, 5001, 40_000])
        times.append(t)
    rows = [(seq, "a", at, seq) for seq, at in enumerate(times)] + [(1500, "a", t + 1, 0), (1501, "b", 7, 1)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    fired = alerts.rising_alerts(df, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", 5000, rows_per_bucket=200)
    assert sorted((r._key, r._deadline, r.set_seq) for r in fired.collect()) == _rising_loop(rows, 5000)


@pytest.mark.parametrize("size,slide", [(5, 2), (3, 7), (1, 1), (12, 5)])
def test_sliding_count_windows_match_loop(spark, size, slide):
    rnd = random.Random(size)
    rows = [(seq, rnd.choice("aaab"), rnd.choice([None, 1, 2, 3])) for seq in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int")
    expected, seen = [], defaultdict(list)
    for seq, key, v in rows:
        seen[key].append(v)
        if len(seen[key]) % slide == 0:
            last = seen[key][-size:]
            present = [x for x in last if x is not None]
            expected.append((key, seq, len(last), sum(present) if present else None))
    got = windows.count_windows_sliding(df, ["id"], "seq", size, slide, "vc", rows_per_bucket=10)
    assert sorted((r.id, r.seq, r.rows, r.vc_sum) for r in got.collect()) == sorted(expected)
