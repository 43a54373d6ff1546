"""The bucketed scans equal plain per-key loops for every aggregate kind,
inclusive and exclusive, with and without keys, across many buckets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators.scan import Running, add_bucket, flagged_runs, next_row, running

KINDS = ["sum", "count", "max", "min", "last"]


def _loop(rows, keyed, kind, inclusive):
    state = defaultdict(list)
    out = {}
    for seq, key, v in sorted(rows):
        seen = state[key if keyed else None]
        window = seen + [v] if inclusive else list(seen)
        present = [x for x in window if x is not None]
        if kind == "sum":
            out[seq] = sum(present) if present else None
        elif kind == "count":
            out[seq] = len(present)
        elif kind == "max":
            out[seq] = max(present) if present else None
        elif kind == "min":
            out[seq] = min(present) if present else None
        else:
            out[seq] = present[-1] if present else None
        seen.append(v)
    return out


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_running_matches_loops(spark, keyed, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    rows = [(seq * 3, rnd.choice("abc"), rnd.choice([None, *range(-5, 6)])) for seq in range(150)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    specs = [Running(f"{kind}_{inc}", kind, F.col("v"), inclusive=inc) for kind in KINDS for inc in (True, False)]
    out = running(df, ["k"] if keyed else [], ["seq"], specs, rows_per_bucket)
    got = {r.seq: r for r in out.collect()}
    for kind in KINDS:
        for inc in (True, False):
            expected = _loop(rows, keyed, kind, inc)
            assert {s: getattr(r, f"{kind}_{inc}") for s, r in got.items()} == expected, (kind, inc)


@pytest.mark.parametrize("rows_per_bucket", [1, 5, 1000])
def test_flagged_runs_match_loop(spark, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    rows = [(seq, rnd.choice("ab"), rnd.choice([0, 1])) for seq in range(120)]
    df = spark.createDataFrame(rows, "seq bigint, k string, side int")
    value = F.struct(F.col("side").alias("side"), F.col("seq").alias("seq"))
    out = flagged_runs(df, ["k"], ["seq"], value,
                       lambda p, c: F.when(p.isNull() | (p["side"] != c["side"]), 1).otherwise(0),
                       "run", rows_per_bucket, previous="prev")
    got = {r.seq: (r.run, r.run_flag, None if r.prev is None else r.prev.seq) for r in out.collect()}
    expected, state = {}, {}
    for seq, key, side in rows:
        run, last = state.get(key, (0, None))
        flag = 1 if last is None or last[0] != side else 0
        run += flag
        expected[seq] = (run, flag, None if last is None else last[1])
        state[key] = (run, (side, seq))
    assert got == expected


def test_add_bucket_bounds_the_bucket_count(spark):
    df = spark.range(0, 10_000).withColumnRenamed("id", "seq")
    counts = add_bucket(df, ["seq"], rows_per_bucket=100, max_buckets=16).groupBy("_scan_bucket").count().collect()
    assert len(counts) <= 16 and sum(r["count"] for r in counts) == 10_000


@pytest.mark.parametrize("times", ["if(id = 0, 0, 1600000000000 + id)", "7", "if(id % 3 = 0, null, id)"])
def test_buckets_are_even_for_outlying_equal_and_missing_times(spark, times):
    df = spark.range(20_000).selectExpr("id as seq", f"cast({times} as bigint) as ts")
    marked = add_bucket(df, ["ts", "seq"], rows_per_bucket=1000)
    sizes = [r["count"] for r in marked.groupBy("_scan_bucket").count().collect()]
    assert len(sizes) == 20 and sum(sizes) == 20_000 and max(sizes) < 3000
    ranges = marked.groupBy("_scan_bucket").agg(
        F.min(F.struct("ts", "seq")).alias("lo"), F.max(F.struct("ts", "seq")).alias("hi")).orderBy("_scan_bucket").collect()
    place = lambda r: (r.ts is not None, r.ts or 0, r.seq)
    assert all(place(a.hi) < place(b.lo) for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_next_row_matches_loop(spark, keys, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    rows = [(seq, rnd.choice("abc"), rnd.choice([0, 5, 5, 5, 10**12])) for seq in range(100)]
    df = spark.createDataFrame(rows, "seq bigint, k string, ts bigint")
    out = next_row(df, keys, ["ts", "seq"], F.struct("seq"), "next", rows_per_bucket).collect()
    expected, last = {}, {}
    for seq, key, _ in sorted(rows, key=lambda r: (r[2], r[0]), reverse=True):
        expected[seq] = last.get(key if keys else None)
        last[key if keys else None] = seq
    assert {r.seq: r.next and r.next.seq for r in out} == expected
