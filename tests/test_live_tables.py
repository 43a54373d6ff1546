"""Live totals, relayed topics and followed tables over rows that land in any order,
partly twice, with stops in between."""

import random

from pyspark.sql import functions as F

from sluice.plans import changes, topics
from sluice.sources.tables import read_table, read_table_stream
from sluice.streaming import deliveries, snapshots
from tests.sql_check import canonical


def test_offsets_are_known_as_ranges():
    rng = random.Random(1)
    ranges, seen = [], set()
    for offset in [rng.randrange(60) for _ in range(400)]:
        assert deliveries.add_offset(ranges, offset) == (offset not in seen)
        seen.add(offset)
        assert [o for begin, end in zip(ranges[::2], ranges[1::2]) for o in range(begin, end)] == sorted(seen)
        assert len(set(ranges)) == len(ranges)
    assert ranges == [0, 60]


def _landings(df, folder, by):
    """``df`` in three landings in no order; a part of the first one lands again with the last."""
    part = F.pmod(F.xxhash64(by), F.lit(3))
    for rows in (df.where(part == 0), df.where(part == 1), df.where(part == 2).union(df.where(part == 0).limit(500))):
        rows.coalesce(1).write.mode("append").parquet(folder)
        yield


def test_topic_totals_are_exact_after_each_landing(spark, data_dir, scratch_dir):
    messages = read_table(spark, f"{data_dir}/odd", "topic_messages")
    for _ in _landings(messages, f"{scratch_dir}/topic_messages.parquet", "offset"):
        stream = read_table_stream(spark, f"{scratch_dir}/topic_messages.parquet", "topic_messages")
        deliveries.start_topic_totals(stream, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
        expected = topics.topic_sensor_count_sum(spark, scratch_dir)
        assert canonical(deliveries.topic_totals(spark, f"{scratch_dir}/sink").collect()) == canonical(expected.collect())


def test_relayed_messages_arrive_once(spark, data_dir, scratch_dir):
    messages = read_table(spark, f"{data_dir}/sf0.001", "topic_messages")
    for _ in _landings(messages, f"{scratch_dir}/landing", "offset"):
        stream = read_table_stream(spark, f"{scratch_dir}/landing", "topic_messages")
        deliveries.start_relay(spark, stream, f"{scratch_dir}/topic", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    expected = topics.topic_sql_relay(spark, f"{data_dir}/sf0.001").select(F.concat_ws("-", "partition", "offset"), "value")
    got = spark.read.parquet(f"{scratch_dir}/topic").select("key", "value")
    assert expected.count() and canonical(got.collect()) == canonical(expected.collect())


def test_changes_wait_for_their_snapshot(spark, data_dir, scratch_dir):
    records = read_table(spark, f"{data_dir}/sf0.001", "sensor_changes")
    first = records.where("op != 'r' and position % 2 = 0")
    landings = [first, records.where("op = 'r' and topic like '%plant%'"), records.where("op = 'r' and topic not like '%plant%'"),
                records.where("op != 'r' and position % 2 = 1").union(first)]
    output = f"{scratch_dir}/output"
    for n, rows in enumerate(landings):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = read_table_stream(spark, f"{scratch_dir}/landing", "sensor_changes")
        snapshots.start_following(stream, changes.LISTED_TABLES, output, f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
        got = snapshots.followed_records(spark, output)
        assert n or got.isEmpty()
    assert canonical(got.collect()) == canonical(changes.cdc_snapshot_then_changes(spark, f"{data_dir}/sf0.001").collect())
