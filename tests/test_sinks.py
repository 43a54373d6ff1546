"""Writers deliver exactly the payload rows, and replaying them changes
nothing where the target overwrites by key."""

from __future__ import annotations

import glob
import json
import os
import sqlite3
import uuid

from sluice.plans import publish
from sluice.sinks import files, keyvalue, relational
from tests.sql_check import canonical


class FileStore:
    """A stand-in store client for tests: each call appends one JSON line to a
    file of its own, so the test can replay the calls made by every task."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.jsonl"
        self.fh = open(self.path, "a")

    def set(self, key, value):
        self.fh.write(json.dumps(["set", key, value]) + "\n")

    def hset(self, name, field, value):
        self.fh.write(json.dumps(["hset", name, field, value]) + "\n")

    def bulk(self, payload):
        self.fh.write(json.dumps(["bulk", payload]) + "\n")

    def close(self):
        self.fh.close()


def replay(folder: str) -> list:
    calls = []
    for path in sorted(glob.glob(f"{folder}/*.jsonl")):
        with open(path) as fh:
            calls.extend(json.loads(line) for line in fh)
    return calls


def test_csv_file_table_round_trip(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    rows = publish.publish_filter_to_csv(spark, base, f"{scratch_dir}/table")
    back = files.read_delimited(spark, f"{scratch_dir}/table", files.SENSOR_FILE_SCHEMA)
    assert canonical(back.collect()) == canonical(rows.collect())
    text = "".join(open(p).read() for p in glob.glob(f"{scratch_dir}/table/*.csv"))
    assert text.count("\n") == rows.count()


def test_upsert_keeps_last_write_and_tolerates_replay(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    db = f"{scratch_dir}/store.db"
    with sqlite3.connect(db) as con:
        con.execute("CREATE TABLE sensor (id TEXT PRIMARY KEY, ts INTEGER, vc INTEGER)")
    for _ in range(2):
        publish.publish_db_upsert(spark, base, lambda: sqlite3.connect(db))
    with sqlite3.connect(db) as con:
        stored = con.execute("SELECT id, ts, vc FROM sensor").fetchall()
    assert canonical(stored) == canonical(publish.sensor_db_upsert(spark, base).collect())


def test_upsert_statement_dialects():
    assert relational.upsert_statement("t", ["id", "v"], "id") == (
        "INSERT INTO t (id, v) VALUES (?, ?) ON CONFLICT (id) DO UPDATE SET v = excluded.v")
    assert relational.upsert_statement("t", ["id", "v"], "id", "mysql") == (
        "INSERT INTO t (id, v) VALUES (%s, %s) ON DUPLICATE KEY UPDATE v = VALUES(v)")


def test_key_value_and_hash_writers(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    kv, hashes = f"{scratch_dir}/kv", f"{scratch_dir}/hash"
    os.makedirs(kv)
    os.makedirs(hashes)
    publish.publish_kv_latest(spark, base, lambda: FileStore(kv))
    publish.publish_kv_hash(spark, base, lambda: FileStore(hashes))
    store = {k: v for _, k, v in replay(kv)}
    assert canonical(store.items()) == canonical(publish.sensor_kv_latest(spark, base).collect())
    fields = {(n, f): v for _, n, f, v in replay(hashes)}
    assert canonical((n, f, v) for (n, f), v in fields.items()) == canonical(
        publish.sensor_kv_hash(spark, base).collect())


def test_search_index_bulk_requests(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    folder = f"{scratch_dir}/index"
    os.makedirs(folder)
    publish.publish_search_index(spark, base, lambda: FileStore(folder), bulk_size=2)
    index = {}
    for _, payload in replay(folder):
        lines = payload.strip("\n").split("\n")
        assert len(lines) <= 4
        for action, doc in zip(lines[::2], lines[1::2]):
            meta = json.loads(action)["index"]
            index[(meta["_index"], meta["_id"])] = doc
    assert canonical((n, i, d) for (n, i), d in index.items()) == canonical(
        publish.sensor_search_index(spark, base).collect())
    assert keyvalue.bulk_lines("sensor", "a", "{}") == ['{"index":{"_index":"sensor","_id":"a"}}', "{}"]


def test_pipe_delimited_table_with_line_separator(spark, scratch_dir):
    rows = [("a", 1, 2), ("b", 3, None)]
    df = spark.createDataFrame(rows, files.SENSOR_FILE_SCHEMA)
    df.write.option("sep", "|").option("lineSep", ";").csv(f"{scratch_dir}/pipes")
    back = files.read_delimited(spark, f"{scratch_dir}/pipes", files.SENSOR_FILE_SCHEMA, sep="|", line_sep=";")
    assert canonical(back.collect()) == canonical(rows)


def test_topic_partitions_spread_evenly(spark, data_dir):
    from sluice.sinks.topics import round_robin

    payload = round_robin(publish.sensor_topic_json(spark, f"{data_dir}/sf0.001"), 4)
    counts = sorted(r["count"] for r in payload.groupBy("partition").count().collect())
    assert len(counts) == 4 and counts[-1] - counts[0] <= 1 + payload.count() // 10


def test_keyed_topic_messages_carry_the_record_id_header(spark, data_dir):
    payload = publish.sensor_topic_keyed(spark, f"{data_dir}/sf0.001")
    messages = publish.topic_messages(payload)
    assert messages.columns == ["key", "value", "headers"]
    row = messages.first()
    assert row.key == b"sensor" and row.headers[0].key == "record_id"
    ids = {int(bytes(r.headers[0].value)) for r in messages.collect()}
    assert ids == {r.record_id for r in payload.collect()}
