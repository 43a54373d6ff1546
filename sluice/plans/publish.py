"""Publishing sensor readings: payloads for file tables, relational tables,
key-value stores, search indexes and message topics.

Each job returns the rows the target holds (or receives) after the job;
``publish_*`` functions send those rows with the writers in
:mod:`sluice.sinks`.  Documents are JSON objects with keys ``id``, ``ts``,
``vc`` in that order and a null ``vc`` left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions.payloads import csv_text, json_text, utf8_bytes
from sluice.operators.running import latest_rows
from sluice.plans.sensors import readings
from sluice.sinks import files, keyvalue, relational, topics

SENSOR_COLUMNS = ["id", "ts", "vc"]
STORE_NAME = "sensor"


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's last-written reading (highest seq): a partial ``max_by``
    per sensor, so the payload has one row per sensor whatever the input."""
    return latest_rows(readings(spark, base_dir, "seq", *SENSOR_COLUMNS), "id", "seq", SENSOR_COLUMNS)


def file_table_filter_to_csv(spark: SparkSession, base_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's readings, projected for the comma-delimited file table."""
    return readings(spark, base_dir, *SENSOR_COLUMNS).where(F.col("id") == sensor)


def publish_filter_to_csv(spark: SparkSession, base_dir: str, target: str, sensor: str = "sensor_1") -> DataFrame:
    """Append one sensor's readings to the file table at ``target``."""
    rows = file_table_filter_to_csv(spark, base_dir, sensor)
    files.append_delimited(rows, target, ",")
    return rows


FILE_TABLE_FILTER_TO_CSV_SQL = "SELECT id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'"


def sensor_db_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading, as appended to the relational table ``sensor``."""
    return readings(spark, base_dir, *SENSOR_COLUMNS)


def publish_db_append(spark: SparkSession, base_dir: str, url: str, properties: dict[str, str],
                      table: str = STORE_NAME) -> None:
    relational.append_jdbc(sensor_db_append(spark, base_dir), url, table, properties)


SENSOR_DB_APPEND_SQL = "SELECT id, ts, vc FROM sensor_readings"


def sensor_db_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The relational table after upserting every reading by sensor id."""
    return _latest(spark, base_dir)


def publish_db_upsert(spark: SparkSession, base_dir: str, connect, table: str = STORE_NAME,
                      dialect: str = "sqlite") -> None:
    relational.upsert_rows(sensor_db_upsert(spark, base_dir), connect, table, "id", SENSOR_COLUMNS, dialect)


LATEST_READING_SQL = "SELECT id, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM sensor_readings GROUP BY id"

_LATEST_DOC = """
SELECT id, '{' || concat_ws(',', '"id":' || to_json(id), '"ts":' || CAST(ts AS VARCHAR),
                            CASE WHEN vc IS NOT NULL THEN '"vc":' || CAST(vc AS VARCHAR) END) || '}' AS doc
FROM (SELECT id, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM sensor_readings GROUP BY id)
"""


def sensor_kv_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store entries after setting each sensor's latest reading under its id."""
    return _latest(spark, base_dir).select(F.col("id").alias("key"), json_text(*SENSOR_COLUMNS).alias("value"))


def publish_kv_latest(spark: SparkSession, base_dir: str, open_client) -> None:
    keyvalue.write_kv(sensor_kv_latest(spark, base_dir), open_client)


SENSOR_KV_LATEST_SQL = "SELECT id AS key, doc AS value FROM (" + _LATEST_DOC + ")"


def sensor_kv_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the store hash ``sensor`` after the job, one per sensor."""
    return _latest(spark, base_dir).select(F.lit(STORE_NAME).alias("hash_name"), F.col("id").alias("field"),
                                           json_text(*SENSOR_COLUMNS).alias("value"))


def publish_kv_hash(spark: SparkSession, base_dir: str, open_client) -> None:
    keyvalue.write_hash(sensor_kv_hash(spark, base_dir), open_client)


SENSOR_KV_HASH_SQL = "SELECT 'sensor' AS hash_name, id AS field, doc AS value FROM (" + _LATEST_DOC + ")"


def sensor_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the search index ``sensor`` after the job, id = sensor id."""
    return _latest(spark, base_dir).select(F.lit(STORE_NAME).alias("index_name"), F.col("id").alias("doc_id"),
                                           json_text(*SENSOR_COLUMNS).alias("document"))


def publish_search_index(spark: SparkSession, base_dir: str, open_client, bulk_size: int = 2) -> None:
    keyvalue.write_index(sensor_search_index(spark, base_dir), open_client, bulk_size)


SENSOR_SEARCH_INDEX_SQL = "SELECT 'sensor' AS index_name, id AS doc_id, doc AS document FROM (" + _LATEST_DOC + ")"

_READING_DOC = """'{' || concat_ws(',', '"id":' || to_json(id), '"ts":' || CAST(ts AS VARCHAR),
                            CASE WHEN vc IS NOT NULL THEN '"vc":' || CAST(vc AS VARCHAR) END) || '}'"""


def sensor_topic_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per reading: no key, the reading as UTF-8 JSON."""
    rows = readings(spark, base_dir, "seq", *SENSOR_COLUMNS)
    return rows.select("seq", F.lit(None).cast("binary").alias("key"),
                       utf8_bytes(json_text(*SENSOR_COLUMNS)).alias("value"))


SENSOR_TOPIC_JSON_SQL = ("SELECT seq, NULL::BLOB AS key, encode(" + _READING_DOC + ") AS value FROM sensor_readings")


def sensor_topic_keyed(spark: SparkSession, base_dir: str, key: str = STORE_NAME) -> DataFrame:
    """One message per reading with a constant key and the reading's ``seq``
    as record id, so readers can drop repeated deliveries."""
    rows = readings(spark, base_dir, "seq", *SENSOR_COLUMNS)
    return rows.select(F.col("seq").alias("record_id"), utf8_bytes(F.lit(key)).alias("key"),
                       utf8_bytes(json_text(*SENSOR_COLUMNS)).alias("value"))


SENSOR_TOPIC_KEYED_SQL = ("SELECT seq AS record_id, encode('sensor') AS key, encode(" + _READING_DOC
                          + ") AS value FROM sensor_readings")


def sensor_topic_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per reading with ``id,ts,vc`` text (a null level empty)."""
    rows = readings(spark, base_dir, "seq", *SENSOR_COLUMNS)
    return rows.select("seq", csv_text(*SENSOR_COLUMNS).alias("value"))


SENSOR_TOPIC_CSV_SQL = """
SELECT seq, id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value FROM sensor_readings
"""


def topic_messages(df: DataFrame) -> DataFrame:
    """The columns the topic writer sends: ``key`` and ``partition`` (when present), ``value``
    and, when the payload has a ``record_id``, a ``record_id`` message header
    that readers use to drop repeated deliveries."""
    columns = [F.col(c) for c in ("key", "value", "partition") if c in df.columns]
    if "record_id" in df.columns:
        header = F.struct(F.lit("record_id").alias("key"), F.col("record_id").cast("string").cast("binary").alias("value"))
        columns.append(F.array(header).alias("headers"))
    return df.select(*columns)


def publish_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Send a payload table's messages to ``topic``."""
    topics.write_topic(topic_messages(df), servers, topic)
