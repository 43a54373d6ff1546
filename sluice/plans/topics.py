"""Jobs over raw topic messages (``topic_messages``): text values, typed
sensor readings from the JSON and CSV topics, a SQL relay between topics and
a continuously updated count and sum."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.sources import topics
from sluice.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages", "topic", "partition", "offset", "value")


def topic_text_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message with its value as UTF-8 text."""
    return topics.text_values(_messages(spark, base_dir))


def topic_json_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable sensor readings of the JSON topic."""
    return topics.json_sensor_readings(_messages(spark, base_dir))[0]


TOPIC_JSON_SENSORS_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", try(decode(value)) AS t
           FROM topic_messages WHERE topic = 'sensor_json'),
d AS (SELECT partition, "offset", t FROM m WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT')
SELECT partition, "offset",
       CASE WHEN json_type(t, '$.id') = 'VARCHAR' THEN t ->> '$.id' END AS id,
       CASE WHEN json_type(t, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t ->> '$.ts' AS BIGINT) END AS ts,
       CASE WHEN json_type(t, '$.vc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t ->> '$.vc' AS INTEGER) END AS vc
FROM d
"""


def topic_csv_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable sensor readings of the CSV topic."""
    return topics.csv_sensor_readings(_messages(spark, base_dir))[0]


_CSV_TOPIC_READINGS = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", try(decode(value)) AS t
           FROM topic_messages WHERE topic = 'sensor_csv'),
p AS (SELECT partition, "offset", string_split(t, ',') AS f FROM m WHERE t IS NOT NULL),
c AS (SELECT partition, "offset", f[1] AS id,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
             CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vc
      FROM p WHERE len(f) >= 3)
SELECT partition, "offset", id, ts, vc FROM c WHERE id <> '' AND ts IS NOT NULL AND vc IS NOT NULL
"""

TOPIC_CSV_SENSORS_SQL = _CSV_TOPIC_READINGS


def relay_sql(view: str) -> str:
    """The relay's insert-select body over the source view, for one ``:sensor``."""
    return (f"SELECT partition, offset, concat_ws(',', id, CAST(ts AS STRING), CAST(vc AS STRING)) AS value "
            f"FROM {view} WHERE id = :sensor")


def topic_sql_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL insert-select from the CSV topic into another topic, keeping only
    sensor_1; the result is the messages the sink topic receives (written by
    :func:`sluice.sinks.topics.write_topic`)."""
    view = f"sensor_csv_{uuid.uuid4().hex[:8]}"
    topic_csv_sensors(spark, base_dir).createOrReplaceTempView(view)
    relayed = spark.sql(relay_sql(view), args={"sensor": "sensor_1"})
    spark.catalog.dropTempView(view)
    return relayed


TOPIC_SQL_RELAY_SQL = """
SELECT partition, "offset", id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(vc AS VARCHAR) AS value
FROM (""" + _CSV_TOPIC_READINGS + """) WHERE id = 'sensor_1'
"""


def topic_sensor_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and level sum per sensor from the JSON topic."""
    readings = topic_json_sensors(spark, base_dir).where(F.col("id").isNotNull())
    return readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"),
                                      F.sum(F.col("vc").cast("long")).alias("vc_sum"))


TOPIC_SENSOR_COUNT_SUM_SQL = """
SELECT id, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum FROM (""" + TOPIC_JSON_SENSORS_SQL + """)
WHERE id IS NOT NULL GROUP BY id
"""
