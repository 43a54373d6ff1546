"""Change-data-capture jobs over ``sensor_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.scan import BUCKET, add_bucket, next_row
from sluice.sources import changes
from sluice.sources.tables import read_table

#: The (database, table) pairs the snapshot job follows.
LISTED_TABLES = (("plant", "sensor"), ("lab", "sensor"))


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_changes")


def cdc_snapshot_then_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listed tables' snapshot records, then only their later changes."""
    return changes.snapshot_then_changes(_changes(spark, base_dir), LISTED_TABLES)


CDC_SNAPSHOT_THEN_CHANGES_SQL = """
WITH n AS (SELECT DISTINCT position, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
                  op, before, after, ts_ms
           FROM sensor_changes),
l AS (SELECT * FROM n WHERE (database = 'plant' AND table_name = 'sensor') OR (database = 'lab' AND table_name = 'sensor')),
s AS (SELECT database, table_name, max(position) AS snap FROM l WHERE op = 'r' GROUP BY 1, 2)
SELECT position, l.database, l.table_name, op, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, before, after
FROM l LEFT JOIN s USING (database, table_name)
WHERE op = 'r' OR s.snap IS NULL OR position > s.snap
"""


def cdc_flatten_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change as operation, row data as JSON, database and table."""
    return changes.flatten_changes(_changes(spark, base_dir))


def cdc_current_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current contents of the replicated sensor tables."""
    return changes.current_rows(_changes(spark, base_dir))


CDC_CURRENT_SENSORS_SQL = """
WITH n AS (SELECT split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
                  CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, op, after, position
           FROM sensor_changes),
l AS (SELECT database, table_name, id, arg_max(op, position) AS op, arg_max(after, position) AS after,
             max(position) AS position FROM n GROUP BY 1, 2, 3)
SELECT database, table_name, id, after.ts AS ts, after.vc AS vc, position FROM l WHERE op <> 'd'
"""


def split_changes_by_id(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) change records with their table and row ``id``; a
    record without an id is quarantined."""
    named = changes.with_table_names(records).withColumn("id", changes.row_image().getField("id"))
    return named.where("id IS NOT NULL"), named.where("id IS NULL").withColumn("reason", F.lit("change without row id"))


def cdc_sensor_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every replicated row and when it was valid.

    A version ends where the key's next record begins.  The scan over positions cuts
    a busy key's records into many tasks.
    """
    kept, _ = split_changes_by_id(_changes(spark, base_dir))
    key = ["database", "table_name", "id"]
    records = kept.select(*key, "position", "op", "after.ts", "after.vc", "ts_ms")
    records = add_bucket(records, ["position"]).dropDuplicates([*key, BUCKET, "position"])
    ended = next_row(records, key, ["position"], F.col("ts_ms"), "_ended", bucket=BUCKET)
    return ended.where("op != 'd'").select(*key, "position", "ts", "vc", F.timestamp_millis("ts_ms").alias("valid_from"),
                                           F.timestamp_millis("_ended").alias("valid_to"))


CDC_SENSOR_HISTORY_SQL = """
WITH n AS (SELECT split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
                  CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, op, after, position, ts_ms
           FROM sensor_changes),
u AS (SELECT * FROM n WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY database, table_name, id, position) = 1),
v AS (SELECT *, lead(ts_ms) OVER (PARTITION BY database, table_name, id ORDER BY position) AS ended FROM u)
SELECT database, table_name, id, position, after.ts AS ts, after.vc AS vc,
       to_timestamp(0) + to_microseconds(ts_ms * 1000) AS valid_from,
       to_timestamp(0) + to_microseconds(ended * 1000) AS valid_to
FROM v WHERE op <> 'd'
"""


#: JSON text of a row image with null fields left out, keys in column order.
CDC_FLATTEN_RECORDS_SQL = """
WITH n AS (SELECT position, op, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
                  CASE WHEN op = 'd' THEN before ELSE after END AS img
           FROM sensor_changes)
SELECT position,
       CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS operation,
       database, table_name,
       CASE WHEN img IS NULL THEN NULL ELSE
         '{' || concat_ws(',',
             CASE WHEN img.id IS NOT NULL THEN '"id":' || to_json(img.id) END,
             CASE WHEN img.ts IS NOT NULL THEN '"ts":' || CAST(img.ts AS VARCHAR) END,
             CASE WHEN img.vc IS NOT NULL THEN '"vc":' || CAST(img.vc AS VARCHAR) END) || '}' END AS data
FROM n
"""


def publish_flat_changes(spark: SparkSession, base_dir: str, servers: str, topic: str) -> None:
    """Send every flat change record to a message topic as a JSON value."""
    from sluice.sinks.topics import write_topic
    flat = cdc_flatten_records(spark, base_dir)
    write_topic(flat.select(F.to_json(F.struct(*flat.columns)).alias("value")), servers, topic)
