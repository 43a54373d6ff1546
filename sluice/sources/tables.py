"""The raw event tables and their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Readers always name their columns so the scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Declared schemas of the raw event tables, as DDL.
SCHEMAS = {
    "sensor_readings": "seq bigint, id string, ts bigint, vc int, arrived_at timestamp",
    "sensor_lines": "line_id bigint, file_name string, value string",
    "text_lines": "line_id bigint, value string",
    "user_behavior": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, timestamp bigint",
    "marketing_events": "seq bigint, user_id bigint, behavior string, channel string, timestamp bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint",
    "receipts": "seq bigint, tx_id string, pay_channel string, event_time bigint",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, event_time bigint",
    "sensor_changes": ("position bigint, topic string, op string, "
                       "before struct<id:string,ts:bigint,vc:int>, "
                       "after struct<id:string,ts:bigint,vc:int>, ts_ms bigint"),
    "topic_messages": ("topic string, partition int, offset bigint, timestamp timestamp, "
                       "key binary, value binary"),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one event table, projected to ``columns`` when given."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isFile()


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of table ``name`` as a stream: ``path`` is a landing
    folder, or a single file (read through its folder with a file-name
    filter, since a stream source watches folders)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
