"""Following database tables live: a table's snapshot, then only the changes after it.

Changes may land before the snapshot that decides about them.  They wait in a table of
their own until the snapshot's position is known, and only then go on or are dropped.
Every batch writes its own folders and reads those of earlier batches, so a batch that
runs again writes the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.changes import LISTED_TABLES
from sluice.session import work_dir
from sluice.sources.changes import row_image, with_table_names
from sluice.sources.tables import read_table_stream, table_path

_TABLE = ["database", "table_name"]


def start_following(records: DataFrame, tables: Iterable[tuple[str, str]], output: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Write the snapshot and the later changes of the listed ``(database, table)`` pairs to
    ``output`` from a stream of change records.  Copies are written once."""
    listed = F.struct(*_TABLE).isin([F.struct(F.lit(d), F.lit(t)) for d, t in tables])
    once = with_table_names(records).where(listed).select(
        *_TABLE, "position", "op", "before", "after", "ts_ms").dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        def earlier(name: str, like: DataFrame) -> DataFrame:
            if not batch_id:
                return like.limit(0)
            return batch.sparkSession.read.parquet(f"{output}/{name}").where(F.col("batch_id") < batch_id).select(like.columns)

        batch = batch.persist()
        try:
            found = batch.where("op = 'r'").groupBy(*_TABLE).agg(F.max("position").alias("snapshot"))
            known = earlier("snapshots", found)  # a row for each listed table at most
            opened = found.join(known, _TABLE, "left_anti")
            placed = batch.join(F.broadcast(known.union(opened)), _TABLE, "left")
            released = earlier("waiting", batch).join(F.broadcast(opened), _TABLE)
            passed = placed.unionByName(released).where("op = 'r' or position > snapshot").drop("snapshot")
            waiting = placed.where("op != 'r' and snapshot is null").drop("snapshot")
            for name, rows in (("records", passed), ("waiting", waiting), ("snapshots", opened)):
                rows.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def followed_records(spark: SparkSession, output: str) -> DataFrame:
    """What has been written so far."""
    return spark.read.parquet(f"{output}/records").select(
        "position", *_TABLE, "op", row_image().getField("id").alias("id"), "before", "after")


def cdc_snapshot_then_changes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listed tables' snapshots and later changes, from the change records read as a stream."""
    run = work_dir(spark, "followed-tables")
    records = read_table_stream(spark, table_path(base_dir, "sensor_changes"), "sensor_changes")
    start_following(records, LISTED_TABLES, f"{run}/output", f"{run}/checkpoint", available_now=True).awaitTermination()
    return followed_records(spark, f"{run}/output")
