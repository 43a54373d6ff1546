"""A change-fed table kept current by key, as a stream.

Each micro-batch of change records is reduced to the newest record per key
(highest log position) and written as a delta folder named by its batch id,
so a replayed batch rewrites the same delta and a batch costs work in
proportion to its own size, not to the table's.  The current table is the
newest record per key over all deltas: the higher position wins, deletes stay
as tombstones so an older change that arrives later cannot bring a key back,
and copies change nothing.  ``compact`` folds the deltas written so far into
a snapshot; readers then start from the newest snapshot and merge only the
deltas after it.  The checkpoint folder lets the job resume after a stop.

Layout under the state folder: ``deltas/version=<batch id>`` and
``snapshots/upto=<batch id>``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.session import work_dir
from sluice.sources.changes import row_image, with_table_names
from sluice.sources.tables import read_table_stream, table_path

KEY = ["database", "table_name", "id"]
TABLE_SCHEMA = "database string, table_name string, id string, ts bigint, vc int, position bigint"


def _newest(rows: DataFrame) -> DataFrame:
    """Newest record per key of rows with ``deleted``, ``ts``, ``vc`` and
    ``position``; fixed-width ``max_by`` buffers keep it a hash aggregation."""
    return rows.groupBy(*KEY).agg(
        F.max("position").alias("position"), F.max_by("deleted", "position").alias("deleted"),
        F.max_by("ts", "position").alias("ts"), F.max_by("vc", "position").alias("vc"))


def delta_of(changes: DataFrame) -> DataFrame:
    """The newest record per key of a batch of change records."""
    named = with_table_names(changes).withColumn("id", row_image().getField("id"))
    return _newest(named.select(*KEY, "position", F.when(F.col("op") == "d", 1).otherwise(0).alias("deleted"),
                                F.col("after.ts").alias("ts"), F.col("after.vc").alias("vc")))


def merge_batch(state: str):
    """``foreachBatch`` function writing a batch's delta to ``state``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        delta_of(batch).write.mode("overwrite").parquet(f"{state}/deltas/version={batch_id}")
    return merge


def start_current_table(changes: DataFrame, state: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the current table in ``state`` from a stream of change records."""
    writer = changes.writeStream.foreachBatch(merge_batch(state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _records(spark: SparkSession, state: str) -> DataFrame | None:
    """Newest snapshot plus the deltas written after it."""
    snapshots = _read(spark, f"{state}/snapshots")
    deltas = _read(spark, f"{state}/deltas")
    upto = snapshots.agg(F.max("upto")).first()[0] if snapshots is not None else None
    parts = []
    if upto is not None:
        parts.append(snapshots.where(F.col("upto") == upto).drop("upto"))
    if deltas is not None:
        later = deltas if upto is None else deltas.where(F.col("version") > upto)
        parts.append(later.drop("version"))
    if not parts:
        return None
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    return _newest(records.select(*KEY, "position", "deleted", "ts", "vc"))


def compact(spark: SparkSession, state: str) -> int | None:
    """Fold every delta written so far (and the previous snapshot) into a
    new snapshot, tombstones included; returns the batch id it covers.  Run
    it between runs of the stream, so no micro-batch is writing a delta."""
    deltas = _read(spark, f"{state}/deltas")
    if deltas is None:
        return None
    upto = deltas.agg(F.max("version")).first()[0]
    snapshots = _read(spark, f"{state}/snapshots")
    base = snapshots.agg(F.max("upto")).first()[0] if snapshots is not None else None
    parts = [deltas.where(F.col("version") <= upto).drop("version")]
    if base is not None:
        parts.append(snapshots.where(F.col("upto") == base).drop("upto"))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    _newest(merged.select(*KEY, "position", "deleted", "ts", "vc")).write.mode("overwrite").parquet(
        f"{state}/snapshots/upto={upto}")
    return upto


def current_sensors_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current sensor tables, kept by the change records read as a stream."""
    run = work_dir(spark, "current-sensors")
    changes = read_table_stream(spark, table_path(base_dir, "sensor_changes"), "sensor_changes")
    start_current_table(changes, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return current_table(spark, f"{run}/state")


def current_table(spark: SparkSession, state: str) -> DataFrame:
    """The current table: newest record per key over the newest snapshot and
    the deltas after it, without deleted keys."""
    newest = _records(spark, state)
    if newest is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return newest.where(F.col("deleted") == 0).select(*KEY, "ts", "vc", "position")
