"""Replay-tolerant streaming sinks.

``foreachBatch`` may run a micro-batch again after a failure.  Writing each
batch to its own folder with overwrite makes a replay rewrite the same files,
and readers take the newest batch per key.  Every ``COMPACT_EVERY`` batches the
newest row of each key goes to a snapshot; readers start from the newest one and
read only the batches after it.

Layout under the sink's folder: ``changes/batch_id=<n>`` and
``snapshots/upto=<n>``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

#: Batches between two snapshots.
COMPACT_EVERY = 50
#: Time between micro-batches (and checkpoints) of a long-running job.
CHECKPOINT_INTERVAL = "5 seconds"


def batch_writer(path: str, keys: list[str], fold, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function writing the changed rows of batch ``n``.  ``fold`` makes
    one row per key of the rows of several batches (:func:`newest`, :func:`summed`).

    A snapshot is complete before the next batch is written, so readers trust
    those that a batch follows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            rows = _written(batch.sparkSession, path)
            if rows is not None:
                fold(rows.where(F.col("batch_id") < batch_id), keys).write.mode("overwrite").parquet(
                    f"{path}/snapshots/upto={batch_id - 1}")
        batch.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
    return write


def start_upserts(changed: DataFrame, keys: list[str], sink: str, checkpoint: str,
                  available_now: bool = False, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
    """Write a streaming aggregate's changed rows to ``sink``.  ``available_now``
    processes what has landed and stops; otherwise a micro-batch runs every
    ``interval``."""
    writer = (changed.writeStream.outputMode("update").foreachBatch(batch_writer(sink, keys, newest))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_batches(rows: DataFrame, change, keys: list[str], fold, sink: str, checkpoint: str,
                  available_now: bool = False, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
    """Write what each micro-batch of ``rows`` adds (``change`` of the batch) to ``sink``, for
    :func:`folded` to put together."""
    put = batch_writer(sink, keys, fold)
    writer = (rows.writeStream.outputMode("update").foreachBatch(lambda batch, n: put(change(batch), n))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot and the batches after it, with ``batch_id``."""
    changes, snapshots = _read(spark, f"{path}/changes"), _read(spark, f"{path}/snapshots")
    if changes is None or snapshots is None:
        return changes
    last = changes.agg(F.max("batch_id")).first()[0]
    upto = snapshots.where(F.col("upto") < F.lit(last)).agg(F.max("upto")).first()[0]
    if upto is None:
        return changes
    snapshot = snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    return changes.where(F.col("batch_id") > upto).unionByName(snapshot)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the sums of the values that the batches added (null if all are)."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def folded(spark: SparkSession, path: str, keys: list[str], fold, schema: str) -> DataFrame:
    """The current table of a sink whose batches ``fold`` puts together."""
    written = _written(spark, path)
    return spark.createDataFrame([], schema) if written is None else fold(written, keys)


def latest_by_key(spark: SparkSession, path: str, keys: list[str], values: list[str],
                  schema: str | None = None) -> DataFrame:
    """The current table of an update-mode sink: per key, the values written
    by the newest batch (empty, with ``schema``, before the first batch)."""
    written = _written(spark, path)
    if written is None:
        if schema is None:
            raise ValueError(f"nothing was written to {path} yet")
        return spark.createDataFrame([], schema)
    return newest(written, keys).select(*keys, *values)
