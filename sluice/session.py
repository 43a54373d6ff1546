"""Session construction and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach.  That folder comes from the cluster's ``spark.checkpoint.dir`` setting;
a private temporary folder is only taken when the session runs in local mode
and nothing was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Keeps the state of streams.  Jobs with several states or timers per key need this one.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Settings every job relies on: UTC clock arithmetic and adaptive execution,
#: which coalesces small shuffle partitions, splits skewed join partitions and
#: turns joins against small (measured) sides into broadcast joins at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    STATE_STORE_CONF: STATE_STORE,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "sluice", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(BASE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, settings[key])
    return spark


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, whatever the session is set to.
    A stream takes over the settings when it starts, so the session gets its own back."""
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, STATE_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder, made the context's checkpoint folder.

    The base is the context's checkpoint folder or ``spark.checkpoint.dir``.
    When neither is set and the session runs in local mode, a private
    temporary folder is taken; on a cluster an unset folder is an error,
    since a machine-local folder is not shared.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="sluice-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job run."""
    base = checkpoint_base(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    continue from that table.

    Multi-pass operators read an intermediate result more than once; without
    the cut, each read would recompute the whole plan before it.  The table
    is columnar (later reads prune columns and push filters down) and lives
    on shared storage, so a lost executor does not lose it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
