"""Jobs over sensor text lines landed in files (``sensor_lines``)."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.sources.lines import parse_sensor_lines
from sluice.sources.tables import read_table
from sluice.plans.sensors import readings


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_lines", "line_id", "file_name", "value")


def sensor_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sensor lines as typed readings (invalid ones are quarantined by
    :func:`sluice.sources.lines.parse_sensor_lines`)."""
    valid, _ = parse_sensor_lines(_lines(spark, base_dir))
    return valid.select("line_id", "file_name", "id", "ts", "vc")


SENSOR_LINES_PARSE_SQL = """
WITH p AS (SELECT line_id, file_name, string_split(value, ',') AS f FROM sensor_lines),
c AS (SELECT line_id, file_name, f[1] AS id,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
             CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vc
      FROM p WHERE len(f) >= 3)
SELECT line_id, file_name, id, ts, vc FROM c WHERE id <> '' AND ts IS NOT NULL AND vc IS NOT NULL
"""


class TaskResource:
    """A per-task resource for a mapping function: opened once before a
    task's first row and closed once after its last, also when the task
    fails.  Subclass it to hold a connection, a model or a lookup table."""

    def open(self) -> None:
        self.rows_seen = 0

    def close(self) -> None:
        pass


def map_partitions_with_setup(df: DataFrame, fn, schema: str, resource_factory=TaskResource) -> DataFrame:
    """Apply ``fn(resource, pdf) -> pdf`` to every Arrow batch of a task, with
    ``resource.open()`` before the first batch and ``resource.close()`` in a
    ``finally`` after the last."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = resource_factory()
        resource.open()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            resource.close()
    return df.mapInPandas(run, schema)


def _parse_batch(resource: TaskResource, pdf: pd.DataFrame) -> pd.DataFrame:
    """Parse a batch of ``id,ts,vc`` lines; rows that break a rule are dropped."""
    parts = pdf["value"].str.split(",", regex=False)
    ok = parts.str.len() >= 3
    ids = parts.str[0]
    ts_txt, vc_txt = parts.str[1], parts.str[2]
    pattern = r"-?[0-9]+"
    ok &= ids.fillna("").ne("") & ts_txt.fillna("").str.fullmatch(pattern) & vc_txt.fillna("").str.fullmatch(pattern)
    resource.rows_seen += len(pdf)
    out = pd.DataFrame({"line_id": pdf["line_id"], "id": ids, "ts": ts_txt, "vc": vc_txt})[ok.fillna(False).astype(bool)]
    # Python integers: floats would round large numbers.
    ts, vc = out["ts"].map(int).astype(object), out["vc"].map(int).astype(object)
    fits = (ts >= -2**63) & (ts < 2**63) & (vc >= -2**31) & (vc < 2**31)
    return out.assign(ts=ts, vc=vc)[fits.astype(bool)].astype({"ts": "int64", "vc": "int32"})


def map_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse sensor lines with a mapping function that opens a per-task
    resource before its rows and closes it afterwards."""
    lines = read_table(spark, base_dir, "sensor_lines", "line_id", "value")
    return map_partitions_with_setup(lines, _parse_batch, "line_id bigint, id string, ts bigint, vc int")


MAP_WITH_SETUP_SQL = """
SELECT line_id, id, ts, vc FROM (""" + SENSOR_LINES_PARSE_SQL + """)
"""


def sensor_union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from the readings table and from parsed landed lines in
    one stream of the same type."""
    a = readings(spark, base_dir, "seq", "id", "ts", "vc").select(
        F.lit("readings").alias("source"), F.col("seq").alias("src_id"), "id", "ts", "vc")
    b = sensor_lines_parse(spark, base_dir).select(
        F.lit("lines").alias("source"), F.col("line_id").alias("src_id"), "id", "ts", "vc")
    return a.unionByName(b)


SENSOR_UNION_SOURCES_SQL = """
SELECT 'readings' AS source, seq AS src_id, id, ts, vc FROM sensor_readings
UNION ALL
SELECT 'lines', line_id, id, ts, vc FROM (""" + SENSOR_LINES_PARSE_SQL + """)
"""
