"""Sensor text lines (``id,ts,vc``) landed in files: strict parsing with a
quarantine for lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions.parsing import parse_sensor_csv


def parse_sensor_lines(lines: DataFrame, text: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into (valid readings, quarantined lines with a reason).

    Valid rows keep every input column except the text and add ``id``, ``ts``
    (epoch ms) and ``vc``.  No trimming: spaces, a carriage return or a
    decimal point make a line invalid.
    """
    id_, ts, vc, reason = parse_sensor_csv(F.col(text))
    parsed = lines.select("*", id_.alias("id"), ts.alias("ts"), vc.alias("vc"), reason.alias("reason"))
    others = [c for c in lines.columns if c != text]
    valid = parsed.where(F.col("reason").isNull()).select(*others, "id", "ts", "vc")
    quarantined = parsed.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    return valid, quarantined


def read_landed_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files of a landing folder as ``(file_name, value)`` lines, in batch
    or as a stream of newly landed files."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
