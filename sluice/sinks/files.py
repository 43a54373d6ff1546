"""Delimited file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Append rows as header-less delimited text files to ``path``; a null is
    written as an empty field."""
    (df.write.mode("append").option("sep", sep).option("header", "false")
       .option("nullValue", "").option("emptyValue", "").csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   stream: bool = False, line_sep: str | None = None) -> DataFrame:
    """A header-less delimited file table with a declared schema and field
    (and optionally line) separators; malformed lines fail the read instead
    of turning into nulls silently."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schema).option("sep", sep).option("header", "false").option("mode", "FAILFAST")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


#: Schema of the sensor file table.
SENSOR_FILE_SCHEMA = "id string, ts bigint, vc int"


def stream_delimited(df: DataFrame, path: str, checkpoint: str, sep: str = ","):
    """Append a stream's rows as header-less delimited files (append mode)."""
    return (df.writeStream.format("csv").option("sep", sep).option("header", "false")
            .option("path", path).option("checkpointLocation", checkpoint).start())
