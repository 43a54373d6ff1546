"""Message-topic records: raw messages to text, and sensor readings from the
JSON and CSV topics with a quarantine for unreadable messages.

The decoders are ``DataFrame -> DataFrame`` and work the same on a batch of
landed messages and on a live topic stream (``read_topic_stream``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.functions.parsing import parse_sensor_csv

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id ``(topic, partition, offset)``.  A message that
    landed twice is an exact copy, so in batch a whole-row ``distinct`` (a
    hash aggregation with no buffers) removes the copy.  A stream keeps every
    message: partitions advance unevenly, so any time limit on copies would
    also drop messages that are merely behind.  Remove copies where the landed
    rows are read."""
    return messages if messages.isStreaming else messages.distinct()


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def text_values(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, value_text`` per distinct message."""
    return distinct_messages(messages).select(*MESSAGE_ID, utf8_text(F.col("value")).alias("value_text"))


def _json_field(doc: Column, field: str, json_type: str, spark_type: str) -> Column:
    path = F.lit(f"$.{field}")
    kind = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    return F.when(kind == json_type, F.try_variant_get(doc, path, spark_type))


def json_sensor_readings(messages: DataFrame, topic: str = "sensor_json",
                         keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(readable readings, quarantined messages) of the JSON topic.

    Readable: a non-null value of valid UTF-8 holding one complete JSON
    object.  ``id`` (string), ``ts`` (bigint) and ``vc`` (int) are taken by
    name; a missing field, a JSON null or a value of another JSON type gives
    null, and extra fields are ignored.  ``keep`` names message columns to
    carry along (such as the broker ``timestamp``).
    """
    msgs = distinct_messages(messages.where(F.col("topic") == topic))
    text = F.col("value").cast("string")
    # The parser stops behind the first value; inside brackets and as a field's
    # value, text behind it is an error.
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    doc = F.when(F.is_valid_utf8(text) & alone, F.try_parse_json(text))
    parsed = msgs.select("*", doc.alias("_doc"))
    readable = F.col("_doc").isNotNull() & F.schema_of_variant(F.col("_doc")).startswith("OBJECT")
    ok = parsed.where(readable).select(
        "partition", "offset", *keep,
        _json_field(F.col("_doc"), "id", "STRING", "string").alias("id"),
        _json_field(F.col("_doc"), "ts", "BIGINT", "bigint").alias("ts"),
        _json_field(F.col("_doc"), "vc", "BIGINT", "int").alias("vc"))
    bad = parsed.where(~F.coalesce(readable, F.lit(False))).drop("_doc").withColumn(
        "reason", F.lit("not one JSON object of valid UTF-8"))
    return ok, bad


def csv_sensor_readings(messages: DataFrame, topic: str = "sensor_csv") -> tuple[DataFrame, DataFrame]:
    """(readable readings, quarantined messages) of the CSV topic: UTF-8 text
    ``id,ts,vc`` parsed strictly, fields after the third ignored."""
    msgs = distinct_messages(messages.where(F.col("topic") == topic))
    text = F.col("value").cast("string")
    id_, ts, vc, reason = parse_sensor_csv(text)
    reason = F.when(F.col("value").isNull(), F.lit("null value")).when(
        ~F.is_valid_utf8(text), F.lit("invalid UTF-8")).otherwise(reason)
    parsed = msgs.select("*", id_.alias("id"), ts.alias("ts"), vc.alias("vc"), reason.alias("reason"))
    ok = parsed.where(F.col("reason").isNull()).select("partition", "offset", "id", "ts", "vc")
    bad = parsed.where(F.col("reason").isNotNull()).drop("id", "ts", "vc")
    return ok, bad


def read_topic_stream(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to message topics as a stream, from their start by default.
    Needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
