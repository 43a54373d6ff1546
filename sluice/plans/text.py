"""Text jobs: tokenizing lines and counting words.

Words are the parts of a line split on the single space U+0020: leading and
interior empty parts are kept as '', trailing ones dropped, so an empty line
gives one '' and a line of only spaces gives nothing.  Tabs and every other
character stay inside words; nothing is case-folded, trimmed or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.functions.strings import split_drop_trailing
from sluice.sources.tables import read_table

SPACE = " "


def words(line: Column | str) -> Column:
    """The words of a line, as an array."""
    return split_drop_trailing(line, SPACE)


def count_words(lines: DataFrame, text: str = "value", weight: int = 1) -> DataFrame:
    """``word, cnt`` over all lines, each occurrence counting ``weight``.
    Counting is a partial-then-final aggregation, so frequent words are
    combined before the shuffle."""
    exploded = lines.select(F.explode(words(text)).alias("word"))
    return exploded.groupBy("word").agg((F.count(F.lit(1)) * weight).alias("cnt"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's words with their 0-based positions."""
    lines = read_table(spark, base_dir, "text_lines", "line_id", "value")
    return lines.select("line_id", F.posexplode(words("value")).alias("pos", "word"))


TOKENIZE_LINES_SQL = """
WITH s AS (SELECT line_id,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS parts
     FROM text_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word FROM s, generate_series(1, len(parts)) AS g(i)
"""


def word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over all text lines."""
    lines = read_table(spark, base_dir, "text_lines", "value")
    return count_words(lines)


WORD_COUNT_SQL = """
WITH s AS (SELECT CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS parts
     FROM text_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(parts) AS word FROM s) GROUP BY word
"""


def word_count_files(spark: SparkSession, path: str, weight: int = 1) -> DataFrame:
    """Word counts over text files read line by line."""
    return count_words(spark.read.text(path), "value", weight)
