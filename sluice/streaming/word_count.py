"""Streaming word count over lines arriving in a landing folder.

Counts are a streaming aggregation in update mode; each micro-batch's
changed totals go to a replay-tolerant sink (:mod:`sluice.streaming.sinks`).
With a checkpoint folder the query resumes after a stop from the last
committed batch: files already processed are not read again and state is
restored, so every line is counted exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.text import count_words
from sluice.session import work_dir
from sluice.sources.tables import read_table_stream, table_path
from sluice.streaming.sinks import CHECKPOINT_INTERVAL, latest_by_key, start_upserts


def start_word_count(lines: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = False, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
    """Start the running word count over a stream of ``value`` lines.
    ``available_now`` processes what has landed and stops; otherwise a
    micro-batch (and checkpoint) runs every ``interval``."""
    return start_upserts(count_words(lines), ["word"], sink, checkpoint, available_now, interval)


def word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``word, cnt`` table of a word-count sink."""
    return latest_by_key(spark, sink, ["word"], ["cnt"], "word string, cnt bigint")


def run_word_count(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                   name: str = "text_lines", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file landed so far (resuming from ``checkpoint``) and
    return the current counts."""
    lines = read_table_stream(spark, landing, name, max_files_per_trigger)
    start_word_count(lines, sink, checkpoint, available_now=True).awaitTermination()
    return word_counts(spark, sink)


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming word count over the text lines table read as a stream; the
    final totals equal the batch word count."""
    run = work_dir(spark, "word-count")
    return run_word_count(spark, table_path(base_dir, "text_lines"), f"{run}/sink", f"{run}/checkpoint")
