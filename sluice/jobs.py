"""Catalogue of the named batch jobs, for the command line and for callers
that pick jobs by name."""

from __future__ import annotations

import inspect
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import changes, lines, orders, publish, sensor_windows, sensors, shop, text, topics, udf_jobs
from sluice.streaming import cdc, shop_counts, word_count

Job = Callable[..., DataFrame]

_MODULES = (changes, lines, orders, publish, sensor_windows, sensors, shop, text, topics, udf_jobs)
_HELPERS = {"readings", "distinct_ids", "page_views", "relay_sql", "map_partitions_with_setup",
            "split_order_log", "split_receipt_log", "publish_filter_to_csv", "publish_db_append",
            "publish_db_upsert", "publish_kv_latest", "publish_kv_hash", "publish_search_index",
            "publish_topic", "topic_messages", "write_side_outputs", "write_rising_alerts", "publish_flat_changes",
            "word_count_files"}


def catalogue() -> dict[str, Job]:
    """Every job ``(spark, base_dir, **params) -> DataFrame`` by name."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", None) == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir")):
                jobs[name] = fn
    jobs |= {"word_count_stream": word_count.word_count_stream, "site_traffic_stream": shop_counts.site_traffic_stream,
             "channel_behavior_stream": shop_counts.channel_behavior_stream,
             "cdc_current_sensors_stream": cdc.current_sensors_stream}
    return dict(sorted(jobs.items()))


def run(spark: SparkSession, name: str, base_dir: str, **params) -> DataFrame:
    return catalogue()[name](spark, base_dir, **params)
