"""The mapping function's per-task setup runs once before a task's rows and
its cleanup once after them, also when the task fails."""

from __future__ import annotations

import glob
import os
import uuid

import pandas as pd
import pytest

from sluice.plans.lines import TaskResource, map_partitions_with_setup


class MarkedResource(TaskResource):
    """Leaves one marker file per open and per close in a shared folder."""

    folder = ""

    def open(self):
        super().open()
        self.token = uuid.uuid4().hex
        open(os.path.join(self.folder, f"open-{self.token}"), "w").close()

    def close(self):
        open(os.path.join(self.folder, f"close-{self.token}"), "w").close()


def _factory(folder):
    def make():
        resource = MarkedResource()
        resource.folder = folder
        return resource
    return make


def test_setup_and_cleanup_once_per_task(spark, scratch_dir):
    df = spark.range(0, 1000, numPartitions=4).withColumnRenamed("id", "n")
    out = map_partitions_with_setup(df, lambda r, pdf: pdf, "n bigint", _factory(scratch_dir))
    assert out.count() == 1000
    opens = {p.split("open-")[1] for p in glob.glob(f"{scratch_dir}/open-*")}
    closes = {p.split("close-")[1] for p in glob.glob(f"{scratch_dir}/close-*")}
    assert len(opens) == 4 and opens == closes


def test_cleanup_runs_when_a_task_fails(spark, scratch_dir):
    def fail(resource, pdf: pd.DataFrame) -> pd.DataFrame:
        raise ValueError("made-up failure for the test")

    df = spark.range(0, 10, numPartitions=1).withColumnRenamed("id", "n")
    with pytest.raises(Exception):
        map_partitions_with_setup(df, fail, "n bigint", _factory(scratch_dir)).collect()
    opens = {p.split("open-")[1] for p in glob.glob(f"{scratch_dir}/open-*")}
    closes = {p.split("close-")[1] for p in glob.glob(f"{scratch_dir}/close-*")}
    assert opens and opens == closes
