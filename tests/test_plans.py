"""Plan shape: filters and projections reach the Parquet scan, jobs named as
built-in expressions carry no Python step, and ordered scans are split by
key and bucket instead of running one window over the whole table."""

from __future__ import annotations

import contextlib
import io

import pytest

from sluice.plans import orders, sensor_windows, sensors, shop, text, topics

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filter_and_projection_reach_the_scan(spark, data_dir):
    plan = plan_of(shop.page_view_total(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<behavior:string>" in plan


BUILT_IN_JOBS = [sensors.running_sum, sensors.jump_alert, sensors.sensor_sum_changelog, sensors.first_seen,
                 sensors.pattern_next, sensors.pattern_repeat_greedy, shop.unique_visitors_running,
                 shop.page_view_running, shop.top_items_hourly, orders.order_receipt_match,
                 orders.login_fail_streaks, orders.order_pay_timeout, sensor_windows.tumbling_out_of_order,
                 sensor_windows.session_event_time, sensor_windows.count_window_sliding,
                 sensor_windows.window_join, text.word_count_batch, topics.topic_json_sensors]


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=[j.__name__ for j in BUILT_IN_JOBS])
def test_built_in_jobs_have_no_python_step(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_keyed_running_sum_is_split_by_bucket(spark, data_dir):
    plan = plan_of(sensors.running_sum(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(id#" in plan and "_scan_bucket" in plan


def test_unkeyed_scan_broadcasts_only_the_bucket_carry(spark, data_dir):
    plan = plan_of(shop.page_view_running(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastExchange" in plan
    assert "hashpartitioning(_scan_bucket" in plan
