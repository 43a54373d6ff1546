"""Every job whose result SQL can state, checked against DuckDB on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sluice.plans import changes, lines, orders, publish, sensor_windows, sensors, shop, text, topics, udf_jobs
from sluice.streaming import cdc, shop_counts
from tests.sql_check import canonical, duck

CASES = [
    (changes.cdc_snapshot_then_changes, changes.CDC_SNAPSHOT_THEN_CHANGES_SQL),
    (changes.cdc_flatten_records, changes.CDC_FLATTEN_RECORDS_SQL),
    (changes.cdc_current_sensors, changes.CDC_CURRENT_SENSORS_SQL),
    (topics.topic_json_sensors, topics.TOPIC_JSON_SENSORS_SQL),
    (topics.topic_csv_sensors, topics.TOPIC_CSV_SENSORS_SQL),
    (topics.topic_sql_relay, topics.TOPIC_SQL_RELAY_SQL),
    (topics.topic_sensor_count_sum, topics.TOPIC_SENSOR_COUNT_SUM_SQL),
    (lines.sensor_lines_parse, lines.SENSOR_LINES_PARSE_SQL),
    (lines.map_with_setup, lines.MAP_WITH_SETUP_SQL),
    (lines.sensor_union_sources, lines.SENSOR_UNION_SOURCES_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count_batch, text.WORD_COUNT_SQL),
    (sensors.sensor_id_length, sensors.SENSOR_ID_LENGTH_SQL),
    (sensors.sensor_id_slice, sensors.SENSOR_ID_SLICE_SQL),
    (sensors.sensor_id_split, sensors.SENSOR_ID_SPLIT_SQL),
    (sensors.sensor_id_split_lateral, sensors.SENSOR_ID_SPLIT_LATERAL_SQL),
    (udf_jobs.udf_scalar_length, sensors.SENSOR_ID_LENGTH_SQL),
    (udf_jobs.udf_table_split, sensors.SENSOR_ID_SPLIT_LATERAL_SQL),
    (udf_jobs.udf_aggregate_avg, udf_jobs.UDF_AGGREGATE_AVG_SQL),
    (udf_jobs.udf_table_aggregate_top2, sensors.TOP2_PER_SENSOR_SQL),
    (sensors.sql_over_view, sensors.SUM_PER_SENSOR_SQL),
    (sensors.time_attributes, sensors.TIME_ATTRIBUTES_SQL),
    (sensors.keyed_project, sensors.KEYED_PROJECT_SQL),
    (sensors.rolling_reduce, sensors.ROLLING_REDUCE_SQL),
    (sensors.sensor_count_sum, sensors.SENSOR_COUNT_SUM_SQL),
    (sensors.sensor_sum_changelog, sensors.SENSOR_SUM_CHANGELOG_SQL),
    (sensors.jump_alert, sensors.JUMP_ALERT_SQL),
    (sensors.running_sum, sensors.RUNNING_SUM_SQL),
    (sensors.running_avg, sensors.RUNNING_AVG_SQL),
    (sensors.first_seen, sensors.FIRST_SEEN_SQL),
    (sensors.first_seen_dedup, sensors.FIRST_SEEN_DEDUP_SQL),
    (sensors.top2_per_sensor, sensors.TOP2_PER_SENSOR_SQL),
    (sensors.high_level_side_output, sensors.HIGH_LEVEL_SIDE_OUTPUT_SQL),
    (sensors.event_timer, sensors.EVENT_TIMER_SQL),
    (sensors.pattern_next, sensors.PATTERN_NEXT_SQL),
    (sensors.pattern_repeat_greedy, sensors.PATTERN_REPEAT_GREEDY_SQL),
    (orders.order_receipt_match, orders.ORDER_RECEIPT_MATCH_SQL),
    (orders.order_receipt_match_retained, orders.ORDER_RECEIPT_MATCH_RETAINED_SQL),
    (orders.order_pay_timeout, orders.ORDER_PAY_TIMEOUT_SQL),
    (orders.order_timeout_hourly, orders.ORDER_TIMEOUT_HOURLY_SQL),
    (orders.pay_channel_match_hourly, orders.PAY_CHANNEL_MATCH_HOURLY_SQL),
    (orders.order_receipt_tagged, orders.ORDER_RECEIPT_TAGGED_SQL),
    (orders.order_log_ingest, orders.ORDER_LOG_INGEST_SQL),
    (orders.receipt_log_ingest, orders.RECEIPT_LOG_INGEST_SQL),
    (orders.login_fail_streaks, orders.LOGIN_FAIL_STREAKS_SQL),
    (orders.login_fail_users, orders.LOGIN_FAIL_USERS_SQL),
    (publish.file_table_filter_to_csv, publish.FILE_TABLE_FILTER_TO_CSV_SQL),
    (publish.sensor_db_append, publish.SENSOR_DB_APPEND_SQL),
    (publish.sensor_db_upsert, publish.LATEST_READING_SQL),
    (publish.sensor_kv_latest, publish.SENSOR_KV_LATEST_SQL),
    (publish.sensor_kv_hash, publish.SENSOR_KV_HASH_SQL),
    (publish.sensor_search_index, publish.SENSOR_SEARCH_INDEX_SQL),
    (publish.sensor_topic_json, publish.SENSOR_TOPIC_JSON_SQL),
    (publish.sensor_topic_keyed, publish.SENSOR_TOPIC_KEYED_SQL),
    (publish.sensor_topic_csv, publish.SENSOR_TOPIC_CSV_SQL),
    (shop.page_view_total, shop.PAGE_VIEW_TOTAL_SQL),
    (shop.page_view_running, shop.PAGE_VIEW_RUNNING_SQL),
    (shop.unique_visitors_total, shop.UNIQUE_VISITORS_TOTAL_SQL),
    (shop.unique_visitors_running, shop.UNIQUE_VISITORS_RUNNING_SQL),
    (shop.hourly_pv_uv, shop.HOURLY_PV_UV_SQL),
    (shop.top_items_hourly, shop.TOP_ITEMS_HOURLY_SQL),
    (shop.channel_behavior_counts, shop.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (shop.channel_behavior_hourly, shop.CHANNEL_BEHAVIOR_HOURLY_SQL),
    (sensor_windows.tumbling_in_order, sensor_windows.TUMBLING_IN_ORDER_SQL),
    (sensor_windows.tumbling_out_of_order, sensor_windows.TUMBLING_OUT_OF_ORDER_SQL),
    (sensor_windows.tumbling_field_sum, sensor_windows.TUMBLING_FIELD_SUM_SQL),
    (sensor_windows.sliding_event_time, sensor_windows.SLIDING_EVENT_TIME_SQL),
    (sensor_windows.table_tumble_sum, sensor_windows.TABLE_TUMBLE_SUM_SQL),
    (sensor_windows.sensor_window_late_counts, sensor_windows.SENSOR_WINDOW_LATE_COUNTS_SQL),
    (sensor_windows.window_all, sensor_windows.WINDOW_ALL_SQL),
    (sensor_windows.sensor_window_stats, sensor_windows.SENSOR_WINDOW_STATS_SQL),
    (sensor_windows.tumbling_processing_time, sensor_windows.TUMBLING_PROCESSING_TIME_SQL),
    (sensor_windows.sliding_processing_time, sensor_windows.SLIDING_PROCESSING_TIME_SQL),
    (sensor_windows.window_aggregate_sum, sensor_windows.WINDOW_AGGREGATE_SUM_SQL),
    (sensor_windows.window_process_sum, sensor_windows.WINDOW_PROCESS_SUM_SQL),
    (sensor_windows.window_fold, sensor_windows.WINDOW_FOLD_SQL),
    (sensor_windows.session_event_time, sensor_windows.SESSION_EVENT_TIME_SQL),
    (sensor_windows.session_processing_time, sensor_windows.SESSION_PROCESSING_TIME_SQL),
    (sensor_windows.session_dynamic_gap, sensor_windows.SESSION_DYNAMIC_GAP_SQL),
    (sensor_windows.count_window_tumbling, sensor_windows.COUNT_WINDOW_TUMBLING_SQL),
    (sensor_windows.count_window_sliding, sensor_windows.COUNT_WINDOW_SLIDING_SQL),
    (sensor_windows.sensor_late_rows, sensor_windows.SENSOR_LATE_ROWS_SQL),
    (sensor_windows.window_join, sensor_windows.WINDOW_JOIN_SQL),
    (orders.order_receipt_unmatched, orders.ORDER_RECEIPT_UNMATCHED_SQL),
    (orders.order_settlement, orders.ORDER_SETTLEMENT_SQL),
    (changes.cdc_sensor_history, changes.CDC_SENSOR_HISTORY_SQL),
    (shop.purchase_channel_attribution, shop.PURCHASE_CHANNEL_ATTRIBUTION_SQL),
    (sensors.rising_alert_once, sensors.RISING_ALERT_ONCE_SQL),
    (shop_counts.channel_behavior_stream, shop.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (cdc.current_sensors_stream, changes.CDC_CURRENT_SENSORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    df = job(spark, base)
    con = duck(base)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert canonical(df.collect()) == canonical(expected)
