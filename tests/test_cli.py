"""The command line runs named jobs and ingestion with paths and parameters
given as options."""

from __future__ import annotations

from sluice import cli, jobs
from sluice.plans import lines, sensors


def test_catalogue_lists_the_jobs():
    names = jobs.catalogue()
    assert "order_receipt_match" in names and "sensor_id_slice" in names and "word_count_stream" in names
    assert "readings" not in names and "publish_db_upsert" not in names


def test_run_writes_a_job_with_parameters(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    out = f"{scratch_dir}/slice"
    assert cli.main(["run", "sensor_id_slice", "--tables", base, "--output", out,
                     "--param", "start=0", "--param", "end=3"]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in sensors.sensor_id_slice(spark, base, 0, 3).collect())


def test_ingest_writes_kept_and_quarantined_lines(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    kept, bad = f"{scratch_dir}/kept", f"{scratch_dir}/bad"
    assert cli.main(["ingest", "sensor-lines", "--tables", base, "--kept", kept, "--quarantine", bad]) == 0
    total = spark.read.parquet(f"{base}/sensor_lines.parquet").count()
    assert spark.read.parquet(kept).count() == lines.sensor_lines_parse(spark, base).count()
    assert spark.read.parquet(kept).count() + spark.read.parquet(bad).count() == total
    assert spark.read.parquet(bad).where("reason IS NULL").count() == 0


def test_change_table_compaction_from_the_command_line(spark, data_dir, scratch_dir):
    from sluice.sources import changes
    from sluice.streaming import cdc
    from tests.sql_check import canonical

    records = spark.read.parquet(f"{data_dir}/odd/sensor_changes.parquet")
    state = f"{scratch_dir}/state"
    merge = cdc.merge_batch(state)
    merge(records.where("position % 2 = 0"), 0)
    merge(records.where("position % 2 = 1"), 1)
    assert cli.main(["cdc-compact", "--state", state]) == 0
    assert canonical(cdc.current_table(spark, state).collect()) == canonical(changes.current_rows(records).collect())
