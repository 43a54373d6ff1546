"""Jobs that call user-defined functions: a scalar function and a table
function from SQL, an aggregate and a table aggregate."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.functions import udfs
from sluice.plans.sensors import readings


def _ids_view(spark: SparkSession, base_dir: str) -> str:
    view = f"sensor_ids_{uuid.uuid4().hex[:8]}"
    readings(spark, base_dir, "id").distinct().createOrReplaceTempView(view)
    return view


def udf_scalar_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor id lengths from a scalar function registered by name and called
    in SQL (the same function also serves the DataFrame API)."""
    udfs.register_sql_functions(spark)
    view = _ids_view(spark, base_dir)
    return spark.sql(f"SELECT id, code_point_length(id) AS id_len FROM {view}")


def udf_table_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor ids split by a table function joined laterally in SQL."""
    udfs.register_sql_functions(spark)
    view = _ids_view(spark, base_dir)
    return spark.sql(f"SELECT d.id, t.pos, t.word, t.word_len "
                     f"FROM {view} d, LATERAL split_underscore(d.id) t")


def udf_aggregate_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average level per sensor from the registered ``average`` accumulator."""
    rows = readings(spark, base_dir, "id", "vc")
    return udfs.aggregate(rows, "id", "vc", "average", "id string, vc_avg double")


UDF_AGGREGATE_AVG_SQL = "SELECT id, avg(vc) AS vc_avg FROM sensor_readings GROUP BY id"


def udf_table_aggregate_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's two highest levels with ranks, from the registered
    ``top2`` table aggregate."""
    rows = readings(spark, base_dir, "id", "vc")
    return udfs.aggregate(rows, "id", "vc", "top2", "id string, vc int, rnk int")
