"""Scenario assumptions as nested records: one JSON record per scenario.

A record holds the scenario's fields and its schedules as a map from series
name to the list of ``(year, value)`` points, the shape a hand-written
assumption file has. Reading explodes the map back into the long
``schedules`` table; writing nests it with one grouping by scenario. Points
stay lists rather than year-keyed maps so repeated years, which validation
reports, survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtcast.sources.tables import SCENARIOS, SCHEDULES

# Timestamps keep their microseconds in the text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

POINT = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("value", T.DoubleType())])
RECORD = T.StructType(
    list(SCENARIOS.fields)
    + [T.StructField("schedules", T.MapType(T.StringType(), T.ArrayType(POINT)))]
)


def nest_assumptions(scenarios: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per scenario with its schedules nested as ``map<series, array<struct<year, value>>>``."""
    per_series = schedules.groupBy("scenario_id", "series").agg(
        F.collect_list(F.struct(F.col("year"), F.col("value"))).alias("points")
    )
    nested = per_series.groupBy("scenario_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("series"), F.col("points")))).alias("schedules")
    )
    return scenarios.join(nested, "scenario_id", "left").select(*SCENARIOS.fieldNames(), "schedules")


def write_assumption_records(scenarios: DataFrame, schedules: DataFrame, path: str) -> str:
    """Write one JSON record per scenario (distributed; no driver collect)."""
    nest_assumptions(scenarios, schedules).write.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return path


def read_assumption_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read nested records back into the ``scenarios`` and long ``schedules`` tables."""
    records = spark.read.schema(RECORD).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    scenarios = records.select(*SCENARIOS.fieldNames())
    series = records.select("scenario_id", F.explode("schedules").alias("series", "points"))
    points = series.select("scenario_id", "series", F.inline("points"))
    return scenarios, points.select(*SCHEDULES.fieldNames())
