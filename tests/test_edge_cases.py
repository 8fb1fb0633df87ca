"""Edge cases of parsing and of written traces."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from debtcast.functions.values import is_plain_decimal
from debtcast.plans import forecast


def test_amount_text_ends_at_its_last_digit(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("-3",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(is_plain_decimal(F.col("t"))).collect()] == [True, False, True, False, False]


def test_trace_folder_is_missing_read_or_refused(spark):
    folder = tempfile.mkdtemp(prefix="trace-")
    assert forecast._written_scenarios(spark, os.path.join(folder, "none")) is None
    path = os.path.join(folder, "trace")
    spark.range(3).selectExpr("id scenario_id", "id stock").write.partitionBy("scenario_id").parquet(path)
    assert dict(forecast.read_trace(spark, path).dtypes)["scenario_id"] == "bigint"
    assert forecast._written_scenarios(spark, path).count() == 3
    # A made-up damaged file.
    damaged = os.path.join(folder, "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Py4JJavaError):
        forecast._written_scenarios(spark, damaged)
