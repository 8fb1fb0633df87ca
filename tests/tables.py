"""Build small input table folders for tests from plain Python rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from debtcast.sources.tables import SCHEMAS


def write_tables(spark: SparkSession, **tables: list[dict]) -> str:
    """Write each named table (rows as dicts; absent keys are null) to a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="debtcast-tables-")
    for name in SCHEMAS:
        schema = SCHEMAS[name]
        rows = tables.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def scenario(**fields) -> dict:
    """A valid scenario row: FY frame, one year's horizon, no revenue; fields override."""
    row = {
        "scenario_id": 1,
        "portfolio_id": 7,
        "scenario_name": "test",
        "anchor_date": dt.date(2025, 1, 1),
        "horizon_months": 12,
        "gdp_anchor_fy": 2025,
        "gdp_anchor_value": 100.0,
        "deficits_frame": "FY",
        "revenue_enabled": False,
        "updated_at": dt.datetime(2025, 1, 1),
    }
    row.update(fields)
    return row


def d(y: int, m: int, day: int = 1) -> dt.date:
    return dt.date(y, m, day)
