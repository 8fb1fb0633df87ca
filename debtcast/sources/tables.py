"""Input tables: explicit schemas and a loader that checks columns before reading.

Every table is read with its declared schema so types never depend on
inference, and each read checks that the columns a job needs exist in the
files first (a Parquet footer read, no data scan). Reads select only the
columns the caller asks for, so Spark prunes the rest at the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _I, _DB, _B = (
    T.LongType(),
    T.StringType(),
    T.DateType(),
    T.TimestampType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXPENSE_LINES = _schema(
    ("portfolio_id", _L),
    ("record_date", _D),
    ("expense_category", _S),
    ("expense_group", _S),
    ("expense_type", _S),
    ("amount", _S),
    ("received_at", _TS),
    ("batch_date", _D),
    ("memo", _S),
)

SECURITIES_OUTSTANDING = _schema(
    ("portfolio_id", _L),
    ("record_date", _D),
    ("security_type", _S),
    ("security_class", _S),
    ("security_id", _S),
    ("issue_date", _D),
    ("maturity_date", _D),
    ("outstanding", _S),
    ("received_at", _TS),
)

SCENARIOS = _schema(
    ("scenario_id", _L),
    ("portfolio_id", _L),
    ("scenario_name", _S),
    ("anchor_date", _D),
    ("horizon_months", _I),
    ("gdp_anchor_fy", _I),
    ("gdp_anchor_value", _DB),
    ("deficits_frame", _S),
    ("revenue_enabled", _B),
    ("revenue_mode", _S),
    ("revenue_anchor_year", _I),
    ("revenue_anchor_amount", _DB),
    ("revenue_index", _S),
    ("share_short", _DB),
    ("share_nb", _DB),
    ("share_tips", _DB),
    ("rate_short", _DB),
    ("rate_nb", _DB),
    ("rate_tips", _DB),
    ("other_enabled", _B),
    ("other_frame", _S),
    ("transition_enabled", _B),
    ("transition_months", _I),
    ("decay_nb", _DB),
    ("decay_tips", _DB),
    ("coupon_nb", _DB),
    ("coupon_tips", _DB),
    ("updated_at", _TS),
)

SCHEDULES = _schema(("scenario_id", _L), ("series", _S), ("year", _I), ("value", _DB))

RATE_PATHS = _schema(
    ("scenario_id", _L), ("rate_date", _D), ("short", _DB), ("nb", _DB), ("tips", _DB)
)

SHARE_SEGMENTS = _schema(
    ("scenario_id", _L),
    ("segment_start", _D),
    ("short", _DB),
    ("nb", _DB),
    ("tips", _DB),
    ("input_order", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "expense_lines": EXPENSE_LINES,
    "securities_outstanding": SECURITIES_OUTSTANDING,
    "scenarios": SCENARIOS,
    "schedules": SCHEDULES,
    "rate_paths": RATE_PATHS,
    "share_segments": SHARE_SEGMENTS,
}

# Columns without which a job cannot run, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "expense_lines": (
        "record_date",
        "expense_category",
        "expense_group",
        "expense_type",
        "amount",
    ),
    "securities_outstanding": ("record_date", "security_type", "security_class", "outstanding"),
    "scenarios": ("scenario_id", "portfolio_id", "anchor_date", "horizon_months"),
    "schedules": ("scenario_id", "series", "year", "value"),
    "rate_paths": ("scenario_id", "rate_date", "short", "nb", "tips"),
    "share_segments": ("scenario_id", "segment_start", "short", "nb", "tips", "input_order"),
}


class MissingColumnsError(ValueError):
    """An input lacks columns that a job requires."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a Parquet file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def require_columns(present: Iterable[str], required: Iterable[str], what: str) -> None:
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read table ``name`` with its declared schema after checking required columns.

    Only ``columns`` (default: all declared) are selected, so the Parquet scan
    reads just those. Declared columns missing from the files load as null.
    """
    path = table_path(tables_dir, name)
    file_columns = spark.read.parquet(path).columns
    require_columns(file_columns, REQUIRED[name], f"table {name}")
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(path)
    cols = list(columns) if columns is not None else schema.fieldNames()
    return df.select(*cols)
