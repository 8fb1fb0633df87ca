"""Writers for reports and published tables.

All writers are distributed (no collect to the driver) and refuse a folder that
exists. A publish step writes to a new folder on each run (``new_edition``), so a
rerun leaves no rows of an earlier one in its result and removes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_edition(out_dir: str) -> str:
    """A folder name under ``out_dir`` that no other run uses; names sort by time."""
    return os.path.join(out_dir, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """CSV with a header row; one folder per value of ``partition_by`` when given. Text keeps its quotes and outer spaces."""
    w = df.write.mode(mode).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def write_json_records(df: DataFrame, path: str, key: str, mode: str = "errorifexists") -> str:
    """One JSON record per row, nested under ``key`` so each key's record stands alone."""
    other = [c for c in df.columns if c != key]
    out = df.select(F.col(key), F.struct(*other).alias("record"))
    out.write.mode(mode).json(path)
    return path


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> str:
    """Parquet; one folder per value of ``partition_by`` when given."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
