"""Raw export files as published by the issuer: CSV with human column headers.

A CSV read with a schema binds columns by position, so these readers read
every column as text and select by header name, then rename to the table
names used everywhere else. Missing required headers fail the read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from debtcast.functions.calendar import month_start
from debtcast.functions.values import is_finite
from debtcast.sources.tables import require_columns

# Interest export header -> table column; all five are required.
INTEREST_HEADERS = {
    "Record Date": "record_date",
    "Expense Category Description": "expense_category",
    "Expense Group Description": "expense_group",
    "Expense Type Description": "expense_type",
    "Current Month Expense Amount": "amount",
}

# Securities export header -> table column.
SECURITIES_HEADERS = {
    "Record Date": "record_date",
    "Security Type Description": "security_type",
    "Security Class 1 Description": "security_class",
    "Security Class 2 Description": "security_id",
    "Issue Date": "issue_date",
    "Maturity Date": "maturity_date",
    "Outstanding Amount (in Millions)": "outstanding",
}
SECURITIES_REQUIRED = (
    "Record Date",
    "Security Type Description",
    "Security Class 1 Description",
    "Outstanding Amount (in Millions)",
)
# With an identifier column, the dates that order restatements are required too.
SECURITIES_ID_REQUIRED = ("Issue Date", "Maturity Date")


def latest_export(spark: SparkSession, pattern: str) -> str:
    """Path of the newest file matching a glob, preferring CSV over other files.

    Lists file metadata only (``binaryFile`` with the content column pruned),
    and picks the top one on the cluster; raises when nothing matches.
    """
    try:
        listing = spark.read.format("binaryFile").load(pattern).select("path", "modificationTime")
    except AnalysisException as err:
        raise FileNotFoundError(f"no export matches {pattern}") from err
    ranked = listing.withColumn("is_csv", F.lower(F.col("path")).endswith(".csv"))
    top = ranked.orderBy(F.desc("is_csv"), F.desc("modificationTime"), F.desc("path")).limit(1)
    rows = top.collect()
    if not rows:
        raise FileNotFoundError(f"no export matches {pattern}")
    return rows[0]["path"]


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def _parse_date(c):
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "M/d/yyyy"))


def read_interest_export(spark: SparkSession, path: str) -> DataFrame:
    """Interest export CSV as ``record_date, expense_category, expense_group, expense_type, amount``.

    ``amount`` stays text; the ingest decides what counts as a number.
    """
    raw = _read_csv_text(spark, path)
    require_columns(raw.columns, INTEREST_HEADERS, f"interest export {path}")
    out = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in INTEREST_HEADERS.items()])
    return out.withColumn("record_date", _parse_date(F.col("record_date")))


def read_securities_export(spark: SparkSession, path: str) -> DataFrame:
    """Securities export CSV in the ``securities_outstanding`` layout (text amounts)."""
    raw = _read_csv_text(spark, path)
    require_columns(raw.columns, SECURITIES_REQUIRED, f"securities export {path}")
    has_id = "Security Class 2 Description" in raw.columns
    if has_id:
        require_columns(raw.columns, SECURITIES_ID_REQUIRED, f"securities export {path}")
    cols = []
    for h, c in SECURITIES_HEADERS.items():
        cols.append(F.col(f"`{h}`").alias(c) if h in raw.columns else F.lit(None).cast("string").alias(c))
    out = raw.select(*cols)
    for c in ("record_date", "issue_date", "maturity_date"):
        out = out.withColumn(c, _parse_date(F.col(c)))
    return out


def read_monthly_rates(spark: SparkSession, path: str) -> DataFrame:
    """Monthly rate file ``date, short, nb, tips`` truncated to month starts.

    Returns the rows plus a ``valid`` flag (all three rates finite); negative
    rates are allowed.
    """
    raw = _read_csv_text(spark, path)
    require_columns(raw.columns, ("date", "short", "nb", "tips"), f"rate file {path}")
    out = raw.select(
        month_start(_parse_date(F.col("date"))).alias("date"),
        *[F.expr(f"try_cast(`{b}` as double)").alias(b) for b in ("short", "nb", "tips")],
    )
    return out.withColumn("valid", is_finite(F.col("short")) & is_finite(F.col("nb")) & is_finite(F.col("tips")))


def delivered(export: DataFrame, portfolio_id: int, received_at: datetime) -> DataFrame:
    """The rows of one export with their portfolio and arrival time, as the ledger operators expect them."""
    return export.withColumns(
        {"portfolio_id": F.lit(portfolio_id).cast("long"), "received_at": F.lit(received_at).cast("timestamp")}
    )
