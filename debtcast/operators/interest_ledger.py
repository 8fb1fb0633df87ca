"""Interest ledger: cleaning posted interest lines and summing them by month and year.

The raw export holds one line per posted expense in USD, with repeated
deliveries, other expense categories and amounts as text. Cleaning keeps
distinct public-issue lines with a record date; an amount that is not a plain
decimal becomes null but the line stays (it still marks its month).

Scale notes: the distinct step is the one full shuffle of the ledger; the
category and date filters are on grouping columns, so Catalyst pushes them
below it and into the Parquet scan. All later sums are hash aggregates with
map-side partial aggregation, so a portfolio holding a large share of the
lines is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.functions.calendar import arrived_late, fiscal_year, month_start
from debtcast.functions.classify import BUCKETS, expense_category
from debtcast.functions.values import is_plain_decimal, parse_plain_decimal

# The one expense category that is interest on marketable public debt (exact text).
PUBLIC_ISSUES = "INTEREST EXPENSE ON PUBLIC ISSUES"

RAW_COLUMNS = (
    "portfolio_id",
    "record_date",
    "expense_category",
    "expense_group",
    "expense_type",
    "amount",
    "received_at",
    "batch_date",
    "memo",
)


def line_key(columns: Sequence[str] = RAW_COLUMNS) -> F.Column:
    """SHA-256 of a whole raw line, written independently of the session time zone."""
    parts = [
        F.unix_date(F.col(c)).alias(c) if c in ("record_date", "batch_date")
        else F.unix_micros(F.col(c)).alias(c) if c == "received_at"
        else F.col(c)
        for c in columns
    ]
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def clean_interest_lines(raw: DataFrame) -> DataFrame:
    """Distinct public-issue lines with a record date, with calendar fields and bucket.

    Columns: portfolio_id, record_date, calendar_year, fiscal_year, month,
    category, interest (USD millions, null for non-numeric text),
    expense_type, received_at.
    """
    kept = raw.where((F.col("expense_category") == PUBLIC_ISSUES) & F.col("record_date").isNotNull())
    distinct = kept.select(*[c for c in RAW_COLUMNS if c in raw.columns]).distinct()
    return distinct.select(
        "portfolio_id",
        "record_date",
        F.year("record_date").alias("calendar_year"),
        fiscal_year(F.col("record_date")).alias("fiscal_year"),
        F.month("record_date").alias("month"),
        expense_category(F.col("expense_type")).alias("category"),
        (parse_plain_decimal(F.col("amount")) / F.lit(1e6)).alias("interest"),
        "expense_type",
        "received_at",
    )


def interest_quarantine(raw: DataFrame) -> DataFrame:
    """Rows the ingest drops or flags, one per distinct raw row and reason, with how many raw rows it stands for.

    Reasons: ``repeated_row`` (further copies of an identical row; ``copies``
    is their number), ``null_record_date``, ``non_public`` (another expense
    category) and ``bad_amount`` (kept line whose amount is not a plain
    decimal). Identical rows are counted by one aggregation with map-side
    combining, so a row delivered very many times costs one output row, not
    one per copy.
    """
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    reason = (
        F.when(F.col("record_date").isNull(), "null_record_date")
        .when(F.col("expense_category") != PUBLIC_ISSUES, "non_public")
        .when(~is_plain_decimal(F.col("amount")), "bad_amount")
    )
    first = counted.select(*cols, reason.alias("reason"), F.lit(1).cast("long").alias("copies")).where(
        F.col("reason").isNotNull()
    )
    repeats = counted.where(F.col("_n") > 1).select(
        *cols, F.lit("repeated_row").alias("reason"), (F.col("_n") - 1).alias("copies")
    )
    return first.unionByName(repeats)


def expense_type_buckets(raw: DataFrame) -> DataFrame:
    """Bucket of every distinct expense type text with its row count (null is its own row)."""
    counts = raw.groupBy("expense_type").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("expense_type", expense_category(F.col("expense_type")).alias("category"), "n_rows")


def monthly_interest_by_category(lines: DataFrame) -> DataFrame:
    """Interest per portfolio, month start and bucket; 0 when every amount is null."""
    by_month = lines.groupBy("portfolio_id", month_start(F.col("record_date")).alias("date"), "category").agg(
        F.coalesce(F.sum("interest"), F.lit(0.0)).alias("interest")
    )
    return by_month.select(
        "portfolio_id",
        "date",
        F.year("date").alias("calendar_year"),
        fiscal_year(F.col("date")).alias("fiscal_year"),
        F.month("date").alias("month"),
        "category",
        "interest",
    )


def interest_totals(lines: DataFrame, year_column: str) -> DataFrame:
    """Interest per portfolio and year (``fiscal_year`` or ``calendar_year``), OTHER included."""
    return lines.groupBy("portfolio_id", year_column).agg(
        F.coalesce(F.sum("interest"), F.lit(0.0)).alias("interest")
    )


def interest_by_bucket(monthly: DataFrame) -> DataFrame:
    """Monthly interest pivoted to the three marketable buckets, 0-filled; OTHER-only months drop out."""
    marketable = monthly.where(F.col("category").isin(*BUCKETS))
    sums = [
        F.coalesce(F.sum(F.when(F.col("category") == b, F.col("interest"))), F.lit(0.0)).alias(
            f"interest_{b.lower()}"
        )
        for b in BUCKETS
    ]
    wide = marketable.groupBy("portfolio_id", "date").agg(*sums)
    return wide.withColumn(
        "interest_total", F.col("interest_short") + F.col("interest_nb") + F.col("interest_tips")
    )


def marketable_interest(monthly: DataFrame) -> DataFrame:
    """Monthly marketable interest ``y`` (SHORT + NB + TIPS) per portfolio: the calibration target."""
    return (
        monthly.where(F.col("category").isin(*BUCKETS))
        .groupBy("portfolio_id", "date")
        .agg(F.sum("interest").alias("y"))
    )


def late_arrival_impact(lines: DataFrame, days: int = 30) -> DataFrame:
    """How much each portfolio's record-date interest moved through lines loaded ``days`` or more late."""
    late = arrived_late(F.col("received_at"), F.col("record_date"), days)
    agg = lines.groupBy("portfolio_id", "record_date").agg(
        F.coalesce(F.sum("interest"), F.lit(0.0)).alias("interest_final"),
        F.coalesce(F.sum(F.when(~late, F.col("interest"))), F.lit(0.0)).alias("interest_on_time"),
        F.count_if(late).alias("late_lines"),
    )
    return agg.select(
        "portfolio_id",
        "record_date",
        "interest_on_time",
        "interest_final",
        (F.col("interest_final") - F.col("interest_on_time")).alias("revision"),
        "late_lines",
    )


def interest_ledger_quality(raw: DataFrame) -> DataFrame:
    """Per portfolio counts of what the ingest removes or flags.

    Counts everything except ``rows_total`` and ``repeated_rows`` over
    distinct rows. One grouping collapses identical rows (with their copy
    count); a second, partially aggregated, sums per portfolio. Rows are told
    apart by a digest, so that a task holds no memo texts while it groups.
    """
    has_date = F.col("record_date").isNotNull()
    public = F.col("expense_category") == PUBLIC_ISSUES
    flags = {
        "null_record_date": ~has_date,
        "non_public": ~public,
        "bad_amount": public & has_date & ~is_plain_decimal(F.col("amount")),
        "late_rows": has_date & arrived_late(F.col("received_at"), F.col("record_date")),
    }
    digest = F.unhex(line_key([c for c in RAW_COLUMNS if c in raw.columns])).alias("line")
    lines = raw.select("portfolio_id", digest, *[flag.alias(name) for name, flag in flags.items()])
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.groupBy("portfolio_id").agg(
        F.sum("copies").alias("rows_total"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.count_if(F.col(name)).alias(name) for name in flags],
    )
