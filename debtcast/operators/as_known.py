"""The monthly histories as they were known at any cut-off.

A forecast may only use what had arrived before it. Instead of cleaning the ledgers once per
cut-off, every cleaned row is dated by the month of its arrival. Interest lines then count from that
month on. A holding's version counts until a later arrival replaces it, which is
written as two changes: the new amount comes in, the replaced one goes out. A history at
a cut-off, always the first day of a month, is the sum of the changes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.functions.calendar import month_start
from debtcast.functions.classify import BUCKETS, security_bucket
from debtcast.operators.securities import DEDUP_KEY, eligible_securities, preference_key


def _arrived() -> F.Column:
    """Month of arrival in UTC, in any session time zone."""
    return month_start(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")))


def interest_by_arrival(lines: DataFrame) -> DataFrame:
    """Interest of cleaned lines per portfolio, month, category and month of arrival."""
    return lines.groupBy("portfolio_id", month_start(F.col("record_date")).alias("date"), "category", _arrived().alias("arrived")).agg(
        F.coalesce(F.sum("interest"), F.lit(0.0)).alias("interest")
    )


def _before(changes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The changes that each scenario knows, with the scenario in place of its portfolio."""
    return changes.join(cutoffs, "portfolio_id").where("arrived < cutoff").drop("portfolio_id").withColumnRenamed("scenario_id", "portfolio_id")


def interest_known(by_arrival: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Monthly interest by category before each cut-off (portfolio_id, scenario_id, cutoff), per scenario."""
    return _before(by_arrival, cutoffs).groupBy("portfolio_id", "date", "category").agg(F.sum("interest").alias("interest"))


def stocks_by_arrival(raw: DataFrame) -> DataFrame:
    """How bucket stocks change with each month of arrival: portfolio, snapshot, bucket, arrived, amount, holdings.

    Of all rows of a holding that have arrived, the one with the greatest preference counts, as in the
    cleaning of a whole export. Months of arrival bound the versions of one holding.
    """
    version = F.struct(preference_key().alias("preference"), security_bucket(F.col("security_class")).alias("bucket"), F.col("outstanding").alias("amount"))
    monthly = eligible_securities(raw).groupBy(*DEDUP_KEY, _arrived().alias("arrived")).agg(F.max(version).alias("version"))
    order = Window.partitionBy(*DEDUP_KEY).orderBy("arrived")
    best = monthly.withColumn("now", F.max("version").over(order)).withColumn("was", F.lag("now").over(order))
    changed = best.where("was is null or now.preference != was.preference")
    changes = F.array(
        F.struct("now.bucket", "now.amount", F.lit(1).alias("holdings")),
        F.when(F.col("was").isNotNull(), F.struct("was.bucket", (-F.col("was.amount")).alias("amount"), F.lit(-1).alias("holdings"))),
    )
    each = changed.select("portfolio_id", "record_date", "arrived", F.inline(F.array_compact(changes))).where(F.col("bucket").isin(*BUCKETS))
    return each.groupBy("portfolio_id", "record_date", "bucket", "arrived").agg(F.sum("amount").alias("amount"), F.sum("holdings").alias("holdings"))


def stocks_known(by_arrival: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Bucket stocks per snapshot before each cut-off, per scenario; a bucket whose holdings all left is 0."""
    stocks = _before(by_arrival, cutoffs).groupBy("portfolio_id", "record_date", "bucket").agg(F.sum("amount").alias("amount"), F.sum("holdings").alias("holdings"))
    held = stocks.where("holdings > 0")
    return held.groupBy("portfolio_id", "record_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("amount"))), F.lit(0.0)).alias(f"stock_{b.lower()}") for b in BUCKETS]
    )
