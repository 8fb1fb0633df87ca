"""Securities ledger: cleaning monthly snapshots and summing stock per bucket.

Cleaning keeps marketable rows (type compared lower-cased, untrimmed), drops
total lines and rows whose amount is not a plain decimal or whose security
id is missing, then keeps one row per portfolio, snapshot date and security.

The kept row of a restated security is chosen by an ordering key: a null
issue date first, else the latest; then a null maturity first, else the
latest; then the larger amount, then the larger class. Choosing it with
``max`` over a struct of that key combines rows inside each task before the
shuffle. The aggregate sorts, so it can spill, and its key includes the
security, which spreads a hot portfolio out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.functions.calendar import arrived_late
from debtcast.functions.classify import BUCKETS, security_bucket
from debtcast.functions.values import contains_ci, is_null_like_id, is_plain_decimal

MARKETABLE = "marketable"
DEDUP_KEY = ("portfolio_id", "record_date", "security_id")
DETAIL_COLUMNS = (
    "portfolio_id",
    "record_date",
    "security_type",
    "security_class",
    "security_id",
    "issue_date",
    "maturity_date",
    "outstanding",
)

# Where the ordering key of a restated row holds the columns that are not in its group's key.
PREFERENCE = {"issue_date": "k2", "maturity_date": "k4", "outstanding": "k5", "security_class": "k6", "security_type": "k7"}


def _is_marketable() -> F.Column:
    return F.lower(F.col("security_type")) == MARKETABLE


def _is_total() -> F.Column:
    return contains_ci(F.col("security_class"), "total") | contains_ci(F.col("security_id"), "total")


def eligible_securities(raw: DataFrame, identified: bool = True) -> DataFrame:
    """Marketable, non-total rows with a numeric amount and, unless the export has no ids, a real security id.

    ``outstanding`` becomes a double (USD millions); the raw text is kept as
    ``outstanding_text``.
    """
    rows = raw.where(_is_marketable() & ~_is_total() & is_plain_decimal(F.col("outstanding")))
    if identified:
        rows = rows.where(~is_null_like_id(F.col("security_id")))
    return rows.withColumn("outstanding_text", F.col("outstanding")).withColumn(
        "outstanding", F.col("outstanding").cast("double")
    )


def preference_key(prefix: str = "") -> F.Column:
    """Ordering key of a restated row: the greatest key is kept."""
    return F.struct(
        F.col("issue_date").isNull().alias("k1"),
        F.col("issue_date").alias("k2"),
        F.col("maturity_date").isNull().alias("k3"),
        F.col("maturity_date").alias("k4"),
        F.col("outstanding").alias("k5"),
        F.col("security_class").alias("k6"),
        # Remaining columns only make the pick deterministic between equal keys.
        F.col("security_type").alias("k7"),
        F.col("received_at").alias("k8"),
    )


def securities_detail(raw: DataFrame, identified: bool = True) -> DataFrame:
    """One cleaned holding per portfolio, snapshot and security, with its bucket (OTHER kept).

    Pass ``identified=False`` for an export without a security id column: restated rows
    cannot be told apart there, so every eligible row is a holding.
    """
    rows = eligible_securities(raw, identified)
    if not identified:
        return rows.select(*DETAIL_COLUMNS, security_bucket(F.col("security_class")).alias("bucket"))
    # The ordering key holds every other column of a holding, so each is carried once.
    best = rows.groupBy(*DEDUP_KEY).agg(F.max(preference_key()).alias("best"))
    out = best.select(*DEDUP_KEY, *[F.col(f"best.{key}").alias(name) for name, key in PREFERENCE.items()])
    return out.select(*DETAIL_COLUMNS, security_bucket(F.col("security_class")).alias("bucket"))


def securities_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row the ingest drops, with the first reason that applies.

    Reasons: ``non_marketable``, ``total_line``, ``bad_outstanding``,
    ``null_like_id`` and ``restated`` (a row another row of the same
    snapshot and security replaced). All columns stay as delivered.
    """
    reason = (
        F.when(~F.coalesce(_is_marketable(), F.lit(False)), "non_marketable")
        .when(_is_total(), "total_line")
        .when(~is_plain_decimal(F.col("outstanding")), "bad_outstanding")
        .when(is_null_like_id(F.col("security_id")), "null_like_id")
    )
    dropped = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    restated = replaced_rows(raw).withColumn("outstanding", F.col("outstanding_text")).withColumn("reason", F.lit("restated"))
    columns = [*DETAIL_COLUMNS, "received_at", "reason"]
    return dropped.select(*columns).unionByName(restated.select(*columns))


def outstanding_by_bucket(detail: DataFrame) -> DataFrame:
    """Marketable stock per portfolio and snapshot date in SHORT, NB and TIPS (0 when absent)."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("outstanding"))), F.lit(0.0)).alias(
            f"stock_{b.lower()}"
        )
        for b in BUCKETS
    ]
    return detail.where(F.col("bucket").isin(*BUCKETS)).groupBy("portfolio_id", "record_date").agg(*sums)


def security_class_buckets(raw: DataFrame) -> DataFrame:
    """Bucket of every distinct security class text with its row count (null is its own row)."""
    counts = raw.groupBy("security_class").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("security_class", security_bucket(F.col("security_class")).alias("bucket"), "n_rows")


def replaced_rows(raw: DataFrame) -> DataFrame:
    """Eligible rows that another row of their snapshot and security replaces, with that row's ordering key.

    Identical rows are first counted as one, then each (portfolio, snapshot date, security)
    finds its kept row by one aggregation, and every row joins its group's kept row, a join
    adaptive execution splits when one group is very large. Of the kept row's identical
    copies all but one are listed.
    """
    columns = [*DETAIL_COLUMNS, "outstanding_text", "received_at"]
    rows = eligible_securities(raw).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("preference", preference_key())
    kept = rows.groupBy(*DEDUP_KEY).agg(F.max(F.struct("preference", "outstanding_text")).alias("kept"))
    is_kept = F.struct("preference", "outstanding_text").eqNullSafe(F.col("kept"))
    surplus = F.col("copies") - is_kept.cast("int")
    listed = rows.join(kept, list(DEDUP_KEY)).withColumn("surplus", surplus).where("surplus > 0")
    return listed.select(*columns, F.col("kept.preference").alias("kept"), F.explode(F.sequence(F.lit(1).cast("long"), "surplus"))).drop("col")


def dedup_dropped(raw: DataFrame) -> DataFrame:
    """Rows the per-security deduplication discards, beside the row it keeps."""
    return replaced_rows(raw).select(
        *DEDUP_KEY,
        "issue_date",
        "maturity_date",
        "outstanding",
        "received_at",
        F.col("kept.k2").alias("kept_issue_date"),
        F.col("kept.k5").alias("kept_outstanding"),
    )


def securities_ledger_quality(raw: DataFrame) -> DataFrame:
    """Per portfolio counts of the rows each cleaning rule removes, plus the rows kept.

    The six counts add up to ``rows_total``. Rows are first counted per
    dedup key (partial aggregation), then per portfolio.
    """
    marketable = F.coalesce(_is_marketable(), F.lit(False))
    total = marketable & _is_total()
    numeric = is_plain_decimal(F.col("outstanding"))
    stage = (
        F.when(~marketable, "non_marketable")
        .when(total, "total_line")
        .when(~numeric, "bad_outstanding")
        .when(is_null_like_id(F.col("security_id")), "null_like_id")
        .otherwise("eligible")
    )
    per_key = (
        raw.withColumn("_stage", stage)
        .groupBy("portfolio_id", "_stage", "record_date", "security_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    eligible = F.col("_stage") == "eligible"
    return per_key.groupBy("portfolio_id").agg(
        F.sum("n").alias("rows_total"),
        F.coalesce(F.sum(F.when(F.col("_stage") == "non_marketable", F.col("n"))), F.lit(0)).alias(
            "non_marketable"
        ),
        F.coalesce(F.sum(F.when(F.col("_stage") == "total_line", F.col("n"))), F.lit(0)).alias("total_lines"),
        F.coalesce(F.sum(F.when(F.col("_stage") == "bad_outstanding", F.col("n"))), F.lit(0)).alias(
            "bad_outstanding"
        ),
        F.coalesce(F.sum(F.when(F.col("_stage") == "null_like_id", F.col("n"))), F.lit(0)).alias(
            "null_like_id"
        ),
        F.coalesce(F.sum(F.when(eligible, F.col("n") - 1)), F.lit(0)).alias("dedup_dropped"),
        F.count_if(eligible).alias("kept"),
    )


def restatement_upsert(raw: DataFrame) -> DataFrame:
    """Current securities table: per portfolio, snapshot and security the latest delivery wins.

    Latest means the greatest ``received_at``; ties go to the larger amount
    text, then the larger issue date (nulls lowest). Rows without a real
    security id are not applied. All columns stay as delivered.
    """
    rows = raw.where(~is_null_like_id(F.col("security_id")))
    # The ordering key holds every column that is not in the group's key, so it alone is the kept row.
    order = ("received_at", "outstanding", "issue_date", "maturity_date", "security_class", "security_type")
    best = rows.groupBy(*DEDUP_KEY).agg(F.max(F.struct(*order)).alias("b"))
    return best.select(
        "portfolio_id",
        "record_date",
        F.col("b.security_type").alias("security_type"),
        F.col("b.security_class").alias("security_class"),
        "security_id",
        F.col("b.issue_date").alias("issue_date"),
        F.col("b.maturity_date").alias("maturity_date"),
        F.col("b.outstanding").alias("outstanding"),
        F.col("b.received_at").alias("received_at"),
    )


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def snapshot_late_arrival_impact(raw: DataFrame, days: int = 30) -> DataFrame:
    """How much each snapshot's bucket stocks moved through rows delivered ``days`` or more late.

    ``on_time`` stocks come from the cleaning applied to the rows loaded
    before ``record_date + days`` only; ``final`` stocks from all rows. A
    late restatement can replace an on-time row, so the revision is the
    difference of the two cleaned results, not a sum of late rows. One row
    per portfolio and snapshot that has marketable stock in either; a side
    without stock counts as 0. ``late_rows`` counts the late rows that pass
    the marketable, total, amount and identifier filters.
    """
    late = arrived_late(F.col("received_at"), F.col("record_date"), days)
    on_time = outstanding_by_bucket(securities_detail(raw.where(~late)))
    final = outstanding_by_bucket(securities_detail(raw))
    late_rows = (
        eligible_securities(raw.where(late)).groupBy("portfolio_id", "record_date").agg(F.count(F.lit(1)).alias("late_rows"))
    )
    key = ["portfolio_id", "record_date"]
    t = (
        final.select(*key, *[F.col(f"stock_{b.lower()}").alias(f"f_{b.lower()}") for b in BUCKETS])
        .join(on_time.select(*key, *[F.col(f"stock_{b.lower()}").alias(f"o_{b.lower()}") for b in BUCKETS]), key, "full")
        .join(late_rows, key, "left")
    )
    total_o = _zero("o_short") + _zero("o_nb") + _zero("o_tips")
    total_f = _zero("f_short") + _zero("f_nb") + _zero("f_tips")
    return t.select(
        *key,
        total_o.alias("stock_total_on_time"),
        total_f.alias("stock_total_final"),
        *[(_zero(f"f_{b}") - _zero(f"o_{b}")).alias(f"revision_{b}") for b in ("short", "nb", "tips")],
        (total_f - total_o).alias("revision_total"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
    )


def observed_flows(detail: DataFrame) -> DataFrame:
    """What each bucket issued and redeemed between a portfolio's successive snapshots.

    ``detail`` is the output of :func:`securities_detail`. A holding is a security within one bucket. Between two
    snapshots it is ``issued`` (never held before), ``returned`` (held before, but not in the last one), ``redeemed`` (never
    held again), ``missing`` (absent now, back later) or ``revalued`` (held in both). So closing = opening + issued + returned -
    redeemed - missing + revalued. One row per snapshot but the first and bucket with holdings in it or the one before.

    Each holding looks only at its own snapshots, at most one per month, and tells what it adds to
    this snapshot and to the next one; these entries are then summed with map-side combining.
    """
    c = F.col
    held = detail.where(c("bucket").isin(*BUCKETS))
    by_date = Window.partitionBy("portfolio_id").orderBy("record_date")
    snapshots = held.select("portfolio_id", "record_date").distinct().select(
        "portfolio_id", "record_date", F.row_number().over(by_date).alias("n"), F.lead("record_date").over(by_date).alias("next_date")
    )
    own = Window.partitionBy("portfolio_id", "bucket", "security_id").orderBy("n")
    rows = held.join(snapshots, ["portfolio_id", "record_date"]).select(
        "portfolio_id", "bucket", "record_date", "next_date", "n", c("outstanding").alias("amount"),
        F.lag("n").over(own).alias("before"), F.lag("outstanding").over(own).alias("was"), F.lead("n").over(own).alias("after"),
    )
    amount, nothing = c("amount"), F.lit(0.0)
    names = ("opening", "issued", "returned", "redeemed", "missing", "revalued", "closing")

    def entry(date: F.Column, **amounts: F.Column) -> F.Column:
        return F.struct(date.alias("date"), *[amounts.get(name, nothing).alias(name) for name in names])

    now = entry(
        c("record_date"), closing=amount, issued=F.when(c("before").isNull(), amount).otherwise(nothing),
        returned=F.when(c("before") < c("n") - 1, amount).otherwise(nothing), revalued=F.when(c("before") == c("n") - 1, amount - c("was")).otherwise(nothing),
    )
    later = entry(
        c("next_date"), opening=amount, redeemed=F.when(c("after").isNull(), amount).otherwise(nothing), missing=F.when(c("after") > c("n") + 1, amount).otherwise(nothing)
    )
    entries = F.array(F.when(c("n") > 1, now), F.when(c("next_date").isNotNull(), later))
    sums = rows.select("portfolio_id", "bucket", F.inline(F.array_compact(entries))).groupBy("portfolio_id", c("date").alias("record_date"), "bucket").agg(
        *[F.sum(name).alias(name) for name in names]
    )
    return sums.withColumn("decay", F.try_divide(c("redeemed"), c("opening")))
