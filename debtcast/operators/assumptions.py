"""Scenario assumptions: validation, normalization, the month spine and yearly schedules.

A scenario row holds one forecast's settings; ``schedules`` holds its sparse
yearly series in long form. Validation returns the failed rules per
scenario instead of raising, so one bad scenario never stops the others; a
strict mode raises when any scenario fails. Everything downstream works on
valid scenarios only, with defaults applied by :func:`normalize_scenarios`.

All tables here have one row per scenario, per scenario and month, or per
scenario, series and year, so every window is partitioned by scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.functions.calendar import fiscal_year, month_start
from debtcast.functions.values import is_finite, norm_text

# Recognized schedule series (names compared trimmed and lower-cased).
SERIES = (
    "gdp_growth",
    "deficit_pct",
    "revenue_pct",
    "revenue_level",
    "rate_short",
    "rate_nb",
    "rate_tips",
    "other_pct",
    "other_level",
    "pce",
    "cpi",
)
REVENUE_MODES = ("pct_gdp", "level")
REVENUE_INDEXES = ("none", "pce", "cpi")
SHARE_TOLERANCE = 1e-6
DEFAULT_DECAY = 0.01
DEFAULT_TRANSITION_MONTHS = 6


class ScenarioValidationError(ValueError):
    """Raised in strict mode when a scenario fails validation."""


def normalized_schedules(schedules: DataFrame) -> DataFrame:
    """Schedules with trimmed, lower-cased series names and exact repeats removed."""
    return schedules.select(
        "scenario_id", F.lower(F.trim(F.col("series"))).alias("series"), "year", "value"
    ).distinct()


def _schedule_flags(schedules: DataFrame) -> DataFrame:
    """Per scenario: which schedule rules fail and which revenue series exist."""
    sched = normalized_schedules(schedules)
    per_year = sched.groupBy("scenario_id", "series", "year").agg(
        F.count_distinct("value").alias("n_values"),
        F.count_if(~is_finite(F.col("value"))).alias("n_bad"),
    )
    return per_year.groupBy("scenario_id").agg(
        F.count_if(~F.col("series").isin(*SERIES)).alias("n_unknown"),
        F.sum("n_bad").alias("n_bad_values"),
        F.count_if(F.col("n_values") > 1).alias("n_repeated"),
        F.count_if(F.col("series") == "revenue_pct").alias("n_revenue_pct"),
        F.count_if(F.col("series") == "revenue_level").alias("n_revenue_level"),
    )


def shares_ok(short: F.Column, nb: F.Column, tips: F.Column) -> F.Column:
    """All three shares present, finite, in [0, 1] and summing to 1 within 1e-6."""
    each = [is_finite(s) & (s >= 0) & (s <= 1) for s in (short, nb, tips)]
    total_ok = F.abs(short + nb + tips - F.lit(1.0)) <= F.lit(SHARE_TOLERANCE)
    return F.coalesce(each[0] & each[1] & each[2] & total_ok, F.lit(False))


def scenario_validation(scenarios: DataFrame, schedules: DataFrame) -> DataFrame:
    """``scenario_id, valid, failed``: the sorted names of the rules each scenario fails.

    Rules: horizon, gdp_value, frame, mode, index, anchor, revenue_schedule,
    shares, rates, series, values, repeated.
    """
    flags = _schedule_flags(schedules)
    s = scenarios.join(flags, "scenario_id", "left")
    c = F.col
    mode = norm_text(c("revenue_mode"))
    index = norm_text(c("revenue_index"))
    n_anchor = (
        c("revenue_anchor_year").isNotNull().cast("int")
        + c("revenue_anchor_amount").isNotNull().cast("int")
        + index.isNotNull().cast("int")
    )
    has_pct = F.coalesce(c("n_revenue_pct"), F.lit(0)) > 0
    has_level = F.coalesce(c("n_revenue_level"), F.lit(0)) > 0
    enabled = F.coalesce(c("revenue_enabled"), F.lit(False))
    shares = [c("share_short"), c("share_nb"), c("share_tips")]
    rates = [c("rate_short"), c("rate_nb"), c("rate_tips")]
    any_share = shares[0].isNotNull() | shares[1].isNotNull() | shares[2].isNotNull()
    any_rate = rates[0].isNotNull() | rates[1].isNotNull() | rates[2].isNotNull()
    rules = [
        ("anchor", enabled & (n_anchor > 0) & (n_anchor < 3)),
        ("frame", ~F.coalesce(F.upper(c("deficits_frame")).isin("FY", "CY"), F.lit(False))),
        ("gdp_value", ~is_finite(c("gdp_anchor_value")) | (c("gdp_anchor_value") <= 0)),
        ("horizon", F.coalesce(c("horizon_months") <= 0, F.lit(True))),
        ("index", index.isNotNull() & ~index.isin(*REVENUE_INDEXES)),
        ("mode", mode.isNotNull() & ~mode.isin(*REVENUE_MODES)),
        ("rates", any_rate & ~(is_finite(rates[0]) & is_finite(rates[1]) & is_finite(rates[2]))),
        ("repeated", F.coalesce(c("n_repeated"), F.lit(0)) > 0),
        (
            "revenue_schedule",
            enabled
            & (n_anchor == 0)
            & (
                ((mode == "pct_gdp") & ~has_pct)
                | ((mode == "level") & ~has_level)
                | (mode.isNull() & (has_pct | has_level))
                | (has_pct & has_level)
            ),
        ),
        ("series", F.coalesce(c("n_unknown"), F.lit(0)) > 0),
        ("shares", any_share & ~shares_ok(*shares)),
        ("values", F.coalesce(c("n_bad_values"), F.lit(0)) > 0),
    ]
    failed = F.array_sort(
        F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    )
    return s.select("scenario_id", (F.size(failed) == 0).alias("valid"), failed.alias("failed"))


def assert_all_valid(validation: DataFrame) -> None:
    """Strict mode: raise when any scenario failed, naming a few of them."""
    bad = validation.where(~F.col("valid")).select("scenario_id", "failed").limit(10).collect()
    if bad:
        listed = "; ".join(f"{r['scenario_id']}: {', '.join(r['failed'])}" for r in bad)
        raise ScenarioValidationError(f"scenarios failed validation: {listed}")


def normalize_scenarios(scenarios: DataFrame, validation: DataFrame) -> DataFrame:
    """Valid scenarios with normalized text fields and defaults applied."""
    c = F.col
    valid = scenarios.join(validation.where(c("valid")).select("scenario_id"), "scenario_id", "left_semi")
    frame = F.upper(c("deficits_frame"))
    other_frame = F.upper(c("other_frame"))
    return valid.select(
        "scenario_id",
        "portfolio_id",
        "anchor_date",
        month_start(c("anchor_date")).alias("anchor_month"),
        fiscal_year(c("anchor_date")).alias("anchor_fy"),
        "horizon_months",
        "gdp_anchor_fy",
        "gdp_anchor_value",
        frame.alias("deficits_frame"),
        "revenue_enabled",
        norm_text(c("revenue_mode")).alias("revenue_mode"),
        "revenue_anchor_year",
        "revenue_anchor_amount",
        norm_text(c("revenue_index")).alias("revenue_index"),
        "share_short",
        "share_nb",
        "share_tips",
        "rate_short",
        "rate_nb",
        "rate_tips",
        F.coalesce(c("other_enabled"), F.lit(True)).alias("other_enabled"),
        F.when(other_frame.isin("FY", "CY"), other_frame).otherwise(frame).alias("other_frame"),
        F.coalesce(c("transition_enabled"), F.lit(True)).alias("transition_enabled"),
        F.greatest(F.coalesce(c("transition_months"), F.lit(DEFAULT_TRANSITION_MONTHS)), F.lit(1)).alias(
            "transition_months"
        ),
        F.coalesce(c("decay_nb"), F.lit(DEFAULT_DECAY)).alias("decay_nb"),
        F.coalesce(c("decay_tips"), F.lit(DEFAULT_DECAY)).alias("decay_tips"),
        "coupon_nb",
        "coupon_tips",
    )


def month_spine(scenarios: DataFrame) -> DataFrame:
    """``scenario_id, m, date, calendar_year, fiscal_year`` for each month of a positive horizon."""
    pos = scenarios.where(F.col("horizon_months") > 0)
    spine = pos.select(
        "scenario_id",
        month_start(F.col("anchor_date")).alias("_start"),
        F.explode(F.sequence(F.lit(0), F.col("horizon_months") - 1)).alias("m"),
    )
    dated = spine.select("scenario_id", "m", F.add_months("_start", F.col("m")).alias("date"))
    return dated.select(
        "scenario_id",
        "m",
        "date",
        F.year("date").alias("calendar_year"),
        fiscal_year(F.col("date")).alias("fiscal_year"),
    )


def horizon_years(norm: DataFrame) -> DataFrame:
    """Per scenario the calendar and fiscal years of the first and last spine month."""
    first = F.col("anchor_month")
    last = F.add_months(first, F.col("horizon_months") - 1)
    return norm.select(
        "scenario_id",
        F.year(first).alias("cy_first"),
        fiscal_year(first).alias("fy_first"),
        F.year(last).alias("cy_last"),
        fiscal_year(last).alias("fy_last"),
    )


def fill_years(given: DataFrame, needed: DataFrame, keys: list[str]) -> DataFrame:
    """As-of fill of a sparse yearly series over needed years.

    ``given``: keys, year, value (one value per key and year);
    ``needed``: keys, year. Each needed year takes the value of the latest
    given year at or before it, or the first given value for years before
    all of them. Returns keys, year, value, given (whether that year is
    listed). One window partitioned by the keys; given rows sort before a
    needed row of the same year.
    """
    g = given.select(*keys, "year", "value", F.lit(0).alias("_needed"))
    n = needed.select(*keys, "year", F.lit(None).cast("double").alias("value"), F.lit(1).alias("_needed"))
    both = g.unionByName(n)
    order = Window.partitionBy(*keys).orderBy("year", "_needed")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys).orderBy("year", "_needed").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_year = Window.partitionBy(*keys, "year")
    filled = both.select(
        *keys,
        "year",
        "_needed",
        F.coalesce(F.last("value", ignorenulls=True).over(running), F.first("value", ignorenulls=True).over(whole)).alias(
            "value"
        ),
        (F.min("_needed").over(same_year) == 0).alias("given"),
    )
    return filled.where(F.col("_needed") == 1).drop("_needed")


def schedule_fill(norm: DataFrame, schedules: DataFrame) -> DataFrame:
    """Every series a valid scenario lists, filled over the years its horizon needs.

    Needed years run from the calendar year of the first spine month to the
    fiscal year of the last, plus one.
    """
    sched = normalized_schedules(schedules).join(norm.select("scenario_id"), "scenario_id", "left_semi")
    years = horizon_years(norm).select(
        "scenario_id", F.explode(F.sequence(F.col("cy_first"), F.col("fy_last") + 1)).alias("year")
    )
    pairs = sched.select("scenario_id", "series").distinct()
    needed = pairs.join(years, "scenario_id")
    return fill_years(sched, needed, ["scenario_id", "series"])


def share_validation(scenarios: DataFrame, segments: DataFrame) -> DataFrame:
    """Validity of each scenario's constant shares (input_order 0) and of each share segment."""
    c = F.col
    const = scenarios.where(
        c("share_short").isNotNull() | c("share_nb").isNotNull() | c("share_tips").isNotNull()
    ).select(
        "scenario_id",
        F.lit("constant").alias("source"),
        F.lit(0).alias("input_order"),
        c("share_short").alias("short"),
        c("share_nb").alias("nb"),
        c("share_tips").alias("tips"),
    )
    segs = segments.select(
        "scenario_id", F.lit("segment").alias("source"), "input_order", "short", "nb", "tips"
    )
    rows = const.unionByName(segs)
    return rows.select(
        "scenario_id",
        "source",
        "input_order",
        (c("short") + c("nb") + c("tips")).alias("total"),
        shares_ok(c("short"), c("nb"), c("tips")).alias("valid"),
    )


def rate_path_validation(scenarios: DataFrame, rate_paths: DataFrame) -> DataFrame:
    """Per scenario with a rate path: bad rows, repeated months and uncovered horizon months."""
    c = F.col
    rows = rate_paths.select(
        "scenario_id",
        month_start(c("rate_date")).alias("date"),
        (~(is_finite(c("short")) & is_finite(c("nb")) & is_finite(c("tips")))).alias("bad"),
    )
    per_month = rows.groupBy("scenario_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad")
    )
    stats = per_month.groupBy("scenario_id").agg(
        F.sum("n_bad").alias("bad_rows"), F.count_if(c("n") > 1).alias("repeated_months")
    )
    spine = month_spine(scenarios.join(stats.select("scenario_id"), "scenario_id", "left_semi"))
    missing = (
        spine.join(per_month, ["scenario_id", "date"], "left_anti")
        .groupBy("scenario_id")
        .agg(F.count(F.lit(1)).alias("missing_months"))
    )
    out = stats.join(missing, "scenario_id", "left").select(
        "scenario_id",
        "bad_rows",
        "repeated_months",
        F.coalesce(c("missing_months"), F.lit(0)).cast("long").alias("missing_months"),
    )
    return out.withColumn(
        "valid", (c("bad_rows") == 0) & (c("repeated_months") == 0) & (c("missing_months") == 0)
    )


def target_rate(norm: DataFrame) -> DataFrame:
    """Target average rate for rescaling history: share-weighted rates, their mean, else 0.03."""
    c = F.col
    rates = c("rate_short").isNotNull() & c("rate_nb").isNotNull() & c("rate_tips").isNotNull()
    shares = c("share_short").isNotNull() & c("share_nb").isNotNull() & c("share_tips").isNotNull()
    weighted = c("share_short") * c("rate_short") + c("share_nb") * c("rate_nb") + c("share_tips") * c("rate_tips")
    mean = (c("rate_short") + c("rate_nb") + c("rate_tips")) / F.lit(3.0)
    raw = F.when(rates & shares, weighted).when(rates, mean).otherwise(F.lit(0.03))
    return norm.select("scenario_id", F.when(raw == 0, F.lit(0.03)).otherwise(raw).alias("r_target"))
