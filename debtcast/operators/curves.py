"""Assumption curves: GDP by year, monthly rates and issuance shares, inflation factors.

Yearly curves are computed once per scenario over a dense year table and
then joined to the month spine, instead of recompounding per lookup. Every
window is partitioned by scenario (a few dozen years or a horizon of months
per partition), so no window ever sees more than one scenario's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.functions.calendar import month_start
from debtcast.operators.assumptions import fill_years, horizon_years, month_spine, normalized_schedules

DEFAULT_MIX = (0.2, 0.7, 0.1)


def _growth_factor(pct: F.Column) -> F.Column:
    return F.lit(1.0) + pct / F.lit(100.0)


def compound_gdp(norm: DataFrame, years: DataFrame, growth: DataFrame) -> DataFrame:
    """GDP per fiscal year compounded both ways from the anchor over a dense year table.

    ``years``: scenario_id, fiscal_year (consecutive years around the
    anchor); ``growth``: scenario_id, fiscal_year, g (filled percent).
    a = fiscal year of anchor_date; later years multiply by (1 + g/100) over
    a+1..y, earlier years divide over y+1..a. Without any growth GDP is null
    except at a.
    """
    c = F.col
    t = years.join(norm.select("scenario_id", "anchor_fy", "gdp_anchor_value"), "scenario_id").join(
        growth, ["scenario_id", "fiscal_year"], "left"
    )
    w = Window.partitionBy("scenario_id").orderBy("fiscal_year")
    up = F.product(F.when(c("fiscal_year") > c("anchor_fy"), _growth_factor(c("g"))).otherwise(F.lit(1.0))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    down = F.product(
        F.when(c("fiscal_year") <= c("anchor_fy"), _growth_factor(c("g"))).otherwise(F.lit(1.0))
    ).over(w.rowsBetween(1, Window.unboundedFollowing))
    has_growth = F.count("g").over(Window.partitionBy("scenario_id")) > 0
    v = c("gdp_anchor_value")
    gdp = (
        F.when(c("fiscal_year") == c("anchor_fy"), v)
        .when(~has_growth, F.lit(None).cast("double"))
        .when(c("fiscal_year") > c("anchor_fy"), v * up)
        .otherwise(F.try_divide(v, down))
    )
    return t.select("scenario_id", "fiscal_year", gdp.alias("gdp"))


def gdp_fiscal(norm: DataFrame, filled: DataFrame) -> DataFrame:
    """Nominal GDP per fiscal year, compounded both ways from the anchor.

    Years run from a - 1 to the fiscal year of the last spine month plus
    one, with g the gdp_growth schedule filled over the horizon's years.
    """
    c = F.col
    yrs = horizon_years(norm).join(norm.select("scenario_id", "anchor_fy"), "scenario_id")
    dense = yrs.select(
        "scenario_id", F.explode(F.sequence(c("anchor_fy") - 1, c("fy_last") + 1)).alias("fiscal_year")
    )
    growth = filled.where(c("series") == "gdp_growth").select(
        "scenario_id", c("year").alias("fiscal_year"), c("value").alias("g")
    )
    return compound_gdp(norm, dense, growth)


def gdp_fiscal_back_filled(norm: DataFrame, schedules: DataFrame, first_years: DataFrame) -> DataFrame:
    """Fiscal GDP extended back to ``first_years`` (scenario_id, first_year) for charts over history.

    Growth before the first listed year takes the first listed value, so
    GDP is compounded backwards over history with that rate. Without any
    growth GDP is the anchor value in every year.
    """
    c = F.col
    yrs = horizon_years(norm).join(norm.select("scenario_id", "anchor_fy"), "scenario_id").join(
        first_years, "scenario_id", "left"
    )
    start = F.least(c("anchor_fy") - 1, F.coalesce(c("first_year"), c("anchor_fy") - 1))
    dense = yrs.select("scenario_id", F.explode(F.sequence(start, c("fy_last") + 1)).alias("year"))
    given = normalized_schedules(schedules).where(c("series") == "gdp_growth").join(
        norm.select("scenario_id"), "scenario_id", "left_semi"
    ).groupBy("scenario_id", "year").agg(F.first("value").alias("value"))
    growth = fill_years(given, dense, ["scenario_id"]).select(
        "scenario_id", c("year").alias("fiscal_year"), F.coalesce(c("value"), F.lit(0.0)).alias("g")
    )
    return compound_gdp(norm, dense.withColumnRenamed("year", "fiscal_year"), growth)


def gdp_calendar(gdp_fy: DataFrame) -> DataFrame:
    """Calendar-year GDP beside fiscal GDP: CY(y) = 0.75 FY(y) + 0.25 FY(y + 1)."""
    c = F.col
    w = Window.partitionBy("scenario_id").orderBy("fiscal_year")
    nxt_year = F.lead("fiscal_year").over(w)
    nxt = F.lead("gdp").over(w)
    cy = F.when(nxt_year == c("fiscal_year") + 1, F.lit(0.75) * c("gdp") + F.lit(0.25) * nxt)
    return gdp_fy.select("scenario_id", c("fiscal_year").alias("year"), c("gdp").alias("gdp_fy"), cy.alias("gdp_cy"))


def gdp_by_frame(gdp_cal: DataFrame) -> DataFrame:
    """Long GDP lookup ``scenario_id, frame, year, gdp`` for both frames."""
    fy = gdp_cal.select("scenario_id", F.lit("FY").alias("frame"), "year", F.col("gdp_fy").alias("gdp"))
    cy = gdp_cal.select("scenario_id", F.lit("CY").alias("frame"), "year", F.col("gdp_cy").alias("gdp"))
    return fy.unionByName(cy)


def valid_spine(norm: DataFrame) -> DataFrame:
    """Month spine of the normalized (valid) scenarios."""
    return month_spine(norm)


def _all_present(*cols: str) -> F.Column:
    cond = F.lit(True)
    for col in cols:
        cond = cond & F.col(col).isNotNull()
    return cond


def rates_constant_monthly(norm: DataFrame, spine: DataFrame) -> DataFrame:
    """The scenario's three constant annual rates in every month."""
    rates = norm.where(_all_present("rate_short", "rate_nb", "rate_tips")).select(
        "scenario_id", F.col("rate_short").alias("short"), F.col("rate_nb").alias("nb"), F.col("rate_tips").alias("tips")
    )
    return spine.join(rates, "scenario_id").select("scenario_id", "date", "short", "nb", "tips")


def rates_path_monthly(spine: DataFrame, rate_paths: DataFrame, path_validation: DataFrame) -> DataFrame:
    """Rates looked up month by month from a valid rate path; rows outside the horizon are ignored."""
    ok = path_validation.where(F.col("valid")).select("scenario_id")
    path = rate_paths.join(ok, "scenario_id", "left_semi").select(
        "scenario_id", month_start(F.col("rate_date")).alias("date"), "short", "nb", "tips"
    )
    return spine.join(path, ["scenario_id", "date"]).select("scenario_id", "date", "short", "nb", "tips")


RATE_SERIES = {"short": "rate_short", "nb": "rate_nb", "tips": "rate_tips"}


def rates_fiscal_monthly(norm: DataFrame, spine: DataFrame, schedules: DataFrame) -> DataFrame:
    """Rates from fiscal-year schedules per bucket.

    Per bucket: the rate listed for the month's fiscal year; before the first
    listed year the first year's rate; otherwise (a later year or a gap
    inside the schedule) the last listed year's rate.
    """
    c = F.col
    sched = normalized_schedules(schedules).where(c("series").isin(*RATE_SERIES.values()))
    sched = sched.join(norm.select("scenario_id"), "scenario_id", "left_semi")
    complete = sched.groupBy("scenario_id").agg(F.count_distinct("series").alias("n")).where(c("n") == 3)
    sched = sched.join(complete.select("scenario_id"), "scenario_id", "left_semi")
    ends = sched.groupBy("scenario_id").agg(
        *[
            agg
            for b, s in RATE_SERIES.items()
            for agg in (
                F.min(F.when(c("series") == s, c("year"))).alias(f"first_year_{b}"),
                F.min_by(c("value"), F.when(c("series") == s, c("year"))).alias(f"first_{b}"),
                F.max_by(c("value"), F.when(c("series") == s, c("year"))).alias(f"last_{b}"),
            )
        ]
    )
    exact = sched.groupBy("scenario_id", c("year").alias("fiscal_year")).agg(
        *[F.first(F.when(c("series") == s, c("value")), ignorenulls=True).alias(f"exact_{b}") for b, s in RATE_SERIES.items()]
    )
    t = spine.join(ends, "scenario_id").join(exact, ["scenario_id", "fiscal_year"], "left")
    out = [
        F.coalesce(
            c(f"exact_{b}"), F.when(c("fiscal_year") < c(f"first_year_{b}"), c(f"first_{b}")).otherwise(c(f"last_{b}"))
        ).alias(b)
        for b in RATE_SERIES
    ]
    return t.select("scenario_id", "date", *out)


def shares_fixed_monthly(norm: DataFrame, spine: DataFrame) -> DataFrame:
    """The scenario's constant issuance shares in every month."""
    shares = norm.where(_all_present("share_short", "share_nb", "share_tips")).select(
        "scenario_id",
        F.col("share_short").alias("short"),
        F.col("share_nb").alias("nb"),
        F.col("share_tips").alias("tips"),
    )
    return spine.join(shares, "scenario_id").select("scenario_id", "date", "short", "nb", "tips")


def shares_piecewise_monthly(
    norm: DataFrame, spine: DataFrame, segments: DataFrame, share_checks: DataFrame
) -> DataFrame:
    """Shares from segments switching at month starts (an as-of join).

    Segments are ordered by start month, then input order; each covers
    [start, next start), so of equal starts the later input wins. Months
    before every start take the first segment. The intervals are joined to
    the spine on scenario with a range condition: a scenario has a handful
    of segments, so the join is bounded per key.
    """
    c = F.col
    bad = share_checks.where((c("source") == "segment") & ~c("valid")).select("scenario_id")
    segs = (
        segments.join(norm.select("scenario_id"), "scenario_id", "left_semi")
        .join(bad, "scenario_id", "left_anti")
        .select("scenario_id", month_start(c("segment_start")).alias("start"), "input_order", "short", "nb", "tips")
    )
    w = Window.partitionBy("scenario_id").orderBy("start", "input_order")
    ordered = segs.withColumn("pos", F.row_number().over(w)).withColumn("hi", F.lead("start").over(w))
    regular = ordered.select("scenario_id", c("start").alias("lo"), "hi", "short", "nb", "tips")
    before = ordered.where(c("pos") == 1).select(
        "scenario_id", F.lit(None).cast("date").alias("lo"), c("start").alias("hi"), "short", "nb", "tips"
    )
    intervals = regular.unionByName(before)
    s = spine.alias("s")
    i = intervals.alias("i")
    cond = (
        (c("s.scenario_id") == c("i.scenario_id"))
        & (c("i.lo").isNull() | (c("s.date") >= c("i.lo")))
        & (c("i.hi").isNull() | (c("s.date") < c("i.hi")))
    )
    return s.join(i, cond).select(c("s.scenario_id").alias("scenario_id"), "s.date", "i.short", "i.nb", "i.tips")


def shares_transition_monthly(norm: DataFrame, spine: DataFrame, mix: DataFrame) -> DataFrame:
    """Shares moving linearly from the opening mix to the constant target over N months.

    alpha = min(m / N, 1); the blend is renormalized to sum to 1, or the
    default mix when its sum is not positive.
    """
    c = F.col
    target = norm.where(_all_present("share_short", "share_nb", "share_tips")).select(
        "scenario_id", "transition_months", "share_short", "share_nb", "share_tips"
    )
    t = spine.join(target, "scenario_id").join(
        mix.select(
            "scenario_id",
            c("share_short").alias("start_short"),
            c("share_nb").alias("start_nb"),
            c("share_tips").alias("start_tips"),
        ),
        "scenario_id",
    )
    alpha = F.least(c("m").cast("double") / c("transition_months").cast("double"), F.lit(1.0))
    t = t.withColumn("alpha", alpha)
    raw = {
        b: (F.lit(1.0) - c("alpha")) * c(f"start_{b}") + c("alpha") * c(f"share_{b}") for b in ("short", "nb", "tips")
    }
    t = t.select("scenario_id", "date", "m", *[raw[b].alias(f"raw_{b}") for b in raw])
    total = c("raw_short") + c("raw_nb") + c("raw_tips")
    out = [
        F.when(total > 0, c(f"raw_{b}") / total).otherwise(F.lit(d)).alias(b)
        for b, d in zip(("short", "nb", "tips"), DEFAULT_MIX)
    ]
    return t.select("scenario_id", "date", "m", *out)


def indexed_revenue_scenarios(norm: DataFrame) -> DataFrame:
    """Valid scenarios with revenue on and a complete anchor (year, amount, index)."""
    return norm.where(
        F.coalesce(F.col("revenue_enabled"), F.lit(False))
        & _all_present("revenue_anchor_year", "revenue_anchor_amount", "revenue_index")
    )


def inflation_factor_table(scen: DataFrame, schedules: DataFrame, needed: DataFrame) -> DataFrame:
    """Cumulative inflation factors over ``needed`` (scenario_id, year).

    With L = needed years plus the years listed in the index series, each
    year of L takes the latest listed rate at or before it (else the first,
    0 when nothing is listed); factor(y) is the product of (1 + rate/100)
    over years of L after the anchor year and up to y, and 1 up to the
    anchor year. Years in neither set are skipped. Index ``none`` gives 1.
    Returns scenario_id, year, factor, listed (the value listed for exactly
    that year, if any).
    """
    c = F.col
    keys = scen.select("scenario_id", c("revenue_anchor_year").alias("anchor_year"), c("revenue_index").alias("series"))
    listed = (
        normalized_schedules(schedules)
        .join(keys, ["scenario_id", "series"])
        .groupBy("scenario_id", "year")
        .agg(F.first("value").alias("value"))
    )
    need = needed.join(keys.select("scenario_id"), "scenario_id", "left_semi").select("scenario_id", "year").distinct()
    all_years = need.unionByName(listed.select("scenario_id", "year")).distinct()
    rates = fill_years(listed, all_years, ["scenario_id"]).withColumn("value", F.coalesce(c("value"), F.lit(0.0)))
    rates = rates.join(keys.select("scenario_id", "anchor_year"), "scenario_id")
    w = Window.partitionBy("scenario_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(c("year") > c("anchor_year"), _growth_factor(c("value"))).otherwise(F.lit(1.0))
    factors = rates.select("scenario_id", "year", F.product(step).over(w).alias("factor"))
    return (
        factors.join(need, ["scenario_id", "year"], "left_semi")
        .join(listed.withColumnRenamed("value", "listed"), ["scenario_id", "year"], "left")
        .select("scenario_id", "year", "factor", "listed")
    )


def inflation_factors(norm: DataFrame, schedules: DataFrame) -> DataFrame:
    """Factor per scenario over the spine's calendar years plus the year after the last."""
    scen = indexed_revenue_scenarios(norm)
    needed = horizon_years(scen).select(
        "scenario_id", F.explode(F.sequence(F.col("cy_first"), F.col("cy_last") + 1)).alias("year")
    )
    return inflation_factor_table(scen, schedules, needed)


def inflation_index_preview(norm: DataFrame, factors: DataFrame) -> DataFrame:
    """Per-year audit of the indexed revenue anchor."""
    c = F.col
    scen = indexed_revenue_scenarios(norm)
    t = factors.join(scen, "scenario_id")
    indexed = c("revenue_index").isin("pce", "cpi")
    source = F.when(c("revenue_index") == "pce", "PCE").when(c("revenue_index") == "cpi", "CPI").otherwise("None")
    rate = F.when(indexed & (c("year") > c("revenue_anchor_year")), F.coalesce(c("listed"), F.lit(0.0))).otherwise(
        F.lit(0.0)
    )
    unit = F.when(c("year") >= c("revenue_anchor_year"), c("revenue_anchor_amount") * c("factor")).otherwise(
        c("revenue_anchor_amount")
    )
    return t.select(
        "scenario_id",
        c("deficits_frame").alias("frame"),
        c("year").alias("year_key"),
        c("revenue_mode").alias("mode"),
        c("revenue_index").alias("index"),
        c("revenue_anchor_year").alias("anchor_year"),
        c("revenue_anchor_amount").alias("anchor_amount"),
        source.alias("inflation_source"),
        rate.alias("inflation_rate_pct"),
        c("factor").alias("cumulative_factor"),
        unit.alias("indexed_value_unit"),
    )
