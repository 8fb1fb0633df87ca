"""Reports over the trace and the history: annual tables, splices, breakdowns, effective rates.

A trace row is one scenario-month. Yearly reports explode each row into its
fiscal-year and calendar-year keys and group once, instead of one pass per
frame. History tables are per portfolio; they meet the per-scenario trace
through an equi-join on the scenario's portfolio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.functions.calendar import fiscal_year, month_start
from debtcast.functions.values import safe_div

B3 = ("short", "nb", "tips")


def _frames(date: F.Column) -> F.Column:
    """[(FY, fiscal year), (CY, calendar year)] of a date, for one explode into both frames."""
    return F.explode(
        F.array(
            F.struct(F.lit("FY").alias("frame"), fiscal_year(date).alias("year")),
            F.struct(F.lit("CY").alias("frame"), F.year(date).alias("year")),
        )
    )


def _total_interest() -> F.Column:
    return F.col("interest_total") + F.col("other_interest")


def _total_stock() -> F.Column:
    return F.col("stock_short") + F.col("stock_nb") + F.col("stock_tips")


def forecast_annual(trace: DataFrame) -> DataFrame:
    """``scenario_id, frame, year, interest, months``: trace interest incl. OTHER per frame year."""
    t = trace.select("scenario_id", _total_interest().alias("t"), _frames(F.col("date")).alias("k"))
    return t.groupBy("scenario_id", F.col("k.frame").alias("frame"), F.col("k.year").alias("year")).agg(
        F.sum("t").alias("interest"), F.count(F.lit(1)).alias("months")
    )


def annual_interest_report(trace: DataFrame, frame_gdp: DataFrame) -> DataFrame:
    """Forecast interest per fiscal and calendar year, with GDP and interest over GDP."""
    annual = forecast_annual(trace).join(frame_gdp, ["scenario_id", "frame", "year"], "left")
    return annual.select(
        "scenario_id", "frame", "year", "interest", "gdp", safe_div(F.col("interest"), F.col("gdp")).alias("pct_gdp")
    )


def effective_rate_forecast_fy(trace: DataFrame) -> DataFrame:
    """Stock-weighted annualized rate per fiscal year: 12 * sum(interest) / sum(stock)."""
    t = trace.select("scenario_id", fiscal_year(F.col("date")).alias("fiscal_year"), "interest_total", _total_stock().alias("s"))
    agg = t.groupBy("scenario_id", "fiscal_year").agg(
        F.sum("interest_total").alias("i"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("months")
    )
    return agg.select(
        "scenario_id", "fiscal_year", safe_div(F.lit(12.0) * F.col("i"), F.col("s")).alias("eff_rate"), "months"
    )


def interest_bridge(trace: DataFrame, norm: DataFrame) -> DataFrame:
    """Attribute the change in interest from the GDP anchor fiscal year to the next.

    With I the fiscal year's bucket interest, O its other interest, S its
    mean total stock (1 when exactly 0) and r = I / S: stock effect
    (S1 - S0) r0, rate effect S0 (r1 - r0), other effect O1 - O0, and the
    mix term takes the rest; TIPS accretion is 0.
    """
    c = F.col
    t = trace.join(norm.select("scenario_id", c("gdp_anchor_fy").alias("fy_from")), "scenario_id").select(
        "scenario_id", "fy_from", fiscal_year(c("date")).alias("fy"), "interest_total", "other_interest", _total_stock().alias("s")
    )
    aggs = []
    for tag, offset in (("0", 0), ("1", 1)):
        inside = c("fy") == c("fy_from") + offset
        aggs += [
            F.coalesce(F.sum(F.when(inside, c("interest_total"))), F.lit(0.0)).alias(f"i{tag}"),
            F.coalesce(F.sum(F.when(inside, c("other_interest"))), F.lit(0.0)).alias(f"o{tag}"),
            F.avg(F.when(inside, c("s"))).alias(f"s{tag}"),
            F.count_if(inside).alias(f"n{tag}"),
        ]
    b = t.groupBy("scenario_id", "fy_from").agg(*aggs)
    for tag in ("0", "1"):
        b = b.withColumn(f"s{tag}", F.when(c(f"s{tag}") == 0, F.lit(1.0)).otherwise(c(f"s{tag}")))
        b = b.withColumn(f"r{tag}", c(f"i{tag}") / c(f"s{tag}"))
    delta = (c("i1") + c("o1")) - (c("i0") + c("o0"))
    other = c("o1") - c("o0")
    stock = (c("s1") - c("s0")) * c("r0")
    rate = c("s0") * (c("r1") - c("r0"))
    return b.select(
        "scenario_id",
        "fy_from",
        (c("fy_from") + 1).alias("fy_to"),
        c("n0").alias("months_from"),
        c("n1").alias("months_to"),
        delta.alias("delta_interest"),
        stock.alias("stock_effect"),
        rate.alias("rate_effect"),
        (delta - other - stock - rate).alias("mix_term_effect"),
        F.lit(0.0).alias("tips_accretion"),
        other.alias("other_effect"),
    )


def _history_by_frame(fy_totals: DataFrame, cy_totals: DataFrame) -> DataFrame:
    fy = fy_totals.select("portfolio_id", F.lit("FY").alias("frame"), F.col("fiscal_year").alias("year"), "interest")
    cy = cy_totals.select("portfolio_id", F.lit("CY").alias("frame"), F.col("calendar_year").alias("year"), "interest")
    return fy.unionByName(cy)


def _traced_scenarios(trace: DataFrame, norm: DataFrame) -> DataFrame:
    return norm.join(trace.select("scenario_id").distinct(), "scenario_id", "left_semi")


def splice_annual(trace: DataFrame, norm: DataFrame, fy_totals: DataFrame, cy_totals: DataFrame) -> DataFrame:
    """Annual interest split into history before the anchor year and forecast from it on.

    The anchor year is forward: its history to date plus its projected
    months (a month in both is counted twice, as the annual splice always
    has). The side not used is null.
    """
    c = F.col
    scen = _traced_scenarios(trace, norm).select("scenario_id", "portfolio_id", "anchor_month")
    anchors = scen.select(
        "scenario_id",
        "portfolio_id",
        F.explode(
            F.array(
                F.struct(F.lit("FY").alias("frame"), fiscal_year(c("anchor_month")).alias("anchor_year")),
                F.struct(F.lit("CY").alias("frame"), F.year(c("anchor_month")).alias("anchor_year")),
            )
        ).alias("a"),
    ).select("scenario_id", "portfolio_id", c("a.frame").alias("frame"), c("a.anchor_year").alias("anchor_year"))
    hist = _history_by_frame(fy_totals, cy_totals).join(anchors, ["portfolio_id", "frame"]).select(
        "scenario_id", "frame", "year", c("interest").alias("hist")
    )
    fwd = forecast_annual(trace).select("scenario_id", "frame", "year", c("interest").alias("fwd"))
    both = hist.join(fwd, ["scenario_id", "frame", "year"], "full_outer").join(
        anchors.select("scenario_id", "frame", "anchor_year"), ["scenario_id", "frame"]
    )
    y, a = c("year"), c("anchor_year")
    historical = F.when(y < a, c("hist"))
    forward = F.when(y == a, F.coalesce(c("fwd"), F.lit(0.0)) + F.coalesce(c("hist"), F.lit(0.0))).when(y > a, c("fwd"))
    return both.select("scenario_id", "frame", "year", "anchor_year", historical.alias("historical"), forward.alias("forward"))


def breakdown_annual(splice: DataFrame, frame_gdp: DataFrame) -> DataFrame:
    """The annual splice with GDP and each side as a share of GDP (no back-filled GDP)."""
    c = F.col
    t = splice.join(frame_gdp, ["scenario_id", "frame", "year"], "left")
    total = F.coalesce(c("historical"), F.lit(0.0)) + F.coalesce(c("forward"), F.lit(0.0))
    return t.select(
        "scenario_id",
        "frame",
        "year",
        "gdp",
        c("historical").alias("interest_historical"),
        c("forward").alias("interest_forward"),
        total.alias("interest_total"),
        safe_div(c("historical"), c("gdp")).alias("historical_pct_gdp"),
        safe_div(c("forward"), c("gdp")).alias("forward_pct_gdp"),
        safe_div(total, c("gdp")).alias("total_pct_gdp"),
    )


def _monthly_frames(df: DataFrame) -> DataFrame:
    return df.select("*", _frames(F.col("date")).alias("k")).select(
        *df.columns, F.col("k.frame").alias("frame"), F.col("k.year").alias("year")
    )


def _breakdown_months(trace: DataFrame, norm: DataFrame, history_total: DataFrame) -> DataFrame:
    """Months of the monthly breakdown: history before the anchor month, trace from it on."""
    c = F.col
    scen = _traced_scenarios(trace, norm).select("scenario_id", "portfolio_id", "anchor_month")
    hist = (
        history_total.join(scen, "portfolio_id")
        .where(c("date") < c("anchor_month"))
        .select("scenario_id", "portfolio_id", "date", c("interest").alias("h"), F.lit(None).cast("double").alias("f"))
    )
    fwd = (
        trace.join(scen, "scenario_id")
        .where(c("date") >= c("anchor_month"))
        .select("scenario_id", "portfolio_id", "date", F.lit(None).cast("double").alias("h"), _total_interest().alias("f"))
    )
    return hist.unionByName(fwd)


def breakdown_monthly(trace: DataFrame, norm: DataFrame, history_total: DataFrame, frame_gdp: DataFrame) -> DataFrame:
    """Monthly interest, history before the anchor month and forecast from it on, against annual GDP."""
    c = F.col
    months = _monthly_frames(_breakdown_months(trace, norm, history_total))
    t = months.join(frame_gdp, ["scenario_id", "frame", "year"], "left")
    h = F.coalesce(c("h"), F.lit(0.0))
    f = F.coalesce(c("f"), F.lit(0.0))
    return t.select(
        "scenario_id",
        "frame",
        "date",
        "gdp",
        h.alias("interest_historical"),
        f.alias("interest_forward"),
        (h + f).alias("interest_total"),
        safe_div(h, c("gdp")).alias("historical_pct_gdp"),
        safe_div(f, c("gdp")).alias("forward_pct_gdp"),
        safe_div(h + f, c("gdp")).alias("total_pct_gdp"),
    )


def _stock_months(stocks: DataFrame) -> DataFrame:
    """History stocks per portfolio and month start (the month's latest snapshot)."""
    latest = stocks.groupBy("portfolio_id", month_start(F.col("record_date")).alias("date")).agg(
        F.max_by(F.struct(*[F.col(f"stock_{b}").alias(f"hs_{b}") for b in B3]), F.col("record_date")).alias("s")
    )
    return latest.select("portfolio_id", "date", *[F.col(f"s.hs_{b}").alias(f"hs_{b}") for b in B3])


def effective_rates_monthly(
    trace: DataFrame, norm: DataFrame, history_total: DataFrame, by_bucket: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Interest over stock per bucket on the monthly breakdown's months, not annualized."""
    c = F.col
    months = _breakdown_months(trace, norm, history_total).select("scenario_id", "portfolio_id", "date", c("f").isNotNull().alias("is_trace"))
    hist_i = by_bucket.select("portfolio_id", "date", *[c(f"interest_{b}").alias(f"hi_{b}") for b in B3])
    tr = trace.select(
        "scenario_id", "date", *[c(f"interest_{b}").alias(f"ti_{b}") for b in B3], *[c(f"stock_{b}").alias(f"ts_{b}") for b in B3]
    )
    t = (
        months.join(hist_i, ["portfolio_id", "date"], "left")
        .join(_stock_months(stocks), ["portfolio_id", "date"], "left")
        .join(tr, ["scenario_id", "date"], "left")
    )
    inter = {b: F.coalesce(F.when(c("is_trace"), c(f"ti_{b}")).otherwise(c(f"hi_{b}")), F.lit(0.0)) for b in B3}
    stock = {b: F.when(c("is_trace"), c(f"ts_{b}")).otherwise(c(f"hs_{b}")) for b in B3}
    total_i = inter["short"] + inter["nb"] + inter["tips"]
    total_s = stock["short"] + stock["nb"] + stock["tips"]
    out = _monthly_frames(
        t.select(
            "scenario_id",
            "date",
            *[safe_div(inter[b], stock[b]).alias(f"rate_{b}") for b in B3],
            safe_div(total_i, total_s).alias("rate_total"),
        )
    )
    return out.select("scenario_id", "frame", "date", *[f"rate_{b}" for b in B3], "rate_total")


def effective_rates_annual(trace: DataFrame, norm: DataFrame, by_bucket: DataFrame, stocks: DataFrame) -> DataFrame:
    """Annual effective rate per bucket over history and forecast combined.

    Months are the union of the portfolio's interest months, snapshot months
    and trace months. Interest comes from history before the anchor month
    and from the trace after; stocks from the trace on trace months, else
    from history. Bucket means skip months without a stock; the overall mean
    counts them as 0. Partial years are not annualized.
    """
    c = F.col
    scen = _traced_scenarios(trace, norm).select("scenario_id", "portfolio_id", "anchor_month")
    hist_i = by_bucket.select("portfolio_id", "date", *[c(f"interest_{b}").alias(f"hi_{b}") for b in B3])
    hist_s = _stock_months(stocks)
    tr = trace.select(
        "scenario_id", "date", F.lit(True).alias("is_trace"),
        *[c(f"interest_{b}").alias(f"ti_{b}") for b in B3], *[c(f"stock_{b}").alias(f"ts_{b}") for b in B3],
    )
    port_months = hist_i.select("portfolio_id", "date").unionByName(hist_s.select("portfolio_id", "date")).distinct()
    months = (
        port_months.join(scen, "portfolio_id")
        .select("scenario_id", "portfolio_id", "date", "anchor_month")
        .unionByName(tr.select("scenario_id", "date").join(scen, "scenario_id").select("scenario_id", "portfolio_id", "date", "anchor_month"))
        .distinct()
    )
    t = (
        months.join(hist_i, ["portfolio_id", "date"], "left")
        .join(hist_s, ["portfolio_id", "date"], "left")
        .join(tr, ["scenario_id", "date"], "left")
    )
    before = c("date") < c("anchor_month")
    traced = F.coalesce(c("is_trace"), F.lit(False))
    inter = {b: F.coalesce(F.when(before, c(f"hi_{b}")).otherwise(c(f"ti_{b}")), F.lit(0.0)) for b in B3}
    stock = {b: F.when(traced, c(f"ts_{b}")).otherwise(c(f"hs_{b}")) for b in B3}
    total_stock = F.coalesce(stock["short"] + stock["nb"] + stock["tips"], F.lit(0.0))
    rows = _monthly_frames(
        t.select(
            "scenario_id",
            "date",
            *[inter[b].alias(f"i_{b}") for b in B3],
            *[stock[b].alias(f"s_{b}") for b in B3],
            total_stock.alias("s_total"),
        )
    )
    agg = rows.groupBy("scenario_id", "frame", "year").agg(
        *[F.sum(f"i_{b}").alias(f"i_{b}") for b in B3],
        *[F.avg(f"s_{b}").alias(f"ms_{b}") for b in B3],
        F.avg("s_total").alias("ms_total"),
    )
    total_i = c("i_short") + c("i_nb") + c("i_tips")
    return agg.select(
        "scenario_id",
        "frame",
        "year",
        *[safe_div(c(f"i_{b}"), c(f"ms_{b}")).alias(f"eff_rate_{b}") for b in B3],
        safe_div(total_i, c("ms_total")).alias("eff_rate_avg"),
    )


def matched_history(by_bucket: DataFrame, stocks: DataFrame) -> DataFrame:
    """Interest months joined to snapshots of the same month (each snapshot gives a row)."""
    s = stocks.withColumn("date", month_start(F.col("record_date")))
    return by_bucket.join(s, ["portfolio_id", "date"])


def historical_effective_rates(by_bucket: DataFrame, stocks: DataFrame) -> DataFrame:
    """Monthly effective rate per bucket: interest over stock, and 12 times that."""
    c = F.col
    t = matched_history(by_bucket, stocks)
    monthly = {b: safe_div(c(f"interest_{b}"), c(f"stock_{b}")) for b in B3}
    monthly["total"] = safe_div(c("interest_total"), _total_stock())
    return t.select(
        "portfolio_id",
        "date",
        "record_date",
        *[monthly[k].alias(f"rate_{k}_m") for k in ("short", "nb", "tips", "total")],
        *[(F.lit(12.0) * monthly[k]).alias(f"rate_{k}_a") for k in ("short", "nb", "tips", "total")],
    )


def effective_rate_history_fy(by_bucket: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stock-weighted annual rate per portfolio and fiscal year of the matched months."""
    c = F.col
    t = matched_history(by_bucket, stocks).select(
        "portfolio_id", fiscal_year(c("date")).alias("fiscal_year"), "interest_total", _total_stock().alias("s")
    )
    agg = t.groupBy("portfolio_id", "fiscal_year").agg(
        F.sum("interest_total").alias("interest"), F.sum("s").alias("stock"), F.count(F.lit(1)).alias("months")
    )
    return agg.select(
        "portfolio_id", "fiscal_year", "interest", "stock",
        safe_div(F.lit(12.0) * c("interest"), c("stock")).alias("eff_rate"), "months",
    )


def historical_interest_shares(by_bucket: DataFrame) -> DataFrame:
    """Each bucket's share of the month's marketable interest."""
    c = F.col
    return by_bucket.select(
        "portfolio_id", "date", *[safe_div(c(f"interest_{b}"), c("interest_total")).alias(f"share_{b}") for b in B3]
    )


def scenario_interest_spread(annual: DataFrame, norm: DataFrame) -> DataFrame:
    """Per portfolio and fiscal year: least and greatest forecast interest across its scenarios.

    Ties go to the smaller scenario id. Both extremes are partial aggregates
    of structs, so a portfolio with many scenarios is combined map-side.
    """
    c = F.col
    fy = annual.where(c("frame") == "FY").join(norm.select("scenario_id", "portfolio_id"), "scenario_id")
    has = c("interest").isNotNull()
    agg = fy.groupBy("portfolio_id", "year").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.min(F.when(has, F.struct(c("interest").alias("v"), c("scenario_id").alias("id")))).alias("lo"),
        F.max(F.when(has, F.struct(c("interest").alias("v"), (-c("scenario_id")).alias("nid")))).alias("hi"),
    )
    return agg.select(
        "portfolio_id",
        "year",
        "scenarios",
        c("lo.v").alias("min_interest"),
        c("hi.v").alias("max_interest"),
        (c("hi.v") - c("lo.v")).alias("spread"),
        c("lo.id").alias("low_scenario_id"),
        (-c("hi.nid")).alias("high_scenario_id"),
    )


def report_series(trace: DataFrame, annual: DataFrame, splice: DataFrame, gdp_history: DataFrame) -> DataFrame:
    """The numbers behind the report charts, in long form.

    ``scenario_id, chart, frame, year, date, series, value``:
    monthly interest with and without other interest; annual and spliced
    interest in trillions; spliced interest as a share of GDP, with GDP
    extended back over history years by compounding the filled growth.
    """
    c = F.col
    none_s = F.lit(None).cast("string")
    none_i = F.lit(None).cast("int")
    none_d = F.lit(None).cast("date")
    monthly = trace.select(
        "scenario_id", F.lit("monthly_interest").alias("chart"), none_s.alias("frame"), none_i.alias("year"), "date",
        F.explode(F.array(
            F.struct(F.lit("interest_total").alias("series"), c("interest_total").alias("value")),
            F.struct(F.lit("interest_with_other").alias("series"), _total_interest().alias("value")),
        )).alias("p"),
    )
    yearly = annual.select(
        "scenario_id", F.lit("annual_interest_trillions").alias("chart"), "frame", "year", none_d.alias("date"),
        F.explode(F.array(F.struct(F.lit("interest").alias("series"), (c("interest") / F.lit(1e6)).alias("value")))).alias("p"),
    )
    spliced = splice.select(
        "scenario_id", F.lit("spliced_interest_trillions").alias("chart"), "frame", "year", none_d.alias("date"),
        F.explode(F.array(
            F.struct(F.lit("historical").alias("series"), (c("historical") / F.lit(1e6)).alias("value")),
            F.struct(F.lit("forward").alias("series"), (c("forward") / F.lit(1e6)).alias("value")),
        )).alias("p"),
    )
    share = splice.join(gdp_history, ["scenario_id", "frame", "year"], "left").select(
        "scenario_id", F.lit("spliced_pct_gdp").alias("chart"), "frame", "year", none_d.alias("date"),
        F.explode(F.array(
            F.struct(F.lit("historical").alias("series"), safe_div(c("historical"), c("gdp")).alias("value")),
            F.struct(F.lit("forward").alias("series"), safe_div(c("forward"), c("gdp")).alias("value")),
        )).alias("p"),
    )
    out = monthly.unionByName(yearly).unionByName(spliced).unionByName(share)
    return out.select("scenario_id", "chart", "frame", "year", "date", c("p.series").alias("series"), c("p.value").alias("value"))


def interest_gdp_share_series(splice: DataFrame, gdp_history: DataFrame) -> DataFrame:
    """Spliced annual interest in trillions and as a share of GDP, over all of history and forecast.

    ``gdp_history`` (scenario_id, frame, year, gdp) reaches back over the years of history.
    """
    c = F.col
    return splice.join(gdp_history, ["scenario_id", "frame", "year"], "left").select(
        "scenario_id", "frame", "year", "gdp",
        *[(c(side) / F.lit(1e6)).alias(f"{side}_trn") for side in ("historical", "forward")],
        *[safe_div(c(side), c("gdp")).alias(f"{side}_share") for side in ("historical", "forward")],
    )


def history_year_span(fy_totals: DataFrame, cy_totals: DataFrame) -> DataFrame:
    """Earliest history year per portfolio over both frames."""
    h = _history_by_frame(fy_totals, cy_totals)
    return h.groupBy("portfolio_id").agg(F.min("year").alias("first_year"))

