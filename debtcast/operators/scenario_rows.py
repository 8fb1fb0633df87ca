"""Forecasts built from one row per scenario.

Everything a forecast needs of a scenario is small: a few dozen yearly values, a path of
monthly rates, some share segments, and the record of its portfolio, one entry per month. So each
scenario becomes one row that holds these as arrays, and the steps from the assumptions to the
monthly drivers are expressions over that row. Nothing is shuffled after the row is
put together, however many years, months and series a scenario has.

Column texts below name lambda variables: ``y`` a year, ``e`` an entry (year, value) of a
schedule, ``x`` a month, ``s`` a snapshot of the debt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.functions.calendar import month_start
from debtcast.functions.classify import BUCKETS
from debtcast.functions.values import is_finite
from debtcast.operators import assumptions, calibration
from debtcast.operators.curves import DEFAULT_MIX

B3 = ("short", "nb", "tips")


def _filled(series: str, year: str) -> str:
    """A schedule's latest value at or before a year, or its first value."""
    return f"coalesce(try_element_at(filter(series[{series}], e -> e.year <= {year}), -1).value, get(series[{series}], 0).value)"


def _listed(series: str, year: str) -> str:
    return f"get(filter(series[{series}], e -> e.year = {year}), 0).value"


def _fiscal_rate(series: str, year: str) -> str:
    """The rate listed for a fiscal year; before the schedule its first rate, in gaps and after it its last."""
    ends = f"if({year} < series[{series}][0].year, series[{series}][0].value, element_at(series[{series}], -1).value)"
    return f"coalesce({_listed(series, year)}, {ends})"


def once(df: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    """Adds columns that are computed once per row.

    Spark may merge a plain projection into a later one, and so into its lambda functions, where the
    work would be repeated for every element of an array. It does not merge through a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def _present(prefix: str) -> str:
    return " and ".join(f"{prefix}_{b} is not null" for b in B3)


def portfolio_history(monthly_interest: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row per portfolio with interest and snapshots: what rescaling, opening balances and the fit need.

    interest and mean_stock of the latest fiscal year, the latest snapshot as ``latest``, and ``matched``:
    marketable interest beside the stocks of the latest 48 snapshots that have some, newest first. A
    portfolio's arrays are as long as its record has months.
    """
    months = monthly_interest.groupBy("portfolio_id", "date").agg(
        F.sum("interest").alias("total"), F.sum(F.when(F.col("category").isin(*BUCKETS), F.col("interest"))).alias("y")
    )
    interest = months.groupBy("portfolio_id").agg(F.collect_list(F.struct("date", "total", "y")).alias("months"))
    snapshots = stocks.groupBy("portfolio_id").agg(
        F.sort_array(F.collect_list(F.struct("record_date", *[F.col(f"stock_{b}").alias(b) for b in B3])), asc=False).alias("snapshots")
    )
    t = once(interest.join(snapshots, "portfolio_id"), {
        "fiscal_year": F.expr("array_max(transform(months, m -> year(add_months(m.date, 3))))"),
        "posted": F.expr("map_from_entries(transform(filter(months, m -> m.y is not null), m -> struct(m.date, m.y)))"),
    })
    total = "aggregate(filter(months, m -> year(add_months(m.date, 3)) = fiscal_year), 0D, (a, m) -> a + m.total)"
    in_year = "filter(snapshots, s -> year(s.record_date) = fiscal_year)"
    matched = "filter(transform(snapshots, s -> struct(posted[trunc(s.record_date, 'MM')] as y, s.short, s.nb, s.tips)), s -> s.y is not null)"
    return t.select(
        "portfolio_id", F.expr(total).alias("interest"),
        F.expr(f"aggregate({in_year}, 0D, (a, s) -> a + s.short + s.nb + s.tips) / nullif(size({in_year}), 0)").alias("mean_stock"),
        F.col("snapshots")[0].alias("latest"), F.expr(f"slice({matched}, 1, {calibration.WINDOW_MONTHS})").alias("matched"),
    )


def _calibrated(t: DataFrame) -> DataFrame:
    """Adds the opening stocks and mix, and the fitted shares where the portfolio's record supports a fit."""
    c = F.col
    r_target = (
        F.when(F.expr(f"{_present('rate')} and {_present('share')}"), sum((c(f"share_{b}") * c(f"rate_{b}") for b in B3[1:]), c("share_short") * c("rate_short")))
        .when(F.expr(_present("rate")), (c("rate_short") + c("rate_nb") + c("rate_tips")) / 3)
        .otherwise(0.03)
    )
    t = t.withColumn("_r", F.when(r_target == 0, 0.03).otherwise(r_target))
    t = once(t, {"factor": F.when(c("mean_stock") == 0, 1.0).otherwise(c("interest") / (c("_r") * c("mean_stock")))})
    held = c("latest.short") + c("latest.nb") + c("latest.tips")
    t = t.withColumns(
        {f"stock_{b}": c(f"latest.{b}") * c("factor") for b in B3}
        | {f"mix_{b}": F.when(held > 0, c(f"latest.{b}") / held).otherwise(share) for b, share in zip(B3, DEFAULT_MIX)}
    )
    exposure = ", ".join(f"s.{b} * factor * rate_{b} / 12 as {b}" for b in B3)
    t = once(t, {"_matrix": F.expr(f"if(factor is not null and {_present('rate')}, transform(matched, s -> struct(s.y, {exposure})), array())")})
    finite = F.forall("_matrix", lambda s: is_finite(s["y"]) & is_finite(s["short"]) & is_finite(s["nb"]) & is_finite(s["tips"]))
    t = once(t, {"_fits": finite & F.expr("coalesce(array_max(_matrix.nb) > array_min(_matrix.nb), false)"), "_scale": F.expr("coalesce(nullif(array_max(transform(_matrix, s -> abs(s.y))), 0D), 1D)")})

    scaled = "transform(_matrix, s -> array(s.short / _scale, s.nb / _scale, s.tips / _scale, s.y / _scale))"
    t = once(t, {"_scaled": F.expr(scaled)})
    product = "aggregate(_scaled, 0D, (a, s) -> a + s[i] * s[j])"
    t = once(t, {"_squares": F.expr(f"transform(array(0, 1, 2), i -> transform(array(0, 1, 2), j -> {product}))"), "_products": F.expr(f"transform(array(0, 1, 2), i -> {product.replace('s[j]', 's[3]')})")})
    return once(t, {"fit": F.when(c("_fits"), calibration.best_shares("_squares", "_products"))})


def _sources(t: DataFrame, constant: bool) -> DataFrame:
    """Adds the source of rates and shares, and the reason why a scenario cannot be forecast."""
    if constant:
        t = t.withColumns({
            "rate_source": F.expr(f"if({_present('rate')}, 'constant', null)"),
            "target_source": F.expr(f"if({_present('share')}, 'constant', null)"), "share_source": F.expr(f"if({_present('share')}, 'fixed', null)"),
        })
        return t.withColumn("skip_reason", F.expr(f"case when not ({_present('stock')}) then 'stock' when rate_source is null then 'rates' when share_source is null then 'shares' end"))
    months = "transform(sequence(0, horizon_months - 1), m -> add_months(anchor_month, m))"
    fiscal = [f"series['rate_{b}'] is not null" for b in B3]
    path_ok = f"size(array_distinct(path.date)) = size(path) and forall(path, p -> p.finite) and size(array_except({months}, path.date)) = 0"
    t = t.withColumns({
        "rate_source": F.expr(f"case when {' or '.join(fiscal)} then 'fiscal' when path is not null then 'path' when {_present('rate')} then 'constant' end"),
        "target_source": F.expr(f"case when segments is not null then null when fit is not null then 'fitted' when {_present('share')} then 'constant' end"),
    })
    t = t.withColumn("share_source", F.expr("case when segments is not null then 'segments' when target_source is null then null when transition_enabled then 'transition' else 'fixed' end"))
    rates_ok = f"case rate_source when 'fiscal' then {' and '.join(fiscal)} when 'path' then {path_ok} when 'constant' then true else false end"
    shares_ok = "case share_source when 'segments' then forall(segments, g -> g.valid) else share_source is not null end"
    return t.withColumn("skip_reason", F.expr(f"case when not ({_present('stock')}) then 'stock' when not ({rates_ok}) then 'rates' when not ({shares_ok}) then 'shares' end"))


def resolved_scenarios(calibrated: DataFrame, constant: bool = False) -> DataFrame:
    """The rows of :func:`calibrated_scenarios` with their policy.

    The policy is ``rate_source``, ``share_source``, ``target_source`` and, where the scenario cannot be forecast, ``skip_reason``.
    A source that a scenario gives is never replaced by a lower one; if it is unusable, the scenario is skipped.
    With ``constant``, all but the constant rates and shares is left aside.
    """
    return _sources(calibrated, constant)


def calibrated_scenarios(scenarios: DataFrame, schedules: DataFrame, rate_paths: DataFrame, share_segments: DataFrame, history: DataFrame) -> DataFrame:
    """Every valid scenario in one row: settings, schedules, rate path, segments and calibration."""
    c = F.col
    norm = assumptions.normalize_scenarios(scenarios, assumptions.scenario_validation(scenarios, schedules))
    by_series = assumptions.normalized_schedules(schedules).groupBy("scenario_id", "series").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("listed"))
    series = by_series.groupBy("scenario_id").agg(F.map_from_entries(F.collect_list(F.struct("series", "listed"))).alias("series"))
    finite = is_finite(c("short")) & is_finite(c("nb")) & is_finite(c("tips"))
    path = rate_paths.groupBy("scenario_id").agg(F.collect_list(F.struct(month_start(c("rate_date")).alias("date"), *B3, finite.alias("finite"))).alias("path"))
    valid = assumptions.shares_ok(c("short"), c("nb"), c("tips"))
    segment = F.struct(month_start(c("segment_start")).alias("start"), "input_order", *B3, valid.alias("valid"))
    segments = share_segments.groupBy("scenario_id").agg(F.sort_array(F.collect_list(segment)).alias("segments"))
    t = norm.join(series, "scenario_id", "left").join(path, "scenario_id", "left").join(segments, "scenario_id", "left").join(history, "portfolio_id", "left")
    return _calibrated(t)


def policies(scenarios: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per scenario its rate, share and target source, and why it is skipped; an invalid one has no sources."""
    sources = resolved.select("scenario_id", "rate_source", "share_source", "target_source", "skip_reason", F.lit(True).alias("valid"))
    reason = F.when(F.col("valid").isNull(), "invalid").otherwise(F.col("skip_reason"))
    return scenarios.select("scenario_id").join(sources, "scenario_id", "left").withColumn("skip_reason", reason).drop("valid")


def _yearly(t: DataFrame) -> DataFrame:
    """Adds ``gdp`` (by fiscal year, from the one before the anchor) and ``years`` (flows of each year a month can fall in)."""
    t = t.withColumns({"last_month": F.expr("add_months(anchor_month, horizon_months - 1)"), "cy_first": F.year("anchor_month")})
    t = t.withColumn("fy_last", F.expr("year(add_months(last_month, 3))"))
    growth = f"(1 + {_filled(repr('gdp_growth'), 'y')} / 100)"
    later = f"aggregate(sequence(anchor_fy + 1, fy_last + 1), array(gdp_anchor_value), (g, y) -> array_append(g, element_at(g, -1) * {growth}))"
    before = f"transform(array(anchor_fy), y -> try_divide(gdp_anchor_value, {growth}))"
    t = once(t, {"gdp": F.expr(f"concat({before}, {later})")})

    def gdp(frame: str) -> str:
        fiscal, following = "get(gdp, y - anchor_fy + 1)", "get(gdp, y - anchor_fy + 2)"
        return f"if({frame} = 'FY', {fiscal}, 0.75D * {fiscal} + 0.25D * {following})"

    def frame_year(month: str) -> str:
        return f"if(deficits_frame = 'FY', year(add_months({month}, 3)), year({month}))"

    # An index grows over the years of the forecast and those that it lists.
    grown = f"concat(sequence({frame_year('anchor_month')}, {frame_year('last_month')}), coalesce(series[revenue_index].year, array()))"
    t = once(t, {"_grown": F.expr(f"array_distinct({grown})")})
    factor = f"aggregate(filter(_grown, z -> z > revenue_anchor_year and z <= y), 1D, (f, z) -> f * (1 + coalesce({_filled('revenue_index', 'z')}, 0D) / 100))"
    anchors = ("revenue_anchor_year", "revenue_anchor_amount", "revenue_index")
    complete, absent = (" and ".join(f"{name} is {word}null" for name in anchors) for word in ("not ", ""))
    share = f"/ 100 * {gdp('deficits_frame')}"
    revenue = f"""case when not coalesce(revenue_enabled, false) then null
        when {complete} then revenue_anchor_amount * {factor} * if(revenue_mode = 'pct_gdp', {gdp('deficits_frame')} / 100, 1D)
        when not ({absent}) then null
        when revenue_mode = 'pct_gdp' then {_filled(repr('revenue_pct'), 'y')} {share}
        when revenue_mode = 'level' then {_filled(repr('revenue_level'), 'y')} end"""
    other = f"""case when not other_enabled then 0D
        else coalesce({_listed(repr('other_level'), 'y')}, coalesce({_filled(repr('other_pct'), 'y')}, 0D) / 100 * {gdp('other_frame')}) end"""
    deficit = f"coalesce({_filled(repr('deficit_pct'), 'y')}, 0D) {share}"
    return once(t, {"years": F.expr(f"transform(sequence(cy_first, fy_last), y -> struct({deficit} as deficit, coalesce({revenue}, 0D) as revenue, {other} as other))")})


def monthly_drivers(resolved: DataFrame) -> DataFrame:
    """Every scenario that can be forecast with ``steps``: per month its rates, shares, decays and flows.

    ``curve`` holds the resolved rates, ``r_*`` the ones in force: a coupon replaces the rates of its bucket.
    """
    t = _yearly(resolved.where("skip_reason is null"))
    path = F.expr("if(rate_source = 'path', map_from_entries(transform(path, p -> struct(p.date, struct(p.short, p.nb, p.tips)))), null)")
    t = once(t, {"path_rates": path} | {f"target_{b}": F.when(F.col("target_source") == "fitted", F.col(f"fit.{b}")).otherwise(F.col(f"share_{b}")) for b in B3})
    months = "transform(sequence(0, horizon_months - 1), m -> struct(m, add_months(anchor_month, m) as date, year(add_months(anchor_month, m + 3)) as fy))"
    fiscal, constant = (", ".join(f"{value(b)} as {b}" for b in B3) for value in (lambda b: _fiscal_rate(f"'rate_{b}'", "x.fy"), lambda b: f"rate_{b}"))
    curve = f"case rate_source when 'fiscal' then struct({fiscal}) when 'path' then path_rates[x.date] else struct({constant}) end"
    in_force = "coalesce(try_element_at(filter(segments, g -> g.start <= x.date), -1), segments[0])"
    moved = "least(x.m / transition_months, 1D)"
    blend = {b: f"((1 - {moved}) * mix_{b} + {moved} * target_{b})" for b in B3}
    total = " + ".join(blend.values())
    transition = ", ".join(f"if({total} > 0, {blend[b]} / ({total}), {share}D) as {b}" for b, share in zip(B3, DEFAULT_MIX))
    shares = f"""case share_source when 'segments' then struct({', '.join(f'{in_force}.{b} as {b}' for b in B3)})
        when 'transition' then struct({transition}) else struct({', '.join(f'target_{b} as {b}' for b in B3)}) end"""

    def flow(name: str, frame: str) -> str:
        return f"years[if({frame} = 'FY', x.fy, year(x.date)) - cy_first].{name} / 12"

    t = once(t, {"_months": F.expr(f"transform({months}, x -> struct(x.m, x.date, {curve} as curve, {shares} as shares, {flow('deficit', 'deficits_frame')} as primary_deficit_base, {flow('revenue', 'deficits_frame')} as additional_revenue, {flow('other', 'other_frame')} as other))")})
    step = """transform(_months, x -> struct(x.m, x.date, x.curve, x.curve.short as r_short, coalesce(coupon_nb, x.curve.nb) as r_nb, coalesce(coupon_tips, x.curve.tips) as r_tips,
        x.shares.short as s_short, x.shares.nb as s_nb, x.shares.tips as s_tips, decay_nb, decay_tips, x.primary_deficit_base - x.additional_revenue as deficit, x.other,
        x.primary_deficit_base, x.additional_revenue, x.primary_deficit_base - x.additional_revenue as primary_deficit_adj))"""
    return once(t, {"steps": F.expr(step)}).select("scenario_id", "portfolio_id", "anchor_month", "anchor_fy", "gdp", *[f"stock_{b}" for b in B3], "steps")
