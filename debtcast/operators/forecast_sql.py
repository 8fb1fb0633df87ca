"""DuckDB SQL stating the results of the flow, calibration and roll-forward jobs.

Built on the pieces of ``assumption_sql``. The roll-forward is a recursive
CTE that carries the three opening stocks from month to month, an
independent statement of the same recurrence the Spark job folds.
"""

from __future__ import annotations

from debtcast.operators.assumption_sql import _FILL_BASE, _GDP_FISCAL, _HISTORY, _NORM, _SHARES_OK, _SPINE_OF, _filled

_FY = "(year({d}) + CASE WHEN month({d}) >= 10 THEN 1 ELSE 0 END)"

# Gross financing need of a month from its opening stocks (r.k_*) and drivers (d.*).
_GFN = (
    "d.d + r.k_short * (d.r_short / 12) + r.k_nb * (d.r_nb / 12) + r.k_tips * (d.r_tips / 12) + d.o"
    " + r.k_short + r.k_nb * d.decay_nb + r.k_tips * d.decay_tips"
)

# Monthly flows of valid scenarios.
_FLOWS = f"""{_GDP_FISCAL}, frame_gdp AS (
    SELECT scenario_id, 'FY' AS frame, fiscal_year AS year, gdp FROM gdp_fiscal
    UNION ALL
    SELECT scenario_id, 'CY' AS frame, year, gdp_cy AS gdp FROM gdp_calendar
), months AS (
    SELECT s.scenario_id, s.m, s.date, n.deficits_frame, n.other_frame, n.other_enabled, n.revenue_enabled,
        n.revenue_mode, n.revenue_anchor_year, n.revenue_anchor_amount, n.revenue_index,
        CAST(CASE WHEN n.deficits_frame = 'FY' THEN {_FY.format(d="s.date")} ELSE year(s.date) END AS INTEGER) AS year_key,
        CAST(CASE WHEN n.other_frame = 'FY' THEN {_FY.format(d="s.date")} ELSE year(s.date) END AS INTEGER) AS other_key
    FROM spine_valid s JOIN norm n USING (scenario_id)
), deficit AS (
    SELECT mo.scenario_id, mo.date, mo.deficits_frame AS frame, mo.year_key,
        coalesce({_filled("'deficit_pct'", "mo.scenario_id", "mo.year_key")}, 0.0) AS pct_gdp, g.gdp
    FROM months mo
    LEFT JOIN frame_gdp g ON g.scenario_id = mo.scenario_id AND g.frame = mo.deficits_frame AND g.year = mo.year_key
), deficit_monthly AS (
    SELECT *, pct_gdp / 100 * gdp AS annual, pct_gdp / 100 * gdp / 12 AS deficit FROM deficit
), other_base AS (
    SELECT mo.scenario_id, mo.date, mo.other_frame AS frame, mo.other_key AS year_key, mo.other_enabled,
        (SELECT max(g.value) FROM given g
         WHERE g.scenario_id = mo.scenario_id AND g.series = 'other_level' AND g.year = mo.other_key) AS level,
        coalesce({_filled("'other_pct'", "mo.scenario_id", "mo.other_key")}, 0.0) AS pct,
        fg.gdp
    FROM months mo
    LEFT JOIN frame_gdp fg ON fg.scenario_id = mo.scenario_id AND fg.frame = mo.other_frame AND fg.year = mo.other_key
), other_monthly AS (
    SELECT scenario_id, date, frame, year_key,
        CASE WHEN NOT other_enabled THEN 'OFF' WHEN level IS NOT NULL THEN 'ABS' ELSE 'PCT' END AS mode,
        CASE WHEN NOT other_enabled THEN 0.0 WHEN level IS NOT NULL THEN level ELSE pct / 100 * gdp END AS annual
    FROM other_base
), revenue_sched AS (
    SELECT mo.scenario_id, mo.date, mo.deficits_frame AS frame, mo.year_key, mo.revenue_mode AS mode,
        CASE WHEN mo.revenue_mode = 'pct_gdp'
            THEN {_filled("'revenue_pct'", "mo.scenario_id", "mo.year_key")}
            ELSE {_filled("'revenue_level'", "mo.scenario_id", "mo.year_key")} END AS input_value,
        CASE WHEN mo.revenue_mode = 'pct_gdp' THEN g.gdp END AS gdp
    FROM months mo
    LEFT JOIN frame_gdp g ON g.scenario_id = mo.scenario_id AND g.frame = mo.deficits_frame AND g.year = mo.year_key
    WHERE mo.revenue_enabled AND mo.revenue_mode IS NOT NULL
      AND mo.revenue_anchor_year IS NULL AND mo.revenue_anchor_amount IS NULL AND mo.revenue_index IS NULL
), revenue_sched_monthly AS (
    SELECT *, CASE WHEN mode = 'pct_gdp' THEN input_value / 100 * gdp ELSE input_value END AS annual
    FROM revenue_sched
), idx_scen AS (
    SELECT scenario_id, revenue_anchor_year AS a, revenue_anchor_amount AS amount, revenue_index AS ix, revenue_mode
    FROM norm
    WHERE revenue_enabled AND revenue_anchor_year IS NOT NULL AND revenue_anchor_amount IS NOT NULL
      AND revenue_index IS NOT NULL
), idx_years AS (
    SELECT DISTINCT i.scenario_id, mo.year_key AS k FROM idx_scen i JOIN months mo USING (scenario_id)
    UNION
    SELECT i.scenario_id, g.year AS k FROM idx_scen i JOIN given g ON g.scenario_id = i.scenario_id AND g.series = i.ix
), idx_rates AS (
    SELECT l.scenario_id, l.k, coalesce({_filled("i.ix", "l.scenario_id", "l.k")}, 0.0) AS rate
    FROM idx_years l JOIN idx_scen i USING (scenario_id)
), revenue_idx AS (
    SELECT mo.scenario_id, mo.date, mo.year_key, i.revenue_mode AS mode, i.amount,
        CASE WHEN i.ix = 'none' OR mo.year_key <= i.a THEN 1.0
            ELSE coalesce((SELECT product(1 + r.rate / 100) FROM idx_rates r
                           WHERE r.scenario_id = mo.scenario_id AND r.k > i.a AND r.k <= mo.year_key), 1.0) END AS factor,
        g.gdp
    FROM months mo JOIN idx_scen i USING (scenario_id)
    LEFT JOIN frame_gdp g ON g.scenario_id = mo.scenario_id AND g.frame = mo.deficits_frame AND g.year = mo.year_key
), revenue_idx_monthly AS (
    SELECT scenario_id, date, year_key, mode, factor, amount * factor AS indexed,
        CASE WHEN mode = 'pct_gdp' THEN amount * factor / 100 * gdp ELSE amount * factor END AS annual
    FROM revenue_idx
), net AS (
    SELECT d.scenario_id, d.date, d.deficit AS primary_deficit_base,
        coalesce(ri.annual / 12, rs.annual / 12, 0.0) AS additional_revenue,
        d.deficit - coalesce(ri.annual / 12, rs.annual / 12, 0.0) AS primary_deficit_adj
    FROM deficit_monthly d
    LEFT JOIN revenue_idx_monthly ri ON ri.scenario_id = d.scenario_id AND ri.date = d.date
    LEFT JOIN revenue_sched_monthly rs ON rs.scenario_id = d.scenario_id AND rs.date = d.date
)"""

# Rescaled history, opening balances and the roll-forward trace.
_TRACE = f"""{_FLOWS}, {_HISTORY}, fy_totals AS (
    SELECT portfolio_id, {_FY.format(d="date")} AS fiscal_year, coalesce(sum(interest), 0.0) AS interest
    FROM monthly GROUP BY ALL
), target AS (
    SELECT scenario_id,
        CASE WHEN r = 0 THEN 0.03::DOUBLE ELSE r END AS r_target
    FROM (
        SELECT scenario_id,
            CASE
                WHEN rate_short IS NOT NULL AND rate_nb IS NOT NULL AND rate_tips IS NOT NULL
                 AND share_short IS NOT NULL AND share_nb IS NOT NULL AND share_tips IS NOT NULL
                    THEN share_short * rate_short + share_nb * rate_nb + share_tips * rate_tips
                WHEN rate_short IS NOT NULL AND rate_nb IS NOT NULL AND rate_tips IS NOT NULL
                    THEN (rate_short + rate_nb + rate_tips) / 3
                ELSE 0.03::DOUBLE
            END AS r
        FROM norm)
), latest_fy AS (
    SELECT portfolio_id, max(fiscal_year) AS fiscal_year FROM fy_totals GROUP BY portfolio_id
), rescale_base AS (
    SELECT n.scenario_id, n.portfolio_id, CAST(l.fiscal_year AS INTEGER) AS fiscal_year, f.interest,
        (SELECT avg(s.stock_short + s.stock_nb + s.stock_tips) FROM stocks s
         WHERE s.portfolio_id = n.portfolio_id AND year(s.record_date) = l.fiscal_year) AS mean_stock,
        t.r_target
    FROM norm n
    JOIN latest_fy l ON l.portfolio_id = n.portfolio_id
    JOIN fy_totals f ON f.portfolio_id = n.portfolio_id AND f.fiscal_year = l.fiscal_year
    JOIN target t ON t.scenario_id = n.scenario_id
), rescale AS (
    SELECT *,
        CASE WHEN mean_stock = 0 THEN 1.0 ELSE interest / (r_target * mean_stock) END AS factor,
        CASE WHEN mean_stock = 0 THEN 0.0 ELSE interest / mean_stock END AS implied_rate
    FROM rescale_base
), opening AS (
    SELECT r.scenario_id, s.record_date,
        s.stock_short * r.factor AS stock_short, s.stock_nb * r.factor AS stock_nb, s.stock_tips * r.factor AS stock_tips
    FROM rescale r
    JOIN stocks s ON s.portfolio_id = r.portfolio_id
    WHERE s.record_date = (SELECT max(x.record_date) FROM stocks x WHERE x.portfolio_id = r.portfolio_id)
), drivers AS (
    SELECT s.scenario_id, s.m, s.date,
        n.rate_short AS r_short, coalesce(n.coupon_nb, n.rate_nb) AS r_nb, coalesce(n.coupon_tips, n.rate_tips) AS r_tips,
        n.share_short AS s_short, n.share_nb AS s_nb, n.share_tips AS s_tips,
        n.decay_nb, n.decay_tips,
        coalesce(net.primary_deficit_adj, 0.0) AS d,
        coalesce(o.annual / 12, 0.0) AS o
    FROM spine_valid s
    JOIN norm n USING (scenario_id)
    LEFT JOIN net ON net.scenario_id = s.scenario_id AND net.date = s.date
    LEFT JOIN other_monthly o ON o.scenario_id = s.scenario_id AND o.date = s.date
    WHERE n.rate_short IS NOT NULL AND n.rate_nb IS NOT NULL AND n.rate_tips IS NOT NULL
      AND n.share_short IS NOT NULL AND n.share_nb IS NOT NULL AND n.share_tips IS NOT NULL
      AND s.scenario_id IN (SELECT scenario_id FROM opening)
), roll AS (
    SELECT o.scenario_id, 0 AS m, o.stock_short AS k_short, o.stock_nb AS k_nb, o.stock_tips AS k_tips
    FROM opening o WHERE o.scenario_id IN (SELECT scenario_id FROM drivers)
    UNION ALL
    SELECT r.scenario_id, r.m + 1,
        r.k_short - r.k_short + d.s_short * ({_GFN}),
        r.k_nb - r.k_nb * d.decay_nb + d.s_nb * ({_GFN}),
        r.k_tips - r.k_tips * d.decay_tips + d.s_tips * ({_GFN})
    FROM roll r
    JOIN drivers d ON d.scenario_id = r.scenario_id AND d.m = r.m
), trace AS (
    SELECT d.scenario_id, d.date,
        r.k_short AS stock_short, r.k_nb AS stock_nb, r.k_tips AS stock_tips,
        r.k_short * (d.r_short / 12) AS interest_short,
        r.k_nb * (d.r_nb / 12) AS interest_nb,
        r.k_tips * (d.r_tips / 12) AS interest_tips,
        r.k_short * (d.r_short / 12) + r.k_nb * (d.r_nb / 12) + r.k_tips * (d.r_tips / 12) AS interest_total,
        d.o AS other_interest,
        d.s_short AS shares_short, d.s_nb AS shares_nb, d.s_tips AS shares_tips,
        {_GFN} AS gfn,
        r.k_short AS redemptions_short, r.k_nb * d.decay_nb AS redemptions_nb, r.k_tips * d.decay_tips AS redemptions_tips,
        r.k_short + r.k_nb * d.decay_nb + r.k_tips * d.decay_tips AS redemptions_total
    FROM roll r JOIN drivers d ON d.scenario_id = r.scenario_id AND d.m = r.m
)"""

PRIMARY_DEFICIT_MONTHLY = f"""WITH {_FLOWS}
SELECT scenario_id, date, frame, year_key, pct_gdp, gdp, annual, deficit FROM deficit_monthly"""

OTHER_INTEREST_MONTHLY = f"""WITH {_FLOWS}
SELECT scenario_id, date, frame, year_key, mode, annual, annual / 12 AS other_interest FROM other_monthly"""

REVENUE_SCHEDULED_MONTHLY = f"""WITH {_FLOWS}
SELECT scenario_id, date, frame, year_key, mode, input_value, gdp, annual, annual / 12 AS revenue
FROM revenue_sched_monthly"""

REVENUE_INDEXED_MONTHLY = f"""WITH {_FLOWS}
SELECT scenario_id, date, year_key, mode, factor, indexed, annual, annual / 12 AS revenue FROM revenue_idx_monthly"""

NET_DEFICIT_MONTHLY = f"""WITH {_FLOWS}
SELECT scenario_id, date, primary_deficit_base, additional_revenue, primary_deficit_adj FROM net"""

CALIBRATION_RESCALE = f"""WITH {_TRACE}
SELECT scenario_id, portfolio_id, fiscal_year, interest, mean_stock, r_target, factor, implied_rate FROM rescale"""

OPENING_BALANCES = f"""WITH {_TRACE}
SELECT scenario_id, record_date, stock_short, stock_nb, stock_tips FROM opening"""

DEBT_ROLL_FORWARD = f"""WITH RECURSIVE {_TRACE}
SELECT * FROM trace"""

ANNUAL_INTEREST_REPORT = f"""WITH RECURSIVE {_TRACE}, yearly AS (
    SELECT scenario_id, 'FY' AS frame, CAST({_FY.format(d="date")} AS INTEGER) AS year,
        sum(interest_total + other_interest) AS interest
    FROM trace GROUP BY ALL
    UNION ALL
    SELECT scenario_id, 'CY' AS frame, CAST(year(date) AS INTEGER) AS year, sum(interest_total + other_interest) AS interest
    FROM trace GROUP BY ALL
)
SELECT y.scenario_id, y.frame, y.year, y.interest, g.gdp,
    CASE WHEN g.gdp <> 0 THEN y.interest / g.gdp END AS pct_gdp
FROM yearly y LEFT JOIN frame_gdp g ON g.scenario_id = y.scenario_id AND g.frame = y.frame AND g.year = y.year"""

EFFECTIVE_RATE_FORECAST_FY = f"""WITH RECURSIVE {_TRACE}
SELECT scenario_id, CAST({_FY.format(d="date")} AS INTEGER) AS fiscal_year,
    CASE WHEN sum(stock_short + stock_nb + stock_tips) <> 0
        THEN 12 * sum(interest_total) / sum(stock_short + stock_nb + stock_tips) END AS eff_rate,
    count(*) AS months
FROM trace GROUP BY ALL"""

INTEREST_BRIDGE = f"""WITH RECURSIVE {_TRACE}, traced AS (
    SELECT DISTINCT t.scenario_id, n.gdp_anchor_fy AS fy_from FROM trace t JOIN norm n USING (scenario_id)
), sides AS (
    SELECT x.scenario_id, x.fy_from, side,
        coalesce(sum(t.interest_total), 0.0) AS i, coalesce(sum(t.other_interest), 0.0) AS o,
        avg(t.stock_short + t.stock_nb + t.stock_tips) AS s_raw, count(t.date) AS months
    FROM traced x CROSS JOIN (VALUES (0), (1)) v(side)
    LEFT JOIN trace t ON t.scenario_id = x.scenario_id AND {_FY.format(d="t.date")} = x.fy_from + side
    GROUP BY ALL
), sided AS (
    SELECT *, CASE WHEN s_raw = 0 THEN 1.0 ELSE s_raw END AS s FROM sides
), wide AS (
    SELECT a.scenario_id, a.fy_from, a.months AS months_from, b.months AS months_to,
        a.i AS i0, a.o AS o0, a.s AS s0, a.i / a.s AS r0, b.i AS i1, b.o AS o1, b.s AS s1, b.i / b.s AS r1
    FROM sided a JOIN sided b ON a.scenario_id = b.scenario_id AND a.side = 0 AND b.side = 1
)
SELECT scenario_id, fy_from, fy_from + 1 AS fy_to, months_from, months_to,
    (i1 + o1) - (i0 + o0) AS delta_interest,
    (s1 - s0) * r0 AS stock_effect,
    s0 * (r1 - r0) AS rate_effect,
    (i1 + o1) - (i0 + o0) - (o1 - o0) - (s1 - s0) * r0 - s0 * (r1 - r0) AS mix_term_effect,
    0.0 AS tips_accretion,
    o1 - o0 AS other_effect
FROM wide"""

REFERENCE_SQL = {
    "primary_deficit_monthly": PRIMARY_DEFICIT_MONTHLY,
    "other_interest_monthly": OTHER_INTEREST_MONTHLY,
    "revenue_scheduled_monthly": REVENUE_SCHEDULED_MONTHLY,
    "revenue_indexed_monthly": REVENUE_INDEXED_MONTHLY,
    "net_deficit_monthly": NET_DEFICIT_MONTHLY,
    "calibration_rescale": CALIBRATION_RESCALE,
    "opening_balances": OPENING_BALANCES,
    "debt_roll_forward": DEBT_ROLL_FORWARD,
    "annual_interest_report": ANNUAL_INTEREST_REPORT,
    "effective_rate_forecast_fy": EFFECTIVE_RATE_FORECAST_FY,
    "interest_bridge": INTEREST_BRIDGE,
}

# History and forecast per frame year, for the splice and breakdown reports.
_SPLICE = f"""{_TRACE}, cy_totals AS (
    SELECT portfolio_id, year(date) AS calendar_year, coalesce(sum(interest), 0.0) AS interest
    FROM monthly GROUP BY ALL
), hist AS (
    SELECT portfolio_id, 'FY' AS frame, CAST(fiscal_year AS INTEGER) AS year, interest FROM fy_totals
    UNION ALL
    SELECT portfolio_id, 'CY' AS frame, CAST(calendar_year AS INTEGER) AS year, interest FROM cy_totals
), traced AS (
    SELECT DISTINCT t.scenario_id, n.portfolio_id, n.anchor_month FROM trace t JOIN norm n USING (scenario_id)
), frames AS (
    SELECT x.*, f.frame,
        CAST(CASE WHEN f.frame = 'FY' THEN {_FY.format(d="x.anchor_month")} ELSE year(x.anchor_month) END AS INTEGER)
            AS anchor_year
    FROM traced x CROSS JOIN (VALUES ('FY'), ('CY')) f(frame)
), fwd AS (
    SELECT t.scenario_id, f.frame,
        CAST(CASE WHEN f.frame = 'FY' THEN {_FY.format(d="t.date")} ELSE year(t.date) END AS INTEGER) AS year,
        sum(t.interest_total + t.other_interest) AS interest
    FROM trace t CROSS JOIN (VALUES ('FY'), ('CY')) f(frame) GROUP BY ALL
), years AS (
    SELECT f.scenario_id, f.frame, h.year FROM frames f JOIN hist h ON h.portfolio_id = f.portfolio_id AND h.frame = f.frame
    UNION
    SELECT scenario_id, frame, year FROM fwd
), splice AS (
    SELECT y.scenario_id, y.frame, y.year, f.anchor_year,
        CASE WHEN y.year < f.anchor_year THEN h.interest END AS historical,
        CASE WHEN y.year < f.anchor_year THEN NULL
             WHEN y.year = f.anchor_year THEN coalesce(w.interest, 0.0) + coalesce(h.interest, 0.0)
             ELSE w.interest END AS forward
    FROM years y
    JOIN frames f ON f.scenario_id = y.scenario_id AND f.frame = y.frame
    LEFT JOIN hist h ON h.portfolio_id = f.portfolio_id AND h.frame = y.frame AND h.year = y.year
    LEFT JOIN fwd w ON w.scenario_id = y.scenario_id AND w.frame = y.frame AND w.year = y.year
), hist_monthly AS (
    SELECT portfolio_id, date, sum(interest) AS interest FROM monthly GROUP BY ALL
), breakdown_months AS (
    SELECT f.scenario_id, f.frame, h.date, h.interest AS interest_historical, 0.0::DOUBLE AS interest_forward
    FROM frames f JOIN hist_monthly h ON h.portfolio_id = f.portfolio_id AND h.date < f.anchor_month
    UNION ALL
    SELECT f.scenario_id, f.frame, t.date, 0.0::DOUBLE AS interest_historical, t.interest_total + t.other_interest AS interest_forward
    FROM frames f JOIN trace t ON t.scenario_id = f.scenario_id AND t.date >= f.anchor_month
)"""

SPLICE_ANNUAL = f"""WITH RECURSIVE {_SPLICE}
SELECT scenario_id, frame, year, anchor_year, historical, forward FROM splice"""

BREAKDOWN_ANNUAL = f"""WITH RECURSIVE {_SPLICE}
SELECT s.scenario_id, s.frame, s.year, g.gdp,
    s.historical AS interest_historical, s.forward AS interest_forward,
    coalesce(s.historical, 0.0) + coalesce(s.forward, 0.0) AS interest_total,
    CASE WHEN g.gdp <> 0 THEN s.historical / g.gdp END AS historical_pct_gdp,
    CASE WHEN g.gdp <> 0 THEN s.forward / g.gdp END AS forward_pct_gdp,
    CASE WHEN g.gdp <> 0 THEN (coalesce(s.historical, 0.0) + coalesce(s.forward, 0.0)) / g.gdp END AS total_pct_gdp
FROM splice s LEFT JOIN frame_gdp g ON g.scenario_id = s.scenario_id AND g.frame = s.frame AND g.year = s.year"""

BREAKDOWN_MONTHLY = f"""WITH RECURSIVE {_SPLICE}, keyed AS (
    SELECT *, interest_historical + interest_forward AS interest_total,
        CAST(CASE WHEN frame = 'FY' THEN {_FY.format(d="date")} ELSE year(date) END AS INTEGER) AS year
    FROM breakdown_months
)
SELECT k.scenario_id, k.frame, k.date, g.gdp, k.interest_historical, k.interest_forward, k.interest_total,
    CASE WHEN g.gdp <> 0 THEN k.interest_historical / g.gdp END AS historical_pct_gdp,
    CASE WHEN g.gdp <> 0 THEN k.interest_forward / g.gdp END AS forward_pct_gdp,
    CASE WHEN g.gdp <> 0 THEN k.interest_total / g.gdp END AS total_pct_gdp
FROM keyed k LEFT JOIN frame_gdp g ON g.scenario_id = k.scenario_id AND g.frame = k.frame AND g.year = k.year"""

SCENARIO_INTEREST_SPREAD = f"""WITH RECURSIVE {_TRACE}, fy AS (
    SELECT t.scenario_id, n.portfolio_id, CAST({_FY.format(d="t.date")} AS INTEGER) AS year,
        sum(t.interest_total + t.other_interest) AS interest
    FROM trace t JOIN norm n USING (scenario_id) GROUP BY ALL
)
SELECT portfolio_id, year, count(*) AS scenarios, min(interest) AS min_interest, max(interest) AS max_interest,
    max(interest) - min(interest) AS spread,
    arg_min(scenario_id, (interest, scenario_id)) AS low_scenario_id,
    arg_min(scenario_id, (-interest, scenario_id)) AS high_scenario_id
FROM fy GROUP BY ALL"""

SPLICE_CONTINUITY_CHECK = f"""WITH RECURSIVE {_TRACE}, near AS (
    SELECT t.scenario_id, t.date, t.interest_total + t.other_interest AS t
    FROM trace t JOIN norm n USING (scenario_id)
    WHERE t.date BETWEEN CAST(n.anchor_month - INTERVAL 6 MONTH AS DATE) AND CAST(n.anchor_month + INTERVAL 6 MONTH AS DATE)
), pairs AS (
    SELECT scenario_id, lag(t) OVER (PARTITION BY scenario_id ORDER BY date) AS a, t AS b,
        lag(date) OVER (PARTITION BY scenario_id ORDER BY date) AS prev
    FROM near
), considered AS (
    SELECT scenario_id, a, b, CASE WHEN a <> 0 THEN abs(b / a - 1) END AS change
    FROM pairs WHERE prev IS NOT NULL AND NOT (a = 0 AND b = 0)
), agg AS (
    SELECT scenario_id, count(*) AS pairs, max(change) AS max_change,
        count(*) FILTER (WHERE (a = 0 AND b <> 0) OR change > 1) AS n_fail
    FROM considered GROUP BY scenario_id
)
SELECT n.scenario_id, coalesce(a.pairs, 0) AS pairs, a.max_change, coalesce(a.n_fail, 0) = 0 AS passed
FROM norm n LEFT JOIN agg a USING (scenario_id)"""

OPENING_MIX = f"""WITH {_NORM}, {_HISTORY}, latest AS (
    SELECT n.scenario_id, s.stock_short, s.stock_nb, s.stock_tips, s.stock_short + s.stock_nb + s.stock_tips AS total
    FROM norm n JOIN stocks s ON s.portfolio_id = n.portfolio_id
    WHERE s.record_date = (SELECT max(x.record_date) FROM stocks x WHERE x.portfolio_id = n.portfolio_id)
)
SELECT scenario_id,
    CASE WHEN total > 0 THEN stock_short / total ELSE 0.2::DOUBLE END AS share_short,
    CASE WHEN total > 0 THEN stock_nb / total ELSE 0.7::DOUBLE END AS share_nb,
    CASE WHEN total > 0 THEN stock_tips / total ELSE 0.1::DOUBLE END AS share_tips
FROM latest"""

_MATRIX = f"""{_TRACE}, marketable AS (
    SELECT portfolio_id, date, sum(interest) AS y FROM monthly WHERE category IN ('SHORT', 'NB', 'TIPS') GROUP BY ALL
), matched_x AS (
    SELECT m.portfolio_id, m.date, m.y, s.stock_short, s.stock_nb, s.stock_tips,
        row_number() OVER (PARTITION BY m.portfolio_id ORDER BY m.date DESC, s.record_date DESC) AS rn
    FROM marketable m JOIN stocks s
      ON s.portfolio_id = m.portfolio_id AND CAST(date_trunc('month', s.record_date) AS DATE) = m.date
), matrix AS (
    SELECT n.scenario_id, x.date, x.y,
        x.stock_short * r.factor * n.rate_short / 12 AS x_short,
        x.stock_nb * r.factor * n.rate_nb / 12 AS x_nb,
        x.stock_tips * r.factor * n.rate_tips / 12 AS x_tips
    FROM norm n
    JOIN rescale r ON r.scenario_id = n.scenario_id AND r.factor IS NOT NULL
    JOIN matched_x x ON x.portfolio_id = n.portfolio_id AND x.rn <= 48
    WHERE n.rate_short IS NOT NULL AND n.rate_nb IS NOT NULL AND n.rate_tips IS NOT NULL
)"""

CALIBRATION_MATRIX = f"""WITH RECURSIVE {_MATRIX}
SELECT scenario_id, date, y, x_short, x_nb, x_tips FROM matrix"""

CALIBRATION_MATRIX_CHECK = f"""WITH RECURSIVE {_MATRIX}, agg AS (
    SELECT scenario_id, count(*) AS rows,
        bool_and(coalesce(isfinite(y) AND isfinite(x_short) AND isfinite(x_nb) AND isfinite(x_tips), FALSE)) AS finite,
        var_samp(x_nb) AS nb_variance
    FROM matrix GROUP BY scenario_id
)
SELECT n.scenario_id, coalesce(a.rows, 0) AS rows, coalesce(a.finite, TRUE) AS finite, a.nb_variance,
    coalesce(a.rows, 0) > 0 AND coalesce(a.finite, TRUE) AND coalesce(a.nb_variance > 0, FALSE) AS passed
FROM norm n LEFT JOIN agg a USING (scenario_id)
WHERE n.rate_short IS NOT NULL AND n.rate_nb IS NOT NULL AND n.rate_tips IS NOT NULL"""

RATES_FISCAL_MONTHLY = f"""WITH {_FILL_BASE}, rated AS (
    SELECT scenario_id FROM given WHERE series IN ('rate_short', 'rate_nb', 'rate_tips')
    GROUP BY scenario_id HAVING count(DISTINCT series) = 3
), spine_fy AS (
    SELECT s.scenario_id, s.date, CAST({_FY.format(d="s.date")} AS INTEGER) AS f
    FROM spine_valid s JOIN rated USING (scenario_id)
)
SELECT s.scenario_id, s.date,
    {{rate_short}} AS short, {{rate_nb}} AS nb, {{rate_tips}} AS tips
FROM spine_fy s"""

_RATE_AT = """coalesce(
        (SELECT g.value FROM given g WHERE g.scenario_id = s.scenario_id AND g.series = '{b}' AND g.year = s.f),
        CASE WHEN s.f < (SELECT min(g.year) FROM given g WHERE g.scenario_id = s.scenario_id AND g.series = '{b}')
            THEN (SELECT g.value FROM given g WHERE g.scenario_id = s.scenario_id AND g.series = '{b}' ORDER BY g.year LIMIT 1)
            ELSE (SELECT g.value FROM given g WHERE g.scenario_id = s.scenario_id AND g.series = '{b}'
                  ORDER BY g.year DESC LIMIT 1) END)"""

RATES_FISCAL_MONTHLY = RATES_FISCAL_MONTHLY.format(
    rate_short=_RATE_AT.format(b="rate_short"), rate_nb=_RATE_AT.format(b="rate_nb"), rate_tips=_RATE_AT.format(b="rate_tips")
)

SHARES_PIECEWISE_MONTHLY = f"""WITH {_NORM}, {_SPINE_OF.format(name="valid", source="norm")}, seg AS (
    SELECT scenario_id, CAST(date_trunc('month', segment_start) AS DATE) AS start, input_order, short, nb, tips,
        {_SHARES_OK.format(s="short", n="nb", t="tips")} AS ok
    FROM share_segments
), usable AS (
    SELECT scenario_id FROM seg GROUP BY scenario_id HAVING bool_and(ok)
)
SELECT s.scenario_id, s.date,
    coalesce(
        (SELECT g.short FROM seg g WHERE g.scenario_id = s.scenario_id AND g.start <= s.date ORDER BY g.start DESC, g.input_order DESC LIMIT 1),
        (SELECT g.short FROM seg g WHERE g.scenario_id = s.scenario_id ORDER BY g.start, g.input_order LIMIT 1)) AS short,
    coalesce(
        (SELECT g.nb FROM seg g WHERE g.scenario_id = s.scenario_id AND g.start <= s.date ORDER BY g.start DESC, g.input_order DESC LIMIT 1),
        (SELECT g.nb FROM seg g WHERE g.scenario_id = s.scenario_id ORDER BY g.start, g.input_order LIMIT 1)) AS nb,
    coalesce(
        (SELECT g.tips FROM seg g WHERE g.scenario_id = s.scenario_id AND g.start <= s.date ORDER BY g.start DESC, g.input_order DESC LIMIT 1),
        (SELECT g.tips FROM seg g WHERE g.scenario_id = s.scenario_id ORDER BY g.start, g.input_order LIMIT 1)) AS tips
FROM spine_valid s JOIN usable USING (scenario_id)"""

REFERENCE_SQL.update(
    {
        "splice_annual": SPLICE_ANNUAL,
        "breakdown_annual": BREAKDOWN_ANNUAL,
        "breakdown_monthly": BREAKDOWN_MONTHLY,
        "scenario_interest_spread": SCENARIO_INTEREST_SPREAD,
        "splice_continuity_check": SPLICE_CONTINUITY_CHECK,
        "opening_mix": OPENING_MIX,
        "calibration_matrix": CALIBRATION_MATRIX,
        "calibration_matrix_check": CALIBRATION_MATRIX_CHECK,
        "rates_fiscal_monthly": RATES_FISCAL_MONTHLY,
        "shares_piecewise_monthly": SHARES_PIECEWISE_MONTHLY,
    }
)


RATES_PATH_MONTHLY = f"""WITH {_NORM}, {_SPINE_OF.format(name="valid", source="norm")}, path AS (
    SELECT scenario_id, CAST(date_trunc('month', rate_date) AS DATE) AS month, short, nb, tips,
        coalesce(isfinite(short) AND isfinite(nb) AND isfinite(tips), FALSE) AS ok
    FROM rate_paths
), usable AS (
    SELECT p.scenario_id FROM path p JOIN norm USING (scenario_id)
    GROUP BY p.scenario_id
    HAVING bool_and(p.ok) AND count(*) = count(DISTINCT p.month)
       AND NOT EXISTS (SELECT 1 FROM spine_valid s WHERE s.scenario_id = p.scenario_id
                       AND s.date NOT IN (SELECT q.month FROM path q WHERE q.scenario_id = p.scenario_id))
)
SELECT s.scenario_id, s.date, p.short, p.nb, p.tips
FROM spine_valid s JOIN usable USING (scenario_id)
JOIN path p ON p.scenario_id = s.scenario_id AND p.month = s.date"""

SHARES_TRANSITION_MONTHLY = f"""WITH {_NORM}, {_SPINE_OF.format(name="valid", source="norm")}, {_HISTORY}, start AS (
    SELECT n.scenario_id,
        CASE WHEN t > 0 THEN s.stock_short / t ELSE 0.2::DOUBLE END AS a_short,
        CASE WHEN t > 0 THEN s.stock_nb / t ELSE 0.7::DOUBLE END AS a_nb,
        CASE WHEN t > 0 THEN s.stock_tips / t ELSE 0.1::DOUBLE END AS a_tips
    FROM norm n JOIN (SELECT *, stock_short + stock_nb + stock_tips AS t FROM stocks) s ON s.portfolio_id = n.portfolio_id
    WHERE s.record_date = (SELECT max(x.record_date) FROM stocks x WHERE x.portfolio_id = n.portfolio_id)
), raw AS (
    SELECT sp.scenario_id, sp.date, sp.m,
        least(sp.m / n.transition_months, 1.0) AS alpha, st.a_short, st.a_nb, st.a_tips,
        n.share_short, n.share_nb, n.share_tips
    FROM spine_valid sp JOIN norm n USING (scenario_id) JOIN start st USING (scenario_id)
    WHERE n.share_short IS NOT NULL AND n.share_nb IS NOT NULL AND n.share_tips IS NOT NULL
), mixed AS (
    SELECT scenario_id, date, m,
        (1 - alpha) * a_short + alpha * share_short AS r_short,
        (1 - alpha) * a_nb + alpha * share_nb AS r_nb,
        (1 - alpha) * a_tips + alpha * share_tips AS r_tips
    FROM raw
)
SELECT scenario_id, date, m,
    CASE WHEN r_short + r_nb + r_tips > 0 THEN r_short / (r_short + r_nb + r_tips) ELSE 0.2::DOUBLE END AS short,
    CASE WHEN r_short + r_nb + r_tips > 0 THEN r_nb / (r_short + r_nb + r_tips) ELSE 0.7::DOUBLE END AS nb,
    CASE WHEN r_short + r_nb + r_tips > 0 THEN r_tips / (r_short + r_nb + r_tips) ELSE 0.1::DOUBLE END AS tips
FROM mixed"""

_INFLATION = f"""{_FILL_BASE}, infl AS (
    SELECT scenario_id, revenue_anchor_year AS a, revenue_anchor_amount AS amount, revenue_index AS ix,
        deficits_frame, revenue_mode
    FROM norm
    WHERE revenue_enabled AND revenue_anchor_year IS NOT NULL AND revenue_anchor_amount IS NOT NULL
      AND revenue_index IS NOT NULL
), infl_years AS (
    SELECT i.scenario_id, CAST(unnest(range(min(year(s.date)), max(year(s.date)) + 2)) AS INTEGER) AS year
    FROM infl i JOIN spine_valid s USING (scenario_id) GROUP BY i.scenario_id
), needed_years AS (
    SELECT DISTINCT i.scenario_id, CAST(year(s.date) AS INTEGER) AS year FROM infl i JOIN spine_valid s USING (scenario_id)
    UNION
    SELECT i.scenario_id, CAST(max(year(s.date)) + 1 AS INTEGER) FROM infl i JOIN spine_valid s USING (scenario_id)
    GROUP BY i.scenario_id
), l_years AS (
    SELECT scenario_id, year AS k FROM needed_years
    UNION
    SELECT i.scenario_id, g.year FROM infl i JOIN given g ON g.scenario_id = i.scenario_id AND g.series = i.ix
), l_rates AS (
    SELECT l.scenario_id, l.k, coalesce({_filled("i.ix", "l.scenario_id", "l.k")}, 0.0) AS rate
    FROM l_years l JOIN infl i USING (scenario_id)
), factors AS (
    SELECT y.scenario_id, y.year,
        CASE WHEN i.ix NOT IN ('pce', 'cpi') OR y.year <= i.a THEN 1.0
            ELSE coalesce((SELECT product(1 + r.rate / 100) FROM l_rates r
                           WHERE r.scenario_id = y.scenario_id AND r.k > i.a AND r.k <= y.year), 1.0) END AS factor
    FROM needed_years y JOIN infl i USING (scenario_id)
)"""

INFLATION_FACTORS = f"""WITH {_INFLATION}
SELECT scenario_id, year, factor FROM factors"""

INFLATION_INDEX_PREVIEW = f"""WITH {_INFLATION}
SELECT f.scenario_id, i.deficits_frame AS frame, f.year AS year_key, i.revenue_mode AS mode, i.ix AS index,
    i.a AS anchor_year, i.amount AS anchor_amount,
    CASE i.ix WHEN 'pce' THEN 'PCE' WHEN 'cpi' THEN 'CPI' ELSE 'None' END AS inflation_source,
    CASE WHEN i.ix IN ('pce', 'cpi') AND f.year > i.a THEN coalesce(
        (SELECT max(g.value) FROM given g WHERE g.scenario_id = f.scenario_id AND g.series = i.ix AND g.year = f.year),
        0.0) ELSE 0.0 END AS inflation_rate_pct,
    f.factor AS cumulative_factor,
    CASE WHEN f.year >= i.a THEN i.amount * f.factor ELSE i.amount END AS indexed_value_unit
FROM factors f JOIN infl i USING (scenario_id)"""

BRIDGE_CHECK = f"""{INTEREST_BRIDGE.replace(")\nSELECT scenario_id, fy_from, fy_from + 1 AS fy_to", "), bridge AS (\nSELECT scenario_id, fy_from, fy_from + 1 AS fy_to", 1)}
), summed AS (
    SELECT scenario_id, delta_interest,
        stock_effect + rate_effect + mix_term_effect + tips_accretion + other_effect AS sum_effects,
        coalesce(isfinite(delta_interest) AND isfinite(stock_effect) AND isfinite(rate_effect)
            AND isfinite(mix_term_effect) AND isfinite(tips_accretion) AND isfinite(other_effect), FALSE) AS finite
    FROM bridge
)
SELECT n.scenario_id, s.delta_interest, s.sum_effects,
    coalesce(s.finite AND abs(s.sum_effects - s.delta_interest) <= greatest(1.0, 1e-3 * abs(s.delta_interest)), FALSE)
        AS passed
FROM norm n LEFT JOIN summed s USING (scenario_id)"""

_HIST_STOCK_MONTHS = """hist_stock AS (
    SELECT portfolio_id, CAST(date_trunc('month', record_date) AS DATE) AS date,
        arg_max(stock_short, record_date) AS hs_short, arg_max(stock_nb, record_date) AS hs_nb,
        arg_max(stock_tips, record_date) AS hs_tips
    FROM stocks GROUP BY ALL
)"""

EFFECTIVE_RATES_MONTHLY = f"""WITH RECURSIVE {_SPLICE}, {_HIST_STOCK_MONTHS}, rows AS (
    SELECT b.scenario_id, b.frame, b.date,
        coalesce(CASE WHEN t.date IS NOT NULL AND b.date >= f.anchor_month THEN t.interest_short ELSE h.interest_short END, 0.0) AS i_short,
        coalesce(CASE WHEN t.date IS NOT NULL AND b.date >= f.anchor_month THEN t.interest_nb ELSE h.interest_nb END, 0.0) AS i_nb,
        coalesce(CASE WHEN t.date IS NOT NULL AND b.date >= f.anchor_month THEN t.interest_tips ELSE h.interest_tips END, 0.0) AS i_tips,
        CASE WHEN b.date >= f.anchor_month THEN t.stock_short ELSE hs.hs_short END AS s_short,
        CASE WHEN b.date >= f.anchor_month THEN t.stock_nb ELSE hs.hs_nb END AS s_nb,
        CASE WHEN b.date >= f.anchor_month THEN t.stock_tips ELSE hs.hs_tips END AS s_tips
    FROM breakdown_months b
    JOIN frames f ON f.scenario_id = b.scenario_id AND f.frame = b.frame
    LEFT JOIN trace t ON t.scenario_id = b.scenario_id AND t.date = b.date
    LEFT JOIN by_bucket h ON h.portfolio_id = f.portfolio_id AND h.date = b.date
    LEFT JOIN hist_stock hs ON hs.portfolio_id = f.portfolio_id AND hs.date = b.date
)
SELECT scenario_id, frame, date,
    CASE WHEN s_short <> 0 THEN i_short / s_short END AS rate_short,
    CASE WHEN s_nb <> 0 THEN i_nb / s_nb END AS rate_nb,
    CASE WHEN s_tips <> 0 THEN i_tips / s_tips END AS rate_tips,
    CASE WHEN s_short + s_nb + s_tips <> 0 THEN (i_short + i_nb + i_tips) / (s_short + s_nb + s_tips) END AS rate_total
FROM rows"""

EFFECTIVE_RATES_ANNUAL = f"""WITH RECURSIVE {_SPLICE}, {_HIST_STOCK_MONTHS}, month_set AS (
    SELECT f.scenario_id, f.frame, f.portfolio_id, f.anchor_month, m.date
    FROM frames f JOIN (SELECT portfolio_id, date FROM by_bucket UNION SELECT portfolio_id, date FROM hist_stock) m
      ON m.portfolio_id = f.portfolio_id
    UNION
    SELECT f.scenario_id, f.frame, f.portfolio_id, f.anchor_month, t.date
    FROM frames f JOIN trace t ON t.scenario_id = f.scenario_id
), rows AS (
    SELECT m.scenario_id, m.frame,
        CAST(CASE WHEN m.frame = 'FY' THEN {_FY.format(d="m.date")} ELSE year(m.date) END AS INTEGER) AS year,
        coalesce(CASE WHEN m.date < m.anchor_month THEN h.interest_short ELSE t.interest_short END, 0.0) AS i_short,
        coalesce(CASE WHEN m.date < m.anchor_month THEN h.interest_nb ELSE t.interest_nb END, 0.0) AS i_nb,
        coalesce(CASE WHEN m.date < m.anchor_month THEN h.interest_tips ELSE t.interest_tips END, 0.0) AS i_tips,
        CASE WHEN t.date IS NOT NULL THEN t.stock_short ELSE hs.hs_short END AS s_short,
        CASE WHEN t.date IS NOT NULL THEN t.stock_nb ELSE hs.hs_nb END AS s_nb,
        CASE WHEN t.date IS NOT NULL THEN t.stock_tips ELSE hs.hs_tips END AS s_tips
    FROM month_set m
    LEFT JOIN trace t ON t.scenario_id = m.scenario_id AND t.date = m.date
    LEFT JOIN by_bucket h ON h.portfolio_id = m.portfolio_id AND h.date = m.date
    LEFT JOIN hist_stock hs ON hs.portfolio_id = m.portfolio_id AND hs.date = m.date
), agg AS (
    SELECT scenario_id, frame, year,
        sum(i_short) AS i_short, sum(i_nb) AS i_nb, sum(i_tips) AS i_tips,
        avg(s_short) AS ms_short, avg(s_nb) AS ms_nb, avg(s_tips) AS ms_tips,
        avg(coalesce(s_short + s_nb + s_tips, 0.0)) AS ms_total
    FROM rows GROUP BY ALL
)
SELECT scenario_id, frame, year,
    CASE WHEN ms_short <> 0 THEN i_short / ms_short END AS eff_rate_short,
    CASE WHEN ms_nb <> 0 THEN i_nb / ms_nb END AS eff_rate_nb,
    CASE WHEN ms_tips <> 0 THEN i_tips / ms_tips END AS eff_rate_tips,
    CASE WHEN ms_total <> 0 THEN (i_short + i_nb + i_tips) / ms_total END AS eff_rate_avg
FROM agg"""

REFERENCE_SQL.update(
    {
        "rates_path_monthly": RATES_PATH_MONTHLY,
        "shares_transition_monthly": SHARES_TRANSITION_MONTHLY,
        "inflation_factors": INFLATION_FACTORS,
        "inflation_index_preview": INFLATION_INDEX_PREVIEW,
        "bridge_check": BRIDGE_CHECK,
        "effective_rates_monthly": EFFECTIVE_RATES_MONTHLY,
        "effective_rates_annual": EFFECTIVE_RATES_ANNUAL,
    }
)
