"""DuckDB SQL stating the results of the assumption, curve and history-rate jobs.

Each constant computes one job's result over views named like the input
tables; tests run it and compare it with the Spark job. The SQL shares its
building blocks (valid scenarios, normalized fields, the month spine,
cleaned ledgers), so the constants are composed from the pieces below.
"""

from __future__ import annotations

SERIES_LIST = (
    "'gdp_growth', 'deficit_pct', 'revenue_pct', 'revenue_level', 'rate_short', 'rate_nb', "
    "'rate_tips', 'other_pct', 'other_level', 'pce', 'cpi'"
)

# Per scenario: the sorted names of the failed assumption rules.
_VALIDATION = f"""
sched_norm AS (
    SELECT DISTINCT scenario_id, lower(trim(series)) AS series, year, value FROM schedules
), per_year AS (
    SELECT scenario_id, series, year,
        count(DISTINCT value) AS n_values,
        count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) AS n_bad
    FROM sched_norm GROUP BY ALL
), flags AS (
    SELECT scenario_id,
        count(*) FILTER (WHERE series NOT IN ({SERIES_LIST})) AS n_unknown,
        sum(n_bad) AS n_bad_values,
        count(*) FILTER (WHERE n_values > 1) AS n_repeated,
        count(*) FILTER (WHERE series = 'revenue_pct') AS n_pct,
        count(*) FILTER (WHERE series = 'revenue_level') AS n_level
    FROM per_year GROUP BY scenario_id
), scen AS (
    SELECT s.*,
        nullif(lower(trim(revenue_mode)), '') AS mode_n,
        nullif(lower(trim(revenue_index)), '') AS index_n,
        (revenue_anchor_year IS NOT NULL)::INT + (revenue_anchor_amount IS NOT NULL)::INT
            + (nullif(lower(trim(revenue_index)), '') IS NOT NULL)::INT AS n_anchor,
        coalesce(f.n_pct, 0) > 0 AS has_pct,
        coalesce(f.n_level, 0) > 0 AS has_level,
        coalesce(revenue_enabled, FALSE) AS enabled,
        coalesce(f.n_unknown, 0) AS n_unknown,
        coalesce(f.n_bad_values, 0) AS n_bad_values,
        coalesce(f.n_repeated, 0) AS n_repeated
    FROM scenarios s LEFT JOIN flags f USING (scenario_id)
), rules AS (
    SELECT scenario_id, list_sort(list_filter([
        CASE WHEN enabled AND n_anchor > 0 AND n_anchor < 3 THEN 'anchor' END,
        CASE WHEN coalesce(upper(deficits_frame) NOT IN ('FY', 'CY'), TRUE) THEN 'frame' END,
        CASE WHEN gdp_anchor_value IS NULL OR NOT isfinite(gdp_anchor_value) OR gdp_anchor_value <= 0 THEN 'gdp_value' END,
        CASE WHEN coalesce(horizon_months <= 0, TRUE) THEN 'horizon' END,
        CASE WHEN index_n IS NOT NULL AND index_n NOT IN ('none', 'pce', 'cpi') THEN 'index' END,
        CASE WHEN mode_n IS NOT NULL AND mode_n NOT IN ('pct_gdp', 'level') THEN 'mode' END,
        CASE WHEN (rate_short IS NOT NULL OR rate_nb IS NOT NULL OR rate_tips IS NOT NULL)
            AND NOT coalesce(isfinite(rate_short) AND isfinite(rate_nb) AND isfinite(rate_tips), FALSE) THEN 'rates' END,
        CASE WHEN n_repeated > 0 THEN 'repeated' END,
        CASE WHEN enabled AND n_anchor = 0 AND (
            (mode_n = 'pct_gdp' AND NOT has_pct) OR (mode_n = 'level' AND NOT has_level)
            OR (mode_n IS NULL AND (has_pct OR has_level)) OR (has_pct AND has_level)) THEN 'revenue_schedule' END,
        CASE WHEN n_unknown > 0 THEN 'series' END,
        CASE WHEN (share_short IS NOT NULL OR share_nb IS NOT NULL OR share_tips IS NOT NULL) AND NOT coalesce(
            isfinite(share_short) AND isfinite(share_nb) AND isfinite(share_tips)
            AND share_short BETWEEN 0 AND 1 AND share_nb BETWEEN 0 AND 1 AND share_tips BETWEEN 0 AND 1
            AND abs(share_short + share_nb + share_tips - 1.0) <= 1e-6, FALSE) THEN 'shares' END,
        CASE WHEN n_bad_values > 0 THEN 'values' END
    ], lambda x: x IS NOT NULL)) AS failed
    FROM scen
), validation AS (
    SELECT scenario_id, len(failed) = 0 AS valid, failed FROM rules
)"""

# Valid scenarios with normalized text fields and defaults.
_NORM = f"""{_VALIDATION}, norm AS (
    SELECT s.scenario_id, portfolio_id, anchor_date,
        CAST(date_trunc('month', anchor_date) AS DATE) AS anchor_month,
        CAST(year(anchor_date) + CASE WHEN month(anchor_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS anchor_fy,
        horizon_months, gdp_anchor_fy, gdp_anchor_value,
        upper(deficits_frame) AS deficits_frame,
        revenue_enabled,
        nullif(lower(trim(revenue_mode)), '') AS revenue_mode,
        revenue_anchor_year, revenue_anchor_amount,
        nullif(lower(trim(revenue_index)), '') AS revenue_index,
        share_short, share_nb, share_tips, rate_short, rate_nb, rate_tips,
        coalesce(other_enabled, TRUE) AS other_enabled,
        CASE WHEN upper(other_frame) IN ('FY', 'CY') THEN upper(other_frame) ELSE upper(deficits_frame) END AS other_frame,
        coalesce(transition_enabled, TRUE) AS transition_enabled,
        CAST(greatest(coalesce(transition_months, 6), 1) AS INTEGER) AS transition_months,
        coalesce(decay_nb, 0.01::DOUBLE) AS decay_nb,
        coalesce(decay_tips, 0.01::DOUBLE) AS decay_tips,
        coupon_nb, coupon_tips
    FROM scenarios s JOIN validation v USING (scenario_id)
    WHERE v.valid
)"""

# Month starts of every scenario with a positive horizon.
_SPINE_OF = """spine_{name} AS (
    SELECT scenario_id, CAST(m AS INTEGER) AS m,
        CAST(date_trunc('month', anchor_date) + to_months(CAST(m AS INTEGER)) AS DATE) AS date
    FROM (SELECT scenario_id, anchor_date, unnest(range(horizon_months)) AS m FROM {source} WHERE horizon_months > 0)
)"""

# Normalized schedules of valid scenarios and the years each scenario needs.
_FILL_BASE = f"""{_NORM}, {_SPINE_OF.format(name="valid", source="norm")}, given AS (
    SELECT DISTINCT g.scenario_id, lower(trim(g.series)) AS series, g.year, g.value
    FROM schedules g JOIN norm USING (scenario_id)
), span AS (
    SELECT scenario_id,
        least(min(year(date)), min(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END)) AS lo,
        greatest(max(year(date)), max(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END)) + 1 AS hi
    FROM spine_valid GROUP BY scenario_id
), needed AS (
    SELECT scenario_id, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM span
)"""


def _filled(series: str, scenario: str, year: str) -> str:
    """The filled value of a series (SQL text) for a scenario and year: latest given at or before, else the first."""
    return f"""coalesce(
        (SELECT g.value FROM given g WHERE g.scenario_id = {scenario} AND g.series = {series} AND g.year <= {year}
         ORDER BY g.year DESC LIMIT 1),
        (SELECT g.value FROM given g WHERE g.scenario_id = {scenario} AND g.series = {series}
         ORDER BY g.year LIMIT 1))"""


_GDP_FISCAL = f"""{_FILL_BASE}, gdp_years AS (
    SELECT n.scenario_id, n.anchor_fy AS a, n.gdp_anchor_value AS v,
        CAST(unnest(range(n.anchor_fy - 1, max_fy + 2)) AS INTEGER) AS fiscal_year
    FROM norm n JOIN (
        SELECT scenario_id, max(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END) AS max_fy
        FROM spine_valid GROUP BY scenario_id
    ) USING (scenario_id)
), growth AS (
    SELECT scenario_id, fiscal_year AS k, {_filled("'gdp_growth'", "y.scenario_id", "y.fiscal_year")} AS g
    FROM gdp_years y
), gdp_fiscal AS (
    SELECT y.scenario_id, y.fiscal_year,
        CASE
            WHEN y.fiscal_year = y.a THEN y.v
            WHEN y.fiscal_year > y.a THEN y.v * (
                SELECT product(1 + g.g / 100) FROM growth g
                WHERE g.scenario_id = y.scenario_id AND g.k BETWEEN y.a + 1 AND y.fiscal_year)
            ELSE y.v / (
                SELECT product(1 + g.g / 100) FROM growth g
                WHERE g.scenario_id = y.scenario_id AND g.k BETWEEN y.fiscal_year + 1 AND y.a)
        END AS gdp
    FROM gdp_years y
), gdp_calendar AS (
    SELECT f.scenario_id, f.fiscal_year AS year, f.gdp AS gdp_fy, 0.75::DOUBLE * f.gdp + 0.25::DOUBLE * n.gdp AS gdp_cy
    FROM gdp_fiscal f LEFT JOIN gdp_fiscal n ON n.scenario_id = f.scenario_id AND n.fiscal_year = f.fiscal_year + 1
)"""

# Cleaned interest by bucket per month and marketable stocks per snapshot.
_HISTORY = r"""
lines AS (
    SELECT DISTINCT * FROM expense_lines
    WHERE expense_category = 'INTEREST EXPENSE ON PUBLIC ISSUES' AND record_date IS NOT NULL
), clean AS (
    SELECT portfolio_id, CAST(date_trunc('month', record_date) AS DATE) AS date,
        CASE
            WHEN lower(coalesce(expense_type, '')) LIKE '%inflation%' OR lower(coalesce(expense_type, '')) LIKE '%tips%' THEN 'TIPS'
            WHEN lower(coalesce(expense_type, '')) LIKE '%domestic series%' OR lower(coalesce(expense_type, '')) LIKE '%foreign series%'
              OR lower(coalesce(expense_type, '')) LIKE '%state & local%' OR lower(coalesce(expense_type, '')) LIKE '%state and local%'
              OR lower(coalesce(expense_type, '')) LIKE '%matured debt%' OR lower(coalesce(expense_type, '')) LIKE '%demand deposits%'
              OR lower(coalesce(expense_type, '')) LIKE '%c/i%' OR lower(coalesce(expense_type, '')) LIKE '%rea series%' THEN 'OTHER'
            WHEN lower(coalesce(expense_type, '')) LIKE '%bill%' THEN 'SHORT'
            WHEN lower(coalesce(expense_type, '')) LIKE '%note%' OR lower(coalesce(expense_type, '')) LIKE '%bond%'
              OR lower(coalesce(expense_type, '')) LIKE '%floating rate%' OR lower(coalesce(expense_type, '')) LIKE '%frn%' THEN 'NB'
            ELSE 'OTHER'
        END AS category,
        CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DOUBLE) / 1e6 END AS interest
    FROM lines
), monthly AS (
    SELECT portfolio_id, date, category, coalesce(sum(interest), 0.0) AS interest FROM clean GROUP BY ALL
), by_bucket AS (
    SELECT portfolio_id, date,
        coalesce(sum(interest) FILTER (WHERE category = 'SHORT'), 0.0) AS interest_short,
        coalesce(sum(interest) FILTER (WHERE category = 'NB'), 0.0) AS interest_nb,
        coalesce(sum(interest) FILTER (WHERE category = 'TIPS'), 0.0) AS interest_tips
    FROM monthly WHERE category IN ('SHORT', 'NB', 'TIPS') GROUP BY ALL
), filtered AS (
    SELECT *, CAST(outstanding AS DOUBLE) AS amount FROM securities_outstanding
    WHERE lower(security_type) = 'marketable'
      AND coalesce(lower(security_class) NOT LIKE '%total%', TRUE)
      AND coalesce(lower(security_id) NOT LIKE '%total%', TRUE)
      AND regexp_full_match(outstanding, '-?[0-9]+(\.[0-9]+)?')
      AND security_id IS NOT NULL AND lower(security_id) NOT IN ('', 'none', 'nan', 'null')
), kept AS (
    SELECT portfolio_id, record_date, amount,
        CASE
            WHEN lower(security_class) LIKE '%bill%' THEN 'SHORT'
            WHEN lower(security_class) LIKE '%inflation%' OR lower(security_class) LIKE '%tips%' THEN 'TIPS'
            WHEN lower(security_class) LIKE '%note%' OR lower(security_class) LIKE '%bond%'
              OR lower(security_class) LIKE '%floating rate%' OR lower(security_class) LIKE '%frn%' THEN 'NB'
            ELSE 'OTHER'
        END AS bucket
    FROM filtered
    QUALIFY row_number() OVER (
        PARTITION BY portfolio_id, record_date, security_id
        ORDER BY issue_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, amount DESC, security_class DESC NULLS LAST
    ) = 1
), stocks AS (
    SELECT portfolio_id, record_date,
        coalesce(sum(amount) FILTER (WHERE bucket = 'SHORT'), 0.0) AS stock_short,
        coalesce(sum(amount) FILTER (WHERE bucket = 'NB'), 0.0) AS stock_nb,
        coalesce(sum(amount) FILTER (WHERE bucket = 'TIPS'), 0.0) AS stock_tips
    FROM kept WHERE bucket <> 'OTHER' GROUP BY ALL
), matched AS (
    SELECT b.portfolio_id, b.date, s.record_date,
        b.interest_short, b.interest_nb, b.interest_tips,
        b.interest_short + b.interest_nb + b.interest_tips AS interest_total,
        s.stock_short, s.stock_nb, s.stock_tips,
        s.stock_short + s.stock_nb + s.stock_tips AS stock_total
    FROM by_bucket b JOIN stocks s
      ON s.portfolio_id = b.portfolio_id AND CAST(date_trunc('month', s.record_date) AS DATE) = b.date
)"""

_SHARES_OK = """coalesce(isfinite({s}) AND isfinite({n}) AND isfinite({t})
        AND {s} BETWEEN 0 AND 1 AND {n} BETWEEN 0 AND 1 AND {t} BETWEEN 0 AND 1
        AND abs({s} + {n} + {t} - 1.0) <= 1e-6, FALSE)"""

SCENARIO_VALIDATION = f"""WITH {_VALIDATION}
SELECT scenario_id, valid, failed FROM validation"""

SCENARIO_NORMALIZE = f"""WITH {_NORM}
SELECT * FROM norm"""

MONTH_SPINE = f"""WITH {_SPINE_OF.format(name="all", source="scenarios")}
SELECT scenario_id, m, date, CAST(year(date) AS INTEGER) AS calendar_year,
    CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year
FROM spine_all"""

SHARE_VALIDATION = f"""
SELECT scenario_id, 'constant' AS source, 0 AS input_order, share_short + share_nb + share_tips AS total,
    {_SHARES_OK.format(s="share_short", n="share_nb", t="share_tips")} AS valid
FROM scenarios WHERE share_short IS NOT NULL OR share_nb IS NOT NULL OR share_tips IS NOT NULL
UNION ALL
SELECT scenario_id, 'segment' AS source, input_order, short + nb + tips AS total,
    {_SHARES_OK.format(s="short", n="nb", t="tips")} AS valid
FROM share_segments"""

RATE_PATH_VALIDATION = f"""WITH {_SPINE_OF.format(name="all", source="scenarios")}, path AS (
    SELECT scenario_id, CAST(date_trunc('month', rate_date) AS DATE) AS month,
        coalesce(isfinite(short) AND isfinite(nb) AND isfinite(tips), FALSE) AS ok
    FROM rate_paths
), bad AS (
    SELECT scenario_id, count(*) FILTER (WHERE NOT ok) AS bad_rows FROM path GROUP BY scenario_id
), repeated AS (
    SELECT scenario_id, count(*) AS repeated_months
    FROM (SELECT scenario_id, month FROM path GROUP BY ALL HAVING count(*) > 1) GROUP BY scenario_id
), missing AS (
    SELECT s.scenario_id, count(*) AS missing_months FROM spine_all s
    WHERE NOT EXISTS (SELECT 1 FROM path p WHERE p.scenario_id = s.scenario_id AND p.month = s.date)
    GROUP BY s.scenario_id
)
SELECT b.scenario_id, b.bad_rows, coalesce(r.repeated_months, 0) AS repeated_months,
    coalesce(m.missing_months, 0) AS missing_months,
    b.bad_rows = 0 AND coalesce(r.repeated_months, 0) = 0 AND coalesce(m.missing_months, 0) = 0 AS valid
FROM bad b LEFT JOIN repeated r USING (scenario_id) LEFT JOIN missing m USING (scenario_id)"""

TARGET_RATE = f"""WITH {_NORM}, raw AS (
    SELECT scenario_id,
        CASE
            WHEN rate_short IS NOT NULL AND rate_nb IS NOT NULL AND rate_tips IS NOT NULL
             AND share_short IS NOT NULL AND share_nb IS NOT NULL AND share_tips IS NOT NULL
                THEN share_short * rate_short + share_nb * rate_nb + share_tips * rate_tips
            WHEN rate_short IS NOT NULL AND rate_nb IS NOT NULL AND rate_tips IS NOT NULL
                THEN (rate_short + rate_nb + rate_tips) / 3
            ELSE 0.03::DOUBLE
        END AS r
    FROM norm
)
SELECT scenario_id, CASE WHEN r = 0 THEN 0.03::DOUBLE ELSE r END AS r_target FROM raw"""

RATES_CONSTANT_MONTHLY = f"""WITH {_NORM}, {_SPINE_OF.format(name="valid", source="norm")}
SELECT s.scenario_id, s.date, n.rate_short AS short, n.rate_nb AS nb, n.rate_tips AS tips
FROM spine_valid s JOIN norm n USING (scenario_id)
WHERE n.rate_short IS NOT NULL AND n.rate_nb IS NOT NULL AND n.rate_tips IS NOT NULL"""

SHARES_FIXED_MONTHLY = f"""WITH {_NORM}, {_SPINE_OF.format(name="valid", source="norm")}
SELECT s.scenario_id, s.date, n.share_short AS short, n.share_nb AS nb, n.share_tips AS tips
FROM spine_valid s JOIN norm n USING (scenario_id)
WHERE n.share_short IS NOT NULL AND n.share_nb IS NOT NULL AND n.share_tips IS NOT NULL"""

SCHEDULE_FILL = f"""WITH {_FILL_BASE}, pairs AS (
    SELECT n.scenario_id, s.series, n.year
    FROM needed n JOIN (SELECT DISTINCT scenario_id, series FROM given) s USING (scenario_id)
)
SELECT p.scenario_id, p.series, p.year,
    coalesce(
        (SELECT g.value FROM given g WHERE g.scenario_id = p.scenario_id AND g.series = p.series AND g.year <= p.year
         ORDER BY g.year DESC LIMIT 1),
        (SELECT g.value FROM given g WHERE g.scenario_id = p.scenario_id AND g.series = p.series
         ORDER BY g.year LIMIT 1)) AS value,
    EXISTS (SELECT 1 FROM given g WHERE g.scenario_id = p.scenario_id AND g.series = p.series AND g.year = p.year) AS given
FROM pairs p"""

GDP_FISCAL = f"""WITH {_GDP_FISCAL}
SELECT scenario_id, fiscal_year, gdp FROM gdp_fiscal"""

GDP_CALENDAR = f"""WITH {_GDP_FISCAL}
SELECT scenario_id, year, gdp_fy, gdp_cy FROM gdp_calendar"""

GDP_ANCHOR_CHECK = f"""WITH {_GDP_FISCAL}
SELECT n.scenario_id, n.gdp_anchor_value AS expected, f.gdp AS observed,
    coalesce(abs(f.gdp - n.gdp_anchor_value) <= greatest(1e-6, 1e-6 * n.gdp_anchor_value), FALSE) AS passed
FROM norm n LEFT JOIN gdp_fiscal f ON f.scenario_id = n.scenario_id AND f.fiscal_year = n.gdp_anchor_fy"""

HISTORICAL_EFFECTIVE_RATES = f"""WITH {_HISTORY}, rates AS (
    SELECT portfolio_id, date, record_date,
        CASE WHEN stock_short <> 0 THEN interest_short / stock_short END AS rate_short_m,
        CASE WHEN stock_nb <> 0 THEN interest_nb / stock_nb END AS rate_nb_m,
        CASE WHEN stock_tips <> 0 THEN interest_tips / stock_tips END AS rate_tips_m,
        CASE WHEN stock_total <> 0 THEN interest_total / stock_total END AS rate_total_m
    FROM matched
)
SELECT *, 12 * rate_short_m AS rate_short_a, 12 * rate_nb_m AS rate_nb_a, 12 * rate_tips_m AS rate_tips_a,
    12 * rate_total_m AS rate_total_a
FROM rates"""

HISTORICAL_INTEREST_SHARES = f"""WITH {_HISTORY}, totals AS (
    SELECT *, interest_short + interest_nb + interest_tips AS interest_total FROM by_bucket
)
SELECT portfolio_id, date,
    CASE WHEN interest_total <> 0 THEN interest_short / interest_total END AS share_short,
    CASE WHEN interest_total <> 0 THEN interest_nb / interest_total END AS share_nb,
    CASE WHEN interest_total <> 0 THEN interest_tips / interest_total END AS share_tips
FROM totals"""

EFFECTIVE_RATE_HISTORY_FY = f"""WITH {_HISTORY}
SELECT portfolio_id,
    CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
    sum(interest_total) AS interest, sum(stock_total) AS stock,
    CASE WHEN sum(stock_total) <> 0 THEN 12 * sum(interest_total) / sum(stock_total) END AS eff_rate,
    count(*) AS months
FROM matched GROUP BY ALL"""

REFERENCE_SQL = {
    "scenario_validation": SCENARIO_VALIDATION,
    "scenario_normalize": SCENARIO_NORMALIZE,
    "month_spine": MONTH_SPINE,
    "share_validation": SHARE_VALIDATION,
    "rate_path_validation": RATE_PATH_VALIDATION,
    "target_rate": TARGET_RATE,
    "rates_constant_monthly": RATES_CONSTANT_MONTHLY,
    "shares_fixed_monthly": SHARES_FIXED_MONTHLY,
    "schedule_fill": SCHEDULE_FILL,
    "gdp_fiscal": GDP_FISCAL,
    "gdp_calendar": GDP_CALENDAR,
    "gdp_anchor_check": GDP_ANCHOR_CHECK,
    "historical_effective_rates": HISTORICAL_EFFECTIVE_RATES,
    "historical_interest_shares": HISTORICAL_INTEREST_SHARES,
    "effective_rate_history_fy": EFFECTIVE_RATE_HISTORY_FY,
}
