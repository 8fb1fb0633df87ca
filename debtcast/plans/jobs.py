"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables it needs and returns a DataFrame; the
caller decides whether to collect, count or write it. Where the session names
a checkpoint folder, calling a job already computes the shared tables it uses. The
publish and export steps that write files live in ``debtcast.plans.publish``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtcast.operators import (
    assumptions,
    checks,
    curves,
    interest_ledger,
    reports,
    securities,
)
from debtcast.plans import forecast, publish
from debtcast.plans.model import DebtModel
from debtcast.session import shared_scratch


_shared_models: dict[tuple[str, str], DebtModel] | None = None


def share_models(enabled: bool = True) -> None:
    """Let jobs on one session and tables folder reuse one set of derived tables.

    Meant for a run of many jobs over inputs that do not change while it
    runs, such as a report suite: each derived table is then built and
    checkpointed once instead of once per job. Off by default, so each job
    reads its inputs afresh.
    """
    global _shared_models
    _shared_models = {} if enabled else None


def _m(spark: SparkSession, tables_dir: str) -> DebtModel:
    if _shared_models is None:
        return DebtModel(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _shared_models:
        _shared_models[key] = DebtModel(spark, tables_dir)
    return _shared_models[key]


# Assumptions ---------------------------------------------------------------


def scenario_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed assumption rules per scenario."""
    return _m(spark, tables_dir).validation


def scenario_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized assumptions with defaults for valid scenarios."""
    return _m(spark, tables_dir).norm


def share_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of constant shares and share segments."""
    return _m(spark, tables_dir).share_checks


def rate_path_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite rates, unique months and horizon coverage of rate paths."""
    return _m(spark, tables_dir).path_checks


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection months of every scenario with a positive horizon."""
    return assumptions.month_spine(_m(spark, tables_dir).scenarios)


def schedule_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse yearly schedules filled over the needed years."""
    return _m(spark, tables_dir).schedule_fill


def target_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target average rate per valid scenario."""
    return _m(spark, tables_dir).target_rate


# Curves ----------------------------------------------------------------------


def gdp_fiscal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP per fiscal year."""
    return _m(spark, tables_dir).gdp_fiscal


def gdp_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year GDP beside fiscal GDP."""
    return _m(spark, tables_dir).gdp_calendar


def gdp_anchor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal GDP at the configured anchor year against the configured value."""
    m = _m(spark, tables_dir)
    return checks.gdp_anchor_check(m.norm, m.gdp_fiscal)


def rates_constant_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant rates per month."""
    return _m(spark, tables_dir).rates_constant


def rates_path_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates from valid monthly rate paths."""
    return _m(spark, tables_dir).rates_path


def rates_fiscal_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates from fiscal-year schedules."""
    return _m(spark, tables_dir).rates_fiscal


def shares_fixed_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant issuance shares per month."""
    return _m(spark, tables_dir).shares_fixed


def shares_piecewise_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuance shares from piecewise segments."""
    return _m(spark, tables_dir).shares_piecewise


def shares_transition_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuance shares moving from the opening mix to the target."""
    return _m(spark, tables_dir).shares_transition


def inflation_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative inflation factors for indexed revenue."""
    return _m(spark, tables_dir).inflation_factors.select("scenario_id", "year", "factor")


def inflation_index_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year audit of indexed revenue."""
    return _m(spark, tables_dir).inflation_preview


def policy_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and share sources of every scenario's forecast, and why a scenario is skipped."""
    return forecast.scenario_forecast(spark, tables_dir).policies()


# Flows -----------------------------------------------------------------------


def primary_deficit_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly primary deficit."""
    return _m(spark, tables_dir).primary_deficit


def other_interest_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly interest outside the buckets."""
    return _m(spark, tables_dir).other_interest


def revenue_scheduled_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue from schedules."""
    return _m(spark, tables_dir).revenue_scheduled


def revenue_indexed_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue from an indexed anchor amount."""
    return _m(spark, tables_dir).revenue_indexed


def net_deficit_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deficit after additional revenue."""
    return _m(spark, tables_dir).net_deficit


# Calibration -------------------------------------------------------------------


def calibration_rescale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescale factors of historical stocks."""
    return _m(spark, tables_dir).rescale


def calibration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design matrices for the share fit."""
    return _m(spark, tables_dir).matrix


def calibration_matrix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finiteness and NB variation of each design matrix."""
    return _m(spark, tables_dir).matrix_check


def issuance_share_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted issuance shares per scenario."""
    return _m(spark, tables_dir).fit


def fitted_share_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted shares within [0, 1] and summing to 1."""
    return _m(spark, tables_dir).fitted_share_check


def opening_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening bucket stocks per scenario."""
    return _m(spark, tables_dir).opening_balances


def opening_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening issuance mix per scenario."""
    return _m(spark, tables_dir).opening_mix


# Roll-forward and forecast reports ------------------------------------------------


def debt_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trace at constant rates and fixed shares."""
    return _m(spark, tables_dir).trace


def interest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trace under the resolved rate and share policies."""
    return forecast.scenario_forecast(spark, tables_dir).trace()


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts from what was known before their first month, against the interest posted since."""
    return forecast.backtest(spark, tables_dir)


def rate_shock_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest per fiscal year if all rates are one percentage point lower or higher."""
    return forecast.scenario_forecast(spark, tables_dir).rate_shocks()


def annual_interest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast interest per fiscal and calendar year with GDP."""
    m = _m(spark, tables_dir)
    return reports.annual_interest_report(m.trace, m.frame_gdp)


def effective_rate_forecast_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-weighted annualized forecast rate per fiscal year."""
    return reports.effective_rate_forecast_fy(_m(spark, tables_dir).trace)


def interest_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in interest from the anchor fiscal year to the next, by effect."""
    m = _m(spark, tables_dir)
    return reports.interest_bridge(m.trace, m.norm)


def bridge_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge effects add up to the change."""
    m = _m(spark, tables_dir)
    return checks.bridge_check(m.norm, reports.interest_bridge(m.trace, m.norm))


def splice_continuity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No jump above 100% in monthly interest near the anchor."""
    m = _m(spark, tables_dir)
    return checks.splice_continuity_check(m.norm, m.trace)


def _splice(m: DebtModel) -> DataFrame:
    return reports.splice_annual(m.trace, m.norm, m.fy_totals, m.cy_totals)


def splice_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual history and forecast around the anchor year."""
    return _splice(_m(spark, tables_dir))


def breakdown_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual splice with GDP shares."""
    m = _m(spark, tables_dir)
    return reports.breakdown_annual(_splice(m), m.frame_gdp)


def breakdown_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly history and forecast against annual GDP."""
    m = _m(spark, tables_dir)
    return reports.breakdown_monthly(m.trace, m.norm, m.history_monthly_total, m.frame_gdp)


def effective_rates_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual effective rates over history and forecast."""
    m = _m(spark, tables_dir)
    return reports.effective_rates_annual(m.trace, m.norm, m.interest_by_bucket, m.stocks)


def effective_rates_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly effective rates on the monthly breakdown's months."""
    m = _m(spark, tables_dir)
    return reports.effective_rates_monthly(m.trace, m.norm, m.history_monthly_total, m.interest_by_bucket, m.stocks)


def scenario_interest_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of forecast interest across a portfolio's scenarios."""
    m = _m(spark, tables_dir)
    return reports.scenario_interest_spread(reports.annual_interest_report(m.trace, m.frame_gdp), m.norm)


def _gdp_over_history(m: DebtModel) -> DataFrame:
    """GDP per frame and year, from the first year of a portfolio's history on."""
    first = reports.history_year_span(m.fy_totals, m.cy_totals)
    first = m.norm.select("scenario_id", "portfolio_id").join(first, "portfolio_id").select("scenario_id", "first_year")
    return curves.gdp_by_frame(curves.gdp_calendar(curves.gdp_fiscal_back_filled(m.norm, m.schedules, first)))


def report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers behind the report charts."""
    m = _m(spark, tables_dir)
    annual = reports.annual_interest_report(m.trace, m.frame_gdp)
    return reports.report_series(m.trace, annual, _splice(m), _gdp_over_history(m))


def interest_gdp_share_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual interest in trillions and as a share of GDP over history and forecast."""
    m = _m(spark, tables_dir)
    return reports.interest_gdp_share_series(_splice(m), _gdp_over_history(m))


def acceptance_checklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario acceptance checklist."""
    m = _m(spark, tables_dir)
    bridge = reports.interest_bridge(m.trace, m.norm)
    return checks.acceptance_checklist(
        m.norm,
        checks.gdp_anchor_check(m.norm, m.gdp_fiscal),
        checks.splice_continuity_check(m.norm, m.trace),
        checks.bridge_check(m.norm, bridge),
        m.matrix_check,
        m.fitted_share_check,
        reports.annual_interest_report(m.trace, m.frame_gdp),
        m.trace,
    )


# Interest history ---------------------------------------------------------------


def interest_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned public-issue interest lines."""
    return _m(spark, tables_dir).interest_lines


def expense_type_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket of every expense type text."""
    return interest_ledger.expense_type_buckets(_m(spark, tables_dir).expense_lines)


def monthly_interest_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest per portfolio, month and bucket."""
    return _m(spark, tables_dir).monthly_interest


def interest_fy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest per portfolio and fiscal year."""
    return _m(spark, tables_dir).fy_totals


def interest_cy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest per portfolio and calendar year."""
    return _m(spark, tables_dir).cy_totals


def interest_by_bucket_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly interest pivoted to the three buckets."""
    return _m(spark, tables_dir).interest_by_bucket


def marketable_interest_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly marketable interest per portfolio."""
    return _m(spark, tables_dir).marketable_interest


def interest_late_arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision of monthly interest through late lines."""
    return interest_ledger.late_arrival_impact(_m(spark, tables_dir).interest_lines)


def interest_ledger_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the interest export per portfolio."""
    return interest_ledger.interest_ledger_quality(_m(spark, tables_dir).expense_lines)


# Securities history ---------------------------------------------------------------


def securities_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned holding per portfolio, snapshot and security."""
    return _m(spark, tables_dir).securities_detail


def security_class_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket of every security class text."""
    return securities.security_class_buckets(_m(spark, tables_dir).securities_outstanding)


def outstanding_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketable stock per portfolio, snapshot and bucket."""
    return _m(spark, tables_dir).stocks


def securities_dedup_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows discarded by the per-security deduplication."""
    return securities.dedup_dropped(_m(spark, tables_dir).securities_outstanding)


def securities_restatement_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current securities table after applying every delivery in order."""
    return securities.restatement_upsert(_m(spark, tables_dir).securities_outstanding)


def observed_debt_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each bucket issued and redeemed between successive snapshots."""
    return securities.observed_flows(_m(spark, tables_dir).securities_detail)


def snapshot_late_arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision of each snapshot's bucket stocks through rows delivered 30 days or more late."""
    return securities.snapshot_late_arrival_impact(_m(spark, tables_dir).securities_outstanding)


def securities_ledger_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the securities export per portfolio."""
    return securities.securities_ledger_quality(_m(spark, tables_dir).securities_outstanding)


def historical_effective_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly historical effective rate per bucket."""
    m = _m(spark, tables_dir)
    return reports.historical_effective_rates(m.interest_by_bucket, m.stocks)


def historical_interest_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket shares of monthly marketable interest."""
    return reports.historical_interest_shares(_m(spark, tables_dir).interest_by_bucket)


def effective_rate_history_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-weighted annual historical rate per portfolio."""
    m = _m(spark, tables_dir)
    return reports.effective_rate_history_fy(m.interest_by_bucket, m.stocks)


def report_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report table to files; returns table, format, partition_by and the rows in the files of each."""
    out_dir = os.path.join(shared_scratch(spark), "report-exports")
    exports = publish.export_tables(_m(spark, tables_dir))
    edition = publish.write_report_exports(spark, exports, out_dir)
    listed = []
    for name, (df, fmt, layout) in exports.items():
        rows = publish.read_export(spark, edition, name, fmt, df.schema).agg(F.count("*").alias("rows"))
        listed.append(rows.select(F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(layout).cast("string").alias("partition_by"), "rows"))
    return reduce(DataFrame.unionByName, listed)
