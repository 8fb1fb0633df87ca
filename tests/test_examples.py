"""Closed-form cases: small hand-built inputs whose results are known exactly."""

import datetime as dt

import pytest
from pyspark.sql import Row

from debtcast.operators import calibration
from debtcast.operators.assumptions import ScenarioValidationError, assert_all_valid
from debtcast.plans import jobs
from debtcast.sources.tables import MissingColumnsError, read_table
from tests.tables import d, scenario, write_tables


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:2]).collect()]


def test_fiscal_year_starts_in_october(spark):
    tables = write_tables(spark, scenarios=[scenario(anchor_date=d(2025, 9, 30), horizon_months=2)])
    got = _rows(jobs.month_spine(spark, tables), "m", "date", "calendar_year", "fiscal_year")
    assert got == [(0, d(2025, 9), 2025, 2025), (1, d(2025, 10), 2025, 2026)]


def test_gdp_compounds_forward_and_discounts_back(spark):
    sched = [
        {"scenario_id": 1, "series": "gdp_growth", "year": 2025, "value": 8.0},
        {"scenario_id": 1, "series": " GDP_GROWTH", "year": 2026, "value": 10.0},
    ]
    tables = write_tables(spark, scenarios=[scenario(horizon_months=12)], schedules=sched)
    gdp = dict(_rows(jobs.gdp_fiscal(spark, tables), "fiscal_year", "gdp"))
    assert gdp[2025] == pytest.approx(100.0)
    assert gdp[2024] == pytest.approx(100.0 / 1.08)
    assert gdp[2026] == pytest.approx(110.0)


def test_calendar_gdp_blends_two_fiscal_years(spark):
    sched = [{"scenario_id": 1, "series": "gdp_growth", "year": 2026, "value": 20.0}]
    tables = write_tables(spark, scenarios=[scenario()], schedules=sched)
    cal = {r["year"]: r for r in jobs.gdp_calendar(spark, tables).collect()}
    assert cal[2025]["gdp_fy"] == pytest.approx(100.0)
    assert cal[2025]["gdp_cy"] == pytest.approx(105.0)
    assert cal[max(cal)]["gdp_cy"] is None


def test_piecewise_shares_switch_at_month_starts(spark):
    segments = [
        {"scenario_id": 1, "segment_start": d(2025, 7, 15), "short": 0.2, "nb": 0.7, "tips": 0.1, "input_order": 1},
        {"scenario_id": 1, "segment_start": d(2025, 9, 1), "short": 0.3, "nb": 0.6, "tips": 0.1, "input_order": 2},
    ]
    tables = write_tables(
        spark, scenarios=[scenario(anchor_date=d(2025, 6, 1), horizon_months=5)], share_segments=segments
    )
    got = _rows(jobs.shares_piecewise_monthly(spark, tables), "date", "short")
    assert [(r[0].month, r[1]) for r in got] == [(6, 0.2), (7, 0.2), (8, 0.2), (9, 0.3), (10, 0.3)]


def test_validation_lists_failed_rules_sorted(spark):
    bad = scenario(
        scenario_id=2,
        horizon_months=0,
        deficits_frame=" fy",
        share_short=0.5,
        share_nb=0.5,
        share_tips=0.5,
        revenue_enabled=True,
        revenue_anchor_year=2020,
    )
    sched = [
        {"scenario_id": 2, "series": "growth", "year": 2025, "value": 1.0},
        {"scenario_id": 2, "series": "deficit_pct", "year": 2025, "value": 1.0},
        {"scenario_id": 2, "series": "deficit_pct", "year": 2025, "value": 2.0},
        {"scenario_id": 2, "series": "cpi", "year": 2025, "value": float("nan")},
    ]
    tables = write_tables(spark, scenarios=[scenario(), bad], schedules=sched)
    got = {r["scenario_id"]: (r["valid"], list(r["failed"])) for r in jobs.scenario_validation(spark, tables).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["anchor", "frame", "horizon", "repeated", "series", "shares", "values"])


def test_strict_mode_stops_on_an_invalid_scenario(spark):
    tables = write_tables(spark, scenarios=[scenario(), scenario(scenario_id=2, gdp_anchor_value=-1.0)])
    with pytest.raises(ScenarioValidationError):
        assert_all_valid(jobs.scenario_validation(spark, tables))


def test_inflation_factors_grow_after_the_anchor_year(spark):
    sc = scenario(
        revenue_enabled=True,
        revenue_mode="level",
        revenue_anchor_year=2020,
        revenue_anchor_amount=1000.0,
        revenue_index=" PCE ",
    )
    sched = [{"scenario_id": 1, "series": "pce", "year": 2025, "value": 2.0}]
    tables = write_tables(spark, scenarios=[sc], schedules=sched)
    got = dict(_rows(jobs.inflation_factors(spark, tables), "year", "factor"))
    assert got == pytest.approx({2025: 1.02, 2026: 1.0404})


def test_absolute_other_interest_applies_only_in_listed_years(spark):
    sc = scenario(anchor_date=d(2026, 1, 1), horizon_months=24, deficits_frame="CY", other_frame="cy")
    sched = [
        {"scenario_id": 1, "series": "other_level", "year": 2026, "value": 6000.0},
        {"scenario_id": 1, "series": "gdp_growth", "year": 2026, "value": 4.0},
    ]
    tables = write_tables(spark, scenarios=[sc], schedules=sched)
    rows = jobs.other_interest_monthly(spark, tables).collect()
    y2026 = [r for r in rows if r["year_key"] == 2026]
    y2027 = [r for r in rows if r["year_key"] == 2027]
    assert sum(r["other_interest"] for r in y2026) == pytest.approx(6000.0)
    assert {r["mode"] for r in y2026} == {"ABS"}
    assert {(r["mode"], r["other_interest"]) for r in y2027} == {("PCT", 0.0)}


def test_share_fit_recovers_known_shares(spark):
    x = [(1, 2, 3), (2, 1, 1), (3, 5, 2), (4, 3, 6)]
    y = [1.85, 1.25, 4.2, 3.55]
    matrix = spark.createDataFrame(
        [Row(scenario_id=1, date=dt.date(2020, i + 1, 1), y=y[i], x_short=float(a), x_nb=float(b), x_tips=float(c))
         for i, (a, b, c) in enumerate(x)]
    )
    fit = calibration.fit_issuance_shares(matrix).collect()[0]
    assert (fit["share_short"], fit["share_nb"], fit["share_tips"]) == pytest.approx((0.25, 0.65, 0.10), abs=1e-9)
    assert fit["objective_rss"] == pytest.approx(0.0, abs=1e-12)
    assert fit["window_months"] == 4


def test_share_fit_is_no_worse_than_a_grid_search(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, size=(30, 3))
    y = x @ np.array([0.7, 0.2, 0.1]) + rng.normal(0, 0.5, 30)
    matrix = spark.createDataFrame(
        [Row(scenario_id=1, date=dt.date(2000 + i // 12, i % 12 + 1, 1), y=float(y[i]),
             x_short=float(x[i, 0]), x_nb=float(x[i, 1]), x_tips=float(x[i, 2])) for i in range(30)]
    )
    fit = calibration.fit_issuance_shares(matrix).collect()[0]
    c = np.abs(y).max()
    best = np.inf
    for s1 in np.arange(0.05, 0.6001, 0.005):
        for s3 in np.arange(0.0, 0.2001, 0.005):
            s2 = 1 - s1 - s3
            if 0.05 <= s2 <= 0.85:
                best = min(best, float((((y - x @ np.array([s1, s2, s3])) / c) ** 2).sum()))
    assert fit["objective_rss"] <= best + 1e-12
    assert 0.05 <= fit["share_short"] <= 0.60 and 0 <= fit["share_tips"] <= 0.20
    assert fit["share_short"] + fit["share_nb"] + fit["share_tips"] == pytest.approx(1.0)


def test_reading_a_table_without_a_required_column_fails(spark, tmp_path):
    path = tmp_path / "expense_lines.parquet"
    spark.createDataFrame([Row(portfolio_id=1, record_date=dt.date(2020, 1, 31))]).write.parquet(str(path))
    with pytest.raises(MissingColumnsError):
        read_table(spark, str(tmp_path), "expense_lines")
