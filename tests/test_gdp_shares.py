"""Interest as a share of GDP over history and forecast, on made-up tables."""

import os

import pytest

from debtcast.plans import jobs
from tests.tables import d, scenario, write_tables
from tests.test_scenario_forecast import CLASSES, RATES, SHARES, holding, line, schedule


def test_gdp_reaches_back_over_history(spark):
    """Growth of 25 per cent, none at all, and -100 per cent, which leaves earlier years without a GDP."""
    folder = write_tables(
        spark, scenarios=[scenario(scenario_id=i, **RATES, **SHARES) for i in (1, 2, 3)],
        schedules=schedule(1, "gdp_growth", y2025=25.0) + schedule(3, "gdp_growth", y2025=-100.0),
        expense_lines=[line(40, month=d(2022, 11, 30)), line(32, month=d(2023, 12, 31)), line(9, month=d(2025, 1, 31))], securities_outstanding=[holding(kind, kind, amount) for kind, amount in CLASSES.items()],
    )
    rows = {(r.scenario_id, r.year): r for r in jobs.interest_gdp_share_series(spark, folder).where("frame = 'FY'").collect()}
    assert [rows[1, year].gdp for year in (2023, 2024, 2025, 2026)] == pytest.approx([64, 80, 100, 125])
    assert [rows[2, year].gdp for year in (2023, 2024, 2025, 2026)] == [100] * 4
    assert [rows[3, year].gdp for year in (2023, 2024, 2025)] == [None, None, 100]
    assert (rows[1, 2023].historical_trn, rows[1, 2023].historical_share) == pytest.approx((40 / 1e6, 40 / 64))
    assert rows[3, 2024].historical_share is None and rows[3, 2024].historical_trn == pytest.approx(32 / 1e6)


def test_gdp_equals_that_of_the_annual_breakdown(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    series = {(r.scenario_id, r.frame, r.year): r.gdp for r in jobs.interest_gdp_share_series(spark, folder).collect()}
    given = [r for r in jobs.breakdown_annual(spark, folder).collect() if r.gdp is not None]
    assert given and all(series[r.scenario_id, r.frame, r.year] == pytest.approx(r.gdp) for r in given)
