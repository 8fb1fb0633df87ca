"""The forecast from one row per scenario: sources, skip reasons and months worked by hand, shocks and backtests.

All ledgers and assumptions here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from debtcast.operators import as_known, interest_ledger, securities
from debtcast.plans import forecast, jobs
from debtcast.sources.tables import read_table
from tests.frames import diff
from tests.tables import d, scenario, write_tables

RATES = {"rate_short": 0.012, "rate_nb": 0.024, "rate_tips": 0.036}
SHARES = {"share_short": 0.3, "share_nb": 0.6, "share_tips": 0.1}
CLASSES = {"Bills Maturity Value": 100.0, "Notes": 300.0, "Inflation-Protected Securities": 100.0}


def line(amount: float, portfolio: int = 7, month: dt.date = d(2024, 12, 31), received: dt.datetime = dt.datetime(2025, 1, 1)) -> dict:
    return {
        "portfolio_id": portfolio, "record_date": month, "expense_category": "INTEREST EXPENSE ON PUBLIC ISSUES", "expense_type": "Treasury Notes",
        "amount": f"{amount * 1e6:.2f}", "received_at": received, "batch_date": month,
    }


def holding(security: str, kind: str, amount: float, date: dt.date = d(2025, 1, 31), portfolio: int = 7, received: dt.datetime = dt.datetime(2025, 2, 1)) -> dict:
    return {
        "portfolio_id": portfolio, "record_date": date, "security_type": "Marketable", "security_class": kind, "security_id": security,
        "outstanding": str(amount), "received_at": received,
    }


def schedule(scenario_id: int, series: str, **values: float) -> list[dict]:
    return [{"scenario_id": scenario_id, "series": series, "year": int(year[1:]), "value": value} for year, value in values.items()]


@pytest.fixture(scope="module")
def tables(spark):
    """One scenario per source of rates and shares, and one per reason to skip. The rescale factor is 1 at the constant rates."""
    steady = RATES | SHARES
    interest = sum(SHARES[f"share_{b}"] * RATES[f"rate_{b}"] for b in ("short", "nb", "tips")) * 500
    scenarios = [
        scenario(scenario_id=1, horizon_months=12, transition_enabled=False, **steady),
        scenario(scenario_id=2, horizon_months=12, transition_months=4, coupon_nb=0.05, **steady),
        scenario(scenario_id=3, horizon_months=3, transition_enabled=False, **steady),
        scenario(scenario_id=4, horizon_months=4, **steady),
        scenario(scenario_id=5, **steady), scenario(scenario_id=6, **steady), scenario(scenario_id=7, **SHARES), scenario(scenario_id=8, **RATES),
        scenario(scenario_id=9, **steady), scenario(scenario_id=10, portfolio_id=8, **steady), scenario(scenario_id=11, horizon_months=0, **steady),
    ]
    schedules = [
        *schedule(1, " RATE_SHORT", y2025=0.01), *schedule(1, "rate_nb", y2026=0.02, y2028=0.03), *schedule(1, "rate_tips", y2024=0.04),
        *schedule(1, "deficit_pct", y2025=1.2), *schedule(1, "gdp_growth", y2025=10.0), *schedule(5, "rate_nb", y2025=0.02),
    ]
    path = {1: 0.01, 2: 0.02, 3: -0.03}
    paths = [{"scenario_id": 3, "rate_date": d(2025, m, 5), "short": r, "nb": r, "tips": r} for m, r in path.items()]
    paths += [{"scenario_id": 6, "rate_date": d(2025, m), "short": 0.01, "nb": 0.01, "tips": 0.01} for m in range(1, 12)]
    segments = [(4, d(2025, 3, 9), (1.0, 0.0, 0.0), 2), (4, d(2025, 3), (0.0, 1.0, 0.0), 1), (4, d(2025, 2), (0.5, 0.0, 0.5), 3), (9, d(2025, 1), (0.5, 0.1, 0.1), 1)]
    return write_tables(
        spark, scenarios=scenarios, schedules=schedules, rate_paths=paths, expense_lines=[line(interest, month=d(2025, 1, 31), received=dt.datetime(2025, 1, 2))],
        share_segments=[dict(zip(("short", "nb", "tips"), shares)) | {"scenario_id": i, "segment_start": start, "input_order": n} for i, start, shares, n in segments],
        securities_outstanding=[holding(kind, kind, amount) for kind, amount in CLASSES.items()],
    )


def test_every_source_and_every_reason_to_skip(spark, tables):
    found = {r.scenario_id: tuple(r)[1:] for r in jobs.policy_resolution(spark, tables).collect()}
    assert found == {
        1: ("fiscal", "fixed", "constant", None), 2: ("constant", "transition", "constant", None), 3: ("path", "fixed", "constant", None), 4: ("constant", "segments", None, None),
        5: ("fiscal", "transition", "constant", "rates"), 6: ("path", "transition", "constant", "rates"), 7: (None, "transition", "constant", "rates"),
        8: ("constant", None, None, "shares"), 9: ("constant", "segments", None, "shares"), 10: ("constant", "transition", "constant", "stock"), 11: (None, None, None, "invalid"),
    }


def rolled(rates, shares, deficits, scale=1.0):
    """Opening stocks of each month, and after the last, by the rules of the roll-forward."""
    stocks, out = [amount * scale for amount in CLASSES.values()], []
    for rate, share, deficit in zip(rates, shares, deficits):
        out.append(stocks)
        redeemed = [stocks[0], stocks[1] * 0.01, stocks[2] * 0.01]
        need = deficit + sum(s * r / 12 for s, r in zip(stocks, rate)) + sum(redeemed)
        stocks = [s - gone + part * need for s, gone, part in zip(stocks, redeemed, share)]
    return out


def test_months_of_every_source(spark, tables):
    constant, target, mix = tuple(RATES.values()), tuple(SHARES.values()), (0.2, 0.6, 0.2)
    # January to September 2025 fall in fiscal year 2025. Rates before a schedule are its first, after it its last, and so are those in a gap.
    fiscal = [(0.01, 0.02, 0.04)] * 12
    # Fiscal GDP is 100, and 110 the year after.
    deficits = [1.2 / 100 * 100 / 12] * 9 + [1.2 / 100 * 110 / 12] * 3
    moving = [tuple((1 - min(m / 4, 1)) * a + min(m / 4, 1) * b for a, b in zip(mix, target)) for m in range(12)]
    expected = {
        1: rolled(fiscal, [target] * 12, deficits),
        2: rolled([(0.012, 0.05, 0.036)] * 12, moving, [0] * 12),
        3: rolled([(r,) * 3 for r in (0.01, 0.02, -0.03)], [target] * 3, [0] * 3),
        # Months before the first segment take it; of segments that start in one month the later one holds.
        4: rolled([constant] * 4, [(0.5, 0, 0.5), (0.5, 0, 0.5), (1, 0, 0), (1, 0, 0)], [0] * 4),
    }
    rows = jobs.interest_forecast(spark, tables).orderBy("scenario_id", "date").collect()
    for scenario_id, stocks in expected.items():
        found = [(r.stock_short, r.stock_nb, r.stock_tips) for r in rows if r.scenario_id == scenario_id]
        assert found == [pytest.approx(s, rel=1e-9) for s in stocks]
    assert {r.scenario_id for r in rows} == set(expected)
    for now, after in zip(rows, rows[1:]):
        if now.scenario_id == after.scenario_id:
            total = now.stock_short + now.stock_nb + now.stock_tips + (now.primary_deficit_adj or 0) + now.interest_total + now.other_interest
            assert after.stock_short + after.stock_nb + after.stock_tips == pytest.approx(total, rel=1e-9)


def test_a_shock_changes_the_first_month_by_its_share_of_the_stock(spark, tables):
    shocked = jobs.rate_shock_sensitivity(spark, tables).where("scenario_id = 3").collect()
    base = sum(r.interest_total for r in jobs.interest_forecast(spark, tables).where("scenario_id = 3").collect())
    for r in shocked:
        rates = [(rate + r.shock_bp / 10_000,) * 3 for rate in (0.01, 0.02, -0.03)]
        paid = sum(sum(s) * rate[0] / 12 for s, rate in zip(rolled(rates, [tuple(SHARES.values())] * 3, [0] * 3), rates))
        assert (r.interest_base, r.interest_shocked, r.extra_interest) == pytest.approx((base, paid, paid - base))
        assert r.extra_pct_gdp == pytest.approx((paid - base) / 100)
    assert sorted(r.shock_bp for r in shocked) == [-100, 100]
    one_month = write_tables(
        spark, scenarios=[scenario(horizon_months=1, **RATES, **SHARES)], expense_lines=[line(1, month=d(2025, 1, 31))],
        securities_outstanding=[holding(kind, kind, amount) for kind, amount in CLASSES.items()],
    )
    total = jobs.interest_forecast(spark, one_month).selectExpr("stock_short + stock_nb + stock_tips").first()[0]
    assert sorted(r.extra_interest for r in jobs.rate_shock_sensitivity(spark, one_month).collect()) == pytest.approx([-total * 0.01 / 12, total * 0.01 / 12])


def test_a_long_horizon_is_carried_in_spans(spark):
    months = 2 * 48 + 5
    folder = write_tables(
        spark, scenarios=[scenario(horizon_months=months, transition_enabled=False, **RATES, **SHARES)], expense_lines=[line(7.8, month=d(2025, 1, 31))],
        securities_outstanding=[holding(kind, kind, amount) for kind, amount in CLASSES.items()],
    )
    rows = jobs.interest_forecast(spark, folder).orderBy("date").collect()
    scale = 7.8 / (500 * sum(SHARES[f"share_{b}"] * RATES[f"rate_{b}"] for b in ("short", "nb", "tips")))
    expected = rolled([tuple(RATES.values())] * months, [tuple(SHARES.values())] * months, [0] * months, scale)
    assert [(r.stock_short, r.stock_nb, r.stock_tips) for r in rows] == [pytest.approx(s, rel=1e-9) for s in expected]


def test_rows_that_arrive_later_change_what_was_posted_but_no_forecast(spark):
    scenarios = [scenario(horizon_months=2, anchor_date=d(2025, 3, 9), **RATES, **SHARES)]
    before = dt.datetime(2025, 2, 28, 23, 59)
    lines = [line(7, month=d(2025, 1, 31), received=before), line(5, month=d(2025, 3, 31), received=dt.datetime(2025, 4, 9))]
    holdings = [holding(kind, kind, amount, received=before) for kind, amount in CLASSES.items()]
    first = jobs.forecast_backtest(spark, write_tables(spark, scenarios=scenarios, expense_lines=lines, securities_outstanding=holdings)).collect()
    at_cutoff = dt.datetime(2025, 3, 1)
    lines += [line(2, month=d(2025, 3, 31), received=at_cutoff), line(9, month=d(2025, 1, 31), received=at_cutoff)]
    holdings += [holding("Notes", "Notes", 900.0, received=at_cutoff), holding("new", "Notes", 50.0, date=d(2025, 2, 28), received=at_cutoff)]
    later = jobs.forecast_backtest(spark, write_tables(spark, scenarios=scenarios, expense_lines=lines, securities_outstanding=holdings)).collect()
    assert [(r.date, r.lead, r.posted) for r in first] == [(d(2025, 3), 0, 5.0)]
    assert [(r.date, r.lead, r.posted) for r in later] == [(d(2025, 3), 0, 7.0)]
    assert later[0].forecast == first[0].forecast
    assert later[0].pct_error == pytest.approx((first[0].forecast - 7) / 7)


@pytest.mark.parametrize("cutoff", ["2012-02-01", "2018-10-01", "2024-01-01"])
def test_known_histories_equal_cleaning_what_had_arrived(spark, data_root, cutoff):
    folder = os.path.join(data_root, "odd")
    raw_lines, raw_holdings = (read_table(spark, folder, name) for name in ("expense_lines", "securities_outstanding"))
    cutoffs = raw_lines.select("portfolio_id").distinct().select("portfolio_id", F.col("portfolio_id").alias("scenario_id"), F.lit(cutoff).cast("date").alias("cutoff"))
    arrived = F.col("received_at") < F.lit(f"{cutoff} 00:00:00").cast("timestamp")
    interest = as_known.interest_known(as_known.interest_by_arrival(interest_ledger.clean_interest_lines(raw_lines)), cutoffs)
    cleaned = interest_ledger.monthly_interest_by_category(interest_ledger.clean_interest_lines(raw_lines.where(arrived)))
    assert diff(interest.toPandas(), cleaned.select(*interest.columns).toPandas(), rel=1e-7) is None
    stocks = as_known.stocks_known(as_known.stocks_by_arrival(raw_holdings), cutoffs)
    cleaned = securities.outstanding_by_bucket(securities.securities_detail(raw_holdings.where(arrived))).toPandas()
    assert len(cleaned) and diff(stocks.toPandas(), cleaned, rel=1e-7) is None


def test_flows_of_a_holding_that_vanishes_and_returns(spark):
    january, february, march, april = (d(2025, m, 28) for m in (1, 2, 3, 4))
    held = {"stays": {january: 10, february: 12, march: 12, april: 12}, "returns": {january: 5, march: 6, april: 6}, "matures": {january: 3, february: 3}, "new": {march: 8, april: 7}}
    rows = [holding(name, "Notes", amount, date) for name, dates in held.items() for date, amount in dates.items()]
    # Bills that are gone leave one last row, in which they are redeemed.
    rows.append(holding("bill", "Bills Maturity Value", 4, march))
    found = jobs.observed_debt_flows(spark, write_tables(spark, securities_outstanding=rows)).orderBy("bucket", "record_date").collect()
    names = ("opening", "issued", "returned", "redeemed", "missing", "revalued", "closing", "decay")
    assert [(r.bucket, r.record_date, *[r[name] for name in names]) for r in found] == [
        ("NB", february, 18, 0, 0, 0, 5, 2, 15, 0), ("NB", march, 15, 8, 6, 3, 0, 0, 26, 0.2), ("NB", april, 26, 0, 0, 0, 0, -1, 25, 0),
        ("SHORT", march, 0, 4, 0, 0, 0, 0, 4, None), ("SHORT", april, 4, 0, 0, 4, 0, 0, 0, 1),
    ]


def test_traces_are_written_once_and_skipped_scenarios_reported(spark, tables, tmp_path):
    for constant, job in ((False, jobs.interest_forecast), (True, jobs.debt_roll_forward)):
        out = str(tmp_path / str(constant))
        forecast.run_forecast(spark, tables, out, constant)
        paths = forecast.run_forecast(spark, tables, out, constant)
        expected = job(spark, tables)
        assert diff(forecast.read_trace(spark, paths["trace"]).select(*expected.columns).toPandas(), expected.toPandas()) is None
        skipped = {r.scenario_id for r in spark.read.parquet(paths["skipped"]).collect()}
        assert skipped | {r.scenario_id for r in expected.select("scenario_id").distinct().collect()} == set(range(1, 12))
