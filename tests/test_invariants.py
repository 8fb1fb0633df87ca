"""Properties that hold for every scenario and portfolio of the small table set."""

import os

import pytest
from pyspark.sql import functions as F

from debtcast.plans import forecast, jobs
from debtcast.plans.model import DebtModel


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_roll_forward_keeps_the_budget_identity(spark, tables):
    """Next month's total stock = this month's + financing need - redemptions (shares sum to 1)."""
    t = jobs.debt_roll_forward(spark, tables).toPandas().sort_values(["scenario_id", "date"])
    t["total"] = t.stock_short + t.stock_nb + t.stock_tips
    t["expected_next"] = t.total + t.gfn - t.redemptions_total
    t["next_total"] = t.groupby("scenario_id").total.shift(-1)
    pairs = t.dropna(subset=["next_total"])
    assert len(pairs) > 0
    assert ((pairs.next_total - pairs.expected_next).abs() <= 1e-6 * pairs.total.abs().clip(lower=1)).all()


def test_fiscal_and_calendar_totals_agree(spark, tables):
    fy = jobs.interest_fy_totals(spark, tables).groupBy("portfolio_id").agg(F.sum("interest").alias("a"))
    cy = jobs.interest_cy_totals(spark, tables).groupBy("portfolio_id").agg(F.sum("interest").alias("b"))
    for r in fy.join(cy, "portfolio_id", "full").collect():
        assert r["a"] == pytest.approx(r["b"], rel=1e-9, abs=1e-9)


def test_bridge_effects_add_up(spark, tables):
    for r in jobs.bridge_check(spark, tables).where(F.col("sum_effects").isNotNull()).collect():
        assert r["passed"], r


def test_results_do_not_depend_on_other_portfolios(spark, tables):
    """A portfolio's monthly interest is the same when computed from its own lines alone."""
    m = DebtModel(spark, tables)
    pid = m.expense_lines.select(F.max("portfolio_id")).first()[0]
    whole = jobs.monthly_interest_by_category(spark, tables).where(F.col("portfolio_id") == pid)
    from debtcast.operators import interest_ledger

    alone = interest_ledger.monthly_interest_by_category(
        interest_ledger.clean_interest_lines(m.expense_lines.where(F.col("portfolio_id") == pid))
    )
    assert sorted(whole.collect()) == sorted(alone.collect())


def test_forecast_run_writes_each_scenario_once_across_reruns(spark, tables, tmp_path):
    out = str(tmp_path / "run")
    paths = forecast.run_forecast(spark, tables, out)
    first = forecast.read_trace(spark, paths["trace"]).count()
    forecast.run_forecast(spark, tables, out)
    trace = forecast.read_trace(spark, paths["trace"])
    assert trace.count() == first > 0
    assert trace.groupBy("scenario_id", "date").count().where("count > 1").count() == 0


def test_share_fit_is_no_worse_than_a_grid_on_real_matrices(spark, tables):
    """On every scenario's design matrix, no point of a 0.005 grid over the feasible shares beats the fit."""
    import numpy as np

    m = DebtModel(spark, tables)
    matrix = m.matrix.toPandas()
    fits = m.fit.toPandas().set_index("scenario_id")
    assert len(fits) > 0
    s1 = np.arange(0.05, 0.6 + 1e-9, 0.005)
    s3 = np.arange(0.0, 0.2 + 1e-9, 0.005)
    g1, g3 = np.meshgrid(s1, s3)
    g2 = 1 - g1 - g3
    ok = (g2 >= 0.05 - 1e-12) & (g2 <= 0.85 + 1e-12)
    shares = np.stack([g1[ok], g2[ok], g3[ok]])
    for sid, rows in matrix.groupby("scenario_id"):
        x = rows[["x_short", "x_nb", "x_tips"]].to_numpy()
        y = rows["y"].to_numpy()
        c = np.abs(y).max() or 1.0
        grid_best = (((y[:, None] - x @ shares) / c) ** 2).sum(axis=0).min()
        got = fits.loc[sid, "objective_rss"]
        assert got <= grid_best * (1 + 1e-9) + 1e-12, (sid, got, grid_best)
        total = fits.loc[sid, ["share_short", "share_nb", "share_tips"]].sum()
        assert abs(total - 1) <= 1e-9
