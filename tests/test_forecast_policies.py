"""The forecast under resolved policies agrees with the constant-policy roll-forward where they coincide."""

import os

import pytest
from pyspark.sql import functions as F

from debtcast.plans import jobs
from tests.frames import diff
from tests.tables import d, scenario, write_tables
from tests.test_scenario_forecast import CLASSES, RATES, SHARES, holding, line, schedule


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_constant_policies_lead_to_the_constant_roll_forward(spark):
    """On made-up tables, since few real scenarios have neither a fit nor a transition."""
    folder = write_tables(
        spark, scenarios=[scenario(scenario_id=i, horizon_months=20, transition_enabled=False, **RATES, **SHARES) for i in (1, 2)],
        schedules=schedule(2, "deficit_pct", y2025=2.0) + schedule(2, "gdp_growth", y2025=3.0),
        expense_lines=[line(9, month=d(2025, 1, 31))], securities_outstanding=[holding(kind, kind, amount) for kind, amount in CLASSES.items()],
    )
    base = jobs.debt_roll_forward(spark, folder)
    full = jobs.interest_forecast(spark, folder).select(*base.columns).toPandas()
    assert len(full) == 40 and diff(full, base.toPandas()) is None


def test_every_scenario_is_forecast_or_skipped_for_a_reason(spark, tables):
    traced = {r[0] for r in jobs.interest_forecast(spark, tables).select("scenario_id").distinct().collect()}
    policy = jobs.policy_resolution(spark, tables).collect()
    assert traced == {r.scenario_id for r in policy if r.skip_reason is None}
    assert len(policy) == spark.read.parquet(os.path.join(tables, "scenarios.parquet")).count()


def test_checklist_has_every_check_for_every_scenario(spark, tables):
    checklist = jobs.acceptance_checklist(spark, tables)
    per = checklist.groupBy("scenario_id").agg(F.count_distinct("check").alias("n")).collect()
    assert per and all(r["n"] == 7 for r in per)
    assert checklist.where(F.col("passed").isNull()).count() == 0
