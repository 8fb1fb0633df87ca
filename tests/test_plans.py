"""Plan checks: jobs stay in the JVM and never funnel rows through one partition."""

import inspect
import os

import pytest

from debtcast.plans import jobs

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("share_models", "report_exports")
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_evaluation_or_single_partition_exchange(spark, data_root, name, capsys):
    getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan, plan
    assert "SinglePartition" not in plan, plan


def test_ledger_filters_reach_the_parquet_scan(spark, data_root, capsys):
    from debtcast.plans.model import DebtModel

    m = DebtModel(spark, os.path.join(data_root, "sf0.001"), materialize=False)
    m.monthly_interest.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(expense_category,INTEREST EXPENSE ON PUBLIC ISSUES)" in plan
    assert "IsNotNull(record_date)" in plan
    m.stocks.explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(security_type)" in plan
    assert "ReadSchema: struct<portfolio_id:bigint,record_date:date,security_type:string" in plan
