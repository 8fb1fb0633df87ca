"""Writers: every published table reads back with the rows and layout it was written with."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from debtcast.plans import jobs, publish
from debtcast.plans.model import DebtModel
from debtcast.session import shared_scratch
from tests.frames import diff
from tests.tables import d, scenario, write_tables
from tests.test_scenario_forecast import holding, line


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_interest_ledger_round_trip_and_quarantine(spark, tables, tmp_path):
    paths = publish.publish_interest_ledger(spark, tables, str(tmp_path))
    back = spark.read.parquet(paths["lines"])
    want = jobs.interest_ledger_ingest(spark, tables)
    assert diff(back.select(*want.columns).toPandas(), want.toPandas()) is None
    assert os.path.isdir(os.path.join(paths["lines"], f"fiscal_year={want.first()['fiscal_year']}"))
    raw = spark.read.parquet(os.path.join(tables, "expense_lines.parquet")).count()
    quarantined = spark.read.parquet(paths["quarantine"])
    kept_rows = want.count()
    stood_for = quarantined.where(F.col("reason") != "bad_amount").agg(F.sum("copies")).first()[0]
    # every raw row is either a kept line or quarantined once; bad amounts are kept and flagged
    assert kept_rows + stood_for == raw


def test_securities_round_trip_and_quarantine(spark, tables, tmp_path):
    paths = publish.publish_securities(spark, tables, str(tmp_path))
    back = spark.read.parquet(paths["detail"]).drop("record_year")
    want = jobs.securities_snapshot_ingest(spark, tables)
    assert diff(back.select(*want.columns).toPandas(), want.toPandas()) is None
    raw = spark.read.parquet(os.path.join(tables, "securities_outstanding.parquet")).count()
    assert want.count() + spark.read.parquet(paths["quarantine"]).count() == raw


def test_assumption_records_one_json_per_scenario(spark, tables, tmp_path):
    paths = publish.publish_assumptions(spark, tables, str(tmp_path))
    records = [json.loads(line) for f in glob.glob(os.path.join(paths["assumptions"], "*.json")) for line in open(f)]
    norm = jobs.scenario_normalize(spark, tables)
    assert sorted(r["scenario_id"] for r in records) == sorted(r["scenario_id"] for r in norm.collect())
    sched = spark.read.parquet(paths["schedules"])
    assert sched.where(F.col("series") != F.lower(F.trim("series"))).count() == 0
    assert sched.count() == sched.distinct().count()


def test_report_exports_read_back_equal_and_replace_the_set_before(spark, tables, monkeypatch):
    out = os.path.join(shared_scratch(spark), "report-exports")
    rows = {r["table"]: r for r in jobs.report_exports(spark, tables).collect()}
    first = publish.current_reports(spark, out)
    exports = publish.export_tables(DebtModel(spark, tables))
    assert set(os.listdir(first)) == set(rows) == set(exports)
    for name, step in {"securities_snapshot_ingest": "Aggregate", "rates_preview": "filter", "issuance_preview": "filter"}.items():
        # Several tables need these rows, so each is read from where it was stored, not worked out again.
        assert step not in exports[name][0]._jdf.queryExecution().optimizedPlan().toString(), name
    for name, (df, fmt, layout) in exports.items():
        back = publish.read_export(spark, first, name, fmt, df.schema)
        assert (rows[name]["format"], rows[name]["partition_by"], rows[name]["rows"]) == (fmt, layout, df.count())
        if fmt != "json":
            assert diff(back.select(*df.columns).toPandas(), df.toPandas()) is None, name
    assert glob.glob(os.path.join(first, "annual_interest_report", "frame=*"))

    # A run that stops before its end leaves the finished set in place.
    with monkeypatch.context() as m:
        m.setattr(publish, "write_json_records", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.write_report_exports(spark, {name: exports[name] for name in ("interest_fy_totals", "calibration_rescale")}, out)
    assert publish.current_reports(spark, out) == first
    second = publish.write_report_exports(spark, {"interest_fy_totals": exports["interest_fy_totals"]}, out)
    assert publish.current_reports(spark, out) == second != first
    assert os.listdir(second) == ["interest_fy_totals"]


def test_rerun_leaves_no_rows_of_an_earlier_run(spark, tmp_path):
    # Made-up holdings: the first delivery has a row without an id, the corrected one has none.
    row = "7L portfolio_id, date'2024-01-31' record_date, 'Marketable' security_type, 'Notes' security_class"
    ends = "date'2024-01-03' issue_date, date'2030-01-01' maturity_date, '20' outstanding, timestamp'2024-02-05' received_at"
    found = []
    for name, identifier in (("first", "null"), ("corrected", "A")):
        tables = str(tmp_path / name)
        cells = [*row.split(", "), f"'{identifier}' security_id", *ends.split(", ")]
        spark.range(1).selectExpr(*cells).write.parquet(os.path.join(tables, "securities_outstanding.parquet"))
        paths = publish.publish_securities(spark, tables, str(tmp_path / "out"))
        schema = "security_id string, reason string"
        found.append(spark.read.schema(schema).parquet(paths["quarantine"]).count())
    assert found == [1, 0]


def test_scenarios_without_a_usable_matrix_are_published_with_the_reason(spark, tmp_path):
    """Made-up portfolios: no month with both interest and a snapshot, an amount too large for a number, one month, and months that support a fit."""
    january, february = d(2025, 1, 31), d(2025, 2, 28)
    lines = [line(1, 1, d(2024, 12, 31)), line(1, 2, january) | {"amount": "1" + "0" * 400}, line(1, 3, january), line(1, 4, january), line(2, 4, february)]
    holdings = [holding("A", "Notes", 100.0, january, portfolio) for portfolio in (1, 2, 3, 4)] + [holding("A", "Notes", 120.0, february, 4)]
    rates = {"rate_short": 0.01, "rate_nb": 0.02, "rate_tips": 0.03}
    folder = write_tables(
        spark, scenarios=[scenario(scenario_id=10 + i, portfolio_id=i, **rates) for i in (1, 2, 3, 4)], expense_lines=lines, securities_outstanding=holdings
    )
    paths = publish.publish_calibration(spark, folder, str(tmp_path))
    failures = spark.read.csv(paths["failures"], header=True, schema="scenario_id long, reason string").collect()
    assert {tuple(r) for r in failures} == {(11, "no matched month"), (12, "non-finite value"), (13, "no variation in NB exposure")}
    assert [r.scenario_id for r in spark.read.json(paths["parameters"]).where("scenario_id = 14").collect()] == [14]
