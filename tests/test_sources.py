"""Readers and writers of raw exports and assumption records."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from debtcast.operators import interest_ledger, securities
from debtcast.sources import assumption_records, exports
from debtcast.sources.tables import MissingColumnsError, read_table
from tests.frames import diff


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_assumption_records_round_trip(spark, data_root, tables, tmp_path):
    src = os.path.join(data_root, tables)
    scenarios = read_table(spark, src, "scenarios")
    schedules = read_table(spark, src, "schedules")
    path = assumption_records.write_assumption_records(scenarios, schedules, str(tmp_path / "records"))
    back_scen, back_sched = assumption_records.read_assumption_records(spark, path)
    assert diff(back_scen.toPandas(), scenarios.toPandas()) is None
    assert diff(back_sched.toPandas(), schedules.toPandas()) is None


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return str(path)


def test_interest_export_selects_columns_by_header(spark, tmp_path):
    # Made-up export rows for the test, with the headers in an unusual order.
    text = (
        "Current Month Expense Amount,Record Date,Expense Type Description,Expense Category Description,"
        "Expense Group Description,Extra\n"
        "1500000.00,2024-01-31,Treasury Bills,INTEREST EXPENSE ON PUBLIC ISSUES,ACCRUED INTEREST EXPENSE,x\n"
        "N/A,2024-02-29,Treasury Notes,INTEREST EXPENSE ON PUBLIC ISSUES,,y\n"
    )
    df = exports.read_interest_export(spark, _write(tmp_path / "interest.csv", text))
    rows = df.orderBy("record_date").collect()
    assert df.columns == ["record_date", "expense_category", "expense_group", "expense_type", "amount"]
    assert [(str(r["record_date"]), r["expense_type"], r["amount"]) for r in rows] == [
        ("2024-01-31", "Treasury Bills", "1500000.00"),
        ("2024-02-29", "Treasury Notes", "N/A"),
    ]


def test_interest_export_without_a_required_header_fails(spark, tmp_path):
    text = "Record Date,Expense Type Description,Current Month Expense Amount\n2024-01-31,Bills,1\n"
    with pytest.raises(MissingColumnsError):
        exports.read_interest_export(spark, _write(tmp_path / "interest.csv", text))


def test_securities_export_without_identifier_column(spark, tmp_path):
    # Made-up snapshot rows for the test.
    text = (
        "Record Date,Security Type Description,Security Class 1 Description,Outstanding Amount (in Millions)\n"
        "2024-01-31,Marketable,Bills Maturity Value,1234.5\n"
    )
    df = exports.read_securities_export(spark, _write(tmp_path / "mspd.csv", text))
    r = df.collect()[0]
    assert r["security_id"] is None and r["outstanding"] == "1234.5" and str(r["record_date"]) == "2024-01-31"


def test_monthly_rates_truncate_to_month_and_flag_non_finite(spark, tmp_path):
    text = "date,short,nb,tips\n2025-01-31,0.04,0.035,-0.01\n2025-02-28,NaN,0.035,0.01\n"
    rows = exports.read_monthly_rates(spark, _write(tmp_path / "rates.csv", text)).orderBy("date").collect()
    assert [(str(r["date"]), r["valid"]) for r in rows] == [("2025-01-01", True), ("2025-02-01", False)]


def test_latest_export_prefers_csv_then_newest(spark, tmp_path):
    old = _write(tmp_path / "a.csv", "x\n1\n")
    time.sleep(1.1)
    _write(tmp_path / "b.xlsx", "not csv")
    time.sleep(1.1)
    new = _write(tmp_path / "c.csv", "x\n2\n")
    os.utime(old, (1, 1))
    assert exports.latest_export(spark, str(tmp_path / "*")).endswith("c.csv")
    with pytest.raises(FileNotFoundError):
        exports.latest_export(spark, str(tmp_path / "none-*.csv"))
    assert new


ARRIVED = dt.datetime(2024, 2, 5)


def test_interest_export_becomes_monthly_interest(spark, tmp_path):
    # Made-up export rows: a repeated line, another category and an unreadable amount.
    head = "Record Date,Expense Category Description,Expense Group Description,Expense Type Description,Current Month Expense Amount\n"
    public = "INTEREST EXPENSE ON PUBLIC ISSUES,ACCRUED INTEREST EXPENSE"
    text = head + (
        f"2024-01-31,{public},Treasury Bills,1500000.00\n"
        f"2024-01-31,{public},Treasury Bills,1500000.00\n"
        f"2024-01-31,{public},Treasury Bills,500000\n"
        f"1/31/2024,{public},Treasury Notes,N/A\n"
        "2024-01-31,OTHER INTEREST,X,Treasury Bills,900000\n"
    )
    export = exports.read_interest_export(spark, _write(tmp_path / "interest.csv", text))
    lines = interest_ledger.clean_interest_lines(exports.delivered(export, 7, ARRIVED))
    rows = interest_ledger.monthly_interest_by_category(lines).collect()
    assert {(r["portfolio_id"], str(r["date"]), r["category"], r["interest"]) for r in rows} == {
        (7, "2024-01-01", "SHORT", 2.0),
        (7, "2024-01-01", "NB", 0.0),
    }


@pytest.mark.parametrize("identified,short", [(True, 30.0), (False, 60.0)])
def test_securities_export_becomes_bucket_stocks(spark, tmp_path, identified, short):
    # Made-up snapshot rows; with ids, the second bill row restates the first.
    head = "Record Date,Security Type Description,Security Class 1 Description,Outstanding Amount (in Millions)"
    rows = ["Bills Maturity Value,10", "Bills Maturity Value,20", "Bills Maturity Value,30", "Notes,5", "Total Notes,5"]
    if identified:
        head += ",Security Class 2 Description,Issue Date,Maturity Date"
        ends = ["A1,2024-01-02,2024-06-30", "A1,2024-01-03,2024-06-30", "A1,2024-01-04,2024-06-30", "B1,,", "B2,,"]
        rows = [f"{r},{e}" for r, e in zip(rows, ends)]
    text = "\n".join([head, *(f"2024-01-31,Marketable,{r}" for r in rows)]) + "\n"
    export = exports.delivered(exports.read_securities_export(spark, _write(tmp_path / "holdings.csv", text)), 7, ARRIVED)
    stock = securities.outstanding_by_bucket(securities.securities_detail(export, identified)).collect()
    assert [(r["stock_short"], r["stock_nb"], r["stock_tips"]) for r in stock] == [(short, 5.0, 0.0)]


def test_replaced_holdings_list_surplus_copies(spark):
    # Made-up holdings: the kept row was delivered three times, an older one twice.
    row = "7L portfolio_id, date'2024-01-31' record_date, 'Marketable' security_type, 'Notes' security_class, 'A' security_id"
    ends = "date'2030-01-01' maturity_date, timestamp'2024-02-05' received_at"
    kept = spark.range(3).selectExpr(*row.split(", "), "date'2024-01-03' issue_date", "'20' outstanding", *ends.split(", "))
    older = spark.range(2).selectExpr(*row.split(", "), "date'2024-01-02' issue_date", "'10' outstanding", *ends.split(", "))
    dropped = securities.dedup_dropped(kept.union(older)).collect()
    assert sorted((r["outstanding"], r["kept_outstanding"]) for r in dropped) == [(10.0, 20.0)] * 2 + [(20.0, 20.0)] * 2
    reasons = securities.securities_quarantine(kept.union(older))
    assert sorted(r["outstanding"] for r in reasons.collect()) == ["10", "10", "20", "20"]
