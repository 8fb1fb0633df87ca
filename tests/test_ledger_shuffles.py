"""What the ledger jobs keep of a row while they group: wide texts and second copies of columns cost memory and disk."""

from debtcast.operators import interest_ledger, securities
from debtcast.sources.tables import SCHEMAS
from debtcast.streaming import ledger_streams
from tests.tables import d


def aggregates(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate [" in line]


def test_quality_counts_group_without_memo_texts(spark):
    counts = interest_ledger.interest_ledger_quality(spark.createDataFrame([], SCHEMAS["expense_lines"]))
    assert aggregates(counts) and not any("memo" in line for line in aggregates(counts))


def test_restatements_carry_each_column_once(spark):
    current = securities.restatement_upsert(spark.createDataFrame([], SCHEMAS["securities_outstanding"]))
    assert [line.count("maturity_date#") for line in aggregates(current)] == [1]


def test_cleaned_holdings_carry_each_column_once(spark):
    detail = securities.securities_detail(spark.createDataFrame([], SCHEMAS["securities_outstanding"]))
    assert [line.count("maturity_date#") for line in aggregates(detail)] == [2]  # whether it is null, and its value


def test_the_holdings_log_stores_each_column_once(spark, tmp_path):
    names = SCHEMAS["securities_outstanding"].fieldNames()
    row = {"portfolio_id": 7, "record_date": d(2024, 1, 31), "security_type": "Marketable", "security_class": "Notes", "security_id": "A", "outstanding": "5"}
    batch = spark.createDataFrame([tuple(row.get(name) for name in names)], SCHEMAS["securities_outstanding"])
    ledger_streams.merge_securities_batch(batch, 0, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "holdings")).schema["best"].dataType.names == ["pref"]
    assert [tuple(r) for r in ledger_streams.current_stocks(spark, str(tmp_path)).collect()] == [(7, d(2024, 1, 31), 0.0, 5.0, 0.0)]
