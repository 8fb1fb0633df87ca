"""The current securities table is the same before and after compaction, also when one stops halfway. Deliveries are made up for the tests."""

import datetime as dt

import pytest

from debtcast.sources.tables import SECURITIES_OUTSTANDING
from debtcast.streaming import ledger_streams
from tests.test_scenario_forecast import holding


def delivery(spark, number: int, *rows: tuple):
    """Rows (security, amount, hours by which the row was received before or after noon of the delivery's day)."""
    made = [holding(name, "Notes", amount, received=dt.datetime(2025, 2, 1 + number, 12) + dt.timedelta(hours=hours)) for name, amount, hours in rows]
    return spark.createDataFrame([tuple(r.get(name) for name in SECURITIES_OUTSTANDING.fieldNames()) for r in made], SECURITIES_OUTSTANDING)


def current(spark, table):
    return {r.security_id: float(r.outstanding) for r in ledger_streams.current_securities(spark, table).collect()}


def test_results_are_equal_before_and_after_compaction(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "securities")
    ledger_streams.merge_restatement_batch(delivery(spark, 0, ("A", 1, 0), ("B", 2, 0)), 0, table)
    ledger_streams.merge_restatement_batch(delivery(spark, 1, ("A", 3, 0), ("C", 4, 0)), 1, table)
    assert current(spark, table) == {"A": 3, "B": 2, "C": 4}

    # The pointer is written last: a stop before it leaves an unfinished base that nobody reads.
    with monkeypatch.context() as m:
        m.setattr(type(spark), "range", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger_streams.compact_securities(spark, table, 1)
    assert ledger_streams._compacted_up_to(spark, table) == -1
    assert current(spark, table) == {"A": 3, "B": 2, "C": 4}

    ledger_streams.compact_securities(spark, table, 1)
    ledger_streams.compact_securities(spark, table, 1)
    assert ledger_streams._compacted_up_to(spark, table) == 1
    assert current(spark, table) == {"A": 3, "B": 2, "C": 4}
    # An older row that arrives after the compaction never replaces a newer one.
    ledger_streams.merge_restatement_batch(delivery(spark, 2, ("A", 9, -72), ("B", 5, 0)), 2, table)
    assert current(spark, table) == {"A": 3, "B": 5, "C": 4}
