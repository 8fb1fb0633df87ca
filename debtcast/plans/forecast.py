"""The forecast jobs: debt and interest of every scenario, its policies, rate shocks and backtests.

Policy resolution picks, per scenario, where its monthly rates and issuance shares come from:

* rates: a fiscal-year rate schedule, else a monthly rate path, else the three constant rates;
* share path: piecewise segments, else a transition from the opening mix to the target shares
  (unless turned off), else the fixed target;
* target shares: fitted ones where the portfolio's record supports a fit, else the constant ones.

A source that a scenario gives is never replaced by a lower one. If it is unusable, or opening
balances are missing, the scenario is skipped and reported with the reason.

The two ledgers are each read once and summed to one entry per portfolio and month; where the
session names a shared checkpoint folder, these small tables and the scenarios' rows are stored there, so that
nothing later reads the exports again.
"""

from __future__ import annotations

import os
from copy import copy
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtcast.functions.calendar import fiscal_year
from debtcast.operators import as_known, interest_ledger, rollforward, scenario_rows, securities
from debtcast.session import checkpoint_root
from debtcast.sources.sinks import new_edition, write_parquet
from debtcast.sources.tables import read_table

FLOWS = ("primary_deficit_base", "additional_revenue", "primary_deficit_adj")


def _kept(df: DataFrame) -> DataFrame:
    return df.checkpoint() if checkpoint_root(df.sparkSession) else df


class ScenarioForecast:
    """The forecast of every scenario, from assumption tables and the two monthly histories of its portfolio.

    With ``constant``, scenarios are forecast at their constant rates and shares alone.
    """

    def __init__(
        self, scenarios: DataFrame, schedules: DataFrame, rate_paths: DataFrame, share_segments: DataFrame,
        monthly_interest: DataFrame, stocks: DataFrame, constant: bool = False,
    ):
        self.scenarios = scenarios
        history = scenario_rows.portfolio_history(monthly_interest, stocks)
        self._tables = (scenarios, schedules, rate_paths, share_segments, history)
        self._constant = constant

    @cached_property
    def calibrated(self) -> DataFrame:
        return _kept(scenario_rows.calibrated_scenarios(*self._tables))

    @cached_property
    def resolved(self) -> DataFrame:
        return scenario_rows.resolved_scenarios(self.calibrated, self._constant)

    def at_constant_rates(self) -> ScenarioForecast:
        """The forecast of the same scenarios at their constant rates and shares alone."""
        other = copy(self)
        for name in ("resolved", "drivers"):
            other.__dict__.pop(name, None)
        other.calibrated, other._constant = self.calibrated, True
        return other

    def keep_drivers(self) -> ScenarioForecast:
        """Stores the monthly drivers, for callers that derive several tables from them."""
        self.drivers = _kept(self.drivers)
        return self

    @cached_property
    def drivers(self) -> DataFrame:
        return scenario_rows.monthly_drivers(self.resolved)

    def policies(self) -> DataFrame:
        """The sources that each scenario's forecast uses, and why a scenario is skipped."""
        return scenario_rows.policies(self.scenarios, self.resolved)

    def trace(self) -> DataFrame:
        """Monthly debt and interest of every scenario that is not skipped."""
        return trace(self.drivers)

    def curves(self) -> DataFrame:
        """The resolved monthly rates, before coupons, and issuance shares: scenario_id, date, rates, shares."""
        shares = F.struct(*[F.col(f"x.s_{b}").alias(b) for b in scenario_rows.B3])
        return self.drivers.select("scenario_id", F.explode("steps").alias("x")).select("scenario_id", "x.date", F.col("x.curve").alias("rates"), shares.alias("shares"))

    def rate_shocks(self, shocks: tuple[float, ...] = (-0.01, 0.01)) -> DataFrame:
        """Interest per scenario, shock and fiscal year with all annual rates moved by each of ``shocks``, beside the unmoved run.

        All runs are carried through one pass over the months. Extra interest is financed and bears interest.
        """
        runs = (0.0, *shocks)
        months = rollforward.traced(self.drivers, runs).withColumn("fiscal_year", fiscal_year(F.col("x.date")))
        paid = [rollforward.trace_columns(n, shock) for n, shock in enumerate(runs)]
        sums = [F.sum(c["interest_total"] + c["other_interest"]).alias(f"paid{n}") for n, c in enumerate(paid)]
        years = months.groupBy("scenario_id", "fiscal_year").agg(*sums, F.first(F.expr("get(gdp, fiscal_year - anchor_fy + 1)")).alias("gdp"))
        each = [F.struct(F.lit(round(shock * 10_000)).alias("shock_bp"), F.col(f"paid{n}").alias("interest_shocked")) for n, shock in enumerate(shocks, 1)]
        extra = F.col("interest_shocked") - F.col("interest_base")
        return (
            years.select("scenario_id", "fiscal_year", "gdp", F.col("paid0").alias("interest_base"), F.inline(F.array(*each)))
            .select("scenario_id", "shock_bp", "fiscal_year", "interest_base", "interest_shocked", extra.alias("extra_interest"), F.try_divide(extra, F.col("gdp")).alias("extra_pct_gdp"))
        )


def trace(drivers: DataFrame) -> DataFrame:
    """Monthly debt and interest from the drivers of :func:`scenario_rows.monthly_drivers`."""
    columns = rollforward.trace_columns() | {name: F.col("x")[name] for name in FLOWS}
    return rollforward.traced(drivers).select("scenario_id", *[column.alias(name) for name, column in columns.items()])


def assumption_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("scenarios", "schedules", "rate_paths", "share_segments")]


def scenario_forecast(spark: SparkSession, tables_dir: str, constant: bool = False) -> ScenarioForecast:
    """The forecasts from everything that the tables hold."""
    interest = interest_ledger.monthly_interest_by_category(interest_ledger.clean_interest_lines(read_table(spark, tables_dir, "expense_lines")))
    stocks = securities.outstanding_by_bucket(securities.securities_detail(read_table(spark, tables_dir, "securities_outstanding")))
    return ScenarioForecast(*assumption_tables(spark, tables_dir), _kept(interest), _kept(stocks), constant)


def backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scenario's forecast from what was known before its anchor month, beside the interest posted since.

    Every step, from cleaning to the choice of policies, sees only rows received before the first
    day of the anchor month. One scan of each ledger serves all cut-offs. Rows received later change ``posted``, never ``forecast``.
    """
    scenarios, *others = assumption_tables(spark, tables_dir)
    lines = interest_ledger.clean_interest_lines(read_table(spark, tables_dir, "expense_lines"))
    cutoffs = scenarios.select("portfolio_id", "scenario_id", F.trunc("anchor_date", "MM").alias("cutoff"))
    by_arrival = _kept(as_known.interest_by_arrival(lines))
    holdings = as_known.stocks_by_arrival(read_table(spark, tables_dir, "securities_outstanding"))
    # What a scenario knows is a history of its own, so each scenario counts as a portfolio.
    known = ScenarioForecast(
        scenarios.withColumn("portfolio_id", F.col("scenario_id")), *others,
        _kept(as_known.interest_known(by_arrival, cutoffs)), _kept(as_known.stocks_known(holdings, cutoffs)),
    )
    posted = interest_ledger.marketable_interest(by_arrival).withColumnRenamed("y", "posted")
    months = known.trace().select("scenario_id", "date", F.col("interest_total").alias("forecast")).join(cutoffs, "scenario_id")
    error = F.col("forecast") - F.col("posted")
    return months.join(posted, ["portfolio_id", "date"]).select(
        "scenario_id", "date", F.months_between("date", "cutoff").cast("int").alias("lead"), "forecast", "posted", error.alias("error"), F.try_divide(error, F.col("posted")).alias("pct_error")
    )


def _written_scenarios(spark: SparkSession, trace_path: str) -> DataFrame | None:
    """Scenarios that a trace folder already holds; None where there is no folder. Any other fault stops the run."""
    try:
        return read_trace(spark, trace_path).select("scenario_id").distinct()
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run_forecast(spark: SparkSession, tables_dir: str, out_dir: str, constant: bool = False) -> dict[str, str]:
    """Run the whole forecast from the raw tables and write the trace partitioned by scenario.

    Writes ``trace`` (Parquet, one folder per scenario) and, in a new folder for each run,
    ``drivers`` and ``skipped`` (scenario and reason). With ``constant``, the trace is the one at constant
    rates and shares; give each kind a folder of its own. A scenario's months are written whole by one
    task, and folders appear only when the job commits. So a rerun after a stop leaves out the scenarios
    already written, and nothing is written twice. Returns the paths written.
    """
    found = scenario_forecast(spark, tables_dir, constant)
    edition = new_edition(out_dir)
    paths = {name: os.path.join(edition, name) for name in ("drivers", "skipped")} | {"trace": os.path.join(out_dir, "trace")}
    write_parquet(found.policies().where("skip_reason is not null").select("scenario_id", F.col("skip_reason").alias("reason")), paths["skipped"])
    write_parquet(found.drivers, paths["drivers"])
    todo = spark.read.parquet(paths["drivers"])
    done = _written_scenarios(spark, paths["trace"])
    if done is not None:
        todo = todo.join(done, "scenario_id", "left_anti")
    trace(todo).write.mode("append").partitionBy("scenario_id").parquet(paths["trace"])
    return paths


def read_trace(spark: SparkSession, trace_path: str) -> DataFrame:
    """A trace written by :func:`run_forecast`, with ``scenario_id`` back as a column."""
    return spark.read.parquet(trace_path).withColumn("scenario_id", F.col("scenario_id").cast("long"))
