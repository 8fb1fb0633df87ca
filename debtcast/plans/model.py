"""The derived tables of one set of inputs, defined once and shared by every job.

``DebtModel`` reads the six input tables of a folder and exposes each
derived table as a DataFrame built on first use. Without a checkpoint folder
building one only extends the logical plan; with one, the tables below are
computed and stored as soon as another table or a job asks for them.

The per-scenario tables (validated assumptions, filled schedules, GDP,
monthly flows, opening balances, the trace) and the per-portfolio history
tables are small next to the ledgers but are referenced by almost every
job; inlined, each reference repeats its whole lineage in the plan. When
the session names a shared ``spark.checkpoint.dir``, those tables are
checkpointed there on first use, which truncates their lineage: plans stay
small, and a lost executor recomputes from the checkpoint instead of from
the raw exports.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtcast.operators import (
    assumptions,
    calibration,
    curves,
    flows,
    interest_ledger,
    rollforward,
    securities,
)
from debtcast.plans import forecast
from debtcast.session import checkpoint_root
from debtcast.sources.sinks import new_edition, write_parquet
from debtcast.sources.tables import read_table


class DebtModel:
    """Lazily built derived tables over the inputs in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.materialize = checkpoint_root(spark) is not None if materialize is None else materialize

    def _cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a small, widely reused table into the shared checkpoint folder."""
        return df.checkpoint(eager=True) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # Inputs -----------------------------------------------------------------

    @cached_property
    def expense_lines(self) -> DataFrame:
        return self.table("expense_lines")

    @cached_property
    def securities_outstanding(self) -> DataFrame:
        return self.table("securities_outstanding")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.table("scenarios")

    @cached_property
    def schedules(self) -> DataFrame:
        return self.table("schedules")

    @cached_property
    def rate_paths(self) -> DataFrame:
        return self.table("rate_paths")

    @cached_property
    def share_segments(self) -> DataFrame:
        return self.table("share_segments")

    # Interest history -------------------------------------------------------

    @cached_property
    def interest_lines(self) -> DataFrame:
        return interest_ledger.clean_interest_lines(self.expense_lines)

    @cached_property
    def monthly_interest(self) -> DataFrame:
        return self._cut(interest_ledger.monthly_interest_by_category(self.interest_lines))

    @cached_property
    def fy_totals(self) -> DataFrame:
        return interest_ledger.interest_totals(self.monthly_interest, "fiscal_year")

    @cached_property
    def cy_totals(self) -> DataFrame:
        return interest_ledger.interest_totals(self.monthly_interest, "calendar_year")

    @cached_property
    def interest_by_bucket(self) -> DataFrame:
        return interest_ledger.interest_by_bucket(self.monthly_interest)

    @cached_property
    def marketable_interest(self) -> DataFrame:
        return interest_ledger.marketable_interest(self.monthly_interest)

    @cached_property
    def history_monthly_total(self) -> DataFrame:
        """Interest over all buckets per portfolio and month (OTHER included)."""
        return self.monthly_interest.groupBy("portfolio_id", "date").agg(F.sum("interest").alias("interest"))

    # Securities history -----------------------------------------------------

    @cached_property
    def securities_detail(self) -> DataFrame:
        return securities.securities_detail(self.securities_outstanding)

    def keep_securities(self) -> None:
        """Stores the cleaned holdings, for a run that publishes them beside the stocks summed from them.

        Parquet keeps them compressed; they are as many as the export's rows.
        """
        if self.materialize:
            path = new_edition(os.path.join(checkpoint_root(self.spark), "securities-detail"))
            schema = self.securities_detail.schema
            self.securities_detail = self.spark.read.schema(schema).parquet(write_parquet(self.securities_detail, path))

    @cached_property
    def stocks(self) -> DataFrame:
        return self._cut(securities.outstanding_by_bucket(self.securities_detail))

    # Assumptions ------------------------------------------------------------

    @cached_property
    def validation(self) -> DataFrame:
        return assumptions.scenario_validation(self.scenarios, self.schedules)

    @cached_property
    def norm(self) -> DataFrame:
        return self._cut(assumptions.normalize_scenarios(self.scenarios, self.validation))

    @cached_property
    def spine(self) -> DataFrame:
        return curves.valid_spine(self.norm)

    @cached_property
    def schedule_fill(self) -> DataFrame:
        return self._cut(assumptions.schedule_fill(self.norm, self.schedules))

    @cached_property
    def share_checks(self) -> DataFrame:
        return assumptions.share_validation(self.scenarios, self.share_segments)

    @cached_property
    def path_checks(self) -> DataFrame:
        return assumptions.rate_path_validation(self.scenarios, self.rate_paths)

    @cached_property
    def target_rate(self) -> DataFrame:
        return assumptions.target_rate(self.norm)

    # Curves -----------------------------------------------------------------

    @cached_property
    def gdp_fiscal(self) -> DataFrame:
        return curves.gdp_fiscal(self.norm, self.schedule_fill)

    @cached_property
    def gdp_calendar(self) -> DataFrame:
        return self._cut(curves.gdp_calendar(self.gdp_fiscal))

    @cached_property
    def frame_gdp(self) -> DataFrame:
        return curves.gdp_by_frame(self.gdp_calendar)

    @cached_property
    def rates_constant(self) -> DataFrame:
        return curves.rates_constant_monthly(self.norm, self.spine)

    @cached_property
    def rates_path(self) -> DataFrame:
        return curves.rates_path_monthly(self.spine, self.rate_paths, self.path_checks)

    @cached_property
    def rates_fiscal(self) -> DataFrame:
        return curves.rates_fiscal_monthly(self.norm, self.spine, self.schedules)

    @cached_property
    def shares_fixed(self) -> DataFrame:
        return curves.shares_fixed_monthly(self.norm, self.spine)

    @cached_property
    def shares_piecewise(self) -> DataFrame:
        return curves.shares_piecewise_monthly(self.norm, self.spine, self.share_segments, self.share_checks)

    @cached_property
    def opening_mix(self) -> DataFrame:
        return calibration.opening_mix(self.norm, self.stocks)

    @cached_property
    def shares_transition(self) -> DataFrame:
        return curves.shares_transition_monthly(self.norm, self.spine, self.opening_mix)

    @cached_property
    def inflation_factors(self) -> DataFrame:
        return curves.inflation_factors(self.norm, self.schedules)

    @cached_property
    def inflation_preview(self) -> DataFrame:
        return curves.inflation_index_preview(self.norm, self.inflation_factors)

    # Flows ------------------------------------------------------------------

    @cached_property
    def primary_deficit(self) -> DataFrame:
        return flows.primary_deficit_monthly(self.norm, self.spine, self.schedule_fill, self.frame_gdp)

    @cached_property
    def other_interest(self) -> DataFrame:
        return self._cut(flows.other_interest_monthly(self.norm, self.spine, self.schedules, self.schedule_fill, self.frame_gdp))

    @cached_property
    def revenue_scheduled(self) -> DataFrame:
        return flows.revenue_scheduled_monthly(self.norm, self.spine, self.schedule_fill, self.frame_gdp)

    @cached_property
    def revenue_indexed(self) -> DataFrame:
        return flows.revenue_indexed_monthly(self.norm, self.spine, self.schedules, self.frame_gdp)

    @cached_property
    def net_deficit(self) -> DataFrame:
        return flows.net_deficit_monthly(self.primary_deficit, self.revenue_indexed, self.revenue_scheduled)

    # Calibration ------------------------------------------------------------

    @cached_property
    def rescale(self) -> DataFrame:
        return self._cut(calibration.calibration_rescale(self.norm, self.fy_totals, self.stocks, self.target_rate))

    @cached_property
    def scaled_stocks(self) -> DataFrame:
        return calibration.scaled_stocks(self.norm, self.rescale, self.stocks)

    @cached_property
    def opening_balances(self) -> DataFrame:
        return self._cut(calibration.opening_balances(self.rescale, self.stocks))

    @cached_property
    def matrix(self) -> DataFrame:
        return self._cut(calibration.calibration_matrix(self.norm, self.rescale, self.marketable_interest, self.stocks))

    @cached_property
    def matrix_check(self) -> DataFrame:
        return calibration.matrix_check(self.norm, self.matrix)

    @cached_property
    def fit(self) -> DataFrame:
        return self._cut(calibration.fit_issuance_shares(self.matrix))

    @cached_property
    def fitted_share_check(self) -> DataFrame:
        return calibration.fitted_share_check(self.norm, self.fit)

    # Roll-forward -----------------------------------------------------------

    @cached_property
    def full_forecast(self) -> forecast.ScenarioForecast:
        """The forecast of every scenario under its resolved policies."""
        return forecast.ScenarioForecast(self.scenarios, self.schedules, self.rate_paths, self.share_segments, self.monthly_interest, self.stocks)

    @cached_property
    def trace(self) -> DataFrame:
        """Trace at constant rates and fixed shares, for scenarios that have both."""
        return self._cut(self.full_forecast.at_constant_rates().trace().select(*rollforward.TRACE_COLUMNS))
