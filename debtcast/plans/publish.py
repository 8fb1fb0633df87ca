"""Publishing steps: cleaned ledgers with quarantine, assumption and parameter records, report exports.

Every writer is a distributed Spark write. Each run of a step writes to a new folder
under the one the caller names and returns its paths, so a step can be rerun after a
failure or on corrected input without mixing in earlier rows.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtcast.operators import assumptions, calibration, checks, interest_ledger, reports, securities
from debtcast.plans.model import DebtModel
from debtcast.session import few_listing_tasks
from debtcast.sources.sinks import new_edition, write_csv, write_json_records, write_parquet
from debtcast.sources.tables import read_table

#: Report tables that are written at the same time.
WRITTEN_AT_ONCE = 4


def publish_interest_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Clean the interest export: lines partitioned by fiscal year, dropped rows with a reason."""
    out_dir = new_edition(out_dir)
    raw = read_table(spark, tables_dir, "expense_lines")
    paths = {"lines": os.path.join(out_dir, "interest_lines"), "quarantine": os.path.join(out_dir, "interest_quarantine")}
    write_parquet(interest_ledger.clean_interest_lines(raw), paths["lines"], partition_by=["fiscal_year"])
    write_parquet(interest_ledger.interest_quarantine(raw), paths["quarantine"], partition_by=["reason"])
    return paths


def publish_securities(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Clean the securities export: holdings partitioned by snapshot year, dropped rows with a reason."""
    out_dir = new_edition(out_dir)
    raw = read_table(spark, tables_dir, "securities_outstanding")
    paths = {"detail": os.path.join(out_dir, "securities_detail"), "quarantine": os.path.join(out_dir, "securities_quarantine")}
    detail = securities.securities_detail(raw).withColumn("record_year", F.year("record_date"))
    write_parquet(detail, paths["detail"], partition_by=["record_year"])
    write_parquet(securities.securities_quarantine(raw), paths["quarantine"], partition_by=["reason"])
    return paths


def publish_assumptions(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False) -> dict[str, str]:
    """Normalized schedules (long form) and one JSON record of normalized assumptions per scenario.

    In strict mode the job stops before writing when any scenario fails validation.
    """
    out_dir = new_edition(out_dir)
    m = DebtModel(spark, tables_dir)
    if strict:
        assumptions.assert_all_valid(m.validation)
    paths = {
        "schedules": os.path.join(out_dir, "schedules_normalized"),
        "assumptions": os.path.join(out_dir, "assumptions_json"),
        "validation": os.path.join(out_dir, "scenario_validation"),
    }
    sched = assumptions.normalized_schedules(m.schedules).join(m.norm.select("scenario_id"), "scenario_id", "left_semi")
    write_parquet(sched, paths["schedules"])
    write_json_records(m.norm, paths["assumptions"], "scenario_id")
    write_parquet(m.validation, paths["validation"])
    return paths


def publish_calibration(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Scaled stocks, the rescale report, the design matrix, the fitted parameters, and why a scenario has no usable matrix."""
    out_dir = new_edition(out_dir)
    m = DebtModel(spark, tables_dir)
    paths = {
        "scaled_stocks": os.path.join(out_dir, "scaled_stocks"),
        "rescale_report": os.path.join(out_dir, "rescale_report_json"),
        "matrix": os.path.join(out_dir, "calibration_matrix"),
        "failures": os.path.join(out_dir, "calibration_failures"),
        "parameters": os.path.join(out_dir, "parameters_json"),
    }
    write_csv(m.scaled_stocks, paths["scaled_stocks"])
    write_json_records(m.rescale, paths["rescale_report"], "scenario_id")
    write_csv(m.matrix, paths["matrix"])
    write_csv(calibration.matrix_failures(m.matrix_check), paths["failures"])
    params = m.fit.select(
        "scenario_id",
        F.struct(F.col("share_short").alias("short"), F.col("share_nb").alias("nb"), F.col("share_tips").alias("tips")).alias(
            "issuance_shares"
        ),
        "tip_cap",
        "window_months",
        "objective_rss",
        "r2",
        "r2_mixed_scale",
    )
    write_json_records(params, paths["parameters"], "scenario_id")
    return paths


def export_tables(m: DebtModel) -> dict[str, tuple[DataFrame, str, str | None]]:
    """Every exported table: name -> (DataFrame, format, column that its folders are split by)."""
    m.keep_securities()
    full = m.full_forecast.keep_drivers()
    trace, curves = m.trace, full.curves()
    annual = reports.annual_interest_report(trace, m.frame_gdp)
    splice = reports.splice_annual(trace, m.norm, m.fy_totals, m.cy_totals)
    bridge = reports.interest_bridge(trace, m.norm)
    checklist = checks.acceptance_checklist(
        m.norm,
        checks.gdp_anchor_check(m.norm, m.gdp_fiscal),
        checks.splice_continuity_check(m.norm, trace),
        checks.bridge_check(m.norm, bridge),
        m.matrix_check,
        m.fitted_share_check,
        annual,
        trace,
    )
    others = [name for name in checklist.columns if name != "scenario_id"]
    by_frame = {
        "annual_interest_report": annual,
        "breakdown_annual": reports.breakdown_annual(splice, m.frame_gdp),
        "breakdown_monthly": reports.breakdown_monthly(trace, m.norm, m.history_monthly_total, m.frame_gdp),
        "effective_rates_annual": reports.effective_rates_annual(trace, m.norm, m.interest_by_bucket, m.stocks),
        "effective_rates_monthly": reports.effective_rates_monthly(trace, m.norm, m.history_monthly_total, m.interest_by_bucket, m.stocks),
    }
    whole = {
        "monthly_interest_by_category": m.monthly_interest,
        "interest_fy_totals": m.fy_totals,
        "interest_cy_totals": m.cy_totals,
        "outstanding_by_bucket": m.stocks,
        "outstanding_by_bucket_scaled": m.scaled_stocks,
        "securities_snapshot_ingest": m.securities_detail,
        "historical_interest_shares": reports.historical_interest_shares(m.interest_by_bucket),
        "historical_effective_rates": reports.historical_effective_rates(m.interest_by_bucket, m.stocks),
        "gdp_calendar": m.gdp_calendar,
        "primary_deficit_monthly": m.primary_deficit,
        "other_interest_monthly": m.other_interest,
        "revenue_scheduled_monthly": m.revenue_scheduled,
        "revenue_indexed_monthly": m.revenue_indexed,
        "inflation_index_preview": m.inflation_preview,
        "rates_preview": curves.select("scenario_id", "date", "rates.*"),
        "issuance_preview": curves.select("scenario_id", "date", "shares.*"),
        "interest_bridge": bridge,
        "calibration_matrix": m.matrix,
    }
    records = {
        "scenario_normalize": m.norm,
        "issuance_share_calibration": m.fit,
        "calibration_rescale": m.rescale,
        "acceptance_checklist": checklist.groupBy("scenario_id").agg(F.sort_array(F.collect_list(F.struct(*others))).alias("checks")),
    }
    traces = {"debt_roll_forward": trace, "interest_forecast_fixed_output": full.trace()}
    return (
        {name: (df, "csv", "frame") for name, df in by_frame.items()}
        | {name: (df, "csv", None) for name, df in whole.items()}
        | {name: (df, "json", None) for name, df in records.items()}
        | {name: (df, "parquet", "scenario_id") for name, df in traces.items()}
    )


def write_report_exports(spark: SparkSession, exports: dict[str, tuple[DataFrame, str, str | None]], out_dir: str) -> str:
    """Write the tables of :func:`export_tables` under ``out_dir`` and make the finished set the current one; returns its folder.

    The set is written to a new folder first, and only then entered in the list of finished
    sets that :func:`current_reports` follows. So a run that stops leaves the set before it in
    place, and one that finishes replaces that set whole. Older folders may be expired.
    """
    edition = new_edition(out_dir)

    def write(name: str) -> None:
        df, fmt, layout = exports[name]
        path = os.path.join(edition, name)
        if fmt == "csv":
            write_csv(df, path, partition_by=[layout] if layout else ())
        elif fmt == "json":
            write_json_records(df, path, "scenario_id")
        else:
            # A scenario's months go to one file.
            write_parquet(df.repartition(layout), path, partition_by=[layout])

    # Tables in many folders take longest, so they start first; the others use the cores that they leave idle.
    names = sorted(exports, key=lambda name: exports[name][1] != "parquet")
    pool = ThreadPoolExecutor(WRITTEN_AT_ONCE)
    try:
        for written in [pool.submit(inheritable_thread_target(spark)(write), name) for name in names]:
            written.result()
    finally:
        pool.shutdown(cancel_futures=True)
    finished = spark.range(1).select(F.lit(edition).alias("edition"), F.current_timestamp().alias("finished"))
    finished.write.mode("append").parquet(os.path.join(out_dir, "finished"))
    return edition


def current_reports(spark: SparkSession, out_dir: str) -> str:
    """The folder of the last set of exports that was written to its end."""
    return spark.read.parquet(os.path.join(out_dir, "finished")).agg(F.max_by("edition", F.struct("finished", "edition"))).first()[0]


def read_export(spark: SparkSession, edition: str, name: str, fmt: str, schema: T.StructType) -> DataFrame:
    """An exported table as it lies in the files; JSON records are read as text."""
    path = os.path.join(edition, name)
    with few_listing_tasks(spark):
        if fmt == "csv":
            return spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"')
        return spark.read.text(path) if fmt == "json" else spark.read.schema(schema).parquet(path)
