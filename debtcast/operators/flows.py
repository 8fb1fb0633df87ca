"""Yearly amounts turned into monthly flows: deficit, other interest, revenue, net deficit.

Each month of a year gets one twelfth of the year's amount, also in a
partial year. A month's year is its fiscal or calendar year in the frame the
flow is stated in (``year_key``). Yearly lookups are equi-joins of the spine
to per-scenario year tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.functions.calendar import frame_year
from debtcast.operators.assumptions import normalized_schedules
from debtcast.operators.curves import indexed_revenue_scenarios, inflation_factor_table


def _series_at(filled: DataFrame, series: str, alias: str) -> DataFrame:
    return filled.where(F.col("series") == series).select(
        "scenario_id", F.col("year").alias("year_key"), F.col("value").alias(alias)
    )


def _with_gdp(t: DataFrame, frame_gdp: DataFrame, frame_col: str = "frame") -> DataFrame:
    g = frame_gdp.select(
        "scenario_id", F.col("frame").alias(frame_col), F.col("year").alias("year_key"), "gdp"
    )
    return t.join(g, ["scenario_id", frame_col, "year_key"], "left")


def primary_deficit_monthly(norm: DataFrame, spine: DataFrame, filled: DataFrame, frame_gdp: DataFrame) -> DataFrame:
    """Monthly primary deficit: filled deficit percent of the frame year's GDP, over 12."""
    c = F.col
    t = spine.join(norm.select("scenario_id", c("deficits_frame").alias("frame")), "scenario_id")
    t = t.withColumn("year_key", frame_year(c("date"), c("frame")))
    t = t.join(_series_at(filled, "deficit_pct", "pct"), ["scenario_id", "year_key"], "left")
    t = _with_gdp(t, frame_gdp)
    pct = F.coalesce(c("pct"), F.lit(0.0))
    annual = pct / F.lit(100.0) * c("gdp")
    return t.select(
        "scenario_id",
        "date",
        "frame",
        "year_key",
        pct.alias("pct_gdp"),
        "gdp",
        annual.alias("annual"),
        (annual / F.lit(12.0)).alias("deficit"),
    )


def other_interest_monthly(
    norm: DataFrame, spine: DataFrame, schedules: DataFrame, filled: DataFrame, frame_gdp: DataFrame
) -> DataFrame:
    """Monthly interest outside the buckets.

    Off: 0 (mode OFF). A year listed in ``other_level``: that amount (ABS).
    Any other year: filled ``other_pct`` of the frame year's GDP (PCT).
    """
    c = F.col
    t = spine.join(norm.select("scenario_id", c("other_frame").alias("frame"), "other_enabled"), "scenario_id")
    t = t.withColumn("year_key", frame_year(c("date"), c("frame")))
    level = (
        normalized_schedules(schedules)
        .where(c("series") == "other_level")
        .groupBy("scenario_id", c("year").alias("year_key"))
        .agg(F.first("value").alias("level"))
    )
    t = t.join(level, ["scenario_id", "year_key"], "left")
    t = t.join(_series_at(filled, "other_pct", "pct"), ["scenario_id", "year_key"], "left")
    t = _with_gdp(t, frame_gdp)
    mode = F.when(~c("other_enabled"), "OFF").when(c("level").isNotNull(), "ABS").otherwise("PCT")
    annual = (
        F.when(~c("other_enabled"), F.lit(0.0))
        .when(c("level").isNotNull(), c("level"))
        .otherwise(F.coalesce(c("pct"), F.lit(0.0)) / F.lit(100.0) * c("gdp"))
    )
    return t.select(
        "scenario_id",
        "date",
        "frame",
        "year_key",
        mode.alias("mode"),
        annual.alias("annual"),
        (annual / F.lit(12.0)).alias("other_interest"),
    )


def revenue_scheduled_monthly(norm: DataFrame, spine: DataFrame, filled: DataFrame, frame_gdp: DataFrame) -> DataFrame:
    """Monthly additional revenue from a percent-of-GDP or level schedule (no anchor)."""
    c = F.col
    scen = norm.where(
        F.coalesce(c("revenue_enabled"), F.lit(False))
        & c("revenue_mode").isNotNull()
        & c("revenue_anchor_year").isNull()
        & c("revenue_anchor_amount").isNull()
        & c("revenue_index").isNull()
    ).select("scenario_id", c("deficits_frame").alias("frame"), c("revenue_mode").alias("mode"))
    t = spine.join(scen, "scenario_id").withColumn("year_key", frame_year(c("date"), c("frame")))
    t = t.join(_series_at(filled, "revenue_pct", "pct"), ["scenario_id", "year_key"], "left")
    t = t.join(_series_at(filled, "revenue_level", "level"), ["scenario_id", "year_key"], "left")
    t = _with_gdp(t, frame_gdp)
    pct_mode = c("mode") == "pct_gdp"
    input_value = F.when(pct_mode, c("pct")).otherwise(c("level"))
    gdp = F.when(pct_mode, c("gdp"))
    annual = F.when(pct_mode, c("pct") / F.lit(100.0) * c("gdp")).otherwise(c("level"))
    return t.select(
        "scenario_id",
        "date",
        "frame",
        "year_key",
        "mode",
        input_value.alias("input_value"),
        gdp.alias("gdp"),
        annual.alias("annual"),
        (annual / F.lit(12.0)).alias("revenue"),
    )


def revenue_indexed_monthly(norm: DataFrame, spine: DataFrame, schedules: DataFrame, frame_gdp: DataFrame) -> DataFrame:
    """Monthly additional revenue from an anchor amount grown with an inflation index.

    The factor uses the spine's frame years as the needed years. In
    ``pct_gdp`` mode the indexed amount is a percent of the year's GDP;
    otherwise it is the yearly amount.
    """
    c = F.col
    scen = indexed_revenue_scenarios(norm)
    t = spine.join(
        scen.select("scenario_id", c("deficits_frame").alias("frame"), c("revenue_mode").alias("mode"), "revenue_anchor_amount"),
        "scenario_id",
    ).withColumn("year_key", frame_year(c("date"), c("frame")))
    needed = t.select("scenario_id", c("year_key").alias("year")).distinct()
    factors = inflation_factor_table(scen, schedules, needed).select(
        "scenario_id", c("year").alias("year_key"), "factor"
    )
    t = t.join(factors, ["scenario_id", "year_key"], "left")
    t = _with_gdp(t, frame_gdp)
    indexed = c("revenue_anchor_amount") * c("factor")
    annual = F.when(c("mode") == "pct_gdp", indexed / F.lit(100.0) * c("gdp")).otherwise(indexed)
    return t.select(
        "scenario_id",
        "date",
        "year_key",
        "mode",
        "factor",
        indexed.alias("indexed"),
        annual.alias("annual"),
        (annual / F.lit(12.0)).alias("revenue"),
    )


def net_deficit_monthly(primary: DataFrame, indexed: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Deficit after additional revenue: indexed revenue first, else scheduled, else 0."""
    c = F.col
    ix = indexed.select("scenario_id", "date", c("revenue").alias("rev_indexed"))
    sc = scheduled.select("scenario_id", "date", c("revenue").alias("rev_scheduled"))
    t = primary.select("scenario_id", "date", "deficit").join(ix, ["scenario_id", "date"], "left")
    t = t.join(sc, ["scenario_id", "date"], "left")
    revenue = F.coalesce(c("rev_indexed"), c("rev_scheduled"), F.lit(0.0))
    return t.select(
        "scenario_id",
        "date",
        c("deficit").alias("primary_deficit_base"),
        revenue.alias("additional_revenue"),
        (c("deficit") - revenue).alias("primary_deficit_adj"),
    )
