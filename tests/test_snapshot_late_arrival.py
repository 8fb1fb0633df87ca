"""The late-snapshot revision job against a direct pandas computation of the same cleaning rules."""

import os

import numpy as np
import pandas as pd
import pytest

from debtcast.plans import jobs
from tests.frames import diff

PLAIN = r"-?[0-9]+(\.[0-9]+)?"


def _bucket(cls):
    low = "" if cls is None or (isinstance(cls, float) and np.isnan(cls)) else str(cls).lower()
    if "bill" in low:
        return "SHORT"
    if "inflation" in low or "tips" in low:
        return "TIPS"
    if any(w in low for w in ("note", "bond", "floating rate", "frn")):
        return "NB"
    return "OTHER"


def _eligible(raw: pd.DataFrame) -> pd.DataFrame:
    """Marketable, non-total rows with a plain amount and a real identifier."""
    return raw[
        (raw.security_type.str.lower() == "marketable")
        & ~raw.security_class.str.lower().str.contains("total", na=False)
        & ~raw.security_id.str.lower().str.contains("total", na=False)
        & raw.outstanding.str.fullmatch(PLAIN, na=False)
        & raw.security_id.notna()
        & ~raw.security_id.str.lower().isin(["", "none", "nan", "null"])
    ]


def _stocks(raw: pd.DataFrame) -> pd.DataFrame:
    keep = _eligible(raw).copy()
    keep["amt"] = keep.outstanding.astype(float)
    keep["no_issue"] = keep.issue_date.isna()
    keep["no_maturity"] = keep.maturity_date.isna()
    keep = keep.sort_values(
        ["no_issue", "issue_date", "no_maturity", "maturity_date", "amt", "security_class"],
        ascending=False,
        na_position="last",
        kind="mergesort",
    )
    best = keep.drop_duplicates(["portfolio_id", "record_date", "security_id"], keep="first").copy()
    best["bucket"] = best.security_class.map(_bucket)
    best = best[best.bucket != "OTHER"]
    wide = best.pivot_table(index=["portfolio_id", "record_date"], columns="bucket", values="amt", aggfunc="sum")
    return wide.reindex(columns=["SHORT", "NB", "TIPS"]).fillna(0.0).reset_index()


def _expected(raw: pd.DataFrame) -> pd.DataFrame:
    due = pd.to_datetime(raw.record_date).dt.tz_localize("UTC") + pd.Timedelta(days=30)
    late = pd.to_datetime(raw.received_at, utc=True) >= due
    final, on_time = _stocks(raw), _stocks(raw[~late])
    t = final.merge(on_time, on=["portfolio_id", "record_date"], how="outer", suffixes=("_f", "_o")).fillna(0.0)
    counted = _eligible(raw[late]).groupby(["portfolio_id", "record_date"]).size()
    counted = counted.rename("late_rows").reset_index()
    t = t.merge(counted, on=["portfolio_id", "record_date"], how="left")
    out = pd.DataFrame(
        {
            "portfolio_id": t.portfolio_id.astype("int64"),
            "record_date": pd.to_datetime(t.record_date).dt.date,
            "stock_total_on_time": t.SHORT_o + t.NB_o + t.TIPS_o,
            "stock_total_final": t.SHORT_f + t.NB_f + t.TIPS_f,
            "revision_short": t.SHORT_f - t.SHORT_o,
            "revision_nb": t.NB_f - t.NB_o,
            "revision_tips": t.TIPS_f - t.TIPS_o,
        }
    )
    out["revision_total"] = out.stock_total_final - out.stock_total_on_time
    out["late_rows"] = t.late_rows.fillna(0).astype("int64")
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_direct_computation(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    raw = pd.read_parquet(os.path.join(folder, "securities_outstanding.parquet"))
    want = _expected(raw)
    got = jobs.snapshot_late_arrival_impact(spark, folder).toPandas()
    assert (got.late_rows > 0).any()
    assert diff(got, want[got.columns], rel=1e-9) is None
