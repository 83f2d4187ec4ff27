"""Tests that sketch and sample estimates stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from closequarters.jobs import vessel_sketches
from closequarters.operators import tuning
from closequarters.operators.cleaning import get_valid_fixes
from closequarters.plans import sql
from closequarters.plans.inputs import Inputs
from closequarters.plans.tracks import approx_motion_quantiles
from closequarters.sources.store import Store
from tests.comparison import run_sql
from tests.fleets import CARGO, THIRD, TUG, make_dataframe, report

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def exact(month_dir) -> pd.DataFrame:
    return run_sql(sql.build_query("clean_positions"), month_dir).to_pandas()


def test_approx_quantiles_are_within_rank_error_bound(spark, month_dir, exact):
    groups = exact.groupby(exact["vessel_type"].str.strip(" ").str.lower())
    estimates = approx_motion_quantiles(spark, month_dir).collect()
    assert len(estimates) == (groups[["sog", "cog_delta"]].count() > 0).sum().sum()
    for row in estimates:
        values = np.sort(groups.get_group(row["vessel_type"])[row["metric"]].dropna())
        assert row["n"] == len(values)
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


def test_sketches_of_overlapping_loads_count_each_vessel_once(
    spark, month_dir, tmp_path, exact
):
    store = Store(spark, str(tmp_path))
    fixes_df = Inputs(spark, month_dir).fixes()
    for predicate in ("sog < 10", "sog > 5"):
        vessel_sketches.store_sketches(store, fixes_df.where(predicate))
    estimates = {
        tuple(row[:3]): row["vessels"]
        for row in vessel_sketches.estimate_distinct_vessels(store).collect()
    }

    binned_pdf = exact.assign(
        y=exact["lat"] * 10 // 1,
        x=exact["lon"] * 5 // 1,
        day=exact["ts"].dt.strftime("%F"),
    )
    expected = (
        pd.concat([binned_pdf, binned_pdf.assign(day="ALL")])
        .groupby(["y", "x", "day"])["mmsi"]
        .nunique()
    )
    assert estimates == pytest.approx(expected.to_dict(), rel=0.05, abs=2)


def test_sampling_selects_whole_minutes_at_about_ten_percent(spark):
    minutes = 2_000
    reports = []
    for start in range(0, minutes * 60, 60):
        reports.append(report(CARGO, start))
        reports.append(report(TUG, start + 59, 20, ship_type="Tug", cog=0))
        reports.append(report(THIRD, start + 30, 250, ship_type="Tug", cog=0))
    estimates = {
        row["stage"]: row
        for row in tuning.estimate_from_sample(
            get_valid_fixes(make_dataframe(spark, reports))
        ).collect()
    }
    sampled_count = estimates["encounters"]["sampled"]
    assert estimates["band_pairs"]["sampled"] == 3 * sampled_count
    assert estimates["role_pairs"]["sampled"] == 2 * sampled_count
    assert (
        estimates["encounters"]["estimate"]
        == 10 * sampled_count
        == pytest.approx(minutes, abs=9 * minutes**0.5)
    )
