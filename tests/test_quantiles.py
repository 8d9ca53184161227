"""Sketched quantiles: exact counts and maxima, and each estimate within the promised rank of the truth."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tickscale.plans import history, quotes
from tickscale.plans.sql import compose

from frames import duck

FOLDERS = ["sf0.01", "odd"]


def assert_rank_ok(values: np.ndarray, estimate: float, q: float) -> None:
    """``estimate`` is one of ``values`` whose ascending rank lies within 0.01*n of ceil(q*n)."""
    values = np.sort(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = np.searchsorted(values, estimate, side="left") + 1
    hi = np.searchsorted(values, estimate, side="right")
    assert hi >= lo, f"{estimate} is not one of the values"
    slack = 0.01 * n
    assert lo - slack <= target <= hi + slack, (estimate, q, lo, hi, target, n)


@pytest.fixture(params=FOLDERS)
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def test_approx_dc_interval_quantiles(spark, tables):
    gaps = history.reversal_gap_rows(spark, tables).filter("gap_s IS NOT NULL").select("scale", "gap_s").toPandas()
    result = history.approx_dc_interval_quantiles(spark, tables).toPandas()
    assert sorted(result["scale"]) == sorted(gaps["scale"].unique())
    for row in result.itertuples(index=False):
        values = gaps.loc[gaps["scale"] == row.scale, "gap_s"].to_numpy()
        assert row.gaps == len(values)
        assert_rank_ok(values, row.p50_s, 0.5)
        assert_rank_ok(values, row.p90_s, 0.9)


def test_approx_overshoot_quantiles(spark, tables):
    trends = duck(tables, compose("trend_segments"))
    counted = trends[trends["complete"].astype(bool) & ~trends["initial"].astype(bool)]
    ratios = counted.assign(ratio=counted["overshoot_pct"] / counted["scale"])
    result = history.approx_overshoot_quantiles(spark, tables).toPandas()
    assert sorted(result["scale"]) == sorted(ratios["scale"].unique())
    for row in result.itertuples(index=False):
        values = ratios.loc[ratios["scale"] == row.scale, "ratio"].to_numpy()
        assert row.trends == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert_rank_ok(values, est, q)


def test_payload_lag_quantiles(spark, tables):
    lag = "CAST(floor((epoch_us(msg_time) - epoch_us(time)) / 1000e0) AS BIGINT)"
    good = duck(tables, compose("parsed_quotes") + f"\nSELECT instrument, {lag} AS lag_ms FROM parsed WHERE error IS NULL")
    result = quotes.payload_lag_quantiles(spark, tables).toPandas()
    assert sorted(result["instrument"]) == sorted(good["instrument"].unique())
    for row in result.itertuples(index=False):
        values = good.loc[good["instrument"] == row.instrument, "lag_ms"].to_numpy()
        assert row.quotes == len(values)
        assert row.max_ms == values.max()
        assert_rank_ok(values, row.p50_ms, 0.5)
        assert_rank_ok(values, row.p99_ms, 0.99)
