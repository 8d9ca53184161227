"""Back-tests and book statistics against their reference SQL, and drawdowns against a plain loop."""

from __future__ import annotations

import os
import random

import pytest

from tickscale.plans import trading
from tickscale.plans.sql import compose

from frames import assert_same_rows, duck, to_pandas

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reversal_backtest(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = duck(tables, compose("reversal_backtest"))
    actual = to_pandas(trading.reversal_backtest(spark, tables))
    sums = ("total_pct", "worst_pct", "max_drawdown_pct")
    keys = ["instrument", "scale"]
    actual, expected = (x.astype({c: float for c in sums}).sort_values(keys).reset_index(drop=True) for x in (actual, expected))
    assert_same_rows(actual[[*keys, "trades", "wins"]], expected[[*keys, "trades", "wins"]])
    for column in sums:
        assert actual[column].tolist() == pytest.approx(expected[column].tolist(), abs=1e-9, nan_ok=True)


def test_drawdown_across_ranges(spark):
    draw = random.Random(3)
    gains = [(seq, draw.uniform(-1, 1)) for seq in draw.sample(range(1000), 200)]
    running = peak = fall = 0.0
    for _, gain in sorted(gains):
        running += gain
        peak = max(peak, running)
        fall = max(fall, peak - running)
    trades = spark.createDataFrame([("A", 1.0, *x) for x in gains], "instrument string, scale double, open_seq long, pnl_pct double")
    for chunk in (1, 7, 100, 10_000):
        found = trading.trade_summary(trades, chunk).first()
        assert (found["total_pct"], found["max_drawdown_pct"]) == pytest.approx((running, fall))


@pytest.mark.parametrize("folder", FOLDERS)
def test_liquidity_at_reversals(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    views = {"tick_history": compose("quote_ingest"), "books": compose("quote_books")}
    expected = duck(tables, compose("liquidity_at_reversals"), views)
    assert_same_rows(to_pandas(trading.liquidity_at_reversals(spark, tables)), expected, rel=1e-9)
