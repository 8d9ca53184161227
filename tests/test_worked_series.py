"""Short price series whose detector states are worked out by hand."""

from __future__ import annotations

import datetime
import os

import pytest

from tickscale.operators.scan import classic_scan, magnitude_scan, overshoot_scan

# price, direction, prev_ext, ext, published as a changed state, directional change; scale 1
LIVE = [
    (100.0, 1, 99.0, 100.0, True, True),
    (101.0, 1, 99.0, 101.0, True, False),
    (101.0, 1, 99.0, 101.0, False, False),
    (103.0, 1, 99.0, 103.0, True, False),
    (102.5, 1, 99.0, 103.0, True, False),
    (101.5, -1, 103.0, 101.5, True, True),
    (100.0, -1, 103.0, 100.0, True, False),
    (100.5, -1, 103.0, 100.0, True, False),
    (101.5, 1, 100.0, 101.5, True, True),
    (104.0, 1, 100.0, 104.0, True, False),
]
# scale, seed, prices, directions, last prev_ext, last ext
EDGES = {
    "the 1% seed blocks a reversal": (2.0, "fixed", [100, 101, 98.5], [1, 1, 1], 99, 101),
    "a seed at the scale allows it": (2.0, "scale", [100, 101, 98.5], [1, 1, -1], 101, 98.5),
    "the 1% seed allows a reversal": (0.5, "fixed", [100, 99.2], [1, -1], 100, 99.2),
    "a seed at the scale blocks it": (0.5, "scale", [100, 99.2], [1, 1], 99.5, 100),
    "a gap past the last extremum is ignored": (1.0, "fixed", [100, 102, 98, 95, 100], [1, 1, 1, 1, -1], 102, 100),
    "landing on the last extremum": (1.0, "fixed", [100, 102, 99], [1, 1, 1], 99, 102),
    "exactly the scale is not enough": (1.0, "fixed", [99.5, 100, 99, 98.75], [1, 1, 1, -1], 100, 98.75),
    "a gain below the smallest step": (1.0, "fixed", [100, 100.000000005], [1, 1], 99, 100),
    "a gain above the smallest step": (1.0, "fixed", [100, 100.00000002], [1, 1], 99, 100.00000002),
}
CLASSIC = [
    (100.0, "UP", 100.0), (99.0, "UP", 99.0), (100.0, "DOWN", 100.0), (102.0, "DOWN", 102.0),
    (101.0, "DOWN", 102.0), (100.0, "UP", 100.0), (101.0, "DOWN", 101.0),
]
# price, direction, prev_ext, ext, max_os, ext_dist; scale 2
MAGNITUDE = [
    (100.0, 1, 98.0, 100.0, 1.0, 0.0),
    (100.0, 1, 98.0, 100.0, 1.020408, 0.0),
    (104.0, 1, 98.0, 104.0, 3.061224, 0.0),
    (103.0, 1, 98.0, 104.0, 3.061224, 0.480769),
    (100.0, -1, 104.0, 100.0, 1.0, 0.0),
    (101.0, -1, 104.0, 101.0, 1.442308, 0.0),
    (90.0, -1, 104.0, 90.0, 6.730769, 0.0),
    (110.0, -1, 104.0, 90.0, 6.730769, 11.111111),
]


def ticks(spark, prices):
    start = datetime.datetime(2020, 1, 1)
    rows = [("A", i, start + datetime.timedelta(seconds=i), float(x), float(x)) for i, x in enumerate(prices)]
    return spark.createDataFrame(rows, "instrument string, seq bigint, time timestamp, bid double, ask double")


def states(rows, *fields):
    return [tuple(r[f] for f in fields) for r in sorted(rows.collect(), key=lambda r: r.seq)]


def test_live_detector(spark):
    found = overshoot_scan(ticks(spark, [row[0] for row in LIVE]), [1.0], flags=True)
    fields = ("price", "direction", "prev_ext", "ext", "changed", "is_event")
    assert states(found, *fields) == [pytest.approx(row, rel=1e-12) for row in LIVE]


@pytest.mark.parametrize("case", EDGES)
def test_edges_of_the_live_rule(spark, case):
    scale, seed, prices, directions, prev_ext, ext = EDGES[case]
    found = states(overshoot_scan(ticks(spark, prices), [scale], seed=seed), "direction", "prev_ext", "ext")
    assert [row[0] for row in found] == directions
    assert found[-1][1:] == pytest.approx((prev_ext, ext), rel=1e-12)


def test_classic_detector(spark):
    found = classic_scan(ticks(spark, [row[0] for row in CLASSIC]), [1.0])
    assert states(found, "x", "mode", "x_ext") == CLASSIC


def test_magnitude_detector(spark):
    found = magnitude_scan(ticks(spark, [row[0] for row in MAGNITUDE]), [2.0])
    fields = ("direction", "prev_ext", "ext", "max_os", "ext_dist")
    assert states(found, *fields) == [pytest.approx(row[1:], abs=1e-6) for row in MAGNITUDE]
