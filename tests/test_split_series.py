"""Series cut in time: every scan gives the rows of a scan that was not cut, whatever the pieces."""

from __future__ import annotations

import datetime
import random

import pytest

from tickscale.operators import scan as scans
from tickscale.operators.scan import classic_scan, magnitude_scan, overshoot_scan
from tickscale.operators.series import LIVE, Path, State, Ticks

SCALES = [5.0, 0.3, 0.02]


def walk(spark, n, step, seed=3):
    """Made-up prices of one busy and one quiet instrument, with repeated ticks."""
    draw, start, rows = random.Random(seed), datetime.datetime(2021, 3, 1), []
    for name, size in (("BUSY", n), ("QUIET", 40)):
        price = 1.2
        for i in range(size):
            price *= 1 + draw.gauss(0, step)
            rows.append((name, 7 * i, start + datetime.timedelta(seconds=i), price, price + draw.choice([0.0, 1e-5, 1e-9])))
    return spark.createDataFrame(rows + rows[::50], "instrument string, seq bigint, time timestamp, bid double, ask double")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


JOBS = {
    "states": lambda ticks: overshoot_scan(ticks, SCALES, flags=True, distances=True, event_seq=True, piece_ticks=90),
    "events": lambda ticks: overshoot_scan(ticks, SCALES, emit="events", gaps=True),
    "trends": lambda ticks: overshoot_scan(ticks, SCALES, emit="trends"),
    "classic": lambda ticks: classic_scan(ticks, SCALES),
    "magnitude": lambda ticks: magnitude_scan(ticks, SCALES),
}


# With steps of 1% all series agree soon; with steps of 0.001% the coarse ones never do.
@pytest.mark.parametrize(("name", "step"), [("states", 1e-5), ("trends", 1e-5), ("events", 1e-2), ("classic", 1e-4), ("magnitude", 1e-4)])
def test_cut_scans_equal_whole_ones(spark, monkeypatch, name, step):
    ticks = walk(spark, 1500, step).cache()
    found = []
    for task_ticks in (1 << 30, 300):
        monkeypatch.setattr(scans, "TASK_TICKS", task_ticks)
        monkeypatch.setattr(scans, "LEAST_TASKS", 1)
        found.append(rows(JOBS[name](ticks)))
    assert found[0] == found[1]


def test_a_busy_series_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(scans, "TASK_TICKS", 400)
    scan = scans.Scan(walk(spark, 3000, 1e-3), SCALES)
    assert len({r[0] for r in scan.ticks.where("instrument = 'BUSY'").selectExpr("input_file_name()").collect()}) > 4


def test_blocks_are_skipped_without_a_trace():
    import numpy as np

    draw = np.random.default_rng(2)
    for step in (1e-6, 1e-4, 1e-2):
        prices = np.exp(np.cumsum(draw.normal(0, step, 5000)))
        ticks, d, p, e, found = Ticks(np.arange(5000), np.arange(5000), prices), 1, prices[0] * 0.99, prices[0], []
        for x in prices[1:].tolist():
            os_, ed = 100 * (x - p) / p / 0.3, 100 * (x - e) / e / 0.3
            if os_ * ed < 0 and abs(ed) > 1.0:
                d, p, e = -d, e, x
            elif (x - e) * d >= 1e-8:
                e = x
            found.append((d, p, e))
        path = Path(LIVE, ticks, State(0.3))
        assert list(zip(path.directions.tolist(), path.prev_extrema.tolist(), path.extrema.tolist()))[1:] == found
