"""Jobs over all scales, from snapshots, and restated history, against plain loops over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from test_detectors_brute_force import assert_equal_frames, default_ladder, live_rule, live_states, load, spark_frame, valid_ticks

from tickscale.plans import surveillance, trading

SERIES = ["instrument", "scale"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture()
def states(tables) -> pd.DataFrame:
    found = live_states(valid_ticks(load(tables, "tick_history")), default_ladder(tables)).sort_values([*SERIES, "seq"]).reset_index(drop=True)
    found["event"] = found["direction"] != found.groupby(SERIES)["direction"].shift()
    found["reversal"] = found["event"] & found.groupby(SERIES).cumcount().gt(0)
    return found


def test_lead_times(spark, tables, states):
    ladder, expected = sorted(default_ladder(tables), reverse=True), []
    states["event_time"] = states["time"].where(states["event"]).groupby([states[c] for c in SERIES]).ffill()
    at = {s: x.set_index(["instrument", "seq"]) for s, x in states.groupby("scale")}
    for scale, finer in zip(ladder, ladder[1:]):
        both = at[scale].join(at[finer], rsuffix="_f")
        for name, rows in both.groupby("instrument"):
            turns = rows[rows["reversal"]]
            led = turns[turns["direction"] == turns["direction_f"]]
            leads = [t.total_seconds() for t in led["time"] - led["event_time_f"]]
            expected.append((name, scale, finer, len(turns), len(led), sum(leads) / len(leads) if leads else math.nan, max(leads, default=math.nan)))
    actual = spark_frame(surveillance.reversal_lead_time(spark, tables)).sort_values(SERIES)
    plain = pd.DataFrame(expected, columns=actual.columns).sort_values(SERIES)
    assert actual.pop("mean_lead_s").tolist() == pytest.approx(plain.pop("mean_lead_s").tolist(), rel=1e-9, nan_ok=True)
    assert_equal_frames(actual, plain, SERIES)


def test_market_surprise(spark, tables):
    sets = load(tables, "scale_sets")
    scales = [float(x) for x in sets[sets["ladder"] == "coarse"]["scale"].dropna()]
    ticks = valid_ticks(load(tables, "tick_history"))
    wide = live_states(ticks, scales).pivot(index=["instrument", "seq", "time"], columns="scale", values="direction").reset_index().sort_values(["instrument", "seq"])
    count, rows, last = Counter(), [], (None, None)
    for name, _, time, *pattern in wide.itertuples(index=False, name=None):
        move = (name, last[1], tuple(pattern)) if last[0] == name and last[1] != tuple(pattern) else None
        count[move] += 1
        rows.append((name, time.normalize(), move))
        last = name, tuple(pattern)
    out = Counter()
    for move, n in count.items():
        if move:
            out[move[:2]] += n
    days = defaultdict(lambda: [0, 0, 0.0])
    for name, day, move in rows:
        days[name, day][0] += 1
        if move:
            days[name, day][1] += 1
            days[name, day][2] -= math.log(count[move] / out[move[:2]])
    found = spark_frame(surveillance.market_surprise_daily(spark, tables))
    actual = {(r.instrument, pd.Timestamp(r.day)): [r.ticks, r.transitions, pytest.approx(r.surprise, abs=1e-9)] for r in found.itertuples()}
    assert len(found) == len(days) and dict(days) == actual and (found["surprise"] >= 0).all()


def test_resuming_from_snapshots(spark, tables):
    snapshots, ticks, expected = load(tables, "state_snapshots"), valid_ticks(load(tables, "tick_history")), []
    by_name = {name: list(rows[["seq", "time", "mid"]].itertuples(index=False, name=None)) for name, rows in ticks.groupby("instrument")}
    for (name, scale), rows in snapshots.sort_values(["seq", "day"]).groupby(SERIES):
        stored, at, state = list(rows.itertuples(index=False)), -1, None
        for seq, time, mid in by_name.get(name, []):
            while at + 1 < len(stored) and stored[at + 1].seq < seq:
                at += 1
                state = stored[at].direction, stored[at].prev_ext, stored[at].ext, stored[at].price
            if at >= 0:
                state = live_rule(state, mid, scale, 1.0)
                expected.append((name, scale, seq, time, *state, stored[at].day))
    actual = spark_frame(surveillance.hot_series_resume(spark, tables))
    columns = ["instrument", "scale", "seq", "time", "direction", "prev_ext", "ext", "price", "snapshot_day"]
    assert_equal_frames(actual, pd.DataFrame(expected, columns=columns), [*SERIES, "seq"])


def test_restated_events(spark, tables, states):
    raw = load(tables, "tick_history")
    after = live_states(valid_ticks(raw[~(raw["bid"] > raw["ask"])]), default_ladder(tables)).sort_values([*SERIES, "seq"])
    after["event"] = after["direction"] != after.groupby(SERIES)["direction"].shift()
    after["reversal"] = after["event"] & after.groupby(SERIES).cumcount().gt(0)
    old, new = ({(r.instrument, r.scale, r.seq, r.direction, r.prev_ext, not r.reversal) for r in x[x["event"]].itertuples()} for x in (states, after))
    rows = surveillance.dchange_restatement(spark, tables).collect()
    found = lambda action: {(r.instrument, r.scale, r.seq, r.direction, r.prev_ext, r.is_initial) for r in rows if r.action == action}
    assert (found("retract"), found("add")) == (old - new, new - old) and len(rows) == len(old ^ new)


def test_walk_forward_choices(spark, tables, scratch_dir):
    trades = trading.traded_reversals(spark, tables, scratch_dir + "/trades")[1].toPandas()
    monday = lambda t: (t - pd.Timedelta(days=t.weekday())).normalize()
    expected = []
    for name, rows in trades.groupby("instrument"):
        for week in sorted(set(rows["open_time"].map(monday))):
            past = rows[rows["close_time"] < week].groupby("scale")["pnl_pct"].agg(["count", "sum"])
            if len(past):
                scale = max(past.index[past["sum"] >= past["sum"].max() - 1e-9])
                own = rows[(rows["open_time"].map(monday) == week) & (rows["scale"] == scale)]["pnl_pct"]
                expected.append((name, week.date(), scale, past["count"][scale], pytest.approx(past["sum"][scale], abs=1e-9), len(own), pytest.approx(own.sum(), abs=1e-9)))
    actual = sorted(map(tuple, trading.chosen_scales(spark.read.parquet(scratch_dir + "/trades/trades")).collect()))
    assert actual == sorted(expected, key=lambda x: x[:2])
