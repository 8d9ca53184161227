"""Cold starts, followers and forecasts against plain loops over the same tables."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from test_detectors_brute_force import assert_equal_frames, default_ladder, live_rule, live_states, load, spark_frame, valid_ticks

from tickscale.plans import early_warnings
from tickscale.sources.tables import read_ticks

SERIES = ["instrument", "scale"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def plain_cold_starts(ticks: pd.DataFrame, scales) -> pd.DataFrame:
    found = []
    for (name, scale), rows in live_states(ticks, scales).groupby(SERIES):
        rows = rows.sort_values("seq")
        truth = list(rows[["direction", "prev_ext", "ext"]].itertuples(index=False, name=None))
        seqs, prices, days = rows["seq"].tolist(), rows["price"].tolist(), rows["time"].dt.floor("D")
        for day in sorted(set(days)):
            start = int(np.flatnonzero(days == day)[0])
            state, wrong, agreed = None, 0, None
            for i in range(start, len(seqs)):
                before, state = state, live_rule(state, prices[i], scale, 1.0)
                if i > start:
                    wrong += (before[0] != state[0]) != (truth[i - 1][0] != truth[i][0])
                if state[:3] == truth[i]:
                    agreed = i
                    break
            ends = (None, None) if agreed is None else (seqs[agreed], agreed - start)
            found.append((name, scale, day, seqs[start], *ends, wrong))
    return pd.DataFrame(found, columns=[*SERIES, "day", "start_seq", "agree_seq", "warmup_ticks", "wrong_reversals"])


def comparable(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.assign(day=pd.to_datetime(frame["day"]), **{c: frame[c].astype(float) for c in ("agree_seq", "warmup_ticks")})


def test_cold_starts(spark, tables):
    expected = plain_cold_starts(valid_ticks(load(tables, "tick_history")), default_ladder(tables))
    assert expected["agree_seq"].isna().any() and (expected["wrong_reversals"] > 0).any()
    assert_equal_frames(comparable(spark_frame(early_warnings.cold_start_warmup(spark, tables))), comparable(expected), [*SERIES, "day"])


def test_cold_starts_over_many_pieces(spark, data_root, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(early_warnings.comparisons, "FIRST_WINDOW", 3)
    scales = [5.0, 0.5, 0.1]
    found = early_warnings.cold_starts(read_ticks(spark, tables), scales, chain_pieces=1, piece_ticks=7)
    assert_equal_frames(comparable(spark_frame(found)), comparable(plain_cold_starts(valid_ticks(load(tables, "tick_history")), scales)), [*SERIES, "day"])


def plain_followers(turns: pd.DataFrame) -> dict:
    found = {}
    for scale, rows in turns.groupby("scale"):
        own = {name: sorted(zip(x["time"], x["seq"], x["direction"])) for name, x in rows.groupby("instrument")}
        hour = pd.Timedelta(hours=1)
        for leader, events in own.items():
            for follower, later in own.items():
                times = [t for t, _, _ in later]
                followed, preceded, same, delay = 0, 0, 0, 0.0
                for time, _, direction in events if leader != follower else []:
                    i, j = bisect_right(times, time), bisect_left(times, time) - 1
                    preceded += j >= 0 and time - times[j] <= hour
                    if i < len(times) and times[i] - time <= hour:
                        followed, same, delay = followed + 1, same + (later[i][2] == direction), delay + (times[i] - time).total_seconds()
                if followed or preceded:
                    found[leader, follower, scale] = len(events), followed, preceded, same, pytest.approx(delay / followed) if followed else None
    return found


def turns_of(tables: str) -> pd.DataFrame:
    states = live_states(valid_ticks(load(tables, "tick_history")), default_ladder(tables)).sort_values([*SERIES, "seq"])
    before = states.groupby(SERIES)["direction"].shift()
    return states[before.notna() & (before != states["direction"])]


def test_followers(spark, tables):
    rows = early_warnings.reversal_followers(spark, tables).collect()
    assert rows and {tuple(r[:3]): tuple(r[3:]) for r in rows} == plain_followers(turns_of(tables))


def test_followers_in_groups_and_at_equal_times(spark):
    """Made-up reversals: equal times, the ends of the hour, and both sides of a span's end."""
    start = pd.Timestamp("2026-01-05 05:59:00")
    rows = [(name, 1.0, 10 * i + n, start + pd.Timedelta(seconds=s), d) for i, name in enumerate("ABCD") for n, (s, d) in enumerate([(0, 1), (60 * i, -1), (60 * i, 1), (3600, -1), (3600 + i, 1)])]
    turns = pd.DataFrame(rows, columns=["instrument", "scale", "seq", "time", "direction"])
    table = spark.createDataFrame(turns).withColumn("direction", early_warnings.F.col("direction").cast("int"))
    for size in (1, 64):
        found = early_warnings.followers(table, group_instruments=size).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_followers(turns)


def log_loss(p, happened) -> float:
    return -np.where(happened, np.log(p), np.log1p(-p)).mean()


def test_forecasts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = spark_frame(early_warnings.reversal_risk_daily(spark, tables))
    ticks, turns = valid_ticks(load(tables, "tick_history")), turns_of(tables)
    days, turned = ticks["time"].dt.date, set(zip(turns["instrument"], turns["scale"], turns["time"].dt.date))
    since, expected = days.groupby(ticks["instrument"]).min(), defaultdict(bool)
    for day in sorted(set(days))[20:]:
        expected |= {(name, scale, day): (name, scale, day) in turned for name in since.index[since < day] for scale in default_ladder(tables)}
    assert {(r.instrument, r.scale, r.day): r.reversed for r in found.itertuples()} == dict(expected) and len(found) == len(expected)
    assert found["probability"].between(0, 1, inclusive="neither").all()
    assert log_loss(found["probability"], found["reversed"]) < 0.9 * log_loss(found["reversed"].mean(), found["reversed"])


def test_later_ticks_change_no_forecast(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    ticks, scales, cut = read_ticks(spark, tables), default_ladder(tables), "2026-02-18"
    whole = early_warnings.reversal_risk(ticks, scales, scratch_dir + "/whole").where(f"day <= '{cut}'")
    moved = ticks.selectExpr("instrument", "seq", "time", *[f"if(time >= '{cut}', {c} * (1 + seq % 7), {c}) {c}" for c in ("bid", "ask")])
    other = early_warnings.reversal_risk(moved, scales, scratch_dir + "/moved").where(f"day <= '{cut}'")
    columns = [*SERIES, "day", "probability"]
    assert whole.count() and sorted(whole.select(columns).collect()) == sorted(other.select(columns).collect())
