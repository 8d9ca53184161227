"""Detectors and state jobs against plain per-series Python loops.

The loops below restate each rule directly, one series at a time, over the
valid distinct ticks in seq order; the Spark jobs must give exactly the same
rows. Resuming from stored states is checked the same way and by its law:
resuming from the final states of a prefix equals scanning everything.
"""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickscale.operators.scan import overshoot_scan
from tickscale.plans import feeds, history, quotes
from tickscale.sources.tables import read_states, read_ticks

FOLDERS = ["sf0.01", "odd"]


# ---------------------------------------------------------------- inputs


def load(tables: str, name: str) -> pd.DataFrame:
    frame = pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pandas()
    for col in frame.columns:
        if isinstance(frame[col].dtype, pd.DatetimeTZDtype):
            frame[col] = frame[col].dt.tz_convert("UTC").dt.tz_localize(None)
    return frame


def default_ladder(tables: str) -> list[float]:
    sets = load(tables, "scale_sets")
    rows = sets[sets["ladder"] == "default"].sort_values("position")
    out: list[float] = []
    for s in rows["scale"]:
        if s is not None and not (isinstance(s, float) and math.isnan(s)) and s not in out:
            out.append(float(s))
    return out


def valid_ticks(ticks: pd.DataFrame) -> pd.DataFrame:
    ticks = ticks.drop_duplicates(["instrument", "seq"])
    mid = (ticks["bid"] + ticks["ask"]) / 2.0
    ok = ticks["bid"].notna() & ticks["ask"].notna() & np.isfinite(mid) & (mid > 0)
    good = ticks[ok].assign(mid=mid[ok])
    return good.sort_values(["instrument", "seq"]).reset_index(drop=True)


def series(ticks: pd.DataFrame):
    for instrument, rows in ticks.groupby("instrument", sort=True):
        yield instrument, rows["seq"].tolist(), list(rows["time"]), rows["mid"].tolist()


# ---------------------------------------------------------------- the rules, one series at a time


def live_rule(state, x: float, s: float, seed: float):
    """Rule 1; ``state`` is None before the first tick."""
    if state is None:
        return (1, x * (1.0 - seed / 100), x, x)
    d, p, e, _ = state
    os_ = 100 * (x - p) / p / s
    ed = 100 * (x - e) / e / s
    if os_ * ed < 0 and abs(ed) > 1.0:
        return (-d, e, x, x)
    if (x - e) * d >= 1e-8:
        return (d, p, x, x)
    return (d, p, e, x)


def live_states(ticks, scales, seed_scaled=False, stored=None):
    rows = []
    stored = stored or {}
    for instrument, seqs, times, mids in series(ticks):
        for s in scales:
            start = stored.get((instrument, s))
            state = None if start is None else start[1]
            after = None if start is None else start[0]
            for q, t, x in zip(seqs, times, mids):
                if after is not None and q <= after:
                    continue
                state = live_rule(state, x, s, s if seed_scaled else 1.0)
                rows.append((instrument, s, q, t, *state))
    return pd.DataFrame(rows, columns=["instrument", "scale", "seq", "time", "direction", "prev_ext", "ext", "price"])


def classic_states(ticks, scales):
    rows = []
    for instrument, seqs, times, mids in series(ticks):
        for s in scales:
            mode, x_ext = None, None
            for q, t, x in zip(seqs, times, mids):
                if mode is None:
                    mode, x_ext = "UP", x
                elif mode == "DOWN" and x > x_ext:
                    x_ext = x
                elif mode == "DOWN" and 100 * (x_ext - x) / x_ext >= s:
                    mode, x_ext = "UP", x
                elif mode == "UP" and x < x_ext:
                    x_ext = x
                elif mode == "UP" and 100 * (x - x_ext) / x_ext >= s:
                    mode, x_ext = "DOWN", x
                rows.append((instrument, s, q, t, mode, x_ext, x))
    return pd.DataFrame(rows, columns=["instrument", "scale", "seq", "time", "mode", "x_ext", "x"])


def magnitude_states(ticks, scales):
    rows = []
    for instrument, seqs, times, mids in series(ticks):
        for s in scales:
            st = None
            for q, t, x in zip(seqs, times, mids):
                if st is None:
                    st = (1, x * (1.0 - s / 100), x, 1.0, 0.0)
                else:
                    d, p, e, mx, _ = st
                    os_ = 100 * (x - p) / p / s
                    ed = 100 * (x - e) / e / s
                    if os_ * ed < 0 and abs(ed) > 1.0:
                        st = (-d, e, x, 1.0, 0.0)
                    elif abs(os_) > mx:
                        st = (d, p, x, abs(os_), 0.0)
                    else:
                        st = (d, p, e, mx, abs(100 * (x - e) / e / s))
                rows.append((instrument, s, q, t, *st))
    cols = ["instrument", "scale", "seq", "time", "direction", "prev_ext", "ext", "max_os", "ext_dist"]
    return pd.DataFrame(rows, columns=cols)


def flips(states: pd.DataFrame, column: str) -> pd.Series:
    """Per series, whether a row's ``column`` differs from the previous row's (False on the first row)."""
    ordered = states.sort_values(["instrument", "scale", "seq"])
    prev = ordered.groupby(["instrument", "scale"])[column].shift()
    return (prev.notna() & (ordered[column] != prev)).reindex(states.index)


# ---------------------------------------------------------------- comparison


def spark_frame(df) -> pd.DataFrame:
    frame = df.toPandas()
    for col in frame.columns:
        if isinstance(frame[col].dtype, pd.DatetimeTZDtype):
            frame[col] = frame[col].dt.tz_convert("UTC").dt.tz_localize(None)
    return frame


def assert_equal_frames(actual: pd.DataFrame, expected: pd.DataFrame, key) -> None:
    """Same columns and rows, doubles bit for bit (NaN equal to NaN)."""
    key = list(key)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(key).reset_index(drop=True)
    b = expected[list(actual.columns)].sort_values(key).reset_index(drop=True)
    for col in a.columns:
        left, right = a[col], b[col]
        if pd.api.types.is_float_dtype(left) or pd.api.types.is_float_dtype(right):
            lv, rv = left.to_numpy(dtype=float), right.to_numpy(dtype=float)
            same = (lv == rv) | (np.isnan(lv) & np.isnan(rv))
        elif pd.api.types.is_datetime64_any_dtype(left):
            same = (pd.to_datetime(left) == pd.to_datetime(right)).to_numpy()
        else:
            same = (left.astype(object).to_numpy() == right.astype(object).to_numpy())
        if not same.all():
            i = int(np.argmin(same))
            raise AssertionError(f"column {col} row {i}: {a.iloc[i].to_dict()} != {b.iloc[i].to_dict()}")


@pytest.fixture(params=FOLDERS)
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


# ---------------------------------------------------------------- detectors


def test_classic_dc(spark, tables):
    ticks, scales = valid_ticks(load(tables, "tick_history")), default_ladder(tables)
    assert_equal_frames(spark_frame(history.classic_states(spark, tables)), classic_states(ticks, scales),
                        ["instrument", "scale", "seq"])


def test_overshoot_magnitude(spark, tables):
    ticks, scales = valid_ticks(load(tables, "tick_history")), default_ladder(tables)
    assert_equal_frames(spark_frame(history.magnitude_states(spark, tables)), magnitude_states(ticks, scales),
                        ["instrument", "scale", "seq"])


def test_overshoot_scaled_seed(spark, tables):
    ticks, scales = valid_ticks(load(tables, "tick_history")), default_ladder(tables)
    assert_equal_frames(spark_frame(history.scaled_seed_states(spark, tables)),
                        live_states(ticks, scales, seed_scaled=True), ["instrument", "scale", "seq"])


def test_classic_vs_live_and_seed_effect(spark, tables):
    ticks, scales = valid_ticks(load(tables, "tick_history")), default_ladder(tables)
    live = live_states(ticks, scales)
    scaled = live_states(ticks, scales, seed_scaled=True)
    classic = classic_states(ticks, scales)
    series_cols = ["instrument", "scale"]
    live_rev = live.assign(f=flips(live, "direction")).groupby(series_cols)["f"].sum()
    scaled_rev = scaled.assign(f=flips(scaled, "direction")).groupby(series_cols)["f"].sum()
    switches = classic.assign(f=flips(classic, "mode")).groupby(series_cols)["f"].sum()

    expected = pd.DataFrame({"live_reversals": live_rev, "classic_switches": switches}).reset_index()
    expected["difference"] = expected["classic_switches"] - expected["live_reversals"]
    actual = spark_frame(history.classic_vs_live(spark, tables))
    assert_equal_frames(actual, expected.astype({c: "int64" for c in expected.columns[2:]}), series_cols)

    expected = pd.DataFrame({"reversals_fixed": live_rev, "reversals_scaled": scaled_rev}).reset_index()
    expected["differ"] = expected["reversals_fixed"] != expected["reversals_scaled"]
    actual = spark_frame(history.seed_effect(spark, tables))
    assert_equal_frames(actual, expected.astype({"reversals_fixed": "int64", "reversals_scaled": "int64"}),
                        series_cols)


def test_ladder_reversal_counts(spark, tables):
    ticks = valid_ticks(load(tables, "tick_history"))
    sets = load(tables, "scale_sets")
    expected = []
    for ladder, rows in sets.groupby("ladder"):
        values = rows.sort_values("position")["scale"].tolist()
        ok = all(v is not None and not math.isnan(v) and 0 < v < 100 for v in values)
        if not ok or len(set(values)) != len(values):
            continue
        states = live_states(ticks, [float(v) for v in values])
        counts = states.assign(f=flips(states, "direction")).groupby(["instrument", "scale"])["f"].sum()
        expected.append(counts.reset_index().assign(ladder=ladder).rename(columns={"f": "reversals"}))
    expected = pd.concat(expected, ignore_index=True).astype({"reversals": "int64"})
    actual = spark_frame(history.ladder_reversal_counts(spark, tables))
    assert_equal_frames(actual, expected, ["ladder", "instrument", "scale"])


# ---------------------------------------------------------------- stored states


def stored_states(tables: str) -> dict:
    states = load(tables, "series_state")
    return {
        (r.instrument, r.scale): (r.seq, (r.direction, r.prev_ext, r.ext, r.price))
        for r in states.itertuples(index=False)
    }


def test_resume_overshoots(spark, tables):
    ticks, scales = valid_ticks(load(tables, "tick_history")), default_ladder(tables)
    expected = live_states(ticks, scales, stored=stored_states(tables))
    assert_equal_frames(spark_frame(feeds.resume_overshoots(spark, tables)), expected,
                        ["instrument", "scale", "seq"])


def final_states(ticks: pd.DataFrame, scales, tables: str) -> pd.DataFrame:
    """Final state of every default series and every stored one; untouched stored series unchanged."""
    known = stored_states(tables)
    others = sorted({scale for _, scale in known} - set(scales))
    new = live_states(ticks, [*scales, *others], stored=known)
    new = new[[scale in scales or (name, scale) in known for name, scale in zip(new["instrument"], new["scale"])]]
    last = new.sort_values("seq").groupby(["instrument", "scale"]).tail(1)
    stored = load(tables, "series_state")[["instrument", "scale", "seq", "time", "direction", "prev_ext", "ext", "price"]]
    keep = stored.merge(last[["instrument", "scale"]], how="left", indicator=True)
    untouched = keep[keep["_merge"] == "left_only"].drop(columns="_merge")
    return pd.concat([last, untouched], ignore_index=True)


def test_state_resume(spark, tables):
    ticks, scales = valid_ticks(load(tables, "tick_history")), default_ladder(tables)
    assert_equal_frames(spark_frame(feeds.state_resume(spark, tables)), final_states(ticks, scales, tables),
                        ["instrument", "scale"])


def test_live_roll_forward(spark, tables):
    live = spark_frame(quotes.quote_ingest(spark, tables))
    history_ticks = load(tables, "tick_history")[["instrument", "seq", "time", "bid", "ask"]]
    ticks = valid_ticks(pd.concat([history_ticks, live], ignore_index=True))
    expected = final_states(ticks, default_ladder(tables), tables)
    assert_equal_frames(spark_frame(feeds.live_roll_forward(spark, tables)), expected, ["instrument", "scale"])


def test_resuming_a_prefix_equals_a_full_scan(spark, tables):
    ticks = read_ticks(spark, tables)
    scales = default_ladder(tables)
    cut = ticks.approxQuantile("seq", [0.5], 0.0)[0]
    prefix_state = overshoot_scan(ticks.filter(f"seq <= {cut}"), scales, emit="last")
    resumed = overshoot_scan(ticks.filter(f"seq > {cut}"), scales, initial_state=prefix_state)
    full = overshoot_scan(ticks, scales).filter(f"seq > {cut}")
    assert_equal_frames(spark_frame(resumed), spark_frame(full), ["instrument", "scale", "seq"])


# ---------------------------------------------------------------- keyed JSON


def java_double(value: float) -> str:
    """The JVM's Double.toString: shortest round-trip digits, plain in [1e-3, 1e7), else d.dddE<n>."""
    if value == 0:
        return "0.0"
    digits, exponent = np.format_float_scientific(value, unique=True, trim="-").split("e")
    mantissa = digits.replace(".", "").lstrip("-")
    point = int(exponent)
    sign = "-" if value < 0 else ""
    if 1e-3 <= abs(value) < 1e7:
        if point >= 0:
            whole = mantissa[: point + 1].ljust(point + 1, "0")
            frac = mantissa[point + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-point - 1) + mantissa
        return f"{sign}{whole}.{frac}"
    return f"{sign}{mantissa[0]}.{mantissa[1:] or '0'}E{point}"


def test_java_double_form():
    cases = {5.0: "5.0", 3.15: "3.15", 0.02: "0.02", 1e-4: "1.0E-4", 1.25e7: "1.25E7", 100.0: "100.0", 0.001: "0.001"}
    assert {v: java_double(v) for v in cases} == cases


def test_series_key(spark, tables):
    states = load(tables, "series_state")
    expected = states[["instrument", "scale"]].assign(
        key=[f"{i}_{java_double(s)}" for i, s in zip(states["instrument"], states["scale"])]
    )
    assert_equal_frames(spark_frame(feeds.series_keys(spark, tables)), expected, ["instrument", "scale"])


def decoded(frame: pd.DataFrame, fields) -> pd.DataFrame:
    values = [json.loads(v) for v in frame["value"]]
    assert all(sorted(v) == sorted(fields) for v in values)
    return pd.DataFrame({f: [v[f] for v in values] for f in fields})


def test_encode_overshoots(spark, tables):
    states = load(tables, "series_state")
    actual = spark_frame(feeds.encode_stored_states(spark, tables))
    fields = ["scale", "direction", "prevExt", "ext", "price"]
    got = pd.concat([actual[["key", "offset", "timestamp"]], decoded(actual, fields)], axis=1)
    expected = pd.DataFrame({
        "key": [f"{i}_{java_double(s)}" for i, s in zip(states["instrument"], states["scale"])],
        "offset": states["seq"], "timestamp": states["time"], "scale": states["scale"],
        "direction": states["direction"], "prevExt": states["prev_ext"], "ext": states["ext"], "price": states["price"],
    })
    assert_equal_frames(got, expected, ["key"])


def test_dc_events_json(spark, tables):
    events = spark_frame(history.events(spark, tables))
    actual = spark_frame(feeds.dc_events_json(spark, tables))
    got = pd.concat([actual[["key", "offset", "timestamp"]], decoded(actual, ["scale", "direction", "prevExt"])], axis=1)
    expected = pd.DataFrame({
        "key": [f"{i}_{java_double(s)}" for i, s in zip(events["instrument"], events["scale"])],
        "offset": events["seq"], "timestamp": events["time"], "scale": events["scale"],
        "direction": events["direction"], "prevExt": events["prev_ext"],
    })
    assert_equal_frames(got, expected, ["key", "offset"])


def test_state_snapshot_decodes_to_current_states(spark, tables):
    snapshot = spark_frame(feeds.state_snapshot_feed(spark, tables))
    values = decoded(snapshot, ["scale", "direction", "prevExt", "ext", "price"])
    got = pd.DataFrame({
        "instrument": [k.rsplit("_", 1)[0] for k in snapshot["key"]],
        "scale": values["scale"], "seq": snapshot["offset"], "time": snapshot["timestamp"],
        "direction": values["direction"], "prev_ext": values["prevExt"], "ext": values["ext"], "price": values["price"],
    })
    expected = spark_frame(history.current_states(spark, tables))
    assert_equal_frames(got, expected, ["instrument", "scale"])


def test_current_states_are_read_back_by_resume(spark, tables):
    final = history.current_states(spark, tables)
    again = overshoot_scan(read_ticks(spark, tables), default_ladder(tables), emit="last", initial_state=final)
    assert_equal_frames(spark_frame(again), spark_frame(final), ["instrument", "scale"])
    assert read_states(spark, tables).count() > 0
