"""Comparing each row with its predecessor, across the ranges a long series is cut into."""

from __future__ import annotations

import pytest

from tickscale.operators.changes import direction_flips, direction_runs, drop_unchanged, ordered_flips, with_previous
from tickscale.plans.feeds import upsert_latest

STATES = "instrument string, scale double, seq bigint, direction int, prev_ext double, ext double, price double"
DIRECTIONS = [1, 1, -1, -1, -1, 1, 1, -1, 1, 1, 1, -1]


@pytest.fixture()
def states(spark):
    rows = [("A", 1.0, 3 * i, d, 99.0, 100.0, 100.0) for i, d in enumerate(DIRECTIONS)]
    return spark.createDataFrame([*rows, ("B", 1.0, 40, -1, 5.0, 4.0, 4.5)], STATES)


@pytest.mark.parametrize("chunk", [1, 4, 7, 1000])
def test_previous_row_for_any_range_width(states, chunk):
    found = {(r.instrument, r.seq): r._prev and r._prev.seq for r in with_previous(states, ["seq"], chunk=chunk).collect()}
    assert found == {("A", 3 * i): 3 * (i - 1) if i else None for i in range(len(DIRECTIONS))} | {("B", 40): None}


@pytest.mark.parametrize("chunk", [1, 4, 7, 1000])
def test_flips_and_changed_states_for_any_range_width(states, chunk):
    flips = [0] + [i for i in range(1, len(DIRECTIONS)) if DIRECTIONS[i] != DIRECTIONS[i - 1]]
    expected = {("A", 3 * i, i == 0) for i in flips} | {("B", 40, True)}
    repeated = states.unionAll(states)
    assert sorted((r.instrument, r.seq, r.is_initial) for r in direction_flips(repeated, chunk=chunk).collect()) == sorted(expected)
    kept = sorted((r.instrument, r.seq) for r in drop_unchanged(states, chunk=chunk).collect())
    assert kept == sorted((name, seq) for name, seq, _ in expected)


def test_merging_into_a_table_of_latest_rows(spark):
    columns = "instrument string, scale double, seq bigint, direction int"
    stored = spark.createDataFrame([("A", 1.0, 5, 1), ("B", 1.0, 9, 1), ("C", 1.0, 2, -1)], columns)
    updates = spark.createDataFrame([("A", 1.0, 7, -1), ("A", 1.0, 6, 1), ("B", 1.0, 8, -1), ("D", 2.0, 1, 1)], columns)
    merged = upsert_latest(stored, updates, "seq", ["direction"])
    assert sorted(map(tuple, merged.collect())) == [("A", 1.0, 7, -1), ("B", 1.0, 9, 1), ("C", 1.0, 2, -1), ("D", 2.0, 1, 1)]


def test_flips_of_a_feed_as_written_and_of_any_other(spark):
    """Made-up directions; rows in order leave few runs, and rows in any other order give the same flips."""
    made = [("A", s, i, 1 if (i // 50) % 2 == 0 else -1) for s in (0.5, 2.0) for i in range(400)]
    schema = "instrument string, scale double, seq bigint, direction int"
    ordered = spark.createDataFrame(made, schema).coalesce(1)
    assert direction_runs(ordered, "seq").count() == 16
    expected = sorted((s, i, i == 0) for s in (0.5, 2.0) for i in range(0, 400, 50))
    for rows in (ordered, spark.createDataFrame(made[::2] + made[1::2], schema), spark.createDataFrame(made[::-1], schema)):
        assert sorted((r.scale, r.seq, r.is_initial) for r in ordered_flips(rows).collect()) == expected
