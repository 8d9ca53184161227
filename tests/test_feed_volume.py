"""Feeds are written packed, and no second copy of their rows is kept."""

from __future__ import annotations

import os

import pytest

from tickscale.plans import feeds


@pytest.mark.parametrize("job", [feeds.overshoot_feed_build, feeds.history_backfill])
def test_states_are_written_once(spark, data_root, scratch_dir, monkeypatch, job):
    monkeypatch.setattr(feeds, "job_dir", lambda _, name: os.path.join(scratch_dir, name))
    job(spark, os.path.join(data_root, "sf0.001"))
    [out] = os.listdir(scratch_dir)
    assert "states" not in os.listdir(os.path.join(scratch_dir, out))
    files = [f for f in os.listdir(os.path.join(scratch_dir, out, "overshoots")) if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)
