"""The tick-history jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from tickscale.plans import history
from tickscale.plans.sql import compose

from frames import assert_same_rows, duck, to_pandas

JOBS = {
    "reversal_counts": history.reversal_counts,
    "reversal_counts_daily": history.reversal_counts_daily,
    "mid_price": history.mid_price,
    "tick_validation": history.tick_validation,
    "fan_out_scales": history.fan_out,
    "overshoot_scan": history.overshoot_states,
    "drop_unchanged": history.changed_states,
    "scaled_distances": history.scaled_distances,
    "dchange_state": history.dchange_state,
    "directional_changes": history.events,
    "current_states": history.current_states,
    "conflate_daily": history.conflate_daily,
    "dc_interval_stats": history.dc_interval_stats,
    "trend_segments": history.trend_segments,
    "overshoot_ratio_stats": history.overshoot_ratio_stats,
    "scaling_law_fit": history.scaling_law_fit,
}
# Aggregates whose summation order differs between the engines.
RELATIVE = {"dc_interval_stats": 1e-12, "overshoot_ratio_stats": 1e-12, "scaling_law_fit": 1e-9}


def test_skipped_ticks_are_quarantined(spark, data_root, scratch_dir):
    checked = history.validate_ticks(history.read_ticks(spark, os.path.join(data_root, "odd")), scratch_dir)
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert not quarantined.isEmpty()
    assert_same_rows(to_pandas(quarantined), to_pandas(checked.where("reason is not null")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    actual = to_pandas(JOBS[name](spark, tables))
    expected = duck(tables, compose(name))
    assert_same_rows(actual, expected, rel=RELATIVE.get(name, 0.0))
