"""Quote, feed and state-table jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from tickscale.plans import feeds, quotes
from tickscale.plans.sql import compose

from frames import assert_same_rows, duck, to_pandas

JOBS = {
    "read_quotes": quotes.read_quotes_distinct,
    "parse_quotes_keep": quotes.parse_quotes_keep,
    "quote_ingest": quotes.quote_ingest,
    "book_levels": quotes.book_levels_job,
    "top_of_book": quotes.top_of_book,
    "quote_time": quotes.quote_time_job,
    "quote_error_report": quotes.quote_error_report,
    "quote_activity_hourly": quotes.quote_activity_hourly,
    "quote_lateness": quotes.quote_lateness,
    "redelivery_report": quotes.redelivery_report,
    "validate_scales": feeds.validate_scales,
    "decode_overshoots": feeds.overshoot_feed,
    "decode_dchanges": feeds.dchange_feed,
    "latest_overshoots": feeds.latest_overshoots,
    "dchange_table_refresh": feeds.dchange_table_refresh,
    "dc_feed_check": feeds.dc_feed_check,
    "overshoot_feed_check": feeds.overshoot_feed_check,
    "dc_feed_counts": feeds.dc_feed_counts,
    "dchange_feed_build": feeds.dchange_feed_build,
    "split_series_key": feeds.split_keys,
}
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    actual = to_pandas(JOBS[name](spark, tables))
    assert_same_rows(actual, duck(tables, compose(name)))


# The live quotes take the place of the tick history: the detector's SQL
# then describes the application run over the quote dump.
def quote_ticks_view() -> dict[str, str]:
    return {"tick_history": compose("quote_ingest")}


# Keys as DuckDB prints a double; equal to the feed's form for the default
# ladder, whose scales all lie between 0.001 and 10000000.
WITH_KEY = "SELECT *, instrument || '_' || CAST(scale AS VARCHAR) AS key FROM ({})"


@pytest.mark.parametrize("folder", FOLDERS)
def test_overshoot_feed_build_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    actual = to_pandas(feeds.overshoot_feed_build(spark, tables))
    expected = duck(tables, WITH_KEY.format(compose("drop_unchanged")), quote_ticks_view())
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reversal_app_batch_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    actual = to_pandas(feeds.reversal_app_batch(spark, tables))
    assert_same_rows(actual, duck(tables, compose("directional_changes"), quote_ticks_view()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_backfill_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    actual = to_pandas(feeds.history_backfill(spark, tables))
    assert_same_rows(actual, duck(tables, compose("directional_changes")))
