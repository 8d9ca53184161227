"""Batch jobs that build, read back and check the keyed JSON feeds and the state table.

The live application publishes two feeds: every changed overshoot state
(``overshoots``) and every directional change (``dchange``), keyed
``<instrument>_<scale>``. The jobs here rebuild both from raw quotes or from
the tick history, read a feed back as the input of the next stage, keep the
latest-state tables the application's state stores held, and check a feed's
laws.

Every job that writes does so below the shared checkpoint folder, one new
folder per run. Feeds and results are made from stored events or from the
stored pieces of a scan, never by running the detector a second time, and a lost
executor never forces a recomputation from the raw messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.functions.codecs import (
    decode_dchanges,
    decode_overshoots,
    encode_dchanges,
    encode_overshoots,
    key_instrument,
    key_scale,
    series_key,
)
from tickscale.functions.scales import ladder_scales
from tickscale.functions.scales import validate_scales as ladder_checks
from tickscale.operators.changes import SERIES, STATE_FIELDS, direction_flips, latest_per_series, ordered_flips, utc_day, with_previous
from tickscale.operators.scan import Scan, overshoot_scan
from tickscale.plans.history import EVENT_COLS, STATE_COLS, history_inputs
from tickscale.plans.quotes import ingest, quotes_table
from tickscale.session import job_dir, table_path
from tickscale.sources.tables import (
    read_dchange_messages,
    read_feed,
    read_overshoot_messages,
    read_scale_sets,
    read_states,
    write_feed,
    write_table,
)

DECODED_COLS = ["instrument", "scale", "offset", "msg_time", "direction", "prev_ext"]
# What names a message of a topic, however often it is delivered.
MESSAGE_ID = ("kafka_partition", "offset")
FEED_EVENT_COLS = [*DECODED_COLS, "is_initial", "key"]


def _sub(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


# ---------------------------------------------------------------- keys and codecs


def series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed key of every stored series."""
    states = read_states(spark, tables_dir)
    return states.select("instrument", "scale", series_key().alias("key"))


def split_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument and scale of every distinct key of the overshoot feed."""
    raw = read_overshoot_messages(spark, table_path(tables_dir, "overshoot_messages"))
    keys = raw.select("key").distinct()
    return keys.select("key", key_instrument().alias("instrument"), key_scale().alias("scale"))


def encode_stored_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored states as overshoot-feed messages: key, JSON value, offset = seq, timestamp = time."""
    return encode_overshoots(read_states(spark, tables_dir))


def overshoot_feed(spark: SparkSession, tables_dir: str, distinct_on=MESSAGE_ID) -> DataFrame:
    """Good messages of the overshoot feed dump as typed rows, repeated deliveries removed unless ``distinct_on`` is None."""
    raw = read_overshoot_messages(spark, table_path(tables_dir, "overshoot_messages"))
    return decode_overshoots(raw, distinct_on).select(*DECODED_COLS, "ext", "price")


def dchange_feed(spark: SparkSession, tables_dir: str, distinct_on=MESSAGE_ID) -> DataFrame:
    """Good messages of the directional-change feed dump as typed rows, repeated deliveries removed unless ``distinct_on`` is None."""
    raw = read_dchange_messages(spark, table_path(tables_dir, "dchange_messages"))
    return decode_dchanges(raw, distinct_on).select(*DECODED_COLS)


def validate_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ladder, counts of null, out-of-range and repeated scales and whether it is usable."""
    return ladder_checks(read_scale_sets(spark, tables_dir))


# ---------------------------------------------------------------- latest-state tables


def upsert_latest(table: DataFrame | None, updates: DataFrame, order: str, fields) -> DataFrame:
    """Merge ``updates`` into a latest-row table keyed by series: the row with the highest ``order`` wins.

    A series absent from ``updates`` keeps its row; a late update with a
    lower ``order`` does not replace a newer row. The merge is one
    aggregation with map-side partial results, so a busy series costs one
    row per task before the shuffle.
    """
    rows = updates if table is None else table.unionByName(updates)
    return latest_per_series(rows, order, fields)


def latest_overshoots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every series of the overshoot feed: its good message with the highest offset."""
    fields = ["msg_time", "direction", "prev_ext", "ext", "price"]
    feed = overshoot_feed(spark, tables_dir, distinct_on=None)
    return upsert_latest(None, feed, "offset", fields).select(
        *DECODED_COLS, "ext", "price"
    )


def dchange_table_refresh(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the directional-change feed into the table of the latest change per series.

    ``table_dir`` names a table written by an earlier run, merged with the
    feed; the merged table is written to a new folder and returned.
    """
    previous = spark.read.parquet(table_dir) if table_dir else None
    feed = dchange_feed(spark, tables_dir, distinct_on=None)
    merged = upsert_latest(previous, feed, "offset", ["msg_time", "direction", "prev_ext"])
    out = _sub(job_dir(spark, "dchange_table"), "latest_dchange")
    return write_table(merged.select(*DECODED_COLS), out)


# ---------------------------------------------------------------- feed checks


def dc_feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series of the dchange feed: messages, opening direction, repeated directions and ``ok``."""
    rows = with_previous(dchange_feed(spark, tables_dir), ["direction"], "offset")
    first = F.col("_prev").isNull()
    repeat = ~first & (F.col("direction") == F.col("_prev.direction"))
    summary = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by("direction", "offset").alias("first_direction"),
        F.count_if(repeat).alias("repeats"),
    )
    ok = (F.col("first_direction") == 1) & (F.col("repeats") == 0)
    return summary.withColumn("ok", ok)


def overshoot_feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series of the overshoot feed: messages, trends pointing the wrong way, unchanged repeats and ``ok``."""
    rows = with_previous(overshoot_feed(spark, tables_dir), STATE_FIELDS, "offset")
    bad_trend = F.col("direction") * (F.col("ext") - F.col("prev_ext")) <= F.lit(0.0)
    unchanged = F.col("_prev").isNotNull() & (F.struct(*STATE_FIELDS) == F.col("_prev"))
    summary = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(bad_trend).alias("bad_trend"),
        F.count_if(unchanged).alias("unchanged"),
    )
    return summary.withColumn("ok", (F.col("bad_trend") == 0) & (F.col("unchanged") == 0))


def dc_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversals per series and UTC day of broker time, as the dchange feed publishes them."""
    rows = with_previous(dchange_feed(spark, tables_dir), ["direction"], "offset")
    reversal = F.col("_prev").isNotNull() & (F.col("direction") != F.col("_prev.direction"))
    return (
        rows.filter(reversal)
        .groupBy(*SERIES, utc_day("msg_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("reversals"))
    )


# ---------------------------------------------------------------- feed builders


def feed_events(overshoots: DataFrame) -> DataFrame:
    """Directional changes of decoded overshoot rows: one per direction flip in offset order, plus each opening."""
    return direction_flips(overshoots, order="offset").select(*FEED_EVENT_COLS)


def dchange_feed_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the overshoot feed dump, written as the keyed JSON dchange feed; returns the events."""
    raw = read_overshoot_messages(spark, table_path(tables_dir, "overshoot_messages"))
    # a repeated delivery flips no direction, so repeats need no shuffle of their own
    decoded = decode_overshoots(raw, distinct_on=None).select(*DECODED_COLS, "key")
    out = job_dir(spark, "dchange_feed")
    events = write_table(feed_events(decoded), _sub(out, "events"))
    write_feed(encode_dchanges(events, order="offset", time="msg_time"), _sub(out, "dchange"))
    return events


def build_overshoot_feed(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Validate the quote dump, scan it at the default ladder and write the feed of changed states.

    Writes ``ticks`` and ``quarantine`` (see :func:`tickscale.plans.quotes.ingest`),
    and the feed ``overshoots`` below ``out``; returns the kept states with
    their key, which are made from the scan's stored pieces.
    """
    ticks_path, _ = ingest(quotes_table(spark, tables_dir), _sub(out, "ingest"))
    ticks = spark.read.parquet(ticks_path)
    scales = ladder_scales(read_scale_sets(spark, tables_dir))
    kept = overshoot_scan(ticks, scales, emit="changed")
    write_feed(encode_overshoots(kept), _sub(out, "overshoots"))
    return kept.withColumn("key", series_key())


def overshoot_feed_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed overshoot state of the live quotes, written as the keyed JSON overshoot feed."""
    return build_overshoot_feed(spark, tables_dir, job_dir(spark, "overshoot_feed"))


def reversal_app_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application over the quote dump: both feeds written, the events returned.

    The event stage reads the written overshoot feed back, as the live
    application does, so it runs on any such feed. Within a written feed the
    order of a series is its ``offset`` (the tick's seq).
    """
    out = job_dir(spark, "reversal_app")
    build_overshoot_feed(spark, tables_dir, out)
    feed = read_feed(spark, _sub(out, "overshoots"))
    # the feed was written once by this run, so it holds no repeated deliveries
    decoded = decode_overshoots(feed, distinct_on=None).select(*DECODED_COLS)
    events = ordered_flips(decoded, order="offset").select(
        *SERIES,
        F.col("offset").alias("seq"),
        F.col("msg_time").alias("time"),
        "direction",
        "prev_ext",
        "is_initial",
    )
    stored = write_table(events, _sub(out, "events"))
    write_feed(encode_dchanges(stored), _sub(out, "dchange"))
    return stored


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the tick history: write both feeds for every default series and return the events.

    Both feeds are made from the stored pieces of one scan; only the events are
    kept as a table as well.
    """
    ticks, scales = history_inputs(spark, tables_dir)
    out = job_dir(spark, "history_backfill")
    scan = Scan(ticks, scales)
    write_feed(encode_overshoots(scan.kept_states("changed")), _sub(out, "overshoots"))
    events = write_table(scan.kept_states("events").select(*EVENT_COLS), _sub(out, "events"))
    write_feed(encode_dchanges(events), _sub(out, "dchange"))
    return events


def dc_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directional changes of the tick history as dchange-feed messages."""
    ticks, scales = history_inputs(spark, tables_dir)
    return encode_dchanges(overshoot_scan(ticks, scales, emit="events"))


def state_snapshot_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every series after the history, written as one keyed JSON message per series."""
    ticks, scales = history_inputs(spark, tables_dir)
    snapshot = encode_overshoots(overshoot_scan(ticks, scales, emit="last"))
    return write_table(snapshot, _sub(job_dir(spark, "state_snapshot"), "snapshot"))


# ---------------------------------------------------------------- resuming stored states


def resume_overshoots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new state of the history's series, continuing stored states where they exist."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, initial_state=read_states(spark, tables_dir))


def roll_states(states: DataFrame, ticks: DataFrame, scales) -> DataFrame:
    """Final state of every series after applying ``ticks`` to stored ``states``.

    Series with a stored row continue from it; new series start from the
    seed; stored series without new ticks come back unchanged. That is the
    upsert of the state table by ``(instrument, scale)``, done by the scan
    itself in its one shuffle.
    """
    return overshoot_scan(ticks, scales, emit="last", initial_state=states).select(*STATE_COLS)


def state_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue the stored states over the tick history and write the updated state table."""
    ticks, scales = history_inputs(spark, tables_dir)
    final = roll_states(read_states(spark, tables_dir), ticks, scales)
    return write_table(final, _sub(job_dir(spark, "state_resume"), "series_state"))


def live_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the stored states through the history and then the live quotes; write the state table.

    Live quotes are validated first (bad ones go to the quarantine); their
    offsets follow every history seq, so one scan over the union applies
    both in order.
    """
    out = job_dir(spark, "live_roll_forward")
    ticks_path, _ = ingest(quotes_table(spark, tables_dir), _sub(out, "ingest"))
    live = spark.read.parquet(ticks_path).select("instrument", "seq", "time", "bid", "ask")
    history, scales = history_inputs(spark, tables_dir)
    ticks = history.select("instrument", "seq", "time", "bid", "ask").unionByName(live)
    final = roll_states(read_states(spark, tables_dir), ticks, scales)
    return write_table(final, _sub(out, "series_state"))

