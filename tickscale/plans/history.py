"""Batch jobs over the tick history.

Every job takes the session and the folder holding the tables, reads
``tick_history`` (and the ``default`` ladder of ``scale_sets``) and returns a
DataFrame. The detector runs once per job through
:func:`tickscale.operators.scan.overshoot_scan`, which emits exactly the rows
the job needs (every state, changed states, events, trends or final states),
so no job shuffles the full state table a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.functions.scales import DEFAULT_LADDER, fan_out_scales, ladder_scales, valid_ladders
from tickscale.functions.ticks import distinct_ticks, mid_price as with_mid, tick_validation as tick_reasons
from tickscale.functions.ticks import valid_ticks
from tickscale.operators.changes import SERIES, conflate, seconds_between, utc_day
from tickscale.operators.scan import classic_scan, magnitude_scan, overshoot_scan
from tickscale.session import job_dir
from tickscale.sources.tables import read_scale_sets, read_ticks, write_table

STATE_COLS = ["instrument", "scale", "seq", "time", "direction", "prev_ext", "ext", "price"]
EVENT_COLS = ["instrument", "scale", "seq", "time", "direction", "prev_ext", "is_initial"]
# Relative accuracy of the quantile sketches: ranks are within n/10000.
QUANTILE_ACCURACY = 10000


def history_inputs(spark: SparkSession, tables_dir: str, ladder: str = DEFAULT_LADDER):
    """The tick history and the checked scales of ``ladder``."""
    return read_ticks(spark, tables_dir), ladder_scales(read_scale_sets(spark, tables_dir), ladder)


# ---------------------------------------------------------------- ticks


def mid_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct history tick with its mid; invalid ticks are kept."""
    return with_mid(distinct_ticks(read_ticks(spark, tables_dir)))


def tick_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct history tick with its copies and the reason the detector skips it; skipped ones go to a quarantine."""
    return validate_ticks(read_ticks(spark, tables_dir), job_dir(spark, "tick_validation"))


def validate_ticks(ticks: DataFrame, out_dir: str) -> DataFrame:
    """Write ``checked``, every distinct tick with its reason, and ``quarantine``, those with one, below ``out_dir``; return the first."""
    checked = write_table(tick_reasons(ticks), out_dir + "/checked")
    write_table(checked.where("reason is not null"), out_dir + "/quarantine")
    return checked


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid distinct tick repeated once per default scale, with its mid.

    Repeats are removed before the fan-out, so the de-duplication shuffle
    carries one row per tick rather than one per tick and scale.
    """
    ticks, scales = history_inputs(spark, tables_dir)
    good = distinct_ticks(valid_ticks(ticks))
    return fan_out_scales(good, scales).select("instrument", "scale", "seq", "time", "bid", "ask", "mid")


# ---------------------------------------------------------------- states


def overshoot_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live detector's state after every valid tick of every default series."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales)


def changed_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The states that differ from their series' previous state, as the feed publishes them."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, emit="changed")


def scaled_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the tick's distances from the prior extrema in units of the scale."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, distances=True).select(*SERIES, "seq", "os", "e_dist")


def dchange_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the directional change in force: its seq, direction and prev_ext.

    ``prev_ext`` changes only at events, so the state's own value is the
    event's; the scan tracks the seq of the latest event.
    """
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, event_seq=True).select(
        *SERIES, "seq", "dc_seq", "direction", "prev_ext"
    )


def scaled_seed_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live detector with each series seeded at its own scale instead of 1%."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, seed="scale")


def current_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every series after the whole history, ready to store for a resume."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, emit="last")


def conflate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last state (highest seq) of each series per UTC day of the tick time."""
    ticks, scales = history_inputs(spark, tables_dir)
    return conflate(overshoot_scan(ticks, scales, emit="daily"))


# ---------------------------------------------------------------- events


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every directional change of every series, with each series' opening event flagged."""
    ticks, scales = history_inputs(spark, tables_dir)
    return overshoot_scan(ticks, scales, emit="events").select(*EVENT_COLS)


def reversal_counts_of(event_rows: DataFrame) -> DataFrame:
    """Events and reversals per series; each series has one opening event."""
    return (
        event_rows.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("reversals", F.col("events") - 1)
    )


def reversal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many times each instrument reversed at each default scale.

    Only events cross from the scan back to the JVM, and the count is
    aggregated map-side before its small shuffle.
    """
    return reversal_counts_of(events(spark, tables_dir))


def reversal_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversals per series and UTC day of the reversal's tick time."""
    rev = events(spark, tables_dir).filter(~F.col("is_initial"))
    return rev.groupBy(*SERIES, utc_day("time").alias("day")).agg(F.count(F.lit(1)).alias("reversals"))


def reversal_gap_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with ``gap_s``: seconds since the series' previous reversal (null if there was none).

    The scan carries the time of each series' previous reversal, so the gap
    needs no window and no second shuffle, however many events a series has.
    """
    ticks, scales = history_inputs(spark, tables_dir)
    rows = overshoot_scan(ticks, scales, emit="events", gaps=True)
    gap = F.when(~F.col("is_initial"), seconds_between(F.col("time"), F.col("prev_reversal_time")))
    return rows.withColumn("gap_s", gap)


def dc_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversal count and the mean, min and max time between consecutive reversals per series."""
    gaps = reversal_gap_rows(spark, tables_dir)
    return gaps.groupBy(*SERIES).agg(
        F.count_if(~F.col("is_initial")).alias("reversals"),
        F.count("gap_s").alias("gaps"),
        F.avg("gap_s").alias("mean_gap_s"),
        F.min("gap_s").alias("min_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
    )


def approx_dc_interval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scale, the exact gap count and sketched median and 90th percentile of the gaps."""
    gaps = reversal_gap_rows(spark, tables_dir).filter(F.col("gap_s").isNotNull())
    q = F.percentile_approx("gap_s", [0.5, 0.9], QUANTILE_ACCURACY)
    return gaps.groupBy("scale").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "scale", "gaps", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s")
    )


# ---------------------------------------------------------------- trends


def trend_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trend between consecutive directional changes, with its overshoot."""
    ticks, scales = history_inputs(spark, tables_dir)
    trends = overshoot_scan(ticks, scales, emit="trends")
    pct = F.lit(100) * F.abs(F.col("final_ext") - F.col("start_price")) / F.col("start_price")
    return trends.withColumn("overshoot_pct", pct)


def _ratio_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    trends = trend_segments(spark, tables_dir)
    counted = F.col("complete") & ~F.col("initial")
    return trends.withColumn("ratio", F.when(counted, F.col("overshoot_pct") / F.col("scale")))


def overshoot_ratio_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, how many complete later trends there are and their mean and max overshoot ratio."""
    return _ratio_trends(spark, tables_dir).groupBy(*SERIES).agg(
        F.count("ratio").alias("trends"),
        F.avg("ratio").alias("mean_ratio"),
        F.max("ratio").alias("max_ratio"),
    )


def approx_overshoot_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scale, the exact trend count and sketched 50th, 90th and 99th percentile ratios."""
    ratios = _ratio_trends(spark, tables_dir).filter(F.col("ratio").isNotNull())
    q = F.percentile_approx("ratio", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ratios.groupBy("scale").agg(F.count(F.lit(1)).alias("trends"), q.alias("_q")).select(
        "scale", "trends", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def scaling_law_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, the least-squares line ln(reversals) = intercept + slope*ln(scale).

    Only scales with at least one reversal enter the fit; slope and
    intercept are null with fewer than two of them.
    """
    counts = reversal_counts(spark, tables_dir)
    used = F.col("reversals") > 0
    y = F.when(used, F.ln(F.col("reversals").cast("double")))
    x = F.when(used, F.ln(F.col("scale")))
    fit = counts.groupBy("instrument").agg(
        F.count_if(used).alias("n_scales"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
    )
    enough = F.col("n_scales") >= 2
    return fit.select(
        "instrument",
        "n_scales",
        F.when(enough, F.col("_slope")).alias("slope"),
        F.when(enough, F.col("_intercept")).alias("intercept"),
    )


# ---------------------------------------------------------------- other detectors


def classic_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The textbook detector's mode and extremum after every valid tick of every series."""
    ticks, scales = history_inputs(spark, tables_dir)
    return classic_scan(ticks, scales)


def magnitude_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older detector's state, with its largest overshoot and distance from the extremum."""
    ticks, scales = history_inputs(spark, tables_dir)
    return magnitude_scan(ticks, scales).select(
        *SERIES, "seq", "time", "direction", "prev_ext", "ext", "max_os", "ext_dist"
    )


def classic_vs_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the live detector's reversals against the textbook detector's mode switches."""
    ticks, scales = history_inputs(spark, tables_dir)
    live = reversal_counts_of(overshoot_scan(ticks, scales, emit="events")).select(
        *SERIES, F.col("reversals").alias("live_reversals")
    )
    switches = (
        classic_scan(ticks, scales, emit="switches")
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("classic_switches"))
    )
    joined = live.join(switches, list(SERIES), "left")
    classic = F.coalesce(F.col("classic_switches"), F.lit(0)).cast("bigint")
    return joined.select(
        *SERIES,
        "live_reversals",
        classic.alias("classic_switches"),
        (classic - F.col("live_reversals")).alias("difference"),
    )


def seed_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, reversals with the fixed 1% seed against a seed at the series' own scale."""
    ticks, scales = history_inputs(spark, tables_dir)
    fixed = reversal_counts_of(overshoot_scan(ticks, scales, emit="events")).select(
        *SERIES, F.col("reversals").alias("reversals_fixed")
    )
    scaled = reversal_counts_of(overshoot_scan(ticks, scales, emit="events", seed="scale")).select(
        *SERIES, F.col("reversals").alias("reversals_scaled")
    )
    return fixed.join(scaled, list(SERIES)).withColumn(
        "differ", F.col("reversals_fixed") != F.col("reversals_scaled")
    )


# ---------------------------------------------------------------- ladders


def ladder_reversal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversals of every instrument at every scale of every valid ladder.

    Invalid ladders are rejected before scanning. The detector runs once
    over the union of the valid ladders' scales (a series does not depend on
    the ladder it came from), and the counts are joined back to the ladders.
    Without a valid ladder there are no rows.
    """
    scale_sets = read_scale_sets(spark, tables_dir)
    ladders = valid_ladders(scale_sets)
    union = sorted({s for values in ladders.values() for s in values}, reverse=True)
    ticks = read_ticks(spark, tables_dir)
    counts = reversal_counts_of(overshoot_scan(ticks if union else ticks.limit(0), union or [1.0], emit="events"))
    members = spark.createDataFrame(
        [(name, float(s)) for name, values in ladders.items() for s in values], "ladder string, scale double"
    )
    return counts.join(members, "scale").select("ladder", "instrument", "scale", "reversals")
