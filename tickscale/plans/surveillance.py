"""Jobs that look at all scales of an instrument together, restart from daily snapshots, and restate history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscale.functions.codecs import encode_dchanges
from tickscale.functions.scales import ladder_scales
from tickscale.functions.ticks import valid_ticks
from tickscale.operators import series
from tickscale.operators.changes import SERIES
from tickscale.operators.scan import STATE_DDL, Scan, overshoot_scan, with_timestamps
from tickscale.plans.history import EVENT_COLS, history_inputs
from tickscale.session import job_dir, table_path
from tickscale.sources.tables import STATE_SCHEMA, read_scale_sets, read_ticks, write_feed, write_table

COARSE_LADDER = "coarse"


def lead_times(ticks: DataFrame, scales) -> DataFrame:
    """Per instrument and scale but the smallest: reversals, and those that the next finer scale had already made, with their lead.

    The detector follows all scales of an instrument in one task, so each
    reversal is compared with the finer series on the spot, and only sums leave
    the scan.
    """
    schema = "instrument string, scale double, finer_scale double, reversals long, led long, total_lead long, max_lead long"
    found = Scan(ticks, scales).rows(schema, series.lead_rows, together=True, scales=sorted(scales, reverse=True))
    summed = found.groupBy(*SERIES, "finer_scale").agg(*[F.sum(c).alias(c) for c in ("reversals", "led", "total_lead")], F.max("max_lead").alias("max_lead"))
    mean = F.when(F.col("led") > 0, F.col("total_lead") / F.col("led") / 1e6)
    return summed.select(*SERIES, "finer_scale", "reversals", "led", mean.alias("mean_lead_s"), (F.col("max_lead") / 1e6).alias("max_lead_s"))


def reversal_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and how long before, the next finer scale had turned when a coarser one reversed."""
    return lead_times(*history_inputs(spark, tables_dir))


def market_surprise(ticks: DataFrame, scales, out_dir: str) -> DataFrame:
    """How unusually each instrument moved on each day: ``instrument, day, ticks, transitions, surprise``.

    The directions of an instrument's series at all ``scales`` form a pattern.
    How often one pattern follows another over the whole history gives the
    transition's probability p, and its surprise is -ln p. The transitions are
    written to ``out_dir``, with ``+`` and ``-`` for up and down, largest scale first.
    """
    schema = "instrument string, day int, before string, after string, n long"
    found = Scan(ticks, scales).rows(schema, series.pattern_rows, together=True, scales=sorted(scales, reverse=True))
    daily = write_table(found.groupBy("instrument", "day", "before", "after").agg(F.sum("n").alias("n")), out_dir + "/daily")
    counts = daily.where("before is not null").groupBy("instrument", "before", "after").agg(F.sum("n").alias("count"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("instrument", "before"))
    transitions = write_table(counts.withColumn("p", share), out_dir + "/transitions")
    known = daily.join(transitions.select("instrument", "before", "after", "p"), ["instrument", "before", "after"], "left")
    moved = F.col("before").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(moved, value)), F.lit(0))
    # Adding 0 turns the -0.0 of a certain transition into 0.0.
    return known.groupBy("instrument", F.date_from_unix_date("day").alias("day")).agg(
        F.sum(F.when(~moved, F.col("n"))).alias("ticks"), total(F.col("n")).alias("transitions"), (total(-F.log("p") * F.col("n")) + F.lit(0.0)).alias("surprise")
    )


def market_surprise_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument's surprise per day over the coarse ladder, as a warning of thin liquidity."""
    scales = ladder_scales(read_scale_sets(spark, tables_dir), COARSE_LADDER)
    return market_surprise(read_ticks(spark, tables_dir), scales, job_dir(spark, "market_surprise"))


def resume_from_snapshots(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """States after every tick, each continued from the last snapshot of its series before the tick.

    A snapshot and the ticks up to the next one are a unit of work of their own.
    Series of an instrument whose snapshots coincide share a unit, so a tick is
    moved once for all of them. ``snapshots`` are states with a ``day``; of
    those with equal seq the latest day counts. Ticks before a series' first
    snapshot are left out.
    """
    order = Window.partitionBy(*SERIES).orderBy("seq")
    last = snapshots.groupBy(*SERIES, "seq").agg(F.max_by(F.struct("day", "time", "price", "direction", "prev_ext", "ext"), "day").alias("state"))
    spans = last.select(*SERIES, "seq", "state.*").withColumn("until", F.coalesce(F.lead("seq").over(order), F.lit((1 << 63) - 1)))
    # One row per unit: its instrument, day and span, and the states of its series.
    keyed = spans.withColumn("instrument", F.struct("instrument", "day", F.col("seq").alias("since"), "until"))
    units = write_table(_packed_units(keyed), job_dir(ticks.sparkSession, "snapshot-units") + "/units")
    # Snapshots cut an instrument's ticks into slots; a unit covers one slot or several.
    cuts = units.groupBy("instrument").agg(F.array_sort(F.collect_set("since")).alias("cuts"))
    slot = F.size(F.filter("cuts", lambda x: x < F.col("at")))
    covered = units.join(cuts, "instrument").select(
        "instrument", "day", "since", "until", F.explode(F.sequence(F.size(F.filter("cuts", lambda x: x <= F.col("since"))), F.size(F.filter("cuts", lambda x: x < F.col("until"))))).alias("slot")
    )
    good = valid_ticks(ticks).select("instrument", F.col("seq").alias("at"), F.unix_micros("time").alias("time"), "mid")
    placed = good.join(cuts, "instrument").withColumn("slot", slot).drop("cuts").join(covered, ["instrument", "slot"])
    moving = placed.select("instrument", "day", "since", "until", F.col("at").alias("seq"), "time", "mid", F.lit(None).cast("binary").alias("states"))
    heads = units.select("instrument", "day", "since", "until", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("time"), F.lit(None).cast("double").alias("mid"), "states")
    unit = ["instrument", "since", "until", "day"]
    rows = moving.unionByName(heads).repartition(*unit).sortWithinPartitions(*unit, F.col("seq").asc_nulls_first())
    schema = STATE_DDL + ", snapshot_day date"
    return with_timestamps(rows.mapInArrow(partial(series.resumed_rows, names=[x.split()[0] for x in schema.split(", ")]), schema))


def _packed_units(keyed: DataFrame) -> DataFrame:
    grouped = keyed.withColumn("time", F.unix_micros("time")).groupBy("instrument").agg(F.collect_list(F.struct("scale", "seq", "time", "price", "direction", "prev_ext", "ext")).alias("states"))
    flat = grouped.select("instrument.*", "states")

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            packed = [series.pack_states([series.State(started=True, **x) for x in states]) for states in batch.column("states").to_pylist()]
            yield pa.record_batch([*(batch.column(c) for c in ("instrument", "day", "since", "until")), pa.array(packed, pa.binary())], ["instrument", "day", "since", "until", "states"])

    return flat.mapInArrow(run, "instrument string, day date, since long, until long, states binary")


def hot_series_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescan the recent history from stored daily snapshots, each day of a series on its own."""
    snapshots = spark.read.schema(STATE_SCHEMA + ", day date").parquet(table_path(tables_dir, "state_snapshots"))
    return resume_from_snapshots(read_ticks(spark, tables_dir), snapshots)


def restated_events(ticks: DataFrame, withdrawn, scales, out_dir: str) -> DataFrame:
    """What withdrawing some ticks changes in the directional changes: events to retract and events to add.

    ``withdrawn`` is a condition on a tick. The corrected events and a feed of
    the corrections, keyed like the feed of events, are written to ``out_dir``.
    """
    scanned = lambda rows, name: write_table(overshoot_scan(rows, scales, emit="events").select(*EVENT_COLS), f"{out_dir}/{name}")
    old, new = scanned(ticks, "former_events"), scanned(ticks.where(~F.coalesce(withdrawn, F.lit(False))), "events")
    changes = old.exceptAll(new).withColumn("action", F.lit("retract")).unionByName(new.exceptAll(old).withColumn("action", F.lit("add")))
    corrections = write_table(changes.select("action", *EVENT_COLS), out_dir + "/corrections")
    for action in ("retract", "add"):
        write_feed(encode_dchanges(corrections.where(F.col("action") == action)), f"{out_dir}/dchange_corrections/action={action}")
    return corrections


def dchange_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraw the ticks with crossed books and return the corrections to the directional changes."""
    ticks, scales = history_inputs(spark, tables_dir)
    return restated_events(ticks, F.col("bid") > F.col("ask"), scales, job_dir(spark, "dchange_restatement"))
