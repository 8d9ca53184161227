"""Operators on rows that already hold overshoot states or directional changes.

The scans emit changed states, events and final states directly. The
operators here work on any such rows, for example a decoded feed, where the
order of a series is a column (``seq`` or a feed ``offset``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscale.session import ensure_checkpoint_dir

SERIES = ("instrument", "scale")
STATE_FIELDS = ("direction", "prev_ext", "ext", "price")
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds (both are at millisecond precision)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def series_window(order: str = "seq") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


# Width of the order ranges a per-series window is cut into, so one busy
# series is spread over many tasks instead of one.
ORDER_CHUNK = 1 << 20


def with_previous(
    rows: DataFrame,
    fields,
    order: str = "seq",
    keys=SERIES,
    chunk: int = ORDER_CHUNK,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``_prev``: a struct of ``fields`` from the row with the next lower ``order`` of the same ``keys``.

    ``_prev`` is null on the first row of each key. A plain ``lag`` over the
    key would put a busy key, which can hold a large share of all rows, into
    a single task. Here the order is cut into ranges of ``chunk`` values:
    ``lag`` runs within each (key, range), and only the first rows of the
    ranges, each carrying the last row of its own range, go through a second
    ``lag`` over the whole key. The result equals the plain ``lag``.
    ``order`` must be unique within a key.

    ``keep`` is a condition on a row and its ``_prev``; rows that fail it are
    left out. All but the first rows of the ranges are tested before the
    result is written to the checkpoint folder, so a selective condition
    stores few rows. ``rows`` is computed once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = list(keys)
    packed = F.struct(*fields)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranged = rows.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk))).select(
        "*",
        F.lag(packed).over(inner).alias("_prev"),
        (F.row_number().over(inner) == 1).alias("_opens"),
        F.last(packed).over(whole).alias("_end"),
    )
    ranged = ranged.withColumn("_end", F.when(F.col("_opens"), F.col("_end")))
    if keep is not None:
        ranged = ranged.where(F.col("_opens") | keep)
    ranged = ranged.checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_chunk")
    first = ranged.where("_opens").withColumn("_prev", F.lag("_end").over(earlier))
    if keep is not None:
        first = first.where(keep)
    return ranged.where("not _opens").unionByName(first).drop("_chunk", "_opens", "_end")


def drop_unchanged(states: DataFrame, order: str = "seq", chunk: int = ORDER_CHUNK) -> DataFrame:
    """Keep a state when it differs from its series' previous state in any field.

    Only consecutive repeats are dropped; the first state of a series is
    kept. Fields are compared exactly.
    """
    changed = F.col("_prev").isNull() | ~F.struct(*STATE_FIELDS).eqNullSafe(F.col("_prev"))
    return with_previous(states, STATE_FIELDS, order, chunk=chunk, keep=changed).drop("_prev")


def direction_flips(rows: DataFrame, order: str = "seq", chunk: int = ORDER_CHUNK) -> DataFrame:
    """Rows whose direction differs from the series' previous row, plus each series' first.

    Adds ``is_initial``. The stored direction starts at 0, so the first row
    of a series always opens with an event. Repeated deliveries of a row
    flip nothing and count once.
    """
    before = F.coalesce(F.col("_prev.direction"), F.lit(0))
    flips = with_previous(rows, ["direction"], order, chunk=chunk, keep=F.col("direction") != before)
    return flips.withColumn("is_initial", before == 0).drop("_prev")


def direction_runs(rows: DataFrame, order: str) -> DataFrame:
    """The first row of each run of neighbouring rows with one series, one direction and a rising ``order``; ``_last`` is the run's last ``order``."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            places = batch.column(order).to_numpy()
            names = batch.column("instrument").dictionary_encode().indices.fill_null(-1).to_numpy()
            scales, directions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("scale", "direction"))
            new = (np.diff(places) <= 0) | np.any([x[1:] != x[:-1] for x in (names, scales, directions)], axis=0)
            starts = np.flatnonzero(np.concatenate([[True], new]))
            ends = np.append(starts[1:], batch.num_rows) - 1
            yield pa.record_batch([*batch.take(pa.array(starts)).columns, pa.array(places[ends])], [*batch.schema.names, "_last"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{schema}, _last bigint")


def ordered_flips(rows: DataFrame, order: str = "seq") -> DataFrame:
    """:func:`direction_flips` for rows that lie mostly in order, such as a feed as it was written.

    Only the runs of equal directions are shuffled. Where runs of a series
    overlap, the rows are not in order, and all are compared one by one.
    """
    runs = with_previous(direction_runs(rows, order), ["direction", "_last"], order)
    if not runs.where(F.col("_prev._last") >= F.col(order)).isEmpty():
        return direction_flips(rows, order)
    before = F.coalesce(F.col("_prev.direction"), F.lit(0))
    return runs.where(F.col("direction") != before).withColumn("is_initial", before == 0).drop("_prev", "_last")


def latest_per_series(rows: DataFrame, order: str, fields) -> DataFrame:
    """For each series, the row with the highest ``order``; partial aggregation applies."""
    fields = list(fields)
    best = F.max_by(F.struct(order, *fields), F.col(order)).alias("_best")
    return rows.groupBy(*SERIES).agg(best).select(*SERIES, *[F.col(f"_best.{c}").alias(c) for c in [order, *fields]])


def conflate(states: DataFrame, interval: str | None = None, order: str = "seq") -> DataFrame:
    """Keep the last state (highest ``order``) of each series per event-time interval.

    ``interval`` is a Spark duration such as ``'250 milliseconds'``; with no
    interval the UTC calendar day of ``time`` is used and returned as ``day``.
    Tick times can run backwards, so the state kept for an interval need not
    be the latest in time.
    """
    fields = ["seq", "time", *STATE_FIELDS]
    if interval is None:
        bucket = utc_day("time").alias("day")
        name = "day"
    else:
        bucket = F.window("time", interval).start.alias("interval_start")
        name = "interval_start"
    best = F.max_by(F.struct(*fields), F.col(order)).alias("_best")
    return (
        states.select(*SERIES, bucket, *fields)
        .groupBy(*SERIES, name)
        .agg(best)
        .select(*SERIES, *[F.col(f"_best.{c}").alias(c) for c in fields], name)
    )
