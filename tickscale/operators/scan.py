"""Ordered scans over series: the live, classic and magnitude detectors.

A detector's state after a tick depends on all ticks before it, so a series
can't simply be cut and scanned in parallel. But two runs over the same ticks
from different states soon agree, and from then on stay equal. Every scan is
therefore done in three steps:

1. Valid ticks are range-partitioned by ``(instrument, seq)``, the only shuffle
   of ticks, and packed into pieces of one instrument each. Each partition is
   scanned on the assumption that its instruments begin there, which gives a
   start and an end state for every piece.
2. Where a piece's start isn't the end of the piece before, the true state is
   carried forward from there, piece by piece, until it equals the one that a
   piece was scanned from. Chains of pieces are corrected side by side; as long
   as wrong starts are left, another round joins two chains into one, so the
   number of rounds grows with the logarithm of the number of partitions even
   for a series that never agrees.
3. All pieces are scanned from their true starts, and only this step makes rows.

An instrument of any size thus spreads over many tasks. Each step writes its
result to the checkpoint folder, so a lost executor costs one piece of work.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscale.functions.scales import check_scales
from tickscale.functions.ticks import valid_ticks
from tickscale.operators import series
from tickscale.operators.series import CLASSIC, LIVE, MAGNITUDE, NO_EVENT, PIECE_TICKS, SCALED_SEED, Rule, State
from tickscale.session import job_dir
from tickscale.sources.tables import write_table

# Executors receive the rules by value, so they need no installed copy.
cloudpickle.register_pickle_by_value(series)

ID_DDL = "instrument string, scale double, seq bigint, time bigint"
STATE_DDL = ID_DDL + ", direction int, prev_ext double, ext double, price double"
TREND_DDL = (
    "instrument string, scale double, start_seq bigint, start_time bigint, direction int, "
    "start_price double, prev_ext double, end_seq bigint, ticks bigint, final_ext double, "
    "complete boolean, initial boolean"
)
CLASSIC_DDL = ID_DDL + ", mode string, x_ext double, x double"
MAGNITUDE_DDL = ID_DDL + ", direction int, prev_ext double, ext double, max_os double, ext_dist double"
PIECE_DDL = "instrument string, first_seq bigint, seqs binary, times binary, mids binary, start binary, end binary"
CHAIN_DDL = "instrument string, chain bigint, first_seq bigint, start binary, end binary, moved boolean"
# Times leave the workers as microseconds, whatever the session's time zone.
TIMES = ("time", "start_time", "prev_reversal_time")
PIECE = ["instrument", "first_seq"]

# Ticks that one task sorts and packs, when there are enough for all cores.
TASK_TICKS = 1 << 22
# Tasks to use however few ticks there are; None for as many as there are cores.
LEAST_TASKS = None
EMITS = ("all", "changed", "events", "daily", "last", "trends")


def packed_states(states: DataFrame, scales: list[float], others: bool) -> DataFrame:
    """``(instrument, stored)``: the states of each instrument for ``scales``, and for ``others`` that it has."""
    fields = ("scale", "seq", "time", "price", "direction", "prev_ext", "ext")
    grouped = states.withColumn("time", F.unix_micros("time")).groupBy("instrument").agg(F.collect_list(F.struct(*fields)).alias("states"))

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            packed = []
            for found in batch.column("states").to_pylist():
                known = {x["scale"]: State(started=True, **x) for x in found}
                packed.append(series.pack_states([known.pop(s, State(s)) for s in scales] + (sorted(known.values()) if others else [])))
            yield pa.record_batch([batch.column("instrument"), pa.array(packed, pa.binary())], ["instrument", "stored"])

    return grouped.mapInArrow(run, "instrument string, stored binary")


class Scan:
    """A rule's run over all series of ``ticks`` at ``scales``, cut into pieces whose start states are true."""

    def __init__(self, ticks: DataFrame, scales, rule: Rule = LIVE, initial_state: DataFrame | None = None, other_scales: bool = False, piece_ticks: int = PIECE_TICKS):
        self.scales, self.rule = check_scales(scales), rule
        good = valid_ticks(ticks).select("instrument", "seq", F.unix_micros("time").alias("time"), "mid")
        self.parts = max(LEAST_TASKS or ticks.sparkSession.sparkContext.defaultParallelism, -(-ticks.count() // TASK_TICKS))
        dealt = good.repartitionByRange(self.parts, "instrument", "seq").sortWithinPartitions("instrument", "seq")
        self.folder = job_dir(ticks.sparkSession, "scan")
        pack = partial(series.packed_ticks, rule=rule, scales=self.scales, most=piece_ticks)
        pieces = write_table(dealt.mapInArrow(pack, PIECE_DDL), self.folder + "/pieces")
        self.ticks = pieces.drop("start", "end")
        self.states = self._corrected(pieces.select(*PIECE, "start", "end"), initial_state, other_scales)

    def _corrected(self, states: DataFrame, initial_state: DataFrame | None, other_scales: bool) -> DataFrame:
        """``(instrument, first_seq, start, end)`` with true states for every piece."""
        first = F.lit(series.pack_states([State(s) for s in self.scales]))
        stored = None
        if initial_state is not None:
            stored = write_table(packed_states(initial_state, self.scales, other_scales), self.folder + "/stored")
        order, chain_length, carry = Window.partitionBy("instrument").orderBy("first_seq"), 1, partial(series.corrected_states, rule=self.rule)
        while True:
            placed = states if stored is None else states.join(stored, "instrument", "left")
            opening = first if stored is None else F.coalesce("stored", first)
            placed = placed.withColumn("true_start", F.coalesce(F.lag("end").over(order), opening)).withColumn("is_last", F.lead("first_seq").over(order).isNull())
            wrong = F.sum((F.col("true_start") != F.col("start")).cast("long")).over(order)
            chains = placed.withColumn("wrong", wrong).where("wrong > 0").withColumn("chain", F.floor((F.col("wrong") - 1) / chain_length))
            work = chains.select(*PIECE, "chain", "is_last", "true_start", "start", "end").join(self.ticks, PIECE)
            dealt = work.repartition("instrument", "chain").sortWithinPartitions("instrument", "chain", "first_seq")
            fixed = write_table(dealt.mapInArrow(carry, CHAIN_DDL), f"{self.folder}/states-{chain_length}")
            # Only a chain that ends in other states than before can make the next piece's start wrong.
            last = fixed.groupBy("instrument", "chain").agg(F.max_by("moved", "first_seq").alias("moved"))
            settled = last.where("moved").isEmpty()
            states = states.join(fixed, PIECE, "left_anti").unionByName(fixed.select(*PIECE, "start", "end"))
            if settled:
                return states
            chain_length *= 2

    def rows(self, schema: str, rows_of, together: bool = False, scales: list[float] | None = None) -> DataFrame:
        """The rows that ``rows_of`` makes of every piece, per series or ``together`` for all of an instrument's series."""
        names = [x.split()[0] for x in schema.split(",")]
        emit = partial(series.emitted_together if together else series.emitted, rule=self.rule, scales=scales or self.scales, names=names, rows_of=rows_of)
        made = self.ticks.join(self.states.select(*PIECE, "start"), PIECE).mapInArrow(emit, schema)
        return with_timestamps(made)

    def kept_states(self, keep: str, flags: bool = False, distances: bool = False, event_seq: bool = False, gaps: bool = False) -> DataFrame:
        """The states that :func:`tickscale.operators.series.state_rows` keeps, made anew from the stored pieces whenever they are read."""
        schema = STATE_DDL
        if flags:
            schema += ", is_event boolean, is_initial boolean, changed boolean"
        elif keep == "events":
            schema += ", is_initial boolean"
        schema += ", os double, e_dist double" * distances + ", dc_seq bigint" * event_seq + ", prev_reversal_time bigint" * gaps
        return self.rows(schema, partial(series.state_rows, keep=keep, flags=flags, distances=distances, event_seq=event_seq, gaps=gaps))

    def last_states(self) -> DataFrame:
        """The state of every series after its last tick, with all fields of :class:`State`."""

        def run(batches):
            import pyarrow as pa

            for batch in batches:
                rows = [(name, *state) for name, data in zip(*(x.to_pylist() for x in batch.columns)) for state in series.unpack_states(data) if state.started]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["instrument", *State._fields])

        types = {float: "double", bool: "boolean", int: "bigint"}
        schema = "instrument string, " + ", ".join(f"{name} {types[type(value)]}" for name, value in zip(State._fields, State(1.0)))
        ends = self.states.groupBy("instrument").agg(F.max_by("end", "first_seq").alias("end"))
        return ends.mapInArrow(run, schema).withColumn("direction", F.col("direction").cast("int"))


def with_timestamps(rows: DataFrame) -> DataFrame:
    """Turn the time columns from microseconds into timestamps."""
    return rows.withColumns({c: F.timestamp_micros(c) for c in TIMES if c in rows.columns})


def overshoot_scan(
    ticks: DataFrame,
    scales,
    *,
    seed: str = "fixed",
    emit: str = "all",
    flags: bool = False,
    distances: bool = False,
    event_seq: bool = False,
    gaps: bool = False,
    initial_state: DataFrame | None = None,
    piece_ticks: int = PIECE_TICKS,
) -> DataFrame:
    """Run the live overshoot detector over every series of ``ticks``.

    ``ticks`` has ``instrument, seq, time, bid, ask``; invalid ticks are
    skipped and repeated ``(instrument, seq)`` rows count once. Each
    instrument forms one series per scale. ``seed`` ``'fixed'`` starts every
    series with the live application's 1% seed; ``'scale'`` seeds each series
    at its own scale.

    ``emit`` picks the output: ``all`` states, those that ``changed``, the
    ``events`` (openings and reversals), the ``daily`` states, the ``last`` state
    of each series, or one row for each of its ``trends``. Daily states are the
    last ones of each UTC day within each piece of the history, so a day can have
    several, of which the one with the highest seq counts. For the first four,
    :func:`tickscale.operators.series.state_rows` tells what ``flags``,
    ``distances``, ``event_seq`` and ``gaps`` add.

    ``initial_state`` (``instrument, scale, direction, prev_ext, ext, price,
    seq, time``) continues stored series instead of seeding them: a series
    with a stored row applies only its ticks with a higher seq. ``emit='last'``
    covers every stored series, those at scales outside ``scales`` included,
    and returns a series without new ticks unchanged; the other outputs cover
    the series of ``scales`` only.
    """
    if seed not in ("fixed", "scale"):
        raise ValueError("seed must be 'fixed' or 'scale'")
    if emit not in EMITS:
        raise ValueError(f"emit must be one of {EMITS}")
    if emit == "trends" and initial_state is not None:
        raise ValueError("trends start at a series' first tick and cannot resume from a stored state")
    if gaps and emit != "events":
        raise ValueError("gaps are those between events; use emit='events'")
    if emit in ("last", "trends") and (flags or distances or event_seq):
        raise ValueError("flags, distances and event_seq are per state; use emit='all', 'changed', 'events' or 'daily'")
    scan = Scan(ticks, scales, SCALED_SEED if seed == "scale" else LIVE, initial_state, other_scales=emit == "last", piece_ticks=piece_ticks)
    if emit == "last":
        return _last_states(scan, initial_state)
    if emit == "trends":
        return scan.rows(TREND_DDL, series.trend_rows).unionByName(_open_trends(scan))
    return scan.kept_states(emit, flags, distances, event_seq, gaps)


def _last_states(scan: Scan, initial_state: DataFrame | None) -> DataFrame:
    columns = [x.split()[0] for x in STATE_DDL.split(",")]
    last = with_timestamps(scan.last_states().select(*columns))
    if initial_state is None:
        return last
    idle = initial_state.join(scan.states.select("instrument").distinct(), "instrument", "left_anti")
    return last.unionByName(idle.select(*columns))


def _open_trends(scan: Scan) -> DataFrame:
    """The trend that each series ends in."""
    made: dict[str, Column] = {
        "start_seq": F.col("event_seq"), "start_time": F.timestamp_micros("event_time"), "start_price": F.col("event_price"), "end_seq": F.col("seq"),
        "ticks": F.col("age"), "final_ext": F.col("ext"), "complete": F.lit(False), "initial": F.col("event") == series.OPENING,
    }
    columns = [x.split()[0] for x in TREND_DDL.split(",")]
    return scan.last_states().where(F.col("event") != NO_EVENT).select(*[made.get(c, F.col(c)).alias(c) for c in columns])


def classic_scan(ticks: DataFrame, scales, *, emit: str = "all", piece_ticks: int = PIECE_TICKS) -> DataFrame:
    """Run the textbook detector (inclusive threshold, no gap guard) over every series.

    ``emit='switches'`` keeps only the rows where the mode changed.
    """
    if emit not in ("all", "switches"):
        raise ValueError("emit must be 'all' or 'switches'")
    return Scan(ticks, scales, CLASSIC, piece_ticks=piece_ticks).rows(CLASSIC_DDL, partial(series.classic_rows, keep=emit))


def magnitude_scan(ticks: DataFrame, scales, *, piece_ticks: int = PIECE_TICKS) -> DataFrame:
    """Run the older detector, which tracks the largest overshoot, over every series."""
    return Scan(ticks, scales, MAGNITUDE, piece_ticks=piece_ticks).rows(MAGNITUDE_DDL, series.magnitude_rows)
