"""The detectors' rules over a stretch of one instrument's ticks, in numpy.

The state of a series between two ticks is a :class:`State` of a few numbers.
A rule takes a state over a stretch of ticks and says at which ticks the trend
reversed or reached a new extremum; everything else, such as the state after
every tick, follows from these with array operations.

The search for the next such tick looks at the lowest and highest price of
whole blocks first and skips those that can't matter. Only in other blocks are
prices compared one by one, and the rule's own arithmetic, in doubles and from
left to right as written, decides there. Results are therefore those of a
plain loop, bit for bit.

* live rule: direction d, previous extremum p, extremum e. First tick: d = 1,
  p = x*(1.0 - k/100), e = x, where k is 1 (the fixed seed) or the scale. Later,
  with os = 100*(x-p)/p/s and ed = 100*(x-e)/e/s: reverse when os*ed < 0 and
  abs(ed) > 1.0 (d = -d, p = e, e = x); else extend when (x-e)*d >= 1e-8
  (e = x); else hold.
* magnitude rule: the same, but it extends when abs(os) exceeds the largest
  overshoot since the reversal, which starts at 1 and ignores the sign; so e can
  move against the trend.
* classic rule: follow a maximum (mode DOWN) or a minimum (mode UP) e, and
  reverse when the price is s percent or more away from it.

The module needs numpy and pyarrow only and is shipped to executors by value.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Smallest gain that makes a price a new extremum of the live detector.
EXTEND_STEP = 1e-8
BLOCK = 64
DAY_MICROS = 86_400_000_000
# A move below this share of a threshold can't pass it, whatever the rounding.
_SURE = 1 - 1e-9
NO_EVENT, OPENING, REVERSAL = 0, 1, 2


class State(NamedTuple):
    """A series between two ticks: its last tick, its trend, and the event that began the trend.

    ``started`` is false before the first tick. ``event`` is ``NO_EVENT`` for a
    stored state, whose last event isn't known, until the next reversal.
    ``age`` counts the ticks since the event, its own included.
    """

    scale: float
    started: bool = False
    seq: int = -(1 << 63)
    time: int = 0
    price: float = 0.0
    direction: int = 0
    prev_ext: float = 0.0
    ext: float = 0.0
    max_os: float = 1.0
    event: int = NO_EVENT
    event_seq: int = 0
    event_time: int = 0
    event_price: float = 0.0
    age: int = 0


_PACKED = "<d?qqdqdddqqqdq"


def pack_states(states: list[State]) -> bytes:
    return b"".join(struct.pack(_PACKED, *x) for x in states)


def unpack_states(data: bytes) -> list[State]:
    return [State(*x) for x in struct.iter_unpack(_PACKED, data)]


class Ticks:
    """A stretch of ticks by ascending seq: seqs, times in microseconds and mid prices."""

    def __init__(self, seqs: np.ndarray, times: np.ndarray, mids: np.ndarray):
        self.seqs, self.times, self.mids = seqs, times, mids

    @cached_property
    def prices(self) -> list[float]:
        return self.mids.tolist()

    @cached_property
    def blocks(self) -> tuple[list[float], list[float]]:
        """The lowest and the highest price of each block."""
        starts = np.arange(0, len(self.mids), BLOCK)
        return np.minimum.reduceat(self.mids, starts).tolist(), np.maximum.reduceat(self.mids, starts).tolist()


# A search takes (ticks, first tick, state) and returns the ticks of reversals and those of other new extrema.
Search = Callable[[Ticks, int, State], tuple[list[int], list[int]]]


def live_search(ticks: Ticks, at: int, state: State) -> tuple[list[int], list[int]]:
    prices, (low, high), n = ticks.prices, ticks.blocks, len(ticks.seqs)
    s, d, p, e = state.scale, state.direction, state.prev_ext, state.ext
    turns, moves, reach = [], [], e * s / 100 * _SURE
    while at < n:
        block = at // BLOCK
        lowest, highest = low[block], high[block]
        gain = highest - e if d > 0 else e - lowest
        # Nothing happens near the extremum, nor beyond the extremum before it.
        if gain < EXTEND_STEP and (highest - e <= reach and e - lowest <= reach or (highest <= p < e if d > 0 else lowest >= p > e)):
            at = (block + 1) * BLOCK
            continue
        for at in range(at, min(n, (block + 1) * BLOCK)):
            x = prices[at]
            move = x - e
            # os*ed < 0 says that the price lies between the two extrema.
            if (move > reach or move < -reach) and (p < x < e or e < x < p) and abs(100 * move / e / s) > 1.0:
                turns.append(at)
                d, p, e = -d, e, x
                reach = e * s / 100 * _SURE
                continue
            if move * d >= EXTEND_STEP:
                moves.append(at)
                e = x
                reach = e * s / 100 * _SURE
        at += 1
    return turns, moves


def magnitude_search(ticks: Ticks, at: int, state: State) -> tuple[list[int], list[int]]:
    prices, (low, high), n = ticks.prices, ticks.blocks, len(ticks.seqs)
    s, p, e, most = state.scale, state.prev_ext, state.ext, state.max_os
    turns, moves = [], []
    reach, room = e * s / 100 * _SURE, most * p * s / 100 * _SURE
    while at < n:
        block = at // BLOCK
        if max(high[block] - e, e - low[block]) <= reach and max(high[block] - p, p - low[block]) <= room:
            at = (block + 1) * BLOCK
            continue
        for at in range(at, min(n, (block + 1) * BLOCK)):
            x = prices[at]
            if abs(x - e) <= reach and abs(x - p) <= room:
                continue
            os_, ed = 100 * (x - p) / p / s, 100 * (x - e) / e / s
            if os_ * ed < 0 and abs(ed) > 1.0:
                turns.append(at)
                p, e, most = e, x, 1.0
            elif abs(os_) > most:
                moves.append(at)
                e, most = x, abs(os_)
            else:
                continue
            reach, room = e * s / 100 * _SURE, most * p * s / 100 * _SURE
        at += 1
    return turns, moves


def classic_search(ticks: Ticks, at: int, state: State) -> tuple[list[int], list[int]]:
    prices, (low, high), n = ticks.prices, ticks.blocks, len(ticks.seqs)
    s, d, e = state.scale, state.direction, state.ext
    turns, moves, reach = [], [], e * s / 100 * _SURE
    while at < n:
        block = at // BLOCK
        if (high[block] <= e and e - low[block] <= reach) if d > 0 else (low[block] >= e and high[block] - e <= reach):
            at = (block + 1) * BLOCK
            continue
        for at in range(at, min(n, (block + 1) * BLOCK)):
            x = prices[at]
            if x > e if d > 0 else x < e:
                moves.append(at)
            elif abs(x - e) > reach and (100 * (e - x) / e if d > 0 else 100 * (x - e) / e) >= s:
                turns.append(at)
                d = -d
            else:
                continue
            e = x
            reach = e * s / 100 * _SURE
        at += 1
    return turns, moves


class Rule(NamedTuple):
    """A detector: its search, the direction it starts with, how far below the first price its first ``prev_ext`` lies in percent (None: the scale), and whether it keeps the largest overshoot."""

    search: Search
    direction: int = 1
    seed: float | None = 1.0
    keeps_largest: bool = False


LIVE, SCALED_SEED = Rule(live_search), Rule(live_search, seed=None)
MAGNITUDE, CLASSIC = Rule(magnitude_search, seed=None, keeps_largest=True), Rule(classic_search, direction=-1)


class Path:
    """What a rule makes of a stretch of ticks, from a given state on.

    Ticks up to the state's own seq are not applied. Arrays have one value for
    each applied tick, namely that after the tick.
    """

    def __init__(self, rule: Rule, ticks: Ticks, state: State):
        self.before, self.rule = state, rule
        self.skipped = int(np.searchsorted(ticks.seqs, state.seq, "right")) if state.seq >= ticks.seqs[0] else 0
        self.ticks, self.size = ticks, len(ticks.seqs) - self.skipped
        self.opens = not state.started and self.size > 0
        if self.opens:
            x = ticks.prices[self.skipped]
            seed = state.scale if rule.seed is None else rule.seed
            state = state._replace(direction=rule.direction, prev_ext=x * (1.0 - seed / 100), ext=x, max_os=1.0)
        self.state = state
        turns, moves = rule.search(ticks, self.skipped + self.opens, state) if self.size else ([], [])
        # Places count from the first applied tick.
        self.turns, self.moves = np.array(turns, np.int64) - self.skipped, np.array(moves, np.int64) - self.skipped

    seqs = property(lambda self: self.ticks.seqs[self.skipped :])
    times = property(lambda self: self.ticks.times[self.skipped :])
    prices = property(lambda self: self.ticks.mids[self.skipped :])

    @cached_property
    def events(self) -> np.ndarray:
        """Places of the events: reversals, and the opening if the series starts here."""
        return np.concatenate([[0], self.turns]) if self.opens else self.turns

    def _marked(self, places: np.ndarray) -> np.ndarray:
        marks = np.zeros(self.size, bool)
        marks[places] = True
        return marks

    is_event = cached_property(lambda self: self._marked(self.events))
    is_new_ext = cached_property(lambda self: self._marked(self.moves) | self.is_event)

    @cached_property
    def trend(self) -> np.ndarray:
        """The number of reversals so far."""
        return np.cumsum(self._marked(self.turns))

    @cached_property
    def directions(self) -> np.ndarray:
        return np.where(self.trend % 2, -self.state.direction, self.state.direction)

    @cached_property
    def extrema(self) -> np.ndarray:
        """A new extremum is the price of its tick."""
        return np.concatenate([[self.state.ext], self.prices[self.is_new_ext]])[np.cumsum(self.is_new_ext)]

    def earlier(self, values: np.ndarray, first: float) -> np.ndarray:
        """Values before each tick instead of after it."""
        return np.concatenate([[first], values[:-1]])[: self.size]

    @cached_property
    def trend_starts(self) -> np.ndarray:
        """``prev_ext`` of each trend: the extremum that the reversal left behind."""
        return np.concatenate([[self.state.prev_ext], self.earlier(self.extrema, self.state.ext)[self.turns]])

    @cached_property
    def prev_extrema(self) -> np.ndarray:
        return self.trend_starts[self.trend]

    @cached_property
    def distances(self) -> tuple[np.ndarray, np.ndarray]:
        """``os`` and ``e_dist``: distances from the extrema held before each tick, in units of the scale."""
        x, s = self.prices, self.state.scale
        p, e = self.earlier(self.prev_extrema, self.state.prev_ext), self.earlier(self.extrema, self.state.ext)
        return 100 * (x - p) / p / s, 100 * (x - e) / e / s

    @cached_property
    def largest(self) -> np.ndarray:
        """The magnitude rule's largest overshoot of the trend so far."""
        at = self.is_new_ext
        reached = np.where(self.is_event[at], 1.0, np.abs(self.distances[0][at]))
        return np.concatenate([[self.state.max_os], reached])[np.cumsum(at)]

    @cached_property
    def changed(self) -> np.ndarray:
        """Whether the state differs from the one before in any field."""
        return self.is_new_ext | (self.prices != self.earlier(self.prices, self.before.price))

    def last_event(self, name: str, values: np.ndarray) -> np.ndarray:
        """``event_<name>`` after each tick; ``values`` are those of the ticks."""
        return np.concatenate([[getattr(self.before, "event_" + name)], values[self.events]])[np.cumsum(self.is_event)]

    @cached_property
    def end(self) -> State:
        """The state after the last tick."""
        if not self.size:
            return self.before
        last = dict(started=True, seq=int(self.seqs[-1]), time=int(self.times[-1]), price=float(self.prices[-1]), age=self.before.age + self.size)
        if len(self.events):
            at = int(self.events[-1])
            kind = REVERSAL if len(self.turns) else OPENING
            last |= dict(event=kind, event_seq=int(self.seqs[at]), event_time=int(self.times[at]), event_price=float(self.prices[at]), age=self.size - at)
        most = float(self.largest[-1]) if self.rule.keeps_largest else 1.0
        return self.state._replace(direction=int(self.directions[-1]), prev_ext=float(self.prev_extrema[-1]), ext=float(self.extrema[-1]), max_os=most, **last)


def advance(rule: Rule, ticks: Ticks, states: list[State], known: dict[State, State] | None = None) -> list[State]:
    """The states after a stretch of ticks. ``known`` gives end states that were found before for some states."""
    known = known or {}
    return [known[x] if x in known else Path(rule, ticks, x).end for x in states]


# ---------------------------------------------------------------- stretches as rows

PIECE_TICKS = 1 << 17


def packed_ticks(batches: Iterator[pa.RecordBatch], *, rule: Rule, scales: list[float], most: int = PIECE_TICKS) -> Iterator[pa.RecordBatch]:
    """Pack ticks, sorted by instrument and seq, into pieces of up to ``most``; repeated ticks count once.

    Each piece comes with the states before and after it, on the assumption
    that an instrument's first tick in this partition is its first of all.
    """
    name, parts, size, states = None, [], 0, []

    def piece() -> pa.RecordBatch:
        nonlocal parts, size, states
        columns = [np.concatenate(x) for x in zip(*parts)]
        start, states = states, advance(rule, Ticks(*columns), states)
        parts, size = [], 0
        values = [name, int(columns[0][0]), *(x.tobytes() for x in columns), pack_states(start), pack_states(states)]
        return pa.record_batch([pa.array([x]) for x in values], ["instrument", "first_seq", "seqs", "times", "mids", "start", "end"])

    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column("instrument").dictionary_encode()
        codes, columns = names.indices.to_numpy(), [batch.column(c).to_numpy() for c in ("seq", "time", "mid")]
        fresh = np.concatenate([[True], (np.diff(codes) != 0) | (np.diff(columns[0]) != 0)])
        codes, columns = codes[fresh], [x[fresh] for x in columns]
        cuts = np.flatnonzero(np.diff(codes)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(codes)]):
            owner = names.dictionary[int(codes[low])].as_py()
            if owner != name:
                if size:
                    yield piece()
                name, states, last = owner, [State(s) for s in scales], None
            low += last == columns[0][low]
            while low < high:
                to = min(high, low + most - size)
                parts.append([x[low:to] for x in columns])
                size, low = size + to - low, to
                last = columns[0][to - 1]
                if size == most:
                    yield piece()
    if size:
        yield piece()


def read_ticks(seqs: bytes, times: bytes, mids: bytes) -> Ticks:
    """The ticks of a packed piece."""
    return Ticks(np.frombuffer(seqs, np.int64), np.frombuffer(times, np.int64), np.frombuffer(mids, np.float64))


def corrected_states(batches: Iterator[pa.RecordBatch], *, rule: Rule) -> Iterator[pa.RecordBatch]:
    """Carry the true states through chains of consecutive pieces.

    The first piece of a chain has its true state in ``true_start``. Where a
    series' state equals the one that a piece was scanned from, its end is
    known; only the other series are scanned again. ``moved`` tells whether a
    piece that another one follows ends in other states than before.
    """
    chain = carried = None
    for batch in batches:
        rows = []
        for name, number, first_seq, is_last, true_start, start, end, *packed in zip(*(batch.column(c).to_pylist() for c in ("instrument", "chain", "first_seq", "is_last", "true_start", "start", "end", "seqs", "times", "mids"))):
            if (name, number) != chain:
                chain, carried = (name, number), unpack_states(true_start)
            known = dict(zip(unpack_states(start), unpack_states(end)))
            after = advance(rule, read_ticks(*packed), carried, known)
            rows.append((name, number, first_seq, pack_states(carried), pack_states(after), not is_last and pack_states(after) != end))
            carried = after
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["instrument", "chain", "first_seq", "start", "end", "moved"])


# ---------------------------------------------------------------- output rows

OUT_ROWS = 1 << 16
Columns = dict[str, np.ndarray]


def emitted(batches: Iterator[pa.RecordBatch], *, rule: Rule, scales: list[float], names: list[str], rows_of: Callable[[Path], Columns]) -> Iterator[pa.RecordBatch]:
    """The rows that ``rows_of`` makes of every series of ``scales`` in every piece; masked values become null."""
    wanted = set(scales)
    return _gathered(names, ((name, rows_of(Path(rule, ticks, state)) | {"scale": state.scale}) for name, ticks, states in _pieces(batches) for state in states if state.scale in wanted))


def emitted_together(batches: Iterator[pa.RecordBatch], *, rule: Rule, scales: list[float], names: list[str], rows_of: Callable[[list[Path]], Iterator[Columns]]) -> Iterator[pa.RecordBatch]:
    """As :func:`emitted`, where ``rows_of`` gets the paths of all of an instrument's series, in order of ``scales``."""
    def made():
        for name, ticks, states in _pieces(batches):
            by_scale = {state.scale: state for state in states}
            for columns in rows_of([Path(rule, ticks, by_scale[s]) for s in scales]):
                yield name, columns

    return _gathered(names, made())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Ticks, list[State]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            name, start, *packed = (batch.column(c)[i].as_py() for c in ("instrument", "start", "seqs", "times", "mids"))
            yield name, read_ticks(*packed), unpack_states(start)


def _gathered(names: list[str], made: Iterator[tuple[str, Columns]]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for name, columns in made:
        rows = len(next(x for x in columns.values() if isinstance(x, np.ndarray)))
        if rows:
            waiting.append(pa.record_batch([_array((columns | {"instrument": name})[c], rows) for c in names], names))
            size += rows
        if size >= OUT_ROWS:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, size = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _array(values, rows: int) -> pa.Array:
    if not isinstance(values, np.ndarray):
        return pa.repeat(values, rows)
    return pa.array(values.data, mask=values.mask) if isinstance(values, np.ma.MaskedArray) else pa.array(values)


def last_of_days(times: np.ndarray) -> np.ndarray:
    """Which ticks are the last of their day; as times can run backwards, such a tick may stand anywhere."""
    last = np.zeros(len(times), bool)
    last[len(times) - 1 - np.unique(times[::-1] // DAY_MICROS, return_index=True)[1]] = True
    return last


def state_rows(path: Path, *, keep: str = "all", flags: bool = False, distances: bool = False, event_seq: bool = False, gaps: bool = False) -> Columns:
    """States after all ticks, after those that changed the state, at events only, or after the last tick of each day.

    ``flags`` adds whether a row is an event, an opening and a change;
    ``distances`` those of the tick from the extrema before it; ``event_seq``
    the seq of the last event; ``gaps``, for events only, the time of the event
    before if that was a reversal.
    """
    at = {"all": np.ones(path.size, bool), "changed": path.changed, "events": path.is_event}.get(keep)
    if keep == "daily":
        at = last_of_days(path.times)
    opening = (np.arange(path.size) == 0) & path.opens
    rows = {"seq": path.seqs[at], "time": path.times[at], "direction": path.directions[at].astype(np.int32), "prev_ext": path.prev_extrema[at], "ext": path.extrema[at], "price": path.prices[at]}
    if flags or keep == "events":
        rows["is_initial"] = opening[at]
    if flags:
        rows |= {"is_event": path.is_event[at], "changed": path.changed[at]}
    if distances:
        rows |= {name: np.ma.masked_array(x[at], opening[at]) for name, x in zip(("os", "e_dist"), path.distances)}
    if event_seq:
        unknown = (np.cumsum(path.is_event) == 0) & (path.before.event == NO_EVENT)
        rows["dc_seq"] = np.ma.masked_array(path.last_event("seq", path.seqs)[at], unknown[at])
    if gaps:
        kinds = np.where(opening, OPENING, REVERSAL)[path.events]
        before = [np.concatenate([[first], x])[: len(kinds)] for first, x in ((path.before.event, kinds), (path.before.event_time, path.times[path.events]))]
        rows["prev_reversal_time"] = np.ma.masked_array(before[1], before[0] != REVERSAL)
    return rows


def trend_rows(path: Path) -> Columns:
    """The trends that end in this stretch, each with the tick before the reversal that ends it."""
    ends, state = path.events, path.before
    if not state.started:
        ends = ends[1:]
    starts = path.events[: len(ends)] if not state.started else path.events[: max(0, len(ends) - 1)]
    carried = state.started and len(ends) > 0
    joined = lambda first, rest: np.concatenate([[first], rest]) if carried else rest
    last = lambda first, values: np.where(ends > 0, values[np.maximum(ends - 1, 0)], first) if len(ends) else values[:0]
    return {
        "start_seq": joined(state.event_seq, path.seqs[starts]), "start_time": joined(state.event_time, path.times[starts]),
        "direction": joined(state.direction, path.directions[starts]).astype(np.int32), "start_price": joined(state.event_price, path.prices[starts]),
        "prev_ext": joined(state.prev_ext, path.prev_extrema[starts]), "end_seq": last(state.seq, path.seqs),
        "ticks": ends - joined(-state.age, starts), "final_ext": last(state.ext, path.extrema), "complete": np.ones(len(ends), bool),
        "initial": joined(state.event == OPENING, (starts == 0) & path.opens).astype(bool),
    }


def magnitude_rows(path: Path) -> Columns:
    """States of the magnitude rule, with the distance from the extremum after each tick."""
    away = np.abs(100 * (path.prices - path.extrema) / path.extrema / path.state.scale)
    return {"seq": path.seqs, "time": path.times, "direction": path.directions.astype(np.int32), "prev_ext": path.prev_extrema, "ext": path.extrema, "max_os": path.largest, "ext_dist": np.where(path.is_new_ext, 0.0, away)}


def classic_rows(path: Path, *, keep: str = "all") -> Columns:
    """States of the classic rule, or those at which its mode switched."""
    at = np.arange(path.size) if keep == "all" else path.turns
    return {"seq": path.seqs[at], "time": path.times[at], "mode": np.where(path.directions[at] > 0, "DOWN", "UP"), "x_ext": path.extrema[at], "x": path.prices[at]}


def lead_rows(paths: list[Path]) -> Iterator[Columns]:
    """For each scale but the last: its reversals, and those at which the next scale had turned the same way already, with their leads."""
    for coarse, fine in zip(paths, paths[1:]):
        led = coarse.turns[fine.directions[coarse.turns] == coarse.directions[coarse.turns]]
        lead = coarse.times[led] - fine.last_event("time", fine.times)[led]
        longest = np.ma.masked_array([lead.max(initial=-(1 << 62))], [not len(led)])
        yield {"scale": coarse.state.scale, "finer_scale": fine.state.scale, "reversals": np.array([len(coarse.turns)]), "led": np.array([len(led)]), "total_lead": np.array([lead.sum()]), "max_lead": longest}


def pattern_rows(paths: list[Path]) -> Iterator[Columns]:
    """Ticks of each day, and ticks that changed the pattern of directions over all scales, with both patterns."""
    days = paths[0].times // DAY_MICROS
    found, counts = np.unique(days, return_counts=True)
    none = np.ma.masked_all(len(found), "U1")
    yield {"day": found.astype(np.int32), "before": none, "after": none, "n": counts}
    now = np.stack([x.directions for x in paths])
    then = np.stack([x.earlier(x.directions, x.before.direction) for x in paths])
    at = np.flatnonzero((now != then).any(axis=0) & (then[0] != 0))
    named = lambda signs: np.array(["".join("+" if s > 0 else "-" for s in x) for x in signs[:, at].T.tolist()], "U")
    if len(at):
        yield {"day": days[at].astype(np.int32), "before": named(then), "after": named(now), "n": np.ones(len(at), np.int64)}


def resumed_rows(batches: Iterator[pa.RecordBatch], *, names: list[str], rule: Rule = LIVE) -> Iterator[pa.RecordBatch]:
    """States after all ticks that follow stored states.

    Rows come by unit of work: first one with the unit's packed ``states`` and
    ``day``, then its ticks by seq.
    """
    def made():
        states, day = [], None
        for batch in batches:
            stored = np.flatnonzero(batch.column("states").is_valid())
            columns = [batch.column(c).fill_null(0).to_numpy() for c in ("seq", "time", "mid")]
            for low, high in zip([-1, *stored.tolist()], [*stored.tolist(), batch.num_rows]):
                if low >= 0:
                    states, day = unpack_states(batch.column("states")[low].as_py()), batch.column("day")[low].as_py()
                if high - low <= 1:
                    continue
                part = [x[low + 1 : high] for x in columns]
                fresh = np.concatenate([[True], np.diff(part[0]) != 0])
                paths = [Path(rule, Ticks(*(x[fresh] for x in part)), state) for state in states]
                for path in paths:
                    yield batch.column("instrument")[high - 1].as_py(), state_rows(path) | {"scale": path.state.scale, "snapshot_day": day}
                states = [path.end for path in paths]

    return _gathered(names, made())
