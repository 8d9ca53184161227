"""Comparisons between runs of the detector and between instruments, in numpy.

Like :mod:`tickscale.operators.series`, the module needs no Spark and is
shipped to executors by value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickscale.operators.series import DAY_MICROS, LIVE, Path, State, Ticks, read_ticks, unpack_states

# ---------------------------------------------------------------- cold starts

# Ticks that a cold run is first followed for; most runs agree within few.
FIRST_WINDOW = 1024


class ColdRun(NamedTuple):
    """A run without stored state: where it began, its trend now, and how long and how far it has differed."""

    day: int
    start_seq: int
    scale: float
    direction: int = 0
    prev_ext: float = 0.0
    ext: float = 0.0
    ticks: int = 0
    wrong: int = 0

    @property
    def trend(self) -> State:
        return State(self.scale, self.direction != 0, direction=self.direction, prev_ext=self.prev_ext, ext=self.ext)


def day_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest seq of each day in each piece of ticks."""
    for batch in batches:
        for name, number, seqs, times in zip(*(batch.column(c).to_pylist() for c in ("instrument", "number", "seqs", "times"))):
            days, first = np.unique(np.frombuffer(times, np.int64) // DAY_MICROS, return_index=True)
            columns = [pa.repeat(name, len(days)), pa.repeat(number, len(days)), pa.array(days), pa.array(np.frombuffer(seqs, np.int64)[first])]
            yield pa.record_batch(columns, ["instrument", "number", "day", "start_seq"])


def until_equal(truth: Path, at: int, state: State) -> tuple[int | None, int, State]:
    """Follow a run from a tick of ``truth``, the true run, on: the tick after which both agree, reversals of only one, and the last state."""
    ticks, wrong, width = truth.ticks, 0, FIRST_WINDOW
    while at < truth.size:
        part = slice(at, min(truth.size, at + width))
        run = Path(LIVE, Ticks(ticks.seqs[part], ticks.times[part], ticks.mids[part]), state)
        same = (run.directions == truth.directions[part]) & (run.prev_extrema == truth.prev_extrema[part]) & (run.extrema == truth.extrema[part])
        agreed = bool(same.any())
        last = at + int(same.argmax()) if agreed else part.stop - 1
        # What the true run does at the tick that opens the cold one isn't compared.
        low, high = np.searchsorted(truth.turns, [at + run.opens, last + 1])
        turns = run.turns + at
        wrong += len(np.setxor1d(truth.turns[low:high], turns[turns <= last], assume_unique=True))
        if agreed:
            return last, wrong, state
        state, at, width = run.end, part.stop, 4 * width
    return None, wrong, state


def followed_runs(batches: Iterator[pa.RecordBatch], *, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Carry cold runs through chains of consecutive pieces until they agree with the true run.

    Pieces come with their true start states and the runs that enter there. A run
    that still differs at the end of a chain is given out with the number of the
    next piece; at the end of an instrument's ticks it never agrees.
    """
    chain, number, waiting = None, 0, []

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.Table.from_pylist([dict(zip(names, x)) for x in found], schema).combine_chunks().to_batches()[0]

    types = {"instrument": pa.string(), "scale": pa.float64(), "prev_ext": pa.float64(), "ext": pa.float64(), "done": pa.bool_()}
    schema = pa.schema([(c, types.get(c, pa.int64())) for c in names])
    for batch in batches:
        for name, link, piece, is_last, start, entering, *packed in zip(*(batch.column(c).to_pylist() for c in ("instrument", "chain", "number", "is_last", "start", "runs", "seqs", "times", "mids"))):
            if (name, link) != chain:
                if waiting:
                    yield rows([(chain[0], *run, number + 1, None, False) for run in waiting])
                chain, waiting = (name, link), []
            number = piece
            by_scale = defaultdict(list)
            for run in [*waiting, *(ColdRun(**x) for x in entering or [])]:
                by_scale[run.scale].append(run)
            ticks, waiting, done = read_ticks(*packed), [], []
            for state in unpack_states(start):
                truth, known = None, {}
                for run in by_scale.get(state.scale, []):
                    truth = truth or Path(LIVE, ticks, state)
                    at = 0 if run.direction else int(np.searchsorted(ticks.seqs, run.start_seq))
                    # Runs of different days that have come to the same trend go on as one.
                    if (at, run.trend) not in known:
                        known[at, run.trend] = until_equal(truth, at, run.trend)
                    agreed, wrong, end = known[at, run.trend]
                    run = run._replace(wrong=run.wrong + wrong, ticks=run.ticks + (truth.size if agreed is None else agreed) - at)
                    if agreed is not None:
                        done.append((name, *run, None, int(ticks.seqs[agreed]), True))
                    elif is_last:
                        done.append((name, *run, None, None, True))
                    else:
                        waiting.append(run._replace(direction=end.direction, prev_ext=end.prev_ext, ext=end.ext))
            if done:
                yield rows(done)
    if waiting:
        yield rows([(chain[0], *run, number + 1, None, False) for run in waiting])


# ---------------------------------------------------------------- followers


def _events(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """The times, directions and instruments (as numbers into a list) of a row's events, by instrument, time and seq."""
    fields = column[row].values
    names = fields.field("instrument").dictionary_encode()
    codes, times, seqs, signs = names.indices.to_numpy(), *(fields.field(c).to_numpy() for c in ("time", "seq", "direction"))
    order = np.lexsort((seqs, times, codes))
    return times[order], signs[order], codes[order], names.dictionary.to_pylist()


def follower_counts(batches: Iterator[pa.RecordBatch], *, horizon: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Per leader and follower: how many of the leader's reversals the follower's came after or before, within ``horizon`` microseconds."""
    for batch in batches:
        for row in range(batch.num_rows):
            times, signs, leaders, leader_names = _events(batch.column("leaders"), row)
            later, later_signs, codes, follower_names = _events(batch.column("followers"), row)
            found = []
            bounds = np.searchsorted(codes, np.arange(len(follower_names) + 1))
            for follower, low, high in zip(follower_names, bounds, bounds[1:]):
                own = later[low:high]
                after, before = np.searchsorted(own, times, "right"), np.searchsorted(own, times, "left") - 1
                match = np.minimum(after, len(own) - 1)
                delay = own[match] - times
                followed = (after < len(own)) & (delay <= horizon)
                preceded = (before >= 0) & (times - own[before] <= horizon)
                same = followed & (later_signs[low:high][match] == signs)
                sums = [np.bincount(leaders[x], minlength=len(leader_names)) for x in (followed, preceded, same)]
                # Delays are added as integers: a sum of doubles would depend on the order.
                delays = np.zeros(len(leader_names), np.int64)
                np.add.at(delays, leaders[followed], delay[followed])
                for i in np.flatnonzero(sums[0] + sums[1]):
                    if leader_names[i] != follower:
                        found.append((leader_names[i], follower, batch.column("scale")[row].as_py(), *(int(x[i]) for x in (*sums, delays))))
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names)
