"""Removal of passages that an earlier document already holds, by level-wise doubling of word windows.

A word goes if it lies in a window of ``window`` consecutive words that also
starts in a document of smaller ``doc_id``. Windows are found in two levels:

1. Half-length windows. A full window contains ``window // 2 + 1`` of them; the
   one of smallest hash is its anchor. Equal full windows have equal anchors,
   so only anchors are counted, and a full window whose anchor occurs once in
   the corpus is dropped.
2. The windows around repeated anchors are extended to twice the length, as
   pairs of adjacent half windows, and counted in turn. Neighbouring windows
   of one anchor are first compared as a whole (a *stretch*): where a stretch
   also stands in an earlier document all its windows go, and only the first
   copy of each stretch is spelled out window by window. A group of copies
   thus costs a row per stretch and copy, not one per window or pair.

Doubling ends at the target length: a longer repeat consists of windows that
are covered by then, so no further candidate can change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored, text_bytes, words_of

WINDOW_WORDS = 50
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _MIX[0] + b
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` items, built by doubling from those of one item."""
    size = 1
    while size < length and len(hashes):
        step = min(size, length - size)
        hashes = _mixed(hashes[:-step], hashes[step:])
        size += step
    return hashes


def smallest_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Position of the smallest value in each window of ``length``, the leftmost of equal ones."""
    at, size = np.arange(len(values)), 1
    while size < length:
        step = min(size, length - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(values[right] < values[left], right, left), size + step
    return at


class Stretches:
    """A text's windows, grouped by the anchor they share."""

    def __init__(self, words: list[bytes], window: int):
        half = (window + 1) // 2
        self.halves = window_hashes(np.array([xxhash.xxh64_intdigest(x) for x in words], dtype=np.uint64), half)
        self.second = window - half
        anchors = smallest_in_windows(self.halves, self.second + 1)
        self.start = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.more = np.diff(self.start, append=len(anchors)) - 1
        self.anchor = self.halves[anchors[self.start]]
        first, last = self.start, self.start + self.more
        whole = _mixed(self.pair(first), self.pair(last))
        self.stretch = _mixed(whole, self.more.astype(np.uint64))

    def pair(self, at: np.ndarray) -> np.ndarray:
        return _mixed(self.halves[at], self.halves[at + self.second])


def _flat(columns: list[str], types: list[str], parts: list[tuple]) -> pa.RecordBatch:
    """One batch from tuples of equally long arrays."""
    return pa.record_batch([pa.array(np.concatenate([np.zeros(0, t), *x]).astype(t)) for t, x in zip(types, list(zip(*parts)) or [()] * len(types))], columns)


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, anchor, stretch)``, a row for every stretch of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if len(words := words_of(text)) >= window:
                    x = Stretches(words, window)
                    parts.append((np.full(len(x.start), doc_id), x.start, x.anchor.view(np.int64), x.stretch.view(np.int64)))
            yield _flat(["doc_id", "start", "anchor", "stretch"], ["i8", "i4", "i8", "i8"], parts)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(run, "doc_id long, start int, anchor long, stretch long")


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges [start, end), sorted by start, with those that touch or overlap joined; all are sorted by end too."""
    new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return starts[np.r_[0, new]], ends[np.r_[new - 1, len(ends) - 1]]


def _spell_out(window: int):
    """Ranges of copied stretches (``a`` and ``b`` 0), and each window of the open ones with its two half windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, key, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key", "text", "found"))):
                if len(words := words_of(text)) < window:
                    continue
                x = Stretches(words, window)
                found.sort(key=lambda f: f["start"])
                at, stretch = (np.array([f[c] for f in found], dtype=np.int64) for c in ("start", "stretch"))
                copied = np.array([f["copied"] for f in found])
                # Another row of the same doc_id can hold another text: a stretch counts only where it stands.
                k = np.minimum(np.searchsorted(x.start, at), len(x.start) - 1)
                here = (x.start[k] == at) & (x.stretch[k].view(np.int64) == stretch)
                first, more = x.start[k], x.more[k]
                if (here & copied).any():
                    starts, ends = _merged(first[here & copied], (first + more)[here & copied] + window)
                    none = np.zeros(len(starts), np.int64)
                    parts.append((none + doc_id, none + key, starts, ends, none.astype(bool), none, none))
                if (here & ~copied).any():
                    p = np.concatenate([np.arange(s, s + m + 1) for s, m in zip(first[here & ~copied], more[here & ~copied])])
                    none = np.zeros(len(p), np.int64)
                    parts.append((none + doc_id, none + key, p, p + window, ~none.astype(bool), x.halves[p].view(np.int64), x.halves[p + x.second].view(np.int64)))
            yield _flat(["doc_id", "key", "start", "end", "open", "a", "b"], ["i8", "i8", "i4", "i4", "?", "i8", "i8"], parts)

    return run


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(key, ranges)``: word ranges [start, end) of each text that earlier documents hold; ``key`` is ``xxhash64(doc_id, text)``."""
    stretches = stored(_stretches(docs, window), "passages-stretches")
    anchors = stored(stretches.groupBy("anchor").count().where("count > 1").select("anchor"), "passages-anchors")
    repeated = stored(stretches.join(anchors, "anchor"), "passages-repeated")
    firsts = stored(repeated.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "passages-firsts")
    # Where an anchor lies in several stretches, their windows can be equal in part.
    mixed = firsts.groupBy("anchor").agg(F.min("stretch").alias("lo"), F.max("stretch").alias("hi")).where("lo <> hi").select("anchor", F.lit(True).alias("mixed"))
    wanted = stored(firsts.join(stored(mixed, "passages-mixed"), "anchor", "left").where("mixed or first < last").select("anchor", "stretch", "first", F.coalesce("mixed", F.lit(False)).alias("mixed")), "passages-wanted")
    found = (
        repeated.join(wanted, ["anchor", "stretch"])
        .where("first < doc_id or mixed")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stretch", (F.col("first") < F.col("doc_id")).alias("copied"))).alias("found"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), _key(docs), text_bytes().alias("text")).join(stored(found, "passages-found"), "doc_id")
    windows = stored(texts.mapInArrow(_spell_out(window), "doc_id long, key long, start int, end int, open boolean, a long, b long"), "passages-windows")
    opened = windows.where("open")
    earlier = opened.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    again = opened.join(stored(earlier, "passages-earlier"), ["a", "b"]).where("first < doc_id")
    ranges = windows.where("not open").select("key", "start", "end").unionByName(again.select("key", "start", "end"))
    return stored(ranges.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "passages-ranges")


def _key(docs: DataFrame):
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"]).alias("key")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words in its ranges."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            words = words_of(text)
            counts.append(len(words))
            if ranges:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [r["start"] for r in ranges], 1)
                np.add.at(depth, [r["end"] for r in ranges], -1)
                words = [w for w, d in zip(words, np.cumsum(depth)) if not d]
                text = b" ".join(words)
            texts.append(text)
            removed.append(counts[-1] - len(words))
        made = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.record_batch([batch.column("rest"), *made], ["rest", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(rest, text, n_words, n_removed)`` per row of ``docs(doc_id, text, ...)``.

    ``rest`` holds the row's columns other than ``text``, under any names.
    ``text`` is the given text where nothing was removed, else the remaining
    words joined by one space. Null texts have no words and stay null; texts
    shorter than a window lose nothing. Repeats inside one document, or between
    rows of one ``doc_id``, are no reason to remove. A row without a ``doc_id``
    stays as it is and counts for no other. An empty table stays empty.
    """
    if window < 2:
        raise ValueError("window must have two words or more")
    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest")
    rows = docs.select(rest, text_bytes().alias("text"), _key(docs)).join(repeated_ranges(docs, window), "key", "left").drop("key")
    return rows.mapInArrow(_cut, f"rest {rows.schema['rest'].dataType.simpleString()}, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the passage, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("rest.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
