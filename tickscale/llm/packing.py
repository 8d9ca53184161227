"""Best-fit packing of documents into training sequences, without conflicts inside a sequence.

Documents are cut into pieces of at most one sequence length. Within a shard,
pieces go by descending length into the open sequence with the least room that
still suffices and that holds no piece of the same source or of the same
cluster of duplicates. Open sequences are kept in order of their room; each
carries a bitmap of its sources and one of its clusters, and the search moves
on from the tightest sequence until one is compatible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored
from tickscale.llm.near_copies import WordHashes, band_keys, near_copy_clusters
from tickscale.llm.token_trees import TokenTree, read_vocabulary, tokenizer

SEQUENCE_TOKENS = 2048
# Pieces that are packed together in one task.
SHARD_PIECES = 4_000
CLUSTER_BITS = 512
SOURCE_BITS = 64
SEARCH_STEP = 128


class OpenSequences:
    """Sequences in order of their room, with the bitmaps of what they hold."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.size, self.opened = capacity, 0, 0
        self.room, self.number = np.zeros(most, np.int64), np.zeros(most, np.int64)
        self.held = np.zeros((most, (SOURCE_BITS + CLUSTER_BITS) // 64), np.uint64)

    def place(self, length: int, bits: list[int]) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and the piece's start in it."""
        at = self._tightest(length, bits)
        if at < 0:
            number, room, held = self.opened, self.capacity, np.zeros(self.held.shape[1], np.uint64)
            self.opened += 1
        else:
            number, room, held = self.number[at], self.room[at], self.held[at].copy()
            self._shift(at + 1, self.size, -1)
            self.size -= 1
        for bit in bits:
            held[bit // 64] |= np.uint64(1 << bit % 64)
        if left := int(room) - length:
            to = int(np.searchsorted(self.room[: self.size], left))
            self._shift(to, self.size, 1)
            self.room[to], self.number[to], self.held[to] = left, number, held
            self.size += 1
        return int(number), self.capacity - int(room)

    def _shift(self, start: int, end: int, by: int) -> None:
        for x in (self.room, self.number, self.held):
            x[start + by : end + by] = x[start:end].copy()

    def _tightest(self, length: int, bits: list[int]) -> int:
        start = int(np.searchsorted(self.room[: self.size], length))
        for at in range(start, self.size, SEARCH_STEP):
            part = self.held[at : min(at + SEARCH_STEP, self.size)]
            clash = np.zeros(len(part), bool)
            for bit in bits:
                clash |= (part[:, bit // 64] & np.uint64(1 << bit % 64)) != 0
            if not clash.all():
                return at + int(clash.argmin())
        return -1


def pack_shard(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and start of every piece. ``sources`` and ``clusters`` are hashes; -1 means none.

    Sources are numbered within the shard, so up to 64 of them never clash by
    chance; clusters share 512 bits, where a chance clash costs a little room
    and never puts two copies together.
    """
    codes = np.unique(sources, return_inverse=True)[1] % SOURCE_BITS
    number, start = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_sequences = OpenSequences(capacity, len(lengths) + 1)
    held = [(codes, sources != -1), (SOURCE_BITS + clusters % CLUSTER_BITS, clusters != -1)]
    for i in np.argsort(-lengths, kind="stable"):
        bits = [int(bit[i]) for bit, given in held if given[i]]
        number[i], start[i] = open_sequences.place(int(lengths[i]), bits)
    return number, start


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, copy_key, piece, n_tokens, shard, sequence, start)`` for ``docs(doc_id, source, cluster, n_tokens)``.

    Pieces of one document count from 0 and hold ``capacity`` tokens each but
    the last. (shard, sequence) names a training sequence, ``start`` the
    piece's first token in it. A null source or cluster conflicts with nothing.
    Rows without tokens, or with a null number, have no piece. Repeated rows
    are packed each for itself; ``copy_key`` tells them apart.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    hashed = lambda c: F.when(F.col(c).isNull(), F.lit(-1)).otherwise(F.shiftrightunsigned(F.xxhash64(c), 1))
    rows = docs.where("n_tokens > 0").select("doc_id", F.monotonically_increasing_id().alias("copy_key"), F.col("n_tokens").cast("long").alias("total"), hashed("source").alias("source"), hashed("cluster").alias("cluster"))
    cuts = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / capacity)), lambda i: F.struct(i.cast("int").alias("piece"), F.least(F.lit(capacity), F.col("total") - i * capacity).cast("int").alias("n_tokens")))
    pieces = stored(rows.select("doc_id", "copy_key", "source", "cluster", F.inline(cuts)), "packing-pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in _by_shard(frames):
            x["sequence"], x["start"] = pack_shard(x["n_tokens"].to_numpy(), x["source"].to_numpy(), x["cluster"].to_numpy(), capacity)
            yield x.drop(columns=["source", "cluster"])

    shard = F.pmod(F.xxhash64("doc_id", "copy_key", "piece"), F.lit(shards)).cast("int")
    dealt = pieces.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "doc_id", "copy_key", "piece")
    return dealt.mapInPandas(run, "doc_id long, copy_key long, piece int, n_tokens int, shard int, sequence long, start long")


def _by_shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole shards from frames that are sorted by shard."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        for shard, part in frame.groupby("shard", sort=True):
            if waiting and waiting[0]["shard"].iloc[0] != shard:
                yield pd.concat(waiting, ignore_index=True)
                waiting = []
            waiting.append(part)
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def sized_documents(docs: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """``docs`` as packing input: the tokens of each text, and clusters of near copies as ``near_copies`` finds them.

    ``vocabulary`` is a rank file's content, by default that of ``read_vocabulary``. A null text has a null count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary() if vocabulary is None else vocabulary)
    rows = docs.select(F.col("doc_id").cast("long"), "source", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shared.value)
        for batch in batches:
            texts, hashes = batch.column("text").to_pylist(), WordHashes()
            n_tokens = pa.array([None if x is None else TokenTree.of(x, encoding).total for x in texts], pa.int64())
            keys = pa.array([band_keys(x, hashes) for x in texts], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), n_tokens, keys], ["doc_id", "source", "n_tokens", "keys"])

    source = rows.schema["source"].dataType.simpleString()
    return near_copy_clusters(rows.mapInArrow(run, f"doc_id long, source {source}, n_tokens long, keys array<long>"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and position of every piece of every document."""
    return pack_documents(sized_documents(read_table(spark, tables_dir, "documents")))
