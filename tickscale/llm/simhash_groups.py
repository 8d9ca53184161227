"""Near-duplicate documents by SimHash, found through an inverted index of fingerprint bytes.

A document's fingerprint holds 64 majority bits over the XXH64 hashes of its
word shingles. Fingerprints at most ``max_bits`` (0 to 2) bits apart are linked.

Two such fingerprints differ in at most two of their eight bytes, so they share
at least six (position, byte) pairs: the guaranteed minimum of matches. The
index posts each distinct fingerprint under every set of six positional bytes.
A pair meets in a posting exactly if its tally of shared bytes reaches six, so
the count filter is the index key itself, and no list of candidates grows with
the corpus: a posting leaves two bytes free and holds 65,536 fingerprints at
most. Within a posting the links are verified by looking up each fingerprint's
one- and two-bit changes, not by comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored, text_bytes, words_of
from tickscale.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
# Every choice of two free byte positions of the eight; the other six are shared.
FREE_BYTES = list(combinations(range(8), 2))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    A bit is set if it is set in more than half of the hashes.
    """
    words = words_of(text and text.lower())
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, print)``: each row's fingerprint as a signed 64-bit number, and a hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(x, shingle_words) for x in batch.column("text").to_pylist()], dtype=np.uint64)
            made = pa.array(prints.view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), made], ["doc_id", "text_key", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, print long")


def _changes(max_bits: int) -> np.ndarray:
    """All 16-bit numbers of at most ``max_bits`` set bits, 0 first."""
    return np.array([sum(1 << b for b in bits) for n in range(max_bits + 1) for bits in combinations(range(16), n)], dtype=np.int64)


def posting_roots(prints: np.ndarray, free: tuple[int, int], changes: np.ndarray) -> np.ndarray:
    """For each of a posting's distinct fingerprints, the fingerprint that stands for its component in the posting."""
    bits = prints.view(np.uint64)
    values = (((bits >> np.uint64(8 * free[0])) & np.uint64(255)) << np.uint64(8) | (bits >> np.uint64(8 * free[1])) & np.uint64(255)).astype(np.int64)
    place = np.full(1 << 16, -1, np.int64)
    place[values] = np.arange(len(values))
    near = place[values[:, None] ^ changes]
    near = np.where(near < 0, np.arange(len(values))[:, None], near)
    roots = np.arange(len(values))
    while True:
        lower = roots[near].min(axis=1)
        if (lower == roots).all():
            return prints[roots]
        roots = lower


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``print``) at most ``max_bits`` bits apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the index relies on six shared bytes")
    keys = [((1 << 64) - 1) & ~(255 << 8 * i | 255 << 8 * j) for i, j in FREE_BYTES]
    entries = [F.struct(F.lit(k).cast("byte").alias("slot"), F.col("print").bitwiseAND(F.lit(x - (1 << 64) if x >> 63 else x)).alias("bytes")) for k, x in enumerate(keys)]
    postings = (
        prints.select("print", F.inline(F.array(*entries)))
        .groupBy("slot", "bytes")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("slot", "prints")
    )
    changes = _changes(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            roots = [posting_roots(values[end - n : end], FREE_BYTES[slot], changes) for slot, end, n in zip(batch.column("slot").to_pylist(), ends, lists.value_lengths().to_pylist())]
            roots = np.concatenate(roots) if roots else values
            linked = roots != values
            yield pa.record_batch([pa.array(values[linked]), pa.array(roots[linked])], ["a", "b"])

    return postings.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_key, print, group, component_id)`` per row of ``docs(doc_id, text)``.

    Rows of equal ``group`` are connected by links; ``component_id`` is their
    smallest ``doc_id``, null if none has one. Texts that are null, empty or white space have fingerprint 0
    and are linked like any other. Repeated rows each keep their row. Other
    columns are ignored, and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-firsts")
    roots = stored(connected_components(fingerprint_links(firsts, max_bits)), "simhash-roots")
    rooted = firsts.join(roots.withColumnRenamed("node", "print"), "print")
    lowest = stored(rooted.groupBy("root").agg(F.min("first").alias("lowest")), "simhash-lowest")
    linked = roots.join(lowest, "root").select(F.col("node").alias("print"), "root", "lowest")
    grouped = firsts.join(linked, "print", "left").select("print", F.coalesce("root", "print").alias("group"), F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(stored(grouped, "simhash-groups"), "print").select("doc_id", "text_key", "print", "group", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` from each group: that of smallest ``doc_id``. A row without an id only stays if its whole group has none."""
    # Without an id, a row comes last in its group.
    named = lambda c: F.coalesce(F.col(c).cast("long"), F.lit((1 << 63) - 1)).alias("id")
    ids = simhash_groups(docs, shingle_words, max_bits).select("group", named("doc_id"), "text_key")
    first = ids.groupBy("group").agg(F.min(F.struct("id", "text_key")).alias("first"))
    kept = stored(first.select("first.*"), "simhash-kept")
    rows = docs.select(F.struct("*").alias("row"), named("doc_id"), F.xxhash64("text").alias("text_key"))
    # The join and the removal of repeated rows share one shuffle of the texts.
    return rows.join(kept, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
