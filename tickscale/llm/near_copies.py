"""Groups of near copies by MinHash over word shingles.

A text's shingles are its runs of ``SHINGLE_WORDS`` lower-cased words. For each
of ``BANDS`` bands, ``BAND_HASHES`` random orders of all shingles are drawn, and
the band's key is made of the text's lowest shingle in each. Texts that share a
key are linked, and linked texts form a group.

Two texts with a share s of their shingles in common meet in a band with
probability s**5, so the chance to be linked is 1 - (1 - s**5)**24: over 99.9% at
s = 0.8, 99% at 0.7, 86% at 0.6, 53% at 0.5 and 1% at 0.2. Texts that are equal
but for case and white space always meet. Missed are therefore many copies that
share less than 0.6, such as short texts of which a word was changed (each
change touches five shingles), and a short text that a long one quotes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscale.llm.common import stored
from tickscale.llm.components import connected_components

SHINGLE_WORDS = 5
BANDS = 24
BAND_HASHES = 5
SHINGLES_AT_ONCE = 4096
_DRAW = np.random.default_rng(11)
_ORDERS = _DRAW.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32) | np.uint32(1)
_FOLD = _DRAW.integers(0, 1 << 64, (BANDS, BAND_HASHES), dtype=np.uint64) | np.uint64(1)
_NEXT_WORD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """The 64-bit hash of each word asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = made = xxhash.xxh64_intdigest(word)
        return made


def band_keys(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The ``BANDS`` keys of a text. One of fewer words than a shingle is one shingle."""
    words = (text or "").lower().split()
    hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = shingles * _NEXT_WORD + hashed[i : i + len(shingles)]
    shingles = (((shingles ^ (shingles >> np.uint64(32))) * _MIX) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_ORDERS), (1 << 32) - 1, np.uint32)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        lowest = np.minimum(lowest, np.multiply.outer(_ORDERS, shingles[at : at + SHINGLES_AT_ONCE]).min(axis=1))
    return (lowest.reshape(_FOLD.shape) * _FOLD).sum(axis=1, dtype=np.uint64).view(np.int64)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each text with the first of its key, from rows in order of key.

    A key may go on in the partition before or after, so the first text of a
    partition's first and last key is linked with the key itself.
    """
    made = lambda a, b: pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    key = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, prints = (batch.column(c).to_numpy() for c in ("key", "print"))
        if key is None:
            key, first = keys[0], prints[0]
            yield made([first], [key])
        new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        firsts = np.where(start < 0, first, prints[start])
        linked = firsts != prints
        yield made(prints[linked], firsts[linked])
        key, first = keys[-1], firsts[-1]
    if key is not None:
        yield made([first], [key])


def near_copy_clusters(rows: DataFrame) -> DataFrame:
    """``rows`` with their column ``keys`` (of ``band_keys``) replaced by ``cluster``, equal for all texts of a group."""
    rows = stored(rows.withColumn("print", F.xxhash64("keys")), "near-copies-keys")
    texts = stored(rows.select("print", "keys").dropDuplicates(["print"]), "near-copies-texts")
    entries = texts.select("print", F.explode("keys").alias("key"))
    links = entries.repartitionByRange("key", "print").sortWithinPartitions("key", "print").mapInArrow(_links, "a long, b long")
    roots = stored(connected_components(links).withColumnRenamed("node", "print"), "near-copies-roots")
    return rows.join(roots, "print", "left").withColumn("cluster", F.coalesce("root", "print")).drop("print", "root", "keys")
