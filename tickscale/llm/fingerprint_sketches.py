"""Document fingerprints that stay comparable between texts of very unequal length.

A fingerprint retains every word-shingle hash below a bound, a fixed fraction
of the hash range, so a longer text has a longer fingerprint. So that short
texts can be told apart too, the bound is raised until it covers the
``LEAST_HASHES`` smallest hashes. The bound is a part of the fingerprint:
fingerprints of parts merge into one that is complete up to the lowest bound.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscale.llm.common import text_bytes, words_of

SHINGLE_WORDS = 5
FRACTION = 1 / 16
LEAST_HASHES = 64
_END = 1 << 32


class Sketch(NamedTuple):
    """All distinct shingle hashes of a text below ``bound``, ascending."""

    bound: int
    hashes: np.ndarray


def sketch(text: bytes | None, fraction: float = FRACTION) -> Sketch:
    """The retained 32-bit hashes of a text's distinct shingles.

    A-Z are lower-cased and white space only separates words. A text of fewer
    words than a shingle is one shingle; a text without words retains nothing.
    """
    words = words_of(text and text.lower())
    if not words:
        return Sketch(_END, np.zeros(0, np.uint32))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
    length = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    found = np.unique((mixed >> np.uint64(32)).astype(np.uint32))
    if len(found) <= LEAST_HASHES:
        return Sketch(_END, found)
    bound = max(int(fraction * _END), int(found[LEAST_HASHES - 1]) + 1)
    return Sketch(bound, found[: np.searchsorted(found, bound)])


def merge(*sketches: Sketch) -> Sketch:
    """The sketch of several parts together, with the lowest of their bounds."""
    bound = min(x.bound for x in sketches)
    found = np.unique(np.concatenate([x.hashes for x in sketches]))
    return Sketch(bound, found[: np.searchsorted(found, bound)])


def likeness(a: Sketch, b: Sketch) -> float:
    """Estimated share of the shorter text's shingles that the longer one holds too, 0 to 1.

    Hashes are compared up to the bound below which both sketches are complete.
    Against a text of over about 1000 shingles that is the fixed fraction, where a
    short text may have no hash and then gets 0 even if the long one holds it in
    full: in 19% of cases at 26 shingles, 1% at 72. Below about 70 shingles,
    containment in a long text is unreliable.
    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    if not len(a.hashes) or not len(b.hashes):
        return float(len(a.hashes) == len(b.hashes))
    bound = min(a.bound, b.bound)
    one, other = (x.hashes[: np.searchsorted(x.hashes, bound)] for x in (a, b))
    return len(np.intersect1d(one, other, assume_unique=True)) / max(1, min(len(one), len(other)))


def encoded(x: Sketch) -> str:
    """A sketch as text: base64 of its little-endian numbers, the bound in 64 bits and the hashes in 32."""
    return base64.b64encode(x.bound.to_bytes(8, "little") + x.hashes.astype("<u4").tobytes()).decode()


def decoded(fingerprint: str) -> Sketch:
    """The sketch of an encoded fingerprint."""
    data = base64.b64decode(fingerprint)
    return Sketch(int.from_bytes(data[:8], "little"), np.frombuffer(data, "<u4", offset=8))


def compare_texts(rows: DataFrame, columns: list[str], fraction: float = FRACTION) -> DataFrame:
    """Fingerprints of several texts in each row, and the likeness of the first to each other one.

    Returns ``(row, fingerprints, likeness)``: ``row`` holds the columns that
    are not texts, ``fingerprints`` one string for each of ``columns``, and
    ``likeness`` one number for each of ``columns[1:]``. Null texts count as
    empty. Repeated rows stay.
    """
    rest = F.struct(*[rows[c] for c in rows.columns if c not in columns]).alias("row")
    given = rows.select(rest, *[text_bytes(c).alias(f"text_{i}") for i, c in enumerate(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, near = [], []
            for texts in zip(*(batch.column(f"text_{i}").to_pylist() for i in range(len(columns)))):
                sketches = [sketch(x, fraction) for x in texts]
                prints.append([encoded(x) for x in sketches])
                near.append([likeness(sketches[0], x) for x in sketches[1:]])
            made = [pa.array(prints, pa.list_(pa.string())), pa.array(near, pa.list_(pa.float64()))]
            yield pa.record_batch([batch.column("row"), *made], ["row", "fingerprints", "likeness"])

    return given.mapInArrow(run, f"row {given.schema['row'].dataType.simpleString()}, fingerprints array<string>, likeness array<double>")
