"""Sketches: estimates against exact shingle sets, merging, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickscale.llm.fingerprint_sketches import compare_texts, decoded, encoded, likeness, merge, sketch


def made_words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(50_000)}" for _ in range(n)]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("size", [200, 3_000, 30_000])
def test_containment_of_a_part_in_a_long_text(size):
    whole = made_words(60_000, 1)
    for share in (0.0, 0.5, 1.0):
        part = whole[1000 : 1000 + int(size * share)] + made_words(size - int(size * share), 2)
        exact = len(shingles(part) & shingles(whole)) / len(shingles(part))
        estimate = likeness(*(sketch(" ".join(x).encode()) for x in (part, whole)))
        # A short part is judged by some of its 200 shingles, a long one by a sixteenth of them.
        assert estimate == pytest.approx(exact, abs=0.3 if size == 200 else 0.15)


def same(a, b):
    return a.bound == b.bound and np.array_equal(a.hashes, b.hashes)


def test_parts_merge_into_the_sketch_of_the_whole():
    words = made_words(20_000, 3)
    parts = [sketch(" ".join(words[a:b]).encode()) for a, b in ((0, 10_000), (9_996, 20_000))]
    assert same(merge(*parts), sketch(" ".join(words).encode()))


def test_short_and_long_parts_merge():
    words = made_words(996, 5)
    short, long = (sketch(" ".join(x).encode()) for x in (words[:100], words[96:]))
    whole, both = sketch(" ".join(words).encode()), merge(short, long)
    assert both.bound == long.bound and same(merge(both, whole), merge(whole, both))
    assert np.array_equal(both.hashes[both.hashes < whole.bound], whole.hashes[whole.hashes < both.bound])
    passage = sketch(" ".join(words[300:360]).encode())
    assert likeness(passage, both) == likeness(passage, whole) == 1.0


def test_rows_are_compared_with_any_columns(spark):
    text = " ".join(made_words(40, 4))
    rows = [(1, text, text.upper(), "é"), (None, None, "", "a"), (1, text, text.upper(), "é"), (2, "one two", "one", None), (3, "x " * 200_000, "x " * 9, "y")]
    docs = spark.createDataFrame(rows, "row long, text string, fingerprints string, likeness string")
    found = compare_texts(docs, ["text", "fingerprints", "likeness"]).collect()
    assert [r["row"]["row"] for r in found] == [1, None, 1, 2, 3]
    assert [r["likeness"] for r in found] == [[1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    assert found[0]["fingerprints"][0] == found[0]["fingerprints"][1] == encoded(sketch(text.encode()))
    assert same(decoded(found[0]["fingerprints"][0]), sketch(text.encode()))
    assert compare_texts(docs.limit(0), ["text", "fingerprints"]).collect() == []
