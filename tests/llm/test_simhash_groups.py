"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from tickscale.llm.simhash_groups import fingerprint_links, keep_one_per_group, simhash, simhash_groups


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items, linked):
    """The smallest member of each item's component, by following all pairs."""
    root = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def made_documents():
    draw = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    rows = []
    for group in range(12):
        text = draw.choices(words, k=300)
        for _ in range(5):
            copy = list(text)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows) * 7 % 61, " ".join(copy)))
    odd = [None, "", " \t\n", "Two words", "two\vWORDS", "é ü", "same " * 50_000]
    return rows + [(100 + i, x) for i, x in enumerate(odd)] + [rows[0], (100, None)]


def test_groups_match_all_pairs(spark):
    rows = made_documents()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, print string, component_id string")
    prints = {(i, t): plain_simhash(t) for i, t in rows}
    by_print = {}
    for (i, _), p in prints.items():
        by_print[p] = min(i, by_print.get(p, i))
    root = components(list(by_print), lambda a, b: (a ^ b).bit_count() <= 2)
    lowest = {}
    for p, i in by_print.items():
        lowest[root[p]] = min(i, lowest.get(root[p], i))
    expected = sorted((i, prints[i, t], lowest[root[prints[i, t]]]) for i, t in rows)
    found = sorted((r["doc_id"], r["print"] % (1 << 64), r["component_id"]) for r in simhash_groups(docs).collect())
    assert found == expected
    assert len({c for _, _, c in expected}) < len(by_print)


@pytest.mark.parametrize("most", [0, 1, 2])
def test_links_connect_all_fingerprints_in_reach(spark, most):
    draw = random.Random(most)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        x = draw.getrandbits(64)
        for _ in range(5):  # a chain: its ends are far apart, neighbours are not
            prints.add(x)
            for bit in draw.sample(range(64), draw.randrange(1, 4)):
                x ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), most).collect()
    pairs = {frozenset((r["a"], r["b"])) for r in links}
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= most
    assert components(signed, near) == components(signed, lambda a, b: frozenset((a, b)) in pairs)


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(3, long, "a"), (1, long.upper(), "b"), (1, long.upper(), "b"), (1, "another text under the same id", None), (None, long, "c"), (None, "a text without an id", "d"), (5, None, None), (4, "", "e")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, kept_id string"))
    assert kept.columns == ["doc_id", "text", "kept_id"]
    expected = [(1, long.upper(), "b"), (1, "another text under the same id", None), (None, "a text without an id", "d"), (4, "", "e")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_empty_table_and_bounds(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(docs).collect() == [] and keep_one_per_group(docs).collect() == []
    assert simhash(None) == simhash(b"  ") == 0
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([], "print long"), 3)
