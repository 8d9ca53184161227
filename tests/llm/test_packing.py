"""Packing: what every packing must satisfy, and the choice of the tightest sequence that fits."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from tickscale.llm.packing import pack_documents, pack_shard, sized_documents
from tickscale.llm.token_trees import read_vocabulary, tokenizer


def plain_packing(lengths, sources, clusters, capacity):
    """Room used in each sequence, by a search through all of them."""
    sequences = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [s for s in sequences if s["room"] >= lengths[i] and sources[i] not in s["sources"] and clusters[i] not in s["clusters"]]
        if not fits:
            sequences.append({"room": capacity, "sources": set(), "clusters": set()})
            fits = sequences[-1:]
        best = min(fits, key=lambda s: s["room"])
        best["room"] -= lengths[i]
        best["sources"] |= {sources[i]} - {-1}
        best["clusters"] |= {clusters[i]} - {-1}
    return sequences


def test_every_piece_goes_to_the_tightest_compatible_sequence():
    draw = random.Random(5)
    for most in (3, 40):
        # Distinct lengths leave no ties, so the choice is unique until two rooms are equal.
        lengths = np.array(draw.sample(range(1, 1000), 300))
        sources = np.array([draw.choice([-1, *range(most)]) for _ in lengths])
        clusters = np.array([draw.choice([-1, *range(100)]) for _ in lengths])
        number, start = pack_shard(lengths, sources, clusters, 1000)
        assert number.max() + 1 == len(plain_packing(lengths, sources, clusters, 1000))
        check(zip(number, start, lengths, sources, clusters), 1000)


def check(rows, capacity):
    held = defaultdict(list)
    for sequence, start, length, source, cluster in rows:
        held[sequence].append((start, length, source, cluster))
    for pieces in held.values():
        at = 0
        for start, length, _, _ in sorted(pieces):
            assert start == at
            at += length
        assert at <= capacity
        for column in (2, 3):
            known = [p[column] for p in pieces if p[column] not in (-1, None)]
            assert len(known) == len(set(known))


def test_documents_are_packed_whole(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["hot", "hot", "b", "c", None]), draw.choice([None, 1, 2, 3, i]), draw.randrange(400)) for i in range(9_000)]
    rows += [rows[0], rows[1], (None, "b", 7, 10), (9_001, "c", None, None), (9_002, "c", 9, -4), (9_003, "b", 8, 1234)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, cluster long, n_tokens long, shard string")
    packed = pack_documents(docs, 256).collect()
    facts = {r[0]: r for r in rows}
    pieces = defaultdict(list)
    for p in packed:
        pieces[p["doc_id"], p["copy_key"]].append((p["piece"], p["n_tokens"]))
    placed = defaultdict(int)
    for (doc_id, _), found in pieces.items():
        assert [n for n, _ in sorted(found)] == list(range(len(found)))
        assert all(size == 256 for _, size in sorted(found)[:-1])
        assert sum(size for _, size in found) == facts[doc_id][3]
        placed[doc_id] += 1
    assert sum(placed.values()) == sum(1 for r in rows if (r[3] or 0) > 0)
    check((((p["shard"], p["sequence"]), p["start"], p["n_tokens"], facts[p["doc_id"]][1], facts[p["doc_id"]][2]) for p in packed), 256)


def test_pieces_hold_the_tokens_of_the_text(spark):
    # Made-up texts: few bytes a token, and many.
    texts = {1: "7 x; " * 3000, 2: "международный " * 700, 3: " information" * 2500}
    docs = spark.createDataFrame([(i, "a", t) for i, t in texts.items()], "doc_id long, source string, text string")
    held = defaultdict(int)
    for p in pack_documents(sized_documents(docs)).collect():
        held[p["doc_id"]] += p["n_tokens"]
    encoding = tokenizer(read_vocabulary())
    assert held == {i: len(encoding.encode_ordinary(t)) for i, t in texts.items()}


def test_near_copies_never_share_a_sequence(spark):
    # Made-up texts: 300 copies of one with a word changed in each, and 300 unrelated ones.
    draw = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    first = draw.choices(words, k=120)
    copies = [" ".join([*first[:at], "changed", *first[at + 1 :]]) for at in draw.choices(range(120), k=300)]
    others = [" ".join(draw.choices(words, k=120)) for _ in range(300)]
    rows = [(i, None, text) for i, text in enumerate(copies + others)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = sized_documents(docs)
    clusters = {r["doc_id"]: r["cluster"] for r in sized.collect()}
    assert len({clusters[i] for i in range(300)}) == 1 and len(set(clusters.values())) == 301
    sequences = [(p["shard"], p["sequence"]) for p in pack_documents(sized).where("doc_id < 300").collect()]
    assert len(sequences) == len(set(sequences)) == 300


def test_odd_input(spark):
    texts = spark.createDataFrame([(1, "a", None), (2, "a", ""), (3, None, "é" * 10), (4, "b", "Same  text"), (5, "c", "same text ")], "doc_id long, source string, text string")
    sized = {r["doc_id"]: r for r in sized_documents(texts).collect()}
    tokens = lambda text: len(tokenizer(read_vocabulary()).encode_ordinary(text))
    assert [sized[i]["n_tokens"] for i in range(1, 6)] == [None, 0, *map(tokens, ("é" * 10, "Same  text", "same text "))]
    assert sized[4]["cluster"] == sized[5]["cluster"] != sized[3]["cluster"]
    packed = {r["doc_id"]: r["sequence"] for r in pack_documents(sized_documents(texts)).collect()}
    assert set(packed) == {3, 4, 5} and packed[4] != packed[5]
    assert pack_documents(sized_documents(texts.limit(0))).collect() == []
