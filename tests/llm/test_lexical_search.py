"""Ranked search against a plain loop over all items and documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tickscale.llm import lexical_search
from tickscale.llm.lexical_search import documents_for_benchmark, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), x) for x in TERM.findall(text or "")]


def plain_ranking(items, docs, k=10):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(1, total)
            gain = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            score = sum(gain(t) for t in set(terms_of(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_ranking_equals_a_plain_loop(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ab", "aB", "é", "É", "中文"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, draw.choice([" ", "-", "_"]).join(draw.choices(words, weights, k=draw.choice([0, 1, 5, 80])))) for i in range(300)]
    docs += [(2000, None), (2001, ""), (2002, "w1 " * 50_000), (2003, docs[5][1]), (2004, docs[5][1])]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 12])))) for i in range(30)] + [(40, None), (41, ""), (42, "unheard of"), (43, "w0")]
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 40)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 7)
    given = spark.createDataFrame([(*x, "s") for x in items], "item_id long, text string, term string"), spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, n int")
    assert sorted(map(tuple, ranked_documents(*given).collect())) == plain_ranking(items, docs)


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (1, "blue"), (None, "red")], "item_id long, text string")
    docs = spark.createDataFrame([(7, "red"), (7, "red"), (3, "red"), (None, "red"), (9, "blue sea"), (10, "x"), (11, "y"), (12, "z"), (13, "v")], "doc_id long, text string")
    found = ranked_documents(items, docs).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(1, 1, 9), (1, 2, 3), (1, 3, 7), (1, 4, 7)]
    assert ranked_documents(items, docs.limit(0)).collect() == [] and ranked_documents(items.limit(0), docs).collect() == []


def test_benchmark_items_of_the_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    assert sorted(map(tuple, documents_for_benchmark(spark, folder).collect())) == plain_ranking(rows("benchmark", "item_id"), rows("documents", "doc_id"))
