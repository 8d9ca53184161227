"""Exact search against a full sort of all scores."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tickscale.llm import exact_search
from tickscale.llm.exact_search import exact_top_k, quantized

SCHEMA = "vec_id long, embedding array<float>, id string"


def made_vectors():
    draw = random.Random(2)
    rows = [(i, [draw.choice([-0.5, -0.25, 0.0, 0.1, 0.7]) for _ in range(6)], "x") for i in range(400)]
    rows += [(i, [1.0, -2.0], "y") for i in range(400, 403)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [3e4] * 6, [1.0, 2.0, 3.0]]
    return rows + [(450 + i, v, None) for i, v in enumerate(odd)] + [rows[7], (None, [1.0] * 6, "z")]


def plain_search(rows, k, step):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, query in {i: v for i, v in whole if i % step == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != q and len(v) == len(query))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_search_matches_a_full_sort(spark, monkeypatch):
    # Small tiles, so that a search needs several of them and a merge of two levels.
    for name, value in {"QUERY_TILE": 3, "VECTOR_TILE": 20, "MERGE_WIDTH": 2}.items():
        monkeypatch.setattr(exact_search, name, value)
    table = spark.createDataFrame(made_vectors(), SCHEMA)
    rows = [tuple(r) for r in table.collect()]
    vectors = quantized(table)
    for k, step in ((5, 10), (500, 50)):
        found = exact_top_k(vectors.where(F.col("id") % step == 0), vectors, k)
        assert sorted(map(tuple, found.collect())) == plain_search(rows, k, step)


def test_scores_beyond_double_precision(spark):
    big = (1 << 30) + 1
    vectors = spark.createDataFrame([(0, [big, 1]), (1, [big, 0]), (2, [big, 1])], "id long, vector array<long>")
    found = exact_top_k(vectors.where("id = 0"), vectors, 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, big * big + 1), (0, 2, 1, big * big)]


def test_empty_table(spark):
    vectors = quantized(spark.createDataFrame([], SCHEMA))
    assert exact_top_k(vectors, vectors).collect() == []
