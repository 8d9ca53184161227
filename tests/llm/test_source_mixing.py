"""Poisson replication: exact inverse of the distribution, and the mix it leads to."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickscale.llm.source_mixing import cumulative_poisson, mix_sources, source_rates


def test_distribution(spark):
    for mean in (0.0, 0.3, 2.0, 16.0):
        found = spark.range(1).select(cumulative_poisson(F.lit(mean)).alias("c")).first()["c"]
        total = 0.0
        for n, chance in enumerate(found):
            total += math.exp(-mean) * mean**n / math.factorial(n)
            assert chance == pytest.approx(total, abs=1e-12)


def corpus(spark):
    source = F.when(F.col("id") < 14_000, "hot").when(F.col("id") < 19_000, "mid").when(F.col("id") < 19_900, F.lit(None)).otherwise("rare")
    return spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), source.alias("source"), F.lit(1).alias("copy"), F.lit(2).alias("rate"))


def test_sources_reach_their_weights(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("hot", 2.0), ("mid", 1.0), (None, 1.0), ("rare", 4.0), ("unknown", -3.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = Counter(r["row"]["source"] for r in mixed.collect())
    for source, share in {"hot": 0.25, "mid": 0.125, None: 0.125, "rare": 0.5}.items():
        # A rare document stands for 100 copies on average.
        assert counts[source] == pytest.approx(20_000 * share, rel=0.07), source
    copies = mixed.groupBy("row.doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last"), F.min("copy").alias("first"))
    assert copies.where("n <> last or first <> 1").isEmpty()


def test_a_rerun_draws_the_same_copies(spark):
    docs = corpus(spark)
    again = [sorted(map(str, mix_sources(x).collect())) for x in (docs, docs.repartition(5, "text"))]
    assert again[0] == again[1]


def test_odd_input(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 1_000_000, "b")], "doc_id long, text string, source string")
    assert {r["source"] for r in source_rates(docs).collect()} == {None, "a", "b"}
    assert mix_sources(docs).columns == ["row", "copy"] and mix_sources(docs).count() >= 0
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs, spark.createDataFrame([("a", None)], "source string, weight double")).collect() == []
