"""Mixing of sources to target weights by Poisson replication, in built-in Spark expressions.

Each source has a repetition rate: its target share of the corpus divided by
its present share. A document is written as often as a Poisson number with that
mean says. The number is the inverse of the Poisson distribution at a uniform
value hashed from the document, so a rerun after a lost executor draws the same
copies, and the rows of a source need never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored

# Target weight of a source: its number of documents to this power. 1 keeps the mix, 0 makes all sources equal.
TEMPERATURE = 0.5
SEED = 17
# A larger rate is split into several draws, whose sum has the same distribution.
LARGEST_MEAN = 16.0
# The chance that a Poisson number of mean 16 lies beyond this is below 1e-16.
LARGEST_DRAW = 64


def cumulative_poisson(mean: Column) -> Column:
    """The chances that a Poisson number of ``mean`` is at most 0, 1, ... ``LARGEST_DRAW``."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] * mean / i
        return F.struct(term.alias("term"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_DRAW)), start, add, lambda x: x["sums"])


def uniform(*columns: Column | str, seed: int = SEED) -> Column:
    """A hashed value in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """``(source, rate)``: the mean number of copies of a source's documents.

    ``weights(source, weight)`` gives target weights in any unit; a source that
    is missing there, or has a weight that is null or not above 0, gets rate 0.
    Without it, weights follow from ``temperature``. The expected size of the
    mixed corpus is that of ``docs``. A null source is a source of its own.
    """
    counts = stored(docs.groupBy("source").agg(F.count("*").alias("n")), "mixing-counts")
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("n", F.lit(temperature)))
    else:
        targets = weights.groupBy(F.col("source").alias("target")).agg(F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias("weight"))
        weighed = counts.join(targets, F.col("source").eqNullSafe(F.col("target")), "left").select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighed.agg(F.sum("n"), F.sum("weight")).first()
    scale = float(total[0]) / total[1] if total[1] else 0.0
    return weighed.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """``(row, copy)``: every row of ``docs(doc_id, text, source, ...)`` once per copy, in random order.

    ``row`` is the input row with any columns, ``copy`` counts its copies from
    1. Rows that are equal in id and text draw alike. A document whose number
    is 0 has no row. An empty table, or weights that are all 0, give no rows.
    """
    means = source_rates(docs, weights, temperature).withColumn("draws", F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)))
    tables = means.select(F.col("source").alias("of"), "draws", cumulative_poisson(F.col("rate") / F.col("draws")).alias("chances"))
    tables = stored(tables, "mixing-rates")
    rows = docs.select(F.struct("*").alias("row"))
    matched = rows.join(tables, F.col("row.source").eqNullSafe(F.col("of")))
    key = F.xxhash64("row.doc_id", "row.text")
    draw = lambda i: F.size(F.filter("chances", lambda c: c <= uniform("key", i, seed=seed)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws").cast("int")), F.lit(0), lambda n, i: n + draw(i))
    drawn = matched.withColumn("key", key).withColumn("copies", copies).where("copies > 0")
    copied = drawn.select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "key", "copy")
    return copied.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document corpus with its sources brought closer to equal shares, shuffled."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("row.*", "copy")
