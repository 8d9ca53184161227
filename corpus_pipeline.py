"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame; all but the last return the columns of ``docs``. ``run``
writes each result to the shared checkpoint folder before the next stage reads
it, so a failed stage starts again from its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored
from tickscale.llm.language_rnn import UNKNOWN, label_languages, train, training_sample
from tickscale.llm.packing import pack_documents, sized_documents
from tickscale.llm.repeated_passages import remove_repeated_passages
from tickscale.llm.simhash_groups import keep_one_per_group
from tickscale.llm.source_mixing import mix_sources

# A text whose bytes give no language at least this mean probability is in none that the network knows.
LEAST_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those in no known language. Labels only serve for training."""
    labelled = label_languages(docs, train(*training_sample(docs)))
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document without a word left goes, others keep their row."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    made = {"text": F.col("text"), "n_chars": n_chars.alias("n_chars")}
    return cut.select(*[made.get(c, F.col("rest").getField(c).alias(c)) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources closer to equal shares and shuffle."""
    return mix_sources(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return pack_documents(sized_documents(docs))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
