"""Ranked lexical search by pipelined term partitioning.

The terms of all items are dealt to a few owners, the rarest terms to the
first. Documents are dealt to blocks of bounded size. A bundle holds a group of
items with, for each item, the scores that documents of one block have so far.
It passes the owners one after the other: at each, it is cogrouped with that
owner's postings of the block, and their whole-number contributions are added.
The best documents of every block are then merged into one list per item.

A document leaves the bundle once the terms still to come can't lift it among
the block's best, so frequent terms only touch documents that matter, and the
result stays exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored, text_bytes
from tickscale.llm.license_templates import license_words

TOP_K = 10
OWNERS = 4
BLOCK_DOCS = 1 << 13
BUNDLE_ITEMS = 256
# Item terms are marked in this many bits, so that documents only post terms that an item may have.
MARK_BITS = 1 << 22
_CHUNK = 1 << 15
# No contribution reaches this multiple of its term's weight.
_CEILING = 1_000_000
_TERMS = pa.list_(pa.struct([("owner", pa.int32()), ("term_no", pa.int64()), ("weight", pa.int64())]))
_BUNDLE = "block long, bundle long, item_id long, terms array<struct<owner:int,term_no:long,weight:long>>, row_ids binary, doc_ids binary, scores binary"


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)``: the distinct terms of each item. Rows that repeat an ``item_id`` are one item; rows without one are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t) for i, x in zip(*(c.to_pylist() for c in batch.columns)) for t in set(license_words(x))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], []], (pa.int64(), pa.binary()))], ["item_id", "term"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "item_id long, term binary").distinct()


def term_marks(terms: DataFrame) -> bytes:
    """One byte for each of ``MARK_BITS`` hash values: whether a term has it. Its size doesn't depend on the number of terms."""
    place = F.crc32("term") % MARK_BITS
    chunks = terms.groupBy(F.floor(place / _CHUNK).alias("chunk")).agg(F.bitmap_construct_agg(place % _CHUNK).alias("bits")).collect()
    marks = np.zeros((MARK_BITS // _CHUNK, _CHUNK), np.uint8)
    for chunk, bits in chunks:
        marks[chunk] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return marks.tobytes()


def term_counts(docs: DataFrame, marks: bytes) -> DataFrame:
    """``(row_id, doc_id, n, found)``: number of terms of each text, and those that ``marks`` has with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = license_words(text.as_py())
                sizes.append(len(words))
                for word, n in Counter(words).items():
                    if marked[crc32(word) % MARK_BITS]:
                        terms.append(word)
                        times.append(n)
                ends.append(len(terms))
            pairs = pa.StructArray.from_arrays([pa.array(terms, pa.binary()), pa.array(times, pa.int64())], ["term", "tf"])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["doc_id", "n", "found"])

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    counted = rows.mapInArrow(run, "doc_id long, n long, found array<struct<term:binary,tf:long>>")
    return stored(counted.select(F.monotonically_increasing_id().alias("row_id"), "*"), "search-documents")


def add_owner(owner: int, k: int):
    """The cogrouped step of one owner: add its terms' contributions to the scores that a bundle carries."""

    def step(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            return pa.table({**{c: bundles.column(c) for c in bundles.column_names}, "terms": bundles.column("terms").cast(_TERMS)})
        rows, docs, terms, tf, m = (postings.column(c).to_numpy() for c in ("row_id", "doc_id", "term_no", "tf", "m"))
        order = np.argsort(terms, kind="stable")
        rows, docs, terms, tf, m = (x[order] for x in (rows, docs, terms, tf, m))
        gain = (1_000_000_000 * tf) // (1000 * tf + 8 * m)
        carried = [[np.frombuffer(x or b"", np.int64) for x in bundles.column(c).to_pylist()] for c in ("row_ids", "doc_ids", "scores")]
        all_rows, first = np.unique(np.concatenate([rows, *carried[0]]), return_index=True)
        all_docs = np.concatenate([docs, *carried[1]])[first]
        place, made = np.searchsorted(all_rows, rows), []
        for item, old_rows, old_scores in zip(bundles.column("terms").to_pylist(), carried[0], carried[2]):
            scores = np.zeros(len(all_rows), np.int64)
            scores[np.searchsorted(all_rows, old_rows)] = old_scores
            for term in item:
                if term["owner"] == owner:
                    low, high = np.searchsorted(terms, [term["term_no"], term["term_no"] + 1])
                    scores[place[low:high]] += term["weight"] * gain[low:high]
            held = np.flatnonzero(scores)
            if len(held) > k:
                reach = scores[held] + _CEILING * sum(t["weight"] for t in item if t["owner"] > owner)
                held = held[reach >= np.partition(scores[held], -k)[-k]]
            made.append([x[held].tobytes() for x in (all_rows, all_docs, scores)])
        kept = [bundles.column(c) for c in ("block", "bundle", "item_id")]
        return pa.table([*kept, bundles.column("terms").cast(_TERMS), *(pa.array(c, pa.binary()) for c in zip(*made))], names=bundles.column_names)

    return step


def best_of_block(k: int):
    """Unpack the scores of each item and block, and keep its ``k`` best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, *packed in zip(*(batch.column(c).to_pylist() for c in ("item_id", "row_ids", "doc_ids", "scores"))):
                rows, docs, scores = (np.frombuffer(x, np.int64) for x in packed)
                best = np.lexsort((rows, docs, -scores))[:k]
                yield pa.record_batch([pa.array(x) for x in (np.full(len(best), item_id), rows[best], docs[best], scores[best])], ["item_id", "row_id", "doc_id", "score"])

    return run


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased. A term weighs more the fewer documents hold it; its
    contribution grows with its share of a document and shrinks with the
    document's length. Equal scores go to the smaller ``doc_id``. An item or
    document without terms has no row. Repeated document rows are ranked each;
    rows without a ``doc_id`` count in the statistics only.
    """
    wanted = stored(item_terms(items), "search-item-terms")
    texts = term_counts(docs, term_marks(wanted))
    n_docs, n_terms = texts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks, bundles = max(1, -(-n_docs // BLOCK_DOCS)), max(1, -(-wanted.select("item_id").distinct().count() // BUNDLE_ITEMS))

    found = texts.select("row_id", "doc_id", "n", F.inline("found"))
    counts = found.groupBy("term").agg(F.count("*").alias("df")).join(wanted.select("term").distinct(), "term", "left_semi")
    rarity = F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))
    owner = F.least(F.lit(OWNERS - 1), F.floor(OWNERS * (1 - rarity / F.log(F.lit(2.0 * n_docs + 2))))).cast("int")
    terms = stored(counts.select("term", F.monotonically_increasing_id().alias("term_no"), F.floor(1000 * rarity).alias("weight"), owner.alias("owner")), "search-terms")

    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")
    owned = wanted.join(terms, "term").select(bundle, "item_id", "term_no", "weight", "owner")
    asked = owned.groupBy("bundle", "item_id").agg(F.collect_list(F.struct("owner", "term_no", "weight")).alias("terms"))
    empty = F.lit(None).cast("binary")
    carried = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "bundle", "item_id", "terms", empty.alias("row_ids"), empty.alias("doc_ids"), empty.alias("scores"))

    # In decimals, as the product can outgrow 64 bits for very long texts.
    m = (10 + F.expr(f"(90 * cast(n as decimal(38, 0)) * {n_docs}) div {max(1, n_terms)}")).cast("long")
    used = terms.join(owned.select("term_no", "bundle").distinct(), "term_no")
    block = F.pmod(F.xxhash64("row_id"), F.lit(blocks)).alias("block")
    postings = found.where("doc_id is not null").withColumn("m", m).join(used, "term")
    postings = stored(postings.select("owner", block, "bundle", "row_id", "doc_id", "term_no", "tf", "m"), "search-postings")
    for number in range(OWNERS):
        own = postings.where(F.col("owner") == number).drop("owner")
        carried = carried.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle")).applyInArrow(add_owner(number, k), _BUNDLE)

    best = carried.mapInArrow(best_of_block(k), "item_id long, row_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "row_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
