"""Alignment of two tokenizers over a corpus, with an inverted index of linked id pairs.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the two are linked, and such places cut a text into groups of tokens
that cover the same bytes.

The index is built segment by segment, a segment being up to ``SEGMENT_DOCS``
documents. For every pair of ids it holds bitmaps over the segment's
documents: plane i has the documents whose number of links of this pair has
bit i set. A bitmap is compressed to its non-zero 64-bit words and one word
that says which these are. The planes ORed together are the documents with
the pair, so population counts give the documents and links of each pair. The
corpus-wide counts then go back along the postings to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import PieceCache, read_table, stored, text_pieces
from tickscale.llm.token_store import byte_level_alphabet, read_tokenizer
from tickscale.llm.token_trees import PATTERN, token_ids

PIECE_MODEL = "piece_bpe_32k.model"
SEGMENT_DOCS = 64 * 64
# A segment is closed early at so many links, so that its memory is bounded.
SEGMENT_LINKS = 1 << 22
_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_POSTING = "a int, b int, documents long, links long, planes binary"
_ONE, _SIX = np.uint64(1), np.uint64(6)


def read_piece_model(path: str | None = None) -> bytes:
    """A sentence-piece model's content; by default the file ``PIECE_MODEL`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


class Aligner:
    """Tokens, groups and links of pieces of text under a byte-level tokenizer A and a sentence-piece model B."""

    def __init__(self, vocabulary: str, model: bytes):
        given, alphabet = json.loads(vocabulary)["model"], byte_level_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, x)): i for x, i in given["vocab"].items()}
        merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in given["merges"]]
        if [given["vocab"][x] for x in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of vocabulary A don't follow the order of its merges")
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = {i: x for x, i in ranks.items()}
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.known = PieceCache(self.align)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def align(self, piece: str) -> tuple[int, int, int, bytes, str] | None:
        """Numbers of A and B tokens and groups, links as packed (A id, B id), and the groups as text.

        ``piece`` begins with a space, which B adds by itself. None if the
        tokens of A or B don't give the piece's bytes.
        """
        raw = piece.encode()
        a, b = token_ids(piece, self.a), self.b.encode(piece[1:])
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            return None
        links, groups = [], []
        at_a = at_b = i = j = end_a = end_b = 0
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                end_a += len(a_bytes[i])
                i += 1
            else:
                end_b += len(b_bytes[j])
                j += 1
            if end_a == end_b:
                links += (a[i - 1], b[j - 1])
                groups.append(f"{','.join(map(str, a[at_a:i]))}|{','.join(map(str, b[at_b:j]))}")
                at_a, at_b = i, j
        return len(a), len(b), len(groups), array("i", links).tobytes(), ";".join(groups)

    def document(self, text: str | None) -> tuple[int, int, int, bytes, str]:
        """As ``align`` for a whole text, with the hash of its groups; without tokens zeros and an empty hash."""
        parts = [self.known[x] for x in text_pieces(" " + text)] if text else [None]
        self.known.trim()
        if any(x is None for x in parts):
            return 0, 0, 0, b"", ""
        n_a, n_b, n_groups, links, groups = zip(*parts)
        return sum(n_a), sum(n_b), sum(n_groups), b"".join(links), hashlib.sha256(";".join(groups).encode()).hexdigest()


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of a worker process, which keeps what it remembers from task to task."""
    return Aligner(vocabulary, model)


def pair_postings(links: list[bytes]) -> pa.Array:
    """Postings of a segment from the packed links of each of its documents."""
    counted = [np.unique(np.frombuffer(x, np.int64), return_counts=True) for x in links]
    pairs, pair = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True)
    times = np.concatenate([n for _, n in counted])
    doc = np.repeat(np.arange(len(links), dtype=np.uint64), [len(x) for x, _ in counted])
    order = np.argsort(pair, kind="stable")
    pair, doc, times = pair[order], doc[order], times[order]
    parts = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(times >> plane & 1)
        key = pair[chosen] * 64 + (doc[chosen] >> _SIX).astype(np.int64)
        first = np.flatnonzero(np.diff(key, prepend=-1))
        words = np.bitwise_or.reduceat(_ONE << (doc[chosen] & np.uint64(63)), first)
        parts.append((key[first] // 64, np.full(len(first), plane), key[first] % 64, words))
    pair, plane, place, words = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
    order = np.lexsort((place, plane, pair))
    pair, plane, place, words = (x[order] for x in (pair, plane, place, words))
    # Each plane is written as the word that marks its non-zero words, then these; an empty plane below others is a zero.
    depth = np.zeros(len(pairs), np.int64)
    np.maximum.at(depth, pair, plane + 1)
    slot = (np.cumsum(depth) - depth)[pair] + plane
    marks = np.zeros(depth.sum(), np.uint64)
    np.bitwise_or.at(marks, slot, _ONE << place.astype(np.uint64))
    data = np.insert(words, np.searchsorted(slot, np.arange(len(marks))), marks)
    offsets = np.concatenate([[0], 8 * np.cumsum(depth + np.bincount(pair, minlength=len(pairs)))]).astype(np.int32)
    planes = pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    by_word = np.argsort(pair * 64 + place, kind="stable")
    start = np.flatnonzero(np.diff((pair * 64 + place)[by_word], prepend=-1))
    present = np.bitwise_or.reduceat(words[by_word], start) if len(start) else words
    documents, total = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    np.add.at(documents, pair[by_word][start], np.bitwise_count(present).astype(np.int64))
    np.add.at(total, pair, np.bitwise_count(words).astype(np.int64) << plane)
    ids = pairs.view(np.int32).reshape(-1, 2)
    columns = [pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(documents), pa.array(total), planes]
    return pa.StructArray.from_arrays(columns, ["a", "b", "documents", "links", "planes"])


def links_in(planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a posting, as places in the segment, and their links; a document comes once for each plane that has it."""
    words, at, docs, times, plane = np.frombuffer(planes, np.uint64), 0, [], [], 0
    while at < len(words):
        place = np.flatnonzero(np.unpackbits(words[at : at + 1].view(np.uint8), bitorder="little"))
        bits = np.unpackbits(words[at + 1 : at + 1 + len(place)].view(np.uint8), bitorder="little").reshape(-1, 64)
        row, bit = np.nonzero(bits)
        docs.append(place[row] * 64 + bit)
        times.append(np.full(len(row), 1 << plane))
        at, plane = at + 1 + len(place), plane + 1
    return np.concatenate(docs), np.concatenate(times)


def align_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """``(segment, docs, postings)``: a row for each segment of ``docs(doc_id, text)``, written once.

    ``docs`` describes the segment's documents in order, ``postings`` its pairs.
    Null and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have no tokens. Repeated rows and rows without an id count each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, rows, links, size = aligner(*shared.value).document, [], [], 0

        def segment() -> pa.RecordBatch:
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
            described = pa.StructArray.from_arrays([pa.array(c, pa.string() if n == names[-1] else pa.int64()) for n, c in zip(names, zip(*rows))], names)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (described, pair_postings(links))]
            return pa.record_batch(lists, ["docs", "postings"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_a, n_b, n_groups, linked, digest = align(text.as_py())
                rows.append((doc_id, n_a, n_b, n_groups, len(linked) // 8, digest))
                links.append(linked)
                size += len(linked) // 8
                if len(rows) == SEGMENT_DOCS or size >= SEGMENT_LINKS:
                    yield segment()
                    rows, links, size = [], [], 0
        if rows:
            yield segment()

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"docs array<struct<{_typed(_DOC)}>>, postings array<struct<{_typed(_POSTING)}>>")
    return stored(found.select(F.monotonically_increasing_id().alias("segment"), "docs", "postings"), "alignment-segments")


def _typed(columns: str) -> str:
    return ",".join(x.strip().replace(" ", ":") for x in columns.split(","))


def pair_counts(segments: DataFrame) -> DataFrame:
    """``(a, b, documents, links, is_best)`` for each linked pair; ``is_best`` marks the pairs most linked for their B id, ties included."""
    pairs = segments.select(F.inline("postings")).groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    pairs = stored(pairs, "alignment-pairs")
    best = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(best, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("is_best"))


def document_scores(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """The described documents of all segments with ``n_best`` and ``count_sum``, summed over the postings of each."""
    postings = segments.select("segment", F.inline("postings")).select("segment", "a", "b", "planes")
    counted = postings.join(pairs.select("a", "b", "links", "is_best"), ["a", "b"]).select("segment", "planes", "links", "is_best")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n_best, count_sum = None, np.zeros(SEGMENT_DOCS, np.int64), np.zeros(SEGMENT_DOCS, np.int64)

        def scores() -> pa.RecordBatch:
            at = np.flatnonzero(count_sum)
            made = [np.full(len(at), current), at, n_best[at], count_sum[at]]
            return pa.record_batch([pa.array(x, pa.int64()) for x in made], ["segment", "at", "n_best", "count_sum"])

        for batch in batches:
            for segment, planes, links, is_best in zip(*(x.to_pylist() for x in batch.columns)):
                if segment != current:
                    if current is not None:
                        yield scores()
                    current = segment
                    n_best[:], count_sum[:] = 0, 0
                docs, times = links_in(planes)
                np.add.at(count_sum, docs, times * links)
                if is_best:
                    np.add.at(n_best, docs, times)
        if current is not None:
            yield scores()

    summed = counted.repartition("segment").sortWithinPartitions("segment").mapInArrow(run, "segment long, at long, n_best long, count_sum long")
    described = segments.select("segment", F.posexplode("docs").alias("at", "doc")).select("segment", F.col("at").cast("long").alias("at"), "doc.*")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return described.join(summed, ["segment", "at"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokenizer align in every document, and how common its links are."""
    segments = align_documents(read_table(spark, tables_dir, "documents"), read_tokenizer(), read_piece_model())
    return document_scores(segments, pair_counts(segments))
