"""Aligned tokenizers and their pair index against whole encodings and plain counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tickscale.llm import token_alignment
from tickscale.llm.token_alignment import align_documents, aligned_documents, document_scores, pair_counts, read_piece_model
from tickscale.llm.token_store import byte_level_alphabet, read_tokenizer


def plain_alignment(docs):
    """Rows per document and links and documents per pair, from encodings of whole texts."""
    a_model, b_model = Tokenizer.from_str(read_tokenizer()), sentencepiece.SentencePieceProcessor(model_proto=read_piece_model())
    a_model.encode_special_tokens = True
    alphabet, rows, links_of = byte_level_alphabet(), [], []
    for doc_id, text in docs:
        raw = b" " + (text or "").encode()
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            rows.append((doc_id, 0, 0, 0, ""))
            links_of.append([])
            continue
        a_ends, b_ends = ({sum(map(len, x[: i + 1])): i for i in range(len(x))} for x in (a_bytes, b_bytes)) if len(a) < 400 else map(_ends, (a_bytes, b_bytes))
        groups, links, at = [], [], (0, 0)
        for end in sorted(a_ends.keys() & b_ends.keys()):
            i, j = a_ends[end], b_ends[end]
            groups.append(",".join(map(str, a[at[0] : i + 1])) + "|" + ",".join(map(str, b[at[1] : j + 1])))
            links.append((a[i], b[j]))
            at = i + 1, j + 1
        rows.append((doc_id, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links_of.append(links)
    count = Counter(x for links in links_of for x in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    scored = [(*r[:4], len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), r[4]) for r, links in zip(rows, links_of)]
    return scored, {x: (sum(x in set(links) for links in links_of), n) for x, n in count.items()} if len(docs) < 100 else None


def _ends(parts):
    ends, at = {}, 0
    for i, x in enumerate(parts):
        at += len(x)
        ends[at] = i
    return ends


def test_alignment_equals_plain_counting(spark, monkeypatch):
    draw = random.Random(9)
    pieces = [" ", "  ", "\n", "\t", "the", " quick", "don't", "123", "é", "中文", "!?", "🙂", " of", " the", "\x1c", "▁"]
    # Made-up texts: names of special tokens, repeated words, control characters.
    docs = [(1, None), (2, ""), (None, "no id"), (3, "<s> <0x41> <|endoftext|> x"), (3, "the the the"), (3, "the the the"), (4, "of " * 70_000), (5, "\x00 b"), (6, "a" + " " * 3_000 + "b")]
    docs += [(10 + i, "".join(draw.choices(pieces[:-1] if i % 9 else pieces, k=draw.choice([1, 10, 60])))) for i in range(80)]
    monkeypatch.setattr(token_alignment, "SEGMENT_LINKS", 500)
    table = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, segment int")
    segments = align_documents(table, read_tokenizer(), read_piece_model())
    pairs = pair_counts(segments)
    rows, counts = plain_alignment(docs)
    order = lambda row: tuple((x is not None, x) for x in row)
    assert {(r["a"], r["b"]): (r["documents"], r["links"]) for r in pairs.collect()} == counts
    assert sorted(map(tuple, document_scores(segments, pairs).collect()), key=order) == sorted(rows, key=order)


def test_given_and_empty_tables(spark, data_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, aligned_documents(spark, f"{data_root}/sf0.001").collect())) == sorted(plain_alignment(docs)[0])
    segments = align_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(), read_piece_model())
    assert document_scores(segments, pair_counts(segments)).collect() == []
