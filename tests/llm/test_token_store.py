"""Stored token ids against an encoding of the whole text, and keyed access to single documents."""

from __future__ import annotations

import struct
import zlib

import numpy as np
from tokenizers import Tokenizer

from tickscale.llm import token_store
from tickscale.llm.token_store import END_ID, PerfectHash, ShardReader, describe_stored, read_tokenizer, stored_documents, write_token_ids


def expected_rows(docs):
    tokenizer, start, rows = Tokenizer.from_str(read_tokenizer()), 0, []
    for doc_id, text in sorted((i, t or "") for i, t in docs if i is not None):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        rows.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    return rows


def test_every_key_has_a_slot_of_its_own():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 50_000))
    for part in (keys, keys[:1], keys[:0], np.arange(1000)):
        assert sorted(PerfectHash.of(part).slots(part)) == list(range(len(part)))


def test_documents_come_back_by_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_IDS", 2_000)
    # Made-up texts: odd white space, a special token's name, repeated and missing keys, a very long text.
    texts = [None, "", " ", "a  b   c\n d\t", "x <|endoftext|> y", "don't stop ", "中文 é🙂", "word " * 60_000, "a" + " " * 3_000 + "b"]
    docs = [(i * 7 - 300, texts[i % len(texts)] if i < 60 else f"text number {i}, " * 20) for i in range(400)] + [(5, "again"), (5, "again"), (5, "other"), (None, "lost"), (1 << 60, "last")]
    table = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, start int")
    shards = write_token_ids(table, scratch_dir, read_tokenizer())
    assert shards.count() > 5
    assert sorted(map(tuple, describe_stored(table.select("doc_id"), shards).collect())) == sorted(expected_rows(docs))
    asked = spark.createDataFrame([(5,), (6,), (None,), (-10**15,), (1 << 60,), (1 << 61,)], "doc_id long")
    assert sorted(r["doc_id"] for r in describe_stored(asked, shards).collect()) == [5, 5, 5, 1 << 60]


def test_a_shard_answers_for_its_keys_only(spark, scratch_dir):
    table = spark.createDataFrame([(i, f"number {i}") for i in range(0, 4000, 2)], "doc_id long, text string")
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for shard in write_token_ids(table.coalesce(1), scratch_dir, read_tokenizer()).collect():
        reader, asked = ShardReader(shard["path"]), np.arange(shard["first_key"], shard["last_key"] + 1)
        owner, found = reader.find(asked)
        assert asked[owner].tolist() == list(range(shard["first_key"], shard["last_key"] + 1, 2))
        for key, ids in zip(asked[owner].tolist(), reader.documents(found)):
            assert tokenizer.decode(ids[:-1]) == f"number {key}" and ids[-1] == END_ID


def test_given_and_empty_tables(spark, data_root, scratch_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, stored_documents(spark, f"{data_root}/sf0.001").collect())) == expected_rows(docs)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert describe_stored(empty, write_token_ids(empty, scratch_dir, read_tokenizer())).collect() == []
