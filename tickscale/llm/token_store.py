"""Token ids in binary shards with keyed access through a minimal perfect hash.

A shard file holds, one after the other:

* the payload: the ids of its documents by ascending key, as little-endian
  numbers of ``ID_TYPE`` without any separator;
* the document starts: where each document begins in the payload, in ids;
* the slots: for each key a fingerprint, its first document and its number of
  documents (more than one only where rows repeat a key);
* the hash levels: bitmaps that give every key a slot of its own;
* the footer: sizes of these parts and a magic number.

A key is looked up in its shard by hashing it level by level until its bit is
set. The number of bits before it is the slot, whose fingerprint tells keys of
the shard from others. Levels halve in size, so a look-up takes constant time.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickscale.llm.common import PieceCache, read_table, stored, text_pieces
from tickscale.session import job_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
ID_TYPE = np.dtype("<u2")
# A shard is closed at the first key beyond this many ids; the list of shards stays short at any corpus size.
SHARD_IDS = 1 << 29
READ_IDS = 1 << 22
# A word of Latin letters and the punctuation after it, which the tokenizer takes apart from each other.
_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SLOT = np.dtype([("print", "<u4"), ("first", "<u4"), ("copies", "<u4")])
_FOOTER, _MAGIC = struct.Struct("<QQQQQ"), 0x5344_4B4F_5431_0001
_SHARDS = "path string, first_key long, last_key long, documents long, ids long"


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the file ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def packed_ids(vocabulary: str) -> PieceCache:
    """The packed ids of pieces of text; a worker process keeps them from task to task.

    A plain word, with or without punctuation after it, goes straight to the
    merges, which saves the tokenizer most of its work.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    if tokenizer.get_vocab_size() > np.iinfo(ID_TYPE).max + 1:
        raise ValueError("the vocabulary has more ids than the file format can hold")
    merges, letters = tokenizer.model, {byte: char for char, byte in byte_level_alphabet().items()}

    def packed(piece: str) -> bytes:
        if word := _WORD.fullmatch(piece):
            parts = [x.encode().decode("latin-1").translate(letters) for x in word.groups() if x]
            ids = [token.id for x in parts for token in merges.tokenize(x)]
        else:
            ids = tokenizer.encode(piece, add_special_tokens=False).ids
        return array("H", ids).tobytes()

    return PieceCache(packed)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """One-to-one 64-bit mixing of ``keys``, different for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the numbers below n. Other keys get some number or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.cumsum(np.bitwise_count(x), dtype=np.int64) for x in levels]
        self.before = [np.concatenate([[0], x]) for x in ones]
        self.offsets = np.concatenate([[0], np.cumsum([x[-1] for x in self.before])]).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = len(keys) // 32 + 1
            place = _mixed(keys, len(levels)) % np.uint64(64 * words)
            alone = np.bincount(place.astype(np.int64), minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for number, bits in enumerate(self.levels):
            place = _mixed(keys[open_keys], number) % np.uint64(64 * len(bits))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self.offsets[number] + self.before[number][word] + np.bitwise_count(lower)
            found[open_keys[hit]] = rank[hit]
            open_keys = open_keys[~hit]
        return found


class ShardWriter:
    """Writes one shard from documents that come by ascending key."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        system, local = fs.FileSystem.from_uri(self.path)
        system.create_dir(local.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(local, compression=None, buffer_size=1 << 20)
        self.keys, self.sizes, self.ids = [], [], 0

    def add(self, key: int, ids: bytes) -> None:
        self.file.write(ids)
        self.keys.append(key)
        self.sizes.append(len(ids) // ID_TYPE.itemsize)
        self.ids += self.sizes[-1]

    def close(self) -> tuple[str, int, int, int, int]:
        """Write the index and return the shard's row in the list of shards."""
        keys, first, copies = np.unique(np.array(self.keys, np.int64), return_index=True, return_counts=True)
        hashed = PerfectHash.of(keys)
        slots = np.zeros(len(keys), SLOT)
        at = hashed.slots(keys)
        slots["print"][at], slots["first"][at], slots["copies"][at] = _mixed(keys, 99) >> np.uint64(32), first, copies
        starts = np.concatenate([[0], np.cumsum(self.sizes)]).astype("<u8")
        levels = b"".join(struct.pack("<Q", len(x)) + x.tobytes() for x in hashed.levels)
        self.file.write(starts.tobytes() + slots.tobytes() + levels)
        self.file.write(_FOOTER.pack(self.ids * ID_TYPE.itemsize, len(starts), len(slots), len(levels), _MAGIC))
        self.file.close()
        return self.path, self.keys[0], self.keys[-1], len(self.keys), self.ids


class ShardReader:
    """Keyed access to the documents of a shard."""

    def __init__(self, path: str):
        system, local = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(local)
        end = self.file.size() - _FOOTER.size
        payload, starts, slots, levels, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, end))
        if magic != _MAGIC:
            raise ValueError(f"not a shard of token ids: {path}")
        index = self.file.read_at(end - payload, payload)
        self.starts = np.frombuffer(index, "<u8", starts).astype(np.int64)
        self.entries = np.frombuffer(index, SLOT, slots, 8 * starts)
        at, bits = len(index) - levels, []
        while at < len(index):
            words = struct.unpack_from("<Q", index, at)[0]
            bits.append(np.frombuffer(index, "<u8", words, at + 8))
            at += 8 * (words + 1)
        self.hashed = PerfectHash(bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every document stored under ``keys``: the place of its key in ``keys``, and its number in the shard."""
        slots = self.hashed.slots(keys)
        known = np.flatnonzero(slots >= 0)
        entries = self.entries[slots[known]]
        same = entries["print"] == _mixed(keys[known], 99) >> np.uint64(32)
        known, entries = known[same], entries[same]
        copies = entries["copies"].astype(np.int64)
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(known, copies), np.repeat(entries["first"].astype(np.int64), copies) + nth

    def documents(self, numbers: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of the documents of these numbers; neighbours are read together."""
        at = 0
        while at < len(numbers):
            low, to = self.starts[numbers[at]], at + 1
            while to < len(numbers) and numbers[to] == numbers[to - 1] + 1 and self.starts[numbers[to] + 1] - low <= READ_IDS:
                to += 1
            size = int(self.starts[numbers[to - 1] + 1] - low)
            ids = np.frombuffer(self.file.read_at(size * ID_TYPE.itemsize, int(low) * ID_TYPE.itemsize), ID_TYPE)
            for number in numbers[at:to]:
                yield ids[self.starts[number] - low : self.starts[number + 1] - low]
            at = to


def write_token_ids(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)`` into shards below ``folder``; returns the list of shards.

    ``vocabulary`` is a tokenizer file's content. Each document ends with
    ``END_ID``; a null text is empty. Rows without a ``doc_id`` have no key and
    are left out; rows that repeat one are all written under it, by text.
    A task that is run again writes a file of a new name, and only files in the
    list of shards ``(path, first_key, last_key, documents, ids)`` count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, writer, closed = packed_ids(shared.value), None, []
        end = np.array([END_ID], ID_TYPE).tobytes()
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer and writer.ids >= SHARD_IDS and key != writer.keys[-1]:
                    closed.append(writer.close())
                    writer = None
                writer = writer or ShardWriter(folder)
                writer.add(key, b"".join(map(known.__getitem__, text_pieces(text.as_py()))) + end)
                known.trim()
        if writer:
            closed.append(writer.close())
        if closed:
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "first_key", "last_key", "documents", "ids"), x)) for x in closed])

    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(dealt.mapInArrow(run, _SHARDS), "token-shards")


def describe_stored(keys: DataFrame, shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document stored under ``keys(doc_id)``, read from the shards.

    ``start`` counts the ids of all documents before it, over all shards.
    Keys that no shard has give no row; each key is looked up once.
    """
    listed = shards.orderBy("first_key").collect()
    firsts = np.array([x["first_key"] for x in listed], np.int64)
    before = np.concatenate([[0], np.cumsum([x["ids"] for x in listed])]).astype(np.int64)
    shared = keys.sparkSession.sparkContext.broadcast((firsts, before, [x["path"] for x in listed]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(shared.value[0], batch.column("doc_id").to_numpy(), "right") - 1
            yield pa.record_batch([batch.column("doc_id"), pa.array(shard, pa.int32())], ["doc_id", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = current = None
        for batch in batches:
            ids, numbers = (batch.column(c).to_numpy() for c in ("doc_id", "shard"))
            for number in np.unique(numbers).tolist():
                if number != current:
                    current, reader = number, ShardReader(shared.value[2][number])
                wanted = ids[numbers == number]
                owner, found = reader.find(wanted)
                sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in reader.documents(found)]
                made = [wanted[owner], shared.value[1][number] + reader.starts[found], np.diff(reader.starts)[found], np.array(sums, np.int64)]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in made], ["doc_id", "start", "n_tokens", "ids_crc32"])

    wanted = keys.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    placed = wanted.mapInArrow(place, "doc_id long, shard int").where("shard >= 0")
    dealt = placed.repartitionById(max(1, len(listed)), F.col("shard")).sortWithinPartitions("shard", "doc_id")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids, then describe each document as read back by its key."""
    docs = read_table(spark, tables_dir, "documents")
    return describe_stored(docs.select("doc_id"), write_token_ids(docs, job_dir(spark, "token-ids"), read_tokenizer()))
