"""Token counts that follow edits without encoding a document anew.

A text is cut into leaves of a few hundred characters, at places where the
tokenizer's split pattern always ends a pre-token: before a single space
between two other characters, and before punctuation that follows a letter or
digit. The number of tokens of a text is then the sum over its leaves, kept in
a segment tree with the number of characters. An edit descends to the leaves
that it touches, re-encodes them, and a neighbour where it comes so close to a
cut that the cut may no longer hold, and updates the sums above them. Leaves
that an edit makes long are cut again. Only a run of letters without any space
or punctuation, which is one pre-token, stays whole however long it is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 512
VOCABULARY = "byte_bpe_50k.tiktoken"
# Split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A cut looks at the character before it and at two after it.
_CUT = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W_])(?=[^\w\s])")
# White space as the split pattern has it, in runs too long for its matcher.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default the file ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of a text of any kind.

    A long run of white space is handed to the merges as the one pre-token that
    it is, but for its last character, which goes with what follows.
    """
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end].encode())
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def leaves_of(text: str) -> list[str]:
    """``text`` in pieces of about ``LEAF_CHARS`` characters that are tokenized independently."""
    starts = [0]
    while cut := _CUT.search(text, starts[-1] + LEAF_CHARS):
        starts.append(cut.start())
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]


def _tree(leaves: list[int]) -> list[int]:
    """Sums over ``leaves``: node i has nodes 2i and 2i+1 below it, and the leaves stand at the end, filled up with zeros."""
    room = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * room + leaves + [0] * (room - len(leaves))
    for i in range(room - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


class TokenTree:
    """Segment trees of the characters and tokens of a text's leaves."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> TokenTree:
        leaves = leaves_of(text)
        return cls(_tree([len(x) for x in leaves]), _tree([len(token_ids(x, encoding)) for x in leaves]))

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The node of the leaf that holds the character at ``place``, and the leaf's start."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, inserted: str, encoding: tiktoken.Encoding) -> tuple[str, int]:
        """Replace ``removed`` characters at ``start`` by ``inserted``; returns the new text and the characters re-encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        # A cut stays valid if the character before it and two after it are as they were.
        first, low = self.leaf_at(max(start - 2, 0))
        last, high = self.leaf_at(end + 1)
        high += self.chars[last]
        region = text[low:start] + inserted + text[end:high]
        leaves = leaves_of(region) if region else []
        counts = [[len(x) for x in leaves], [len(token_ids(x, encoding)) for x in leaves]]
        if len(leaves) == last + 1 - first:
            for sums, new in zip((self.chars, self.tokens), counts):
                for node, value in enumerate(new, first):
                    change = value - sums[node]
                    while node:
                        sums[node] += change
                        node //= 2
        else:
            room, used = len(self.chars) // 2, [i for i, n in enumerate(self.chars[len(self.chars) // 2 :]) if n]
            kept = [i for i in used if i + room < first], [i for i in used if i + room > last]
            self.chars, self.tokens = (_tree([sums[room + i] for i in kept[0]] + new + [sums[room + i] for i in kept[1]] or [0]) for sums, new in zip((self.chars, self.tokens), counts))
        return text[:low] + region + text[high:], len(region)


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(row, n_tokens, chars, tokens)`` per row of ``docs(text, ...)``: its token count and trees. A null text counts as empty, repeated rows count each."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shared.value)
        for batch in batches:
            trees = [TokenTree.of(x or "", encoding) for x in batch.column("row").field("text").to_pylist()]
            made = [pa.array([t.total for t in trees], pa.int64()), pa.array([t.chars for t in trees], pa.list_(pa.int32())), pa.array([t.tokens for t in trees], pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column("row"), *made], ["row", "n_tokens", "chars", "tokens"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, chars array<int>, tokens array<int>")


def recount_tokens(counted: DataFrame, vocabulary: bytes) -> DataFrame:
    """Apply each row's edits to the text and tree that ``count_tokens`` gave, and return them anew.

    ``row.edits`` is an array of ``(start, removed, inserted)`` in characters,
    applied in turn, each to the text that the one before left. Places beyond
    the text's end mean its end; a null array means no edits. Returns ``(row,
    text, n_tokens, edited_tokens, encoded_chars, chars, tokens)``, where
    ``encoded_chars`` says how much text the edits made the tokenizer read.
    """
    shared = counted.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shared.value)
        for batch in batches:
            texts, edits = (batch.column("row").field(c).to_pylist() for c in ("text", "edits"))
            made = []
            for text, changes, chars, tokens in zip(texts, edits, batch.column("chars").to_pylist(), batch.column("tokens").to_pylist()):
                tree, text, read = TokenTree(chars, tokens), text or "", 0
                for x in changes or []:
                    text, n = tree.edit(text, x["start"], x["removed"], x["inserted"] or "", encoding)
                    read += n
                made.append((text, tree.total, read, tree.chars, tree.tokens))
            types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            text, total, read, chars, tokens = (pa.array(c, t) for c, t in zip(list(zip(*made)) or [[]] * len(types), types))
            yield pa.record_batch([batch.column("row"), text, batch.column("n_tokens"), total, read, chars, tokens], ["row", "text", "n_tokens", "edited_tokens", "encoded_chars", "chars", "tokens"])

    row = counted.schema["row"].dataType.simpleString()
    return counted.mapInArrow(run, f"row {row}, text string, n_tokens long, edited_tokens long, encoded_chars long, chars array<int>, tokens array<int>")
