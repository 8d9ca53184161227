"""Token counts after edits against an encoding of the whole edited text."""

from __future__ import annotations

import random

import pytest

from tickscale.llm.token_trees import LEAF_CHARS, TokenTree, count_tokens, leaves_of, read_vocabulary, recount_tokens, token_ids, tokenizer

PIECES = [" ", "  ", "\n", " \n ", "\t", "the", " quick", "don't", " 'll", "'s", "123", "é", "中文", " ", "!?", " ...", "a" * 40, "🙂"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def made_text(draw, n):
    return "".join(draw.choices(PIECES, k=n))


def test_edits_keep_the_count_exact(vocabulary):
    encoding, draw = tokenizer(vocabulary), random.Random(6)
    for size in (0, 1, 50, 2_000):
        text = made_text(draw, size)
        tree = TokenTree.of(text, encoding)
        for _ in range(60):
            start, removed, inserted = draw.randrange(len(text) + 2), draw.choice([0, 1, 5, 900]), made_text(draw, draw.choice([0, 1, 3, 200]))
            expected = text[:start] + inserted + text[start + removed :]
            text, _ = tree.edit(text, start, removed, inserted, encoding)
            assert text == expected
            assert tree.total == len(encoding.encode_ordinary(text))
            assert tree.chars[1] == len(text)


def test_a_small_edit_reads_few_leaves(vocabulary):
    encoding = tokenizer(vocabulary)
    text = "some plain words " * 20_000
    tree = TokenTree.of(text, encoding)
    assert len(leaves_of(text)) > 500
    assert tree.edit(text, len(text) // 2, 4, "other", encoding)[1] < 4 * LEAF_CHARS


def test_long_white_space_is_counted(vocabulary):
    encoding = tokenizer(vocabulary)
    for run in (" " * 5000, "\n" * 1500, " \n\t" * 900, "\u3000" * 1200, " \x1c" * 1200):
        for text in (run, "a" + run, run + "b", f"a{run}b c{run}", f"a{run}\x1d"):
            assert token_ids(text, encoding) == encoding.encode_ordinary(text)
    # Beyond what the tokenizer's own matcher can take: every space is a token here, and the last goes with the word.
    assert TokenTree.of("a" + " " * 2_000_000 + "b", encoding).total == 2_000_001


def test_leaves_stay_small(vocabulary):
    encoding = tokenizer(vocabulary)
    text = "\u4e2d\u6587\uff0c\u5b57\u3002" * 20_000
    tree = TokenTree.of(text, encoding)
    text, read = tree.edit(text, 50_000, 1, "\u8a9e", encoding)
    assert read < 4 * LEAF_CHARS
    text, read = tree.edit(text, 50_000, 0, "many words " * 90_000, encoding)
    assert read > 900_000
    for place in (10, 50_000, 500_000, len(text) - 1):
        text, read = tree.edit(text, place, 2, "x", encoding)
        assert read < 4 * LEAF_CHARS
    text, _ = tree.edit(text, 3_000, 1_000_000, "", encoding)
    assert tree.total == len(encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


def test_rows_are_counted_with_any_columns(spark, vocabulary):
    encoding = tokenizer(vocabulary)
    rows = [
        (1, "a plain text", [(2, 5, "short"), (0, 0, "Here is ")], "x"),
        (None, None, [(7, 3, "new")], None),
        (2, "", None, "y"), (2, "", None, "y"),
        (3, "word " * 100_000, [(-5, 0, None), (10**9, 10**9, " end")], "z"),
    ]
    docs = spark.createDataFrame(rows, "n_tokens long, text string, edits array<struct<start:int,removed:int,inserted:string>>, tokens string")
    found = recount_tokens(count_tokens(docs, vocabulary), vocabulary).collect()
    expected = ["Here is a short text", "new", "", "", "word " * 100_000 + " end"]
    assert [r["text"] for r in found] == expected
    assert [r["edited_tokens"] for r in found] == [len(encoding.encode_ordinary(x)) for x in expected]
    assert [r["n_tokens"] for r in found] == [len(encoding.encode_ordinary(x[1] or "")) for x in rows]
    assert recount_tokens(count_tokens(docs.limit(0), vocabulary), vocabulary).collect() == []
