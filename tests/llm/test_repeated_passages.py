"""Removal of repeated passages against a window-by-window loop."""

from __future__ import annotations

import random

import pytest

from tickscale.llm.repeated_passages import remove_repeated_passages


def plain_removal(rows, window):
    """Kept words of each (doc_id, text), by looking up every window in every earlier document."""
    split = [(i, (t or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")) for i, t in rows]
    split = [(i, [w for w in words if w]) for i, words in split]
    first = {}
    for i, words in split:
        for at in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[at : at + window])
            first[key] = min(i, first.get(key, i))
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1) if i is not None else ():
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        yield [w for at, w in enumerate(words) if at not in gone]


def made_documents(seed, window):
    """Texts of few distinct words that share passages of all lengths around the window's."""
    draw = random.Random(seed)
    words = ["a", "b", "A", "é", " "] + [f"w{i}" for i in range(60)]
    passages = [draw.choices(words, k=draw.randrange(window - 2, 4 * window)) for _ in range(6)] + [["a"] * 3 * window]
    rows = []
    for doc_id in draw.sample(range(1000), 60):
        text = []
        for _ in range(draw.randrange(5)):
            passage = draw.choice(passages)
            text += draw.choices(words, k=draw.randrange(window)) + passage[draw.randrange(3) : len(passage) - draw.randrange(3)]
        rows.append((doc_id, draw.choice([" ", "\n", " \t"]).join(text)))
    repeated = [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (2000, None), (2001, ""), (2002, " ".join(draw.choices(words, k=30_000)))]
    return rows + repeated + [(2003, repeated[-1][1])]


@pytest.mark.parametrize("window", [2, 5, 8, 50])
def test_removal_matches_every_window(spark, window):
    rows = made_documents(window, window)
    docs = spark.createDataFrame([(i, t, "k", n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, key string, start long")
    cut = {r["rest"]["start"]: r for r in remove_repeated_passages(docs, window).collect()}
    assert len(cut) == len(rows)
    for n, kept in enumerate(plain_removal(rows, window)):
        text, row = rows[n][1], cut[n]
        assert row["n_words"] - row["n_removed"] == len(kept)
        assert row["text"] == (" ".join(kept) if row["n_removed"] else text)
        assert (row["rest"]["doc_id"], row["rest"]["key"]) == (rows[n][0], "k")


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
