"""The corpus pipeline over a small made-up corpus: what each stage keeps and drops."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def made_corpus():
    """Documents of two made-up languages, with copies, a shared passage and odd rows."""
    draw = random.Random(8)
    words = {"aa": [a + b + "th" for a in "bdfg" for b in "aeiou"], "bb": [a + b + "ж" for a in "бдфг" for b in "аеиоу"]}
    text = lambda lang, n: " ".join(draw.choices(words[lang], k=n))
    rows = [(i, text(lang, 120), lang, draw.choice(["hot", "hot", "s1", None])) for i, lang in enumerate(draw.choices(sorted(words), k=300))]
    passage = text("aa", 80)
    rows += [(300 + i, f"{text('aa', 90)} {passage} {text('aa', 90)}", "aa", "s2") for i in range(5)]
    rows += [(400 + i, rows[i][1], None, "s3") for i in range(20)]
    rows += [(500, None, "aa", "s1"), (501, "", "aa", None), (502, "12 34", "bb", "s1"), (None, text("aa", 70), "aa", "s1"), rows[3]]
    return [(i, t, lang, source, None if t is None else len(t), "x") for i, t, lang, source in rows], passage


def test_stages(spark, scratch_dir):
    rows, passage = made_corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = {name: stage for name, stage in corpus_pipeline.STAGES}
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}

    known = stages["language identification"](spark, docs, scratch_dir)
    assert known.columns == docs.columns and ids(known) == ids(docs) - {500, 501, 502}

    single = stages["near-duplicates"](spark, known, scratch_dir)
    assert single.columns == docs.columns and ids(single) == ids(known) - set(range(400, 420))
    assert single.count() == len(ids(single))

    cut = stages["repeated passages"](spark, single, scratch_dir)
    texts = {r["doc_id"]: r for r in cut.collect()}
    assert cut.columns == docs.columns and set(texts) == ids(single)
    assert passage in texts[300]["text"] and all(passage not in texts[i]["text"] for i in range(301, 305))
    assert all(len(r["text"]) == r["n_chars"] for r in texts.values())

    mixed = stages["source mixing"](spark, cut, scratch_dir)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(cut)
    assert ids(stages["packing"](spark, mixed, scratch_dir)) == ids(mixed)


def test_run_over_a_folder_of_tables(spark, scratch_dir):
    for name, rows in {"some": made_corpus()[0], "none": []}.items():
        folder = os.path.join(scratch_dir, name)
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
        packed = corpus_pipeline.run(spark, folder)
        assert packed.isEmpty() == (not rows)
