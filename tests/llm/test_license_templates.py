"""License templates against regular expressions over the same words."""

from __future__ import annotations

import random
import re

import pytest

from tickscale.llm.license_templates import REFERENCES, compile_template, document_licenses, find_licenses, license_words

MARKUP = {
    "a b [c] d": r"a b (c )?d ",
    "a [b [c]] {0-2} d": r"a (b (c )?)?(\w+ ){0,2}d ",
    "[a] b {1-3} a": r"(a )?b (\w+ ){1,3}a ",
    "a [b] [c] [d]": r"a (b )?(c )?(d )?",
    "a (b|c d|[c] a) [(b|d)]": r"a (b |c d |(c )?a )(b |d )?",
}
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.
{BSD_NAMES}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


@pytest.mark.parametrize("markup", MARKUP)
def test_longest_match_from_every_place(markup):
    draw = random.Random(markup)
    automaton = compile_template(markup)
    for _ in range(300):
        words = draw.choices("abcd", k=draw.randrange(9))
        for at in range(len(words) + 1):
            rest = "".join(w + " " for w in words[at:])
            ends = [at + rest[:e].count(" ") for e in range(len(rest) + 1) if re.fullmatch(MARKUP[markup], rest[:e])]
            assert automaton.longest([w.encode() for w in words], at) == max(ends, default=-1)


def test_references_and_notices(spark):
    texts = [
        "Released UNDER the MIT-License, under the mit license.",
        "x " * 200_000 + "Apache License, Version 2.0; cc by-nc",
        ISC, ISC.replace("hereby ", ""),
        "under the mité license", "GNU General Public License version 2", None, "", "under the mit license",
    ]
    docs = spark.createDataFrame([(i % 8, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = find_licenses(docs).collect()
    n_isc = len(license_words(ISC.encode()))
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "notice_labels", "text_labels", "labels"]
    assert [tuple(r[c] for c in columns) for r in found] == [
        (0, 9, 2, 1, 5, "mit", "", "", "mit"),
        (1, 200_008, 2, 200_000, 200_005, "apache-2,cc-by-nc", "", "", "apache-2,cc-by-nc"),
        (2, n_isc, 0, None, None, "", "", "isc", "isc"),
        (3, n_isc - 1, 0, None, None, "", "", "", ""),
        (4, 4, 0, None, None, "", "", "", ""),
        (5, 6, 0, None, None, "", "gpl-2", "", "gpl-2"),
        (6, 0, 0, None, None, "", "", "", ""),
        (7, 0, 0, None, None, "", "", "", ""),
        (0, 4, 1, 0, 0, "mit", "", "", "mit"),
    ]
    assert found[2]["score"] == found[8]["score"] == 1.0 and found[6]["score"] == 0.0
    assert find_licenses(docs.limit(0)).collect() == []


def test_a_license_text_counts_only_with_all_its_wording(spark):
    # The changed licenses are made up for this test.
    advertising = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the example project.\n"
    texts = {
        MIT: "mit",
        "Copyright (c) 2001 A. Holder\n" + MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "A. HOLDER"): "mit",
        MIT.replace("THE SOFTWARE IS", "The Software shall not be used in vehicles.\n\nTHE SOFTWARE IS"): "",
        MIT.replace("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", ""): "",
        MIT[: MIT.index(", including without")]: "",
        BSD: "bsd-3",
        BSD.replace(BSD_NAMES, ""): "bsd-2",
        BSD.replace(BSD_NAMES, advertising + BSD_NAMES.replace("3.", "4.")): "bsd-4",
        BSD.replace(BSD_NAMES, "3. Redistributions for a fee are not permitted.\n"): "",
        f"{MIT}\n\n{ISC}": "isc,mit",
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text_labels"] for r in found] == [r["labels"] for r in found] == list(texts.values())


def test_references_match_a_search_for_the_phrase(spark):
    draw = random.Random(4)
    words = sorted({w for x in REFERENCES.values() for w in x.split()})
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=400)) for _ in range(50)]
    texts += [" ".join(draw.choices([*REFERENCES.values(), *words], k=40)) for _ in range(50)]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row, text in zip(found, texts):
        split = [w.decode() for w in license_words(text.encode())]
        places = [i for x in REFERENCES.values() for i in range(len(split)) if split[i : i + len(x.split())] == x.split()]
        assert row["n_base"] == len(places)
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))


def test_labels_of_the_given_documents_include_every_reference(spark, data_root):
    texts = dict(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    named = 0
    for row in document_licenses(spark, f"{data_root}/sf0.01").collect():
        words = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), texts[row["doc_id"]] or "")))
        base = sorted(label for label, phrase in REFERENCES.items() if f" {phrase} " in f" {words} ")
        assert row["base_labels"] == ",".join(base) and set(base) <= set(row["labels"].split(","))
        named += bool(base)
    assert named > 10


def test_templates_without_a_fixed_start_are_refused():
    for markup in ("[a]", "{0-2} a", "a [b"):
        with pytest.raises(ValueError):
            compile_template(markup)
