"""License detection by matching template markup against whole texts.

A template is license wording with three kinds of marked regions:

* ``[...]`` is optional: a text may leave it out.
* ``(...|...)`` is a choice: one of the wordings must stand there.
* ``{a-b}`` is replaceable: any ``a`` to ``b`` words may stand there.

All other words are mandatory and must match exactly, in order. Each template
is compiled to an automaton over words, and a text is matched from every place
where a template can begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, text_bytes

# Short references to a license; their places are counted.
REFERENCES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Short notices that put a work under a license whose text stands elsewhere.
NOTICES = {
    "apache-2": "licensed under the apache license [version] 2 [0] [the license]",
    "cc-by-nc": "creative commons attribution noncommercial {0-4} license",
    "gpl-2": "gnu general public license [as published by the free software foundation] [either] version 2",
    "gpl-3": "gnu general public license [as published by the free software foundation] [either] version 3",
}
_BSD_SOURCE = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
    [(1|a|i)] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    [(2|b|ii)] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
    in the documentation and or other materials provided with the distribution
"""
_BSD_ADVERTISING = """
    [(3|c|iii)] all advertising materials mentioning features or use of this software must display the following (acknowledgement|acknowledgment)
    this product includes software developed by {1-30}
"""
_BSD_NAMES = """
    [(3|4|c|d|iii|iv)] (neither the (name|names) of {1-30} nor the names of [(its|their|any|other)] contributors may|the (name|names) of {1-30} may not)
    be used to endorse or promote products derived from this software without specific prior written permission
"""
_BSD_DISCLAIMER = """
    this software is provided by {1-30} as is and any express or implied warranties including but not limited to the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed in no event shall {1-30} be liable for any direct indirect incidental
    special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits
    or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or
    otherwise arising in any way out of the use of this software even if advised of the possibility of such damage
"""
# Whole license texts, from the grant to the end of the disclaimer. Names of holders are replaceable.
TEXTS = {
    "mit": """
        permission is hereby granted free of charge to any person obtaining a copy of this software [and associated documentation files] [the software]
        to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute
        (sublicense|sub license) and or sell copies of the software and to permit persons to whom the software is furnished to do so
        subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
        fitness for a particular purpose and (noninfringement|non infringement) in no event shall {1-30} be liable for any claim damages or other liability
        whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software
    """,
    "bsd-2": _BSD_SOURCE + _BSD_DISCLAIMER,
    "bsd-3": _BSD_SOURCE + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4": _BSD_SOURCE + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    "isc": """
        permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {1-30} (disclaims|disclaim) all warranties with regard to this software including all implied warranties of
        merchantability and fitness in no event shall {1-30} be liable for any special direct indirect or consequential damages or any damages whatsoever
        resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of
        or in connection with the use or performance of this software
    """,
}
# A-Z become lower case; other ASCII characters that are neither letters nor digits become spaces.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def license_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of any characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


@dataclass
class Automaton:
    """States with word, any-word and empty transitions; matching ends in state ``last``."""

    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    anything: list[int | None] = field(default_factory=lambda: [None])

    @property
    def last(self) -> int:
        return len(self.words) - 1

    def grow(self) -> int:
        self.words.append({})
        self.skips.append([])
        self.anything.append(None)
        return self.last

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that empty transitions lead to."""
        found, todo = set(states), list(states)
        while todo:
            new = [x for x in self.skips[todo.pop()] if x not in found]
            found.update(new)
            todo += new
        return found

    def starts(self) -> set[bytes]:
        """Words that a match can begin with."""
        return {w for s in self.reach({0}) for w in self.words[s]}

    def longest(self, words: list[bytes], at: int) -> int:
        """The end of the longest match that begins at ``at``, or -1."""
        states, end = self.reach({0}), -1
        while states:
            if self.last in states:
                end = at
            if at == len(words):
                break
            word, at = words[at], at + 1
            steps = {self.words[s].get(word) for s in states} | {self.anything[s] for s in states}
            states = self.reach(steps - {None})
        return end


def compile_template(markup: str) -> Automaton:
    """The automaton of a template; it has to begin with a word or an optional region of words."""
    made, opened = Automaton(), []
    for part in re.findall(r"[\[\]()|]|\{\d+-\d+\}|[^\s\[\]{}()|]+", markup):
        if part in "[(":
            opened.append((made.last, []))
        elif part == "|":
            start, ends = opened[-1]
            ends.append(made.last)
            made.skips[start].append(made.grow())
        elif part in "])":
            start, ends = opened.pop()
            ends += [made.last, start] if part == "]" else [made.last]
            end = made.grow()
            for x in ends:
                made.skips[x].append(end)
        elif part[0] == "{":
            least, most = map(int, part[1:-1].split("-"))
            places = [made.last]
            for _ in range(most):
                made.anything[made.last] = made.last + 1
                places.append(made.grow())
            end = made.grow()
            for x in places[least:]:
                made.skips[x].append(end)
        else:
            for word in license_words(part.encode()):
                made.words[made.last][word] = made.last + 1
                made.grow()
    if opened:
        raise ValueError(f"a region is not closed: {markup}")
    first = made.reach({0})
    if made.last in first or any(made.anything[s] is not None for s in first):
        raise ValueError(f"a template must begin with mandatory words: {markup}")
    return made


def find_licenses(docs: DataFrame, references: dict[str, str] = REFERENCES, notices: dict[str, str] = NOTICES, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Licenses named or quoted in each text of ``docs(doc_id, text)``, over the whole text.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, notice_labels, text_labels)``. ``n_base`` counts the places of
    all references, ``first_word`` and ``last_word`` are the smallest and largest
    of them (null without any). Labels are distinct, sorted and joined by commas:
    ``base_labels`` are those of the references, ``notice_labels`` those of the
    short notices, ``text_labels`` the licenses whose whole text stands there, with
    no mandatory word changed, added or left out, and ``labels`` all of these.
    What stands before or after a license text is not judged. ``score`` is the share of the text's words that
    lie in any match: near 1 for a license file, small for a passing mention, 0
    for none. Null and empty texts have no words. Repeated rows stay.
    """
    automata = [(label, kind, compile_template(x)) for kind, group in enumerate((references, notices, texts)) for label, x in group.items()]
    begins: dict[bytes, list[tuple[str, int, Automaton]]] = {}
    for item in automata:
        for word in item[2].starts():
            begins.setdefault(word, []).append(item)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_matched(license_words(x), begins) for x in batch.column("text").to_pylist()]
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()] + [pa.string()] * 2
            made = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)]
            yield pa.record_batch([batch.column("doc_id"), *made], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notice_labels", "text_labels"])

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notice_labels string, text_labels string"
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(run, schema)


def _matched(words: list[bytes], begins: dict[bytes, list[tuple[str, int, Automaton]]]) -> tuple:
    places, labels, covered, seen = [], (set(), set(), set()), 0, 0
    for at in [] if begins.keys().isdisjoint(words) else [i for i, w in enumerate(words) if w in begins]:
        for label, kind, automaton in begins[words[at]]:
            if (end := automaton.longest(words, at)) >= 0:
                labels[kind].add(label)
                if kind == 0:
                    places.append(at)
                covered += max(0, end - max(at, seen))
                seen = max(seen, end)
    ends = (places[0], places[-1]) if places else (None, None)
    base, notices, texts, every = (",".join(sorted(x)) for x in (*labels, set().union(*labels)))
    return len(words), len(places), *ends, base, every, covered / max(1, len(words)), notices, texts


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License references, notices and whole license texts in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
