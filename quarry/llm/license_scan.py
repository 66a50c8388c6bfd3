"""License notices in documents, found with templates that allow for the usual changes.

A template is a notice in words with two kinds of markup: ``[...]`` is wording
that may be missing, and ``{n}`` stands for up to n words of any kind (a name,
a year).  Everything else is mandatory and must match exactly, word for word.
Each template is compiled to an automaton over words.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.texts import alnum_words, map_texts

#: Phrases that name a license, with the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: (label, notice) of license notices in common use.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-2.0", "licensed under the [terms of the] gnu general public license [as published by the free software "
                "foundation] [either] version 2"),
    ("gpl-3.0", "licensed under the [terms of the] gnu general public license [as published by the free software "
                "foundation] [either] version 3"),
    ("gpl-or-later", "under the terms of the gnu general public license as published by the free software foundation "
                     "either version {1} of the license or at your option any later version"),
    ("mit", "[this {3} is] released under the [terms of the] mit license"),
    ("mit", "[this {3} is] licensed under the [terms of the] mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            "copies of the software and to permit persons to whom the software is furnished to do so subject to the "
            "following conditions the above copyright notice and this permission notice [including the next paragraph] "
            "shall be included in all copies or substantial portions of the software the software is provided as is "
            "without warranty of any kind express or implied including but not limited to the warranties of "
            "merchantability fitness for a particular purpose and noninfringement in no event shall {20} be liable for "
            "any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
            "or in connection with the software or the use or other dealings in the software"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
            "the software is provided as is and {20} disclaims all warranties with regard to this software including all "
            "implied warranties of merchantability and fitness in no event shall {20} be liable for any special direct "
            "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
            "whether in an action of contract negligence or other tortious action arising out of or in connection with "
            "the use or performance of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met [1] redistributions of source code must retain the above copyright "
            "notice this list of conditions and the following disclaimer [[2] redistributions in binary form must "
            "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
            "documentation and or other materials provided with the distribution] "
            "[[3] all advertising materials mentioning features or use of this software must display the following "
            "acknowledgement this product includes software developed by {20}] "
            "[[3] [4] neither the name of {20} nor the names of {4} contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission] "
            "[[3] [4] the name of {20} may not be used to endorse or promote products derived from this software "
            "without specific prior written permission] "
            "this software is provided by {20} as is and any express or implied warranties including but not limited to "
            "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
            "shall {20} be liable for any direct indirect incidental special exemplary or consequential damages "
            "including but not limited to procurement of substitute goods or services loss of use data or profits or "
            "business interruption however caused and on any theory of liability whether in contract strict liability "
            "or tort including negligence or otherwise arising in any way out of the use of this software even if "
            "advised of the possibility of such damage"),
    ("cc-by-4.0", "licensed under [a] [creative commons attribution] [cc by] 4 0 [international] [license]"),
    ("cc-by-nc-4.0", "licensed under [a] cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under [a] cc by sa 4 0"),
    ("all-rights-reserved", "copyright [c] {40} all rights reserved"),
]


class Automaton:
    """A template as states with edges: state -> [(word, next)], where None accepts any word."""

    def __init__(self, label: str, template: str) -> None:
        self.label = label
        self.edges: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        opened: list[int] = []
        runs: list[list[str]] = [[]]
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(len(self.edges) - 1)
            elif part == "]":
                self.skips[opened.pop()].append(len(self.edges) - 1)
            elif part[0] == "{":
                before = len(self.edges) - 1
                for _ in range(int(part[1:-1])):
                    self._step(None)
                for state in range(before, len(self.edges) - 1):
                    self.skips[state].append(len(self.edges) - 1)
            else:
                self._step(part.encode())
                if not opened:
                    runs[-1].append(part)
                    continue
            runs.append([])
        #: The longest mandatory wording: a text without it can't match.
        self.needed = f" {' '.join(max(runs, key=len))} ".encode()
        self.final = len(self.edges) - 1
        self.start = self._closure({0})
        self.openers = {word for state in self.start for word, _ in self.edges[state]}

    def _step(self, word: bytes | None) -> None:
        self.edges[-1].append((word, len(self.edges)))
        self.edges.append([])
        self.skips.append([])

    def _closure(self, states: set[int]) -> set[int]:
        todo, reached = [*states], set(states)
        while todo:
            new = set(self.skips[todo.pop()]) - reached
            reached |= new
            todo += new
        return reached

    def end_of_match(self, words: list[bytes], at: int) -> int | None:
        """Where the longest match that starts at word ``at`` ends, if there is one."""
        states, end = self.start, None
        while states:
            if self.final in states:
                end = at
            if at == len(words):
                break
            states = self._closure({to for s in states for word, to in self.edges[s] if word in (None, words[at])})
            at += 1
        return end

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        found, free = [], 0
        for at, word in enumerate(words):
            if at >= free and (word in self.openers or None in self.openers) \
                    and (end := self.end_of_match(words, at)) is not None and end > at:
                found.append((at, end))
                free = end
        return found


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """The word numbers at which a phrase starts; both are space-joined with a space at each end."""
    places, at = [], joined.find(phrase)
    while at >= 0:
        places.append(joined.count(b" ", 0, at))
        at = joined.find(phrase, at + 1)
    return places


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row`` and what license wording its text holds.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number, first and
    last start of the phrases that name a license); ``base_labels``; ``labels``
    (those and the labels of accepted templates), ``starts`` and ``ends`` (word
    spans of accepted notices); ``score``: 1 with an accepted notice, 0.5 if a
    license is only named, else 0.  Labels are distinct and sorted.  Null,
    empty and unlicensed texts have no labels, null places and score 0.
    """
    chosen = TEMPLATES if templates is None else templates
    results = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()),
               "starts": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "score": pa.float64()}

    def start():
        automata = [Automaton(*t) for t in chosen]
        phrases = {f" {p} ".encode(): label for p, label in PHRASES.items()}

        def scan(text):
            words = alnum_words(text)
            joined = b" " + b" ".join(words) + b" "
            places, base, spans, labels = [], set(), [], set()
            for phrase, label in phrases.items():
                if phrase in joined:
                    places += _places(joined, phrase)
                    base.add(label)
            for automaton in automata:
                if automaton.needed in joined and (found := automaton.matches(words)):
                    spans += found
                    labels.add(automaton.label)
            spans = sorted(set(spans))
            return (len(words), len(places), min(places, default=None), max(places, default=None), sorted(base),
                    sorted(base | labels), [a for a, _ in spans], [b for _, b in spans],
                    1.0 if spans else 0.5 if places else 0.0)

        return lambda texts: [*zip(*map(scan, texts))] or [[]] * len(results)

    return map_texts(docs, start, results, docs.columns if keep is None else keep)
