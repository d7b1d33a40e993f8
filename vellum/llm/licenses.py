"""License notices and texts, found by their wording.

A license template is plain wording with regions in which texts may differ: ``[...]`` may be
missing, and ``{n}`` stands for up to ``n`` words of any kind.  All templates together become
one automaton over words, whose state is a single integer with a bit for each template word.
A template is found where all words outside its regions follow each other exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
words_of = re.compile(WORD).findall
markup_of = re.compile(rf"[\[\]]|\{{\d+\}}|{WORD}").findall

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [1.] Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"""

#: Notices and license texts by SPDX identifier.  Copyright lines before a text are not part of it.
LICENSES = {
    "MIT": [
        "under the mit license",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice [(including
        the next paragraph)] shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL {12} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND {8} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {8} BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR
        IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE""",
    ],
    "BSD-2-Clause": [f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        f"""{BSD_CONDITIONS} [3.] Neither the name of {{12}} nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission. {BSD_DISCLAIMER}"""
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-2.0": ["licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2"],
    "GPL-3.0": ["licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": [
        "licensed under [a] [the] cc by 4.0",
        "licensed under a creative commons attribution 4.0 international license",
    ],
    "CC-BY-SA-4.0": [
        "licensed under [a] [the] cc by-sa 4.0",
        "licensed under a creative commons attribution-sharealike 4.0 international license",
    ],
    "CC-BY-NC-4.0": [
        "licensed under [a] [the] cc by-nc 4.0",
        "licensed under a creative commons attribution-noncommercial 4.0 international license",
    ],
}


class TemplateAutomaton:
    """Reads a text word by word and tells where templates end.

    Bit ``i`` of the state is set when the text up to here agrees with a template up to its
    ``i``-th word.  A region that may be missing is a gate: where the state reaches the word
    before it, it also holds the region's last word.
    """

    def __init__(self, templates: Sequence[str]):
        self.starts = self.ends = any_word = size = 0
        words: dict[str, int] = {}
        self.gates, self.spans = [], []
        for template in templates:
            first, opened = size, []
            tokens = trim_regions(markup_of(template.translate(UPPER)))
            for token in tokens:
                if token == "[":
                    opened.append(size)
                elif token == "]":
                    self.gates.append((1 << opened.pop() - 1, 1 << size - 1))
                elif token[0] == "{":
                    wide = int(token[1:-1])
                    any_word |= (1 << wide) - 1 << size
                    self.gates.append(((1 << wide) - 1 << size - 1, 1 << size + wide - 1))
                    size += wide
                else:
                    words[token] = words.get(token, 0) | 1 << size
                    size += 1
            self.starts |= 1 << first
            self.ends |= 1 << size - 1
            self.spans.append((first, size))
        self.gates.sort(key=lambda gate: gate[0] & -gate[0])
        self.gated = reduce(or_, (low for low, _ in self.gates), 0)
        self.any_word, self.words = any_word, {word: bits | any_word for word, bits in words.items()}

    def read(self, words: Sequence[str]) -> tuple[list[tuple[int, int]], int]:
        """``(template, last word)`` of every find, and all state bits that were ever set."""
        state, reached, found = 0, 0, []
        starts, ends, gated, any_word, bits = self.starts, self.ends, self.gated, self.any_word, self.words.get
        for i, word in enumerate(words):
            state = (state << 1 | starts) & bits(word, any_word)
            if state:
                if state & gated:
                    for low, last in self.gates:
                        if state & low:
                            state |= last
                reached |= state
                if state & ends:
                    found += [(t, i) for t, (_, size) in enumerate(self.spans) if state >> size - 1 & 1]
        return found, reached


def trim_regions(tokens: list[str]) -> list[str]:
    """The template without regions at its ends, which never decide whether it is found."""
    for opening, closing, side in (("[", "]", 0), ("]", "[", -1)):
        while tokens and tokens[side][0] in "[]{":
            depth = 0
            while True:
                token = tokens.pop(side)
                depth += (token == opening) - (token == closing)
                if depth == 0:
                    break
    if not tokens:
        raise ValueError("a template needs words outside its regions")
    return tokens


def mirrored(template: str) -> str:
    """The template for texts read backwards."""
    turned = {"[": "]", "]": "["}
    return " ".join(turned.get(token, token) for token in reversed(markup_of(template.translate(UPPER))))


def find_licenses(text: Column, templates: Mapping[str, Sequence[str]] = LICENSES) -> Column:
    """All places of license wording in whole texts.

    ``templates`` holds the templates of every label.  Returns a struct: ``n_words``, the
    ``places`` (``label``, first word ``start`` and ``end``, exclusive, counted from 0; in
    the order in which they end), and ``score``, the largest share of a template that the
    text follows from its beginning, 1 where one is found.  Regions at the ends of a
    template are ignored.  Null and empty texts have no words, no places and score 0.
    """
    labels = [label for label, forms in templates.items() for _ in forms]
    forms = [form for forms in templates.values() for form in forms]

    @F.pandas_udf("n_words long, places array<struct<label string, start long, end long>>, score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TemplateAutomaton(forms)
        backwards = [TemplateAutomaton([mirrored(form)]) for form in forms]
        for texts in batches:
            out = []
            for text in texts:
                words = words_of(text.translate(UPPER)) if text else []
                found, reached = automaton.read(words)
                places = [(labels[t], start_of(backwards[t], words, last), last + 1) for t, last in found]
                score = 1.0 if found else max(((reached >> a & (1 << b - a) - 1).bit_length() / (b - a) for a, b in automaton.spans), default=0.0)
                out.append((len(words), places, score))
            yield pd.DataFrame(out, columns=["n_words", "places", "score"])

    return scan(text)


def start_of(backwards: TemplateAutomaton, words: list[str], last: int) -> int:
    """First word of the shortest find that ends with the word ``last``."""
    state, at = 0, last + 1
    while not state & backwards.ends:
        at -= 1
        # Only a find that begins at the last word counts, so no other may start.
        state = (state << 1 | (backwards.starts if at == last else 0)) & backwards.words.get(words[at], backwards.any_word)
        for low, end in backwards.gates:
            if state & low:
                state |= end
    return at
