"""Find licence notices by their likeness to known templates.

Lines, paragraphs and whole texts are normalised and compared to each template by the Dice
coefficient of their word bigrams.  Two sets can only be that alike if
their sizes are close, which rules out most templates before any comparison.
A notice with other words around it is found by stretches as long as a template,
wherever the text shares enough bigrams with it.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.frames import quoted, without

LEAST_DICE = 0.75

#: Public licence notices as they are usually written, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}


def word_pairs(text: str) -> list[tuple[str, str]]:
    """Pairs of adjacent words in order, lower-cased, without punctuation."""
    words = re.findall(r"\w+", text.lower())
    return list(zip(words, words[1:]))


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """The different pairs of adjacent words."""
    return frozenset(word_pairs(text))


class Matcher:
    """Templates by size and by the bigrams they hold."""

    def __init__(self, templates: dict[str, list[str]], least: float) -> None:
        self.least = least
        self.templates = [(name, bigrams(t)) for name, texts in templates.items() for t in texts]
        self.lengths = [len(word_pairs(t)) for texts in templates.values() for t in texts]
        self.with_bigram: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.with_bigram[pair].append(i)
        # Dice is at most 2 * smaller / (smaller + larger).
        self.ratio = least / (2 - least)
        sizes = [len(pairs) for _, pairs in self.templates]
        self.smallest, self.largest = min(sizes) * self.ratio, max(sizes) / self.ratio

    def shared(self, pairs: frozenset[tuple[str, str]]) -> dict[int, int]:
        """How many of ``pairs`` each template has, if any."""
        shared: dict[int, int] = defaultdict(int)
        for pair in self.with_bigram.keys() & pairs:
            for i in self.with_bigram[pair]:
                shared[i] += 1
        return shared

    def compare(self, passage: str) -> tuple[float, str] | None:
        """The Dice coefficient and licence of the template that ``passage`` is
        most like, if it is enough like any."""
        # A bigram takes up at least four characters, so longer sets need longer texts.
        if len(passage) < 4 * self.smallest:
            return None
        return self.likest(bigrams(passage))

    def likest(self, pairs: frozenset[tuple[str, str]]) -> tuple[float, str] | None:
        """``compare`` for the bigrams of a passage."""
        if not self.smallest <= len(pairs) <= self.largest:
            return None
        shared = self.shared(pairs)
        dice = lambda i: 2 * shared[i] / (len(pairs) + len(self.templates[i][1]))
        best = max(((dice(i), self.templates[i][0]) for i in shared), default=(0.0, ""))
        return best if best[0] >= self.least else None

    def stretches(self, pairs: list[tuple[str, str]], distinct: frozenset[tuple[str, str]]) -> Iterator[tuple[float, str]]:
        """Coefficient and licence of the notices within a text of these ``pairs``.

        Licences have wording in common, so of stretches that overlap only the
        likest counts.
        """
        found = []
        for i, n in self.shared(distinct).items():
            name, template = self.templates[i]
            # A stretch that is enough like the template has at least so many of its bigrams.
            least, length = self.ratio * len(template), self.lengths[i]
            if n < least:
                continue
            hits = [at for at, pair in enumerate(pairs) if pair in template]
            end = 0
            for first, at in enumerate(hits):
                while end < len(hits) and hits[end] < at + length:
                    end += 1
                if end - first >= least:
                    stretch = set(pairs[at:at + length])
                    both = len(stretch & template)
                    dice = 2 * both / (len(stretch) + len(template))
                    if dice >= self.least:
                        found.append((dice, both, name, at, hits[end - 1]))
        taken: list[tuple[int, int]] = []
        for dice, _, name, start, last in sorted(found, reverse=True):
            at = bisect(taken, (start, last))
            if (at == 0 or taken[at - 1][1] < start) and (at == len(taken) or taken[at][0] > last):
                taken.insert(at, (start, last))
                yield dice, name

    def scan(self, text: str | None) -> dict[str, float]:
        """The best coefficient of each licence over the passages of a whole text."""
        best: dict[str, float] = {}
        text = text or ""
        pairs = word_pairs(text)
        distinct = frozenset(pairs)
        passages = {*text.split("\n"), *re.split(r"\n\s*\n", text)} - {text}
        for found in (self.likest(distinct), *map(self.compare, passages), *self.stretches(pairs, distinct)):
            if found:
                dice, name = found
                best[name] = max(best.get(name, 0.0), dice)
        return best


def licence_notices(docs: DataFrame, *, templates: dict[str, list[str]] | None = None, least: float = LEAST_DICE, text_column: str = "text", licences_column: str = "licences") -> DataFrame:
    """``docs`` with the licences that a notice in the text names: an array of
    (licence, dice), the likest first, ties by name.

    Null and empty texts have none.  A column named like ``licences_column`` is
    replaced.
    """
    templates = TEMPLATES if templates is None else templates

    @F.pandas_udf("array<struct<licence: string, dice: double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(templates, least)
        for texts in batches:
            yield pd.Series([[{"licence": n, "dice": d} for n, d in sorted(matcher.scan(t).items(), key=lambda x: (-x[1], x[0]))] for t in texts], dtype=object)

    return docs.select(*without(docs, [licences_column]), scan(quoted(text_column)).alias(licences_column))
