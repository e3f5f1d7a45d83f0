"""Licence notices in texts, found by patience alignment with templates.

A text is aligned with a template like a careful reader would: words that occur once
in both are anchors, the longest run of anchors in the same order is kept, and the
gaps between them are aligned in the same way. The share of the template's words
that find a partner tells how much of the notice is there. Names, versions and words
like "Lesser" must be among them, since relatives share most of their wording. Only the
surroundings of words that licences are known by are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.tables import read, texts_of

#: The GNU licences: their full names, what their notices call the work, and their versions.
GNU = {
    "GPL": ("General", "program", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General", "library", ("2.1", "3.0")),
    "AGPL": ("Affero General", "program", ("3.0",)),
}
#: Parts of the Creative Commons licences.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def gnu_notices(short: str, name: str, work: str, version: str) -> list[str]:
    """The usual notices of a GNU licence."""
    number = version.removesuffix(".0")
    return [
        f"This work is licensed under the GNU {name} Public License, version {number}.",
        f"Licensed under the {short} version {number}.",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        f"License as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
    ]


#: Short names that notices give to a licence, the longest first.
SHORT_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["0BSD License", "0BSD"],
    "Zlib": ["zlib License", "zlib"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
    **{f"MPL-{n}": [f"Mozilla Public License, version {n}", f"Mozilla Public License {n}", f"MPL {n}"] for n in ("1.0", "1.1", "2.0")},
    **{f"EPL-{n}": [f"Eclipse Public License, version {n}", f"Eclipse Public License {n}", f"EPL {n}"] for n in ("1.0", "2.0")},
    **{
        f"{short}-{n}": [f"GNU {name} Public License, version {n}", f"GNU {name} Public License v{n}", f"{short} version {n}", f"{short} v{n}", f"{short} {n}"]
        for short, (name, _, versions) in GNU.items()
        for n in versions
    },
}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Notices as their licences word them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": ["Licensed under the 0BSD License.", f"{_ISC}."],
    "Zlib": [
        "Licensed under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software",
        "Released under the Unlicense.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons Zero 1.0 Universal License.",
    ],
    "LGPL-2.0": gnu_notices("LGPL", "Library General", "library", "2.0"),
    **{
        f"MPL-{version}": [
            f"Licensed under the Mozilla Public License, version {version}.",
            f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}. If a copy of the MPL was "
            "not distributed with this file, You can obtain one at",
        ]
        for version in ("1.0", "1.1", "2.0")
    },
    **{f"EPL-{version}": [f"Licensed under the Eclipse Public License, version {version}."] for version in ("1.0", "2.0")},
    **{
        f"{short}-{version}": gnu_notices(short, name, work, version)
        for short, (name, work, versions) in GNU.items()
        for version in versions
    },
    **{
        f"CC-{short}-{version}": [
            f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} International License.",
        ]
        for short, name in CREATIVE_COMMONS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    },
}
for _license, _names in SHORT_NAMES.items():
    TEMPLATES[_license] += [f"SPDX-License-Identifier: {_license}", *(f"Licensed under {name}." for name in _names)]
    TEMPLATES[_license] += [f"Licensed under the terms of the {name}." for name in _names]
#: Words that tell a licence from its relatives: a notice with one more is another licence's.
RELATIVES = frozenset("lesser library affero sa nd nc sharealike noderivatives noderivs noncommercial endorse".split())
#: Words that name a licence, without which a notice is not its own.
NAMES = RELATIVES | frozenset("apache mit bsd 0bsd isc zlib boost unlicense unencumbered cc0 zero mozilla mpl eclipse epl gpl lgpl agpl".split())
MIN_COVERAGE = 0.8
#: Words near which a notice is sought.
MARK = re.compile(r"licen[cs]|permission|redistribut|unencumbered", re.IGNORECASE)
#: Words, and version numbers as one word each, with or without a "v" before them, also right after "GPL".
WORD = re.compile(r"v(?=\d)|[al]?gpl(?=v?\d)|\d+(?:\.\d+)*(?![^\W_])|[^\W_]+", re.IGNORECASE)


def plain(word: str) -> str:
    """A word in lower case; a version without the ``.0`` at its end."""
    return word.lower().removesuffix(".0")


def telling(words: list[str]) -> set[str]:
    """The versions and names among words; "library" is one only in "GNU Library"."""
    return {w for before, w in zip(["", *words], words) if w[0].isdigit() or w in NAMES and (w != "library" or before == "gnu")}


class Template(NamedTuple):
    """The words of a notice, and those that a text must have to be told from others."""

    license: str
    words: list[str]
    needed: set[str]


def words_of(notice: str) -> list[str]:
    """The words of a notice as they are compared."""
    return [plain(word) for word in WORD.findall(notice)]


def prepared(templates: dict[str, list[str]]) -> list[Template]:
    """The notices of all licences, ready to be aligned."""
    found = []
    for name, versions in templates.items():
        for words in map(words_of, versions):
            # The numbers of a list's items are often left out.
            found.append(Template(name, words, {w for w in telling(words) if len(words) < 60 or not w.isdigit()}))
    return found


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs, sorted by their first number, whose second numbers rise."""
    ends: list[int] = []
    tops: list[int] = []
    before: list[int | None] = []
    for n, (_, second) in enumerate(pairs):
        pile = bisect_left(ends, second)
        before.append(tops[pile - 1] if pile else None)
        ends[pile : pile + 1] = [second]
        tops[pile : pile + 1] = [n]
    chain, at = [], tops[-1] if tops else None
    while at is not None:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in both lists, in rising order."""
    matched, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {b[n]: n for n in range(b0, b1) if in_b[b[n]] == 1}
        anchors = longest_rising([(n, places[a[n]]) for n in range(a0, a1) if in_a[a[n]] == 1 and a[n] in places])
        matched += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            open_parts += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if x + 1 < u and y + 1 < v]
    return sorted(matched)


def offered_together(words: list[str], first: int, last: int) -> Iterator[tuple[str, int, int]]:
    """Licences that a notice joins by "or" or "and", with their first and last word.

    Looks from the notice's ``first`` word to one past its ``last``, and on from there as long as
    the list of licences goes on.
    """
    at = first
    while at <= min(last + 1, len(words) - 1):
        if words[at] in ("or", "and"):
            start = at + 1 + (words[at + 1 : at + 2] == ["the"])
            before = next(((name, at - len(form), at - 1) for name, form in FORMS if words[max(0, at - len(form)) : at] == form), None)
            after = next(((name, start, start + len(form) - 1) for name, form in FORMS if words[start : start + len(form)] == form), None)
            if before and after:
                yield from (before, after)
                last = max(last, after[2])
        at += 1


def notices(text: str, templates: list[Template] | None = None) -> list[tuple[str, float, int, int]]:
    """Name, coverage, start and end of each notice, none overlapping a fuller one.

    Of a notice that offers several licences, each has a row.
    """
    marks = [mark.start() for mark in MARK.finditer(text)]
    if not marks:
        return []
    spans = [(word.start(), word.end()) for word in WORD.finditer(text)]
    starts = [start for start, _ in spans]
    words = [plain(text[a:b]) for a, b in spans]
    everywhere = set(words)
    found = set()
    for name, template, needed in templates or prepared(TEMPLATES):
        least = MIN_COVERAGE * len(template)
        if not needed <= everywhere or sum(map(everywhere.__contains__, template)) < least:
            continue
        for mark in marks:
            at = bisect_left(starts, mark)
            low, high = max(0, at - len(template)), at + len(template)
            if sum(map(set(words[low:high]).__contains__, template)) < least:
                continue
            pairs = align(template, words[low:high])
            # Partners that lie apart from the rest belong to other sentences.
            while pairs and pairs[-1][1] - pairs[0][1] >= 1.5 * len(template):
                pairs = pairs[1:] if pairs[1][1] - pairs[0][1] > pairs[-1][1] - pairs[-2][1] else pairs[:-1]
            if len(pairs) < least or not needed <= telling([template[n] for n, _ in pairs]):
                continue
            first, last = low + pairs[0][1], low + pairs[-1][1]
            if telling(words[first : last + 1]) & RELATIVES <= needed:
                found.add((len(pairs), len(pairs) / len(template), name, first, last))
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
        if all(last < other[2] or first > other[3] for other in kept):
            kept.append((name, coverage, first, last))
    for _, _, first, last in kept[:]:
        for name, start, end in offered_together(words, first, last):
            if all(name != other[0] or end < other[2] or start > other[3] for other in kept):
                kept.append((name, 1.0, start, end))
    return sorted(((name, coverage, spans[first][0], spans[last][1]) for name, coverage, first, last in kept), key=lambda notice: notice[2:])


#: The words of each short name, the longest first.
FORMS = sorted(((name, words_of(form)) for name, forms in SHORT_NAMES.items() for form in forms), key=lambda form: -len(form[1]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``license``, ``coverage``, ``start``, ``end`` in characters.

    Null and empty texts have none. Rows that repeat are scanned like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = prepared(TEMPLATES)
        for batch in batches:
            rows = [(n, *notice) for n, text in enumerate(texts_of(batch)) for notice in notices(text, templates)]
            if rows:
                at, *columns = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), *columns], ["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan_licenses(read(spark, folder, "documents"))
