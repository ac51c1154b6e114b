"""Find license notices in texts by patience alignment with known templates.

Words that occur once in both the text and the template anchor the alignment.
The longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way.  Coverage is the share of the template's words that
the alignment matches, so notices with changed, missing or added words still count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from basketmart.llm.common import arrow_batch, id_and_text, utf8
from basketmart.llm.decontamination import words_of

# Names of licenses as short notices write them, by SPDX identifier.  The names without a version stand for
# notices that give none, or one that is not listed.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "0BSD License"],
    "AFL-3.0": ["Academic Free License version 3.0"],
    "AGPL": ["GNU Affero General Public License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0 License", "AGPLv3 License"],
    "Apache": ["Apache License"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal License"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2"],
    "GFDL": ["GNU Free Documentation License"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL": ["GNU General Public License"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0 License", "GPLv2 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0 License", "GPLv3 License"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1 License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0 License", "LGPLv3 License"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0 License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License"],
}

_GNU = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any
later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_GNU_TITLE = """GNU {0} LICENSE Version {1} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed."""

# How full license texts begin, where the license's own notice does not stand at the beginning.
TITLES = {
    "AGPL-3.0": [_GNU_TITLE.format("AFFERO GENERAL PUBLIC", "3, 19 November 2007")],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "EPL-2.0": ["Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"],
    "GPL-2.0": [_GNU_TITLE.format("GENERAL PUBLIC", "2, June 1991")],
    "GPL-3.0": [_GNU_TITLE.format("GENERAL PUBLIC", "3, 29 June 2007")],
    "LGPL-2.1": [_GNU_TITLE.format("LESSER GENERAL PUBLIC", "2.1, February 1999")],
    "LGPL-3.0": [_GNU_TITLE.format("LESSER GENERAL PUBLIC", "3, 29 June 2007")],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity"],
}

# The notices that licenses themselves ask for.
TEXTS = {
    "AGPL-3.0": [_GNU.format("program", "Affero ", "3")],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [_BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""],
    "BSL-1.0": ["""Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)"""],
    "GFDL-1.3": ["""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version 1.3 or any later version published by the Free Software Foundation"""],
    "GPL-2.0": [_GNU.format("program", "", "2")],
    "GPL-3.0": [_GNU.format("program", "", "3")],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "LGPL-2.1": [_GNU.format("library", "Lesser ", "2.1")],
    "LGPL-3.0": [_GNU.format("program", "Lesser ", "3")],
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "Unlicense": ["""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software"""],
    "Zlib": ["""This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely"""],
}

_CC_TERMS = {"NC": ("NonCommercial", "Non-Commercial"), "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"), "SA": ("ShareAlike", "Share Alike")}


def _creative_commons() -> dict[str, list[str]]:
    names = {}
    for terms in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            short = "-".join(("BY", *terms))
            written = ["-".join(("Attribution", *full)) for full in product(*(_CC_TERMS[term] for term in terms))]
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", *(f"Creative Commons {w} {version} {scope} License" for w in written)]
    return names


def common_notices() -> dict[str, str]:
    """The wordings of every license, separated by blank lines."""
    notices = {}
    for license, names in (NAMES | _creative_commons()).items():
        wordings = []
        for name in names:
            article = "a " if name.startswith("Creative") else "" if name.startswith("CC") else "the "
            wordings += [f"{start} under {article}{name}." for start in ("Licensed", "Released", "This work is licensed")]
        wordings += [f"SPDX-License-Identifier: {license}", f"is {license} licensed"]
        notices[license] = "\n\n".join([*wordings, *TEXTS.get(license, []), *TITLES.get(license, [])])
    return notices


# Words that name a license or its version: a notice must hold those of its template.
TELLING = frozenset(
    b"""0bsd academic affero afl agplv3 agpl apache artistic boost bsd bsl by cc cc0 cddl clause commercial derivative development
    documentation eclipse epl eupl european font general gfdl gpl gplv2 gplv3 isc lesser lgpl lgplv3 library mit modified mozilla mpl nc nd
    neither new noderivatives noderivs non noncommercial ofl sa share sharealike simplified unlicense wtfpl zero zlib""".split()
)
# Words that make a relative of the license with the first word; its own notice holds none of them.
RELATIVES = {
    b"general": frozenset([b"affero", b"lesser"]),
    b"cc": frozenset([b"nc", b"nd", b"sa"]),
    b"creative": frozenset(b"alike commercial derivative noderivatives noderivs noncommercial sharealike".split()),
}

# Words that stand between the names of licenses that share one notice.
LISTING = frozenset([b"and", b"or"])

Pair = tuple[int, int]


def _longest_rising(pairs: list[Pair]) -> list[Pair]:
    """The longest subsequence that rises in both places; the first places already rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for number, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before[number] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1], ends[pile : pile + 1] = [place], [number]
    chain, at = [], ends[-1] if ends else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[Pair]:
    """Matched places ``(in text, in template)``, rising in both."""
    matched: list[Pair] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        # Equal words at either end need no anchor.
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {template[j]: j for j in range(c, d) if there[template[j]] == 1}
        anchors = _longest_rising([(i, place[text[i]]) for i in range(a, b) if here[text[i]] == 1 and text[i] in place])
        if anchors:
            matched += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


def align_around(text: list[bytes], template: list[bytes], at: int, place: int) -> list[Pair]:
    """Matched places of an alignment that matches ``text[at]`` with ``template[place]`` and grows outwards from there."""
    slack = len(template) // 2 + 2
    before = text[max(0, at - place - slack) : at][::-1]
    after = text[at + 1 : at + len(template) - place + slack]
    # The slack ends anywhere, so its last word means nothing; the empty word keeps it from matching as an end.
    left = align([*before, b""], template[:place][::-1])
    right = align([*after, b""], template[place + 1 :])
    return [
        *((at - 1 - i, place - 1 - j) for i, j in reversed(left)),
        (at, place),
        *((at + 1 + i, place + 1 + j) for i, j in right),
    ]


def _seeds(template: list[bytes], places: Mapping[bytes, list[int]], least: float) -> list[bytes]:
    """The template's rarest words in the text, enough of them that no notice can lack them all."""
    times = Counter(template)
    seeds, held = [], 0
    for word in sorted(times, key=lambda w: (len(places.get(w, ())) * times[w], w)):
        seeds.append(word)
        held += times[word]
        if len(template) - held < least * len(template):
            break
    return seeds


@dataclass(frozen=True)
class Template:
    """A wording of a license notice, with the words that a notice must hold and those it must not."""

    license: str
    words: list[bytes]
    telling: frozenset[bytes]
    foreign: frozenset[bytes]


def templates_of(notices: Mapping[str, str]) -> list[Template]:
    templates = []
    for license, wordings in notices.items():
        for words in filter(None, (words_of(part.encode()) for part in wordings.split("\n\n"))):
            telling = frozenset(word for word in words if word in TELLING or word.isdigit())
            foreign = frozenset().union(*(others for word, others in RELATIVES.items() if word in words))
            templates.append(Template(license, words, telling, foreign.difference(words)))
    return templates


class Notice(NamedTuple):
    """A found notice: its words in the text, and the first and last of those that tell the license."""

    telling: int
    fit: int
    matched: int
    first: int
    end: int
    coverage: float
    license: str
    name_first: int
    name_last: int


def _apart(one: Notice, other: Notice, words: list[bytes]) -> bool:
    """Whether two notices, the first named first, are separate ones or list two licenses."""
    if one.end <= other.first:
        return True
    between = words[one.name_last + 1 : other.name_first]
    return one.license != other.license and one.name_last < other.name_first and not LISTING.isdisjoint(between)


def find_notices(words: list[bytes], templates: list[Template], least: float) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, first word, end word)`` of each notice.

    Of overlapping ones the one that agrees in most telling words counts, then the one that fits best.
    Notices of two licenses may share their other words, as in "under the MIT License or the Apache License".
    """
    present = set(words)
    places: dict[bytes, list[int]] = {}
    found = []
    for wording in templates:
        template = wording.words
        # No alignment can cover words that the text lacks.
        if not wording.telling <= present or sum(word in present for word in template) < least * len(template):
            continue
        if not places:
            for at, word in enumerate(words):
                places.setdefault(word, []).append(at)
        whole: set[Pair] = set()
        for seed in _seeds(template, places, least):
            for at in places.get(seed, ()):
                for place in (j for j, word in enumerate(template) if word == seed):
                    if (at, place) in whole:
                        continue
                    pairs = align_around(words, template, at, place)
                    if len(pairs) == len(template):
                        whole.update(pairs)
                    first, end = pairs[0][0], pairs[-1][0] + 1
                    if (
                        len(pairs) >= least * len(template)
                        and wording.telling.issubset(template[j] for _, j in pairs)
                        and wording.foreign.isdisjoint(words[first:end])
                        and (template[-1] != b"licensed" or end - first == len(template) == len(pairs))
                    ):
                        # Words that only the template or only the text has count against a notice.
                        fit = 3 * len(pairs) - len(template) - (end - first)
                        names = [i for i, j in pairs if template[j] in wording.telling] or [first, end - 1]
                        coverage = len(pairs) / len(template)
                        found.append(Notice(len(wording.telling), fit, len(pairs), first, end, coverage, wording.license, names[0], names[-1]))
    kept: list[Notice] = []
    for notice in sorted(set(found), key=lambda n: (-n.telling, -n.fit, -n.matched, *n[3:])):
        at = bisect_left(kept, notice.name_first, key=lambda n: n.name_first)
        if (at == 0 or _apart(kept[at - 1], notice, words)) and (at == len(kept) or _apart(notice, kept[at], words)):
            kept.insert(at, notice)
    return [(n.license, n.coverage, n.first, n.end) for n in kept]


FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("license", pa.string()),
        ("coverage", pa.float64()),
        ("first_word", pa.int64()),
        ("end_word", pa.int64()),
    ]
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, first_word, end_word`` of every license notice in the texts.

    ``notices`` maps a license to its wordings, separated by blank lines; by default
    the common public licenses.  Numbers and the words in ``TELLING`` must agree.
    Words are runs of letters and digits without regard to case.  A text may hold
    several notices, the same one repeated included; texts without one (null
    and empty texts too) give no row.
    """
    templates = templates_of(common_notices() if notices is None else notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *notice)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")))
                for notice in find_notices(words_of(text), templates, least_coverage)
            ]
            yield arrow_batch(FOUND, zip(*rows) if rows else [[]] * len(FOUND))

    return id_and_text(docs).mapInArrow(scan, "doc_id long, license string, coverage double, first_word long, end_word long")
