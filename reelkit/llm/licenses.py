"""License scans by patience alignment.

Words that are unique in both a text and a template anchor the alignment. The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way again. The share of the template's words that
find their place is its coverage of the text. Each template is aligned within
windows of about its own length, so notices that repeat don't hide each other's
anchors.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices by which texts state their license.
TEMPLATES = {
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "reserved": "All rights reserved",
}
#: Names of licenses by their SPDX identifiers. Any of them, or the tag with the identifier, states the license.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License version 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL version 2", "GPL version 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL version 3", "GPL version 3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "LGPL version 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "LGPL version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "AGPL version 3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License version 2.0", "EPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["released under the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
} | {f"CC-{code}-{version}": [f"CC {code} {version}", f"Creative Commons {name} {version}"]
     for version in ("3.0", "4.0") for code, name in {
         "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
         "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
#: Words and versions that tell licenses apart. All those of a wording must be there, and no other may stand within a notice.
TELLING = set("mit apache gnu gpl lgpl agpl lesser affero mozilla mpl eclipse epl bsd clause isc unlicense cc cc0 zero creative "
              "sa nc nd sharealike noncommercial noderivatives 1 1.1 2 2.1 2.5 3 4".split())
MIN_COVERAGE = 0.8
#: So many words that no template has may stand within a notice.
MAX_STRANGE_WORDS = 4

_WORD = re.compile(r"\w+(?:\.\w+)*")


#: "v2", "2.0" and "2" are one version.
_VERSION = re.compile(r"v?(\d+(?:\.\d*[1-9])?)(?:\.0)*").fullmatch


def _word(word: str) -> str:
    """The form in which a word is compared. "MIT" is a license in capitals only, as "mit" is a common German word."""
    if word != "MIT" and word.lower() == "mit":
        return "with"
    word = word.lower().replace("licence", "license")
    version = _VERSION(word)
    return version[1] if version else word


def _words(text: str) -> list[tuple[str, int, int]]:
    return [(_word(m.group()), *m.span()) for m in _WORD.finditer(text)]


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first numbers, whose second numbers rise too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places (in a, in b) of words that the patience alignment matches, in rising order."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _longest_rising([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            found += anchors
            corners = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(corners, corners[1:]) if i + 1 < k and j + 1 < m]
    return sorted(found)


_WORDINGS = [*TEMPLATES.items(), *((name, text) for name, texts in NAMES.items()
                                  for text in (*texts, f"SPDX-License-Identifier: {name}"))]
#: By (license, number of the wording).
_TEMPLATE_WORDS = {(name, k): [w for w, _, _ in _words(text)] for k, (name, text) in enumerate(_WORDINGS)}
_TEMPLATE_COUNTS = {name: Counter(words) for name, words in _TEMPLATE_WORDS.items()}
_ALL_WORDS = {w for words in _TEMPLATE_WORDS.values() for w in words}
#: Template words that most English texts have; a search for notices starts from others where it can.
_FREQUENT = set("a above all an and any at by can for free general in is it later of or that the this to under use with "
                "without work you".split())


@cache
def marks(min_coverage: float) -> dict[tuple[str, int], tuple[int, dict[str, list[int]]]]:
    """Per template the least number of words to match, and words of which every such match has one, with their places.

    A telling word is always there ("mit" is left aside, as too many texts have it). Without one, if ``k`` words may be missing, one of any ``k + 1`` is there;
    the rarer ones are taken.
    """
    out = {}
    for name, words in _TEMPLATE_WORDS.items():
        least = next((n for n in range(1, len(words)) if n / len(words) >= min_coverage), len(words))
        rarest = sorted(range(len(words)), key=lambda i: (words[i] in _FREQUENT, -len(words[i]), i))
        places: dict[str, list[int]] = {}
        telling = [i for i in rarest if words[i] in TELLING and words[i].isalnum() and len(words[i]) > 1 and words[i] != "mit"]
        for i in telling[:1] or rarest[:len(words) - least + 1]:
            places.setdefault(words[i], []).append(i)
        out[name] = least, places
    return out


def _tells(part: list[str], matched: list[tuple[int, int]], name: tuple[str, int]) -> bool:
    """Whether the notice has all telling words of the template and no others."""
    here = [w for w in part[matched[0][0]:matched[-1][0] + 1] if w in TELLING]
    return here == [w for w in _TEMPLATE_WORDS[name] if w in TELLING]


def _matches(names: list[str], min_coverage: float) -> list[tuple[int, int, int, tuple[str, int]]]:
    """Alignments that cover enough of a template: (words matched, first, last, license), the best first.

    The whole of ``names`` is aligned only if no window around a mark has a match.
    """
    at: dict[str, list[int]] = {}
    for i, word in enumerate(names):
        at.setdefault(word, []).append(i)
    windows, whole = set(), set()
    for name, (_, places) in marks(min_coverage).items():
        n = len(_TEMPLATE_WORDS[name])
        for word in places.keys() & at.keys():
            whole.add((name, 0, len(names)))
            windows |= {(name, max(i - p - more, 0), min(i - p + n + more, len(names)))
                        for i in at[word] for p in places[word] for more in (0, n // 2)}
    for spans in (windows, whole):
        found = set()
        for name, a, b in spans:
            part, least = names[a:b], marks(min_coverage)[name][0]
            if (Counter(part) & _TEMPLATE_COUNTS[name]).total() >= least:
                matched = align(part, _TEMPLATE_WORDS[name])
                if len(matched) >= least and _tells(part, matched, name):
                    found.add((len(matched), a + matched[0][0], a + matched[-1][0], name))
        if found:
            return sorted(found, key=lambda x: (-x[0], x[2] - x[1], x[0] / -len(_TEMPLATE_WORDS[x[3]]), x))
    return []


def notices(text: str, min_coverage: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
    """Licenses stated in a text: (license, coverage, start, end), in code points.

    In each stretch of template words, the alignments that match the most words
    are stated, as far as they don't overlap; what is left of the stretch
    between them is searched again.
    """
    if {w.lower().replace("licence", "license") for w in set(_WORD.findall(text))}.isdisjoint(w for _, places in marks(min_coverage).values() for w in places):
        return []
    stretches: list[list[tuple[str, int, int]]] = []
    strange = MAX_STRANGE_WORDS + 1
    for word in _words(text):
        if word[0] not in _ALL_WORDS:
            strange += 1
            continue
        if strange > MAX_STRANGE_WORDS:
            stretches.append([])
        stretches[-1].append(word)
        strange = 0
    out = []
    while stretches:
        part = stretches.pop()
        taken, spans = bytearray(len(part)), []
        for n, first, last, name in _matches([w for w, _, _ in part], min_coverage):
            if not any(taken[first:last + 1]):
                taken[first:last + 1] = b"\1" * (last + 1 - first)
                spans.append((first, last))
                out.append((name[0], n / len(_TEMPLATE_WORDS[name]), part[first][1], part[last][2]))
        if spans:
            edges = [(-1, -1), *sorted(spans), (len(part), len(part))]
            stretches += [part[a + 1:b] for (_, a), (b, _) in zip(edges, edges[1:]) if a + 1 < b]
    return sorted(out, key=lambda x: x[2])


def scan(docs: DataFrame, min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id") -> DataFrame:
    """A row for each license notice of each whole text: (id, license, coverage, start, end).

    Texts without a notice, null and empty ones give no row.
    """
    names = [id_col, "license", "coverage", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for k, value in enumerate(batch.column(1)):
                found = notices((value.as_py() or b"").decode("utf-8", "replace"), min_coverage)
                at += [k] * len(found)
                rows += found
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
                names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, license string, coverage double, start bigint, end bigint")
