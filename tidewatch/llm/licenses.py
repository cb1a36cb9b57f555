"""Find license notices in documents by patience alignment.

Words that occur once in a stretch of text and once in a notice are anchors.
The longest run of anchors in the same order in both is fixed, and the gaps
between are aligned in the same way. The share of the notice's words that get a
partner is its coverage. The words that tell one license from another must stand
in the text as they are, one after the other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import ship_package

_GNU = {"GPL-2.0": ("General", "2", "June 1991"), "GPL-3.0": ("General", "3", "29 June 2007"),
        "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
        "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_BSD = "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
          "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
          "in the documentation and/or other materials provided with the distribution.")
#: Notices as their licenses word them, by SPDX identifier, and how the long license texts begin.
#: Braces hold the words that tell the license. The first sentence of the BSD licenses alone does not tell which one it is.
NOTICES = {
    "Apache-2.0": ["Licensed under the {Apache License, Version 2.0}", "{Apache License Version 2.0}, January 2004"],
    "MIT": ["Released under the {MIT} License",
            "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD_2],
    "BSD-3-Clause": [_BSD_2 + " 3. Neither the name of the copyright holder nor the names of its contributors {may be used to endorse or promote products} "
                     "derived from this software without specific prior written permission."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "{provided that the above copyright notice} and this permission notice appear in all copies"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, {including commercial applications}, and to alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software {released into the public domain}"],
    "CC0-1.0": ["Licensed under {CC0 1.0}", "Creative Commons Legal Code {CC0 1.0 Universal}",
                "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
                "Licensed under the {Mozilla Public License, version 2.0}", "{Mozilla Public License Version 2.0} 1. Definitions"],
    "EPL-2.0": ["made available under the terms of the {Eclipse Public License 2.0}", "{Eclipse Public License - v 2.0} THE ACCOMPANYING PROGRAM"],
    **{k: [f"This work is licensed under the {{GNU {name} Public License, version {version}}}",
           f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name} Public License}} "
           f"as published by the Free Software Foundation, either {{version {version}}} of the License",
           f"{{GNU {name} Public License Version {version}}}, {date}"] for k, (name, version, date) in _GNU.items()},
    **{f"CC-{k}-4.0": [f"Licensed under {{CC {k} 4.0}}", f"licensed under a {{Creative Commons {name} 4.0 International}} License",
                       f"{{Creative Commons {name} 4.0 International}} Public License"] for k, name in _CREATIVE_COMMONS.items()},
}
LEAST_COVERAGE = 0.8
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def _longest_rise(values: list[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence."""
    ends, at, before = [], [], [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(ends, v)
        before[i] = at[k - 1] if k else -1
        ends[k:k + 1], at[k:k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in text, in notice) of equal words, rising in both."""
    pairs, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and text[a0] == notice[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and text[a1 - 1] == notice[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        ours, theirs = Counter(text[a0:a1]), Counter(notice[b0:b1])
        place = {w: i for i, w in enumerate(notice[b0:b1], b0) if theirs[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a0:a1], a0) if w in place and ours[w] == 1]
        fixed = [anchors[i] for i in _longest_rise([b for _, b in anchors])]
        pairs += fixed
        if fixed:
            todo += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip([(a0 - 1, b0 - 1), *fixed], [*fixed, (a1, b1)])]
    return sorted(pairs)


class _Notice:
    def __init__(self, license_id: str, text: str):
        self.license_id, self.words, self.telling = license_id, [], []
        for i, part in enumerate(re.split("[{}]", text.lower())):
            words = _WORD.findall(part)
            if i % 2:
                self.telling.append(range(len(self.words), len(self.words) + len(words)))
            self.words += words
        # A notice is looked for around a telling word, or else around its rarest words: one more than may be missing.
        rarest = lambda words: sorted(set(words), key=lambda w: (w in _COMMON, -len(w), w))
        self.signs = (rarest(self.words[i] for t in self.telling for i in t)[:1]
                      or rarest(self.words)[:int(len(self.words) * (1 - LEAST_COVERAGE) + 1e-9) + 1])

    def told_by(self, pairs: list[tuple[int, int]]) -> bool:
        """Whether each run of telling words has partners, one after the other."""
        at = {b: a for a, b in pairs}
        return all(at.get(b) is not None and at[b] - b == at.get(t[0], -1) - t[0] for t in self.telling for b in t)


_COMMON = frozenset("licensed license released permission version this work program under the general public".split())


def find_notices(text: str, notices: list[_Notice]) -> list[tuple[str, float, int, int]]:
    """License, coverage, start and end (characters) of each notice in a text, without overlaps."""
    low = text.lower()
    if not any(s in low for n in notices for s in n.signs):
        return []
    spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    places: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        places.setdefault(w, []).append(i)
    found = []
    for n in notices:
        seen = -1
        for i, offset in sorted({(i, n.words.index(s)) for s in n.signs for i in places.get(s, [])}):
            start, slack = max(0, i - offset), len(n.words) // 4
            if start <= seen:
                continue
            left = max(0, start - slack)
            pairs = align(words[left:start + len(n.words) + slack], n.words)
            if len(pairs) >= LEAST_COVERAGE * len(n.words) and n.told_by(pairs):
                first, last = left + pairs[0][0], left + pairs[-1][0]
                found.append((len(pairs) / len(n.words), len(pairs), first, last, n.license_id))
                seen = last
    out: list[tuple[str, float, int, int]] = []
    taken: set[int] = set()
    for coverage, _, first, last, license_id in sorted(found, key=lambda x: (-x[1], -x[0], x[2:])):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            out.append((license_id, coverage, spans[first][0], spans[last][1]))
    return sorted(out, key=lambda x: x[2])


def _notice_batches(notices: dict[str, list[str]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [_Notice(k, t) for k, texts in notices.items() for t in texts]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [(i, *f) for i, t in enumerate(part.column(1).to_pylist()) if t for f in find_notices(t, known)]
                if rows:
                    r, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(r)), *map(pa.array, columns)],
                                                     names=["doc_id", "license", "coverage", "start_char", "end_char"])
    return run


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per license notice in a document, with its coverage and place in characters.

    A notice counts from ``LEAST_COVERAGE``, if the words in its braces stand in the
    text unchanged; of overlapping ones the longest stays. Letter case and punctuation are ignored. Null and empty texts have
    none. Rows with null or repeated ids are treated like any other; other
    columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _notice_batches(notices or NOTICES), "doc_id long, license string, coverage double, start_char long, end_char long")
