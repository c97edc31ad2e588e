"""Licence notices in documents, found by how well a licence text helps to compress them.

A document is read as one run of words, so that a notice is found wherever its
line breaks and comment marks are.  Passages that hold most words of a template
in its order are compressed on their own and with the template as a raw
Zstandard dictionary.  Of overlapping passages the one that saves most stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import ship_package

# Short public notices and opening clauses, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Released under CC0 1.0 Universal, dedicated to the public domain."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
}
# Words one of which every template holds.
MENTIONS = r"(?i)licen[sc]e|rights|permission|permitted|redistribut|public\W+domain"
MOST_MISSING = 0.25
BLOCK_WORDS = 50_000  # words looked at together
CONTEXT = 500  # characters of a line shown on each side of a notice

# Words that tell one licence from another.
NAMES = {"mit", "apache", "gnu", "lesser", "affero", "bsd", "cc", "by", "mozilla", "public", "noncommercial", "sharealike", "attribution", "universal"}

# A line break and the comment marks after it.
_BREAK = "[\n\v\f\r\x85\u2028\u2029][\\s*/#;%!>|-]*"
_SPACE = re.compile(rf"\s*{_BREAK}|\s+")
# A word can go on after a hyphen at the end of a line.
_WORD = re.compile(rf"\w+(?:(?:\.|-(?:[ \t]*{_BREAK})?)\w+)*")
_HYPHEN = re.compile(r"-\W+")
_MENTIONS = re.compile(MENTIONS)
_LINE_END = re.compile("\r\n|[\n\v\f\r\x85\u2028\u2029]")
_SCHEMA = "doc_id long, line_number int, line string, license string, saved double, missing string, added string, exact boolean"


class Template:
    """A licence's wording, and how far a passage may be from it."""

    def __init__(self, name: str, text: str):
        import zstandard

        self.name = name
        self.words = [w.lower() for w in _WORD.findall(text)]
        self.most = int(MOST_MISSING * len(self.words))
        dictionary = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False)


@lru_cache(maxsize=1)
def _templates() -> tuple[list[Template], dict[str, int], np.ndarray]:
    """All templates, a number for each of their words, and which template (row) has which word (column 0: none)."""
    templates = [Template(name, text) for name, texts in TEMPLATES.items() for text in texts]
    numbers = {w: i for i, w in enumerate(sorted({w for t in templates for w in t.words}), 1)}
    has = np.zeros((len(templates), len(numbers) + 1), bool)
    for row, template in zip(has, templates):
        row[[numbers[w] for w in template.words]] = True
    return templates, numbers, has


def compare_wording(have: list[str], want: list[str]) -> tuple[list[str], list[str]]:
    """The fewest words that are missing from and added to ``want`` in ``have``."""
    common = [[0] * (len(want) + 1) for _ in range(len(have) + 1)]
    for i in range(len(have) - 1, -1, -1):
        for j in range(len(want) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if have[i] == want[j] else max(common[i + 1][j], common[i][j + 1])
    missing, added, i, j = [], [], 0, 0
    while i < len(have) and j < len(want):
        if have[i] == want[j]:
            i, j = i + 1, j + 1
        elif common[i + 1][j] >= common[i][j + 1]:
            added.append(have[i])
            i += 1
        else:
            missing.append(want[j])
            j += 1
    return missing + want[j:], added + have[i:]


def nearest_passages(have: list[str], want: list[str], most: int) -> list[tuple[int, int]]:
    """Start and end of all separate passages of ``have`` in which at most ``most`` words differ from ``want``."""
    size = len(want)
    # For each beginning of the template: differing words, and minus the start, of the best passage that ends here.
    before = [(i, 0) for i in range(size + 1)]
    ends = []
    for end, word in enumerate(have, 1):
        row = [(0, -end)]
        for i, wanted in enumerate(want):
            n, start = min(before[i + 1], row[i])
            best = (n + 1, start)
            row.append(min(best, before[i]) if word == wanted else best)
        before = row
        if row[size][0] <= most:
            ends.append((row[size][0], end + row[size][1], -row[size][1], end))
    found = []
    for _, _, start, end in sorted(ends):
        if all(end <= a or start >= b for a, b in found):
            found.append((start, end))
    return found


def _near(member: np.ndarray, template: Template) -> Iterator[tuple[int, int]]:
    """Stretches that hold enough of the template's words close together; no other can have a passage."""
    span = min(len(template.words) + template.most, len(member))
    total = np.concatenate([[0], np.cumsum(member)])
    starts = np.flatnonzero(total[span:] - total[:-span] >= len(template.words) - template.most)
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > span) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(starts)]):
            yield int(starts[lo]), int(starts[hi - 1]) + span


def _candidates(text: str) -> Iterator[tuple[int, int, Template, list[str]]]:
    """Start, end and words of the passages near to a template.  Those between two blocks can come twice."""
    templates, numbers, has = _templates()
    overlap = 2 * max(len(t.words) + t.most for t in templates)
    matches, block = _WORD.finditer(text), []
    while more := list(islice(matches, BLOCK_WORDS)):
        block = block[-overlap:] + more
        have = [_HYPHEN.sub("-", m.group().lower()) for m in block]
        ids = np.fromiter((numbers.get(w, 0) for w in have), np.int64, len(have))
        for template, row in zip(templates, has):
            for lo, hi in _near(row[ids], template):
                for start, end in nearest_passages(have[lo:hi], template.words, template.most):
                    yield block[lo + start].start(), block[lo + end - 1].end(), template, have[lo + start : lo + end]


def find_notices(text: str) -> list[tuple[int, str, str, float, str, str, bool]]:
    """Line number, line, licence, share of bytes saved, missing and added words, and exactness of all notices."""
    import zstandard

    alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
    ranked = []
    for start, end, template, have in _candidates(text):
        missing, added = compare_wording(have, template.words)
        if any(any(c.isdigit() for c in w) or "-" in w or w in NAMES for w in missing) or not _MENTIONS.search(text, start, end):
            continue
        data = _SPACE.sub(" ", text[start:end]).lower().encode()
        size = len(alone.compress(data))
        saved = size - len(template.packer.compress(data))
        ranked.append((-saved, len(missing) + len(added), start, end, template.name, saved / size, " ".join(missing), " ".join(added)))
    if not ranked:
        return []
    breaks = [m.span() for m in _LINE_END.finditer(text)]
    firsts, lasts = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(text)]
    taken, notices = [], []
    for _, differing, start, end, *found in sorted(ranked):
        at = bisect_right(taken, (start, end))
        if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
            continue
        taken.insert(at, (start, end))
        first, last = bisect_right(firsts, start) - 1, bisect_right(firsts, end - 1) - 1
        line = text[max(firsts[first], start - CONTEXT) : min(lasts[last], end + CONTEXT)]
        notices.append((first, line, *found, not differing))
    return sorted(notices)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.float64(), pa.string(), pa.string(), pa.bool_()]
    for batch in batches:
        rows = [(doc_id.as_py(), *found) for doc_id, text in zip(*batch.columns, strict=True) for found in find_notices(text.as_py())]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in _SCHEMA.split(", ")])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of all documents, one row each, also within long lines and over several lines.

    ``line_number`` is the line on which the notice starts; ``line`` holds its
    lines, of long ones the part around the notice.  ``saved`` is the share of
    bytes that the licence's text saves when the notice is compressed;
    ``missing`` and ``added`` are the words that differ from the standard
    wording.  At most a quarter of the words may differ, and none that tell
    licences or versions apart.  Null and empty texts have no notices.
    """
    ship_package(docs.sparkSession)
    mentioning = docs.filter(F.col("text").rlike(MENTIONS))
    return mentioning.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, _SCHEMA)
