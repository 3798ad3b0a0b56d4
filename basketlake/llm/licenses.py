"""Finding licence texts and notices in documents.

Templates are winnowed: of the hashes of all their runs of ``GRAM`` letters and digits,
the smallest in each window of ``WINDOW`` is a fingerprint.  An inverted index leads from
fingerprints to places in templates.  A document is winnowed alike, so any passage of
``GRAM + WINDOW - 1`` characters that it shares with a template meets the index.  Each
meeting is then checked by aligning the template's words with those around it, in a band
around the diagonal, which gives the share of the template that is there and its span.
The phrases that tell a licence from its relatives must be there word for word.

A notice may name several licences.  Matches therefore exclude each other only where the
words that name the licence overlap, and other names that follow after "or" or "and" count too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlake.llm.batches import documents, text_steps

GRAM = 12
WINDOW = 4
#: Words that may be missing or added on the way through a template.
BAND = 8
#: Share of a template's words that must be there, in order.
MIN_COVERAGE = 0.8
MATCHES = ("doc_id bigint, license string, coverage double, matched_words int, "
           "start int, end int, passage string")

#: Names of licences in notices, by SPDX identifier, or by family where no version is named.
NAMES = {
    "MIT": ["MIT License"],
    "Apache": ["Apache License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0",
                "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0",
                "Eclipse Public License v2.0"],
    "CDDL-1.0": ["Common Development and Distribution License"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL 1.2"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "ODbL-1.0": ["Open Database License"],
    "MS-PL": ["Microsoft Public License"],
    "Unlicense": ["Unlicense"],
}
#: First lines of published licence texts.
TITLES = {
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.1": "GNU Free Documentation License Version 1.1, March 2000",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}
#: Words that may stand between the names of alternative licences, one of the first two at least.
BETWEEN = ("or", "and", "the", "a", "under", "either")
_GNU = {"GPL": ("General Public License", "123"), "AGPL": ("Affero General Public License", "3"),
        "LGPL": ("Lesser General Public License", ["2.1", "3"]),
        "GFDL": ("Free Documentation License", ["1.1", "1.2", "1.3"])}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met")
_BSD_2 = (": Redistributions of source code must retain the above copyright notice, this list of "
          "conditions and the following disclaimer. {Redistributions in binary form} must reproduce "
          "the above copyright notice, this list of conditions and the following disclaimer in the "
          "documentation and/or other materials provided with the distribution.")
_FREE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or "


def _notices() -> list[tuple[str, str]]:
    """Short notices of all named licences and versions, and their SPDX tags."""
    found = [(key, f"Released under the {{{name}}}.") for key, names in NAMES.items()
             for name in names]
    for key, (name, versions) in _GNU.items():
        found.append((key, f"Released under the {{GNU {name}}}."))
        for version in versions:
            own = f"{key}-{version if '.' in version else version + '.0'}"
            for full in (f"GNU {name}, version {version}", f"GNU {name} v{version}",
                         f"GNU {key} version {version}", f"GNU {key}v{version}",
                         f"{key}v{version}", f"{key} v{version}", f"{key} version {version}"):
                found += [(own, f"This work is licensed under the {{{full}}}."),
                          (f"{own}-or-later", f"This work is licensed under the {{{full} or later}}."),
                          (f"{own}-or-later", f"This work is licensed under the {{{full}}} or "
                                              "{any later version}.")]
            grant = ("This program is free software: you can redistribute it and/or modify it under "
                     f"the terms of the {{GNU {name}}} as published by the Free Software Foundation, ")
            found += [(own, f"{grant}{{version {version} of the License}}."),
                      (f"{own}-or-later", f"{grant}either {{version {version} of the License}}, or "
                                          "(at your option) {any later version}.")]
    for key, name in _CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            old = name.replace("NoDerivatives", "NoDerivs")
            found += [(f"CC-{key}-{version}", text) for text in dict.fromkeys((
                f"Licensed under {{CC {key} {version}}}.",
                f"Licensed under a {{Creative Commons {name} {version}}} License.",
                f"Licensed under a {{Creative Commons {old} {version}}} License."))]
    found += [("CC0-1.0", "Licensed under {CC0 1.0}."), ("CC0-1.0", "Released under {CC0 1.0 Universal}."),
              ("CC0-1.0", "Licensed under the {Creative Commons Zero} License.")]
    return found + [(key, f"{{SPDX-License-Identifier: {key}}}")
                    for key in dict.fromkeys(key for key, _ in found)]


#: Published licence notices and permission texts, by SPDX identifier.  Phrases in braces
#: must be in a match without a change.
TEMPLATES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_2),
    ("BSD-3-Clause", f"{_BSD}{_BSD_2} Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to {endorse or promote products} derived from this "
                     "software without specific prior written permission."),
    ("0BSD", f"{_FREE}without fee is hereby granted."),
    ("ISC", f"{_FREE}without fee is hereby granted, {{provided that the above copyright notice}} and "
            "this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, "
                "v. 2.0}."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Artistic-1.0", "The {Artistic License} Preamble The intent of this document is to state the "
                     "conditions under which a Package may be copied"),
    *[(key, f"{{{title}}}") for key, title in TITLES.items()],
    *_notices(),
]

_LOWER = bytes(range(256)).lower()
_DROPPED = bytes(c for c in range(128) if not chr(c).isalnum())


_WORD = re.compile(r"[^\W_]+")


def plain_bytes(text: str) -> np.ndarray:
    """The bytes of a text's words in lower case, as :func:`words_of` has them, joined."""
    if text.isascii():
        return np.frombuffer(text.encode().translate(_LOWER, _DROPPED), np.uint8)
    return np.frombuffer("".join([w.lower() for w in _WORD.findall(text)]).encode(), np.uint8)


def gram_hashes(plain: np.ndarray) -> np.ndarray:
    """A hash for each run of ``GRAM`` (12) bytes, built from runs of 1, 2, 4 and 8."""
    if len(plain) < GRAM:
        return np.empty(0, np.uint32)
    base, runs = 0x9E3779B1, {1: plain.astype(np.uint32)}
    power = {n: np.uint32(pow(base, n, 1 << 32)) for n in (1, 2, 4)}
    for n in (1, 2, 4):
        runs[2 * n] = runs[n][:-n] * power[n] + runs[n][n:]
    hashes = runs[8][:len(plain) - GRAM + 1] * power[4] + runs[4][8:]
    return hashes ^ hashes >> np.uint32(15)


def winnowed(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the places ``at`` hold the smallest hash of some window around them."""
    if len(hashes) < WINDOW:
        return np.ones(len(at), bool)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    starts = at[:, None] - np.arange(WINDOW)
    inside = (starts >= 0) & (starts < len(windows))
    least = windows[np.clip(starts, 0, len(windows) - 1)].min(axis=2)
    return ((least == hashes[at][:, None]) & inside).any(axis=1)


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words with their spans."""
    return [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(text)]


def spaced(words: list[str]) -> str:
    """Words with a space around each, so that a phrase in it is one of whole words."""
    return f" {' '.join(words)} "


def align(template: list[str], words: list[str], diagonal: int) -> tuple[int, int, int, int]:
    """The best local alignment of a template within ``BAND`` words of a diagonal.

    Returns its score, the number of matched words, and the first and last word it covers.
    A match scores 2; a changed, missing or added word costs 1.
    """
    best, before = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(0, diagonal + i - BAND), min(len(words), diagonal + i + BAND + 1)):
            score, matched, first, last = before.get(j - 1) or (0, 0, j, j)
            if word == words[j]:
                options = [(score + 2, matched + 1, first if matched else j, j)]
            else:
                options = [(score - 1, matched, first, last)]
            options += [(x[0] - 1, *x[1:]) for x in (before.get(j), row.get(j - 1)) if x]
            row[j] = max(options, key=lambda x: x[:2])
            if row[j][0] <= 0:
                del row[j]
            elif row[j][:2] > best[:2]:
                best = row[j]
        before = row
    return best


@dataclass
class Match:
    """A licence found in a text, with its span in words and that of its name, then in characters."""

    license: str
    coverage: float
    words: int
    first: int
    last: int
    name: tuple[int, int]
    score: int
    start: int = 0
    end: int = 0


class LicenseIndex:
    """An inverted index of the templates' fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = [(name, [w for w, _, _ in words_of(text)]) for name, text in templates]
        self.phrases = [[spaced([w for w, _, _ in words_of(x)]) for x in re.findall(r"{(.*?)}", text)]
                        for _, text in templates]
        # The names in short notices, and licence identifiers.
        self.names = {tuple(own[0].split()): name for (name, words), own in zip(
            self.templates, self.phrases) if len(own) == 1 and len(words) < len(own[0].split()) + 6}
        self.names |= {tuple(w for w, _, _ in words_of(name)): name for name, _ in templates}
        self.longest_name = max(map(len, self.names))
        rows = []
        for k, (_, text) in enumerate(templates):
            hashes = gram_hashes(plain_bytes(text))
            ends = np.cumsum([len(w.encode()) for w in self.templates[k][1]])
            rows += [(int(hashes[i]), k, int(np.searchsorted(ends, i, "right")))
                     for i in np.flatnonzero(winnowed(hashes, np.arange(len(hashes))))]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for value, k, word in rows:
            self.places.setdefault(value, []).append((k, word))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[[value & 0xFFFF for value in self.places]] = True

    def scan(self, text: str | None) -> list[Match]:
        """All licences in a text; of matches that name the same words, the one with the best score."""
        hashes = gram_hashes(plain_bytes(text or ""))
        met = np.flatnonzero(self.maybe[hashes & np.uint32(0xFFFF)])
        met = met[[int(h) in self.places for h in hashes[met]]] if len(met) else met
        if not len(met) or not len(met := met[winnowed(hashes, met)]):
            return []
        spans = words_of(text)
        words = [w for w, _, _ in spans]
        ends = np.cumsum([len(w.encode()) for w in words])
        found, tried = [], set()
        for i in met.tolist():
            here = int(np.searchsorted(ends, i, "right"))
            for k, word in self.places[int(hashes[i])]:
                diagonal = here - word
                if (k, diagonal) in tried:
                    continue
                tried.add((k, diagonal))
                name, template = self.templates[k]
                around = spaced(words[max(0, diagonal - BAND):max(0, diagonal + len(template) + BAND)])
                if not all(phrase in around for phrase in self.phrases[k]):
                    continue
                score, matched, first, last = align(template, words, diagonal)
                passage = spaced(words[first:last + 1])
                if matched >= MIN_COVERAGE * len(template) and all(
                        phrase in passage for phrase in self.phrases[k]):
                    found.append(Match(name, matched / len(template), matched, first, last,
                                       self.naming_words(k, passage, first, last), score))
        best: list[Match] = []
        for match in sorted(found, key=lambda m: (-m.score, m.first, m.license)):
            _insert(best, match)
        for match in list(best):
            while match := self.alternative(words, match):
                if not _insert(best, match):
                    break
        for before, match in zip(best, best[1:]):
            if match.first <= before.last:
                before.last, match.first = before.name[1], match.name[0]
        for match in best:
            match.start, match.end = spans[match.first][1], spans[match.last][2]
        return best

    def naming_words(self, k: int, passage: str, first: int, last: int) -> tuple[int, int]:
        """The first and last word of a passage's phrases of template ``k``, or of all of it."""
        found = [(first + passage.count(" ", 0, passage.index(x)), x.count(" ") - 2)
                 for x in self.phrases[k]]
        return (min(i for i, _ in found), max(i + n for i, n in found)) if found else (first, last)

    def alternative(self, words: list[str], match: Match) -> Match | None:
        """The licence that is named after another one and "or" or "and"."""
        start = at = match.name[1] + 1
        while at < min(len(words), start + 4) and words[at] in BETWEEN:
            at += 1
        if not set(words[start:at]).intersection(BETWEEN[:2]):
            return None
        for size in range(min(self.longest_name, len(words) - at), 0, -1):
            if name := self.names.get(tuple(words[at:at + size])):
                return Match(name, 1.0, size, at, at + size - 1, (at, at + size - 1), 2 * size)
        return None


def _insert(best: list[Match], match: Match) -> bool:
    """Add a match in order unless its name overlaps that of one already there."""
    at = bisect_right(best, match.name[0], key=lambda m: m.name[0])
    free = ((at == 0 or best[at - 1].name[1] < match.name[0])
            and (at == len(best) or best[at].name[0] > match.name[1]))
    if free:
        best.insert(at, match)
    return free


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every licence text or notice in the documents, one row for each passage.

    ``coverage`` is the share of the template's words found in order; ``start`` and ``end``
    are the passage's span in characters.  Null, empty and licence-free texts give no rows.
    Only ``doc_id`` and ``text`` are read; other columns are not kept.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates or TEMPLATES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            rows = [(doc, m.license, m.coverage, m.words, m.start, m.end, text[m.start:m.end])
                    for doc, text in zip(batch.column(0).to_pylist(), texts)
                    for m in index.value.scan(text)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32(),
                        pa.string()))],
                    ["doc_id", "license", "coverage", "matched_words", "start", "end", "passage"])

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, MATCHES)


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences in all documents of a folder."""
    return scan_licenses(documents(spark, folder))
