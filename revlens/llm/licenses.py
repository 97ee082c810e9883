"""Finding licence notices by the Dice coefficient of word bigrams.

Texts are normalised (lower case, letters and digits only) and compared with
normalised licence templates: 2 x shared bigrams / (bigrams of both). A notice
may stand anywhere, also amid other words of a line, so the passages compared
are all runs of words. The best run for a template begins and ends with bigrams
of the template, and its first one does not come again in it; only such runs are
tried, so the work grows with the length of the text.

Notices of related licences differ in a few words only. Where several templates
match one place, those whose licence and version the place names come first. Short
notices are mostly plain English ("released under the ..."), so they count only if
the passage holds all their other words, and a licence's bare name counts only where
it is a line of its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: GNU licences by SPDX identifier: name and version.
_GNU = {
    "GPL-1.0-or-later": ("GNU General Public License", ""),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices(name: str, version: str) -> list[str]:
    stated = f", version {version}" if version else ""
    either = f", either version {version} of the License, or (at your option) any later version" if version else ""
    return [f"This work is licensed under the {name}{stated}."] + [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation{either}." for work in ("program", "library")]


_REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met:")
_BSD_CONDITIONS = (" 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
                   "notice, this list of conditions and the following disclaimer in the documentation and/or other "
                   "materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")

_ECLIPSE = ("This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License")

#: Notices by which works state their licence, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0.",
                   "Released under the Apache 2.0 license.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public "
                  "domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
                  "either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, "
                  "and by any means."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": [_ECLIPSE + " v1.0"],
    "EPL-2.0": [_ECLIPSE + " v. 2.0", _ECLIPSE + " 2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _REDISTRIBUTION + _BSD_CONDITIONS],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", _REDISTRIBUTION,
                     _REDISTRIBUTION + _BSD_CONDITIONS + _BSD_NAMES],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0."],
    "Proprietary": ["All rights reserved."],
} | {key: _gnu_notices(*gnu) for key, gnu in _GNU.items()} | {
    f"CC-{short}-{version}": [f"Licensed under CC {short} {version}.",
                              f"This work is licensed under a Creative Commons {name} {version} {scope} License."]
    for short, name in _CREATIVE_COMMONS.items() for version, scope in _CC_VERSIONS.items()} | {
    f"CC-{short}": [f"Licensed under CC {short}."] for short in _CREATIVE_COMMONS}
#: Names that stand above a licence text or in a heading.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License"], "Unlicense": ["The Unlicense"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"], "MPL-2.0": ["Mozilla Public License 2.0",
                                                                                     "Mozilla Public License Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License - v 2.0"]}
#: Notices of fewer word pairs than this must be matched in all but their plain words.
_SHORT = 9
_PLAIN = frozenset("a and available file is licensed license of program released subject terms the this to under version work".split())


def _naming(name: str, version: str) -> re.Pattern:
    """Finds the licence ``name`` and, after it, ``version`` in normalised words."""
    number = version.replace(".", " ")
    # A whole version may end in 0; another number after it would make it a different one.
    after = rf"\b.*\bv(?:ersion |er |)? ?{number}(?: 0)?\b(?! \d)" if version else r"\b(?!.*\bv(?:ersion)? ?\d)"
    return re.compile(name.lower() + after)


#: How a place names a licence whose notices resemble those of others.
NAMED = {key: _naming(*gnu) for key, gnu in _GNU.items()} | {
    "BSD-3-Clause": re.compile("bsd 3 clause|neither the name"), "BSD-2-Clause": re.compile("bsd 2 clause")}
#: Words after a passage that may still hold the version.
_VERSION_WORDS = 4

#: States no licence to use the work, so any licence found beside it comes first.
RESERVED = "Proprietary"

_WORD = re.compile(r"[^\W_]+")


def _bigrams(text: str) -> list[tuple[str, str]]:
    """The pairs of neighbouring words of the normalised ``text``, in order."""
    words = " ".join(_WORD.findall(text)).lower().split(" ")
    return list(zip(words, words[1:]))


def _telling_words(pairs: frozenset) -> frozenset:
    """The words that a passage must hold to match a short notice; none for long notices."""
    return frozenset(word for pair in pairs for word in pair) - _PLAIN if len(pairs) < _SHORT else frozenset()


class LicenseMatcher:
    """Finds the runs of words that reach ``threshold`` with a template.

    Every licence of ``templates`` is also found by its SPDX tag.
    """

    def __init__(self, templates: Mapping[str, list[str]] = TEMPLATES, threshold: float = 0.8,
                 headings: Mapping[str, list[str]] = HEADINGS):
        self.threshold = threshold
        notices = [(name, text, False) for name, texts in templates.items() for text in texts]
        notices += [(name, f"SPDX-License-Identifier: {name}", False) for name in templates if name != RESERVED]
        notices += [(name, text, True) for name, texts in headings.items() if name in templates for text in texts]
        self._templates = [(name, frozenset(_bigrams(text)), heading) for name, text, heading in notices]
        self._having = defaultdict(list)
        for at, (_, wanted, _) in enumerate(self._templates):
            for pair in wanted:
                self._having[pair].append(at)

    def _runs(self, pairs: list[tuple[str, str]], wanted: frozenset) -> Iterator[tuple[int, float, int, int]]:
        """(shared bigrams, coefficient, first, last) of the best run from each bigram of a template."""
        telling = _telling_words(wanted)
        foreign_most = 2 * len(wanted) * (1 - self.threshold) / self.threshold + 1e-9
        for first, pair in enumerate(pairs):
            if pair not in wanted:
                continue
            seen, shared, best = set(), 0, (0, 0.0, 0, 0)
            for last in range(first, len(pairs)):
                if (other := pairs[last]) in seen:
                    if other == pair:
                        break
                    continue
                seen.add(other)
                if other in wanted:
                    shared += 1
                    dice = 2 * shared / (len(seen) + len(wanted))
                    if dice > best[1]:
                        best = shared, dice, first, last
                elif len(seen) - shared > foreign_most:
                    break
            if best[1] >= self.threshold and telling <= {w for pair in pairs[best[2]:best[3] + 1] for w in pair}:
                yield best

    def scan(self, text: str | None) -> list[tuple[str, float, str]]:
        """(licence, coefficient, passage) for the best passage of every licence in the whole ``text``.

        Where passages of several licences overlap, one whose licence is named there counts, and of
        several the one that shares most with its template.
        """
        pairs = _bigrams(text or "")
        common = Counter(at for pair in self._having.keys() & set(pairs) for at in self._having[pair])
        least = self.threshold / (2 - self.threshold)
        spans: list[tuple[int, int]] = []

        def alone(first: int, last: int) -> bool:
            """Whether the words of a run are all there is on their line."""
            if not spans:
                spans.extend(word.span() for word in _WORD.finditer(text))
            before = spans[first - 1][1] if first else 0
            after = spans[last + 2][0] if last + 2 < len(spans) else len(text)
            return (not first or "\n" in text[before:spans[first][0]]) and (
                last + 2 >= len(spans) or "\n" in text[spans[last + 1][1]:after]) and (
                "\n" not in text[spans[first][0]:spans[last + 1][1]])

        runs = [(*run, name) for at, n in common.items() for name, wanted, heading in [self._templates[at]]
                if n >= least * len(wanted) - 1e-9 for run in self._runs(pairs, wanted)
                if not heading or run[1] == 1 and alone(*run[2:4])]
        if not runs:
            return []
        words = [pairs[0][0], *(pair[1] for pair in pairs)]

        def named(run: tuple) -> bool:
            pattern = NAMED.get(run[4])
            return bool(pattern and pattern.search(" ".join(words[run[2]:run[3] + 2 + _VERSION_WORDS])))

        owner: list[str | None] = [None] * (len(pairs) + 1)
        best: dict[str, tuple[float, int, int]] = {}
        for _, dice, first, last, name in sorted(runs, key=lambda r: (not named(r), -r[0], -r[1], r[4], r[2])):
            if set(owner[first:last + 2]) <= {None, name}:
                owner[first:last + 2] = [name] * (last + 2 - first)
                if dice > best.get(name, (0.0,))[0]:
                    best[name] = dice, first, last + 1
        spans = spans or [word.span() for word in _WORD.finditer(text)]
        return [(name, dice, text[spans[a][0]:spans[b][1]]) for name, (dice, a, b) in sorted(best.items())]


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES,
                  threshold: float = 0.8) -> DataFrame:
    """Every licence that ``docs`` (doc_id, text) state.

    Returns one row per document: doc_id, license (that of the highest
    coefficient, reserved rights only if there is no other; null if none), dice
    (its coefficient, 0 if none) and licenses, an array of all found with their
    coefficient and passage. Licences with equal coefficients come by name. Null and empty
    texts state none; texts of any length are read whole. Null and repeated ids are kept,
    other columns are ignored, and an empty table gives no rows.
    """
    found = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("passage", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, threshold)
        for batch in batches:
            rows = [[{"license": n, "dice": d, "passage": p} for n, d, p in matcher.scan(text.as_py())]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, found)], names=["doc_id", "licenses"])

    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, licenses array<struct<license: string, dice: double, passage: string>>")
    granted = F.filter("licenses", lambda x: x["license"] != RESERVED)
    top = F.reduce(F.when(F.size(granted) > 0, granted).otherwise(F.col("licenses")),
                   F.struct(F.lit(None).cast("string").alias("license"), F.lit(0.0).alias("dice")),
                   lambda best, x: F.when(x["dice"] > best["dice"], F.struct(x["license"].alias("license"),
                                                                             x["dice"].alias("dice"))).otherwise(best))
    return scanned.select("doc_id", top["license"].alias("license"), top["dice"].alias("dice"), "licenses")
