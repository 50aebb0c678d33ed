"""Find license notices in documents.

Overlapping windows of a text are looked up by MinHash among the templates:
each window and each template has ``BANDS`` single-row bands. Templates are
sorted into sizes that double, and a window of a size holds any template of
that size whole, so both share at least a quarter of their shingles and miss
each other in all bands with a chance under 0.02 %. Exact containment of the
template's five-word shingles then decides, together with the words that set
a license apart from its relatives: those must be there. Where the wording of
one license is part of another's, only the longer notice is reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskbook.llm.wordhash import ALPHANUMERIC, hashed_words, joined, text_blocks

WORDS = 5
BANDS = 32
CONTAINED = 0.8
LEADING_BITS = 13
_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
               "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")
_BSD_2 = (f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products "
            "derived from this software without specific prior written permission.")
_BSD_CLAUSES = [
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_ENDORSE}"),
    ("BSD-4-Clause", f"{_BSD_2} 3. All {{advertising materials}} mentioning features or use of this software must display the following "
                     f"acknowledgement: This product includes software developed by the organization. 4. {_ENDORSE}"),
]
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "

#: SPDX names and the wording of their notices. Of words in braces, at least one shingle that holds them all must be found.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version {2.0}"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _PERMISSION),
    ("MIT-0", f"{_PERMISSION}, and to permit persons to whom the Software is furnished to {{do so. THE SOFTWARE}} IS PROVIDED"),
    ("LicenseRef-BSD", _BSD),  # the sentence that all BSD licenses share, without their conditions
    *_BSD_CLAUSES, *((name, re.sub(r" \d\.", " *", text)) for name, text in _BSD_CLAUSES),  # numbered or not
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, {v. 2.0}."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version {1.1}"),
    ("ISC", f"{_ANY_PURPOSE}granted, {{provided that}} the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ANY_PURPOSE}{{granted. THE SOFTWARE}} IS PROVIDED \"AS IS\""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("OFL-1.1", "under the SIL Open Font License, Version 1.1"),
    ("Artistic-2.0", "under the Artistic License 2.0"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    *((f"EPL-{v}", f"Eclipse Public License{form}{v}") for v in ("1.0", "2.0") for form in (" ", " v", " v. ", ", Version ")),
]
for _spdx, _kind, _version in (("GPL-2.0", "GNU General", "2"), ("GPL-3.0", "GNU General", "3"), ("LGPL-2.0", "GNU Library General", "2"),
                               ("LGPL-2.1", "GNU Lesser General", "2.1"), ("LGPL-3.0", "GNU Lesser General", "3"),
                               ("AGPL-3.0", "GNU Affero General", "3")):
    _free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    _by = "as published by the Free Software Foundation"
    TEMPLATES += [
        (f"{_spdx}-or-later", f"{_free} {{{_kind}}} Public License {_by}, either {{version {_version} of}} the License, or (at your "
                              "option) any {later} version."),
        (f"{_spdx}-only", f"{_free} {{{_kind}}} Public License as published by the Free Software {{Foundation, version {_version} of}} "
                          "the License."),
        (f"{_spdx}-only", f"{_free} {{{_kind}}} Public License {{version {_version} as}} published by the Free Software Foundation"),
        (f"{_spdx}-only", f"under the {_kind} Public License, {{version {_version}}}"),
        (f"{_spdx}-only", f"terms of the {_kind} Public License, {{version {_version}}}"),
        *((f"{_spdx}-or-later", f"{start} the {_kind} Public License, version {{{_version} {more}}}")
          for start in ("under", "terms of") for more in ("or later", "or any later", "or at your")),
    ]
for _kind, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES += [(f"CC-{_kind}-{_version}", text) for text in (
            f"Licensed under CC {_kind} {_version}", f"Creative Commons {_name} {_version}",
            f"creativecommons.org/licenses/{_kind}/{_version}")]


def _leading(values: np.ndarray) -> np.ndarray:
    """Leading bits after another multiplication: least values crowd at the low end."""
    return (values * _FACTORS[0]) >> np.uint64(64 - LEADING_BITS)


def _shingles(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return joined(hashed_words(data, np.array([0, len(data)]), ALPHANUMERIC)[0], WORDS)


def _marked(text: str) -> list[np.ndarray]:
    """For each part in braces, the shingles that hold all of its words."""
    count = lambda part: len(re.findall(r"[^\W_]+", part))
    runs, found = _shingles(text), []
    for mark in re.finditer(r"\{(.*?)\}", text):
        first, n = count(text[:mark.start()]), count(mark[1])
        found.append(runs[max(first + n - WORDS, 0):first + 1])
    return found


class TemplateIndex:
    """Templates by size, with their shingles and their band values."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.sets = [np.unique(_shingles(text)) for _, text in templates]
        self.marks = [_marked(text) for _, text in templates]
        for (_, text), shingles in zip(templates, self.sets, strict=True):
            if not len(shingles):
                raise ValueError(f"a template needs {WORDS} words: {text!r}")
        sizes: dict[int, list[int]] = defaultdict(list)
        for i, s in enumerate(self.sets):
            sizes[1 << (len(s) - 1).bit_length()].append(i)
        #: By size and band: which leading bits occur, the sorted band values, and their templates.
        self.by_size = {size: [self._band(np.array(members), f) for f in _FACTORS] for size, members in sizes.items()}

    def _band(self, members: np.ndarray, factor: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.array([(self.sets[t] * factor).min() for t in members], np.uint64)
        order, bits = np.argsort(values), np.zeros(1 << LEADING_BITS, bool)
        bits[_leading(values)] = True
        return bits, values[order], members[order]

    def find(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``(text, template, first shingle, last shingle, share found)`` of every notice that is no part of a longer one."""
        found: dict[int, list[tuple[int, np.ndarray, float]]] = defaultdict(list)
        for text, t, at, share in self._contained(shingles, bounds):
            found[text].append((t, at, share))
        for text, notices in found.items():
            taken: dict[str, set[int]] = defaultdict(set)  # places of longer notices, by license
            for t, at, share in sorted(notices, key=lambda n: -len(self.sets[n[0]])):
                own = at[np.isin(shingles[at], np.concatenate(self.marks[t]))] if self.marks[t] else at
                others = set().union(*(places for name, places in taken.items() if name != self.names[t]))
                if not others.issuperset(own.tolist()):
                    taken[self.names[t]].update(at.tolist())
                    yield text, t, int(at[0] - bounds[text]), int(at[-1] - bounds[text]), share

    def _contained(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, float]]:
        """``(text, template, places of its shingles, share found)`` of every template that a window holds.

        ``bounds`` says where each text's shingles begin; a last entry closes them.
        """
        mixed = [shingles * f for f in _FACTORS]
        for size, bands in self.by_size.items():
            lengths = np.diff(bounds)
            parts = -(-lengths // size)
            text = np.repeat(np.arange(len(lengths)), parts)
            start = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
            if not len(start):
                continue
            stop = np.minimum(start + 2 * size, bounds[text + 1])
            joins = np.append(text[1:] == text[:-1], False)  # a window is a part and the next one
            met = defaultdict(set)
            for h, (bits, values, members) in zip(mixed, bands, strict=True):
                least = np.minimum.reduceat(h, start)
                window = np.where(joins, np.minimum(least, np.append(least[1:], least[-1])), least)
                some = np.flatnonzero(bits[_leading(window)])
                low, high = (np.searchsorted(values, window[some], side) for side in ("left", "right"))
                for i in np.flatnonzero(low < high):
                    for t in members[low[i]:high[i]]:
                        met[int(t)].add(int(some[i]))
            for t, windows in met.items():
                for w in sorted(windows):
                    at = np.flatnonzero(np.isin(shingles[start[w]:stop[w]], self.sets[t])) + start[w]
                    share = len(np.unique(shingles[at])) / len(self.sets[t])
                    if share >= CONTAINED and all(np.isin(mark, shingles[at]).any() for mark in self.marks[t]):
                        yield int(text[w]), t, at, share


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per notice: ``doc_id, license, first_word, last_word, contained``.

    Words are runs of letters and digits, counted from 0. Notices of one
    license that overlap or lie within one window are one row. Texts that are null, empty or without a
    notice give no row; rows that repeat are each searched.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))  # a few notices

    def search(batches):
        for batch in batches:
            ids, rows = batch["doc_id"].to_pylist(), []
            for start, data, offsets in text_blocks(batch["text"]):
                words, bounds = hashed_words(data, offsets, ALPHANUMERIC)
                runs = joined(words, WORDS)
                ends = np.maximum(bounds[1:] - WORDS + 1, bounds[:-1])
                own = np.concatenate([np.arange(a, b) for a, b in zip(bounds[:-1], ends, strict=True)]).astype(int)
                places = np.concatenate([[0], np.cumsum(ends - bounds[:-1])])
                found = sorted((text, index.value.names[t], first, last + WORDS - 1, share)
                               for text, t, first, last, share in index.value.find(runs[own], places))
                for text, name, first, last, share in found:
                    if rows and rows[-1][:2] == [start + text, name] and first <= rows[-1][3]:
                        rows[-1][3:] = [max(last, rows[-1][3]), max(share, rows[-1][4])]
                    else:
                        rows.append([start + text, name, first, last, share])
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[r] for r in columns[0]], pa.int64()), pa.array(columns[1], pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns[2:4]), pa.array(columns[4], pa.float64())],
                ["doc_id", "license", "first_word", "last_word", "contained"])

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        search, "doc_id long, license string, first_word long, last_word long, contained double")
