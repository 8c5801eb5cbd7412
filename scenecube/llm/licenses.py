"""Licence notices in documents: MinHash finds the places, shingles confirm them.

A notice of ``t`` five-word shingles is looked for in overlapping windows of ``2c`` shingles, ``c``
being the next power of two; windows begin every ``c`` shingles, so one of them holds
the whole notice. Each of 64 hashes is a band of its own: a window and a notice
meet when any minimum agrees. Their similarity is above 1/4 for an exact copy, which
is missed with a probability of 1e-8, and above 0.17 for a copy with three quarters
of the shingles (5e-6). Where they meet, the notice's shingles are counted exactly.
A notice of up to five words is a single shingle of its own length, which is looked up directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scenecube.llm import words as W

SHINGLE = 5
HASHES = 64
LEAST_CONTAINED = 0.75
_FILTER_BITS = 16

#: What stands before the name of a licence.
_LEADS = ("Licensed under", "Released under", "Distributed under", "under")

#: Names that also mean an institution: they need more than "under" before them.
_AMBIGUOUS = {"MIT", "the MIT"}

#: Names of licences as they follow "under", by SPDX name; a name without a version stands for any.
_NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "the MIT", "an MIT license", "MIT"],
    "MIT-0": ["the MIT-0", "MIT-0", "the MIT No Attribution License"],
    "ISC": ["the ISC License", "the ISC", "an ISC license", "ISC"],
    "Apache": ["the Apache License", "an Apache license", "the Apache Software License"],
    "BSD": ["the BSD License", "a BSD license", "a BSD-style license"],
    "MPL": ["the Mozilla Public License", "the MPL"],
    "Zlib": ["the zlib License", "the zlib/libpng License"],
    "BSL-1.0": ["the Boost Software License", "the Boost Software License, Version 1.0"],
    "Unlicense": ["the Unlicense"],
    "WTFPL": ["the WTFPL", "the Do What The Fuck You Want To Public License"],
    "OFL-1.1": ["the SIL Open Font License", "the SIL Open Font License, Version 1.1"],
    "CC0-1.0": ["CC0", "CC0 1.0", "the CC0 1.0 Universal", "a CC0 license", "the Creative Commons Zero",
                "the Creative Commons CC0 1.0 Universal"],
}
for _v in ("1.1", "2.0"):
    _NAMES[f"Apache-{_v}"] = [f"the Apache License, Version {_v}", f"the Apache License {_v}", f"the Apache {_v}", f"Apache {_v}",
                              f"the Apache License v{_v}", f"the Apache Software License, Version {_v}"]
    _NAMES[f"MPL-{_v}"] = [f"the Mozilla Public License, v. {_v}", f"the Mozilla Public License, version {_v}",
                           f"the Mozilla Public License {_v}", f"the Mozilla Public License v{_v}", f"the MPL {_v}", f"MPL {_v}"]
for _v in ("1.0", "2.0"):
    _NAMES[f"EPL-{_v}"] = [f"the Eclipse Public License, version {_v}", f"the Eclipse Public License {_v}",
                           f"the Eclipse Public License v{_v}", f"the Eclipse Public License v. {_v}", f"the EPL {_v}", f"EPL {_v}"]
for _n, _word in (("2", "Simplified"), ("3", "New"), ("3", "Modified"), ("3", "Revised"), ("4", "Original")):
    _NAMES.setdefault(f"BSD-{_n}-Clause", [f"{_a}{_name}" for _a in ("the ", "a ", "") for _name in (
        f"BSD {_n}-Clause", f"{_n}-Clause BSD")]).append(f"the {_word} BSD License")
for _code, _name, _versions in (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",))):
    _NAMES.setdefault(_code, [f"the {_code}", f"the GNU {_code}", _code]).append(f"the GNU {_name} Public License")
    for _v in _versions:
        _short = _v.removesuffix(".0")
        _NAMES[f"{_code}-{_v}"] = [f"{_long}{_sep}{_number}" for _number in dict.fromkeys((_short, _v)) for _long in (
            f"the GNU {_name} Public License", f"the GNU {_code}", f"the {_code}", _code) for _sep in (" version ", " v", " ")]
        _NAMES[f"{_code}-{_v}"] += [f"{_a}{_code}v{_number}" for _number in dict.fromkeys((_short, _v)) for _a in ("the GNU ", "the ", "")]
        _NAMES[f"{_code}-{_v}"].append(f"version {_short} of the GNU {_name} Public License")
for _code, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    _spellings = dict.fromkeys((_name, _name.replace("NoDerivatives", "NoDerivs"),
                                _name.replace("eA", "e A").replace("nC", "n C").replace("oD", "o D")))
    _NAMES[f"CC-{_code}"] = [f"{_a}CC {_code}" for _a in ("", "a ", "the ")] + [
        f"{_a} Creative Commons {_long} License" for _a in ("a", "the") for _long in _spellings]
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_code}-{_v}"] = [f"{_a}CC {_code} {_v}" for _a in ("", "a ", "the ")] + [
            f"{_a} Creative Commons {_long} {_v}" for _a in ("a", "the") for _long in _spellings]

#: Whole sentences of notices, by SPDX name.
_SENTENCES = {
    "MIT": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "BSD": ["Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "All-rights-reserved": ["All rights reserved."],
}
for _kind, _name, _v in (("program", "GPL", "2.0"), ("program", "GPL", "3.0"), ("library", "LGPL", "2.1"), ("library", "LGPL", "3.0"),
                         ("program", "AGPL", "3.0")):
    _long = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}[_name]
    _SENTENCES.setdefault(f"{_name}-{_v}", []).append(
        f"This {_kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {_long} Public License "
        f"as published by the Free Software Foundation, either version {_v.removesuffix('.0')} of the License")

#: Notices as authors write them, by SPDX name.
NOTICES = {name: [*_SENTENCES.get(name, []), *(f"{lead} {n}" for n in _NAMES.get(name, []) for lead in _LEADS
                                                if lead != "under" or n not in _AMBIGUOUS),
                  *([f"SPDX-License-Identifier: {name}"] if name != "All-rights-reserved" else [])]
           for name in {**_SENTENCES, **_NAMES}}

_K = np.arange(1, 2 * HASHES + 1, dtype=np.uint64)
_FACTOR, _SHIFT = (W.mix(_K * np.uint64(W._ODD)) | np.uint64(1)).reshape(2, -1)


class Templates:
    """Shingle sets of all notices, and their minima by size class and hash."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        words = W.split_words(pa.array([t for texts in notices.values() for t in texts], pa.string()), W.PUNCTUATION, fold=True)
        if not words.counts.all():
            raise ValueError("a notice needs at least one word")
        self.sets = W.shingle_sets(words, SHINGLE)
        every = W.sequence_hashes(words.hashes, SHINGLE)
        #: Where in its notice each shingle of a set stands first.
        self.order = [np.unique(every[a:max(a, b - SHINGLE + 1)], return_index=True)[1] for a, b in zip(words.first[:-1], words.first[1:])]
        #: Notices of up to five words by their number of words: hashes in order, and the notice of each.
        self.short = {}
        for n in range(1, SHINGLE + 1):
            some = np.flatnonzero(words.counts == n)
            if len(some):
                hashes, first = np.unique(np.concatenate([self.sets[t] for t in some]), return_index=True)
                self.short[n] = hashes, some[first]
        width = np.array([1 << (len(s) - 1).bit_length() for s in self.sets]) * (words.counts > SHINGLE)
        self.classes = {w: np.flatnonzero(width == w) for w in np.unique(width[width > 0]).tolist()}
        self.minima = {w: np.array([[(self.sets[t] * f + s).min() for t in some] for f, s in zip(_FACTOR, _SHIFT)])
                       for w, some in self.classes.items()}

    def places(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """``(notice, begin, end)`` of the windows that meet a notice in any band."""
        found: set[tuple[int, int, int]] = set()
        shift = np.uint64(64 - _FILTER_BITS)
        for k in range(HASHES):
            block, size = shingles * _FACTOR[k] + _SHIFT[k], 1
            for width, notices in self.classes.items():
                while size < width:
                    if len(block) % 2:
                        block = np.append(block, block[-1])
                    block, size = np.minimum(block[::2], block[1::2]), 2 * size
                window = np.minimum(block, np.append(block[1:], block[-1:]))
                least = self.minima[width][k]
                known = np.zeros(1 << _FILTER_BITS, bool)
                known[least >> shift] = True
                near = np.flatnonzero(known[window >> shift])
                order = np.argsort(least)
                begin, end = (np.searchsorted(least[order], window[near], side) for side in ("left", "right"))
                met = notices[order[W.ragged(begin, end - begin)]]
                found.update((t, j * width, (j + 2) * width) for t, j in zip(met.tolist(), np.repeat(near, end - begin).tolist()))
        return found

    def contained(self, notice: int, shingles: np.ndarray) -> float:
        """The share of a notice's shingles that are among ``shingles``, which are all its own."""
        return len(np.unique(shingles)) / len(self.sets[notice])

    def copies(self, notice: int, shingles: np.ndarray, hits: np.ndarray) -> list[np.ndarray]:
        """``hits`` cut where the notice starts again, or whole if no piece holds enough of it, as when its clauses were moved."""
        place = self.order[notice][np.searchsorted(self.sets[notice], shingles[hits])]
        pieces = np.split(hits, np.flatnonzero(np.diff(place) <= 0) + 1)
        return [p for p in pieces if self.contained(notice, shingles[p]) >= LEAST_CONTAINED] or [hits]

    def exact(self, words: W.Words) -> Iterator[tuple[int, int, int]]:
        """``(notice, first word, number of words)`` of every short notice."""
        for n, (hashes, notices) in self.short.items():
            start = W.sequence_starts(words, n)
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            found = W.sequence_hashes(words.hashes, n)[start]
            near = np.flatnonzero(known[found >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(hashes, found[near]), len(hashes) - 1)
            same = hashes[place] == found[near]
            yield from ((t, at, n) for t, at in zip(notices[place[same]].tolist(), start[near[same]].tolist()))


def _scan(templates):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Templates = templates.value
        for batch in W.slices(batches, "text"):
            words = W.split_words(batch.column("text"), W.PUNCTUATION, fold=True)
            of, start = words.text, W.sequence_starts(words, SHINGLE)
            shingles = W.sequence_hashes(words.hashes, SHINGLE)[start]
            text = of[start]
            matches = {(int(of[at]), -1.0, -n, at, at + n, notice) for notice, at, n in known.exact(words)}
            for notice, begin, end in known.places(shingles) if len(shingles) else ():
                hits = begin + np.flatnonzero(np.isin(shingles[begin:end], known.sets[notice]))
                for doc in np.unique(text[hits]):
                    for own in known.copies(notice, shingles, hits[text[hits] == doc]):
                        share = known.contained(notice, shingles[own])
                        if share < LEAST_CONTAINED:
                            continue
                        matches.add((int(doc), -share, 1 - SHINGLE - len(own), int(start[own[0]]), int(start[own[-1]]) + SHINGLE, notice))
            rows, taken = [], {}
            for doc, share, _, begin, end, notice in sorted(matches):
                # Notices resemble each other: the best match keeps its place.
                if all(end <= a or begin >= b for a, b in taken.setdefault(doc, [])):
                    taken[doc].append((begin, end))
                    rows.append((doc, known.names[notice], begin - int(words.first[doc]), end - begin, -share))
            docs, names, begin, size, share = zip(*rows) if rows else [()] * 5
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(docs, pa.int64())), "license": pa.array(names, pa.string()),
                "first_word": pa.array(begin, pa.int64()), "n_words": pa.array(size, pa.int64()),
                "contained": pa.array(share, pa.float64())})

    return run


def find_licenses(spark: SparkSession, docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, license, first_word, n_words, contained``: every licence notice in ``docs(doc_id, text)``.

    ``contained`` is the share of the notice's five-word shingles that stand there, at least 0.75; a notice of
    up to five words has to stand there whole.
    Where notices overlap, only the best match is kept. Words are runs of letters, digits and
    non-ASCII characters, with A-Z in lower case. Documents without a notice, null and
    empty ones have no row; repeated rows give repeated results.
    """
    templates = spark.sparkContext.broadcast(Templates(notices or NOTICES))
    return docs.select("doc_id", "text").mapInArrow(
        _scan(templates), "doc_id long, license string, first_word long, n_words long, contained double")
