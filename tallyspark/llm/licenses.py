"""License notices in documents, found by MinHash over overlapping windows.

Each template is compared with windows about as long as itself. The smallest
hashes of a window's word shingles, one for each band, look up templates that
have the same smallest hash. The shingles around each hit are then compared
exactly. Windows overlap by three quarters and are at most two and a half times
as long as the template, so one of them shares 0.3 or more of all shingles with a
notice that holds four fifths of its template's; sixteen bands of one hash find
that with a probability of over 0.996.

Licenses of one family differ in a word or two, so several templates can match one
place. It then counts for the template that fits it best.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.substrings import _sliding
from tallyspark.llm.words import mix, seeded, text_blocks, whole_windows, window_hashes

SHINGLE_WORDS = 3
BANDS = 16

_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_KINDS = (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"),
              ("AGPL", "Affero ", "3"))
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms "
               "of the GNU {}General Public License as published by the Free Software Foundation")

#: Common notices, as (license, text). GNU notices that state no version have none in their name.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("proprietary", "All rights reserved"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Licensed under the ISC License"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
             "fee is hereby granted"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License 2.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software"),
    *((f"CC-{kind}-{version}", text)
      for kind, name in _CC_KINDS.items() for version, area in (("4.0", "International"), ("3.0", "Unported"))
      for text in (f"This work is licensed under a Creative Commons {name} {version} {area} License",
                   f"Licensed under CC {kind} {version}")),
    *((f"{kind}-{version if '.' in version else version + '.0'}", text)
      for kind, name, version in _GNU_KINDS
      for text in (f"This work is licensed under the GNU {name}General Public License, version {version}",
                   f"{_GNU_HEADER.format(name)}, either version {version} of the License, "
                   "or (at your option) any later version",
                   f"{_GNU_HEADER.format(name)}, version {version} of the License")),
    *((kind, _GNU_HEADER.format(name)) for kind, name in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))),
)


def collision_probability(similarity: float, bands: int = BANDS, rows: int = 1) -> float:
    """Chance that two sets of this Jaccard similarity agree in at least one band."""
    return 1 - (1 - similarity ** rows) ** bands


def _shingles(text: str) -> np.ndarray:
    block = next(text_blocks(pa.array([text]), lower=True, marks=False))
    return window_hashes(block.hashes(), SHINGLE_WORDS)


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                 containment: float = 0.8) -> DataFrame:
    """(doc_id, license, notice, start, contained): notices found in documents.

    A notice is found if a window of the document holds at least ``containment`` of
    the notice's distinct three-word shingles. Where several notices match the same
    words, only the one with the most shingles found over those missing counts. There
    is one row for each document and notice, with the share of its best window and the
    first word of that.
    Case and ASCII marks don't count. ``notice`` is the place in ``notices``; those
    under three words can't be found.

    Null and empty texts hold no notice; repeated rows give repeated results; other
    columns are ignored.
    """
    templates = {k: np.unique(s) for k, (_, text) in enumerate(notices) if len(s := _shingles(text))}
    salts = [seeded(band) for band in range(BANDS)]
    sizes: dict[int, list[int]] = {}
    for k, own in templates.items():
        sizes.setdefault(1 << (len(own) - 1).bit_length(), []).append(k)
    lowest = {k: [mix(own ^ salt).min() for salt in salts] for k, own in templates.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), lower=True, marks=False):
                best: dict[tuple[int, int], tuple[float, int]] = {}
                shingles = window_hashes(block.hashes(), SHINGLE_WORDS)
                inside = whole_windows(block, SHINGLE_WORDS)
                shingles, text = shingles[inside], block.text_of_word[inside]
                hits = {(size, k): [] for size, group in sizes.items() for k in group}
                for band, salt in enumerate(salts):
                    salted = mix(shingles ^ salt)
                    for size, group in sizes.items():
                        step = max(1, size // 4)
                        # Windows at the end of the block are shorter.
                        padded = np.append(salted, np.full(size + step - 2, 2**64 - 1, dtype=np.uint64))
                        low = _sliding(padded, size + step - 1, np.minimum)[::step]
                        wanted = np.unique([lowest[k][band] for k in group])
                        at = np.minimum(np.searchsorted(wanted, low), len(wanted) - 1)
                        at = np.flatnonzero(wanted[at] == low)
                        for k in group:
                            hits[size, k].append(at[low[at] == lowest[k][band]] * step)
                matches = []
                for (size, k), found in hits.items():
                    reach = size + max(1, size // 4) - 1
                    for begin in np.unique(np.concatenate(found)).tolist():
                        near = np.arange(begin, min(begin + reach, len(shingles)))
                        for row in np.unique(text[near]).tolist():
                            own = near[text[near] == row]
                            same = own[np.isin(shingles[own], templates[k])]
                            n = len(np.unique(shingles[same]))
                            if n >= containment * len(templates[k]):
                                start = int(inside[own[0]] - block.bounds[row])
                                matches.append((len(templates[k]) - 2 * n, row, start, k, n / len(templates[k]), same))
                # The best fit takes its words; a match counts if no other notice has taken over half of its own.
                owner = np.full(len(shingles), -1)
                for _, row, start, k, share, same in sorted(matches, key=lambda match: match[:4]):
                    free = owner[same] == -1
                    if 2 * np.count_nonzero(free | (owner[same] == k)) >= len(same):
                        owner[same[free]] = k
                        best[row, k] = max(best.get((row, k), (0, 0)), (share, -start))
                if best:
                    rows = pa.array([block.first_row + row for row, _ in best])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").take(rows),
                        "license": [notices[k][0] for _, k in best],
                        "notice": pa.array([k for _, k in best], pa.int32()),
                        "start": [-start for _, start in best.values()],
                        "contained": [float(share) for share, _ in best.values()]})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, notice int, start long, contained double")
