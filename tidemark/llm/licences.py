"""Find licence notices in documents by MinHash bands over text windows.

Each document's five-word shingles are covered by overlapping windows as long as
a template.  A band is the lowest value of one hash function in a window; a window
whose value equals the template's in any band retrieves the template.  Windows
start every eighth of their length, so a full notice shares at least 0.88 of its
shingles with some window and is missed by all eight bands with a probability
below 10^-7; one with a fifth of its shingles altered, below 10^-3.  The share of
the template's shingles that the document holds there is then counted exactly.
Related licences share most of their text; where matches overlap, the one with the
most shingles counts, and among equals the one that is contained best.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.sources.tables import table_scan

# The conditions that both BSD licences share, with numbers and without, and the one that tells them apart.
BSD_NUMBERED = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
BSD_CONDITIONS = BSD_NUMBERED.replace("1. ", "").replace("2. ", "")
BSD_THIRD = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
# Declarations, standard headers, titles and the telling clauses, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-2-Clause", BSD_NUMBERED),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD),
    ("BSD-3-Clause", BSD_NUMBERED + "3. " + BSD_THIRD),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)
SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80
BANDS = 8
MATCHES = "array<struct<license:string,start:bigint,end:bigint,containment:double>>"


def _runs(found: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the code of every run of five words within a row."""
    first = np.arange(max(0, len(found.row) - SHINGLE_WORDS + 1))
    first = first[found.row[first] == found.row[first + SHINGLE_WORDS - 1]]
    codes = np.zeros(len(first), dtype=np.uint64)
    for step in range(SHINGLE_WORDS):
        codes = tx.mix(codes * np.uint64(0xD6E8FEB86659FD93) + found.code[first + step])
    return first, codes


def _band(codes: np.ndarray, band: int) -> np.ndarray:
    return tx.mix(codes ^ np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


class _Template:
    """A notice's shingles and its lowest value in each band."""

    def __init__(self, name: str, notice: str):
        found = tx.words(pa.array([notice]), tx.ALPHANUMERIC)
        if len(found.row) < SHINGLE_WORDS:
            raise ValueError(f"a licence template needs {SHINGLE_WORDS} words: {notice!r}")
        self.name, self.codes = name, np.unique(_runs(found)[1])
        self.lowest = [int(_band(self.codes, band).min()) for band in range(BANDS)]


def _retrieve(codes: np.ndarray, templates: list[_Template]) -> dict[int, np.ndarray]:
    """For each template by number, the first shingles of the windows that retrieve it."""
    found: dict[int, list[np.ndarray]] = {}
    for band in range(BANDS):
        values = _band(codes, band)
        # Only a text that holds a template's lowest value can have a window with it.
        held = set(values[np.isin(values, np.array([t.lowest[band] for t in templates], dtype=np.uint64))].tolist())
        for length in sorted({len(t.codes) for t in templates if t.lowest[band] in held}):
            stride = max(1, length // 8)
            starts = np.arange(0, len(codes), stride)
            steps = np.minimum.reduceat(values, starts)
            windows = steps.copy()
            for ahead in range(1, min(-(-length // stride), len(steps))):
                windows[: len(steps) - ahead] = np.minimum(windows[: len(steps) - ahead], steps[ahead:])
            for number, template in enumerate(templates):
                if len(template.codes) == length:
                    hits = np.flatnonzero(windows == np.uint64(template.lowest[band]))
                    if len(hits):
                        found.setdefault(number, []).append(starts[hits])
    return {number: np.unique(np.concatenate(hits)) for number, hits in found.items()}


def _best(matches: list[dict]) -> list[dict]:
    """The matches that no better one overlaps, in the order of the text."""
    best: list[dict] = []
    for match in sorted(matches, key=lambda m: (-m["shingles"], -m["containment"], m["start"], m["license"])):
        if all(match["end"] <= other["start"] or other["end"] <= match["start"] for other in best):
            best.append(match)
    return sorted(best, key=lambda m: m["start"])


def _rows_near(found: tx.Words, first: np.ndarray, window: int, length: int) -> list[int]:
    """The rows whose shingles lie in or around a window."""
    return np.unique(found.row[first[max(0, window - length) : window + 2 * length]]).tolist()


def _scan(batches: Iterator[pa.RecordBatch], templates: list[_Template]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in tx.slices(whole, "scanned_text"):
            column = batch.column("scanned_text")
            found = tx.words(column, tx.ALPHANUMERIC)
            first, codes = _runs(found)
            matches: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            offsets, data = tx.string_bytes(column)
            for number, windows in (_retrieve(codes, templates) if len(codes) else {}).items():
                template = templates[number]
                length, done = len(template.codes), -1
                spots = [(row, window) for window in windows.tolist() for row in _rows_near(found, first, window, length)]
                for row, window in spots:
                    # What surrounds a window within one row.
                    low, high = max(done + 1, window - length), min(len(codes), window + 2 * length)
                    shared = low + np.flatnonzero(np.isin(codes[low:high], template.codes))
                    shared = shared[found.row[first[shared]] == row]
                    if not len(shared):
                        continue
                    shared = shared[shared < shared[0] + 2 * length]
                    count = len(np.unique(codes[shared]))
                    share = count / length
                    if share * 100 < CONTAINED_PERCENT:
                        continue
                    done = int(shared[-1])
                    begin, end = found.start[first[shared[0]]], found.end[first[shared[-1]] + SHINGLE_WORDS - 1]
                    text = data[offsets[row] : end]
                    # Code points are counted by their first bytes.
                    points = np.cumsum((text & 0xC0) != 0x80)
                    start = int(points[begin - offsets[row]]) - 1
                    matches[row].append({"license": template.name, "start": start, "end": int(points[-1]), "containment": share, "shingles": count})
            spans = pa.array([_best(m) for m in matches], batch.schema.field("licenses").type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans], names=batch.schema.names)


def find_licences(documents: DataFrame, text: str = "text", columns: Sequence[str] = ("doc_id",), templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licence notices in each whole text, as ``columns`` with ``licenses``.

    A match has the ``license``, its ``start`` and ``end`` (code points, end
    exclusive) and ``containment``, the share of the template's five-word shingles
    found there, 0.8 at least.  Words are compared with A-Z lower-cased and without
    punctuation.  Of overlapping matches the best is given.  A null or empty text has no matches; repeated rows are each
    answered; other columns are ignored.
    """
    known = [_Template(*t) for t in templates]
    rows = documents.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`").alias("scanned_text"), F.array().cast(MATCHES).alias("licenses"))
    return rows.mapInArrow(lambda batches: _scan(batches, known), rows.schema).drop("scanned_text")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = find_licences(table_scan(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
