"""Licence notices inside documents, also slightly altered ones.

Each notice is a template. A window as long as the template slides over the
document's five-word shingles, and the window's MinHash values are compared
with the template's, one value to a band. A window that holds the template word
for word agrees in every band; one that shares 75% of its shingles agrees in at
least one of the eight bands in 999 of 1,000 cases. Windows that agree are then
compared shingle by shingle. Windows without any shingle of a template can't
agree and are passed over.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from facetspark.llm.minhash import window_minima
from facetspark.llm.words import NON_WORD, grams, slices, split_words, text_bytes

BANDS = 8
LEAST_CONTAINED = 0.75
SHINGLE = 5

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License"
_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS'
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_WARRANTY = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Public licence notices, and the titles or first sentences of full texts, by SPDX identifier.
#: The BSD licences begin alike, so their conditions are given whole; the first sentence alone is just "BSD".
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD}: {_BSD_SOURCE} {_BSD_BINARY} {_BSD_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD}: {_BSD_SOURCE} {_BSD_BINARY} {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY} 3. {_BSD_NAMES} {_BSD_WARRANTY}"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _GNU.format("", 3)),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format("", 2)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU.format("Lesser", 2.1)),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU.format("Lesser", 3)),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", _GNU.format("Affero", 3)),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. " + _WARRANTY),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *((f"CC-{kind}-{v}", f"This work is licensed under a Creative Commons {name} {v} {where} License") for kind, name in _CC.items() for v, where in (("4.0", "International"), ("3.0", "Unported")) if (kind, v) != ("BY", "4.0")),
    *((f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}") for kind in _CC for v in ("4.0", "3.0") if (kind, v) != ("BY-NC", "4.0")),
]


def _version(notice: str) -> str | None:
    """The first number of a notice, which tells its version from others."""
    number = re.search(r"(?<![^\W_])[0-9]+(?![^\W_])", notice)
    return number and number[0]


def _apart(hits: list[dict]) -> list[dict]:
    """Of the hits that overlap, the one that explains most of the text; of equals, the one whose template fits best."""
    out: list[dict] = []
    for hit in sorted(hits, key=lambda h: (-round(h["contained"] * (h["words"] - SHINGLE + 1)), -h["contained"], h["word"], h["license"])):
        at = bisect_left(out, hit["word"], key=lambda h: h["word"])
        if (at == 0 or out[at - 1]["word"] + out[at - 1]["words"] <= hit["word"]) and (at == len(out) or hit["word"] + hit["words"] <= out[at]["word"]):
            out.insert(at, hit)
    return out


def _scan(notices: list[tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        theirs = split_words(*text_bytes(pa.array([text for _, text in notices])), NON_WORD)
        versions = split_words(*text_bytes(pa.array([_version(text) or "" for _, text in notices])), NON_WORD)
        templates = [(name, grams(theirs.of(i), SHINGLE), versions.of(i)) for i, (name, _) in enumerate(notices)]
        of_size: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
        for name, shingles, version in templates:
            of_size.setdefault(len(shingles), []).append((name, shingles, version))
        values = {size: [np.array([window_minima(t, size, band)[0] for _, t, _ in same]) for band in range(BANDS)] for size, same in of_size.items()}
        known = np.concatenate([np.zeros(0, np.uint64), *(t for _, t, _ in templates)])
        marked = np.zeros(1 << 16, bool)
        marked[known & np.uint64(0xFFFF)] = True
        longest = max(of_size, default=0)
        for batch in slices(batches):
            found = split_words(*text_bytes(batch.column("text")), NON_WORD)
            whole = grams(found.hashes, SHINGLE)
            shared = np.flatnonzero(marked[whole & np.uint64(0xFFFF)])
            shared = shared[np.isin(whole[shared], known)]
            rows: list[list[dict]] = []
            for i in range(batch.num_rows):
                # Only windows around a template's shingle can agree with it.
                a, b = np.searchsorted(shared, [found.first[i], found.first[i + 1]])
                first = max(0, shared[a] - found.first[i] - longest) if a < b else 0
                last = shared[b - 1] - found.first[i] + longest if a < b else 0
                own, hits = grams(found.of(i), SHINGLE)[first:last] if a < b else whole[:0], []
                for size, same in of_size.items():
                    agree = np.zeros(max(0, len(own) - size + 1), bool)
                    for band in range(BANDS if len(agree) else 0):
                        minima = window_minima(own, size, band)
                        for value in values[size][band]:
                            agree |= minima == value
                    places = np.flatnonzero(agree)
                    words = size + SHINGLE - 1
                    for name, shingles, version in same if len(places) else []:
                        for p in places:
                            contained = len(np.intersect1d(own[p : p + size], shingles)) / len(np.unique(shingles))
                            if contained >= LEAST_CONTAINED and np.isin(version, found.of(i)[first + p : first + p + words]).all():
                                hits.append({"license": name, "word": int(first + p), "words": words, "contained": contained})
                rows.append(_apart(hits))
            kind = pa.list_(pa.struct([("license", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("contained", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, kind)], ["doc_id", "notices"])

    return scan


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id`` and ``notices`` for each row of ``documents``.

    A notice has its ``license``, the number of the ``word`` where it starts,
    its length in ``words`` and the share of the template that it contains.
    Templates need five words or more. Places don't overlap: the template that
    shares most shingles wins, and its version number must stand there too.
    Null and empty texts have no notices. Other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan(notices), "doc_id long, notices array<struct<license: string, word: long, words: long, contained: double>>")


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices of every document."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
