"""Licence scan: find licence notices and reserved-rights phrases in texts.

The notices are held in a positional index: word -> (notice, position). Looking
up every word of a file would mostly hit words such as "the". So the rarest
words of each notice, by inverse document frequency over the whole corpus, are
its anchors, and only a file's anchor words are looked up. Each hit proposes a
place: the word's position in the file less its position in the notice. Where
enough anchors of a notice propose the same place, the notice's mandatory
phrase is verified there and the share of its words that stand in place is the
match's score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANCHORS = 3  # of each notice; shorter notices have fewer


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    mandatory: str  # a part of the text that must stand in place, word for word
    share: float = 0.75  # of the words that must stand in place
    base: bool = False


# Phrases that are reported wherever they stand.
PHRASES = [
    Notice("cc-by", "cc by", "cc by", 1.0, True),
    Notice("gpl", "general public license", "general public license", 1.0, True),
    Notice("reserved", "all rights reserved", "all rights reserved", 1.0, True),
]

# Customary short notices of public licences.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]

# The licences' own titles and names. They are short, so every word must stand in place.
TITLES = [
    Notice(label, title, title, 1.0)
    for label, title in [
        ("apache-2.0", "apache license version 2 0"),
        ("bsd", "bsd license"),
        ("bsd", "bsd 2 clause"),
        ("bsd", "bsd 3 clause"),
        ("cc-by-4.0", "attribution 4 0 international"),
        ("cc-by-nc-4.0", "attribution noncommercial 4 0 international"),
        ("cc-by-sa-4.0", "attribution sharealike 4 0 international"),
        ("gpl-2.0", "gnu general public license version 2"),
        ("gpl-3.0", "gnu general public license version 3"),
        ("lgpl", "gnu lesser general public license"),
        ("mit", "mit license"),
        ("mpl-2.0", "mozilla public license version 2 0"),
    ]
]

# Standard headers and grants, in the licences' own words. Parts that name a program or its holder are left out.
HEADERS = [
    Notice("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
           "GNU Affero General Public License as published by the Free Software Foundation"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
           "Apache License, Version 2.0"),
    Notice("artistic-2.0", "The Artistic License 2.0", "Artistic License 2.0"),
    Notice("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
           "software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
    Notice("bsl-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
           "documentation covered by this license", "any person or organization obtaining a copy"),
    Notice("cddl-1.0", "subject to the terms of the Common Development and Distribution License", "Common Development and Distribution License"),
    Notice("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License 2.0"),
    Notice("epl-2.0", "made available under the terms of the Eclipse Public License v2.0", "Eclipse Public License v2.0"),
    Notice("eupl-1.2", "Licensed under the EUPL, Version 1.2", "EUPL, Version 1.2"),
    Notice("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
           "GNU General Public License as published by the Free Software Foundation; either version 2"),
    Notice("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
           "GNU General Public License as published by the Free Software Foundation, either version 3"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
           "above copyright notice and this permission notice appear in all copies", "with or without fee is hereby granted, provided that the above copyright notice"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
           "GNU Lesser General Public License as published by the Free Software Foundation"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, v. 2.0"),
    Notice("ofl-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1", "SIL Open Font License, Version 1.1"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages "
           "arising from the use of this software", "In no event will the authors be held liable for any damages arising from the use of this software"),
] + [
    Notice(label, title, title, 1.0)
    for label, title in [
        ("agpl-3.0", "GNU Affero General Public License version 3"),
        ("cc-by-nc-nd-4.0", "Attribution-NonCommercial-NoDerivatives 4.0 International"),
        ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
        ("cc-by-nc-sa-4.0", "Attribution-NonCommercial-ShareAlike 4.0 International"),
        ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
        ("cc-by-nd-4.0", "Attribution-NoDerivatives 4.0 International"),
        ("cc-by-nd-4.0", "CC BY-ND 4.0"),
        ("cc0-1.0", "CC0 1.0 Universal"),
    ]
]

# Identifiers of the SPDX licence list, as machine-readable lines in source files name them.
SPDX = {
    "AGPL-3.0": "agpl-3.0", "Apache-2.0": "apache-2.0", "Artistic-2.0": "artistic-2.0", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "BSL-1.0": "bsl-1.0",
    "CC-BY-4.0": "cc-by-4.0", "CC-BY-NC-4.0": "cc-by-nc-4.0", "CC-BY-SA-4.0": "cc-by-sa-4.0", "CC0-1.0": "cc0-1.0", "CDDL-1.0": "cddl-1.0",
    "EPL-2.0": "epl-2.0", "EUPL-1.2": "eupl-1.2", "GPL-2.0": "gpl-2.0", "GPL-3.0": "gpl-3.0", "ISC": "isc", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl",
    "MIT": "mit", "MPL-2.0": "mpl-2.0", "OFL-1.1": "ofl-1.1", "Unlicense": "unlicense", "Zlib": "zlib",
}
SPDX_LINES = [Notice(label, line, line, 1.0) for name, label in SPDX.items() for line in [f"SPDX-License-Identifier: {name}"]]
KNOWN = PHRASES + NOTICES + TITLES + HEADERS + SPDX_LINES

# ASCII letters are lower-cased; every other ASCII character but the digits parts words.
_PARTS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def licence_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PARTS).split()


@dataclass(frozen=True)
class NoticeIndex:
    """Anchor postings of the notices, and what verification needs of each."""

    notices: list[Notice]
    words: list[list[bytes]]
    mandatory: list[tuple[int, int]]  # start and end of the mandatory phrase within the notice
    needed: list[int]  # anchors that must propose the same place
    postings: dict[bytes, list[tuple[int, int]]]

    @classmethod
    def build(cls, notices: list[Notice], documents: int, frequency: dict[bytes, int]) -> NoticeIndex:
        words, mandatory, needed, postings = [], [], [], defaultdict(list)
        for k, notice in enumerate(notices):
            own, phrase = licence_words(notice.text), licence_words(notice.mandatory)
            start = next(i for i in range(len(own)) if own[i : i + len(phrase)] == phrase)
            idf = lambda i: math.log((1 + documents) / (1 + frequency.get(own[i], 0)))
            # Of the mandatory phrase, so that a notice with other words out of place is still proposed.
            anchors = sorted(range(start, start + len(phrase)), key=lambda i: (-idf(i), i))[:ANCHORS]
            for i in anchors:
                postings[own[i]].append((k, i))
            words.append(own)
            mandatory.append((start, start + len(phrase)))
            needed.append(len(anchors))
        return cls(list(notices), words, mandatory, needed, dict(postings))

    def find(self, text: str | None) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
        """The number of words, and (label, start, end, share, base) of every match by its start."""
        words = licence_words(text)
        places = Counter()
        postings = self.postings
        for position, word in enumerate(words):
            if word in postings:
                for k, i in postings[word]:
                    places[k, position - i] += 1
        found = []
        for (k, start), anchors in places.items():
            a, b = self.mandatory[k]
            if anchors < self.needed[k] or words[start + a : start + b] != self.words[k][a:b]:
                continue
            own = self.words[k]
            share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(own)) / len(own)
            if share >= self.notices[k].share:
                found.append((self.notices[k].label, max(start, 0), min(start + len(own), len(words)), share, self.notices[k].base))
        # A title within a longer notice of its licence is part of that notice.
        whole, reached = [], {}
        for match in sorted(found, key=lambda m: (m[1], -m[2], m[0])):
            if match[2] > reached.get(match[0], -1):
                reached[match[0]] = match[2]
                whole.append(match)
        return len(words), sorted(whole, key=lambda m: (m[1], m[0], m[2]))


def notice_index(docs: DataFrame, notices: list[Notice], text: str = "text") -> NoticeIndex:
    """An index whose anchors follow the document frequencies of the notices' words in all of ``docs``."""
    wanted = {w for n in notices for w in licence_words(n.text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        documents = 0
        for batch in batches:
            documents += len(batch)
            for value in batch["text"]:
                seen.update(wanted.intersection(licence_words(value)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in seen)], "n": [documents, *seen.values()]})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r.word: r.n for r in counted.collect()}  # at most one row for each word of the notices
    documents = frequency.pop("", 0)
    return NoticeIndex.build(notices, documents, {w.encode(): n for w, n in frequency.items()})


def scan_licences(docs: DataFrame, notices: list[Notice] = KNOWN, text: str = "text") -> DataFrame:
    """Add ``licence_words`` (long) and ``licence_matches`` to ``docs``.

    A match has ``label``, ``start_word`` and ``end_word`` (from 0, end excluded),
    ``share`` (of the notice's words in place, up to 1) and ``base`` (a phrase that
    is reported wherever it stands). Null and empty texts have no words and no
    matches. Rows are judged one by one, so repeated rows stay and get the same
    result. Columns of ``docs`` with the names of the added columns are replaced.
    """
    index = notice_index(docs, notices, text)

    @F.pandas_udf("n_words long, matches array<struct<label:string,start_word:long,end_word:long,share:double,base:boolean>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [index.find(t) for t in texts]
        names = ("label", "start_word", "end_word", "share", "base")
        return pd.DataFrame({"n_words": [n for n, _ in found], "matches": [[dict(zip(names, m)) for m in ms] for _, ms in found]})

    kept = docs.select(*[c for c in docs.columns if c not in ("licence_words", "licence_matches")], scan(F.col(text)).alias("_scan"))
    return kept.select(*[c for c in kept.columns if c != "_scan"], F.col("_scan.n_words").alias("licence_words"), F.col("_scan.matches").alias("licence_matches"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where its reserved-rights phrases stand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("licence_matches", lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return scan_licences(docs).select(
        "doc_id", F.col("licence_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start_word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("licence_matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licence_matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
