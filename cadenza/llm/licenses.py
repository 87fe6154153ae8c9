"""Licence notices in texts, by phrases and by a positional index over notice templates.

The index holds the rarest words of each template, as the corpus itself counts them. Where two such words stand in a text
as far apart as in the template, or nearly so, the template is laid over the text. It counts when enough words match in
order and the phrases that make out the licence stand there unbroken. So comment marks within a notice don't hide it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, notice, and the phrases in it that must be there.
TEMPLATES = [
    ("mit", "released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "copies or substantial portions of the software"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache org licenses"),
    ("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public license"),
    ("gpl-2", "This work is licensed under the GNU General Public License version 2", "general public license version 2"),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version", "gnu general public license", "version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License version 3", "general public license version 3"),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version", "gnu general public license", "version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License", "affero general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("bsd-3", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "endorse or promote products"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", "copy of the mpl"),
    ("cc-by", "licensed under CC BY 4.0", "cc by 4"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-nd", "licensed under CC BY-ND 4.0", "cc by nd"),
    ("cc0", "This work is released under CC0 1.0 Universal Public Domain Dedication", "public domain dedication"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved", "all rights reserved"),
]

#: Bytes of words become themselves, A-Z in lower case, all others a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """The words of a text: digits, letters and whatever isn't ASCII, A-Z in lower case."""
    return text.translate(_FOLD).split()


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def word_rarity(documents: DataFrame, templates: list[tuple[str, ...]]) -> dict[bytes, float]:
    """The inverse document frequency, over all documents, of every word of the templates."""
    vocabulary = {w for _, notice, *_ in templates for w in folded_words(notice.encode())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for text in _texts(batch, 0):
                seen.update(vocabulary.intersection(folded_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array([*seen, b""], pa.binary()), pa.array([*seen.values(), rows], pa.int64())], ["word", "n"])

    counts = {bytes(r["word"]): r["n"] for r in documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(b"", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


class NoticeIndex:
    """Positional postings of the rarest words of each template.

    So many words of a template are posted that two of them are left in any text that matches well enough.
    """

    def __init__(self, templates: list[tuple[str, ...]], rarity: dict[bytes, float], least: float) -> None:
        self.notices, self.postings, self.least = [], {}, least
        for label, notice, *phrases in templates:
            words = folded_words(notice.encode())
            missing = int((1 - least) * len(words))
            for word in sorted(set(words), key=lambda w: (-rarity[w], w))[: missing + 2]:
                for i, other in enumerate(words):
                    if other == word:
                        self.postings.setdefault(word, []).append((len(self.notices), i))
            self.notices.append((label, words, missing, [b" " + phrase.encode() + b" " for phrase in phrases]))
        self.words = frozenset(self.postings)

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """``(label, first word, end word, share of words matched)`` of each notice that stands in the text."""
        if self.words.isdisjoint(words):
            return []
        starts = sorted((n, at - i, i) for at, word in enumerate(words) if word in self.words for n, i in self.postings[word])
        found, last, end = [], None, 0
        for (n, start, i), (other, near, j) in zip(starts, starts[1:]):
            if n != last:
                last, end = n, 0
            # Two different words of one template agree on where it begins, but for words put in or left out.
            if n == other and i != j and near - start <= self.notices[n][2]:
                notice = self._aligned(n, words, start)
                if notice and notice[1] >= end:
                    found.append(notice)
                    end = notice[2]
        return found

    def _aligned(self, n: int, words: list[bytes], start: int) -> tuple[str, int, int, float] | None:
        """The template laid over the text around ``start``; words put in between cost nothing but their own place."""
        label, notice, slack, phrases = self.notices[n]
        first = max(0, start - slack)
        window = words[first : max(0, start + len(notice) + 2 * slack)]
        text = b" " + b" ".join(window) + b" "
        if not all(phrase in text for phrase in phrases):
            return None
        blocks = [b for b in SequenceMatcher(None, notice, window, autojunk=False).get_matching_blocks() if b.size]
        match = sum(b.size for b in blocks) / len(notice)
        return (label, first + blocks[0].b, first + blocks[-1].b + blocks[-1].size, match) if match >= self.least else None


def find_licenses(documents: DataFrame, least: float = 0.75, templates: list[tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)``: where phrases and notices stand in each text, counted in words.

    ``phrases``: ``(label, start)`` of every place of a phrase of ``PHRASES``. ``notices``: ``(label, start, end,
    match)`` of every template of which at least the share ``least`` of the words match. A null text has no words.
    """
    index = NoticeIndex(templates, word_rarity(documents, templates), least)
    phrases = [(b" " + phrase.encode() + b" ", label) for phrase, label in PHRASES.items()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, notices = [], [], []
            for text in _texts(batch, 1):
                words = folded_words(text)
                joined, own = b" " + b" ".join(words) + b" ", []
                for phrase, label in phrases:
                    at = joined.find(phrase)
                    while at >= 0:
                        own.append({"label": label, "start": joined.count(b" ", 0, at)})
                        at = joined.find(phrase, at + 1)
                counts.append(len(words))
                places.append(own)
                notices.append([dict(zip(("label", "start", "end", "match"), x)) for x in index.find(words)])
            place = pa.struct([("label", pa.string()), ("start", pa.int64())])
            notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("match", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(notices, pa.list_(notice))], ["doc_id", "n_words", "phrases", "notices"])

    kinds = "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, notices array<struct<label:string,start:long,end:long,match:double>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, kinds)


def license_labels(spark, sf_dir: str) -> DataFrame:
    """Licences named in every document; the score is the best share of a notice that matches, and 1 for a bare phrase."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.match"), F.lit(0.0))).alias("score"),
    )
