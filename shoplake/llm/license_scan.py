"""Licence scans with a positional index of rare words.

Every licence name and every notice is a template.  The index holds only the
rarest words of each template (those with the highest inverse document
frequency among the templates) and where in the template they stand.  A text's
words are looked up once.  Rare words that stand in a text as far apart as in a
template vote for the same start, and only starts with enough votes are
verified: the key phrase must stand there word for word, and most of the
template's weight must stand in its place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.snapshot import read_raw


class Template(NamedTuple):
    """A name or notice by which a licence is recognised; ``key`` is the part that must stand verbatim."""

    label: str
    text: str
    key: str


#: Names by which licences are mentioned; they count wherever they stand word for word.
NAMES = [
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
]

#: Sentences by which well-known public licences are granted, each with its unmistakable part.
NOTICES = [
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "free of charge, to any person obtaining a copy",
    ),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", "General Public License, version 2"),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", "General Public License, version 3"),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "under the terms of the GNU Lesser General Public License", "Lesser General Public License"),
    Template("agpl", "under the terms of the GNU Affero General Public License", "Affero General Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "for any purpose with or without fee",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    Template("cc0-1.0", "under the Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal"),
    Template("cc-by-4.0", "licensed under CC BY 4.0", "CC BY 4.0"),
    Template("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    Template("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
]

#: How many rare words of a template are indexed, and which share of them must agree on its start.
RARE_WORDS, LEAST_VOTES = 4, 0.75
#: Share of a template's weight that must stand in its place.
LEAST_SCORE = 0.8
SLICE_WORDS = 500_000

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_PLACES = "array<struct<label string, named boolean, first_word long, length int, score double>>"


def _words(text: str) -> list[bytes]:
    return text.encode(errors="replace").translate(_WORD_BYTES).split()


class LicenseIndex:
    """Finds templates in texts by the relative positions of their rarest words."""

    def __init__(self, templates: Sequence[Template]):
        self.templates = templates
        self.words = [_words(t.text) for t in templates]
        holders = Counter(w for words in self.words for w in set(words))
        self.weights = [[1 + math.log(len(templates) / holders[w]) for w in words] for words in self.words]
        self.longest = max(map(len, self.words), default=0)
        self.keys: list[tuple[int, list[bytes]]] = []
        self.needed: list[int] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, words, weights) in enumerate(zip(templates, self.words, self.weights, strict=True)):
            key = _words(template.key)
            self.keys.append((next(i for i in range(len(words)) if words[i : i + len(key)] == key), key))
            rarest = sorted(range(len(words)), key=lambda i: (-weights[i], i))[:RARE_WORDS]
            self.needed.append(math.ceil(LEAST_VOTES * len(rarest)))
            for place in rarest:
                self.postings[words[place]].append((number, place))

    def _verified(self, words: list[bytes], number: int, start: int) -> float:
        """The share of the template's weight that stands in its place; 0 without its key phrase."""
        at, key = self.keys[number]
        if start + at < 0 or words[start + at : start + at + len(key)] != key:
            return 0.0
        weights = self.weights[number]
        stands = sum(
            weight
            for i, (word, weight) in enumerate(zip(self.words[number], weights, strict=True), start)
            if 0 <= i < len(words) and words[i] == word
        )
        return stands / sum(weights)

    def find(self, text: str, slice_words: int = SLICE_WORDS) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and (template, first word, score) of every place where a template stands.

        Long texts are searched in slices that overlap by the longest template.
        """
        rest = text.encode(errors="replace").translate(_WORD_BYTES)
        found, words, before = [], [], 0
        while rest:
            carried = words[-self.longest :] if self.longest else []
            before += len(words) - len(carried)
            words = rest.split(None, slice_words)
            rest = words.pop() if len(words) > slice_words else b""
            words = carried + words
            votes = Counter(
                (number, at - place)
                for at, word in enumerate(words)
                if word in self.postings
                for number, place in self.postings[word]
            )
            for (number, start), n in votes.items():
                end = start + len(self.words[number])
                if n < self.needed[number] or end <= len(carried) or (rest and end > len(words)):
                    continue
                score = self._verified(words, number, start)
                if score >= LEAST_SCORE:
                    found.append((number, max(0, before + start), score))
        return before + len(words), sorted(found, key=lambda f: (f[1], f[0]))


def _scan(names: Sequence[Template], notices: Sequence[Template]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex([*names, *notices])
        for batch in batches:
            n_words, places = [], []
            for text in batch.column(1):
                n, found = index.find(text.as_py() or "")
                n_words.append(n)
                places.append(
                    [
                        {
                            "label": index.templates[t].label,
                            "named": t < len(names),
                            "first_word": first,
                            "length": len(index.words[t]),
                            "score": score,
                        }
                        for t, first, score in found
                    ]
                )
            place = pa.struct(
                [
                    ("label", pa.string()),
                    ("named", pa.bool_()),
                    ("first_word", pa.int64()),
                    ("length", pa.int32()),
                    ("score", pa.float64()),
                ]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(place))],
                names=["id", "n_words", "places"],
            )

    return run


def find_licenses(
    docs: DataFrame,
    names: Sequence[Template] = NAMES,
    notices: Sequence[Template] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where licences are named or granted in every whole text: the id, ``n_words`` and ``places``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  A place has the ``label`` of its template, ``named`` for
    the entries of ``names``, its ``first_word`` (from 0), its ``length`` in
    words and a ``score``, the share of the template that stands there.  Null
    and empty texts have 0 words and no place.  Rows with null or repeated ids
    get a row each, an empty table gives none, and other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_scan(names, notices), f"id {kind}, n_words long, places {_PLACES}")
    return found.withColumnRenamed("id", id_column)


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or grants, to keep or drop it by its terms."""
    named = F.filter("places", lambda p: p["named"])
    firsts = F.transform("named", lambda p: p["first_word"])
    return (
        find_licenses(read_raw(spark, folder, "documents"))
        .withColumn("named", named)
        .select(
            "doc_id",
            "n_words",
            F.size("named").cast("long").alias("n_base"),
            F.array_min(firsts).alias("first_word"),
            F.array_max(firsts).alias("last_word"),
            _labels(F.col("named")).alias("base_labels"),
            _labels(F.col("places")).alias("labels"),
            F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
        )
    )
