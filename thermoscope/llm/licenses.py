"""Licences of files: SPDX tags, whole licence texts and TF-IDF cosine to known notices, then inheritance from the nearest directory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (licence, a notice by which files refer to it or that its text begins with)
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
#: what the Affero licence adds to the terms that it shares with GPL-3.0
AFFERO = (
    "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, "
    "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a "
    "computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your "
    "version by providing access to the Corresponding Source from a network server at no charge, through some standard or "
    "customary means of facilitating copying of software."
)
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([-._].*)?$"


def licence_texts() -> dict[str, str]:
    """The whole texts of common licences."""
    texts = {f.stem: f.read_text() for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return texts | {"AGPL-3.0": f"{texts['GPL-3.0']} {AFFERO}"}


def triples(text: str) -> set[tuple[str, str, str]]:
    words = re.findall(r"[a-z]{2,}", text.lower())
    return set(zip(words, words[1:], words[2:]))


class Texts:
    """Finds whole licence texts, also inside longer files, by the share of their word triples."""

    def __init__(self, texts: dict[str, str], min_share: float = 0.8):
        self.triples = {name: triples(text) for name, text in texts.items()}
        self.min_share = min_share

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence and its share. Of licences that contain each other the one with more found than missing triples wins."""
        found: tuple[int, float, str | None] = (0, 0.0, None)
        lowered = (text or "").lower()
        if "warrant" in lowered or "gnu lesser" in lowered:  # one of them is in every licence text
            have = triples(lowered)
            for name, known in self.triples.items():
                n = len(known & have)
                if n >= self.min_share * len(known):
                    found = max(found, (2 * n - len(known), n / len(known), name))
        return found[2], found[1]


def spdx(text: str | None) -> str | None:
    """The licence, or the expression of several, that an SPDX tag names, without "-only" and "-or-later"."""
    tag = SPDX.search(text or "")
    return re.sub(r"(-only|-or-later|\+)(?![\w.-])", "", tag[1]) if tag else None


class Notices:
    """Sparse TF-IDF vectors of notices; a word that is in none of them has the weight of the rarest."""

    def __init__(self, notices: list[tuple[str, str]], min_cosine: float):
        self.names = [name for name, _ in notices]
        counts = [{w: words.count(w) for w in words} for words in (WORD.findall(text.lower()) for _, text in notices)]
        vocabulary = sorted({w for c in counts for w in c})
        self.idf = {w: 1 + float(np.log((1 + len(counts)) / (1 + sum(w in c for c in counts)))) for w in vocabulary}
        self.unknown = 1 + float(np.log(1 + len(counts)))
        self.column = {w: i for i, w in enumerate(vocabulary)}
        self.vectors = np.array([[c.get(w, 0) * self.idf[w] for w in vocabulary] for c in counts])
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.min_cosine = min_cosine
        # short words alone can't reach the least cosine with any notice: a passage needs one of the others
        order = sorted(vocabulary, key=lambda w: (len(w), w))
        reach = np.sqrt(np.cumsum(self.vectors[:, [self.column[w] for w in order]] ** 2, axis=1)).max(axis=0)
        self.cues = [w for w, r in zip(order, reach) if r >= min_cosine]

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose notice is closest to a paragraph or line of the text, and the cosine.

        Lines of a paragraph that is close to a notice itself can't name another
        licence: wrapped notices of several versions share their first line.
        """
        lowered = (text or "").lower()
        found: tuple[float, str | None] = (0.0, None)
        if any(cue in lowered for cue in self.cues):
            for paragraph in dict.fromkeys(re.split(r"\n(?:[^\w\n]*\n)+", lowered)):
                whole = None
                for passage in dict.fromkeys([paragraph, *paragraph.split("\n")]):
                    if any(cue in passage for cue in self.cues):
                        cosine, name = self._cosine(WORD.findall(passage))
                        if cosine >= self.min_cosine and whole in (None, name):
                            whole = name if passage is paragraph else whole
                            if cosine > found[0]:
                                found = (cosine, name)
        return found[1], found[0]

    def _cosine(self, words: list[str]) -> tuple[float, str]:
        counts: dict[str, int] = {}
        for w in words:
            counts[w] = counts.get(w, 0) + 1
        weights = {w: n * self.idf.get(w, self.unknown) for w, n in counts.items()}
        shared = [w for w in weights if w in self.column]
        if not shared:
            return 0.0, self.names[0]
        dots = self.vectors[:, [self.column[w] for w in shared]] @ np.array([weights[w] for w in shared])
        best = int(dots.argmax())
        return float(dots[best] / np.sqrt(sum(x * x for x in weights.values()))), self.names[best]


def notice(text: Column | str, notices: list[tuple[str, str]] = NOTICES, min_cosine: float = 0.7) -> Column:
    """Struct column (license, cosine) for the licence that each whole text names or contains.

    An SPDX tag comes first (cosine 1), then a whole licence text (the share of it that
    is there), then the notice that a paragraph or line is closest to. Null and 0 if none reaches ``min_cosine``, as for null and empty texts. Of equal
    cosines the earlier notice wins.
    """

    texts_of = licence_texts()

    @F.arrow_udf("license string, cosine double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, whole = Notices(notices, min_cosine), Texts(texts_of)

        def best(text: str | None) -> tuple[str | None, float]:
            tag = spdx(text)
            if tag:
                return tag, 1.0
            found = whole.best(text)
            return found if found[0] else known.best(text)

        for texts in batches:
            found = list(zip(*map(best, texts.to_pylist()))) or [(), ()]
            yield pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())], ["license", "cosine"])

    return run(text)


def file_licenses(files: DataFrame, key: str, path: str = "path", text: str = "text", **options) -> DataFrame:
    """The licence of each file: its own notice's, or that of the nearest directory above with a licence file.

    Returns ``key``, ``path``, license, cosine (of its own notice, else 0) and
    licensed_by: the directory that the licence comes from, or null for an own notice
    and where there is none. Of several licence files in a directory the closest to
    its notice counts, then the first by name. A null path lies in no directory.
    ``options`` go to ``notice``. Only directories, not files, are joined to their
    ancestors.
    """
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"), notice(text, **options).alias("own"))
    rows = rows.select("key", "path", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1).alias("directory"), "own.*")
    licence_file = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE)
    given = rows.where(licence_file & F.col("license").isNotNull()).groupBy("directory")
    given = given.agg(F.min(F.struct(-F.col("cosine"), "license")).getField("license").alias("given"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.concat_ws("/", F.slice(parts, 1, n)).alias("ancestor")))
    directories = rows.select("directory").distinct().select("directory", F.inline(above).alias("depth", "ancestor"))
    nearest = directories.join(given.withColumnRenamed("directory", "ancestor"), "ancestor").groupBy("directory")
    nearest = nearest.agg(F.max(F.struct("depth", "ancestor", "given")).alias("nearest"))
    inherited = F.col("license").isNull()
    return rows.join(nearest, "directory", "left").select(
        F.col("key").alias(key),
        F.col("path").alias(path),
        F.coalesce("license", "nearest.given").alias("license"),
        "cosine",
        F.when(inherited, F.col("nearest.ancestor")).alias("licensed_by"),
    )
