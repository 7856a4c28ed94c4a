"""Find the licence of every file of a source tree.

A licence notice is a span of words close to a template: the cosine of their
TF-IDF vectors, with document frequencies counted over all files.  What stands
before or after the notice, on the same line or not, does not count.  An SPDX
tag names the licence itself.  Files
without a notice of their own take the licence of the nearest directory above
them that holds a licence file.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.llm import words

# Licence names and, line by line, the wordings that stand for them: the sentences by which files refer to a
# licence, its standard header, and the title and opening words of its own text.
GNU_HEADER = ("under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
              "either version {} of the License, or (at your option) any later version")
GNU_NOTICE = "This work is licensed under the GNU {}General Public License, version {}"
GNU_TITLE = "GNU {}General Public License Version {}"


def gnu(kind: str, version: str, date: str) -> str:
    return "\n".join((GNU_NOTICE.format(kind, version), GNU_HEADER.format(kind, version), f"{GNU_TITLE.format(kind, version)}, {date}"))


def creative_commons(code: str, name: str) -> str:
    return (f"Licensed under CC {code} 4.0\nlicensed under a Creative Commons {name} 4.0 International License\n"
            f"Creative Commons {name} 4.0 International Public License")


TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0\nApache License Version 2.0, January 2004",
    "MIT": "Released under the MIT License\nlicensed under the MIT License\n"
           "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": gnu("", "3", "29 June 2007"),
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0\n"
               "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0\n"
               "Mozilla Public License Version 2.0 1. Definitions",
    "CC-BY-4.0": creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "GPL-2.0": gnu("", "2", "June 1991"),
    "LGPL-2.1": gnu("Lesser ", "2.1", "February 1999"),
    "LGPL-3.0": gnu("Lesser ", "3", "29 June 2007"),
    "AGPL-3.0": gnu("Affero ", "3", "19 November 2007"),
    "ISC": "Licensed under the ISC License\nPermission to use, copy, modify, and/or distribute this software for any purpose "
           "with or without fee is hereby granted",
    "Unlicense": "Released under the Unlicense\nThis is free and unencumbered software released into the public domain",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0\n"
               "Licensed under the Eclipse Public License, version 2.0\nEclipse Public License v 2.0",
    "proprietary": "All rights reserved",
}
# The two BSD licences begin alike; only the longer one forbids endorsement.
BSD_SECOND_CLAUSE = r"(?i)binary\s+form\s+must\s+reproduce"
BSD_THIRD_CLAUSE = r"(?i)endorse\s+or\s+promote"
# Words that turn a notice around when they stand before it, with only words in between that lead to a licence's name.
NEGATIONS = ("not", "never", "cannot")
LEADING = ("licensed", "released", "distributed", "published", "available", "under", "the", "terms", "of", "a")
# A licence without versions may be named by its title alone, on a line of its own.
MIT_TITLE = r"(?im)^[^\p{L}\n]*(?:the )?MIT licen[cs]e[^\p{L}\n]*$"
# Reserved rights are the licence only of files that grant none.
RESERVED = "proprietary"
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


class Model(NamedTuple):
    names: list[str]
    terms: np.ndarray
    weights: np.ndarray  # unit template vectors, one row per term
    idf: np.ndarray
    rare: float  # weight of a word that no template has
    sizes: list[int]  # words of each template
    versions: list[np.ndarray]  # words of each template that give the version, as numbers


def wordings(templates: dict[str, str]) -> list[tuple[str, str]]:
    return [(name, x) for name, text in templates.items() for x in text.splitlines()]


def hashes_of(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text."""
    found = words.scan(pa.array(texts, pa.string()), fold_case=True, plain=True)
    return np.split(found.hashes, found.first[1:-1])


def template_terms(templates: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all template words and how often each wording has them."""
    found = words.scan(pa.array([x for _, x in wordings(templates)], pa.string()), fold_case=True, plain=True)
    terms, which = np.unique(found.hashes, return_inverse=True)
    times = np.zeros((len(terms), len(found.counts)))
    np.add.at(times, (which, np.repeat(np.arange(len(found.counts)), found.counts)), 1)
    return terms, times


def learn(files: DataFrame, templates: dict[str, str] = TEMPLATES, text_col: str = "text") -> Model:
    """Weigh the template words by the number of files that hold them."""
    terms, times = template_terms(templates)

    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        rows = []
        for _, piece in words.chunks(texts):
            found = words.scan(piece, fold_case=True, plain=True)
            place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
            known = np.where(terms[place] == found.hashes, place, -1)
            rows += [np.unique(x[x >= 0]).astype(np.int32) for x in np.split(known, found.first[1:-1])]
        return pa.array(rows, pa.list_(pa.int32()))

    total = files.agg(F.count("*")).first()[0]
    counts = files.select(F.explode(held(F.col(text_col).cast("string"))).alias("term")).groupBy("term").count().collect()
    holding = np.zeros(len(terms))
    for r in counts:
        holding[r["term"]] = r["count"]
    idf = np.log((total + 1) / (holding + 1)) + 1
    weights = times * idf[:, None]
    named = hashes_of([re.sub(r"\D+", " ", name) for name, _ in wordings(templates)])
    versions = [np.intersect1d(*pair) for pair in zip(named, hashes_of([x for _, x in wordings(templates)]), strict=True)]
    return Model([name for name, _ in wordings(templates)], terms, weights / np.linalg.norm(weights, axis=0), idf, float(np.log(total + 1) + 1),
                 times.sum(axis=0).astype(int).tolist(), versions)


def best_span(hashes: list[int], idf: list[float], weights: list[float]) -> float:
    """The highest cosine with a template of the spans that begin with the first of these words."""
    times: dict[int, int] = {}
    dot = square = best = 0.0
    for word, x, weight in zip(hashes, idf, weights, strict=True):
        n = times.get(word, 0)
        times[word] = n + 1
        square += x * x * (2 * n + 1)
        if weight:
            dot += x * weight
            best = max(best, dot / square**0.5)
    return best


def notice(text: Column, model: Model, least: float = 0.75) -> Column:
    """``struct<license, score>`` of an SPDX tag, else of the span closest to a template; null below a cosine of ``least``.

    A span has at most twice the words of the template, and all numbers of the
    licence's version.  One that follows a word such as "not" says nothing.  Equal scores go to the
    template listed first.  Null and empty texts have no notice.
    """

    @F.arrow_udf("struct<license: string, score: double>")
    def find(texts: pa.Array) -> pa.Array:
        out: list[dict | None] = []
        negations, leading = (set(np.concatenate(hashes_of(list(x))).tolist()) for x in (NEGATIONS, LEADING))
        for _, piece in words.chunks(texts):
            found = words.scan(piece, fold_case=True, plain=True)
            place = np.minimum(np.searchsorted(model.terms, found.hashes), len(model.terms) - 1)
            known = model.terms[place] == found.hashes
            idf = np.where(known, model.idf[place], model.rare)
            at = np.flatnonzero(known)
            text_of = np.searchsorted(found.first, at, side="right") - 1
            best: list[tuple[bool, float, int] | None] = [None] * len(piece)
            for k, size in enumerate(model.sizes):
                weights = model.weights[place[at], k]
                own = np.flatnonzero(weights)
                weights, begins, texts_of = weights[own], at[own], text_of[own]
                # No span scores more than the root of the squared weights of its words.
                sums = np.concatenate(([0], np.cumsum(weights**2)))
                stops = np.minimum(begins + 2 * size, found.first[texts_of + 1])
                able = sums[np.searchsorted(begins, stops)] - sums[:-1] >= least**2 - 1e-9
                for i in np.flatnonzero(able).tolist():
                    span = slice(int(begins[i]), int(stops[i]))
                    score = best_span(found.hashes[span].tolist(), idf[span].tolist(),
                                      np.where(known[span], model.weights[place[span], k], 0).tolist())
                    mine = (model.names[k] != RESERVED, round(min(1.0, score), 12), -k)
                    if score < least or (best[texts_of[i]] is not None and mine <= best[texts_of[i]]):
                        continue
                    before = found.hashes[max(span.start - len(LEADING), int(found.first[texts_of[i]])):span.start].tolist()
                    told = next((x for x in reversed(before) if x not in leading), None)
                    if told not in negations and np.isin(model.versions[k], found.hashes[span]).all():
                        best[texts_of[i]] = mine
            out += [x and {"license": model.names[-x[2]], "score": x[1]} for x in best]
        return pa.array(out, pa.struct([("license", pa.string()), ("score", pa.float64())]))

    text = text.cast("string")
    tag = F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), F.regexp_extract(text, SPDX_TAG, 1))
    sure = lambda name: F.struct(name.alias("license"), F.lit(1.0).alias("score"))
    found = find(text)
    two_clauses = (found["license"] == "BSD-3-Clause") & text.rlike(BSD_SECOND_CLAUSE) & ~text.rlike(BSD_THIRD_CLAUSE)
    named = F.when(two_clauses, F.struct(F.lit("BSD-2-Clause").alias("license"), found["score"].alias("score"))).otherwise(found)
    granted = F.when(found["license"] != RESERVED, named)
    return F.when(tag != "", sure(tag)).otherwise(
        F.coalesce(granted, F.when(text.rlike(MIT_TITLE), sure(F.lit("MIT"))), found))


def folders_above(path: Column) -> Column:
    """All directories above a path, the root as an empty text."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES, path_col: str = "path",
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, path, license, score, source`` of every file.

    ``source`` is ``own`` for a notice in the file, else the licence file from
    which the licence is inherited; all three are null where neither exists.
    Where a directory has several licence files, the best match counts, then the
    first by name.  Files without a path inherit nothing.
    """
    model = learn(files, templates, text_col)
    own = files.select(F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"),
                       notice(F.col(text_col), model).alias("found"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    rank = F.struct(-F.col("found.score"), F.col("path").alias("file"), F.col("found.license").alias("license"),
                    F.col("found.score").alias("score"))
    holders = (own.filter(F.col("path").rlike(LICENCE_FILE) & F.col("found").isNotNull())
               .groupBy(folder.alias("folder")).agg(F.min(rank).alias("held")))
    # Directories are far fewer than files, so inheritance is settled once per directory.
    nearest = (own.filter("path is not null").select(folder.alias("own_folder")).distinct()
               .select("own_folder", F.explode(folders_above(F.concat("own_folder", F.lit("/x")))).alias("folder"))
               .join(holders, "folder").groupBy("own_folder")
               .agg(F.max_by("held", F.length("folder")).alias("held")))
    joined = own.withColumn("own_folder", folder).join(nearest, "own_folder", "left")
    mine = F.col("found").isNotNull()
    return joined.select(
        "doc_id", "path",
        F.when(mine, F.col("found.license")).otherwise(F.col("held.license")).alias("license"),
        F.when(mine, F.col("found.score")).otherwise(F.col("held.score")).alias("score"),
        F.when(mine, F.lit("own")).otherwise(F.col("held.file")).alias("source"))
