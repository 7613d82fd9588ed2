"""Licences of files: texts and headers compared with templates, and inheritance from the nearest directory.

Texts are sparse vectors of their terms, weighted by frequency and by how rare a term is among the
templates. A file's title, its whole text, its comment blocks, their paragraphs and at last single
sentences are compared in turn; the first of these steps that reaches the limit names the licence.
So a whole licence file isn't judged by one of its lines, and a header may be wrapped and commented
in any way. A file without a licence takes that of the licence file in its nearest ancestor
directory. Licence files are known by their names or, where files have none, by holding a whole
licence text and hardly anything else.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.textbytes import slices

#: Usual notices of each licence; whole licence texts lie in ``license_texts``, GNU notices follow from ``GNU``.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "BSD 2-Clause License"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
                     "Licensed under the BSD 3-Clause License", "BSD 3-Clause License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal",),
    "ISC": ("Released under the ISC License", "ISC License"),
    "MIT": ("Released under the MIT License", "MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/", "Mozilla Public License Version 2.0"),
    "proprietary": ("All rights reserved",),
}
#: Name, version and date of the GNU licences.
GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}
MIN_COSINE = 0.8
#: How like a whole licence text a text must be to count as a licence file without a name.
MIN_WHOLE = 0.9

#: What a text says that may name a licence.
_NOTICE = "(?i)licen[sc]e|all rights reserved|permission is hereby|permission to use|creative commons|redistribution and use"
_LICENCE_FILE = "(?i)^(licen[sc]e|copying)([.-].*)?$"
_TERM = re.compile("[a-z0-9]+(?:[.-][a-z0-9]+)*")


class Templates(NamedTuple):
    """Licence of each template, and for each term its rarity and its weight in every template."""

    names: list[str]
    rarity: dict[str, float]
    weights: dict[str, tuple[np.ndarray, np.ndarray]]


def whole_texts() -> list[tuple[str, str]]:
    """(licence, text) of every whole licence text."""
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files("sluice.llm").joinpath("license_texts").iterdir())


def template_texts() -> list[tuple[str, str]]:
    """(licence, text) of every template: whole texts, notices and SPDX tags."""
    texts = whole_texts()
    texts += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    for name, (title, version, date) in GNU.items():
        terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the {title}"
        texts += [(name, f"{title} Version {version}, {date}"), (name, f"This work is licensed under the {title}, version {version}"),
                  (name, f"{terms} version {version} as published by the Free Software Foundation"),
                  (name, f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version")]
    for name in sorted({name for name, _ in texts} - {"proprietary"}):
        texts += [(name, f"SPDX-License-Identifier: {name}{end}") for end in (("", "-only", "-or-later") if name in GNU else ("",))]
    return sorted(texts)


def _terms(text: str) -> dict[str, float]:
    """The text's terms with dampened frequencies; both spellings of licence are one."""
    counts = Counter(m.group() for m in _TERM.finditer(text.lower().replace("licence", "license")))
    return {term: 1 + math.log(n) for term, n in counts.items()}


def build_templates(texts: list[tuple[str, str]]) -> Templates:
    """Unit vectors of the templates, arranged by term."""
    vectors = [_terms(text) for _, text in texts]
    rarity = {term: math.log(1 + len(texts) / n) for term, n in Counter(term for v in vectors for term in v).items()}
    places: dict[str, list[tuple[int, float]]] = {term: [] for term in rarity}
    for i, vector in enumerate(vectors):
        norm = math.sqrt(sum((n * rarity[term]) ** 2 for term, n in vector.items()))
        for term, n in vector.items():
            places[term].append((i, n * rarity[term] / norm))
    weights = {term: (np.array([i for i, _ in own]), np.array([w for _, w in own])) for term, own in places.items()}
    return Templates([name for name, _ in texts], rarity, weights)


def closest(text: str, templates: Templates) -> tuple[float, str]:
    """Cosine and licence of the template most like ``text``."""
    scores, norm, unknown = np.zeros(len(templates.names)), 0.0, math.log(1 + len(templates.names))
    for term, n in _terms(text).items():
        weight = n * templates.rarity.get(term, unknown)
        norm += weight * weight
        if term in templates.weights:
            places, own = templates.weights[term]
            scores[places] += weight * own
    best = int(scores.argmax())
    return (round(float(scores[best]) / math.sqrt(norm), 9) if norm else 0.0), templates.names[best]  # rounded, so that equal texts tie


def _steps(text: str) -> Iterator[list[str]]:
    """What to compare in turn: title, whole text, blocks, paragraphs (also between empty comment lines), sentences and lines."""
    paragraphs = [p for p in re.split(r"\n(?:[^\w\n]*\n)+", text) if re.search(r"\w", p)]
    yield paragraphs[:1]
    yield [text]
    yield re.split(r"\n(?:[ \t\r]*\n)+", text)
    yield paragraphs
    yield [s for p in paragraphs if re.search(_NOTICE, p) for s in re.split(r"(?<=[.!?;])\s+", p) + re.split(r"\n|(?<=[.!?;])[ \t]+", p)]


def name_license(text: str, templates: Templates) -> tuple[float, str] | None:
    """(cosine, licence) of a text, or None. A reservation of all rights counts only beside no other licence."""
    reserved = None
    for parts in _steps(text):
        found = [closest(part, templates) for part in parts if re.search(_NOTICE, part)]
        found = [(cosine, name) for cosine, name in found if cosine >= MIN_COSINE]
        named = [f for f in found if f[1] != "proprietary"]
        if named:
            return max(named)
        reserved = max([*found, *([reserved] if reserved else [])], default=None)
    return reserved


def _scan(templates: Templates, whole: Templates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            best = [name_license(text, templates) if text else None for text in texts]
            alone = [b is not None and closest(text, whole)[0] >= MIN_WHOLE for b, text in zip(best, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([b and b[0] for b in best], pa.float64()), pa.array([b and b[1] for b in best], pa.string()),
                 pa.array(alone, pa.bool_())], names=["path", "cosine", "license", "whole"])

    return run


def scan_licenses(files: DataFrame, named: bool = True) -> DataFrame:
    """The licence of every file: (path, license, cosine, inherited_from).

    ``files`` has a unique ``path`` with ``/`` between directories, and ``text``; other columns are
    ignored. ``license`` is null where neither the text nor an ancestor directory has one;
    ``inherited_from`` names the directory it came from (empty for the root) and is null for a
    file's own licence. A null or empty text has none. Of several licence files in a directory
    the one with the best match counts, and of equal ones the last name in the alphabet.
    Where paths end in numbers instead of file names (``named=False``), a licence file is one
    that holds a whole licence text and hardly anything else.
    """
    text = F.col("text").cast("string")
    told = files.select(F.col("path").cast("string"), F.when(text.rlike(_NOTICE), text).alias("text"))
    scan = _scan(build_templates(template_texts()), build_templates(whole_texts()))
    rows = told.mapInArrow(scan, "path string, cosine double, license string, whole boolean")
    rows = stored(rows.select("path", "whole", F.when(F.col("license").isNotNull(), F.struct("cosine", "license")).alias("best")))
    parts = F.split("path", "/")
    folder = lambda depth: F.array_join(F.slice(parts, 1, depth), "/")
    licence_file = F.element_at(parts, -1).rlike(_LICENCE_FILE) if named else F.col("whole")
    licences = rows.filter(F.col("best").isNotNull() & licence_file).groupBy(
        folder(F.size(parts) - 1).alias("folder")).agg(F.max_by("best", F.struct("best.cosine", "best.license")).alias("given"))
    ancestors = rows.filter("best is null").select("path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts) - 1), folder)).alias("folder"))
    nearest = ancestors.join(stored(licences), "folder").groupBy("path").agg(
        F.max_by(F.struct("folder", "given"), F.length("folder")).alias("near"))
    found = F.coalesce("best", "near.given")
    return rows.join(nearest, "path", "left").select("path", found["license"].alias("license"), found["cosine"].alias("cosine"),
                                                     F.col("near.folder").alias("inherited_from"))
