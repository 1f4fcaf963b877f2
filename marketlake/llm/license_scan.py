"""Finds license notices and license texts, whole or in part.

Templates and texts are compared by fingerprints: hashes of word runs, of which winnowing
keeps the smallest in every window.  An inverted index of the templates' fingerprints picks
candidate places, and a banded alignment of the template with the words around each place
gives the matched fraction of the template and the span in the text.

- Notices ("Licensed under ...") are short: a place counts if most of the notice matches.
  Notices of different licenses can differ in one word, so the name and version that a
  template has in braces must stand in the span as they are.
- License texts are long and often quoted in part: a passage of ``LEAST_PASSAGE`` matched
  words counts.  The alignment moves along in pieces and starts each where the last one
  ended, so words added or left out don't add up to more than the band allows.

Where matches overlap, the one with more matched words counts; of equal ones, that which
covers more of its template.  A passage that several licenses share thus goes to the shortest
of them.  The index is as large as the templates and is sent to every task.  Null and empty
texts have no matches; repeated rows each have theirs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.words import WORD, window_hashes, word_hashes
from marketlake.sources.tables import read_table

RUN = 3
WINDOW = 2
BAND = 6
MIN_COVERAGE = 0.75
# License texts: longer runs, as a place needs fewer and surer fingerprints.
TEXT_RUN = 5
TEXT_WINDOW = 8
PIECE = 20
LEAST_PASSAGE = 40
PUNCTUATION = ".,;:!?()[]{}<>\"'*#/|-_"

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} "
    "as published by the Free Software Foundation, either {{version {version}}} of the License"
)
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = (("GPL", "2.0", "2"), ("GPL", "3.0", "3"), ("LGPL", "2.1", "2.1"), ("LGPL", "3.0", "3"), ("AGPL", "3.0", "3"))
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices by which works state their license, with what tells it apart in braces.  The names are
# SPDX identifiers, or those of a family where a notice doesn't say which member it means.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the {Apache License}, {Version 2.0}",
        "Licensed under the {Apache License 2.0}",
        "Licensed under the {Apache 2.0} License",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "Apache": ("Licensed under the {Apache License}",),
    "MIT": (
        "Released under the {MIT} License",
        "Licensed under the {MIT} License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "ISC": (
        "Licensed under the {ISC} License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "MPL-2.0": (
        "Licensed under the {Mozilla Public License}, {version 2.0}",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}",
    ),
    "BSD-2-Clause": ("Licensed under the {BSD 2-Clause} License",),
    "BSD-3-Clause": (
        "Licensed under the {BSD 3-Clause} License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    "BSD": (
        "Licensed under the {BSD} License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    **{short: (f"This work is licensed under the {{{name}}}",) for short, name in GNU.items()},
    **{f"{short}-{spdx}": (
        f"This work is licensed under the {{{GNU[short]}}}, {{version {version}}}",
        f"Licensed under the {{{GNU[short]} v{version}}}",
        f"Licensed under the {{{short}v{version}}} license",
        GNU_NOTICE.format(name=GNU[short], version=version),
    ) for short, spdx, version in GNU_VERSIONS},
    **{f"CC-{short}-{version}": (
        f"Licensed under {{CC {short} {version}}}",
        f"This work is licensed under a Creative Commons {{{name} {version}}} {reach} License",
    ) for short, name in CREATIVE_COMMONS.items() for version, reach in (("4.0", "International"), ("3.0", "Unported"))},
}


AFFERO_SECTION = (
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently "
    "offer all users interacting with it remotely through a computer network (if your version supports such interaction) an "
    "opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a "
    "network server at no charge, through some standard or customary means of facilitating copying of software."
)


def license_texts() -> dict[str, str]:
    """The terms of common licenses by SPDX identifier, without the advice that follows them."""
    files = (file for file in resources.files("marketlake.llm").joinpath("licenses").iterdir() if file.name.endswith(".txt"))
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0] for file in files}
    # The Affero license is the general one under its own name, with a section on network use.
    affero = re.sub(r"(?i)GNU\s+General\s+Public\s+License", "GNU Affero General Public License", texts["GPL-3.0"])
    return dict(sorted(texts.items())) | {"AGPL-3.0": f"{affero}\n{AFFERO_SECTION}"}


def normal_words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Lower-cased words without outer punctuation, and their offsets."""
    found, places = [], []
    for match in WORD.finditer(text):
        word = match[0].strip(PUNCTUATION).lower()
        if word:
            found.append(word)
            places.append(match.span())
    return found, places


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the fingerprints among the hashes of a text's word runs."""
    if len(runs) <= window:
        return np.arange(len(runs))
    windows = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: list[str], text: list[str], start: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order near ``start``, and the first and last matched place.

    Template word i can match only text words within ``band`` places of ``start`` + i.
    """
    # row[k]: matched words, first and last place, over the text before place low + k.
    row = [(0, -1, -1)] * (2 * band + 2)
    for i, word in enumerate(template):
        low = start + i - band
        new = [row[1]]
        for k in range(1, 2 * band + 2):
            at = low + k - 1
            above = row[k + 1] if k + 1 < len(row) else row[-1]
            best = max(above, new[-1], key=lambda v: v[:2])
            if 0 <= at < len(text) and text[at] == word:
                count, first, _ = row[k]
                match = (count + 1, first if count else at, at)
                best = max(best, match, key=lambda v: v[:2])
            new.append(best)
        row = new
    return row[-1]


def states(words: list[str], phrases: list[str]) -> bool:
    """Whether all ``phrases`` stand among ``words``, unbroken and in order."""
    text, at = f" {' '.join(words)} ", 0
    for phrase in phrases:
        at = text.find(f" {phrase} ", at) + 1
        if at == 0:
            return False
    return True


def follow(template: list[str], text: list[str], place: int, at: int) -> tuple[int, int, int]:
    """Words matched along a passage that template and text share at ``place`` and ``at``, and its first and last place in the text."""
    while place and at and template[place - 1] == text[at - 1]:
        place, at = place - 1, at - 1
    matched, first = 0, at
    while place < len(template) and at < len(text):
        part, ahead = template[place : place + PIECE], text[at : at + PIECE + BAND]
        if part == ahead[: len(part)]:
            count, last = len(part), len(part) - 1
        else:
            count, _, last = align(part, ahead, 0)
        if count < MIN_COVERAGE * len(part):
            break
        matched, place, at = matched + count, place + len(part), at + last + 1
    while place < len(template) and at < len(text) and template[place] == text[at]:
        matched, place, at = matched + 1, place + 1, at + 1
    return matched, first, at - 1


class TextIndex:
    """Winnowed fingerprints of license texts, sorted, with the texts and positions that have them."""

    def __init__(self, texts: dict[str, str]):
        self.texts = [(name, normal_words(text)[0]) for name, text in texts.items()]
        entries = []
        for number, (_, found) in enumerate(self.texts):
            runs = window_hashes(word_hashes(found), TEXT_RUN)
            entries += [(int(runs[place]), number, int(place)) for place in winnow(runs, TEXT_WINDOW)]
        entries.sort()
        self.known = np.array([value for value, _, _ in entries], np.uint64)
        self.places = [(number, place) for _, number, place in entries]

    def passages(self, found: list[str], hashes: np.ndarray) -> list[tuple[int, float, int, int, str]]:
        """(matched words, coverage, first and last place, license) of each long enough passage."""
        runs = window_hashes(hashes, TEXT_RUN)
        kept = winnow(runs, TEXT_WINDOW)
        low, high = (np.searchsorted(self.known, runs[kept], side) for side in ("left", "right"))
        hits = [(*self.places[k], int(kept[i])) for i in np.flatnonzero(high > low) for k in range(low[i], high[i])]
        # A passage has several fingerprints at about the same distance from the template's.
        near = Counter((number, (at - place) // PIECE) for number, place, at in hits)
        out, ends = [], {}
        for number, place, at in sorted(hits, key=lambda hit: hit[2]):
            shift = (at - place) // PIECE
            if at <= ends.get(number, -1) or sum(near[number, shift + d] for d in (-1, 0, 1)) < 2:
                continue
            name, template = self.texts[number]
            matched, first, last = follow(template, found, place, at)
            if matched >= LEAST_PASSAGE:
                ends[number] = last
                out.append((matched, matched / len(template), first, last, name))
        return out


class Index:
    """Winnowed fingerprints of all notices with the notices and positions that have them."""

    def __init__(self, templates: dict[str, tuple[str, ...]], texts: dict[str, str]):
        self.texts = TextIndex(texts)
        self.notices = [
            (name, normal_words(text)[0], [" ".join(normal_words(phrase)[0]) for phrase in re.findall(r"{(.*?)}", text)])
            for name, texts in templates.items() for text in texts]
        self.places: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, found, _) in enumerate(self.notices):
            runs = window_hashes(word_hashes(found), RUN)
            for at in winnow(runs, WINDOW):
                self.places[int(runs[at])].append((number, int(at)))
        self.known = np.array(sorted(self.places), np.uint64)

    def scan(self, text: str | None, min_coverage: float) -> list[tuple[str, float, int, int, str]]:
        """(license, coverage, start, end, matched text) of each notice or passage in ``text``."""
        found, spans = normal_words(text or "")
        if len(found) < RUN:
            return []
        hashes = word_hashes(found)
        runs = window_hashes(hashes, RUN)
        kept = winnow(runs, WINDOW)
        runs = runs[kept]
        hits = np.isin(runs, self.known)
        starts = {(number, int(at) - place) for at, value in zip(kept[hits], runs[hits])
                  for number, place in self.places[int(value)]}
        matches = self.texts.passages(found, hashes)
        for number, start in sorted(starts):
            name, template, phrases = self.notices[number]
            if not states(found[max(0, start - BAND) : start + len(template) + BAND], phrases):
                continue
            matched, first, last = align(template, found, start)
            if matched >= min_coverage * len(template) and states(found[first : last + 1], phrases):
                matches.append((matched, matched / len(template), first, last, name))
        out, taken = [], []
        for matched, coverage, first, last, name in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[4])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                start, end = spans[first][0], spans[last][1]
                out.append((name, coverage, start, end, text[start:end]))
        return sorted(out, key=lambda m: m[2])


def scan(
    df: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, texts: dict[str, str] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per notice or passage: ``doc_id``, license, matched fraction of the template, offsets and text.

    ``texts`` are license texts by name, those of ``license_texts`` unless given.
    """
    texts = license_texts() if texts is None else texts

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Index(templates, texts)
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"]) for match in index.scan(text, min_coverage)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end", "matched"])

    # Ids travel as text, since a null among them would turn the others into floating-point numbers.
    named = df.selectExpr("cast(doc_id as string) doc_id", "text")
    rows = named.mapInPandas(found, "doc_id string, license string, coverage double, start int, end int, matched string")
    return rows.withColumn("doc_id", rows["doc_id"].cast("long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices and passages of license texts in all documents."""
    return scan(read_table(spark, root, "documents").select("doc_id", "text"))
