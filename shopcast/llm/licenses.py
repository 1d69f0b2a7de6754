"""Finding the licence of every file: from its own notice, or from the folders above it.

An SPDX tag names the licence outright. Otherwise the whole file, the comment it begins with and
each of its paragraphs are compared with full licence texts and standard headers, and then each
sentence with short notices, by the cosine of their TF-IDF vectors. A licence file speaks for its folder and all folders below it that have none of their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.tables import broadcast_if_small
from shopcast.llm.words import LETTERS_AND_DIGITS, Words, hash_words, text_buffer, text_slices
from shopcast.runtime import stored_copy

#: Sentences by which licences are announced in headers, or that only their full text has.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Files that speak for their folder, such as LICENSE, LICENSE-MIT and COPYING.txt, in lower case.
LICENSE_FILE = "^(license|licence|unlicense|copying|notice)([^a-z].*)?$"

#: Full texts (<licence>.txt) and standard headers (<licence>.header.txt).
TEXTS_FOLDER = Path(__file__).with_name("license_texts")

SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(?P<id>\(*[\w.+-]*\w\+?\)*(?: +(?:OR|AND|WITH) +\(*[\w.+-]*\w\+?\)*)*)"

#: The comment that a file begins with, after a line for the shell.
FIRST_COMMENT = re.compile(
    rb"""\s*+(?:\#![^\n]*+\n\s*+)?+
         (?P<comment>/\*.*?\*/ | <!--.*?--> | (?:[ \t]*+(?:\#|//|--|;|%)[^\n]*+(?:\n|\Z) | [ \t\r]*+\n)++)""",
    re.DOTALL | re.VERBOSE,
)

MIN_COSINE = 0.8


def file_licenses(
    files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """The licence of every file in `files` (doc_id, path, text).

    Columns: doc_id, path; own_license and cosine of the best match in the text, NULL below
    min_cosine (an SPDX tag counts as 1, and longer matches go before shorter ones); license, the file's own or that of the nearest folder above; license_folder, where
    an inherited one comes from ('' is the root). Several licence files in a folder count by the
    higher cosine, then by name. Rows with a NULL path inherit nothing; NULL texts have no notice.
    """
    matched = stored_copy(_own_licenses(files, notices, min_cosine), "license_notices")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.lower(F.regexp_extract("path", "[^/]*$", 0))
    declared = (
        matched.where(name.rlike(LICENSE_FILE) & F.col("own_license").isNotNull())
        .groupBy(folder.alias("above"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("order"), "own_license"))["own_license"].alias("folder_license"))
    )
    # The folder itself and all above it, each as a path; the root is ''.
    above = F.expr("transform(sequence(0, size(pieces)), n -> array_join(slice(pieces, 1, n), '/'))")
    nearest = (
        matched.where("own_license IS NULL AND path IS NOT NULL")
        .select(folder.alias("folder"))
        .distinct()
        .withColumn("pieces", F.split("folder", "/"))
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "folder_license")).alias("found"))
    )
    nearest = broadcast_if_small(stored_copy(nearest, "folder_licenses"))
    return matched.withColumn("folder", folder).join(nearest, "folder", "left").select(
        "doc_id",
        "path",
        "own_license",
        "cosine",
        F.coalesce("own_license", "found.folder_license").alias("license"),
        F.when(F.col("own_license").isNull(), F.col("found.above")).alias("license_folder"),
    )


def _own_licenses(files: DataFrame, notices: tuple[tuple[str, str], ...], min_cosine: float) -> DataFrame:
    """doc_id, path, own_license and cosine of each file."""
    matchers = (TextMatcher(license_texts(), min_cosine), NoticeMatcher(notices, min_cosine))
    all_terms = np.union1d(*(m.terms for m in matchers))
    shared = files.sparkSession.sparkContext.broadcast(all_terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many sentences each word of the notices occurs, and their total under -1."""
        terms, total = shared.value, 0
        seen = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                _, words, _ = _sentences(part.column("text"))
                sentence, term = _known_words(words, terms)
                seen += np.bincount(np.unique(sentence * len(terms) + term) % len(terms), minlength=len(terms))
                total += int(np.count_nonzero(np.diff(words.offsets)))
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(len(terms))]), pa.array([total, *seen])], names=["term", "n"])

    counts = files.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    by_term = {r.term: r.n for r in counts}
    for matcher in matchers:
        place = np.searchsorted(all_terms, matcher.terms).tolist()
        matcher.weigh({-1: by_term.get(-1, 0)} | {i: by_term.get(t, 0) for i, t in enumerate(place)})
    weighed = files.sparkSession.sparkContext.broadcast(matchers)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                tags = pc.struct_field(pc.extract_regex(texts, SPDX_TAG), 0).to_pylist()
                found = [[(tag, 1.0) if tag else (None, None) for tag in tags]]
                found += [list(zip(*matcher.match(texts))) for matcher in weighed.value]
                best = [next((x for x in ways if x[0]), (None, None)) for ways in zip(*found)]
                licenses, cosines = [x[0] for x in best], [x[1] for x in best]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("path"), pa.array(licenses, pa.string()), pa.array(cosines, pa.float64())],
                    names=["doc_id", "path", "own_license", "cosine"],
                )

    return files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text").mapInArrow(
        match, "doc_id long, path string, own_license string, cosine double"
    )


def _sentences(texts: pa.Array) -> tuple[np.ndarray, Words, np.ndarray]:
    """Sentence bounds, the words of all sentences, and the text of each sentence.

    A sentence ends at a line's end or at a blank after a full stop.
    """
    data, offsets = text_buffer(texts)
    ends = data == 10
    ends[1:] |= (data[1:] == 32) & (data[:-1] == 46)
    bounds = np.union1d(offsets, np.flatnonzero(ends))
    return bounds, hash_words(data, bounds, LETTERS_AND_DIGITS), np.searchsorted(offsets, bounds[:-1], side="right") - 1


def _known_words(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentence and term of every word that is among the sorted hashes `terms`."""
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words.hashes)
    return np.searchsorted(words.offsets, known, side="right") - 1, place[known]


def license_texts() -> list[tuple[str, str]]:
    """Licences with their full texts, standard headers, and the paragraph of a header that names them."""
    texts = [(p.name.removesuffix(".txt"), p.read_text("utf-8")) for p in sorted(TEXTS_FOLDER.glob("*.txt"))]
    full = dict(texts)
    # The AGPL is the GPL under another name but for one section.
    affero = re.sub("GNU General Public", "GNU Affero General Public", full["GPL-3.0"], flags=re.IGNORECASE)
    texts.append(("AGPL-3.0", affero))
    texts += [(name, text.split("\n\n")[0]) for name, text in full.items() if name.endswith(".header")]
    return [(name.removesuffix(".header"), text) for name, text in texts]


class TextMatcher:
    """TF-IDF vectors of whole licence texts and headers. Other words weigh as much as the rarest could."""

    def __init__(self, texts: list[tuple[str, str]], min_cosine: float):
        self.licenses = [name for name, _ in texts]
        self.min_cosine = min_cosine
        words = hash_words(*text_buffer(pa.array([text for _, text in texts], pa.string())), LETTERS_AND_DIGITS)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        self.vectors = np.zeros((len(self.terms), len(texts)))
        np.add.at(self.vectors, (term, np.repeat(np.arange(len(texts)), np.diff(words.offsets))), 1)

    def weigh(self, counts: dict[int, int]) -> None:
        """Take the number of sentences by term, and of all under -1."""
        total = counts.get(-1, 0) + 1
        self.rarest = math.log(1 + total)
        self.weights = np.array([math.log(1 + total / (1 + counts.get(i, 0))) for i in range(len(self.terms))])
        self.vectors *= self.weights[:, None]
        self.vectors /= np.linalg.norm(self.vectors, axis=0)

    def match(self, texts: pa.Array) -> tuple[list[str | None], list[float | None]]:
        """The licence and cosine of each text as a whole, else of its first comment, else of its best paragraph."""
        data, offsets = text_buffer(texts)
        words = hash_words(data, offsets, LETTERS_AND_DIGITS)
        best: list[tuple[float, str] | None] = [None] * len(texts)
        whole = (words.offsets[:-1], words.offsets[1:])
        for first, end in (whole, _first_comments(data, offsets, words), _paragraphs(data, offsets, words)):
            owner = np.searchsorted(words.offsets, first, side="right") - 1
            level: dict[int, tuple[float, str]] = {}
            for unit, found in self._similar(words.hashes, first, end):
                text = int(owner[unit])
                level[text] = min(found, level.get(text, found))
            for text, found in level.items():
                best[text] = best[text] or found
        return [b and b[1] for b in best], [b and min(1.0, -b[0]) for b in best]

    def _similar(self, hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, tuple[float, str]]]:
        """The runs of words first to end that reach min_cosine, with the negative cosine and the licence."""
        lengths = end - first
        if not lengths.sum():
            return
        unit = np.repeat(np.arange(len(first)), lengths)
        mine = hashes[np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(len(unit))]
        order = np.lexsort((mine, unit))
        mine, unit = mine[order], unit[order]
        new = np.flatnonzero(np.append(True, (mine[1:] != mine[:-1]) | (unit[1:] != unit[:-1])))
        counts, mine, unit = np.diff(np.append(new, len(mine))), mine[new], unit[new]
        term = np.minimum(np.searchsorted(self.terms, mine), len(self.terms) - 1)
        known = self.terms[term] == mine
        values = counts * np.where(known, self.weights[term], self.rarest)
        norm = np.bincount(unit, values**2, minlength=len(first))
        # No cosine exceeds the share of known words.
        share = np.bincount(unit, values**2 * known, minlength=len(first))
        for u in np.flatnonzero((share > 0) & (share >= self.min_cosine**2 * norm * (1 - 1e-9))).tolist():
            a, b = np.searchsorted(unit, [u, u + 1])
            cosines = (values[a:b] * known[a:b]) @ self.vectors[term[a:b]] / math.sqrt(norm[u])
            found = min((-round(c, 9), name) for c, name in zip(cosines.tolist(), self.licenses))
            if -found[0] >= self.min_cosine:
                yield u, found


def _first_comments(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the comment at the start of each text that has one."""
    whole = data.tobytes()
    found = (FIRST_COMMENT.match(whole, a, b) for a, b in zip(offsets.tolist(), offsets[1:].tolist()))
    spans = np.array([m.span("comment") for m in found if m], dtype=np.int64).reshape(-1, 2)
    first, end = np.searchsorted(words.starts, spans.T)
    return first[end > first], end[end > first]


def _paragraphs(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each run of lines with words."""
    lines = np.searchsorted(words.starts, np.union1d(offsets, np.flatnonzero(data == 10)))
    breaks = np.union1d(words.offsets, lines[1:][lines[1:] == lines[:-1]])
    return breaks[:-1], breaks[1:]


class NoticeMatcher:
    """TF-IDF vectors of notices. Words that no notice has weigh as much as the rarest could."""

    def __init__(self, notices: tuple[tuple[str, str], ...], min_cosine: float):
        self.licenses = [name for name, _ in notices]
        self.min_cosine = min_cosine
        texts = pa.array([text.replace("\n", " ") for _, text in notices], pa.string())
        words = hash_words(*text_buffer(texts), LETTERS_AND_DIGITS)
        self.terms = np.unique(words.hashes)
        self.notices = [
            Counter(np.searchsorted(self.terms, words.hashes[a:b]).tolist())
            for a, b in zip(words.offsets, words.offsets[1:])
        ]

    def weigh(self, counts: dict[int, int]) -> None:
        """Take the number of sentences by term, and of all under -1."""
        total = counts.get(-1, 0) + 1
        self.rarest = math.log(1 + total)
        self.weights = np.array([math.log(1 + total / (1 + counts.get(i, 0))) for i in range(len(self.terms))])
        self.vectors = defaultdict(list)  # by term: notice and its weight in the normed vector
        for notice, terms in enumerate(self.notices):
            norm = math.sqrt(sum((n * self.weights[t]) ** 2 for t, n in terms.items()))
            for t, n in terms.items():
                self.vectors[t].append((notice, n * self.weights[t] / norm))

    def match(self, texts: pa.Array) -> tuple[list[str | None], list[float | None]]:
        """The licence and cosine of each text's best sentence, if it reaches min_cosine."""
        _, words, owner = _sentences(texts)
        sentence, term = _known_words(words, self.terms)
        n = len(owner)
        known = np.bincount(sentence, self.weights[term], minlength=n) ** 2
        others = (np.diff(words.offsets) - np.bincount(sentence, minlength=n)) * self.rarest**2
        # No cosine exceeds the share of known words, of which `known` is an upper bound.
        worth = (known > 0) & (known >= self.min_cosine**2 * (known + others) * (1 - 1e-9))
        best: list[tuple[float, str] | None] = [None] * len(texts)
        first = np.searchsorted(sentence, np.arange(n + 1))
        for s in np.flatnonzero(worth).tolist():
            mine = Counter(term[first[s] : first[s + 1]].tolist())
            hashes = words.hashes[words.offsets[s] : words.offsets[s + 1]].tolist()
            unknown = Counter(h for h in hashes if h not in self._term_set)
            norm = sum((k * self.weights[t]) ** 2 for t, k in mine.items())
            norm = math.sqrt(norm + sum((k * self.rarest) ** 2 for k in unknown.values()))
            cosines: dict[int, float] = defaultdict(float)
            for t, k in mine.items():
                for notice, weight in self.vectors[t]:
                    cosines[notice] += k * self.weights[t] * weight / norm
            found = min((-round(c, 9), self.licenses[notice]) for notice, c in cosines.items())
            if -found[0] >= self.min_cosine and (best[owner[s]] is None or found < best[owner[s]]):
                best[owner[s]] = found
        return [b and b[1] for b in best], [b and min(1.0, -b[0]) for b in best]

    @property
    def _term_set(self) -> set[int]:
        if "_terms" not in self.__dict__:
            self._terms = set(self.terms.tolist())
        return self._terms
