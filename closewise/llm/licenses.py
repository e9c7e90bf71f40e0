"""License scan: named licenses by phrase, license notices by exact containment join.

A phrase such as "apache license" names a license wherever its words stand
together.  A notice is found by its wording instead: the join reports every
text block that holds at least ``threshold`` of a template's distinct words.
Notices of different licenses share most of their words, so a template also
names the words that tell it apart: all of ``needs`` must be in the block and
none of ``excludes``.

The join is exact.  Template words are ordered by how often they occur in all
texts, rarest first, and only they count in a block.  A block is compared with a
template only if

* it holds one of the template's first words in that order (prefix filter; a
  block without any of them cannot reach the threshold),
* it has enough template words (length filter), and
* from the first word they share on, in that order, both the template and the
  block have enough words left (positional filter).

Templates are a short list that every task carries; the texts are scanned in
place, with no shuffle beyond the counts of the template words.  A block is a
paragraph: lines up to an empty line.  Words are runs of ASCII letters,
digits and non-ASCII characters, A-Z lower-cased.  A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import (ALPHANUMERIC, Texts, Words, chunks, find_words, hash_ranges, scan, to_signed)

PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit"))



@dataclass(frozen=True)
class Notice:
    """The usual notice of a license, and the words that set it apart from similar ones."""

    label: str
    text: str
    needs: str = ""
    excludes: str = ""


# Notices as the licenses' publishers recommend them, by SPDX id.
TEMPLATES = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at", needs="apache 2"),
    Notice("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                         "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
           needs="warranties conditions"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                  "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                  "copies of the Software", needs="sublicense restriction"),
    Notice("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                               "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                               "the License, or (at your option) any later version", needs="gnu 3 later",
           excludes="lesser affero library"),
    Notice("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                               "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                               "the License, or (at your option) any later version", needs="gnu 2 later",
           excludes="lesser affero library"),
    Notice("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", needs="redistribution source binary"),
    Notice("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           needs="creative commons attribution 4", excludes="noncommercial nc sharealike sa noderivatives noderivs nd"),
    Notice("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           needs="creative commons noncommercial 4", excludes="sharealike sa noderivatives noderivs nd"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                      "was not distributed with this file, You can obtain one at", needs="mozilla 2"),
)
THRESHOLD = 0.8


def _hashed(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words of a few short texts and their hashes."""
    batch = next(chunks(pa.array(texts, pa.string()), 1 << 30)).lower()
    words = find_words(batch, ALPHANUMERIC)
    return words, hash_ranges(batch.data, words.starts, words.ends)


def _word_sets(texts: list[str]) -> list[np.ndarray]:
    words, hashes = _hashed(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]


def token_frequencies(docs: DataFrame, text: str, tokens: np.ndarray) -> dict[int, int]:
    """How many times each of the sorted ``tokens`` (word hashes) occurs in all texts."""

    def count(batch):
        total = np.zeros(len(tokens), np.int64)
        for texts in chunks(batch.column(0)):
            texts = texts.lower()
            words = find_words(texts, ALPHANUMERIC)
            hashes = hash_ranges(texts.data, words.starts, words.ends)
            at = np.minimum(np.searchsorted(tokens, hashes), len(tokens) - 1)
            total += np.bincount(at[tokens[at] == hashes], minlength=len(tokens))
        some = np.flatnonzero(total)
        yield [pa.array(to_signed(tokens[some])), pa.array(total[some])]

    counted = scan(docs, [text], count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect()
    return {row.token & 0xFFFFFFFFFFFFFFFF: row.n for row in counted}


@dataclass(frozen=True)
class Template:
    """A notice as places in the word order, rarest first, with the overlap a block must reach."""

    label: str
    words: np.ndarray
    needed: int
    needs: np.ndarray
    excludes: np.ndarray


class ContainmentIndex:
    """Prefix lists of the notices under one global word order."""

    def __init__(self, notices: tuple, frequencies: dict[int, int], threshold: float):
        sets = _word_sets([text for n in notices for text in (n.text, n.needs, n.excludes)])
        words = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        order = np.array(sorted(range(len(words)), key=lambda k: (frequencies.get(int(words[k]), 0), int(words[k]))), np.int64)
        self.known, self.place = words, np.argsort(order)
        self.templates: list[Template] = []
        self.prefixes: dict[int, list] = {}
        for notice, own, needs, excludes in zip(notices, sets[::3], sets[1::3], sets[2::3], strict=True):
            own, needs, excludes = (np.sort(self.place[np.searchsorted(words, w)]) for w in (own, needs, excludes))
            needed = max(1, int(np.ceil(threshold * len(own) - 1e-9)))
            for position, word in enumerate(own[:len(own) - needed + 1].tolist()):
                self.prefixes.setdefault(word, []).append((len(self.templates), position))
            self.templates.append(Template(notice.label, own, needed, needs, excludes))
        self.is_prefix = np.isin(np.arange(len(words)), list(self.prefixes))

    def matches(self, hashes: np.ndarray, blocks: np.ndarray):
        """(block, template, containment) of every block that holds a notice.

        ``blocks[i]:blocks[i + 1]`` are the words of block i.
        """
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        ours = np.flatnonzero(self.known[at] == hashes)
        places = self.place[at[ours]]
        hits = ours[self.is_prefix[places]]
        for block in np.unique(np.searchsorted(blocks, hits, "right") - 1).tolist():
            low, high = np.searchsorted(ours, blocks[block:block + 2])
            own, done = np.unique(places[low:high]), set()
            for k, word in enumerate(own.tolist()):
                for number, position in self.prefixes.get(word, ()):
                    template = self.templates[number]
                    # the first word that both hold decides, since those before it are not shared
                    if number in done:
                        continue
                    done.add(number)
                    if min(len(template.words) - position, len(own) - k) < template.needed:
                        continue
                    overlap = len(np.intersect1d(template.words, own, assume_unique=True))
                    if (overlap >= template.needed and np.isin(template.needs, own).all()
                            and not np.isin(template.excludes, own).any()):
                        yield block, template, overlap / len(template.words)


def _paragraphs(texts: Texts, words: Words) -> np.ndarray:
    """Word positions at which blocks begin, and the number of words at the end."""
    newline = np.flatnonzero(texts.data == 10)
    empty = newline[1:][np.diff(newline) == 1]
    cuts = np.concatenate([np.searchsorted(words.starts, empty), words.rows])
    return np.unique(np.append(cuts, len(words.starts)))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: tuple = PHRASES,
                  templates: tuple = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: where licenses are named, and which notices its blocks hold.

    ``n_base`` counts the phrase places, ``first_word`` and ``last_word`` are
    the smallest and largest word number at which one starts (null without
    any), ``base_labels`` the licenses named, ``labels`` those and the found
    notices, ``score`` the largest containment of a found notice, else 0.
    """
    tokens = _word_sets([part for n in templates for part in (n.text, n.needs, n.excludes)])
    frequencies = token_frequencies(docs, text, np.unique(np.concatenate(tokens)))
    index = ContainmentIndex(templates, frequencies, threshold)
    named, hashed = _hashed([phrase for phrase, _ in phrases])
    patterns = [(hashed[a:b], label) for a, b, (_, label) in
                zip(named.rows[:-1], named.rows[1:], phrases, strict=True)]

    def find(batch):
        for texts in chunks(batch.column(1)):
            texts = texts.lower()
            words = find_words(texts, ALPHANUMERIC)
            hashes = hash_ranges(texts.data, words.starts, words.ends)
            n = len(texts)
            places, base = [[] for _ in range(n)], [set() for _ in range(n)]
            for pattern, label in patterns:
                at = np.flatnonzero(hashes[:len(hashes) - len(pattern) + 1] == pattern[0])
                for k in range(1, len(pattern)):
                    at = at[hashes[at + k] == pattern[k]]
                rows = np.searchsorted(words.rows, at, "right") - 1
                inside = at + len(pattern) <= words.rows[rows + 1]
                for word, row in zip(at[inside].tolist(), rows[inside].tolist(), strict=True):
                    places[row].append(word - int(words.rows[row]))
                    base[row].add(label)
            every, score = [set(b) for b in base], np.zeros(n)
            blocks = _paragraphs(texts, words)
            for block, template, share in index.matches(hashes, blocks):
                row = int(np.searchsorted(words.rows, blocks[block], "right")) - 1
                every[row].add(template.label)
                score[row] = max(score[row], share)
            yield [batch.column(0).slice(texts.first, n), pa.array(words.counts(), pa.int64()),
                   pa.array([len(p) for p in places], pa.int64()),
                   pa.array([min(p, default=None) for p in places], pa.int64()),
                   pa.array([max(p, default=None) for p in places], pa.int64()),
                   pa.array([",".join(sorted(b)) for b in base], pa.string()),
                   pa.array([",".join(sorted(e)) for e in every], pa.string()), pa.array(score)]

    kind = docs.schema[doc_id].dataType.simpleString()
    return scan(docs, [doc_id, text], find,
                f"{doc_id} {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                "base_labels string, labels string, score double")
