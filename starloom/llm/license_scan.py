"""Licence notices in whole texts, by matching statistics and chained matches.

The words of all templates and phrases form one generalised suffix automaton.
Streaming a text through it gives, for every word, the longest run of words up
to it that occurs in some template. Runs that cannot grow further are chained
where they lie near each other in text and template order; a chain that covers
enough of its template is a licence span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.text_arrays import LOWER, KeyTable, byte_set, hash_spans, split_words, text_chunks

#: Phrases that are reported at every place where they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Wording of common notices and grants, with the label of each licence. Where notices of
#: several licences read alike, the third text must stand in full.
TEMPLATES = [
    ("mit", "Released under the MIT License", "MIT License"),
    ("mit", "Licensed under the MIT License", "MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3", "GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "GNU Lesser General Public License"),
    ("bsd", "Licensed under the BSD License", "BSD License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "BY-NC"),
    ("public-domain", "This is free and unencumbered software released into the public domain", "unencumbered software"),
]

WORD_BYTES = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

ADDED = """
    n_words long,
    phrases array<struct<label string, word long>>,
    spans array<struct<label string, first_word long, last_word long, covered double>>
"""


def words_of(text: str) -> list[str]:
    """Lower-cased words of a template, as the scan sees them."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


class LicenceAutomaton:
    """Suffix automaton of the words of several templates and phrases."""

    def __init__(self, templates: list[tuple[str, ...]], phrases: dict[str, str]):
        self.next, self.link, self.length = [{}], [-1], [0]
        self.labels = [t[0] for t in templates]
        texts = [words_of(t[1]) for t in templates]
        #: Where the words that must stand in full begin and end in each template.
        self.needed = [self._place(words, words_of(t[2])) if len(t) > 2 else (0, 0) for words, t in zip(texts, templates, strict=True)]
        self.sizes = [len(t) for t in texts]
        vocabulary = dict.fromkeys(w for t in [*texts, *map(words_of, phrases)] for w in t)
        spelled = [w.encode() for w in vocabulary]
        ends = np.cumsum([len(w) for w in spelled])
        data = np.frombuffer(b"".join(spelled), np.uint8)
        self.words = KeyTable(12)
        self.words.add(hash_spans(data, ends - [len(w) for w in spelled], ends))
        number = {w: k for k, w in enumerate(vocabulary)}
        for text in [*texts, *map(words_of, phrases)]:
            state = 0
            for word in text:
                state = self._extend(state, number[word])
        #: For each state, where its words end in each template that holds them.
        self.found: list[dict[int, int]] = [{} for _ in self.next]
        for template, text in enumerate(texts):
            state = 0
            for end, word in enumerate(text):
                state = up = self.next[state][number[word]]
                while up > 0:
                    self.found[up].setdefault(template, end)
                    up = self.link[up]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for phrase, label in phrases.items():
            state = 0
            for word in words_of(phrase):
                state = self.next[state][number[word]]
            for other in range(1, len(self.next)):
                up = other
                while up > 0 and up != state:
                    up = self.link[up]
                if up == state:
                    self.phrases[other].append((len(words_of(phrase)), label))

    @staticmethod
    def _place(words: list[str], part: list[str]) -> tuple[int, int]:
        for start in range(len(words) - len(part) + 1):
            if words[start : start + len(part)] == part:
                return start, start + len(part)
        raise ValueError(f"not in the template: {' '.join(part)}")

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the text that ends in state ``last``; returns its state."""
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._state({}, -1, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return new

    def _split(self, last: int, word: int, target: int) -> int:
        copy = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def stream(self, run: list[int], first: int) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
        """Phrases, and longest matches ``(end, length, state)``, of template words that start at word ``first``."""
        phrases, matches = [], []
        state = length = 0
        for at, word in enumerate(run, first):
            if word not in self.next[state]:
                matches.append((at, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            for size, label in self.phrases[state]:
                if length >= size:
                    phrases.append((label, at + 1 - size))
        matches.append((first + len(run), length, state))
        return phrases, matches

    def chain(self, matches: list[tuple[int, int, int]], least: int, gap: int, share: float) -> list[tuple[str, int, int, float]]:
        """Join matches of a template that follow each other within ``gap`` words, and keep well-covered templates with their needed words."""
        spans = []
        open_: dict[int, tuple[int, int, int, int, bool]] = {}  # template: first word, end in the text, end in the template, words covered, needed words seen

        def close(template: int) -> None:
            start, end, _, covered, told = open_.pop(template)
            if told and covered >= share * self.sizes[template]:
                spans.append((self.labels[template], start, end - 1, covered / self.sizes[template]))

        for end, length, state in matches:
            if length < least:
                continue
            for template, last in self.found[state].items():
                start, begins = end - length, last + 1 - length
                told = begins <= self.needed[template][0] and self.needed[template][1] <= last + 1 or self.needed[template] == (0, 0)
                if template in open_:
                    first, text_end, template_end, covered, before = open_[template]
                    lost = max(text_end - start, template_end - begins, 0)
                    if start - text_end <= gap and begins + lost - template_end <= gap and lost < length:
                        open_[template] = first, end, last + 1, covered + length - lost, told or before
                        continue
                    close(template)
                open_[template] = start, end, last + 1, length, told
        for template in [*open_]:
            close(template)
        return sorted(set(spans), key=lambda s: (s[1], s[2], s[0]))


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    templates: list[tuple[str, ...]] | None = None,
    phrases: dict[str, str] | None = None,
    shortest_match: int = 3,
    widest_gap: int = 12,
    least_covered: float = 0.6,
) -> DataFrame:
    """``docs`` without the text, with its words counted and licence wording located.

    ``phrases`` lists every place of a phrase; ``spans`` lists chains of matches
    of at least ``shortest_match`` words, at most ``widest_gap`` words apart,
    that cover ``least_covered`` of a template. A template is a label, its text
    and, if need be, a part of it that must stand in full. Words count from 0. NULL and
    empty texts have no words and empty lists; repeated rows stay; a column
    named like an added one is replaced.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    added = StructType.fromDDL(ADDED)
    carried = [c for c in docs.columns if c != text and c not in added.names]
    schema = StructType([*docs.select(*carried).schema, *added])
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    span_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))

    shortest_run = min([shortest_match, *(len(words_of(p)) for p in phrases)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(templates, phrases)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(text)):
                data = LOWER[data]
                starts, ends, words = split_words(data, offsets, WORD_BYTES)
                ids = automaton.words.find(hash_spans(data, starts, ends))
                known = np.flatnonzero(ids >= 0)
                owner = np.searchsorted(words, known, "right") - 1
                cuts = np.flatnonzero((np.diff(known) != 1) | (np.diff(owner) != 0)) + 1
                heads, tails = np.append(0, cuts), np.append(cuts, len(known))
                hits: list[list] = [[] for _ in range(end - first)]
                matches: list[list] = [[] for _ in range(end - first)]
                for a, b in zip(*(x[tails - heads >= shortest_run].tolist() for x in (heads, tails)), strict=True):
                    doc = owner[a]
                    found, longest = automaton.stream(ids[known[a] : known[a] + b - a].tolist(), int(known[a] - words[doc]))
                    hits[doc] += found
                    matches[doc] += [m for m in longest if m[1] >= shortest_match]
                spans = [automaton.chain(m, shortest_match, widest_gap, least_covered) if m else [] for m in matches]
                columns = [batch.column(c)[first:end] for c in carried]
                columns += [pa.array(np.diff(words)), pa.array(hits, phrase_type), pa.array(spans, span_type)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*carried, text).mapInArrow(scan, schema)


def licence_notices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and covered notices of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licences(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max("spans.covered"), F.lit(0.0)), F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)).alias("score"),
        "spans",
    )
