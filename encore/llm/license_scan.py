"""Licence texts and notices in documents, found with a generalised suffix automaton.

The automaton holds every run of words of the licence templates.  Streaming a text through it
gives, at each word, the longest run ending there that any template contains (matching
statistics).  Runs of at least ``MIN_RUN`` words are chained, in the order they have in
a template and across small gaps, into spans; a span that covers enough of its template is
reported with the template's label.  Short key phrases are found by the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.words import alnum_words, text_bytes
from encore.session import ship_with_udfs
from encore.sources.tables import read_table

# Phrases that name a licence wherever they stand, with the label they give.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Wordings of licence texts and notices, with the label they give.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at": "apache",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}
MIN_RUN = 4
MAX_GAP = 8
MIN_COVERAGE = 0.75


class SuffixAutomaton:
    """All word runs of several texts, each with one place where it ends in each text."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(texts):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, end)
        for state in sorted(range(1, len(self.link)), key=lambda state: -self.length[state]):
            for number, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, end)

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state`` plus ``word`` at exactly one word more."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Position, state and length of the longest run ending at each word that has one."""
        known, found = self.next[0], []
        state = length = 0
        previous = -2
        for position in [at for at, word in enumerate(words) if word in known]:
            if position != previous + 1:
                state = length = 0
            previous, word = position, words[position]
            while word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length = self.next[state][word], length + 1
            found.append((position, state, length))
        return found


class LicenseScanner:
    """Finds phrases and template spans in the words of a text."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        self.phrases = [alnum_words(text.encode()) for text in phrases]
        self.templates = [alnum_words(text.encode()) for text in templates]
        self.labels = [*phrases.values(), *templates.values()]
        self.automaton = SuffixAutomaton(self.phrases + self.templates)
        # The phrases that are a suffix of every run reaching a state with their length or more.
        self.closing: dict[int, list[int]] = {}
        for number, words in enumerate(self.phrases):
            whole = 0
            for word in words:
                whole = self.automaton.next[whole][word]
            for state in range(len(self.automaton.link)):
                above = state
                while above > 0 and above != whole:
                    above = self.automaton.link[above]
                if above == whole > 0:
                    self.closing.setdefault(state, []).append(number)

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        """Places of phrases, and template spans with the share of the template they cover."""
        places, runs = [], []
        statistics = self.automaton.statistics(words)
        for at, (position, state, length) in enumerate(statistics):
            for number in self.closing.get(state, ()):
                if length >= len(self.phrases[number]):
                    places.append({"label": self.labels[number],
                                   "first_word": position - len(self.phrases[number]) + 1,
                                   "last_word": position})
            longest = (at + 1 == len(statistics)
                       or statistics[at + 1][0] - statistics[at + 1][2] != position - length)
            if length >= MIN_RUN and longest:
                runs.append((position, state, length))
        return places, self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        spans, open_spans = [], {}
        for position, state, length in runs:
            for number, end in self.automaton.ends[state].items():
                if number < len(self.phrases):
                    continue
                start, span = position - length + 1, open_spans.get(number)
                if span and start - span["last_word"] <= MAX_GAP and end > span["end"]:
                    # Words matched twice, by the end of one run and the start of the next, count once.
                    span["covered"] += min(length, position - span["last_word"], end - span["end"])
                    span["last_word"], span["end"] = position, end
                else:
                    open_spans[number] = {"number": number, "first_word": start, "end": end,
                                          "last_word": position, "covered": length}
                    spans.append(open_spans[number])
        found = [{"label": self.labels[span["number"]], "first_word": span["first_word"],
                  "last_word": span["last_word"],
                  "coverage": span["covered"] / len(self.templates[
                      span["number"] - len(self.phrases)])} for span in spans]
        return [span for span in found if span["coverage"] >= MIN_COVERAGE]


PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])
SPAN = pa.struct([*PLACE, ("coverage", pa.float64())])


def license_scan(text: str | Column, phrases: Mapping[str, str] = PHRASES,
                 templates: Mapping[str, str] = TEMPLATES) -> Column:
    """A struct of ``n_words``, ``places`` of phrases and covered template ``spans`` of a text.

    Places and spans have a ``label`` and their first and last word, counted from 0; spans have
    the ``coverage`` of their template.  Null and empty texts have no words.
    """
    scanner = LicenseScanner(phrases, templates)

    @arrow_udf("struct<n_words: long, "
               "places: array<struct<label: string, first_word: long, last_word: long>>, "
               "spans: array<struct<label: string, first_word: long, last_word: long, "
               "coverage: double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        sizes, places, spans = [], [], []
        for text in text_bytes(texts):
            words = alnum_words(text)
            found = scanner.scan(words)
            sizes.append(len(words))
            places.append(found[0])
            spans.append(found[1])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(places, pa.list_(PLACE)),
             pa.array(spans, pa.list_(SPAN))], ["n_words", "places", "spans"])

    return scan(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence phrases and labels.

    ``score`` is 1 with a phrase, else the largest coverage of a template.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", license_scan("text").alias("found")).select("doc_id", "found.*")
    places, base = F.col("places.first_word"), F.col("places.label")
    return docs.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("spans.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.least(F.lit(1.0), F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)))).alias("score"),
        F.size("spans").cast("long").alias("n_spans"))


ship_with_udfs(__name__)
