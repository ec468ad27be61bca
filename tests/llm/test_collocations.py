"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import collocations as jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at:at + size])] += 1
    result = []
    for lang, found in counts.items():
        ranked = []
        candidates = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= least}
        inside = {(phrase[at:at + size], n) for phrase, n in candidates.items()
                  for size in range(2, len(phrase)) for at in range(len(phrase) - size + 1)}
        for phrase, n in candidates.items():
            if (phrase, n) not in inside:
                score, cut = min((1000 * n * totals[lang] // (found[phrase[:cut]] * found[phrase[cut:]]), cut)
                                 for cut in range(1, len(phrase)))
                ranked.append((-score, -n, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -n, left, right, totals[lang], -score)
                   for rank, (score, n, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "The", "of", "é", "rain", "\x00", "a", "cat|", "New", "York"]
    made = [(rng.choice(["en", "fr", None]),
             " ".join(rng.choice(["new york city hall", "\tde la", rng.choice(words)])
                      + rng.choice(["", "", "", ",", "\n", " . "]) for _ in range(rng.randint(0, 80))))
            for _ in range(300)]
    return [*made, *made[:20], ("en", None), (None, ""), ("de", " .\n, "), ("und", "long way home " * 3_000)]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "lang string, text string, phrase string, n long").repartition(3)


@pytest.mark.parametrize("least, top", [(20, 2_000), (5, 7)])
def test_collocations_match_brute_force(spark, rows, least, top):
    found = jobs.collocations(frame(spark, rows), least, top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, top)


def test_a_full_filter_and_shared_fingerprints_change_nothing(spark, rows, monkeypatch):
    expected = sorted(map(tuple, jobs.collocations(frame(spark, rows), 20).collect()))
    monkeypatch.setattr(jobs, "MIXER", np.uint64(1 << 58))  # leaves 64 different fingerprints
    assert sorted(map(tuple, jobs.collocations(frame(spark, rows), 20).collect())) == expected


def test_scores_beyond_64_bits_are_exact(spark):
    n, total, left, right = 10**12 + 7, 10**14 + 3, 10**12 + 9, 3 * 10**12
    phrases = spark.createDataFrame(
        [("en", "a b", 2, n), ("en", "a", 1, left), ("en", "b", 1, right)],
        "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", total)], "lang string, total long")
    assert jobs.weakest_cuts(phrases, totals).first().score == 1000 * n * total // (left * right)


def test_an_empty_table_has_no_phrases(spark):
    assert jobs.collocations(frame(spark, rows=[])).count() == 0
