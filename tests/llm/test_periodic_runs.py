"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from encore.llm.periodic_runs import Extensions, repeated_runs, run_summary


def plain_runs(words):
    """All runs of a list of words as ``(start, length, period)``, by trying everything."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words, runs):
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


@pytest.mark.parametrize("alphabet, size", [(1, 40), (2, 300), (5, 400), (300, 500)])
def test_extensions_match_word_by_word_comparison(alphabet, size):
    rng = np.random.default_rng(alphabet)
    words = np.append(np.tile(rng.integers(0, alphabet, size // 4), 4), alphabet)
    left, right = rng.integers(0, len(words), (2, 400))
    left, right = left[left != right], right[left != right]
    expected = []
    for one, other in zip(left, right):
        equal = 0
        while max(one, other) + equal < len(words) and words[one + equal] == words[other + equal]:
            equal += 1
        expected.append(equal)
    assert Extensions(words)(left, right).tolist() == expected


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 5_000 + "y",
             "ab ab cd ab ab cd ab ab cd ab ab cd ab", "é\x0bé é\né\fé é",
             " ".join(f"w{at}" for at in range(3_000))]
    for _ in range(150):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 60))]
        unit = [rng.choice("abcdef") for _ in range(rng.randint(1, 12))]
        texts.append(" ".join([*words, *(unit * rng.randint(1, 9))[:rng.randint(1, 90)], *words]))
    rows = [(at % 100, text, at, "r") for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long, collapsed string")
    found = repeated_runs(docs.coalesce(2)).collect()
    assert sorted((row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in found) == sorted(
        (at % 100, runs, plain_collapsed(words, runs)) for at, words, runs in
        ((at, (text or "").split(), plain_runs((text or "").split())) for at, text in enumerate(texts)))


def test_summary_takes_the_longest_run_that_starts_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "x " + "c d " * 5), (None, None)], "doc_id long, text string")
    row, empty = sorted(run_summary(docs).collect(), key=lambda row: -row.n_runs)
    assert row[1:6] == (2, 0, 10, 2, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"0,10,2\n11,10,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b x c d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert empty[1:] == (0, None, None, None, None, nothing, nothing)


def test_an_empty_table_gives_no_rows(spark):
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
