"""Benchmark passages that were edited before they entered the corpus."""

from __future__ import annotations

import random

import pytest

from encore.llm import decontamination


def made_up_corpus(rng, n_items):
    """Items, and documents that hold one each with every ninth word replaced, or none."""
    words = [f"w{at}" for at in range(5_000)]
    items = [(f"q{at}", " ".join(rng.choices(words, k=40))) for at in range(n_items)]
    texts, truth = [], []
    for at in range(2 * n_items):
        middle = []
        if at < n_items:
            middle = items[at][1].split()
            shift = rng.randrange(9)
            middle[shift::9] = rng.choices(words, k=len(middle[shift::9]))
            truth.append((at, f"q{at}"))
        texts.append(" ".join(rng.choices(words, k=100) + middle + rng.choices(words, k=100)))
    return items, texts, set(truth)


@pytest.fixture(scope="module")
def corpus():
    return made_up_corpus(random.Random(9), 150)


def near_matches(spark, corpus, partitions):
    items, texts, _ = corpus
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(partitions)
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    rows = found.collect()
    assert not any(row["items"] for row in rows)
    return {(row.doc_id, item) for row in rows for item in row.near_items}


def test_edited_passages_are_found_whatever_the_partitions(spark, corpus):
    truth = corpus[2]
    found = near_matches(spark, corpus, 1)
    assert found == near_matches(spark, corpus, 23)
    assert len(found & truth) >= 0.9 * len(truth)
    assert found <= truth


def test_item_blocks_change_no_match(spark, corpus, tmp_path):
    items, texts, _ = corpus
    docs = spark.createDataFrame([*enumerate(texts), (-1, items[3][1]), (-2, "one"), (-3, None)],
                                 "doc_id long, text string")
    index = decontamination.build_index(docs, f"{tmp_path}/index")
    wanted = spark.createDataFrame([*items, ("short", "One!"), ("none", "?")], "item_id string, text string")
    whole, blocks = ({tuple(row) for row in decontamination.find_passages(index, wanted, block_items=size).collect()}
                     for size in (1_000, 60))
    assert whole == blocks
    assert {row[2] for row in whole if row[3]} == {"q3", "short"}
