"""Training of the language model on texts that lie in different partitions."""

from __future__ import annotations

import math
import random

from encore.llm import hidden_markov


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(3)
    tongues = [[f"{mark}{at}" for at in range(40)] for mark in ("ka", "lu")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=30)) for _ in range(300)] + [None, ""] + ["same text"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({row.doc_id: row.score for row in hidden_markov.score_texts(docs.repartition(parts)).collect()}
                 for parts in (1, 13))
    assert len(one) == len(texts)
    assert all(math.isclose(one[doc_id], many[doc_id], rel_tol=1e-3, abs_tol=1e-3) for doc_id in one)
