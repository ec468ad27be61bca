"""Credential spans against plain Python, and on texts with very many of them."""

from __future__ import annotations

import random
import re

from encore.llm import secret_scan

# The base rules: kind, pattern, the group that needs a least length, and that length.
RULES = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                               r"""([A-Za-z0-9+/_.=-]+)"""), 2, 12),
         ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
         ("hex", re.compile(r"[0-9a-f]+"), 0, 16)]


def plain_spans(text):
    found = [(match.start(), rank, kind, match.end()) for rank, (kind, pattern, group, least) in enumerate(RULES)
             for match in pattern.finditer(text or "") if len(match[group]) >= least]
    return sorted(found)


def test_strong_spans_match_plain_python(spark):
    # Every text here is made up for this test from pieces of credentials.
    rng = random.Random(4)
    pieces = ["password", "Token", "api_key", "secret", "=", ": ", '"', "'", " ", "\n", "AKIA", "ABCDEFGHIJKLMNOP",
              "abc123def4567890", "0f" * 9, "🙂", "é", "x_y.z-12+/=", "AKIA12345", "deadbeef", ","]
    texts = [None, "", " "] + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(span) for span in row.strong] == plain_spans(texts[row.doc_id])


def test_a_text_with_very_many_matches(spark):
    # Made-up checksums, and one made-up key next to a made-up endpoint at the end.
    digests = " ".join(f"{at:016x}" for at in range(100_000))
    docs = spark.createDataFrame([(1, f"{digests} https://db.example.com/ {'Zz9' * 13}Q")], "doc_id long, text string")
    row = secret_scan.find_secrets(docs).first()
    assert [(span.start, span.end) for span in row.strong] == [(17 * at, 17 * at + 16) for at in range(100_000)]
    assert [span.kind for span in row.linked] == ["endpoint", "key"]


def test_a_commit_next_to_a_link_is_no_key(spark):
    texts = [f"see https://example.com/ at {'0a1b2c3d4e' * 4}", f"see https://example.com/ at {'0A1B2C3D4E' * 4}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(not row.linked for row in secret_scan.find_secrets(docs).collect())
