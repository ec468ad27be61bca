"""Cost-balanced packing: every token once, no padding, and the tokenizer's own ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from encore.llm.balanced_packing import TextIds, balance, pack_tokens

SCHEMA = "doc_id long, text string, id long, start string, sequence_id string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made up to hold what a tokenizer may treat in a way of its own.
ODD = ["", None, "  a  b\t\nc ", "it's dogs'. 'Tis", "ΣΑΣ ςΣ. Straße İstanbul", "≠ é é. x».",
       "12.5 a1b2 c3.", "日本語 テスト。 한 글", "a\x00b \x1f c\x85d", "ﬁ ǅ ... !!! ?!.", "a.b,c d.́"]


@pytest.mark.parametrize("texts", [ODD, [*ODD, "<|endoftext|>x <|ENDOFTEXT|> Words"]])
def test_ids_are_those_of_the_tokenizer(tokenizer, texts):
    whole = Tokenizer.from_file(tokenizer)
    found = TextIds(tokenizer, 2)(pa.array(["left out", *texts])[1:])
    assert [ids.tolist() for ids in found] == [
        whole.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]


def test_pieces_hold_every_id_once_and_fill_their_sequences(spark, tokenizer):
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choices(["the", "Rain", "élan,", "x9."], k=rng.choice([3, 40, 700])))
                     for _ in range(80)), "long word " * 9_000]
    rows = [(at, text, 1, None, "s") for at, text in enumerate(texts)] + [(None, "no id", 1, "a", "b")] * 2
    packed = pack_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, capacity=256,
                         group_tokens=8_000).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in packed:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        documents[piece.doc_id].append((piece.start, ids, piece.doc_tokens))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    whole = Tokenizer.from_file(tokenizer)
    for doc_id, text in enumerate(texts):
        ids = [token for _, part, _ in sorted(documents[doc_id]) for token in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert {total for _, _, total in documents[doc_id]} == {len(ids)}
    assert len(documents[None]) >= 2
    for pieces in sequences.values():
        pieces.sort()
        ends = [offset + length for offset, length in pieces]
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1] < 256 and ends[-1].bit_count() == 1


def test_full_sequences_cost_about_the_same():
    rng = random.Random(4)
    sizes = [rng.choice([30, 200, 900, 3_000, 9_000]) for _ in range(3_000)]
    cost = defaultdict(float)
    for _, _, length, sequence, _ in balance(sizes, 4096):
        cost[sequence] += length + length * length / 12288
    full = [cost[sequence] for sequence in range(sum(sizes) // 4096)]
    # A sequence of one piece alone costs a third more than its tokens, and cannot be split for it.
    assert max(full) <= 4096 * 4 / 3 + 1 and np.std(full) < 0.15 * np.mean(full)


def test_an_empty_table_has_no_sequences(spark, tokenizer):
    assert pack_tokens(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
