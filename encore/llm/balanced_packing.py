"""Packing token ids into training sequences of equal cost.

A transformer spends time on every token, and more on each the longer its document is.  So a
piece of ``n`` tokens is taken to cost ``n + ATTENTION_COST * n * n``, and the longest pieces are
placed first, each into the sequence with the lowest cost so far that has room for it.  Where
none has room for the whole piece, it is cut and fills up the cheapest one.

Documents are packed where they are read, some thousand sequences at a time, so nothing is
shuffled.  Each such group gets as many full sequences as its tokens fill, and the rest goes to
sequences whose lengths are powers of two; no sequence needs padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.words import bound_batches
from encore.session import ship_with_udfs
from encore.sources.tables import read_table

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 1 << 22
END_ID = 2
# What a token pays for each token of its piece, as a share of what it costs alone.
ATTENTION_COST = 1 / 12288
KEPT_WORDS = 500_000  # parts of texts whose ids a task remembers

# Byte-level vocabularies write bytes that are no printable Latin-1 character as those from U+0100.
BYTE_NAMES = {byte: 256 + at for at, byte in enumerate(
    [*range(0x21), *range(0x7F, 0xA1), 0xAD])}
IS_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
IS_PUNCTUATION = np.array([chr(byte) in ".,;:!?" for byte in range(256)])

PACKED_SCHEMA = ("id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")


class Cache(dict):
    """Remembers the results of a function, up to ``KEPT_WORDS`` of them at a time."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[key] = self.function(key)
        return found


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def apart(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with a space between each ASCII letter and the punctuation behind it.

    The tokenizer separates them anyhow, and far fewer different parts are left.
    """
    texts = pc.ascii_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    places = np.flatnonzero(IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]) + 1
    moved = offsets - offsets[0] + np.searchsorted(places, offsets - offsets[0])
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(moved.astype(np.int32)),
                                       pa.py_buffer(np.insert(data, places, ord(" "))))


class TextIds:
    """Token ids of whole texts, for a byte-level tokenizer that lower-cases and drops white space.

    Such a tokenizer treats every part between white space by itself, so the ids of frequent
    parts are remembered.  Words go straight to the vocabulary, other parts through the whole
    tokenizer.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = Cache(self._part)
        self.end = _as_bytes([end_id])

    def _part(self, part: str) -> bytes:
        word = normalize("NFC", part).lower()
        # A final sigma has a lower-case form of its own only for Python.
        if not word.isalpha() or "Σ" in part:
            return _as_bytes(self.tokenizer.encode(part, add_special_tokens=False).ids)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_NAMES)
        return _as_bytes([token.id for token in self.tokenizer.model.tokenize(word)])

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text and the end; a null text has the end alone."""
        texts = texts.fill_null("")
        # Special tokens, such as <|endoftext|>, are one only in their own letter case.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        parts = pc.ascii_split_whitespace(texts if special else apart(texts))
        encoded = parts.flatten().dictionary_encode()
        different = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [*map(self.parts.__getitem__, different), self.end]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(pc.list_value_length(parts).to_numpy())
        codes = np.insert(encoded.indices.to_numpy(), ends, len(ids) - 1)
        lengths = sizes[codes]
        after = np.cumsum(lengths)
        flat = np.frombuffer(b"".join(ids), np.uint32)[
            np.repeat(starts[codes] - (after - lengths), lengths) + np.arange(lengths.sum())]
        return np.split(flat, after[ends + np.arange(len(ends))][:-1])


def room_for(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences that ``tokens`` fill to the last place: full ones, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << bit for bit in range(rest.bit_length())[::-1]
                                                if rest >> bit & 1]


def balance(sizes: list[int], capacity: int, attention_cost: float = ATTENTION_COST
            ) -> Iterator[tuple[int, int, int, int, int]]:
    """Places documents of the given token counts into sequences of about equal cost.

    Yields ``document, start, length, sequence, offset`` for each piece.
    """
    room = np.array(room_for(sum(sizes), capacity), np.int64)
    cost, filled = np.zeros(len(room)), np.zeros(len(room), np.int64)
    waiting = [(-min(capacity, size - start), document, start) for document, size in enumerate(sizes)
               for start in range(0, size, capacity)]
    heapify(waiting)
    while waiting:
        size, document, start = heappop(waiting)
        fitting = room >= -size
        if not fitting.any():
            fitting = room > 0
        at = int(np.where(fitting, cost, np.inf).argmin())
        length = min(-size, int(room[at]))
        yield document, start, length, at, int(filled[at])
        room[at] -= length
        filled[at] += length
        cost[at] += length + attention_cost * length * length
        if length < -size:
            heappush(waiting, (size + length, document, start + length))


def _pack_partition(tokenizer: str, end_id: int, capacity: int, group_tokens: int
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(part: int, made: int, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        rows = [(ids[document], start, length, texts[document][start:start + length].tobytes(),
                 len(texts[document]), (part << 40) + made + sequence, offset)
                for document, start, length, sequence, offset in balance([*map(len, texts)], capacity)]
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = TextIds(tokenizer, end_id)
        ids, texts, size, made, part = [], [], 0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(0)[0].as_py()
            for doc_id, text in zip(batch.column(1).to_pylist(), text_ids(batch.column(2))):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= group_tokens:
                    yield packed(part, made, ids, texts)
                    made += len(room_for(size, capacity))
                    ids, texts, size = [], [], 0
        if ids:
            yield packed(part, made, ids, texts)
    return run


def pack_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                capacity: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes, with its token ids.

    ``tokenizer`` is the path of a tokenizer file that every executor can read; see
    :class:`TextIds` for the kinds that fit.  ``end_id`` follows the ids of each text.

    Returns ``<id>, start, length, ids, doc_tokens, sequence_id, offset``: the piece's place in
    its document and in its sequence, and its ids as little-endian 32-bit numbers.  Sequences hold
    ``capacity`` tokens, or a power of two where a group of documents leaves a rest.  Null and
    empty texts are an end alone.  Rows with equal or null ids are packed one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.spark_partition_id().cast("long").alias("part"),
                       F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    packed = rows.mapInArrow(_pack_partition(tokenizer, end_id, capacity, group_tokens), PACKED_SCHEMA)
    return packed.withColumnRenamed("id", id_col)


def balanced_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, unless
    another path is given.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_tokens(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


ship_with_udfs(__name__)
