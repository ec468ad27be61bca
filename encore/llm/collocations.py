"""Phrases whose words stand together far more often than chance has it, per language.

Texts are stored once as blocks of one language: lower-cased pieces between punctuation marks and
line ends, their words one space apart.  Polynomials over the prefixes of a block then give the
fingerprint of any phrase in it at once, so phrases are counted as numbers:

1. each task counts the fingerprints of its blocks, comparing the text of every occurrence with
   that of the first one, and keeps a pointer to that and a checksum of its text;
2. the counts are shuffled, packed by ranges of fingerprints, and those that reach the threshold in
   total stay, apart where their checksums or sizes differ;
3. only they are looked up in the blocks, and added up again by their text, which separates
   phrases that share a fingerprint.

A phrase is no more frequent than its parts.  So words are counted first, then pairs of frequent
words, then longer phrases of frequent pairs.  Frequent parts are known from a bitmap of up to
``MAX_FILTER_BITS``; in a corpus with more of them than it can tell apart, more phrases are
shuffled, and the results stay the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.words import bound_batches, text_bytes
from encore.session import new_run_dir, ship_with_udfs
from encore.sources.tables import read_table

LEAST_COUNT = 100
MOST_WORDS = 5
TOP_PHRASES = 2000
NO_LANGUAGE = "und"

MAX_FILTER_BITS = 1 << 28
BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap functions
BLOCK_BYTES = 1 << 20  # a block is closed from this size on
COUNTED_PHRASES = 1 << 20  # occurrences that a task counts at once
COUNTED_BYTES = 1 << 25  # text whose counts a task sends on together
BUCKET_WORDS = 1 << 20  # of the corpus, for each range of fingerprints
SALTS = 64

# Lower-cases A-Z and ends a piece at punctuation marks and line ends.
PIECES = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b"\n" * 9)

# An odd base has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIXER = np.uint64(0xD6E8FEB86659FD93)


def in_pieces(text: bytes) -> bytes:
    """A text as lines of words one space apart, one for each piece."""
    pieces = (b" ".join(piece.split()) for piece in text.translate(PIECES).split(b"\n"))
    return b"".join(piece + b"\n" for piece in pieces if piece)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        closed, open_texts = [], defaultdict(bytearray)
        for lang, text in zip(batch.column(1).to_pylist(), text_bytes(batch.column(2))):
            open_texts[lang] += in_pieces(text)
            if len(open_texts[lang]) >= BLOCK_BYTES:
                closed.append((lang, bytes(open_texts.pop(lang))))
        closed += [(lang, bytes(text)) for lang, text in open_texts.items() if text]
        if not closed:
            continue
        first = (batch.column(0)[0].as_py() << 24) + number
        number += len(closed)
        langs, texts = zip(*closed)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(first, first + len(texts)), pa.int64()), pa.array(langs, pa.string()),
             pa.array([text.count(b" ") + text.count(b"\n") for text in texts], pa.int64()),
             pa.array(texts, pa.binary())], ["block", "lang", "n_words", "text"])


# Powers that a task has computed, by base and number.  A plain dictionary travels with the code to
# executors that lack this package; a function wrapped by functools.cache does not.
_known_powers: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2^64."""
    if (base, size) not in _known_powers:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _known_powers[base, size] = np.cumprod(factors)
    return _known_powers[base, size]


class Block:
    """The words of a block, and the fingerprints of its phrases."""

    def __init__(self, lang: str, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.ends = np.flatnonzero((data == 32) | (data == 10))
        self.starts = np.append(0, self.ends[:-1] + 1)
        line_ends = data[self.ends] == 10
        self.pieces = np.cumsum(line_ends) - line_ends
        size = max(2 * BLOCK_BYTES, 1 << len(data).bit_length())
        self.inverse = _powers(INVERSE, size)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(BASE, size)[:len(data)], out=self.prefix[1:])
        self.seed = np.uint64(xxhash.xxh64_intdigest(lang))

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprint of ``words`` words from each word on, and whether one piece has them all."""
        last = slice(words - 1, None)
        starts = self.starts[:max(0, len(self.starts) - words + 1)]
        found = (self.prefix[self.ends[last]] - self.prefix[starts]) * self.inverse[starts]
        found = (found ^ self.seed) * MIXER
        return found ^ (found >> np.uint64(32)), self.pieces[:len(starts)] == self.pieces[last]


def same_texts(text: bytes, left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``sizes`` bytes from each two places of a text are equal, eight compared at a time."""
    eights = np.ndarray((len(text) + 1,), "<u8", text + bytes(8), strides=(1,))
    sizes = sizes.astype(np.int64)
    same, going, done = np.ones(len(left), bool), np.arange(len(left)), 0
    while len(going):
        differ = eights[left[going] + done] ^ eights[right[going] + done]
        unused = np.maximum(0, 8 - (sizes[going] - done)).astype(np.uint64) * np.uint64(8)
        equal = (differ << unused) == 0
        same[going[~equal]] = False
        done += 8
        going = going[equal & (sizes[going] > done)]
    return same


class Counts(NamedTuple):
    """Phrases in order of their fingerprints, with one place of each in a text.

    All but the fingerprints are 32-bit numbers, since a task holds the counts of much text.
    """

    prints: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def added_up(text: bytes, parts: list[Counts]) -> Counts:
    """The counts of all parts, one for each different phrase."""
    prints, starts, sizes, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(prints)
    prints, starts, sizes, counts = prints[order], starts[order], sizes[order], counts[order]
    first = np.append(True, prints[1:] != prints[:-1])[:len(prints)]
    heads, more = np.flatnonzero(first), np.flatnonzero(~first)
    group = np.cumsum(first)[more] - 1
    same = sizes[more] == sizes[heads[group]]
    same[same] = same_texts(text, starts[more[same]], starts[heads[group[same]]], sizes[more[same]])
    total = counts[heads] + np.bincount(group[same], counts[more[same]], len(heads)).astype(np.uint32)
    # Another phrase with the fingerprint of the first stays apart.
    rows = np.append(heads, more[~same])
    total = np.append(total, counts[more[~same]])
    order = np.argsort(rows)
    rows = rows[order]
    return Counts(prints[rows], starts[rows], sizes[rows], total[order])


def _packed(blocks: list[int], texts: list[bytes], parts: list[Counts], bits: int) -> pa.RecordBatch:
    """The counts of some blocks, one row for each range of fingerprints with equal ``bits`` first bits."""
    text = b"".join(texts)
    found = added_up(text, parts)
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    owners = np.searchsorted(begins, found.starts, side="right") - 1
    checks = np.fromiter((crc32(text[start:start + size]) for start, size in
                          zip(found.starts.tolist(), found.sizes.tolist())), np.uint32, len(owners))
    columns = [found.prints, checks, found.counts, np.array(blocks, np.int64)[owners],
               (found.starts - begins[owners]).astype(np.uint32), found.sizes.astype(np.uint32)]
    ranges, at = np.unique(found.prints >> np.uint64(64 - bits), return_index=True)
    bounds = [*at.tolist(), len(owners)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges.astype(np.int64))] + [
            pa.array([column[start:end].tobytes() for start, end in zip(bounds, bounds[1:])], pa.binary())
            for column in columns], ["bucket", *PACKED])


# Columns of packed counts, and the type of the numbers in each.
PACKED = {"prints": np.uint64, "checks": np.uint32, "counts": np.uint32, "blocks": np.int64,
          "starts": np.uint32, "sizes": np.uint32}


def _frequent(least: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The phrases of a range of fingerprints whose fingerprint is found ``least`` times."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        prints, checks, counts, blocks, starts, sizes = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in PACKED.items())
        order = np.argsort(prints, kind="stable")
        prints, counts = prints[order], counts[order].astype(np.int64)
        first = np.append(True, prints[1:] != prints[:-1])
        frequent = np.add.reduceat(counts, np.flatnonzero(first)) >= least
        kept = np.flatnonzero(frequent[np.cumsum(first) - 1])
        prints, counts, order = prints[kept], counts[kept], order[kept]
        alike = (checks[order].astype(np.uint64) << np.uint64(32)) | sizes[order]
        heads = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (alike[1:] != alike[:-1]))[:len(prints)])
        counts = np.add.reduceat(counts, heads) if len(heads) else counts
        order = order[heads]
        return pa.table({"fingerprint": prints[heads].view(np.int64), "n": counts, "block": blocks[order],
                         "start": starts[order].astype(np.int32), "size": sizes[order].astype(np.int32)})
    return run


def _count_phrases(lengths: range, part_words: int, known, bits: int) -> Callable:
    """Counts phrases of the given lengths all of whose parts of ``part_words`` words are known.

    ``known`` broadcasts a bitmap of fingerprints, or is None where everything counts.
    """
    def phrases(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        frequent = None
        if known is not None:
            parts, _ = block.phrases(part_words)
            slots = parts & np.uint64(8 * len(known.value) - 1)
            frequent = (known.value[slots >> np.uint64(3)] >> (slots & np.uint64(7))) & 1 > 0
        for words in lengths:
            prints, usable = block.phrases(words)
            for part in range(words - part_words + 1 if known is not None else 0):
                usable = usable & frequent[part:part + len(usable)]
            at = np.flatnonzero(usable)
            yield prints[at], block.starts[at], block.ends[at + words - 1] - block.starts[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, texts, parts, new, size = [], [], [], [], 0
        for batch in batches:
            for number, lang, text in zip(*batch.columns):
                text = text.as_py()
                for prints, starts, sizes in phrases(Block(lang.as_py(), text)):
                    new.append(Counts(prints, (starts + size).astype(np.uint32), sizes.astype(np.uint32),
                                      np.ones(len(prints), np.uint32)))
                blocks.append(number.as_py())
                texts.append(text)
                size += len(text)
                if sum(len(part.prints) for part in new) >= COUNTED_PHRASES:
                    parts.append(added_up(b"".join(texts), new))
                    new = []
                if size >= COUNTED_BYTES:
                    yield _packed(blocks, texts, parts + new, bits)
                    blocks, texts, parts, new, size = [], [], [], [], 0
        if blocks:
            yield _packed(blocks, texts, parts + new, bits)
    return run


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that the pointers of each block name, with their counts."""
    for batch in batches:
        for lang, text, found in zip(*batch.columns):
            text, found = text.as_py(), found.values
            places = zip(found.field("start").to_pylist(), found.field("size").to_pylist())
            phrases = pa.array([text[start:start + size] for start, size in places], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(phrases), pa.string()), phrases.cast(pa.string()),
                 found.field("n")], ["lang", "phrase", "n"])


def known_fingerprints(frequent: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """A bitmap with the bits of all fingerprints set, and of few others unless it is full."""
    n_bits = BITMAP_BITS
    while n_bits < min(16 * frequent.count(), max_filter_bits):
        n_bits *= 2
    slot = F.col("fingerprint").bitwiseAND(F.lit(n_bits - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros((n_bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def frequent_phrases(blocks: DataFrame, folder: str, least: int = LEAST_COUNT,
                     most_words: int = MOST_WORDS, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to ``most_words`` words found ``least`` times."""
    spark = blocks.sparkSession
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(4, (n_words // BUCKET_WORDS).bit_length())
    packed = "bucket long, " + ", ".join(f"{name} binary" for name in PACKED)
    known, levels = None, []
    for lengths, part_words in ((range(1, 2), 0), (range(2, 3), 1), (range(3, most_words + 1), 2)):
        counts = blocks.select("block", "lang", "text").mapInArrow(
            _count_phrases(lengths, part_words, known, bits), packed)
        path = f"{folder}/phrases-from-{lengths.start}"
        counts.groupBy("bucket").applyInArrow(
            _frequent(least), "fingerprint long, n long, block long, start int, size int").write.parquet(path)
        levels.append(spark.read.parquet(path))
        if lengths.stop <= most_words:
            known = spark.sparkContext.broadcast(known_fingerprints(levels[-1], max_filter_bits))
    # A task points to a block at most once for each phrase it counted, so the lists have a bound.
    found = reduce(DataFrame.unionByName, levels).groupBy("block").agg(
        F.collect_list(F.struct("start", "size", "n")).alias("found"))
    return (found.join(blocks.select("block", "lang", "text"), "block").select("lang", "text", "found")
            .mapInArrow(_phrase_texts, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least)
            .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n"))


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that has the lowest score.

    The score tells how many thousandths of the count expected by chance a phrase reaches.
    Of equal scores the earliest cut counts.
    """
    cuts = phrases.where("words > 1").join(totals, "lang").withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)),
                         ["lang", part])
    score = F.expr("(1000 * cast(n as decimal(19,0)) * cast(total as decimal(15,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    return cuts.groupBy("lang", "phrase", "words", "n", "total").agg(best).select(
        "lang", "phrase", "words", "n", "total", "best.score", "best.l", "best.r")


def without_parts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that stand in no longer one each time.

    It is enough to look one word further: a phrase always found inside a longer one is always
    found inside each part of that, too.
    """
    longer = phrases.where("words > 2").select(
        "lang", "n", F.explode(F.array(
            F.expr("substring_index(phrase, ' ', words - 1)"),
            F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    return phrases.where("words > 1").join(inside, ["lang", "phrase", "n"], "left_anti")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES,
                 most_words: int = MOST_WORDS, lang_col: str = "lang", text_col: str = "text"
                 ) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, and ``n`` all words
    of the language; ``score`` is 1000 * a * n / (l * r), rounded down.  A phrase has two to
    ``most_words`` words without a punctuation mark or line end between them and occurs ``least``
    times.  One that only occurs inside a longer one is left out.

    A null language is ``und``.  Null and empty texts have no words, repeated rows all count, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "collocations")
    # Row groups are written and read whole, so each holds one block only.
    docs.select(F.spark_partition_id().cast("long").alias("part"),
                F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
                F.col(text_col).cast("string")).mapInArrow(
        _blocks, "block long, lang string, n_words long, text binary").write.option(
        "compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    frequent_phrases(blocks, folder, least, most_words).write.parquet(f"{folder}/frequent")
    phrases = spark.read.parquet(f"{folder}/frequent")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("total"))
    scored = weakest_cuts(phrases, totals).join(
        without_parts(phrases).select("lang", "phrase"), ["lang", "phrase"], "left_semi")
    best_first = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    # The best of each share of a language come first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    for group in (["lang", share], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(
            Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                         F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))


ship_with_udfs(__name__)
