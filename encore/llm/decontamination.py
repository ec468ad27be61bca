"""Benchmark passages in the corpus, found with a positional inverted index.

The index holds the postings of every corpus word.  It is stored as Parquet, one row per
shard of some hundred thousand words: the shard's documents, its vocabulary, and for each
word its sorted positions.  No shuffle is needed to build or to search it, and a word that
occurs everywhere has postings in every shard rather than one long list.

A phrase is found from its rarest word: its postings, less the word's offset in the phrase,
are intersected with those of the next rarest word, and so on through all words.  All phrases
of a shard go through each step together, and one with a word that the shard lacks drops out
before the first.

Where an item has no exact phrase in a document, its rarest words standing close together give
a proximity match.  How rare a word is comes from the whole index, and ``NEAR_MISSING`` of the
words may have been edited away, so a match does not depend on how documents share shards.

Test items are read in blocks of ``block_items``, so what is sent to the executors at once
has a bound whatever the size of the test set.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructType

from encore.llm.words import alnum_words, bound_batches, text_bytes, without_ids
from encore.session import new_run_dir, ship_with_udfs
from encore.sources.tables import read_table

WINDOW_WORDS = 13
NEAR_TERMS = 8
NEAR_MISSING = 3
NEAR_SPAN = 26
SHARD_WORDS = 1 << 18
BLOCK_ITEMS = 20_000
# So many places of phrases are checked at once.
STEP_PLACES = 1 << 20
ANY_WORD, NO_WORD = -2, -1
MOST = np.iinfo(np.int64).max
# A document is contaminated when at least one word in so many lies in a benchmark passage.
HIT_SHARE = 20

INDEX_SCHEMA = ("shard string, doc_ids array<long>, doc_starts binary, words array<binary>, "
                "word_starts binary, positions binary")
POSTING_COLUMNS = ("shard", "doc_starts", "words", "word_starts", "positions")
MATCH_SCHEMA = ("shard string, ordinal int, item_id string, exact boolean, first int, last int")


def _shard(name: str, ids: list, texts: list[np.ndarray], words: list[bytes]) -> pa.RecordBatch:
    """One index row: the postings of the given documents, whose texts are numbers of words."""
    starts = np.cumsum([0, *map(len, texts)])
    order = np.concatenate(texts).astype(np.int64) << 32
    order |= np.arange(len(order))
    order.sort()
    columns = [[name], [ids], [starts.tobytes()], [words],
               [np.searchsorted(order >> 32, np.arange(len(words) + 1)).tobytes()],
               [(order & 0xFFFFFFFF).astype(np.int32).tobytes()]]
    kinds = [pa.string(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()),
             pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds)],
        ["shard", "doc_ids", "doc_starts", "words", "word_starts", "positions"])


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, size, number, words = [], [], 0, 0, defaultdict(count().__next__)
    for batch in batches:
        for part, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      text_bytes(batch.column(2))):
            ids.append(doc_id)
            # Only the different words stay in memory; each text is kept as their numbers.
            found = alnum_words(text)
            texts.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            del found
            size += len(texts[-1])
            if size >= SHARD_WORDS or len(ids) >= SHARD_WORDS:
                yield _shard(f"{part}-{number}", ids, texts, list(words))
                ids, texts, size, number = [], [], 0, number + 1
                words = defaultdict(count().__next__)
    if ids:
        yield _shard(f"{part}-{number}", ids, texts, list(words))


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Store the positional inverted index of whole texts at ``path`` and return it."""
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).cast("long"), text_col)
    # Row groups are written and read whole, so each holds one shard only.
    rows.mapInArrow(_index_partition, INDEX_SCHEMA).write.option(
        "parquet.block.row.count.limit", 1).parquet(path)
    return docs.sparkSession.read.parquet(path)


class Shard:
    """The postings of one index row, by the numbers that a block of items gives its words."""

    def __init__(self, doc_starts: pa.Buffer, words: list[bytes], word_starts: pa.Buffer,
                 positions: pa.Buffer, numbers: dict[bytes, int]):
        self.doc_starts = np.frombuffer(doc_starts, np.int64)
        self.word_starts = np.frombuffer(word_starts, np.int64)
        self.positions = np.frombuffer(positions, np.int32)
        self.sizes = np.diff(self.word_starts)
        # Postings in one rising sequence: the word's number here, then the position.
        self.keys = np.repeat(np.arange(len(words)) << 32, self.sizes) | self.positions
        # Two more places let ANY_WORD and NO_WORD, counted from the end, stand for themselves.
        self.known = np.full(len(numbers) + 2, NO_WORD)
        self.known[ANY_WORD] = ANY_WORD
        for at, word in enumerate(words):
            if (number := numbers.get(word)) is not None:
                self.known[number] = at

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the given words, each with the index of its word in ``words``."""
        sizes = self.sizes[words]
        owner = np.repeat(np.arange(len(words)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.positions[self.word_starts[words][owner] + within].astype(np.int64), owner

    def stands_at(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Whether each position is in the postings of its word; ``ANY_WORD`` fits all."""
        wanted = (words << 32) | np.maximum(positions, 0)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (words == ANY_WORD) | ((self.keys[at] == wanted) & (positions >= 0))

    def stands_near(self, words: np.ndarray, positions: np.ndarray, span: int) -> np.ndarray:
        """Whether each word stands within ``span`` words of its position in the same document."""
        document = self.document(positions)
        first = np.maximum(positions - span, self.doc_starts[document])
        last = np.minimum(positions + span, self.doc_starts[document + 1] - 1)
        at = np.searchsorted(self.keys, (words << 32) | first)
        return (words >= 0) & (at < len(self.keys)) & (
            self.keys[np.minimum(at, len(self.keys) - 1)] <= ((words << 32) | last))


class Block(NamedTuple):
    """Test items as numbers of words.

    ``tokens`` holds all items one after another, short ones filled up to a window with
    ``ANY_WORD``.  ``starts`` lists the first token of every window, ``owners`` and ``lengths``
    its item and its words.  ``terms`` has each item's rarest words in the index, rarest first.
    """

    items: list[str]
    numbers: dict[bytes, int]
    tokens: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray


def _block(items: list[tuple[str, list[bytes]]], window: int, near_terms: int,
           frequency: Callable[[dict[bytes, int]], np.ndarray]) -> Block:
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    texts = [np.array([numbers[word] for word in words], np.int64) for _, words in items]
    numbers = dict(numbers)
    counts = frequency(numbers)
    terms = np.full((len(items), near_terms), NO_WORD)
    for at, text in enumerate(texts):
        distinct, first = np.unique(text, return_index=True)
        # Of words with the same frequency, those that come first in the item are taken.
        rising = distinct[np.lexsort((first, counts[distinct]))]
        rising = rising[counts[rising] > 0]
        if len(rising) >= near_terms:
            terms[at] = rising[:near_terms]
    sizes = np.array([len(text) for text in texts])
    filled = np.maximum(sizes, window)
    windows = filled - window + 1
    owners = np.repeat(np.arange(len(items)), windows)
    starts = np.arange(len(owners)) + np.repeat(np.cumsum(filled - windows) - (filled - windows), windows)
    tokens = np.concatenate([np.pad(text, (0, more), constant_values=ANY_WORD)
                             for text, more in zip(texts, filled - sizes)])
    return Block([item for item, _ in items], numbers, tokens, starts, owners,
                 np.minimum(sizes, window)[owners], terms)


def _steps(sizes: np.ndarray) -> list[np.ndarray]:
    """Runs of neighbours in ``sizes`` that add up to about ``STEP_PLACES`` each."""
    steps = np.cumsum(sizes) // STEP_PLACES
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(steps)) + 1)


def _phrases(shard: Shard, block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that stand in one document of the shard, and the positions of their first words."""
    tokens = shard.known[block.tokens]
    lacking = np.append(0, np.cumsum(tokens == NO_WORD))
    windows = np.flatnonzero(lacking[block.starts + window] == lacking[block.starts])
    sizes = np.where(tokens == ANY_WORD, MOST, shard.sizes[np.maximum(tokens, 0)])
    by_size = np.lib.stride_tricks.sliding_window_view(sizes, window)
    rarest = np.concatenate([by_size[block.starts[part]].argmin(axis=1) for part in
                             np.array_split(windows, len(windows) // STEP_PLACES + 1)])
    found = []
    for part in _steps(sizes[block.starts[windows] + rarest]):
        places, owner = shard.places(tokens[block.starts[windows[part]] + rarest[part]])
        begin, at = places - rarest[part][owner], windows[part][owner]
        # The next rarest word leaves few places, so the order of the others matters little.
        second = by_size[block.starts[windows[part]]]
        second[np.arange(len(part)), rarest[part]] = MOST
        offset = second.argmin(axis=1)[owner]
        keep = shard.stands_at(tokens[block.starts[at] + offset], begin + offset)
        begin, at = begin[keep], at[keep]
        for offset in range(window):
            keep = shard.stands_at(tokens[block.starts[at] + offset], begin + offset)
            begin, at = begin[keep], at[keep]
        keep = shard.document(begin) == shard.document(begin + block.lengths[at] - 1)
        found.append((at[keep], begin[keep]))
    at, begin = map(np.concatenate, zip(*found))
    return at, begin


def _close_words(shard: Shard, terms: np.ndarray, missing: int, span: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Items with all but ``missing`` of their ``terms`` close together, and where."""
    terms = shard.known[terms]
    items = np.flatnonzero((terms != NO_WORD).sum(axis=1) >= terms.shape[1] - missing)
    found = [(items[:0], items[:0])]
    # A match has one of its rarest words, even where others are missing.
    for rank in range(missing + 1):
        anchored = items[terms[items, rank] != NO_WORD]
        for part in _steps(shard.sizes[terms[anchored, rank]]):
            here = anchored[part]
            places, owner = shard.places(terms[here, rank])
            near = sum(shard.stands_near(terms[here[owner], other], places, span).astype(int)
                       for other in range(terms.shape[1]))
            keep = near >= terms.shape[1] - missing
            found.append((here[owner[keep]], places[keep]))
    at, place = map(np.concatenate, zip(*found))
    return at, place


def _matches(shard: Shard, block: Block, window: int, near_missing: int, near_span: int
             ) -> list[np.ndarray]:
    """Ordinal of the document, item, exactness, first and last word of all matches."""
    at, begin = _phrases(shard, block, window)
    owners, lengths = block.owners[at], block.lengths[at]
    order = np.lexsort((begin, owners))
    owners, begin, lengths = owners[order], begin[order], lengths[order]
    docs = shard.document(begin)
    first = np.ones(len(begin), bool)
    first[1:] = ((begin[1:] > begin[:-1] + lengths[:-1]) | (docs[1:] != docs[:-1])
                 | (owners[1:] != owners[:-1]))
    last = np.append(first[1:], True)[:len(begin)]
    items, places = _close_words(shard, block.terms, near_missing, near_span)
    order = np.lexsort((places, items))
    items, places = items[order], places[order]
    pairs, one = np.unique((items << 32) | shard.document(places), return_index=True)
    one = one[~np.isin(pairs, (owners << 32) | docs)]
    exact = np.arange(first.sum() + len(one)) < first.sum()
    return [np.append(docs[first], shard.document(places[one])), np.append(owners[first], items[one]),
            exact, np.append(begin[first], places[one]),
            np.append((begin + lengths - 1)[last], places[one])]


def _word_counts(index: DataFrame, numbers: dict[bytes, int]) -> np.ndarray:
    """How often the index has each of the numbered words."""
    shared = index.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for words, starts in zip(batch.column(0), batch.column(1)):
                sizes = np.diff(np.frombuffer(starts.as_buffer(), np.int64)).tolist()
                for word, size in zip(words.as_py(), sizes):
                    if (number := shared.value.get(word)) is not None:
                        total[number] += size
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "size"])

    counts = np.zeros(len(numbers), np.int64)
    for word, size in (index.select("words", "word_starts").mapInArrow(run, "word long, size long")
                       .groupBy("word").agg(F.sum("size")).toLocalIterator()):
        counts[word] = size
    return counts


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  near_terms: int = NEAR_TERMS, near_span: int = NEAR_SPAN,
                  block_items: int = BLOCK_ITEMS, item_id: str = "item_id",
                  text_col: str = "text", near_missing: int = NEAR_MISSING) -> DataFrame:
    """Matches of test items in indexed documents.

    Returns ``shard, ordinal, item_id, exact, first, last``: the document by its place in the
    index, and the first and last word of a match.  An exact match is a run of overlapping
    windows of ``window`` consecutive item words; an item of fewer words is one window.  A
    proximity match (``exact`` false) is given once for an item and document without an exact
    match where, of the item's ``near_terms`` rarest different words in the index, all but
    ``near_missing`` stand within ``near_span`` words of one of them.  An item with fewer
    different words in the index has none.  Items without words match nothing.
    """
    spark = index.sparkSession
    postings = index.select(*POSTING_COLUMNS)

    def search(rows: list[tuple[str, list[bytes]]]) -> DataFrame:
        if not rows:
            return spark.createDataFrame([], MATCH_SCHEMA)
        # As a plain tuple it can be read where this package is not installed.
        shared = spark.sparkContext.broadcast(tuple(
            _block(rows, window, near_terms, lambda numbers: _word_counts(index, numbers))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = Block(*shared.value)
            for batch in batches:
                # Postings are read in place; only one shard's words are copied at a time.
                for name, doc_starts, vocabulary, word_starts, positions in zip(
                        *map(batch.column, POSTING_COLUMNS)):
                    shard = Shard(doc_starts.as_buffer(), vocabulary.as_py(), word_starts.as_buffer(),
                                  positions.as_buffer(), block.numbers)
                    if not len(shard.keys):
                        continue
                    docs, owners, exact, first, last = _matches(shard, block, window, near_missing, near_span)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(docs), pa.string()), pa.array(docs, pa.int32()),
                         pa.array([block.items[at] for at in owners.tolist()], pa.string()),
                         pa.array(exact), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                        ["shard", "ordinal", "item_id", "exact", "first", "last"])
        return postings.mapInArrow(run, MATCH_SCHEMA)

    matches, block = None, []
    for row in items.select(F.col(item_id).cast("string"), F.col(text_col)).toLocalIterator():
        if words := alnum_words((row[1] or "").encode()):
            block.append((row[0], words))
        if len(block) == block_items:
            matches = search(block) if matches is None else matches.unionByName(search(block))
            block = []
    return search(block) if matches is None else matches.unionByName(search(block))


@arrow_udf(StringType())
def _joined_digest(items: pa.Array) -> pa.Array:
    """SHA-256 in hex of each list of strings, comma-joined."""
    return pa.array([hashlib.sha256(",".join(row or ()).encode()).hexdigest()
                     for row in items.to_pylist()])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  hit_share: int = HIT_SHARE, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``, the words that lie in passages of the test items.

    Returns ``<id>, n_words, n_hit, items, near_items, contaminated``.  ``items`` and
    ``near_items`` are sorted lists of the items with exact and only with proximity matches.
    A row is contaminated when it has hit words and they are at least one in ``hit_share``.
    Null texts have no words; rows with equal or null ids are judged one by one.
    """
    bound_batches(docs.sparkSession)
    index = build_index(docs, new_run_dir(docs.sparkSession, "postings"), id_col, text_col)
    matches = find_passages(index, items, window)
    # Runs are sorted by start and counted beyond the furthest word already counted.
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("first", "last")))),
        F.struct(F.lit(0).alias("words"), F.lit(-1).alias("last")),
        lambda done, run: F.struct(
            (done["words"] + F.greatest(
                F.lit(0), run["last"] - F.greatest(done["last"], run["first"] - 1))).alias("words"),
            F.greatest(done["last"], run["last"]).alias("last")),
        lambda done: done["words"])
    exact_item = F.when(F.col("exact"), F.col("item_id"))
    near_item = F.when(~F.col("exact"), F.col("item_id"))
    hits = matches.groupBy("shard", "ordinal").agg(
        covered.cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(exact_item)).alias("items"),
        F.array_sort(F.collect_set(near_item)).alias("near_items"))
    rows = index.select("shard", F.posexplode(_with_lengths("doc_ids", "doc_starts")).alias(
        "ordinal", "doc")).select("shard", "ordinal", "doc.*")
    n_hit, none = F.coalesce("n_hit", F.lit(0)), F.array().cast("array<string>")
    return rows.join(hits, ["shard", "ordinal"], "left").select(
        F.col("doc_id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
        ((n_hit > 0) & (hit_share * n_hit >= F.col("n_words"))).alias("contaminated"))


@arrow_udf(ArrayType(StructType().add("doc_id", "long").add("n_words", "long")))
def _with_lengths(doc_ids: pa.Array, doc_starts: pa.Array) -> pa.Array:
    """Pairs of document id and number of words for each shard."""
    return pa.array([[{"doc_id": doc, "n_words": size} for doc, size in
                      zip(ids, np.diff(np.frombuffer(starts, np.int64)).tolist())]
                     for ids, starts in zip(doc_ids.to_pylist(), doc_starts.to_pylist())],
                    pa.list_(pa.struct([("doc_id", pa.int64()), ("n_words", pa.int64())])))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                      hit_share: int = HIT_SHARE, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that :func:`contamination` marks."""
    found = contamination(docs, items, window, hit_share, id_col, text_col)
    return without_ids(docs, found.where("contaminated"), id_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words and benchmark items in passages it shares with the benchmark."""
    found = contamination(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        _joined_digest("items").alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


ship_with_udfs(__name__)
