"""Exact duplicates by two passes over a Bloom filter.

Texts are equal when identical after lower-casing A-Z.  The first pass sets bits for the
SHA-256 digest of every text and notes which bits were set more than once.  The second
pass tests each row against those: a digest with a bit that was set only once is unique,
and its row passes straight through.  Only the possibly repeated rows are shuffled and
grouped by digest, so a false positive costs a little work and never a wrong result.

The filter takes 16 bits a row and at most ``max_filter_bits``, which bounds what is
broadcast.  Beyond that size more unique rows are shuffled; the results stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from encore.llm.words import bound_batches, text_bytes
from encore.session import ensure_checkpoint_dir, ship_with_udfs
from encore.sources.tables import read_table

MAX_FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 18
# A group of copies is spread over so many tasks when its rows meet their group.
SALTS = 64


@arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text after lower-casing A-Z; a null text is empty."""
    return pa.array([hashlib.sha256(text.lower()).digest() for text in text_bytes(texts)],
                    pa.binary())


def _bit_positions(digests: pa.Array, n_bits: int) -> np.ndarray:
    """Two filter positions per digest, as an array of shape (digests, 2)."""
    words = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)
    return (words[:, :2] % np.uint64(n_bits)).astype(np.int64)


def _set_bits(n_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """First pass: per batch and filter segment, the bits set once and those set more often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bits, counts = np.unique(_bit_positions(batch.column(0), n_bits), return_counts=True)
            segments = bits // SEGMENT_BITS
            offsets = (bits % SEGMENT_BITS).astype(np.uint32)
            numbers, starts = np.unique(segments, return_index=True)
            ends = np.append(starts[1:], len(bits))
            once, more = [], []
            for start, end in zip(starts, ends):
                part, repeated = offsets[start:end], counts[start:end] > 1
                once.append(part[~repeated].tobytes())
                more.append(part[repeated].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(once, pa.binary()),
                 pa.array(more, pa.binary())], ["segment", "once", "more"])
    return run


def _merge_segment(key: tuple[pa.Scalar, ...],
                   batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of one segment that were set more than once by all batches together."""
    counts = np.zeros(SEGMENT_BITS, np.uint8)
    for batch in batches:
        for once, more in zip(batch.column("once").to_pylist(), batch.column("more").to_pylist()):
            once = np.frombuffer(once, np.uint32)
            counts[once] = np.minimum(counts[once] + 1, 2)
            counts[np.frombuffer(more, np.uint32)] = 2
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()], pa.int64()),
         pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())],
        ["segment", "bits"])


def repeated_digest_test(digests: DataFrame,
                         max_filter_bits: int = MAX_FILTER_BITS) -> Callable[[Column], Column]:
    """A column function that is true for every digest occurring twice or more in ``digests``.

    It is true for few others.  ``digests`` has one column of 32-byte digests.
    """
    n_bits = SEGMENT_BITS
    while n_bits < min(16 * digests.count(), max_filter_bits):
        n_bits *= 2
    segments = (digests.mapInArrow(_set_bits(n_bits), "segment long, once binary, more binary")
                .groupBy("segment").applyInArrow(_merge_segment, "segment long, bits binary"))
    table = np.zeros(n_bits // 8, np.uint8)
    for row in segments.collect():
        start = row.segment * (SEGMENT_BITS // 8)
        table[start:start + SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    shared = digests.sparkSession.sparkContext.broadcast(table)

    @arrow_udf("boolean")
    def is_repeated(digests: pa.Array) -> pa.Array:
        bits = _bit_positions(digests, n_bits)
        return pa.array(((shared.value[bits >> 3] >> (bits & 7)) & 1).all(axis=1))

    return is_repeated


def _salt() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")


def _for_each_salt(groups: DataFrame) -> DataFrame:
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``: ``<id>, keep_id, group_size, kept, digest``.

    ``keep_id`` is the largest id among the rows with an equal text, and ``kept`` tells
    whether it is the row's own.  Null and empty texts are equal.  Rows that repeat both id
    and text are all counted and reported alike.  A null id stays only where no row of its
    group has an id.  Other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    digests = docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    digests = digests.checkpoint()
    is_repeated = repeated_digest_test(digests.select("digest"), max_filter_bits)
    tested = digests.withColumn("repeated", is_repeated("digest"))
    unique = tested.where(~F.col("repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    repeated = tested.where("repeated").select("id", "digest")
    groups = repeated.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                            F.count("*").alias("group_size"))
    repeated = repeated.withColumn("salt", _salt()).join(
        _for_each_salt(groups), ["digest", "salt"]).select("id", "keep_id", "group_size", "digest")
    return unique.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest id; same columns.

    Of rows that repeat both id and text one stays.  Rows with a unique text are not shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    digests = docs.select(text_digest(text_col).alias("digest")).checkpoint()
    is_repeated = repeated_digest_test(digests)
    packed = docs.select(F.struct(*docs.columns).alias("row"),
                         F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    packed = packed.withColumn("repeated", is_repeated("digest"))
    repeated = packed.where("repeated")
    keepers = _for_each_salt(repeated.groupBy("digest").agg(F.max("id").alias("keep_id")))
    repeated = repeated.withColumn("salt", _salt())
    same = ((repeated["digest"] == keepers["digest"]) & (repeated["salt"] == keepers["salt"])
            & repeated["id"].eqNullSafe(keepers["keep_id"]))
    kept = repeated.join(keepers, same, "left_semi").dropDuplicates(["digest"])
    return packed.where(~F.col("repeated")).select("row.*").unionByName(kept.select("row.*"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its text's SHA-256."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


ship_with_udfs(__name__)
