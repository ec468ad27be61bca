"""Near-duplicates by SimHash fingerprints, found by meet-in-the-middle ball hashing.

Two fingerprints within ``max_distance`` bits have a value within half that distance of
both.  So every fingerprint emits all such variants, and fingerprints that share a variant
are linked; no pair is missed.  Equal fingerprints are merged first, so large groups of
copies count once.

Variants are shuffled by their leading bits.  A fingerprint is sent once to each bucket that
holds any of its variants, and the bucket writes out those variants itself, which moves about
a hundredth of the bytes.  A bucket that many near copies make too full is split by further
bits until each part has a bounded number of variants.  Within a bucket, colliding
fingerprints are checked bit by bit and linked to one of their group, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.words import bound_batches, space_words, text_bytes, without_ids
from encore.operators.components import bipartite_components
from encore.session import ensure_checkpoint_dir, ship_with_udfs
from encore.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_VARIANTS = 1 << 21  # variants that a bucket should hold on average; over twice as many are split
SPLIT_BITS = 6

# For each value of a byte, its eight bits from the lowest.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text: each bit set in over half of its shingle hashes."""
    words = space_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], 42) for start, end in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())],
                      np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.int64) * 256
    seen = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
    bits = (2 * (seen @ BYTE_BITS.astype(np.int64)) > len(hashes)).ravel()
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``<id>, fingerprint`` (long) per row; a text without words has fingerprint 0."""
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(text, shingle_words) for text in text_bytes(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(id_col, fingerprint(text_col).alias("fingerprint"))


def bit_masks(bits: int, flips: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with exactly ``flips`` bits set."""
    return np.array([sum(1 << bit for bit in chosen)
                     for chosen in combinations(range(bits), flips)], np.uint64)


def _groups(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1, the smallest node connected to each by the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        lower = root.copy()
        np.minimum.at(lower, root[left], low)
        np.minimum.at(lower, root[right], low)
        lower = np.minimum(lower, lower[lower])
        if np.array_equal(lower, root):
            return root
        root = lower


def _link_bucket(max_distance: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Links between the fingerprints whose variants meet in one bucket."""
    reach = (max_distance + 1) // 2

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        free, bucket = 64 - key[0].as_py(), key[1].as_py()
        prints = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        spent = np.bitwise_count((prints >> np.uint64(free)) ^ np.uint64(bucket))
        variants, owners, flips = [], [], []
        low = prints & np.uint64((1 << free) - 1)
        for more in range(reach + 1):
            masks = bit_masks(free, more)
            for used in range(reach - more + 1):
                own = np.flatnonzero(spent == used)
                variants.append((low[own, None] ^ masks).ravel())
                owners.append(np.repeat(own.astype(np.int32), len(masks)))
                flips.append(np.full(len(own) * len(masks), used + more, np.int8))
        variants, owners, flips = map(np.concatenate, (variants, owners, flips))
        order = np.argsort(variants)
        same = variants[order[1:]] == variants[order[:-1]]
        met = order[np.append(same, False) | np.append(False, same)]
        met = met[np.lexsort((flips[met], variants[met]))]
        # Each meeting fingerprint is linked to the one nearest to the shared variant.
        first = np.append(True, variants[met[1:]] != variants[met[:-1]])[:len(met)]
        centre = owners[met[first]][np.cumsum(first) - 1]
        pairs = np.unique(centre.astype(np.int64) * len(prints) + owners[met])
        left, right = pairs // len(prints), pairs % len(prints)
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
        root = _groups(len(prints), left[near], right[near])
        linked = np.bincount(root, minlength=len(prints))[root] > 1
        return pa.table({"fingerprint": prints[linked].view(np.int64),
                         "hub": prints[root[linked]].view(np.int64)})
    return run


def _split(rows: DataFrame, bits: int, more: int, reach: int) -> DataFrame:
    """``rows`` sent on from buckets of ``bits`` leading bits to those of ``more`` further bits.

    ``rows`` has ``fingerprint, bucket, left``: how many bits its variants may still flip.
    """
    masks = [[int(mask) for flips in range(min(left, more) + 1) for mask in bit_masks(more, flips)]
             for left in range(reach + 1)]
    own = F.shiftrightunsigned("fingerprint", 64 - bits - more).bitwiseAND(F.lit((1 << more) - 1))
    allowed = F.array(*(F.array(*(F.lit(mask).cast("long") for mask in some)) for some in masks))
    return rows.select("fingerprint", "bucket", "left",
                       F.explode(F.element_at(allowed, F.col("left") + 1)).alias("mask")).select(
        "fingerprint", F.shiftleft("bucket", more).bitwiseOR(own.bitwiseXOR(F.col("mask"))).alias("bucket"),
        (F.col("left") - F.bit_count("mask")).alias("left"))


def variant_buckets(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                    bucket_variants: int = BUCKET_VARIANTS) -> DataFrame:
    """``fingerprint, bits, bucket``: each fingerprint in every bucket that holds a variant of it.

    A bucket is named by the ``bits`` leading bits of its variants.  Each variant belongs to one
    bucket, which has at most twice ``bucket_variants``, or all but the last bit fixed.
    """
    reach = (max_distance + 1) // 2
    per_print = sum(comb(64, flips) for flips in range(reach + 1))
    bits = max(1, ceil(log2(max(1, prints.count() * per_print / bucket_variants))))
    rows = _split(prints.select("fingerprint", F.lit(0).cast("long").alias("bucket"),
                                F.lit(reach).alias("left")), 0, bits, reach)
    found = []
    while bits < 63:
        sizes = F.array(*(F.lit(sum(comb(64 - bits, flips) for flips in range(left + 1)))
                          for left in range(reach + 1)))
        # Each full bucket holds many variants, so there are few of them.
        full = F.broadcast(rows.groupBy("bucket").agg(
            F.sum(F.element_at(sizes, F.col("left") + 1)).alias("variants")).where(
                F.col("variants") > 2 * bucket_variants).select("bucket").checkpoint())
        if full.isEmpty():
            break
        found.append(rows.join(full, "bucket", "left_anti").withColumn("bits", F.lit(bits)))
        more = min(SPLIT_BITS, 63 - bits)
        rows = _split(rows.join(full, "bucket", "left_semi"), bits, more, reach)
        bits += more
    found.append(rows.withColumn("bits", F.lit(bits)))
    return reduce(DataFrame.unionByName, found).select("fingerprint", "bits", "bucket")


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      bucket_variants: int = BUCKET_VARIANTS) -> DataFrame:
    """``fingerprint, hub``: links that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``fingerprint`` of distinct longs.  Linked fingerprints share a
    hub, which is one of them; a fingerprint without a neighbour has no row.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    return (variant_buckets(prints, max_distance, bucket_variants)
            .groupBy("bits", "bucket")
            .applyInArrow(_link_bucket(max_distance), "fingerprint long, hub long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id>, fingerprint, component_id``.

    Fingerprints are linked when ``max_distance`` or fewer bits differ, and ``component_id`` is
    the smallest id reachable over links, the row's own included.  Null and empty texts have
    fingerprint 0 and are linked like any other.  A row without an id gets its group's
    smallest id, or null where the group has none.  Rows with equal ids are all returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).toDF("id", "fingerprint")
    rows = rows.checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    links = near_fingerprints(prints.select("fingerprint"), max_distance)
    grouped = bipartite_components(links, "fingerprint", "hub")
    members = prints.join(grouped, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = members.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select(F.col("id").alias(id_col), "fingerprint",
                                                "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    return without_ids(docs, groups.where(F.col(id_col) != F.col("component_id")), id_col)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hex and the smallest id of its group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id",
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


ship_with_udfs(__name__)
