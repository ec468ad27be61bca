"""Packing documents into training sequences of a fixed length, by constrained best fit.

A sequence (bin) never holds two documents of one source or two copies of one text, so a
model does not see them attend to each other.  Each bin carries a bitmap of its sources and
one of its duplicate clusters.  Documents are placed from the longest to the shortest: the
search starts at bins whose room just fits and moves on to the next roomier ones until a
compatible bin is found, and opens a new bin only when there is none.

Documents are dealt to packing groups of about ``group_docs`` by a hash of their id and
length, so no source or cluster lands in one task.  A conflict only matters inside a bin, and
a bin lies in one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from encore.llm.words import bound_batches, space_words, text_bytes
from encore.session import ensure_checkpoint_dir, ship_with_udfs
from encore.sources.tables import read_table

SEQUENCE_WORDS = 2048
GROUP_DOCS = 8192

PACKED_SCHEMA = "group long, bin long, doc_id long, piece int, first_word long, n_words long"


class Bins:
    """Open bins by their room, each with bitmaps of its sources and clusters."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        # For each room: a list of (bin, sources, clusters), and the sources common to all.
        self.by_room: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        self.common = [-1] * (capacity + 1)

    def place(self, size: int, source: int, cluster: int) -> int:
        """Put a piece into the tightest compatible bin, or a new one; returns the bin."""
        for room in range(size, self.capacity + 1):
            if self.common[room] & source:
                continue  # also holds for a room without bins
            bins = self.by_room[room]
            for at in range(len(bins) - 1, -1, -1):
                number, sources, clusters = bins[at]
                if not (sources & source or clusters & cluster):
                    bins[at] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.common[room] = -1
                    self._add(room - size, number, sources | source, clusters | cluster)
                    return number
        self.count += 1
        self._add(self.capacity - size, self.count - 1, source, cluster)
        return self.count - 1

    def _add(self, room: int, number: int, sources: int, clusters: int) -> None:
        self.by_room[room].append((number, sources, clusters))
        self.common[room] &= sources


def _pack_group(capacity: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(name).to_pylist() for name in
                            ("size", "id", "source", "cluster"))),
                      key=lambda row: (-row[0], row[1] is None, row[1] or 0, row[3]))
        pieces, sources, clusters = [], {}, {}
        for size, doc_id, source, cluster in rows:
            # A missing source conflicts with nothing; every text belongs to a cluster.
            source = 0 if source is None else 1 << sources.setdefault(source, len(sources))
            cluster = 1 << clusters.setdefault(cluster, len(clusters))
            pieces += [(min(capacity, size - first), first, doc_id, source, cluster)
                       for first in range(0, size, capacity)]
        pieces.sort(key=lambda piece: -piece[0])
        bins, packed = Bins(capacity), []
        for size, first, doc_id, source, cluster in pieces:
            packed.append((key[0].as_py(), bins.place(size, source, cluster), doc_id,
                           first // capacity, first, size))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        names = ("group", "bin", "doc_id", "piece", "first_word", "n_words")
        columns = zip(*packed) if packed else [[]] * len(names)
        return pa.table({name: pa.array(values, kind)
                         for name, values, kind in zip(names, columns, kinds)})
    return run


@arrow_udf(StructType().add("size", "long").add("cluster", "binary"))
def _size_and_cluster(texts: pa.Array) -> pa.Array:
    """Number of words of each text, and a digest that copies of a text share."""
    sizes, clusters = [], []
    for text in text_bytes(texts):
        words = space_words(text)
        sizes.append(len(words))
        clusters.append(hashlib.sha256(b" ".join(words)).digest()[:16])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(clusters, pa.binary())], ["size", "cluster"])


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS, group_docs: int = GROUP_DOCS,
                   id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """Where each word range of each document goes.

    Returns ``bin_id, <id>, piece, first_word, n_words``.  A document longer than ``capacity``
    words is cut into pieces numbered from 0, all but the last of them full; the pieces of one
    document lie in different bins.  A text without words has no row.  Texts with equal words
    up to letter case form a duplicate cluster.  A null source conflicts with nothing.  Rows
    with equal or null ids are packed one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    sized = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(source_col).cast("string").alias("source"),
                        _size_and_cluster(text_col).alias("text"))
    sized = sized.select("id", "source", "text.*").where("size > 0").checkpoint()
    groups = max(1, -(-sized.count() // group_docs))
    grouped = sized.withColumn("group", F.pmod(F.xxhash64("id", "size", "cluster"), F.lit(groups)))
    packed = grouped.groupBy("group").applyInArrow(_pack_group(capacity), PACKED_SCHEMA)
    return packed.select(F.concat_ws("-", "group", "bin").alias("bin_id"),
                         F.col("doc_id").alias(id_col), "piece", "first_word", "n_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack_documents(read_table(spark, data_dir, "documents"))


ship_with_udfs(__name__)
