"""Exact search for the songs whose factors have the largest product with a user's.

The product of two vectors is at most the product of their lengths.  Songs are therefore put into
blocks by falling length, and a user is done as soon as no later block can hold a song better than
the k-th best found.  Most users are done after the first block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_id
from encore.session import ensure_checkpoint_dir, ship_with_udfs

ship_with_udfs(__name__)

SONGS_PER_BLOCK = 8192
USERS_PER_GROUP = 16384
# Each round looks at this many times the blocks seen before it.
GROWTH = 8
LOWEST = float(np.finfo(np.float32).min)
# Products are rounded to float, so a bound must be missed by more than the rounding.
ROUNDING = 1 + 1e-5


def _length(vector: str) -> Column:
    squares = F.transform(vector, lambda x: x.cast("double") * x)
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))


def _matrix(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _best_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best unplayed songs of one block for each user of one group."""
    def best(users: pa.Table, songs: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
        if users.num_rows and songs.num_rows:
            songs = songs.sort_by("place")
            items, vectors = songs["item"].to_numpy(), _matrix(songs)
            ids, least, wanted = users["user"].to_numpy(), users["least"].to_numpy(), _matrix(users)
            most = min(k, len(items))
            for start in range(0, len(ids), 512):
                scores = wanted[start:start + 512] @ vectors.T
                for row, played in zip(scores, users["played"][start:start + 512]):
                    if played.is_valid:
                        row[played.values.to_numpy()] = -np.inf
                kth = np.partition(scores, -most, axis=1)[:, -most]
                for i, row in enumerate(scores, start):
                    at = np.flatnonzero(row >= max(kth[i - start], least[i]))
                    at = at[np.lexsort((items[at], -row[at]))[:k]]
                    found.append((np.full(len(at), ids[i]), items[at], row[at]))
        user, item, score = map(np.concatenate, zip(*found))
        return pa.table({"user": pa.array(user, pa.int32()), "item": pa.array(item, pa.int32()),
                         "score": pa.array(score, pa.float32())})
    return best


def best_unplayed(users: DataFrame, songs: DataFrame, plays: DataFrame, k: int) -> DataFrame:
    """The ``k`` songs with the largest product for each user, without those the user played.

    ``users`` and ``songs`` have ``id`` and ``features``, ``plays`` has distinct ``user, item``.
    Returns ``user, item, score, rank``; of equal scores the smaller item comes first.
    """
    spark = users.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block, place = F.floor(F.col("n") / SONGS_PER_BLOCK), F.col("n") % SONGS_PER_BLOCK
    ordered = with_dense_id(songs.select(F.col("id").alias("item"), "features",
                                         (-_length("features")).alias("shortness")),
                            ["shortness", "item"], "n")
    ordered = ordered.select("item", "features", block.cast("int").alias("block"),
                             place.cast("int").alias("place"), (-F.col("shortness")).alias("length")
                             ).checkpoint()
    lengths = ordered.groupBy("block").agg(F.max("length").alias("longest")).checkpoint()
    played = plays.join(ordered.select("item", "block", "place"), "item").groupBy(
        "user", "block").agg(F.collect_list("place").alias("played")).checkpoint()
    waiting = users.select(F.col("id").alias("user"), "features", _length("features").alias("size"),
                           F.lit(LOWEST).alias("least")).checkpoint()
    best_first = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    found = spark.createDataFrame([], "user int, item int, score float, rank int")
    blocks, first, end = lengths.count(), 0, 1
    while first < blocks:
        looked_at = F.col("block").between(first, end - 1)
        longest = lengths.where(F.col("block") == first).first().longest
        can_gain = F.col("size") * F.col("longest") * ROUNDING >= F.col("least")
        waiting = waiting.withColumn("longest", F.lit(longest)).where(can_gain).drop("longest")
        groups = -(-waiting.count() // USERS_PER_GROUP)
        if not groups:
            break
        group = F.pmod(F.hash("user"), F.lit(groups)).alias("group")
        wanted = (waiting.join(F.broadcast(lengths.where(looked_at)), can_gain)
                  .join(played.where(looked_at), ["user", "block"], "left")
                  .select("block", group, "user", "features", F.col("least").cast("float"), "played"))
        offered = ordered.where(looked_at).select(
            F.col("block").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "item",
            "features", "place")
        pairs = [x.repartition(partitions, "block", "group").groupBy("block", "group")
                 for x in (wanted, offered)]
        new = pairs[0].cogroup(pairs[1]).applyInArrow(
            _best_in_block(k), "user int, item int, score float")
        found = found.drop("rank").unionByName(new).withColumn(
            "rank", F.row_number().over(best_first)).where(F.col("rank") <= k).checkpoint()
        kth = found.where(F.col("rank") == k).select("user", F.col("score").cast("double").alias("kth"))
        waiting = waiting.join(kth, "user", "left").select(
            "user", "features", "size", F.coalesce("kth", F.lit(LOWEST)).alias("least")).checkpoint()
        first, end = end, end * GROWTH
    return found
