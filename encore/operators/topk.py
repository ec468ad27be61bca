"""Top-k helpers with a stated tie-break.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
keeps a k-row heap and only k rows per partition reach the final merge, so no
full sort or single-task collection happens.  Ties are broken by the group
keys ascending with NULLs last, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, k: int, measure: str, keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``keys`` ascending."""
    return df.orderBy(F.col(measure).desc(), *tie_order(keys)).limit(k)


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], measure: str,
                    keys: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Up to ``k`` rows per group, ranked 1..k by ``measure`` desc then ``keys``.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *tie_order(keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
