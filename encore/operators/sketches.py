"""Bounded-memory approximate aggregates.

* Distinct counts: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard deviation; each task keeps a fixed-size register array per group.
* Quantiles: ``percentile_approx`` (a Greenwald-Khanna style summary) with
  accuracy 10,000, so the rank error is at most n / 10,000 and every answer
  is an actual value of the input.
* Heavy hitters: Misra-Gries summaries.  Each task summarises its partition in
  at most ``k`` counters and emits them with its row count; summing summaries
  of disjoint partitions gives counts that undercount by at most N / (k + 1)
  in total (the summaries are mergeable).  Only ``P * k`` rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir, ship_with_udfs

ship_with_udfs(__name__)

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list, value: str, out: str) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per group, as a double."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd=HLL_RSD).cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: list, value: str,
                     quantiles: dict[str, float]) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one column per entry of ``quantiles``."""
    probs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("__q"))
    return agg.select(*keys, *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce weighted counters to at most ``k``: subtract the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries_partitions(df: DataFrame, item: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries counters of ``item`` plus each partition's row count.

    Output rows are ``(item, count)``; the row count of the partition is the
    row with a NULL item.  NULL items are not counted as items.
    """
    schema = f"{item} string, count long"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[item].dropna()
            rows += len(values)
            if values.empty:
                continue
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            counters = _misra_gries(counters, k)
        out = pd.DataFrame({item: counters.index.astype(object), "count": counters.values})
        total = pd.DataFrame({item: [None], "count": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return df.select(item).mapInPandas(summarise, schema)


def heavy_hitters(df: DataFrame, item: str, share: float, k: int) -> DataFrame:
    """Items whose estimated share of rows is at least ``share``.

    The estimate is the merged Misra-Gries count plus half its error bound
    N / (k + 1), so it is within N / (2 (k + 1)) of the exact count.
    Returns ``item, estimate``.
    """
    # At most k + 1 rows a partition; stored, because the total and the items both read them.
    ensure_checkpoint_dir(df.sparkSession)
    merged = misra_gries_partitions(df, item, k).groupBy(item).agg(
        F.sum("count").alias("c")).checkpoint(eager=True)
    n = merged.where(F.col(item).isNull()).select(F.sum("c")).scalar()
    est = F.col("c") + n / F.lit(2.0 * (k + 1))
    return (merged.where(F.col(item).isNotNull())
            .select(item, est.alias("estimate"))
            .where(F.col("estimate") >= F.lit(share) * n))
