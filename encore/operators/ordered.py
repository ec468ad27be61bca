"""Order-dependent operators that stay balanced when one key holds much of the data.

``Window.partitionBy(user).orderBy(ts)`` sends every row of a user to one task;
with one listener holding a large share of the log that task dominates the
job.  These operators split each key's ordered rows into buckets of a column
that is monotone in the order (an hour of ``ts``, a block of positions), run
the window per ``(key, bucket)``, and stitch bucket boundaries together with a
per-bucket summary: one row per non-empty bucket, whose own window per key is
small (a user active every hour of a quarter has about 2,200 such rows).

The bucket column must be non-decreasing along the order within each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_RN = "__rn"


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      bucket: Column, values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the key.

    The first row of a key gets NULLs.  Rows equal in every ``order`` column
    may be taken in either order among themselves.
    """
    b = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    inner = b.select("*", F.row_number().over(w).alias(_RN),
                     *[F.lag(v).over(w).alias(prefix + v) for v in values])
    # The summary reads only the key, order and value columns and aggregates
    # partially before its shuffle.  ``df`` is read by both branches, so callers
    # pass a materialised input when producing it is costly.
    last = b.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("__last"))
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    boundary = last.select(*keys, _BUCKET, F.lag("__last").over(wb).alias("__before"))
    joined = inner.join(boundary, [*keys, _BUCKET])
    out = [F.col(c) for c in df.columns]
    out += [F.when(F.col(_RN) == 1, F.col(f"__before.{v}")).otherwise(F.col(prefix + v))
            .alias(prefix + v) for v in values]
    return joined.select(*out, _BUCKET)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str, bucket_col: str = _BUCKET) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order``, rows inclusive.

    ``df`` must carry the bucket column produced by :func:`previous_in_order`.
    Among rows equal in ``order``, larger values come first, so the rows that
    open a run (value 1) lead their ties and every tied row gets the same sum.
    """
    w = (Window.partitionBy(*keys, bucket_col).orderBy(*order, F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("__cum", F.sum(value).over(w))
    totals = df.groupBy(*keys, bucket_col).agg(F.sum(value).alias("__total"))
    wb = (Window.partitionBy(*keys).orderBy(bucket_col)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, bucket_col,
                            F.coalesce(F.sum("__total").over(wb), F.lit(0)).alias("__offset"))
    joined = inner.join(offsets, [*keys, bucket_col])
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("__offset") + F.col("__cum")).alias(out))


HOUR_MS = 3_600_000


def hour_bucket(ts: str) -> Column:
    """Hour number of an epoch-millisecond timestamp (floor), monotone in ``ts``."""
    return F.floor(F.col(ts) / F.lit(HOUR_MS)).cast("bigint")


def gap_sessions(events: DataFrame, key: str, ts: str, gap_ms: int,
                 session_col: str = "session_no") -> DataFrame:
    """Number each key's events into sessions split by gaps longer than ``gap_ms``.

    A session starts at a key's first event and wherever ``ts`` exceeds the
    previous event's ``ts`` by more than ``gap_ms``; events at equal ``ts``
    share a session.  ``session_col`` counts sessions 1, 2, ... per key.
    """
    with_prev = previous_in_order(events, [key], [ts], hour_bucket(ts), [ts])
    starts = with_prev.withColumn(
        "__start", F.when(F.col("prev_" + ts).isNull()
                          | (F.col(ts) - F.col("prev_" + ts) > F.lit(gap_ms)), 1).otherwise(0))
    numbered = running_sum(starts, [key], [ts], "__start", session_col)
    return numbered.drop("__start", "prev_" + ts, _BUCKET).withColumn(
        session_col, F.col(session_col).cast("int"))


def run_starts(events: DataFrame, key: str, order: Sequence[str], value: str,
               bucket: Column) -> DataFrame:
    """Rows where ``value`` differs from the previous row of the key (runs of equal values).

    The first row of each key always starts a run.
    """
    with_prev = previous_in_order(events, [key], order, bucket, [value])
    prev = F.col("prev_" + value)
    changed = prev.isNull() | (prev != F.col(value))
    return with_prev.where(changed).drop("prev_" + value, _BUCKET)


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], value: str,
                      bucket: Column) -> DataFrame:
    """Rows with ``prev_<value>``: the value of the previous row of the same key.

    ``value`` must be non-NULL on every input row, so a NULL ``prev_<value>``
    marks exactly the first row of a key, which has no pair and is dropped.
    """
    with_prev = previous_in_order(df, [key], order, bucket, [value])
    return with_prev.where(F.col("prev_" + value).isNotNull()).drop(_BUCKET)
