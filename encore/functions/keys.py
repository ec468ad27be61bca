"""Dense surrogate ids without a single-task window.

``IDENTITY(0, 1)`` columns need ids ``0 .. n-1``.  A global ``row_number()``
would run on one task, and ``monotonically_increasing_id`` leaves gaps of 2^33
between partitions.  Instead:

1. take the partitions as they are; only where the ids must follow an order,
   range-partition the rows on it and sort each partition, so that partition
   ``p`` holds a contiguous slice of the global order;
2. checkpoint that result to the shared checkpoint folder, which fixes the
   rows of each partition (a re-run on shuffled input could deal them out in
   another way) and survives executor loss;
3. count rows per partition - a table of one row per partition, so its
   broadcast is bounded by the partition count, not by the data - and turn
   the counts into running offsets;
4. id = offset of the partition + position inside the partition, where the
   position is the low 33 bits of ``monotonically_increasing_id``.

With ``order_by``, ids follow its ascending order with NULLs first, so they
equal ``row_number() OVER (ORDER BY ... NULLS FIRST) - 1``; rows equal in
every order column may take their ids in either order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

_PART = "__part"
_MONO = "__mono"
_OFFSET = "__offset"
_COUNT = "__count"


def with_dense_id(df: DataFrame, order_by: Sequence[str] = (), id_col: str = "id",
                  id_type: str = "bigint", start: int = 0,
                  num_partitions: int | None = None) -> DataFrame:
    """Return ``df`` with ``id_col`` first, holding ``start .. start + n - 1``.

    ``start`` lets an append continue after the ids already stored.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df
    if order_by:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        order = [F.col(c).asc_nulls_first() for c in order_by]
        rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = rows.checkpoint(eager=True)
    positioned = fixed.select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO))
    sizes = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per partition: a single-partition window here is bounded by their number.
    offsets = sizes.select(
        _PART,
        (F.sum(_COUNT).over(Window.orderBy(_PART)) - F.col(_COUNT)).alias(_OFFSET))
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    ident = (F.lit(start).cast("bigint") + F.col(_OFFSET) + local).cast(id_type).alias(id_col)
    return positioned.join(F.broadcast(offsets), _PART).select(ident, *df.columns)
