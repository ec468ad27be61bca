"""Load on the streaming service over time, for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.ordered import HOUR_MS, hour_bucket
from encore.operators.staging import PLAY_PAGE
from encore.session import ensure_checkpoint_dir
from encore.sources import tables

DAY_MS = 24 * HOUR_MS
LONGEST_PLAY_SECONDS = 86_400


def running_plays(plays: DataFrame) -> DataFrame:
    """How many plays run from each moment on at which that number may change.

    ``plays`` has ``ts`` and ``seconds``; a play runs from ``ts`` up to, but not including, its
    end.  Returns ``ts, hour, starts, running``, with a row at each midnight before a play's
    start; ``starts`` tells whether a play starts at that moment.

    Starts and ends are summed per moment first.  Running sums are taken within each hour, and
    the plays carried into an hour come from the hours' totals, one row an hour, so that no task
    orders more than an hour's moments or the list of hours.
    """
    start, midnight = F.col("ts"), F.col("ts") - F.pmod("ts", F.lit(DAY_MS))
    changes = plays.select(F.explode(F.array(*[
        F.struct(moment.alias("ts"), F.lit(change).alias("change")) for moment, change in
        ((start, 1), (start + 1000 * F.col("seconds"), -1), (midnight, 0))
    ])).alias("c")).select("c.*")
    ensure_checkpoint_dir(plays.sparkSession)
    moments = changes.groupBy("ts").agg(
        F.sum("change").alias("change"), F.bool_or(F.col("change") == 1).alias("starts"),
    ).withColumn("hour", hour_bucket("ts")).checkpoint(eager=True)
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("hour").agg(F.sum("change").alias("total")).select(
        "hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return moments.withColumn("sum", F.sum("change").over(within)).join(carried, "hour").select(
        "ts", "hour", "starts", (F.col("carried") + F.col("sum")).alias("running"))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs playing at once on each UTC day, and the first moment with that number.

    Counts each log record once and leaves out plays without a length from one second to a day.
    Plays begun the day before count until they end; days on which no play starts have no row.
    """
    records = tables.log_events(spark, data_dir).where(
        (F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()
        & F.col("length").between(1, LONGEST_PLAY_SECONDS)).distinct()
    plays = records.select("ts", F.floor("length").alias("seconds"))
    day = timeparts.epoch_ms_to_date("ts")
    return running_plays(plays).groupBy(day.alias("activity_date")).agg(
        F.max("running").cast("bigint").alias("peak_plays"),
        F.min_by("ts", F.struct(-F.col("running"), F.col("ts"))).alias("peak_ts"),
        F.bool_or("starts").alias("starts")).where("starts").drop("starts")


# Counts the running plays at each start and each midnight by comparing it with every play.
PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (
    SELECT ts AS s, ts + 1000 * CAST(floor(length) AS BIGINT) AS e
    FROM (SELECT DISTINCT * FROM log_events)
    WHERE page = 'NextSong' AND length BETWEEN 1 AND 86400
), m AS (
    SELECT s AS t FROM p UNION SELECT s // 86400000 * 86400000 FROM p
), c AS (
    SELECT t, (SELECT COUNT(*) FROM p WHERE s <= t AND t < e) AS n FROM m
)
SELECT CAST(make_timestamp(t // 86400000 * 86400000000) AS DATE) AS activity_date,
       MAX(n) AS peak_plays, arg_min(t, (-n, t)) AS peak_ts
FROM c GROUP BY 1
"""
