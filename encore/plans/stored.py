"""Jobs on the stored tables: erasing users, and reading one period of the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import staging
from encore.plans import pipeline
from encore.plans import star as star_plans
from encore.schema import SONGPLAYS, STAGING_EVENTS, TIME, USERS
from encore.sources.catalog import Warehouse, join_replicated

# 2024-04-15 UTC
PERIOD_START, PERIOD_END = 1_713_139_200_000, 1_713_225_600_000
# The in-house test account, and one that plays far more than a person can.
ERASED_USERS = (0, 7301)


def erase(wh: Warehouse, user_ids: Sequence[int]) -> DataFrame:
    """Remove all rows of the given users; returns ``table_name, rows_before, rows_after``.

    A play's row in ``time`` stays while a play of someone else has the same time.  Rows without a
    user stay, and so do all values and ids of the rows that are left.  Each table is written anew
    without the users and then takes the place of the old one, whose data is freed.  A table
    without such rows is left alone.  ``staging_events`` comes last, because it tells which times to
    remove; so a stopped run can be started again.

    Raw log files and copies that other jobs made are not touched.
    """
    def is_erased(column: str) -> Column:
        return F.coalesce(F.col(column).isin(list(user_ids)), F.lit(False))

    specs = [TIME, SONGPLAYS, USERS, STAGING_EVENTS]
    for spec in specs:
        wh.finish_replacement(spec)
    plays = staging.plays(wh.table(STAGING_EVENTS.name)).select(F.col("ts").alias("start_time"), "userId")
    erased_times = plays.where(is_erased("userId")).select("start_time").distinct()
    # Tasks keep the few times of erased users in memory and pass all other rows by, without sorting them.
    used = plays.where(~is_erased("userId")).join(erased_times.hint("shuffle_hash"), "start_time", "left_semi")
    unused = erased_times.join(used.hint("shuffle_hash"), "start_time", "left_anti").hint("shuffle_hash")
    report = []
    for spec in specs:
        rows = wh.table(spec.name)
        if spec is TIME:
            gone, kept = (rows.join(unused, "start_time", how) for how in ("left_semi", "left_anti"))
        else:
            user = is_erased("userId" if spec is STAGING_EVENTS else "user_id")
            gone, kept = rows.where(user), rows.where(~user)
        before, erased = rows.count(), gone.count()
        if erased:
            wh.replace(spec, kept)
        report.append((spec.name, before, before - erased))
    return wh.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


def erase_users(spark: SparkSession, data_dir: str, user_ids: Sequence[int] = ERASED_USERS,
                database: str = "encore_erasure") -> DataFrame:
    """Fill ``database`` from the parsed records, then :func:`erase` the given users from it."""
    wh = Warehouse.lasting(spark, database)
    pipeline.reset_tables(wh)
    wh.append(STAGING_EVENTS, star_plans.stage_log_events(spark, data_dir))
    pipeline.populate_star_tables(wh, wh.table(STAGING_EVENTS.name).drop("id"),
                                  star_plans.staged_songs(spark, data_dir))
    return erase(wh, user_ids)


def plays_between(wh: Warehouse, start: int, end: int) -> DataFrame:
    """Plays from ``start`` up to but not including ``end`` (epoch milliseconds), with song and artist.

    The fact is sorted by time within its files, so the scan skips what lies outside the period.
    Artists are those of the catalog.  One row per distinct combination; a song whose artist has
    no record gives none.
    """
    plays = wh.table("songplays").where((F.col("start_time") >= start) & (F.col("start_time") < end))
    plays = plays.select("start_time", "user_id", "level", "session_id", "location", "song_id").distinct()
    songs = wh.table("songs").select("song_id", "title", "artist_id").distinct()
    artists = wh.table("artists").select("artist_id", F.col("name").alias("artist_name")).distinct()
    found = join_replicated(plays.join(songs, "song_id"), artists, "artist_id", wh.size_in_bytes("artists"))
    return found.select("start_time", "user_id", "level", "session_id", "location", "song_id", "title",
                        "artist_name").distinct()


def songplays_in_period(spark: SparkSession, data_dir: str, start: int = PERIOD_START,
                        end: int = PERIOD_END, database: str = "encore_layout") -> DataFrame:
    """:func:`plays_between` over the star tables, stored from the parsed records first."""
    pipeline.write_star_layout(spark, data_dir, database)
    return plays_between(Warehouse.lasting(spark, database), start, end)


ERASE_USERS_SQL = star_plans.STAR_CTES + ", sizes AS (" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {kept} AS kept FROM {source}""" for table, source, kept in (
        ("staging_events", "staged_events", "userId IS NULL OR userId NOT IN (0, 7301)"),
        ("users", "users_dim", "user_id IS NULL OR user_id NOT IN (0, 7301)"),
        ("songplays", "songplays", "user_id IS NULL OR user_id NOT IN (0, 7301)"),
        ("time", "time_dim", """start_time IN (
            SELECT ts FROM plays WHERE userId IS NULL OR userId NOT IN (0, 7301))"""))) + """
)
SELECT table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE kept) AS rows_after
FROM sizes GROUP BY table_name
"""

SONGPLAYS_IN_PERIOD_SQL = star_plans.STAR_CTES + f"""
SELECT DISTINCT p.start_time, p.user_id, p.level, p.session_id, p.location, p.song_id, s.title,
       a.name AS artist_name
FROM songplays p JOIN songs_dim s ON p.song_id = s.song_id JOIN artists_dim a ON s.artist_id = a.artist_id
WHERE p.start_time >= {PERIOD_START} AND p.start_time < {PERIOD_END}
"""
