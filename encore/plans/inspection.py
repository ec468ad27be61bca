"""One report of all inspection and listening questions, answered from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import analytics, loads, pipeline
from encore.schema import ALL_TABLES
from encore.sources.catalog import Warehouse


def warehouse_report(wh: Warehouse) -> DataFrame:
    """Counts and rankings of the seven stored tables: ``report, item, detail, n``.

    ``item`` is the title, artist, user id or weekday that ``n`` belongs to, and null for the
    size of a table; ``detail`` is the artist's name where titles are ranked with artists.
    Nothing is matched or built again: plays were matched to songs when the fact was stored.
    """
    events, songs_staged, users, songs, artists, time, songplays = (
        wh.table(spec.name) for spec in ALL_TABLES)
    sizes = {"count_staging_events": events, "count_staging_songs": songs_staged,
             "count_songplays": songplays, "count_users": users, "count_songs": songs,
             "count_artists": artists, "count_time": time}
    # Each answer's columns are: item, detail and count; or item and count; or the count alone.
    answers = {name: table.agg(F.count(F.lit(1))) for name, table in sizes.items()} | {
        "count_title_matches": analytics.title_match_count(events, songs_staged),
        "top_staged_artists": analytics.rank_staged_artists(events),
        "events_per_user": analytics.count_per_user(events),
        "top_songs": analytics.rank_songs(songplays, songs),
        "top_artists": analytics.rank_artists(songplays),
        "top_songs_with_artist": analytics.rank_songs_with_artist(songplays, songs, artists),
        "plays_by_weekday": analytics.count_by_weekday(songplays),
    }
    parts = []
    for name, answer in answers.items():
        *keys, count = answer.columns
        item, detail = [*map(F.col, keys), F.lit(None), F.lit(None)][:2]
        parts.append(answer.select(F.lit(name).alias("report"), item.cast("string").alias("item"),
                                   detail.cast("string").alias("detail"),
                                   F.col(count).cast("bigint").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def inspect_warehouse(spark: SparkSession, data_dir: str, database: str = "encore",
                      max_errors: int = loads.ROUTINE_MAX_ERRORS) -> DataFrame:
    """Refresh the tables of ``database`` from the raw files once, then report on them."""
    pipeline.full_refresh(spark, data_dir, max_errors, database)
    return warehouse_report(Warehouse.lasting(spark, database))
