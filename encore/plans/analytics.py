"""Inspection and listening analytics over the staged and star tables.

Plans follow two rules that keep them cheap at any scale:

* Aggregate the fact before joining a dimension.  A count per title is a sum
  of counts per ``song_id``; so ``songplays`` is first reduced to one row per
  ``song_id`` (partial aggregation, then a shuffle of at most one row per song
  per task) and only then joined to ``songs``.  Hot songs cost nothing extra.
* Calendar fields of ``time`` are a pure function of ``start_time``, and every
  songplay's ``start_time`` is a play timestamp present in ``time`` exactly
  once.  Joining the fact to ``time`` therefore equals computing the field on
  the fact itself, which avoids a shuffle join of two tables that both grow
  with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators.star import build_songs, build_artists
from encore.operators.topk import top_k, top_k_per_group
from encore.plans import star as star_plans
from encore.plans.star import STAR_CTES


def _per_song(songplays: DataFrame, *extra: str) -> DataFrame:
    return songplays.groupBy("song_id", *extra).agg(F.count(F.lit(1)).alias("n"))


def title_match_count(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Number of (staged event, staged song) pairs with ``song = title``.

    The pair count is the sum over titles of events-with-title times
    songs-with-title, so both sides are counted per title first and the join
    runs on one row per title instead of materialising the fan-out.
    """
    per_song = (events.where(F.col("song").isNotNull())
                .groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("e")))
    per_title = (songs.where(F.col("title").isNotNull())
                 .groupBy("title").agg(F.count(F.lit(1)).alias("s")))
    return (per_song.join(per_title, "title")
            .agg(F.coalesce(F.sum(F.col("e") * F.col("s")), F.lit(0)).cast("bigint").alias("n")))


def rank_staged_artists(events: DataFrame) -> DataFrame:
    """Top 10 artists of staged events without placeholder songs and user 0."""
    kept = events.where((F.col("song") != F.lit("None")) & (F.col("userId") != F.lit(0)))
    return top_k(kept.groupBy("artist").agg(F.count("artist").alias("n")), 10, "n", ["artist"])


def count_per_user(events: DataFrame) -> DataFrame:
    """Staged events per user id; the events without a user form one group."""
    return events.groupBy(F.col("userId").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))


def rank_songs(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Top 10 titles by songplays joined to every songs row of their song_id."""
    per_title = (_per_song(songplays).join(songs.select("song_id", "title"), "song_id")
                 .groupBy("title").agg(F.sum("n").cast("bigint").alias("n")))
    return top_k(per_title, 10, "n", ["title"])


def rank_artists(songplays: DataFrame) -> DataFrame:
    """Top 10 of the fact's artist column, which holds the client's artist name."""
    counts = (songplays.groupBy(F.col("artist_id").alias("artist_name"))
              .agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, 10, "n", ["artist_name"])


def rank_songs_with_artist(songplays: DataFrame, songs: DataFrame,
                           artists: DataFrame) -> DataFrame:
    """Top 10 (title, catalog artist name) pairs through songs and artists."""
    per_title_artist = (_per_song(songplays)
                        .join(songs.select("song_id", "title", "artist_id"), "song_id")
                        .groupBy("title", "artist_id").agg(F.sum("n").alias("n")))
    counts = (per_title_artist.join(artists.select("artist_id", "name"), "artist_id")
              .groupBy(F.col("title").alias("song_title"), F.col("name").alias("artist_name"))
              .agg(F.sum("n").cast("bigint").alias("listen_count")))
    return top_k(counts, 10, "listen_count", ["song_title", "artist_name"])


def count_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of (staged event, staged song) pairs with equal title, all pages."""
    return title_match_count(star_plans.staged_events(spark, data_dir),
                             star_plans.staged_songs(spark, data_dir))


def top_staged_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 artists of staged events without placeholder songs and user 0."""
    return rank_staged_artists(star_plans.staged_events(spark, data_dir))


def events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events per user id; the events without a user form one group."""
    return count_per_user(star_plans.staged_events(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 song titles by songplays."""
    return rank_songs(star_plans.songplay_rows(spark, data_dir),
                      build_songs(star_plans.staged_songs(spark, data_dir), checked=False))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 artist names by songplays."""
    return rank_artists(star_plans.songplay_rows(spark, data_dir))


def top_songs_with_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 pairs of song title and catalog artist name by songplays."""
    staged = star_plans.staged_songs(spark, data_dir)
    return rank_songs_with_artist(star_plans.songplay_rows(spark, data_dir),
                                  build_songs(staged, checked=False),
                                  build_artists(staged, checked=False))


def _count_by_time_field(songplays: DataFrame, field: str, name: str,
                         count_name: str) -> DataFrame:
    t = timeparts.epoch_ms_to_timestamp("start_time")
    value = timeparts.calendar_fields("start_time")[field] if field != "date" else F.to_date(t)
    return (songplays.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(name))


def count_by_weekday(songplays: DataFrame) -> DataFrame:
    """Songplays per day of week (0 = Sunday), in weekday order."""
    return _count_by_time_field(songplays, "week_day", "week_day", "count_songplays")


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays per day of week (0 = Sunday), in weekday order."""
    return count_by_weekday(star_plans.songplay_rows(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays per UTC hour of day, in hour order."""
    return _count_by_time_field(star_plans.songplay_rows(spark, data_dir),
                                "hour", "hour", "n")


def plays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays per UTC calendar day of the play."""
    return _count_by_time_field(star_plans.songplay_rows(spark, data_dir),
                                "date", "play_date", "n")


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays and distinct users per subscription level."""
    return (star_plans.songplay_rows(spark, data_dir).groupBy("level")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users")))


def _user_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_plans.plays(spark, data_dir).where(F.col("userId").isNotNull())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a play per UTC day."""
    return (_user_plays(spark, data_dir)
            .groupBy(timeparts.epoch_ms_to_date("ts").alias("activity_date"))
            .agg(F.countDistinct("userId").alias("users")))


def listening_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play records and seconds listened per user and UTC day."""
    records = _user_plays(spark, data_dir).distinct()
    return (records.groupBy(F.col("userId").alias("user_id"),
                            timeparts.epoch_ms_to_date("ts").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds")))


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 users with the most seconds listened (distinct play records)."""
    per_user = (_user_plays(spark, data_dir).distinct()
                .groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds")))
    return per_user.orderBy(F.col("seconds").desc_nulls_last(),
                            F.col("user_id").asc_nulls_last()).limit(10)


def top_songs_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three titles per weekday, ranked by songplays (songs versions count)."""
    wd = timeparts.calendar_fields("start_time")["week_day"]
    per_song = (star_plans.songplay_rows(spark, data_dir)
                .groupBy(wd.alias("week_day"), "song_id").agg(F.count(F.lit(1)).alias("n")))
    songs = build_songs(star_plans.staged_songs(spark, data_dir), checked=False).select(
        "song_id", "title")
    per_title = (per_song.join(songs, "song_id").groupBy("week_day", "title")
                 .agg(F.sum("n").cast("bigint").alias("n")))
    ranked = top_k_per_group(per_title, 3, ["week_day"], "n", ["title"])
    return ranked.select("week_day", F.col("rank").cast("int").alias("rank"), "title", "n")


def error_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records and error responses (status 404 or page Error) per UTC day."""
    ev = star_plans.staged_events(spark, data_dir).where(F.col("ts").isNotNull())
    is_error = (F.col("status") == 404) | (F.col("page") == F.lit("Error"))
    return (ev.groupBy(timeparts.epoch_ms_to_date("ts").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_error).alias("errors"))
            .withColumn("error_share", F.col("errors") / F.col("events")))


def artist_plays_via_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songplays per catalog artist id, reached through the song."""
    per_song = _per_song(star_plans.songplay_rows(spark, data_dir))
    links = (build_songs(star_plans.staged_songs(spark, data_dir), checked=False)
             .select("song_id", "artist_id").distinct())
    return (per_song.join(links, "song_id").groupBy("artist_id")
            .agg(F.sum("n").cast("bigint").alias("plays")))


def artist_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per catalog artist id and UTC day, reached through the song.

    Songplays are first reduced to distinct (song_id, day, user) triples, so a
    user playing an artist many times a day counts once and the join to the
    song-artist links moves one row per triple, not per play.
    """
    triples = (star_plans.songplay_rows(spark, data_dir)
               .select("song_id", timeparts.epoch_ms_to_date("start_time").alias("activity_date"),
                       "user_id").where(F.col("user_id").isNotNull()).distinct())
    links = (build_songs(star_plans.staged_songs(spark, data_dir), checked=False)
             .select("song_id", "artist_id").distinct())
    return (triples.join(links, "song_id").groupBy("artist_id", "activity_date")
            .agg(F.countDistinct("user_id").alias("listeners")))


COUNT_TITLE_MATCHES_SQL = STAR_CTES + """
SELECT COUNT(*) AS n FROM staged_events e JOIN staged_songs s ON e.song = s.title
"""

TOP_STAGED_ARTISTS_SQL = STAR_CTES + """
SELECT artist, COUNT(artist) AS n FROM staged_events
WHERE song != 'None' AND userId != 0
GROUP BY artist ORDER BY n DESC, artist ASC NULLS LAST LIMIT 10
"""

EVENTS_PER_USER_SQL = STAR_CTES + """
SELECT userId AS user_id, COUNT(*) AS n FROM staged_events GROUP BY userId
"""

TOP_SONGS_SQL = STAR_CTES + """
SELECT s.title, COUNT(sp.song_id) AS n FROM songplays sp JOIN songs_dim s ON sp.song_id = s.song_id
GROUP BY s.title ORDER BY n DESC, s.title ASC NULLS LAST LIMIT 10
"""

TOP_ARTISTS_SQL = STAR_CTES + """
SELECT artist_id AS artist_name, COUNT(*) AS n FROM songplays
GROUP BY artist_id ORDER BY n DESC, artist_name ASC NULLS LAST LIMIT 10
"""

TOP_SONGS_WITH_ARTIST_SQL = STAR_CTES + """
SELECT s.title AS song_title, a.name AS artist_name, COUNT(sp.id) AS listen_count
FROM songplays sp JOIN songs_dim s ON sp.song_id = s.song_id
JOIN artists_dim a ON s.artist_id = a.artist_id
GROUP BY s.title, a.name
ORDER BY listen_count DESC, song_title ASC NULLS LAST, artist_name ASC NULLS LAST LIMIT 10
"""

PLAYS_BY_WEEKDAY_SQL = STAR_CTES + """
SELECT t.week_day, COUNT(sp.id) AS count_songplays
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
GROUP BY t.week_day ORDER BY t.week_day
"""

PLAYS_BY_HOUR_SQL = STAR_CTES + """
SELECT t.hour, COUNT(*) AS n FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
GROUP BY t.hour ORDER BY t.hour
"""

PLAYS_PER_DAY_SQL = STAR_CTES + """
SELECT make_date(t.year, t.month, t.day) AS play_date, COUNT(*) AS n
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
GROUP BY play_date ORDER BY play_date
"""

PLAYS_BY_LEVEL_SQL = STAR_CTES + """
SELECT level, COUNT(*) AS n, COUNT(DISTINCT user_id) AS users FROM songplays GROUP BY level
"""

# UTC date of an epoch-millisecond ts, truncated to whole seconds.
_DATE = "CAST(make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS DATE)"

DAILY_ACTIVE_USERS_SQL = STAR_CTES + f"""
SELECT {_DATE} AS activity_date, COUNT(DISTINCT userId) AS users
FROM plays WHERE userId IS NOT NULL GROUP BY activity_date
"""

LISTENING_PER_USER_DAY_SQL = STAR_CTES + f"""
SELECT userId AS user_id, {_DATE} AS activity_date, COUNT(*) AS plays, SUM(length) AS seconds
FROM (SELECT DISTINCT * FROM plays WHERE userId IS NOT NULL) GROUP BY ALL
"""

TOP_LISTENERS_SQL = STAR_CTES + """
SELECT userId AS user_id, COUNT(*) AS plays, SUM(length) AS seconds
FROM (SELECT DISTINCT * FROM plays WHERE userId IS NOT NULL) GROUP BY userId
ORDER BY seconds DESC NULLS LAST, user_id ASC LIMIT 10
"""

TOP_SONGS_PER_WEEKDAY_SQL = STAR_CTES + """
SELECT week_day, CAST(rank AS INTEGER) AS rank, title, n FROM (
    SELECT t.week_day, s.title, COUNT(*) AS n,
           row_number() OVER (PARTITION BY t.week_day ORDER BY COUNT(*) DESC, s.title ASC) AS rank
    FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
    JOIN songs_dim s ON sp.song_id = s.song_id
    GROUP BY t.week_day, s.title
) WHERE rank <= 3
"""

ERROR_EVENTS_BY_DAY_SQL = STAR_CTES + f"""
SELECT {_DATE} AS activity_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE status = 404 OR page = 'Error') AS errors,
       COUNT(*) FILTER (WHERE status = 404 OR page = 'Error') / COUNT(*) AS error_share
FROM staged_events WHERE ts IS NOT NULL GROUP BY activity_date
"""

ARTIST_PLAYS_VIA_CATALOG_SQL = STAR_CTES + """
SELECT l.artist_id, COUNT(*) AS plays
FROM songplays sp JOIN (SELECT DISTINCT song_id, artist_id FROM songs_dim) l
  ON sp.song_id = l.song_id
GROUP BY l.artist_id
"""

ARTIST_DAILY_LISTENERS_SQL = STAR_CTES + """
SELECT l.artist_id,
       CAST(make_timestamp(((sp.start_time - sp.start_time % 1000) // 1000) * 1000000) AS DATE)
         AS activity_date,
       COUNT(DISTINCT sp.user_id) AS listeners
FROM songplay_rows sp JOIN (SELECT DISTINCT song_id, artist_id FROM songs_dim) l
  ON sp.song_id = l.song_id
WHERE sp.user_id IS NOT NULL
GROUP BY ALL
"""
