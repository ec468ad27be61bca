"""Staging and star-schema jobs over a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
(registered as views under their names); the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import staging, star
from encore.sources import tables


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staged log records without ids (the input of every star query)."""
    return staging.stage_events(tables.log_events(spark, data_dir))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staged catalog records without ids."""
    return staging.stage_songs(tables.song_records(spark, data_dir))


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events whose page is exactly ``NextSong``."""
    return staging.plays(staged_events(spark, data_dir))


def songplay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songplays rows without the id column.

    Counting queries use this instead of :func:`build_songplays`: ``COUNT(id)``
    equals ``COUNT(*)`` because ids are never NULL, and skipping the ids saves
    the range shuffle that assigns them.
    """
    return star.songplay_rows(plays(spark, data_dir), staged_songs(spark, data_dir))


def stage_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log records as typed ``staging_events`` rows with ids 0..n-1."""
    return staging.with_event_ids(staged_events(spark, data_dir))


def stage_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalog records as typed ``staging_songs`` rows with ids 0..n-1."""
    return staging.with_song_ids(staged_songs(spark, data_dir))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension: distinct user attribute tuples of plays."""
    return star.build_users(plays(spark, data_dir))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs dimension: distinct song tuples of the whole catalog."""
    return star.build_songs(staged_songs(spark, data_dir))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists dimension: distinct artist tuples of the catalog."""
    return star.build_artists(staged_songs(spark, data_dir))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension: one row per distinct play timestamp."""
    return star.build_time(plays(spark, data_dir))


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays fact, matched on title, with ids 0..n-1."""
    return star.build_songplays(plays(spark, data_dir), staged_songs(spark, data_dir))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of staged log records, repeats counted."""
    return _count(staged_events(spark, data_dir))


def count_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of staged catalog records, repeats counted."""
    return _count(staged_songs(spark, data_dir))


def count_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count(songplay_rows(spark, data_dir))


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count(star.build_users(plays(spark, data_dir), checked=False))


def count_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count(star.build_songs(staged_songs(spark, data_dir), checked=False))


def count_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count(star.build_artists(staged_songs(spark, data_dir), checked=False))


def count_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count(star.build_time(plays(spark, data_dir), checked=False))


# DuckDB statement of the staged and star tables, as common table expressions.
STAR_CTES = r"""
WITH staged_events AS (
    SELECT artist, auth, firstName, gender, CAST(itemInSession AS SMALLINT) AS itemInSession,
           lastName, length, level, location, method, page, registration, sessionId, song,
           CAST(status AS SMALLINT) AS status, ts, userAgent,
           CAST(NULLIF(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '') AS INTEGER) AS userId
    FROM log_events
), plays AS (
    SELECT * FROM staged_events WHERE page = 'NextSong'
), staged_songs AS (
    SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude,
           artist_longitude, artist_location, artist_name, song_id, title, duration,
           CAST(year AS SMALLINT) AS year
    FROM song_records
), songplay_rows AS (
    SELECT DISTINCT p.ts AS start_time, p.userId AS user_id, p.level, s.song_id,
           p.artist AS artist_id, p.sessionId AS session_id, p.location,
           p.userAgent AS user_agent
    FROM plays p JOIN staged_songs s ON p.song = s.title
), songplays AS (
    SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
               level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
               session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1
               AS BIGINT) AS id, *
    FROM songplay_rows
), time_dim AS (
    SELECT start_time, CAST(hour(t) AS SMALLINT) AS hour, CAST(day(t) AS SMALLINT) AS day,
           CAST(week(t) AS SMALLINT) AS week, CAST(month(t) AS SMALLINT) AS month,
           CAST(year(t) AS SMALLINT) AS year, CAST(dayofweek(t) AS SMALLINT) AS week_day
    FROM (SELECT DISTINCT ts AS start_time,
                 make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS t FROM plays)
), users_dim AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name,
           gender, level FROM plays
), songs_dim AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs
), artists_dim AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude FROM staged_songs
)
"""

STAGE_LOG_EVENTS_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
           itemInSession NULLS FIRST, userId NULLS FIRST, page NULLS FIRST, level NULLS FIRST,
           auth NULLS FIRST, method NULLS FIRST, status NULLS FIRST, song NULLS FIRST,
           artist NULLS FIRST, length NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST,
           gender NULLS FIRST, location NULLS FIRST, registration NULLS FIRST,
           userAgent NULLS FIRST) - 1 AS BIGINT) AS id,
       artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM staged_events
"""

STAGE_SONG_RECORDS_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY song_id NULLS FIRST, title NULLS FIRST,
           artist_id NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
           artist_latitude NULLS FIRST, artist_longitude NULLS FIRST, duration NULLS FIRST,
           year NULLS FIRST, num_songs NULLS FIRST) - 1 AS INTEGER) AS id,
       num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year
FROM staged_songs
"""

BUILD_USERS_SQL = STAR_CTES + "SELECT * FROM users_dim"
BUILD_SONGS_SQL = STAR_CTES + "SELECT * FROM songs_dim"
BUILD_ARTISTS_SQL = STAR_CTES + "SELECT * FROM artists_dim"
BUILD_TIME_SQL = STAR_CTES + "SELECT * FROM time_dim"
BUILD_SONGPLAYS_SQL = STAR_CTES + "SELECT * FROM songplays"

COUNT_STAGING_EVENTS_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM staged_events"
COUNT_STAGING_SONGS_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM staged_songs"
COUNT_SONGPLAYS_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM songplay_rows"
COUNT_USERS_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM users_dim"
COUNT_SONGS_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM songs_dim"
COUNT_ARTISTS_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM artists_dim"
COUNT_TIME_SQL = STAR_CTES + "SELECT COUNT(*) AS n FROM time_dim"
