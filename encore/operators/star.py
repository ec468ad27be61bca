"""Star-schema builders: ``users``, ``songs``, ``artists``, ``time``, ``songplays``.

Each builder is a DataFrame -> DataFrame plan over staged rows.  Distinctness
covers the whole output row (NULLs compare equal), never only the declared
key, so a user whose level changed has one row per level and a song with a
corrected duration one row per version.

With ``checked=True`` the NOT NULL guards form the top projection of the
result, so they see exactly the built rows.  They are not placed lower in the
plan: a filter on a guarded column would carry the guard with it below the
title join and fire on plays that never become fact rows.  Stored tables are
guarded inside the write (see :mod:`encore.sources.catalog`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.functions.keys import with_dense_id
from encore.operators.constraints import guard_spec
from encore.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec


def _project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def _guard(df: DataFrame, spec: TableSpec, checked: bool) -> DataFrame:
    return guard_spec(df, spec) if checked else df


USER_COLUMNS = {"user_id": "userId", "first_name": "firstName", "last_name": "lastName",
                "gender": "gender", "level": "level"}
SONG_COLUMNS = {"song_id": "song_id", "title": "title", "artist_id": "artist_id",
                "year": "year", "duration": "duration"}
ARTIST_COLUMNS = {"artist_id": "artist_id", "name": "artist_name",
                  "location": "artist_location", "latitude": "artist_latitude",
                  "longitude": "artist_longitude"}
# songplays payload from a matched (play, song) pair; artist_id deliberately
# takes the play's artist text, not the catalog id.
SONGPLAY_COLUMNS = {"start_time": "ts", "user_id": "userId", "level": "level",
                    "song_id": "song_id", "artist_id": "artist", "session_id": "sessionId",
                    "location": "location", "user_agent": "userAgent"}
SONGPLAY_PAYLOAD = tuple(SONGPLAY_COLUMNS)
# Their songplays take some 150 MB of a task's memory while repeats are dropped.
PLAYS_PER_TASK = 250_000


def build_users(plays: DataFrame, checked: bool = True) -> DataFrame:
    """One row per distinct (user_id, first_name, last_name, gender, level) of plays."""
    return _guard(_project(plays, USER_COLUMNS).distinct(), USERS, checked)


def build_songs(staged_songs: DataFrame, checked: bool = True) -> DataFrame:
    """One row per distinct (song_id, title, artist_id, year, duration) of the catalog."""
    return _guard(_project(staged_songs, SONG_COLUMNS).distinct(), SONGS, checked)


def build_artists(staged_songs: DataFrame, checked: bool = True) -> DataFrame:
    """One row per distinct (artist_id, name, location, latitude, longitude)."""
    return _guard(_project(staged_songs, ARTIST_COLUMNS).distinct(), ARTISTS, checked)


def time_rows(start_times: DataFrame) -> DataFrame:
    """Calendar fields for a DataFrame with a ``start_time`` column."""
    fields = timeparts.calendar_fields("start_time")
    return start_times.select("start_time", *[c.alias(n) for n, c in fields.items()])


def build_time(plays: DataFrame, checked: bool = True) -> DataFrame:
    """One row per distinct play ``ts`` with its calendar fields.

    Deduplicates on ``ts`` alone before deriving the fields, which are a
    function of it.
    """
    start = plays.select(F.col("ts").alias("start_time")).distinct()
    return _guard(time_rows(start), TIME, checked)


def title_matches(plays: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every (play, catalog song) pair with ``song = title`` (exact; NULL never matches).

    Only ``title`` and ``song_id`` of the catalog are needed, and the builder
    deduplicates its output, so the catalog side is first reduced to distinct
    ``(title, song_id)`` pairs.  A task keeps its share of those in memory and
    passes plays by; it does not sort them, since all plays of a very popular
    title come to one task.
    """
    catalog = staged_songs.select("title", "song_id").where(F.col("title").isNotNull()).distinct()
    return plays.join(catalog.hint("shuffle_hash"), plays["song"] == catalog["title"], "inner")


def _partitions_for(plays: DataFrame) -> int | None:
    """How many shuffle partitions a large log needs, or None where the session's number will do.

    That number is fixed, so without this the tasks would grow with the log.
    """
    if plays.isStreaming:
        return None
    needed = math.ceil(plays.count() / PLAYS_PER_TASK)
    return needed if needed > int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _distinct_songplays(plays: DataFrame, staged_songs: DataFrame,
                        partitions: int | None) -> DataFrame:
    """Few rows are repeats, so they are dealt out by key before repeats are dropped: a task then
    keeps the rows of one shuffle partition in memory, not all that its part of the log matches.
    """
    rows = _project(title_matches(plays, staged_songs), SONGPLAY_COLUMNS)
    number = [partitions] if partitions else []
    return rows.repartition(*number, "start_time", "session_id", "song_id").distinct()


def songplay_rows(plays: DataFrame, staged_songs: DataFrame, checked: bool = False) -> DataFrame:
    """Distinct songplays payload 8-tuples, without ids."""
    rows = _distinct_songplays(plays, staged_songs, _partitions_for(plays))
    return _guard(rows, SONGPLAYS, checked)


def build_songplays(plays: DataFrame, staged_songs: DataFrame, checked: bool = True,
                    start: int = 0) -> DataFrame:
    """The songplays fact with dense ids ``start .. start + n - 1``."""
    partitions = _partitions_for(plays)
    fact = with_dense_id(_distinct_songplays(plays, staged_songs, partitions), SONGPLAY_PAYLOAD,
                         "id", "bigint", start, partitions)
    return _guard(fact, SONGPLAYS, checked)
