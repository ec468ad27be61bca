"""Staging: parsed raw records to the typed ``staging_events`` / ``staging_songs`` shape.

The typed rows without ids are what every star builder and inspection query
reads; ids are only attached when the staged table itself is asked for, since
dense ids cost a range shuffle that no downstream query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_id
from encore.functions.text import blank_to_null, strip_space
from encore.operators.constraints import strict_cast
from encore.schema import LOG_FIELDS, SONG_FIELDS, STAGING_EVENTS, STAGING_SONGS

PLAY_PAGE = "NextSong"

# Order of staged-event ids: event time first, so range partitions split evenly
# even when one user or one title dominates.
EVENT_ID_ORDER = ("ts", "sessionId", "itemInSession", "userId", "page", "level", "auth",
                  "method", "status", "song", "artist", "length", "firstName", "lastName",
                  "gender", "location", "registration", "userAgent")
SONG_ID_ORDER = ("song_id", "title", "artist_id", "artist_name", "artist_location",
                 "artist_latitude", "artist_longitude", "duration", "year", "num_songs")


def parse_user_id(c) -> F.Column:
    """Log user id text to INTEGER: trimmed, empty gives NULL, bad text fails."""
    return strict_cast(blank_to_null(strip_space(c)), "int", "staging_events.userId")


def stage_events(log_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows of parsed log records, repeats kept, without ids.

    ``userId`` is trimmed and converted to int (empty gives NULL);
    ``itemInSession`` and ``status`` become smallint.  A value that does not fit
    fails the job.  Other columns keep their values; ``log_file`` is dropped
    unless listed in ``keep``, whose columns come first unchanged.
    """
    source_types = dict(log_events.dtypes)
    out = []
    for c in LOG_FIELDS:
        target = STAGING_EVENTS.type_of(c).simpleString()
        if c == "userId":
            out.append(parse_user_id(F.col(c)).alias(c))
        elif source_types.get(c) != target:
            out.append(strict_cast(F.col(c), target, f"staging_events.{c}").alias(c))
        else:
            out.append(F.col(c))
    return log_events.select(*keep, *out)


def stage_songs(song_records: DataFrame) -> DataFrame:
    """Typed staging rows of parsed catalog records, repeats kept, without ids.

    ``num_songs`` becomes int and ``year`` smallint; placeholders such as year 0
    and an empty location stay.  ``src_file`` is dropped.
    """
    out = []
    for c in SONG_FIELDS:
        t = STAGING_SONGS.type_of(c).simpleString()
        if dict(song_records.dtypes).get(c) != t:
            out.append(strict_cast(F.col(c), t, f"staging_songs.{c}").alias(c))
        else:
            out.append(F.col(c))
    return song_records.select(*out)


def plays(staged_events: DataFrame) -> DataFrame:
    """Staged events of song plays: ``page`` exactly ``NextSong``."""
    return staged_events.where(F.col("page") == F.lit(PLAY_PAGE))


def with_event_ids(staged_events: DataFrame, start: int = 0) -> DataFrame:
    """Staged events with dense bigint ids (see :mod:`encore.functions.keys`)."""
    return with_dense_id(staged_events, EVENT_ID_ORDER, "id", "bigint", start)


def with_song_ids(staged_songs: DataFrame, start: int = 0) -> DataFrame:
    """Staged songs with dense int ids."""
    return with_dense_id(staged_songs, SONG_ID_ORDER, "id", "int", start)


def distinct_records(staged_events: DataFrame) -> DataFrame:
    """Staged events with exact repeats (equal in every column) collapsed."""
    return staged_events.distinct()
