"""Small hand-written raw tables for edge-case tests.

The rows are made up for the tests; they exercise shared titles, exact
repeats, level changes, unmatched plays, user 0, NULL users, the literal title
'None', case differences and NULL artists.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from encore.schema import RAW_LOG_EVENTS

LOG_COLUMNS = [f.name for f in RAW_LOG_EVENTS.fields]

# (ts, userId, level, page, song, artist, sessionId)
EVENT_ROWS = [
    (1541289600000, "1", "free", "NextSong", "Alpha", "Ann", 10),
    (1541289600000, "1", "free", "NextSong", "Alpha", "Ann", 10),
    (1541375999999, "1", "paid", "NextSong", "Beta", "Ann", 11),
    (1541376000000, "2", "free", "NextSong", "Delta", "Dee", 20),
    (1541376000000, "0", "free", "NextSong", "Beta", "Ann", 30),
    (1546214400000, None, "free", "Home", None, None, 40),
    (1609459200000, "2", "free", "NextSong", "None", "Dee", 21),
    (1582934400000, "2", "free", "Home", "Gamma", "Cy", 22),
    (1546214400000, "2", "free", "NextSong", "alpha", None, 23),
]

# (song_id, title, artist_id, artist_name, artist_location, year, duration)
SONG_ROWS = [
    ("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 200.5),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 200.5),
    ("S2", "Alpha", "A2", "Bo", "", 0, 180.0),
    ("S3", "Beta", "A1", "Ann", "Bergen", 2010, 240.25),
    ("S4", "Gamma", "A3", "Cy", "Lima", 1999, 99.0),
]


def event_record(ts, user, level, page, song, artist, session, **over):
    base = {
        "log_file": "log_data/2018/11/2018-11-04-events.json", "artist": artist,
        "auth": "Logged In", "firstName": "First", "gender": "F", "itemInSession": 0,
        "lastName": "Last", "length": 200.0, "level": level, "location": "Town",
        "method": "PUT", "page": page, "registration": 1.5e12, "sessionId": session,
        "song": song, "status": 200, "ts": ts, "userAgent": "Agent", "userId": user,
    }
    base.update(over)
    return tuple(base[c] for c in LOG_COLUMNS)


def song_record(song_id, title, artist_id, name, location, year, duration):
    return (f"song_data/{song_id}.json", 1, artist_id, None, None, location, name, song_id,
            title, duration, year)


SONG_SCHEMA = ("src_file string, num_songs bigint, artist_id string, artist_latitude double, "
               "artist_longitude double, artist_location string, artist_name string, "
               "song_id string, title string, duration double, year bigint")


def write_tables(spark: SparkSession, events: list[tuple], songs: list[tuple],
                 root: str | None = None) -> str:
    """Write raw ``log_events`` and ``song_records`` tables; return the data folder."""
    folder = root or tempfile.mkdtemp(prefix="encore-fixture-")
    spark.createDataFrame(events, RAW_LOG_EVENTS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "log_events.parquet"))
    spark.createDataFrame(songs, SONG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "song_records.parquet"))
    return folder


def edge_case_tables(spark: SparkSession) -> str:
    return write_tables(spark, [event_record(*r) for r in EVENT_ROWS],
                        [song_record(*r) for r in SONG_ROWS])
