"""The batch pipeline: reset tables, load staging, populate the star schema.

Each step commits on its own; the first failing step stops the run with a
:class:`PipelineError` naming its table, and earlier steps stay committed.
Appends never deduplicate against stored rows, so populating twice without a
reset doubles every table; a full refresh resets first and is safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import staging, star
from encore.plans import loads
from encore.plans import star as star_plans
from encore.schema import ALL_TABLES, ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from encore.sources import tables
from encore.sources.catalog import Warehouse


class PipelineError(RuntimeError):
    """A pipeline step failed; ``table`` names the table it was writing."""

    def __init__(self, table: str, cause: BaseException):
        super().__init__(f"step for table {table} failed: {cause}")
        self.table = table


def _step(table: str, action) -> None:
    try:
        action()
    except Exception as exc:
        raise PipelineError(table, exc) from exc


def reset_tables(wh: Warehouse) -> None:
    """Drop all seven tables (fact first) and create them empty (fact last)."""
    wh.reset(list(ALL_TABLES))


def reset_star_tables(wh: Warehouse) -> None:
    wh.reset(list(STAR_TABLES))


def load_staging(wh: Warehouse, lines: DataFrame, files: DataFrame, max_errors: int = 0) -> None:
    """Append log lines, then catalog files, to the staging tables."""
    _step("staging_events", lambda: loads.append_log_lines(wh, lines, max_errors))
    _step("staging_songs", lambda: loads.append_song_files(wh, files, max_errors))


def populate_star_tables(wh: Warehouse, staged_events: DataFrame, staged_songs: DataFrame) -> None:
    """Append users, songs, artists, time and songplays, in that order.

    NOT NULL columns are guarded in each write; songplays ids continue after
    the largest stored id, so they stay unique across appends.
    """
    plays = staging.plays(staged_events)
    _step("users", lambda: wh.append(USERS, star.build_users(plays)))
    _step("songs", lambda: wh.append(SONGS, star.build_songs(staged_songs)))
    _step("artists", lambda: wh.append(ARTISTS, star.build_artists(staged_songs)))
    _step("time", lambda: wh.append(TIME, star.build_time(plays)))
    _step("songplays", lambda: wh.append(
        SONGPLAYS, star.build_songplays(plays, staged_songs, start=wh.max_id(SONGPLAYS) + 1)))


def populate_star(spark: SparkSession, data_dir: str, database: str = "encore_star") -> DataFrame:
    """Build and append the five star tables from the parsed log and catalog records.

    The tables of ``database`` are emptied first and stay there for later queries.  Returns
    ``table_name, row_count`` of each stored table.
    """
    wh = Warehouse.lasting(spark, database)
    reset_star_tables(wh)
    populate_star_tables(wh, star_plans.staged_events(spark, data_dir),
                         star_plans.staged_songs(spark, data_dir))
    return wh.row_counts(list(STAR_TABLES))


def write_star_layout(spark: SparkSession, data_dir: str,
                      database: str = "encore_layout") -> DataFrame:
    """Store the star tables with their declared layout and return their row counts.

    songs: bucketed and sorted by artist_id; songplays: bucketed by song_id and
    sorted by start_time; time: sorted by start_time; users, artists and time
    carry fresh statistics so joins broadcast them while they are small.
    """
    return populate_star(spark, data_dir, database)


def full_refresh(spark: SparkSession, data_dir: str, max_errors: int = 0,
                 database: str = "encore") -> DataFrame:
    """Reset all seven tables of ``database`` and fill them from the raw files.

    Log lines, then the catalog files of both deliveries, go to staging; the star tables are
    built from there.  A repeated run leaves only the rows of its own files.  Returns
    ``table_name, row_count`` of all seven tables after the run.
    """
    wh = Warehouse.lasting(spark, database)
    _step("all tables", lambda: reset_tables(wh))
    load_staging(wh, tables.log_lines(spark, data_dir),
                 tables.delivered_catalog_files(spark, data_dir), max_errors)
    events = wh.table("staging_events").drop("id")
    songs = wh.table("staging_songs").drop("id")
    populate_star_tables(wh, events, songs)
    return wh.row_counts(list(ALL_TABLES))


def refresh_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`full_refresh` with the allowance of routine loads."""
    return full_refresh(spark, data_dir, loads.ROUTINE_MAX_ERRORS)


# Row counts of the five star tables after one populate run (DuckDB).
POPULATE_STAR_SQL = star_plans.STAR_CTES + """
SELECT 'users' AS table_name, COUNT(*) AS row_count FROM users_dim
UNION ALL SELECT 'songs', COUNT(*) FROM songs_dim
UNION ALL SELECT 'artists', COUNT(*) FROM artists_dim
UNION ALL SELECT 'time', COUNT(*) FROM time_dim
UNION ALL SELECT 'songplays', COUNT(*) FROM songplays
"""

WRITE_STAR_LAYOUT_SQL = POPULATE_STAR_SQL
