"""Stored tables kept current as log files land and catalog records are delivered.

Each run takes the files that landed since the last one, and a delivery of catalog records if there
is one.  It adds the rows that they bring to each table, and nothing is built again:

* a dimension gets the new distinct rows that it does not hold yet;
* the fact gets the new plays matched with all songs, and the earlier plays matched with the new
  songs.  Together with the stored rows these are all matches of all plays and songs, whichever
  came first.

What a run took is fixed before it starts (see :class:`encore.plans.incremental.FileLedger`), and
its rows replace those of a stopped attempt (see :mod:`encore.sources.run_tables`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_id
from encore.operators import staging, star
from encore.plans import loads
from encore.plans.incremental import FileLedger, default_schedule, rows_of_files, run_id
from encore.schema import (ALL_TABLES, ARTISTS, SONG_FIELDS, SONGPLAYS, SONGS, STAGING_EVENTS,
                           STAGING_SONGS, TIME, USERS, TableSpec)
from encore.session import ensure_checkpoint_dir, new_run_dir
from encore.sources import jsonload, tables
from encore.sources.run_tables import RunTable

Deliveries = Sequence[DataFrame | None]


def without_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` that ``stored`` does not hold; NULLs are equal."""
    stored = stored.select([F.col(c).alias(f"stored_{c}") for c in rows.columns])
    same = reduce(lambda left, right: left & right,
                  [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in rows.columns])
    return rows.join(stored, same, "left_anti")


class LiveStar:
    """The staging and star tables that one series of runs keeps current.

    ``state_dir`` holds the ledger and the tables' files.  The tables' database is named after it
    unless ``database`` is given.  ``specs`` lists the star tables to keep.
    """

    def __init__(self, spark: SparkSession, state_dir: str, database: str | None = None,
                 specs: Sequence[TableSpec] = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)):
        ensure_checkpoint_dir(spark)
        self.ledger = FileLedger(spark, state_dir)
        runs = self.ledger.finished_runs()
        self.specs = [STAGING_EVENTS, STAGING_SONGS, *specs]
        self.tables = {spec.name: RunTable(spark, database or self.ledger.database, self.ledger.root, spec, runs)
                       for spec in self.specs}

    def table(self, name: str) -> DataFrame:
        return self.tables[name].rows()

    def run(self, run_time: dt.datetime, listing: DataFrame,
            take_events: Callable[[DataFrame, str], DataFrame],
            take_songs: Callable[[DataFrame, str], DataFrame],
            delivery: DataFrame | None = None) -> None:
        """One run: take landed files and a delivery, and add the rows that they bring.

        ``take_events`` gives the typed log records of a list of files, ``take_songs`` the typed
        catalog records of a delivery; both also get the run's id.
        """
        run = run_id(run_time)
        if self.ledger.is_committed(run):
            return
        delivered = self.ledger.deliver(run, delivery)
        files = self.ledger.begin(run, listing, run_time)
        self._number(STAGING_EVENTS, run, take_events(files, run))
        if delivered is not None:
            self._number(STAGING_SONGS, run, take_songs(delivered, run))
        self._add(run, delivered is not None)
        self.ledger.commit(run)

    def _number(self, spec: TableSpec, run: str, rows: DataFrame) -> None:
        table = self.tables[spec.name]
        id_type = spec.type_of(spec.generated_id).simpleString()
        table.append(run, with_dense_id(rows, id_type=id_type, start=table.next_id(run)))

    def _add(self, run: str, has_songs: bool) -> None:
        events, songs = self.tables[STAGING_EVENTS.name], self.tables[STAGING_SONGS.name]
        plays, new_songs = staging.plays(events.of_run(run)), songs.of_run(run)
        built = {USERS.name: (star.build_users, plays), TIME.name: (star.build_time, plays)}
        if has_songs:
            built |= {SONGS.name: (star.build_songs, new_songs),
                      ARTISTS.name: (star.build_artists, new_songs)}
        for spec in self.specs:
            if spec.name in built:
                build, source = built[spec.name]
                table = self.tables[spec.name]
                table.append(run, without_stored(build(source, checked=False), table.before(run)))
        if SONGPLAYS in self.specs:
            self._number(SONGPLAYS, run, self._new_songplays(run, plays, has_songs))

    def _new_songplays(self, run: str, plays: DataFrame, has_songs: bool) -> DataFrame:
        events, songs = self.tables[STAGING_EVENTS.name], self.tables[STAGING_SONGS.name]
        found = star.songplay_rows(plays, songs.rows())
        if has_songs:
            pairs = ["title", "song_id"]
            new_pairs = without_stored(songs.of_run(run).select(pairs).distinct(),
                                       songs.before(run).select(pairs))
            found = found.unionByName(star.songplay_rows(staging.plays(events.before(run)), new_pairs))
            found = found.distinct()
        found = found.checkpoint(eager=True)
        # Only stored rows of the same time can equal the new ones.
        first, last = found.agg(F.min("start_time"), F.max("start_time")).first()
        stored = self.tables[SONGPLAYS.name].before(run).where(
            F.col("start_time").between(F.lit(first), F.lit(last)) | F.col("start_time").isNull())
        return without_stored(found, stored.select(found.columns))


def in_deliveries(rows: DataFrame, key: str, times: Sequence[dt.datetime]) -> Deliveries:
    """``rows`` in two parts by a hash of ``key``: one for the first run, one for the last."""
    if len(times) < 2:
        return [rows] * len(times)
    part = F.pmod(F.xxhash64(key), F.lit(4))
    return [rows.where(part != 0), *[None] * (len(times) - 2), rows.where(part == 0)]


def _finish_stopped(star_tables: LiveStar, listing: DataFrame, take_events, take_songs) -> None:
    for run_time in star_tables.ledger.stopped_runs():
        star_tables.run(run_time, listing, take_events, take_songs)


def incremental_songplays(spark: SparkSession, data_dir: str,
                          run_times: Sequence[dt.datetime] | None = None,
                          deliveries: Deliveries | None = None, state_dir: str | None = None,
                          runs: int = 3) -> DataFrame:
    """The stored songplays fact after runs that added the plays and songs of their time.

    ``deliveries`` gives the catalog records, typed as in ``song_records``, that come with each run,
    or None.  By default there are ``runs`` runs up to the last landing, and a quarter of the
    catalog comes with the last of them.  Ids, once given, stay.
    """
    listing, events = tables.log_files(spark, data_dir), tables.log_events(spark, data_dir)
    times = run_times or default_schedule(spark, listing, runs)
    if deliveries is None:
        deliveries = in_deliveries(tables.song_records(spark, data_dir), "song_id", times)
    live = LiveStar(spark, state_dir or new_run_dir(spark, "songplays"), specs=[SONGPLAYS])

    def take_events(files: DataFrame, run: str) -> DataFrame:
        return staging.stage_events(rows_of_files(events, files))

    def take_songs(delivered: DataFrame, run: str) -> DataFrame:
        return staging.stage_songs(delivered)

    _finish_stopped(live, listing, take_events, take_songs)
    for run_time, delivery in zip(times, deliveries, strict=True):
        live.run(run_time, listing, take_events, take_songs, delivery)
    return live.table(SONGPLAYS.name)


def incremental_refresh(spark: SparkSession, data_dir: str,
                        run_times: Sequence[dt.datetime] | None = None,
                        deliveries: Deliveries | None = None, state_dir: str | None = None,
                        database: str | None = None, runs: int = 3,
                        max_errors: int = loads.ROUTINE_MAX_ERRORS) -> DataFrame:
    """Row counts of all seven tables after runs over raw log lines and catalog files.

    ``deliveries`` gives the catalog files (``path, body``) that come with each run, or None.  After
    every run the tables hold what a full refresh of everything taken so far would store.  A run
    fails when more inputs than ``max_errors`` failed in all runs so far.
    """
    listing, lines = tables.log_files(spark, data_dir), tables.log_lines(spark, data_dir)
    times = run_times or default_schedule(spark, listing, runs)
    if deliveries is None:
        deliveries = in_deliveries(tables.delivered_catalog_files(spark, data_dir), "path", times)
    live = LiveStar(spark, state_dir or new_run_dir(spark, "refresh"), database)

    def readable(parsed: DataFrame, run: str, spec: TableSpec, what: str, key: list[str],
                 fields: Sequence[str]) -> DataFrame:
        parsed = parsed.checkpoint(eager=True)
        bad = parsed.where(F.col(jsonload.REASON).isNotNull()).select(key).distinct()
        jsonload.check_error_allowance(live.ledger.record(f"failed_{what}", run, bad), max_errors,
                                       spec.name, what)
        return parsed.where(F.col(jsonload.REASON).isNull()).select(*fields)

    def take_events(files: DataFrame, run: str) -> DataFrame:
        parsed = jsonload.parse_log_lines(rows_of_files(lines, files))
        return readable(parsed, run, STAGING_EVENTS, "lines", ["log_file", "line_no"],
                        STAGING_EVENTS.payload_columns)

    def take_songs(delivered: DataFrame, run: str) -> DataFrame:
        return readable(jsonload.parse_song_files(delivered), run, STAGING_SONGS, "files", ["path"],
                        SONG_FIELDS)

    _finish_stopped(live, listing, take_events, take_songs)
    for run_time, delivery in zip(times, deliveries, strict=True):
        live.run(run_time, listing, take_events, take_songs, delivery)
    counts = [live.table(spec.name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(spec.name).alias("table_name"), "row_count") for spec in ALL_TABLES]
    return reduce(DataFrame.unionByName, counts)
