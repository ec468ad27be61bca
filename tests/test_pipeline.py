"""Pipeline invariants: appends double, refresh repeats, layouts, guarded writes."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from encore.operators import staging, star
from encore.plans import analytics, inspection, loads, pipeline, star as star_plans
from encore.schema import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, USERS
from encore.session import new_run_dir
from encore.sources import tables
from encore.sources.catalog import Warehouse, join_replicated
from oracle import normalized


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_populate_twice_doubles_and_keeps_ids_unique(spark, data_dirs):
    d = data_dirs["sf0.001"]
    wh = Warehouse(spark, new_run_dir(spark, "twice"))
    pipeline.reset_star_tables(wh)
    events, songs = star_plans.staged_events(spark, d), star_plans.staged_songs(spark, d)
    pipeline.populate_star_tables(wh, events, songs)
    once = _counts(wh.row_counts(list(STAR_TABLES)))
    pipeline.populate_star_tables(wh, events, songs)
    twice = _counts(wh.row_counts(list(STAR_TABLES)))
    assert twice == {k: 2 * v for k, v in once.items()}
    ids = wh.table("songplays").select("id")
    assert ids.distinct().count() == twice["songplays"]
    assert sorted(r.id for r in ids.collect()) == list(range(twice["songplays"]))


def test_stored_star_tables_equal_the_built_ones(spark, data_dirs):
    d = data_dirs["sf0.001"]
    pipeline.write_star_layout(spark, d, "stored")
    wh = Warehouse.lasting(spark, "stored")
    for spec in STAR_TABLES:
        built = getattr(star_plans, f"build_{spec.name}")(spark, d)
        assert normalized(wh.table(spec.name).drop("id").collect()) == \
            normalized(built.drop("id").collect())


def test_report_answers_from_stored_tables(spark, data_dirs):
    d = data_dirs["sf0.001"]
    wh = Warehouse.lasting(spark, "reported")
    pipeline.reset_tables(wh)
    wh.append(STAGING_EVENTS, star_plans.stage_log_events(spark, d))
    wh.append(STAGING_SONGS, star_plans.stage_song_records(spark, d))
    pipeline.populate_star_tables(wh, star_plans.staged_events(spark, d),
                                  star_plans.staged_songs(spark, d))
    report = [tuple(r) for r in inspection.warehouse_report(wh).collect()]
    jobs = [star_plans.count_staging_events, star_plans.count_staging_songs,
            star_plans.count_songplays, star_plans.count_users, star_plans.count_songs,
            star_plans.count_artists, star_plans.count_time, analytics.count_title_matches,
            analytics.top_staged_artists, analytics.events_per_user, analytics.top_songs,
            analytics.top_artists, analytics.top_songs_with_artist, analytics.plays_by_weekday]
    expected = []
    for job in jobs:
        for *keys, n in job(spark, d).collect():
            item, detail = [*keys, None, None][:2]
            expected.append((job.__name__, None if item is None else str(item), detail, n))
    assert normalized(report) == normalized(expected)


def test_layout_is_declared_in_the_catalog(spark, data_dirs):
    wh = Warehouse(spark, new_run_dir(spark, "layout"))
    pipeline.reset_star_tables(wh)
    pipeline.populate_star_tables(wh, star_plans.staged_events(spark, data_dirs["sf0.001"]),
                                  star_plans.staged_songs(spark, data_dirs["sf0.001"]))
    info = {r.col_name: r.data_type for r in
            spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('songplays')}").collect()}
    assert info["Bucket Columns"] == "[`song_id`]" and info["Sort Columns"] == "[`start_time`]"
    songs = {r.col_name: r.data_type for r in
             spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('songs')}").collect()}
    assert songs["Bucket Columns"] == "[`artist_id`]"
    # A join on the bucket key of two bucketed reads needs no shuffle of the fact.
    fact = wh.table("songplays")
    per_song = fact.groupBy("song_id").count()
    plan = per_song._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(song_id" not in plan
    assert wh.size_in_bytes("users") is not None


def test_write_guard_rejects_null_required_column(spark):
    wh = Warehouse(spark, new_run_dir(spark, "guard"))
    wh.reset([USERS])
    bad = spark.createDataFrame([(None, "A", "B", "F", "free")],
                                "user_id int, first_name string, last_name string, "
                                "gender string, level string")
    with pytest.raises(Exception, match="users.user_id"):
        wh.append(USERS, bad)
    assert wh.table("users").count() == 0


def test_replicated_join_broadcasts_only_under_the_threshold(spark, data_dirs):
    d = data_dirs["sf0.001"]
    fact = star_plans.songplay_rows(spark, d)
    dim = star.build_users(staging.plays(star_plans.staged_events(spark, d)), checked=False)
    small = join_replicated(fact, dim, "user_id", dim_bytes=1000, threshold=10_000)
    big = join_replicated(fact, dim, "user_id", dim_bytes=10**12, threshold=10_000)
    assert "broadcast" in small._jdf.queryExecution().optimizedPlan().toString().lower()
    assert small.count() == big.count()


def test_loading_staging_twice_doubles_rows_with_unique_ids(spark, data_dirs):
    d = data_dirs["sf0.001"]
    wh = Warehouse(spark, new_run_dir(spark, "stage-twice"))
    wh.reset([STAGING_EVENTS, STAGING_SONGS])
    for _ in range(2):
        pipeline.load_staging(wh, tables.log_lines(spark, d), tables.song_files(spark, d))
    for name, once in (("staging_events", 307), ("staging_songs", 14)):
        ids = [r.id for r in wh.table(name).select("id").collect()]
        assert sorted(ids) == list(range(2 * once))


def test_a_table_dropped_by_another_session_frees_its_data(spark, data_dirs):
    d = data_dirs["sf0.001"]
    files = []
    for session in (spark, spark.newSession()):
        pipeline.populate_star(session, d, "shared_star")
        rows = Warehouse.lasting(session, "shared_star").table("songplays")
        files.append({os.path.dirname(urlparse(f).path) for f in rows.inputFiles()})
    # Both refreshes used the table's one folder, which holds the rows of the last alone.
    assert files[0] == files[1] and len(files[0]) == 1
    assert spark.read.parquet(*files[0]).count() == rows.count() > 0
    database = os.path.dirname(*files[0])
    assert sorted(os.listdir(database)) == sorted(spec.name for spec in STAR_TABLES)
