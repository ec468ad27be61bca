"""Star-schema semantics on hand-written rows, and calendar fields at boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.plans import analytics, audits, star
from fixtures import edge_case_tables, event_record, song_record, write_tables
from oracle import assert_same


@pytest.fixture(scope="module")
def edge_dir(spark):
    return edge_case_tables(spark)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_counts(spark, edge_dir):
    def n(fn):
        return fn(spark, edge_dir).first().n
    assert (n(star.count_staging_events), n(star.count_staging_songs),
            n(analytics.count_title_matches)) == (9, 5, 9)
    assert (n(star.count_songplays), n(star.count_users), n(star.count_songs),
            n(star.count_artists), n(star.count_time)) == (4, 4, 4, 4, 5)


def test_staged_inspection_queries(spark, edge_dir):
    top = [tuple(r) for r in analytics.top_staged_artists(spark, edge_dir).collect()]
    assert top == [("Ann", 3), ("Cy", 1), ("Dee", 1), (None, 0)]
    assert _rows(analytics.events_per_user(spark, edge_dir)) == [
        (0, 1), (1, 3), (2, 4), (None, 1)]


def test_fact_queries(spark, edge_dir):
    assert [tuple(r) for r in analytics.top_songs(spark, edge_dir).collect()] == [
        ("Alpha", 2), ("Beta", 2)]
    assert [tuple(r) for r in analytics.top_artists(spark, edge_dir).collect()] == [("Ann", 4)]
    assert [tuple(r) for r in analytics.top_songs_with_artist(spark, edge_dir).collect()] == [
        ("Beta", "Ann", 4), ("Alpha", "Ann", 2), ("Alpha", "Bo", 1)]
    assert [tuple(r) for r in analytics.plays_by_weekday(spark, edge_dir).collect()] == [
        (0, 3), (1, 1)]


def test_fact_keeps_event_artist_text_and_dense_ids(spark, edge_dir):
    fact = star.build_songplays(spark, edge_dir).collect()
    assert sorted(r.id for r in fact) == list(range(len(fact)))
    assert {r.artist_id for r in fact} == {"Ann"}
    assert {r.song_id for r in fact} == {"S1", "S2", "S3"}


def test_audits_expose_repeated_and_orphan_keys(spark, edge_dir):
    pk = {r.table_name: r for r in audits.audit_primary_keys(spark, edge_dir).collect()}
    assert pk["users"].repeated_keys == 1 and pk["artists"].repeated_keys == 1
    assert pk["songplays"].repeated_keys == 0 and pk["staging_events"].repeated_keys == 0
    fk = {r.fk_column: r for r in audits.audit_foreign_keys(spark, edge_dir).collect()}
    assert fk["artist_id"].orphan_values == 1 and fk["artist_id"].orphan_rows == 4
    assert fk["song_id"].orphan_rows == 0


def test_edge_tables_match_duckdb_statements(spark, edge_dir):
    assert_same(star.build_songplays(spark, edge_dir), star.BUILD_SONGPLAYS_SQL, edge_dir)
    assert_same(star.build_time(spark, edge_dir), star.BUILD_TIME_SQL, edge_dir)
    assert_same(star.stage_log_events(spark, edge_dir), star.STAGE_LOG_EVENTS_SQL, edge_dir)


def test_null_user_in_plays_fails_the_users_build(spark):
    folder = write_tables(
        spark, [event_record(1, None, "free", "NextSong", "Alpha", "Ann", 1)],
        [song_record("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 1.0)])
    with pytest.raises(Exception, match="users.user_id"):
        star.build_users(spark, folder).collect()
    # Counting reads the rows without the write-time guard.
    assert star.count_users(spark, folder).first().n == 1


def test_overflowing_item_in_session_fails_staging(spark):
    folder = write_tables(
        spark, [event_record(1, "1", "free", "Home", None, None, 1, itemInSession=40000)],
        [song_record("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 1.0)])
    with pytest.raises(Exception, match="itemInSession"):
        star.stage_log_events(spark, folder).collect()


def test_user_id_is_trimmed(spark):
    folder = write_tables(
        spark, [event_record(1, " 7301", "free", "Home", None, None, 1),
                event_record(2, "", "free", "Home", None, None, 1)],
        [song_record("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 1.0)])
    assert _rows(analytics.events_per_user(spark, folder)) == [(7301, 1), (None, 1)]


BOUNDARIES = [
    (0, 0, 1, 1, 1, 1970, 4),
    (-1, 0, 1, 1, 1, 1970, 4),
    (-1001, 23, 31, 1, 12, 1969, 3),
    (1541289600000, 0, 4, 44, 11, 2018, 0),
    (1541375999999, 23, 4, 44, 11, 2018, 0),
    (1541376000000, 0, 5, 45, 11, 2018, 1),
    (1546214400000, 0, 31, 1, 12, 2018, 1),
    (1582934400000, 0, 29, 9, 2, 2020, 6),
    (1609459200000, 0, 1, 53, 1, 2021, 5),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_fields_ignore_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(b[0],) for b in BOUNDARIES], "ts bigint")
        fields = timeparts.calendar_fields("ts")
        got = df.select("ts", *[c.alias(n) for n, c in fields.items()]).collect()
        assert sorted(tuple(r) for r in got) == sorted(BOUNDARIES)
        dates = df.select(timeparts.epoch_ms_to_date("ts").cast("string").alias("d")).collect()
        assert dates[2].d == "1969-12-31" and dates[0].d == "1970-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_time_fields_are_smallint(spark, edge_dir):
    types = dict(star.build_time(spark, edge_dir).dtypes)
    assert all(types[c] == "smallint" for c in ("hour", "day", "week", "month", "year",
                                                  "week_day"))
    assert star.build_time(spark, edge_dir).where(F.col("start_time") == 1541375999999) \
        .first().hour == 23


@pytest.mark.parametrize("fn", [star.build_songplays, analytics.plays_by_weekday,
                                analytics.top_songs_per_weekday],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partition_count(spark, data_dirs, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_rows(fn(spark, data_dirs["sf0.001"])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
