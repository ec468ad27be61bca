"""Streams over several files in shuffled order equal the batch jobs, and restart safely."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from encore.plans import activity, analytics, star
from encore.streaming import jobs as streams
from fixtures import event_record, song_record, write_tables


@pytest.fixture(scope="module")
def split_log(spark, data_dirs):
    """The sf0.01 log split into 6 files whose order is unrelated to event time."""
    folder = tempfile.mkdtemp(prefix="encore-stream-src-")
    ev = spark.read.parquet(os.path.join(data_dirs["sf0.01"], "log_events.parquet"))
    parts = ev.randomSplit([1.0] * 6, seed=11)
    order = list(range(6))
    random.Random(5).shuffle(order)
    for i, part in zip(order, parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    # Flatten into one folder of files so the file source sees them one per trigger.
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i in range(6):
        sub = os.path.join(folder, f"part{i}")
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.link(os.path.join(sub, name), os.path.join(flat, f"{i}-{name}"))
    return flat


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dedupe_across_batches(spark, data_dirs, split_log):
    out = streams.stream_dedupe_log_events(spark, data_dirs["sf0.01"], source=split_log,
                                           max_files_per_trigger=1)
    batch = spark.read.parquet(os.path.join(data_dirs["sf0.01"], "log_events.parquet"))
    assert _sorted(out) == _sorted(batch.distinct())


def test_songplays_stream_equals_batch_and_ids_are_distinct(spark, data_dirs, split_log):
    out = streams.stream_songplays(spark, data_dirs["sf0.01"], source=split_log,
                                   max_files_per_trigger=1)
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert sorted(r.id for r in rows) == list(range(len(rows)))
    batch = star.songplay_rows(spark, data_dirs["sf0.01"])
    assert _sorted(out.drop("id")) == _sorted(batch)


def test_weekday_stream_equals_batch(spark, data_dirs, split_log):
    out = streams.stream_plays_by_weekday(spark, data_dirs["sf0.01"], source=split_log,
                                          max_files_per_trigger=2)
    assert [tuple(r) for r in out.collect()] == \
        [tuple(r) for r in analytics.plays_by_weekday(spark, data_dirs["sf0.01"]).collect()]


def test_session_stream_equals_batch_and_survives_restart(spark, data_dirs, split_log):
    state = tempfile.mkdtemp(prefix="encore-stream-state-")
    first = streams.stream_inactivity_sessions(spark, data_dirs["sf0.01"], source=split_log,
                                               state_dir=state, max_files_per_trigger=1)
    expected = _sorted(activity.inactivity_sessions(spark, data_dirs["sf0.01"]))
    assert _sorted(first) == expected
    again = streams.stream_inactivity_sessions(spark, data_dirs["sf0.01"], source=split_log,
                                               state_dir=state, max_files_per_trigger=1)
    assert _sorted(again) == expected


def test_merge_sessions_joins_late_events():
    starts, ends, events, plays = streams.merge_sessions(
        [0, 10_000_000, 1_800_000, 5_000_000], [0, 10_000_000, 1_800_000, 5_000_000],
        [1, 1, 1, 1], [1, 0, 1, 0], 1_800_000)
    assert (starts, ends, events, plays) == ([0, 5_000_000, 10_000_000],
                                             [1_800_000, 5_000_000, 10_000_000],
                                             [2, 1, 1], [2, 0, 0])


def test_hourly_watermark_counts_are_bounded_by_batch_counts(spark, data_dirs, split_log):
    out = streams.stream_hourly_plays_watermark(spark, data_dirs["sf0.01"], source=split_log,
                                                max_files_per_trigger=1)
    total = sum(r.plays for r in out.collect())
    plays = star.plays(spark, data_dirs["sf0.01"]).count()
    assert 0 < total <= plays


def test_hourly_watermark_drops_records_that_arrive_too_late(spark, data_dirs):
    from fixtures import event_record
    from encore.schema import RAW_LOG_EVENTS
    folder = tempfile.mkdtemp(prefix="encore-late-")
    hour = 3_600_000
    base = 1_700_000_000_000 - 1_700_000_000_000 % hour
    on_time = [event_record(base + hour * h + 1, "1", "free", "NextSong", "A", "B", 1)
               for h in range(6)]
    # Made-up late arrivals: three plays of the first hour, landing after hour 5 was seen.
    late = [event_record(base + 2, "2", "free", "NextSong", "A", "B", 2) for _ in range(3)]
    spark.createDataFrame(on_time, RAW_LOG_EVENTS).coalesce(1).write.parquet(f"{folder}/a")
    spark.createDataFrame(late, RAW_LOG_EVENTS).coalesce(1).write.parquet(f"{folder}/b")
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i, sub in enumerate(("a", "b")):
        for name in sorted(os.listdir(os.path.join(folder, sub))):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, sub, name), os.path.join(flat, f"{i}-{name}"))
    out = streams.stream_hourly_plays_watermark(spark, data_dirs["sf0.01"], source=flat,
                                                max_files_per_trigger=1, lateness="2 hours")
    counts = {r.hour_start.hour: r.plays for r in out.collect()}
    first = min(counts)
    assert counts[first] == 1
    assert sum(counts.values()) < len(on_time) + len(late)


def test_songplays_stream_refuses_a_play_without_a_user(spark):
    songs = [song_record("SO1", "Song", "AR1", "Artist", "", None, 200.0)]
    plays = [event_record(1_709_300_000_000, "", "free", "NextSong", "Song", "Artist", 1)]
    with pytest.raises(Exception, match="user_id"):
        streams.stream_songplays(spark, write_tables(spark, plays, songs))
