"""Jobs on stored tables: erased users leave nothing behind, period reads skip the rest."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from encore.plans import pipeline, stored
from encore.schema import SONGPLAYS
from encore.sources.catalog import Warehouse
from oracle import assert_same, normalized


def test_erased_users_are_gone_and_other_rows_unchanged(spark, data_dirs):
    d = data_dirs["sf0.01"]
    assert_same(stored.erase_users(spark, d, database="erased"), stored.ERASE_USERS_SQL, d)
    wh = Warehouse.lasting(spark, "erased")
    users = [row.user_id for row in wh.table("users").select("user_id").distinct().collect()]
    assert users and not {0, 7301} & set(users)
    more = users[0]
    before = {name: wh.table(name).collect() for name in ("staging_events", "users", "songplays")}
    old_files = wh.table("songplays").inputFiles()
    report = {row.table_name: row for row in stored.erase(wh, [more, 99_999_999]).collect()}
    for name, rows in before.items():
        column = "userId" if name == "staging_events" else "user_id"
        kept = [row for row in rows if row[column] != more]
        assert normalized(wh.table(name).collect()) == normalized(kept)
        assert (report[name].rows_before, report[name].rows_after) == (len(rows), len(kept))
    plays = {row.ts for row in wh.table("staging_events").where("page = 'NextSong'").collect()}
    assert {row.start_time for row in wh.table("time").collect()} == plays
    assert not any(os.path.exists(urlparse(file).path) for file in old_files)
    again = stored.erase(wh, [more]).collect()
    assert all(row.rows_before == row.rows_after for row in again)


def test_a_stopped_replacement_is_finished_or_undone(spark, data_dirs, monkeypatch):
    pipeline.populate_star(spark, data_dirs["sf0.001"], "replaced")
    wh = Warehouse.lasting(spark, "replaced")
    rows = wh.table("songplays").collect()
    half = wh.table("songplays").where("id % 2 = 0")
    kept = half.collect()

    def stop(*_):
        raise KeyboardInterrupt

    for name in ("append", "finish_replacement"):
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, name, stop)
            with pytest.raises(KeyboardInterrupt):
                wh.replace(SONGPLAYS, half)
        wh.finish_replacement(SONGPLAYS)
        # Stopped before the old table was dropped, nothing has changed.
        assert normalized(wh.table("songplays").collect()) == normalized(rows if name == "append" else kept)


def test_period_reads_match_and_skip_other_rows(spark, data_dirs):
    d = data_dirs["sf0.01"]
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("parquet.page.row.count.limit", "20")
    try:
        found = stored.songplays_in_period(spark, d, database="period")
    finally:
        settings.unset("parquet.page.row.count.limit")
    assert_same(found, stored.SONGPLAYS_IN_PERIOD_SQL, d)
    wh, start, end = Warehouse.lasting(spark, "period"), stored.PERIOD_START, stored.PERIOD_END
    middle = (start + end) // 2
    halves = [stored.plays_between(wh, *part).collect() for part in ((start, middle), (middle, end))]
    assert normalized(halves[0] + halves[1]) == normalized(found.collect())
    assert stored.plays_between(wh, end, start).count() == 0
    scan = wh.table("songplays").where(f"start_time >= {start} and start_time < {end}").select("start_time")
    plan = scan._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaves = plan.collectLeaves()
    read = leaves.apply(0).metrics().apply("numOutputRows").value()
    assert scan.count() <= read < wh.table("songplays").count() / 4
