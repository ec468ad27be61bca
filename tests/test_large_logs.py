"""Jobs whose tasks must not hold, or build again, more than their share of a large log."""

from __future__ import annotations

import math

import pytest

from encore.operators import constraints
from encore.operators import star as star_builders
from encore.plans import audits, star, stored
from encore.schema import TIME
from encore.sources.catalog import Warehouse


@pytest.mark.parametrize("job", [star.songplay_rows, audits.duplicate_log_events])
def test_rows_are_dealt_out_before_repeats_are_grouped(spark, data_dirs, capsys, job):
    job(spark, data_dirs["sf0.001"]).explain()
    plan = capsys.readouterr().out
    assert plan[:plan.index("Exchange")].count("HashAggregate") == 2


def _few_plays_per_task(spark, folder, monkeypatch):
    """The plays and songs of a log that needs more tasks than the session's setting, and how many."""
    monkeypatch.setattr(star_builders, "PLAYS_PER_TASK", 20)
    plays = star.plays(spark, folder)
    needed = math.ceil(plays.count() / 20)
    assert needed > int(spark.conf.get("spark.sql.shuffle.partitions"))
    return plays, star.staged_songs(spark, folder), needed


def test_repeats_of_a_larger_log_are_dropped_by_more_tasks(spark, data_dirs, monkeypatch):
    plays, songs, needed = _few_plays_per_task(spark, data_dirs["sf0.001"], monkeypatch)
    assert star_builders.songplay_rows(plays, songs).rdd.getNumPartitions() == needed


def test_ids_of_a_larger_log_are_given_by_more_tasks(spark, data_dirs, monkeypatch):
    plays, songs, needed = _few_plays_per_task(spark, data_dirs["sf0.001"], monkeypatch)
    assert star_builders.build_songplays(plays, songs).rdd.getNumPartitions() == needed


def test_plays_are_matched_to_titles_without_sorting_them(spark, data_dirs, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star.songplay_rows(spark, data_dirs["sf0.001"]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "HashJoin" in plan and "Sort" not in plan


def test_times_are_erased_without_sorting_the_log(spark, data_dirs, capsys, monkeypatch):
    stored.erase_users(spark, data_dirs["sf0.001"], user_ids=[], database="unsorted")
    wh = Warehouse.lasting(spark, "unsorted")
    kept = {}
    monkeypatch.setattr(Warehouse, "replace", lambda _, spec, rows: kept.setdefault(spec.name, rows))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored.erase(wh, [wh.table("users").first().user_id])
        kept[TIME.name].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "HashJoin" in plan and "Sort" not in plan


def test_foreign_key_audit_builds_the_fact_once(spark, data_dirs, monkeypatch):
    report, read = constraints.foreign_key_report, set()

    def spy(fact, *args):
        read.update(fact.inputFiles())
        return report(fact, *args)

    monkeypatch.setattr(constraints, "foreign_key_report", spy)
    assert audits.audit_foreign_keys(spark, data_dirs["sf0.001"]).count() == 4
    assert read and not any("log_events" in path for path in read)
