"""Plan shape: pushdown, pruning, no Python rows in hot paths, no single-task steps."""

from __future__ import annotations

import pytest

from encore.plans import activity, analytics, audits, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    star.build_songplays, star.build_users, star.build_time, analytics.top_songs,
    analytics.top_songs_with_artist, analytics.plays_by_weekday, analytics.count_title_matches,
    analytics.top_songs_per_weekday, audits.audit_foreign_keys, audits.unmatched_plays,
    activity.inactivity_sessions, activity.user_level_history, activity.song_transitions,
    activity.co_played_titles, activity.weekly_retention,
]


@pytest.mark.parametrize("fn", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_rows_and_no_cartesian(spark, data_dirs, fn):
    plan = _plan(fn(spark, data_dirs["sf0.001"]))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("fn", [activity.inactivity_sessions, activity.user_level_history,
                                activity.song_transitions, analytics.top_songs_per_weekday],
                         ids=lambda f: f.__name__)
def test_ordered_jobs_never_gather_data_in_one_partition(spark, data_dirs, fn):
    assert "SinglePartition" not in _plan(fn(spark, data_dirs["sf0.001"]))


def test_page_filter_and_columns_reach_the_scan(spark, data_dirs):
    df = analytics.plays_by_weekday(spark, data_dirs["sf0.001"])
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(page,NextSong)" in formatted
    log_scan = [line for line in formatted.splitlines()
                if line.strip().startswith("ReadSchema") and "page" in line][0]
    for unused in ("registration", "firstName", "method", "auth", "status"):
        assert unused not in log_scan


def test_fact_is_aggregated_before_the_dimension_join(spark, data_dirs):
    plan = _plan(analytics.top_songs(spark, data_dirs["sf0.001"]))
    # The per-song aggregate of the fact sits below (after, in the text) the join with songs.
    join_at = plan.index("Join")
    assert plan.find("HashAggregate(keys=[song_id", join_at) > join_at
    assert "TakeOrderedAndProject" in plan


def test_top_three_per_weekday_limits_before_the_shuffle(spark, data_dirs):
    df = analytics.top_songs_per_weekday(spark, data_dirs["sf0.001"])
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
