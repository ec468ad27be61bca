"""User activity: app sessions, inactivity sessions, level history, funnels,
retention, song transitions, co-played titles and strict-match songplays.

"Exact repeated records count once" means staged events are deduplicated on
all their columns first.  Order-dependent jobs use the bucketed operators of
:mod:`encore.operators.ordered` so a heavy user or a long session does not end
up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.operators import ordered
from encore.operators.staging import PLAY_PAGE
from encore.plans import star as star_plans
from encore.plans.star import STAR_CTES
from encore.session import ensure_checkpoint_dir

INACTIVITY_GAP_MS = 1_800_000
# Block size of itemInSession positions used to split long sessions.
POSITION_BLOCK = 256


def _is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app session: its user, time span, distinct events and plays."""
    records = star_plans.staged_events(spark, data_dir).distinct()
    return records.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("userId").alias("user_id"),
        F.countDistinct("userId").alias("users"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
    )


def sessionize(events: DataFrame, gap_ms: int = INACTIVITY_GAP_MS) -> DataFrame:
    """Sessions of distinct staged events per user, split by inactivity gaps.

    ``events`` needs ``userId``, ``ts`` and ``page``.  Returns
    ``user_id, session_no, start_ts, end_ts, events, plays``.
    """
    narrow = events.select("userId", "ts", _is_play().alias("is_play"))
    numbered = ordered.gap_sessions(narrow, "userId", "ts", gap_ms)
    return numbered.groupBy(F.col("userId").alias("user_id"), "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if("is_play").alias("plays"))


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for jobs that read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions separated by more than 30 minutes without events.

    The deduplicated events are materialised once, narrowed to the three
    columns the sessions need, because the bucketed operators read them in
    several branches.
    """
    events = (star_plans.staged_events(spark, data_dir)
              .where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).distinct()
              .select("userId", "ts", "page"))
    return sessionize(_materialized(events))


def level_history(events: DataFrame) -> DataFrame:
    """Periods of constant level per user from events with userId, ts and level.

    Events are ordered by ts, 'free' before 'paid' at equal ts; a period is a
    maximal run of one level.
    """
    starts = ordered.run_starts(events.select("userId", "ts", "level"), "userId",
                                ["ts", "level"], "level", ordered.hour_bucket("ts"))
    w = Window.partitionBy("userId").orderBy("ts", "level")
    periods = starts.select(F.col("userId").alias("user_id"), "level",
                            F.col("ts").alias("valid_from"),
                            F.lead("ts").over(w).alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of each user's subscription level, one row per constant period."""
    events = star_plans.staged_events(spark, data_dir).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    return level_history(events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who saw the upgrade page, then submitted an upgrade, then played as paid.

    One pass of per-user conditional minima and maxima: a submit counts if it
    is at or after the user's first Upgrade view, and a paid play counts if it
    is at or after the user's first submit.
    """
    ev = star_plans.staged_events(spark, data_dir).where(F.col("userId").isNotNull())
    page = F.col("page")
    per_user = ev.groupBy("userId").agg(
        F.min(F.when(page == "Upgrade", F.col("ts"))).alias("first_view"),
        F.min(F.when(page == "Submit Upgrade", F.col("ts"))).alias("first_submit"),
        F.max(F.when(page == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
        F.max(F.when(_is_play() & (F.col("level") == "paid"), F.col("ts"))).alias("last_paid"),
    )
    visited = F.col("first_view").isNotNull()
    submitted = visited & (F.col("last_submit") >= F.col("first_view"))
    paid = submitted & (F.col("last_paid") >= F.col("first_submit"))
    counts = per_user.agg(F.count_if(visited).alias("visited"),
                          F.count_if(submitted).alias("submitted"),
                          F.count_if(paid).alias("paid_play"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("visited").alias("step"), F.col("visited").alias("users")),
        F.struct(F.lit("submitted").alias("step"), F.col("submitted").alias("users")),
        F.struct(F.lit("paid_play").alias("step"), F.col("paid_play").alias("users")),
    )).alias("s")).select("s.step", "s.users")


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first play, and how many of each play in each later week."""
    plays = star_plans.plays(spark, data_dir).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull())
    week = timeparts.week_start(timeparts.epoch_ms_to_timestamp("ts"))
    user_weeks = plays.select("userId", week.alias("week")).distinct()
    cohorts = user_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = (user_weeks.join(cohorts, "userId")
              .withColumn("week_offset",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size")


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one title directly followed by another within a session."""
    plays = _materialized(star_plans.plays(spark, data_dir).where(F.col("song").isNotNull())
                          .distinct().select("sessionId", "itemInSession", "ts", "song"))
    block = F.floor(F.col("itemInSession") / F.lit(POSITION_BLOCK)).cast("bigint")
    pairs = ordered.consecutive_pairs(plays, "sessionId", ["itemInSession", "ts", "song"],
                                      "song", block)
    return pairs.groupBy(F.col("prev_song").alias("from_song"), F.col("song").alias("to_song")) \
        .agg(F.count(F.lit(1)).alias("n"))


def co_played_titles(spark: SparkSession, data_dir: str, min_sessions: int = 20) -> DataFrame:
    """Unordered pairs of titles played in at least ``min_sessions`` common sessions.

    A pair can only reach the threshold if each title alone is played in that
    many sessions, so titles below it are removed before the session
    self-join; the join then only pairs titles that can qualify.  Adaptive
    execution splits a session with very many titles across tasks.
    """
    pairs_in = (star_plans.plays(spark, data_dir)
                .where(F.col("sessionId").isNotNull() & F.col("song").isNotNull())
                .select("sessionId", "song").distinct())
    frequent = (pairs_in.groupBy("song").agg(F.count(F.lit(1)).alias("sessions"))
                .where(F.col("sessions") >= min_sessions).select("song"))
    kept = pairs_in.join(frequent, "song")
    a = kept.select("sessionId", F.col("song").alias("title_a"))
    b = kept.select("sessionId", F.col("song").alias("title_b"))
    joined = a.join(b, "sessionId").where(F.col("title_a") < F.col("title_b"))
    return (joined.groupBy("title_a", "title_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


STRICT_LENGTH_TOLERANCE = 0.01


def songplays_strict_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays matched on title, artist name and length (within 0.01 s).

    The join is an equi-join on (title, artist name) with the length test as a
    post-join filter; the catalog side carries the catalog artist id.
    """
    plays = star_plans.plays(spark, data_dir).where(F.col("length").isNotNull())
    songs = (star_plans.staged_songs(spark, data_dir).where(F.col("duration").isNotNull())
             .select("title", "artist_name", "duration", "song_id",
                     F.col("artist_id").alias("catalog_artist_id")).distinct())
    matched = plays.join(songs, (plays["song"] == songs["title"])
                         & (plays["artist"] == songs["artist_name"]), "inner").where(
        F.abs(F.col("length") - F.col("duration")) <= F.lit(STRICT_LENGTH_TOLERANCE))
    return matched.select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id",
        F.col("catalog_artist_id").alias("artist_id"), F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent")).distinct()


APP_SESSIONS_SQL = STAR_CTES + """
SELECT sessionId AS session_id, MIN(userId) AS user_id, COUNT(DISTINCT userId) AS users,
       MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT DISTINCT * FROM staged_events) GROUP BY sessionId
"""

INACTIVITY_SESSIONS_SQL = STAR_CTES + """
, d AS (SELECT DISTINCT * FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL)
, g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                        OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000
                       THEN 1 ELSE 0 END AS s FROM d)
, n AS (SELECT *, SUM(s) OVER (PARTITION BY userId ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT userId AS user_id, CAST(sn AS INTEGER) AS session_no, MIN(ts) AS start_ts,
       MAX(ts) AS end_ts, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, sn
"""

USER_LEVEL_HISTORY_SQL = STAR_CTES + """
, e AS (SELECT userId, ts, level,
               lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev
        FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL)
, p AS (SELECT userId, level, ts FROM e WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) IS NULL AS is_current
FROM p
"""

UPGRADE_FUNNEL_SQL = STAR_CTES + """
, u AS (SELECT userId,
               MIN(ts) FILTER (WHERE page = 'Upgrade') AS first_view,
               MIN(ts) FILTER (WHERE page = 'Submit Upgrade') AS first_submit,
               MAX(ts) FILTER (WHERE page = 'Submit Upgrade') AS last_submit,
               MAX(ts) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS last_paid
        FROM staged_events WHERE userId IS NOT NULL GROUP BY userId)
SELECT 'visited' AS step, COUNT(*) FILTER (WHERE first_view IS NOT NULL) AS users FROM u
UNION ALL
SELECT 'submitted', COUNT(*) FILTER (WHERE last_submit >= first_view) FROM u
UNION ALL
SELECT 'paid_play', COUNT(*) FILTER (WHERE last_submit >= first_view
                                     AND last_paid >= first_submit) FROM u
"""

WEEKLY_RETENTION_SQL = STAR_CTES + """
, w AS (SELECT DISTINCT userId,
               CAST(date_trunc('week', make_timestamp(((ts - ts % 1000) // 1000) * 1000000))
                    AS DATE) AS week
        FROM plays WHERE userId IS NOT NULL AND ts IS NOT NULL)
, c AS (SELECT userId, MIN(week) AS cohort_week FROM w GROUP BY userId)
, a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
               COUNT(*) AS active_users
        FROM w JOIN c USING (userId) GROUP BY ALL)
SELECT a.cohort_week, a.week_offset, a.active_users, s.cohort_size
FROM a JOIN (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week) s
  USING (cohort_week)
"""

SONG_TRANSITIONS_SQL = STAR_CTES + """
, d AS (SELECT DISTINCT * FROM plays WHERE song IS NOT NULL)
, l AS (SELECT lag(song) OVER (PARTITION BY sessionId ORDER BY itemInSession, ts, song)
               AS from_song, song AS to_song FROM d)
SELECT from_song, to_song, COUNT(*) AS n FROM l WHERE from_song IS NOT NULL GROUP BY ALL
"""

CO_PLAYED_TITLES_SQL = STAR_CTES + """
, d AS (SELECT DISTINCT sessionId, song FROM plays
        WHERE sessionId IS NOT NULL AND song IS NOT NULL)
SELECT a.song AS title_a, b.song AS title_b, COUNT(*) AS sessions
FROM d a JOIN d b ON a.sessionId = b.sessionId AND a.song < b.song
GROUP BY ALL HAVING COUNT(*) >= 20
"""

SONGPLAYS_STRICT_MATCH_SQL = STAR_CTES + """
SELECT DISTINCT p.ts AS start_time, p.userId AS user_id, p.level, s.song_id,
       s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN staged_songs s
  ON p.song = s.title AND p.artist = s.artist_name
 AND abs(p.length - s.duration) <= 0.01
"""
