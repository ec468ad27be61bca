"""Data-quality reports: constraint violations, key audits, catalog gaps, log hygiene.

None of these rejects anything; they report what the warehouse would store.
Each report is one or a few aggregations, so its cost is a scan plus small
shuffles of per-key partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.functions.text import normalize_name, strip_space
from encore.operators import constraints, star
from encore.operators.components import bipartite_components
from encore.plans import star as star_plans
from encore.plans.star import STAR_CTES
from encore.schema import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from encore.session import new_run_dir
from encore.sources import tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with NULL in each required star column, from builds without NULL checks.

    ``songplays.id`` is generated for every row and so is never NULL; its count
    is taken from the unchecked fact rows with a constant-zero id column.
    """
    plays = star_plans.plays(spark, data_dir)
    songs_in = star_plans.staged_songs(spark, data_dir)
    built = {
        "users": star.build_users(plays, checked=False),
        "songs": star.build_songs(songs_in, checked=False),
        "artists": star.build_artists(songs_in, checked=False),
        "time": star.build_time(plays, checked=False),
        "songplays": star.songplay_rows(plays, songs_in)
                         .withColumn("id", F.lit(0).cast("bigint")),
    }
    specs = {s.name: s for s in (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)}
    return _union([constraints.null_counts(df, name, list(specs[name].required))
                   for name, df in built.items()])


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than the declared width in UTF-8 bytes, per text column."""
    frames = [
        (STAGING_EVENTS, star_plans.staged_events(spark, data_dir)),
        (STAGING_SONGS, star_plans.staged_songs(spark, data_dir)),
        (USERS, star.build_users(star_plans.plays(spark, data_dir), checked=False)),
    ]
    return _union([
        constraints.width_counts(df, spec.name,
                                 [(c, spec.width_of(c)) for c in spec.string_columns()])
        for spec, df in frames])


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and NULL values of each table's declared primary key."""
    plays = star_plans.plays(spark, data_dir)
    songs_in = star_plans.staged_songs(spark, data_dir)
    frames = [
        (star_plans.stage_log_events(spark, data_dir), "staging_events", "id"),
        (star_plans.stage_song_records(spark, data_dir), "staging_songs", "id"),
        (star.build_users(plays, checked=False), "users", "user_id"),
        (star.build_songs(songs_in, checked=False), "songs", "song_id"),
        (star.build_artists(songs_in, checked=False), "artists", "artist_id"),
        (star.build_time(plays, checked=False), "time", "start_time"),
        (star.build_songplays(plays, songs_in, checked=False), "songplays", "id"),
    ]
    return _union([constraints.primary_key_report(df.select(key), name, key)
                   for df, name, key in frames])


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays rows whose foreign key value is absent from the referenced table.

    The key columns of the fact are stored first, so that it is built once and not for each key.
    """
    path = new_run_dir(spark, "foreign-keys")
    star_plans.songplay_rows(spark, data_dir).select(
        *[col for col, _, _ in SONGPLAYS.foreign_keys]).write.parquet(path)
    fact = spark.read.parquet(path)
    plays = star_plans.plays(spark, data_dir)
    songs_in = star_plans.staged_songs(spark, data_dir)
    dims = {
        "time": star.build_time(plays, checked=False),
        "users": star.build_users(plays, checked=False),
        "songs": star.build_songs(songs_in, checked=False),
        "artists": star.build_artists(songs_in, checked=False),
    }
    return _union([constraints.foreign_key_report(fact, col, dims[ref], ref, ref_col)
                   for col, ref, ref_col in SONGPLAYS.foreign_keys])


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song, artist) texts of plays that match no catalog title exactly.

    ``near_match`` tells whether some title equals the song after trimming and
    lower-casing both, which points at spelling drift rather than a gap.
    """
    plays = star_plans.plays(spark, data_dir)
    catalog = tables.song_records(spark, data_dir)
    titles = catalog.select(F.col("title").alias("song")).where(F.col("song").isNotNull()).distinct()
    unmatched = plays.join(titles, "song", "left_anti")
    counts = unmatched.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    near = (catalog.select(normalize_title(F.col("title")).alias("_key"))
            .where(F.col("_key").isNotNull()).distinct()
            .withColumn("_near", F.lit(True)))
    flagged = counts.join(near, normalize_title(counts["song"]) == near["_key"], "left")
    return flagged.select("song", "artist", "plays",
                          F.coalesce(F.col("_near"), F.lit(False)).alias("near_match"))


def normalize_title(c) -> F.Column:
    """Title comparison key for near matches: trimmed at both ends, lower-cased."""
    return F.lower(strip_space(c))


def title_match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by several song ids, and how many plays each would multiply."""
    catalog = tables.song_records(spark, data_dir).where(F.col("title").isNotNull())
    shared = (catalog.groupBy("title")
              .agg(F.countDistinct("song_id").alias("song_count"),
                   F.count(F.lit(1)).alias("record_count"))
              .where(F.col("song_count") >= 2))
    play_counts = (star_plans.plays(spark, data_dir).where(F.col("song").isNotNull())
                   .groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("plays")))
    return (shared.join(play_counts, "title", "left")
            .select("title", "song_count", "record_count",
                    F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays")))


def duplicate_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records occurring more than once, equal in all 19 columns.

    Few records are repeats, so they are dealt out by key before they are counted: a task then keeps
    the records of one shuffle partition in memory, not all of its part of the log.
    """
    ev = tables.log_events(spark, data_dir).repartition("ts", "sessionId", "itemInSession")
    copies = ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select(
        "log_file", "sessionId", "itemInSession", "ts", "page", "userId", "copies")


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids with disagreeing records and artist ids with several versions."""
    catalog = tables.song_records(spark, data_dir)

    def conflicts(kind: str, key: str, attrs: list[str]) -> DataFrame:
        versions = (catalog.select(key, *attrs).distinct()
                    .groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
                    .where(F.col("versions") > 1))
        records = catalog.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
        return versions.join(records, key).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "versions", "records")

    return conflicts("song", "song_id", ["title", "artist_id", "year", "duration"]).unionByName(
        conflicts("artist", "artist_id",
                  ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog artist ids that share a normalised name, grouped transitively.

    Names are trimmed, inner white-space runs collapsed to one space, and
    lower-cased; ids linked through any chain of shared names form a cluster
    named by its smallest id.
    """
    catalog = tables.song_records(spark, data_dir).where(
        F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    edges = catalog.select("artist_id", normalize_name("artist_name").alias("name_key"))
    clusters = bipartite_components(edges, "artist_id", "name_key")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "component").select(
        "artist_id", F.col("component").alias("cluster_id"), "cluster_size")


# Connected components by recursive reachability over ids that share a name key.
ARTIST_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT artist_id,
           lower(regexp_replace(regexp_replace(artist_name, '^\s+|\s+$', '', 'g'),
                                '\s+', ' ', 'g')) AS name_key
    FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst
    FROM edges a JOIN edges b ON a.name_key = b.name_key
), reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), clusters AS (
    SELECT src AS artist_id, MIN(dst) AS cluster_id FROM reach GROUP BY src
)
SELECT c.artist_id, c.cluster_id, s.cluster_size
FROM clusters c JOIN (SELECT cluster_id, COUNT(*) AS cluster_size FROM clusters
                      GROUP BY cluster_id) s USING (cluster_id)
"""


FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def file_date(log_file) -> F.Column:
    """The YYYY-MM-DD date in a log file name."""
    return F.to_date(F.regexp_extract(log_file, FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file, records dated before the file's own date, and the largest lag."""
    ev = tables.log_events(spark, data_dir).where(F.col("ts").isNotNull())
    lag = F.datediff(file_date(F.col("log_file")), timeparts.epoch_ms_to_date("ts"))
    late = ev.select("log_file", lag.alias("lag_days")).where(F.col("lag_days") > 0)
    return late.groupBy("log_file").agg(F.count(F.lit(1)).alias("late_rows"),
                                        F.max("lag_days").cast("int").alias("max_lag_days"))


def _null_count_sql(table: str, cte: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {cte}" for c in cols)


NOT_NULL_VIOLATIONS_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join([
    _null_count_sql("users", "users_dim", list(USERS.required)),
    _null_count_sql("songs", "songs_dim", list(SONGS.required)),
    _null_count_sql("artists", "artists_dim", list(ARTISTS.required)),
    _null_count_sql("time", "time_dim", list(TIME.required)),
    _null_count_sql("songplays", "songplays", list(SONGPLAYS.required)),
])


def _width_sql(table: str, cte: str, widths: list[tuple[str, int]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({w} AS INTEGER) AS width, "
        f"COUNT(*) FILTER (WHERE octet_length(encode({c})) > {w}) AS violations FROM {cte}"
        for c, w in widths)


WIDTH_VIOLATIONS_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join([
    _width_sql("staging_events", "staged_events",
               [(c, STAGING_EVENTS.width_of(c)) for c in STAGING_EVENTS.string_columns()]),
    _width_sql("staging_songs", "staged_songs",
               [(c, STAGING_SONGS.width_of(c)) for c in STAGING_SONGS.string_columns()]),
    _width_sql("users", "users_dim", [(c, USERS.width_of(c)) for c in USERS.string_columns()]),
])

def _primary_key_sql(table: str, key: str, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
           COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
           CAST(COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
             AS rows_with_repeated_keys,
           CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys
    FROM (SELECT {key} AS k, COUNT(*) AS n FROM {source} GROUP BY {key})"""


AUDIT_PRIMARY_KEYS_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join([
    _primary_key_sql("staging_events", "id",
                     "(SELECT row_number() OVER () - 1 AS id FROM staged_events)"),
    _primary_key_sql("staging_songs", "id",
                     "(SELECT row_number() OVER () - 1 AS id FROM staged_songs)"),
    _primary_key_sql("users", "user_id", "users_dim"),
    _primary_key_sql("songs", "song_id", "songs_dim"),
    _primary_key_sql("artists", "artist_id", "artists_dim"),
    _primary_key_sql("time", "start_time", "time_dim"),
    _primary_key_sql("songplays", "id", "songplays"),
])

AUDIT_FOREIGN_KEYS_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS fk_column, '{ref}' AS ref_table, COUNT(*) AS orphan_rows,
           COUNT(DISTINCT sp.{col}) AS orphan_values
    FROM songplay_rows sp WHERE sp.{col} IS NOT NULL
      AND sp.{col} NOT IN (SELECT {ref_col} FROM {ref}_dim WHERE {ref_col} IS NOT NULL)"""
    for col, ref, ref_col in SONGPLAYS.foreign_keys)

UNMATCHED_PLAYS_SQL = STAR_CTES + """
SELECT p.song, p.artist, COUNT(*) AS plays,
       COALESCE(BOOL_OR(n.k IS NOT NULL), false) AS near_match
FROM plays p
LEFT JOIN (SELECT DISTINCT lower(trim(title)) AS k FROM song_records) n
  ON lower(trim(p.song)) = n.k
WHERE p.song IS NULL OR p.song NOT IN (SELECT title FROM song_records WHERE title IS NOT NULL)
GROUP BY p.song, p.artist
"""

TITLE_MATCH_FANOUT_SQL = STAR_CTES + """
SELECT s.title, s.song_count, s.record_count, COALESCE(p.plays, 0) AS plays
FROM (SELECT title, COUNT(DISTINCT song_id) AS song_count, COUNT(*) AS record_count
      FROM song_records WHERE title IS NOT NULL GROUP BY title HAVING COUNT(DISTINCT song_id) >= 2) s
LEFT JOIN (SELECT song, COUNT(*) AS plays FROM plays GROUP BY song) p ON p.song = s.title
"""

DUPLICATE_LOG_EVENTS_SQL = """
SELECT log_file, sessionId, itemInSession, ts, page, userId, copies FROM (
    SELECT *, COUNT(*) AS copies FROM log_events GROUP BY ALL
) WHERE copies > 1
"""

CATALOG_CONFLICTS_SQL = """
SELECT 'song' AS kind, v.song_id AS id, v.versions, r.records FROM
  (SELECT song_id, COUNT(*) AS versions FROM
     (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
   GROUP BY song_id HAVING COUNT(*) > 1) v
  JOIN (SELECT song_id, COUNT(*) AS records FROM song_records GROUP BY song_id) r
    ON v.song_id = r.song_id
UNION ALL
SELECT 'artist', v.artist_id, v.versions, r.records FROM
  (SELECT artist_id, COUNT(*) AS versions FROM
     (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_records)
   GROUP BY artist_id HAVING COUNT(*) > 1) v
  JOIN (SELECT artist_id, COUNT(*) AS records FROM song_records GROUP BY artist_id) r
    ON v.artist_id = r.artist_id
"""

LATE_ARRIVALS_SQL = """
SELECT log_file, COUNT(*) AS late_rows, CAST(MAX(lag_days) AS INTEGER) AS max_lag_days FROM (
    SELECT log_file,
           CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
             - CAST(make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS DATE) AS lag_days
    FROM log_events WHERE ts IS NOT NULL
) WHERE lag_days > 0 GROUP BY log_file
"""
