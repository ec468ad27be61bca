"""Batch loads of raw JSON into staging tables, with quarantine and drift reports.

``load_staging_events`` and ``load_staging_songs`` count failing inputs before
writing anything; over the allowance the job fails and no table is touched.
Within the allowance, failing inputs are left out, ids are assigned densely
after the ids already stored, rows are appended, and table and column
statistics are refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import timeparts
from encore.functions.keys import with_dense_id
from encore.schema import (LOG_FIELDS, LOG_NUMERIC_FIELDS, SONG_FIELDS, STAGING_EVENTS,
                           STAGING_SONGS)
from encore.session import ensure_checkpoint_dir, new_run_dir
from encore.sources import jsonload, tables
from encore.sources.catalog import Warehouse
from encore.plans import star as star_plans


# Failing inputs that the routine loads leave out before they stop: raw deliveries hold a few
# truncated lines and files, while a delivery in a wrong format fails as a whole.
ROUTINE_MAX_ERRORS = 100_000


def parsed_lines(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Log lines parsed once and materialised in the shared checkpoint folder.

    The allowance check, the id sampling and the write each read the parsed
    rows; materialising them keeps the JSON parse to one pass over the input.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    return jsonload.parse_log_lines(lines, paths).checkpoint(eager=True)


def append_log_lines(wh: Warehouse, lines: DataFrame, max_errors: int = 0,
                     paths: list[str] | None = None) -> None:
    """Check, type and append log lines to ``staging_events`` of ``wh``.

    ``paths`` is an optional JSONPaths list filling the columns by position.
    """
    parsed = parsed_lines(lines, paths)
    bad = parsed.where(F.col(jsonload.REASON).isNotNull()).select("log_file", "line_no")
    jsonload.check_error_allowance(bad, max_errors, STAGING_EVENTS.name, "lines")
    typed = parsed.where(F.col(jsonload.REASON).isNull()).select(*LOG_FIELDS)
    wh.append(STAGING_EVENTS, with_dense_id(typed, start=wh.max_id(STAGING_EVENTS) + 1))
    wh.analyze(STAGING_EVENTS.name)


def append_song_files(wh: Warehouse, files: DataFrame, max_errors: int = 0) -> None:
    """Repair, check, type and append catalog files to ``staging_songs`` of ``wh``."""
    ensure_checkpoint_dir(files.sparkSession)
    parsed = jsonload.parse_song_files(files).checkpoint(eager=True)
    bad = parsed.where(F.col(jsonload.REASON).isNotNull()).select("path").distinct()
    jsonload.check_error_allowance(bad, max_errors, STAGING_SONGS.name, "files")
    typed = parsed.where(F.col(jsonload.REASON).isNull()).select(*SONG_FIELDS)
    wh.append(STAGING_SONGS, with_dense_id(typed, id_type="int", start=wh.max_id(STAGING_SONGS) + 1))
    wh.analyze(STAGING_SONGS.name)


def _fresh(spark: SparkSession, label: str, specs) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.reset(list(specs))
    return wh


def load_staging_events(spark: SparkSession, data_dir: str, max_errors: int = 0) -> DataFrame:
    """Load raw log lines into a fresh ``staging_events`` table and return its rows."""
    wh = _fresh(spark, "load-events", [STAGING_EVENTS])
    append_log_lines(wh, tables.log_lines(spark, data_dir), max_errors)
    return wh.table(STAGING_EVENTS.name)


def load_staging_songs(spark: SparkSession, data_dir: str, max_errors: int = 0) -> DataFrame:
    """Load raw catalog files into a fresh ``staging_songs`` table and return its rows."""
    wh = _fresh(spark, "load-songs", [STAGING_SONGS])
    append_song_files(wh, tables.song_files(spark, data_dir), max_errors)
    return wh.table(STAGING_SONGS.name)


def load_readable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`load_staging_events` with the allowance of routine loads."""
    return load_staging_events(spark, data_dir, ROUTINE_MAX_ERRORS)


def load_readable_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`load_staging_songs` with the allowance of routine loads."""
    return load_staging_songs(spark, data_dir, ROUTINE_MAX_ERRORS)


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lines that load and set aside every failing line with its reason.

    Never fails on bad lines: good lines go to ``staging_events``, bad lines
    to a ``quarantine`` table, which is returned.
    """
    wh = _fresh(spark, "quarantine", [STAGING_EVENTS])
    parsed = parsed_lines(tables.log_lines(spark, data_dir))
    typed = parsed.where(F.col(jsonload.REASON).isNull()).select(*LOG_FIELDS)
    wh.append(STAGING_EVENTS, with_dense_id(typed, start=wh.max_id(STAGING_EVENTS) + 1))
    target = wh.name("quarantine")
    bad = parsed.where(F.col(jsonload.REASON).isNotNull()).select(
        "log_file", "line_no", "line", jsonload.REASON)
    bad.write.mode("append").option("path", f"{wh.root}/quarantine").saveAsTable(target)
    return wh.spark.table(target)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unexpected and number-as-text keys of valid one-object log lines."""
    lines = tables.log_lines(spark, data_dir)
    parsed = jsonload.parse_log_lines(lines).where(
        F.col(jsonload.REASON).isNull() | (F.col(jsonload.REASON) != "not one JSON object"))
    v = F.try_parse_json(F.col("line"))
    keys = F.json_object_keys(F.col("line"))
    declared = F.array(*[F.lit(k) for k in LOG_FIELDS])
    as_text = F.filter(F.array(*[
        F.when(F.schema_of_variant(F.variant_get(v, f"$['{k}']", "variant")) == "STRING",
               F.lit(k)) for k in LOG_NUMERIC_FIELDS]), lambda x: x.isNotNull())
    tagged = parsed.select(F.explode(F.concat(
        F.transform(F.array_except(declared, keys), lambda k: F.struct(k.alias("key"), F.lit("missing").alias("kind"))),
        F.transform(F.array_except(keys, declared), lambda k: F.struct(k.alias("key"), F.lit("extra").alias("kind"))),
        F.transform(as_text, lambda k: F.struct(k.alias("key"), F.lit("number_as_text").alias("kind"))),
    )).alias("t"))
    return tagged.groupBy("t.key", "t.kind").agg(F.count(F.lit(1)).alias("lines"))


def table_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both staging tables, refresh their statistics, report rows and NULLs per column."""
    wh = _fresh(spark, "stats", [STAGING_EVENTS, STAGING_SONGS])
    wh.append(STAGING_EVENTS, star_plans.stage_log_events(spark, data_dir))
    wh.append(STAGING_SONGS, star_plans.stage_song_records(spark, data_dir))
    frames = []
    for spec in (STAGING_EVENTS, STAGING_SONGS):
        wh.analyze(spec.name)
        stored = wh.table(spec.name)
        cols = spec.column_names
        agg = stored.agg(F.count(F.lit(1)).alias("row_count"),
                         *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(cols)])).alias("s"), "row_count").select(
            F.lit(spec.name).alias("table_name"), "s.column_name", "row_count", "s.null_count"))
    return frames[0].unionByName(frames[1])


def partition_log_events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log records partitioned by their UTC event date and read them back.

    Each task sorts its rows by date and writes one file per date it holds; no
    shuffle is needed, and a date holding many rows is spread over the tasks
    that read it.
    """
    out = new_run_dir(spark, "by-date")
    ev = tables.log_events(spark, data_dir)
    dated = ev.withColumn("event_date", timeparts.epoch_ms_to_date("ts"))
    dated.sortWithinPartitions("event_date").write.partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select(*ev.columns, "event_date")



def _column_null_sql(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {source}" for c in columns)


TABLE_COLUMN_STATS_SQL = star_plans.STAR_CTES + "\n" + "\nUNION ALL\n".join([
    _column_null_sql("staging_events", "(SELECT 0 AS id, * FROM staged_events)",
                     STAGING_EVENTS.column_names),
    _column_null_sql("staging_songs", "(SELECT 0 AS id, * FROM staged_songs)",
                     STAGING_SONGS.column_names),
])

PARTITION_LOG_EVENTS_BY_DATE_SQL = """
SELECT *, CAST(make_timestamp(((ts - ts % 1000) // 1000) * 1000000) AS DATE) AS event_date
FROM log_events
"""
