"""Structured Streaming jobs over the activity log.

Each job reads the parsed log as a file stream, keeps its progress and state
in a checkpoint folder on shared storage, and writes to an exactly-once sink:
either the file sink, or ``foreachBatch`` writing each micro-batch to a folder
named by its batch id with overwrite, so a batch replayed after a restart
replaces its own earlier output instead of adding to it.

The batch functions run the stream with the ``availableNow`` trigger, which
processes everything present in as many micro-batches as the source limits
allow and then stops; the same query definitions run continuously with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from encore.functions import timeparts
from encore.functions.keys import with_dense_id
from encore.operators import staging, star
from encore.operators.constraints import guard_spec
from encore.plans import star as star_plans
from encore.schema import RAW_LOG_EVENTS, SONGPLAYS
from encore.session import new_run_dir, ship_with_udfs
from encore.sources import tables

ship_with_udfs(__name__)

INACTIVITY_GAP_MS = 1_800_000


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def _is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isFile()


def _has_output(spark: SparkSession, path: str) -> bool:
    """Whether a sink folder exists yet (no batch may have written it)."""
    return _status(spark, path) is not None


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The parsed log under ``source`` as a stream.

    ``source`` is a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file, which is read as the only file of its
    folder that matches its name.
    """
    reader = spark.readStream.schema(RAW_LOG_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _dirs(spark: SparkSession, state_dir: str | None, label: str) -> tuple[str, str]:
    root = state_dir or new_run_dir(spark, label)
    return f"{root}/checkpoint", f"{root}/output"


def _source(data_dir: str, source: str | None) -> str:
    return source or tables.table_path(data_dir, tables.LOG_EVENTS)


# -- dedupe ----------------------------------------------------------------------

def stream_dedupe_log_events(spark: SparkSession, data_dir: str, source: str | None = None,
                             state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass on each distinct log record once, whatever the arrival order and batches.

    ``dropDuplicates`` over all 19 columns keeps the seen records in the state
    store (RocksDB when configured), checkpointed with the stream; the file
    sink writes each new distinct record as its batch commits.
    """
    checkpoint, output = _dirs(spark, state_dir, "stream-dedupe")
    stream = log_stream(spark, _source(data_dir, source), max_files_per_trigger)
    _run(stream.dropDuplicates().writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.schema(RAW_LOG_EVENTS).parquet(output)


# -- songplays -------------------------------------------------------------------

def _stream_songplay_rows(spark: SparkSession, data_dir: str, source: str | None,
                          max_files_per_trigger: int | None) -> DataFrame:
    plays = staging.plays(staging.stage_events(
        log_stream(spark, _source(data_dir, source), max_files_per_trigger)))
    rows = star.songplay_rows(plays, star_plans.staged_songs(spark, data_dir))
    # songplay_rows ends in a DISTINCT; in a stream that is the stateful dedupe.
    return rows


def stream_songplays(spark: SparkSession, data_dir: str, source: str | None = None,
                     state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Build songplays continuously; repeats collapse, every row gets a distinct id.

    New distinct rows of micro-batch ``b`` get ids after all rows of earlier
    batches: the offset is the row count of the committed folders of batches
    before ``b``, read from Parquet footers.  A NULL in a required column fails the
    stream, as it fails the batch build.
    """
    checkpoint, output = _dirs(spark, state_dir, "stream-songplays")
    rows = _stream_songplay_rows(spark, data_dir, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = 0
        if _has_output(spark, output):
            earlier = spark.read.parquet(output).where(F.col("batch") < batch_id).count()
        with_ids = with_dense_id(batch, star.SONGPLAY_PAYLOAD, "id", "bigint", start=earlier)
        guard_spec(with_ids, SONGPLAYS).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    _run(rows.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)
    if not _has_output(spark, output):
        return star_plans.build_songplays(spark, data_dir).limit(0)
    return spark.read.parquet(output).drop("batch")


def stream_plays_by_weekday(spark: SparkSession, data_dir: str, source: str | None = None,
                            state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the distinct-songplays-per-weekday figure current as records arrive.

    A stateful dedupe of songplay rows feeds a streaming count per weekday;
    the complete result replaces the sink table at each micro-batch.
    """
    checkpoint, output = _dirs(spark, state_dir, "stream-weekday")
    rows = _stream_songplay_rows(spark, data_dir, source, max_files_per_trigger)
    counts = rows.groupBy(timeparts.calendar_fields("start_time")["week_day"].alias("week_day")) \
        .agg(F.count(F.lit(1)).alias("count_songplays"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(output).orderBy("week_day")


# -- hourly plays with a watermark -----------------------------------------------

def stream_hourly_plays_watermark(spark: SparkSession, data_dir: str, source: str | None = None,
                                  state_dir: str | None = None, lateness: str = "2 hours",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays per event hour, each hour closed once the watermark passes it.

    Records later than ``lateness`` behind the latest event time seen are
    dropped; an hour is emitted once, when it closes.  Hours still open when
    the input ends are not emitted.
    """
    checkpoint, output = _dirs(spark, state_dir, "stream-hourly")
    plays = staging.plays(log_stream(spark, _source(data_dir, source), max_files_per_trigger))
    timed = plays.where(F.col("ts").isNotNull()).withColumn(
        "event_time", F.timestamp_millis(F.col("ts")))
    hourly = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("plays"))
              .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                      "plays"))
    _run(hourly.writeStream.outputMode("append").format("parquet").option("path", output),
         checkpoint)
    return spark.read.parquet(output)


# -- sessions with unbounded lateness --------------------------------------------

SESSION_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("events", T.ArrayType(T.LongType())),
    T.StructField("plays", T.ArrayType(T.LongType())),
])
SESSION_OUTPUT = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("session_no", T.IntegerType()),
    T.StructField("start_ts", T.LongType()),
    T.StructField("end_ts", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("plays", T.LongType()),
])


def merge_sessions(starts, ends, events, plays, gap_ms: int):
    """Merge intervals whose gap is at most ``gap_ms``; inputs need not be sorted."""
    order = sorted(range(len(starts)), key=lambda i: (starts[i], ends[i]))
    out_s, out_e, out_n, out_p = [], [], [], []
    for i in order:
        if out_s and starts[i] - out_e[-1] <= gap_ms:
            out_e[-1] = max(out_e[-1], ends[i])
            out_n[-1] += events[i]
            out_p[-1] += plays[i]
        else:
            out_s.append(starts[i]); out_e.append(ends[i])
            out_n.append(events[i]); out_p.append(plays[i])
    return out_s, out_e, out_n, out_p


def _update_user_sessions(key, batches: Iterator[pd.DataFrame], state):
    """Fold a user's new distinct events into its session intervals; emit all sessions."""
    (user_id,) = key
    if state.exists:
        s, e, n, p = state.get
        starts, ends, events, plays = list(s), list(e), list(n), list(p)
    else:
        starts, ends, events, plays = [], [], [], []
    for pdf in batches:
        starts.extend(pdf["ts"].astype("int64").tolist())
        ends.extend(pdf["ts"].astype("int64").tolist())
        events.extend([1] * len(pdf))
        plays.extend(pdf["is_play"].astype("int64").tolist())
    starts, ends, events, plays = merge_sessions(starts, ends, events, plays, INACTIVITY_GAP_MS)
    state.update((starts, ends, events, plays))
    yield pd.DataFrame({
        "user_id": [int(user_id)] * len(starts),
        "session_no": list(range(1, len(starts) + 1)),
        "start_ts": starts, "end_ts": ends, "events": events, "plays": plays,
    })


def stream_inactivity_sessions(spark: SparkSession, data_dir: str, source: str | None = None,
                               state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessionize the log stream with a 30-minute gap and no limit on lateness.

    Distinct records (a stateful dedupe) are grouped per user; the per-user
    state is the user's list of session intervals with their event and play
    counts, so a late record extends, creates or joins sessions.  Each batch
    emits the full session list of every user it touched; the current
    sessions of a user are those of the last batch that emitted the user.
    """
    checkpoint, output = _dirs(spark, state_dir, "stream-sessions")
    staged = staging.stage_events(log_stream(spark, _source(data_dir, source),
                                             max_files_per_trigger))
    events = (staged.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
              .dropDuplicates()
              .select("userId", "ts",
                      (F.col("page") == F.lit(staging.PLAY_PAGE)).alias("is_play")))
    sessions = events.groupBy("userId").applyInPandasWithState(
        _update_user_sessions, SESSION_OUTPUT, SESSION_STATE, "update",
        GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/b={batch_id}")

    _run(sessions.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    if not _has_output(spark, output):
        return spark.createDataFrame([], SESSION_OUTPUT)
    emitted = spark.read.parquet(output)
    latest = emitted.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return emitted.join(latest, ["user_id", "batch"]).select(*SESSION_OUTPUT.fieldNames())


STREAM_DEDUPE_LOG_EVENTS_SQL = "SELECT DISTINCT * FROM log_events"
STREAM_SONGPLAYS_SQL = star_plans.BUILD_SONGPLAYS_SQL
