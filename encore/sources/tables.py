"""Readers for the raw input tables of a data folder.

A data folder holds one Parquet dataset per raw table, named ``<table>.parquet``
(a file or a folder of files).  Readers return lazy DataFrames, so Catalyst
prunes columns and pushes filters into the Parquet scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_EVENTS = "log_events"
LOG_LINES = "log_lines"
LOG_FILES = "log_files"
SONG_RECORDS = "song_records"
SONG_FILES = "song_files"
CATALOG_FILES = "catalog_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed activity log records, one per app event, with source names and types."""
    return read_table(spark, data_dir, LOG_EVENTS)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of log files: ``log_file``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, LOG_LINES)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of landed log files: ``log_file``, ``landed_at``, ``etag``."""
    return read_table(spark, data_dir, LOG_FILES)


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalog records, one per catalog file record."""
    return read_table(spark, data_dir, SONG_RECORDS)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files: ``path`` and ``body`` bytes."""
    return read_table(spark, data_dir, SONG_FILES)


def delivered_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files of both deliveries, ``song_files`` and ``catalog_files``."""
    return song_files(spark, data_dir).unionByName(read_table(spark, data_dir, CATALOG_FILES))
