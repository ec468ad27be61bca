"""Tables kept current run by run: any split of files and deliveries gives the same rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from encore.plans import live, pipeline
from encore.sources import tables
from oracle import normalized


def _thirds(rows, key):
    part = F.pmod(F.xxhash64(key), F.lit(3))
    return [rows.where(part == n) for n in range(3)]


def test_refresh_by_runs_equals_a_full_refresh(spark, data_dirs):
    d = data_dirs["sf0.001"]
    runs = live.incremental_refresh(spark, d, database="live_refresh")
    assert {row.table_name: row.row_count for row in runs.collect()} == {
        row.table_name: row.row_count for row in pipeline.refresh_readable(spark, d).collect()}
    for name in ("users", "songs", "artists", "time", "songplays"):
        found, whole = (spark.table(f"{database}.{name}").drop("id", "run").collect()
                        for database in ("live_refresh", "encore"))
        assert normalized(found) == normalized(whole)
