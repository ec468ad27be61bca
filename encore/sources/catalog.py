"""A warehouse of staging and star tables in the Spark session catalog.

Tables are managed Parquet tables of a database on shared storage: they own their data, and
the catalog frees it when a table is dropped, whichever application created it.

Layout declarations become Spark layouts:

* bucket key (``DISTKEY``): ``CLUSTERED BY (k) INTO n BUCKETS`` - rows with
  equal keys share a bucket file, so joins and aggregations on the key can
  skip the shuffle;
* sort key (``SORTKEY``): ``SORTED BY`` inside buckets, or a range-partitioned
  and sorted write for unbucketed tables, so Parquet min/max statistics skip
  row groups on range filters;
* replication (``diststyle all``): the table statistics are refreshed after
  each write so the planner broadcasts the table in joins while it is under
  the broadcast threshold, and shuffles it beyond.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.constraints import guard_spec
from encore.schema import TableSpec
from encore.session import shared_dir

# Ends the name of a table that is about to replace another.
NEXT = "__next"


class Warehouse:
    """Staging and star tables of one database, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"encore_{uuid.uuid4().hex[:10]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # A catalog that lasts keeps the database's first folder.  One that ends with the session
        # may leave tables behind, so a new database never takes up an old folder.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{self.root}/{uuid.uuid4().hex}'")

    @classmethod
    def lasting(cls, spark: SparkSession, database: str) -> Warehouse:
        """The warehouse of a named database, the same one on every call."""
        return cls(spark, f"{shared_dir(spark)}/{database}", database)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def drop(self, spec: TableSpec) -> None:
        """``DROP TABLE IF EXISTS``; the catalog frees the table's data."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def create(self, spec: TableSpec) -> None:
        """``CREATE TABLE IF NOT EXISTS`` with the spec's columns and layout."""
        if self.exists(spec.name):
            return
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY (`{spec.bucket_by}`)"
            if spec.sort_by:
                layout += f" SORTED BY (`{spec.sort_by}`)"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE {self.name(spec.name)} ({spec.ddl()}) "
                       f"USING parquet{layout}")

    def reset(self, specs: list[TableSpec]) -> None:
        """Drop every table (the fact first), then create them empty (the fact last)."""
        for spec in reversed(specs):
            self.drop(spec)
        for spec in specs:
            self.create(spec)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def max_id(self, spec: TableSpec) -> int:
        """Largest stored generated id, or -1 for an empty table."""
        row = self.table(spec.name).agg(F.max(spec.generated_id)).first()
        return -1 if row[0] is None else int(row[0])

    def append(self, spec: TableSpec, rows: DataFrame, check_widths: bool = False) -> None:
        """``INSERT INTO t (cols) SELECT ...``: append by position, guards in the write.

        NOT NULL (and optionally width) guards run inside the write tasks, so a
        violation fails the job before the commit and the table keeps its rows.
        Unbucketed tables with a sort key are range-partitioned and sorted on
        it.  Bucketed tables are rebalanced on the bucket key: rows of a bucket
        meet in few tasks (few files per bucket), and adaptive execution splits
        a bucket that holds a large share of the rows, such as a hit song's,
        over several tasks instead of one.
        """
        out = guard_spec(rows.select(*spec.column_names), spec, check_widths)
        if spec.bucket_by:
            out = out.hint("rebalance", spec.bucket_by)
            if spec.sort_by:
                out = out.sortWithinPartitions(spec.sort_by)
        elif spec.sort_by:
            out = out.repartitionByRange(spec.sort_by).sortWithinPartitions(spec.sort_by)
        out.write.insertInto(self.name(spec.name))
        if spec.replicated or spec.sort_by:
            self.analyze(spec.name, columns=False)

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Let ``rows``, which may be read from the table itself, take the place of its rows.

        They are written to a new table first, which then gets the name of the old one.
        """
        successor = replace(spec, name=spec.name + NEXT)
        self.drop(successor)
        self.create(successor)
        self.append(successor, rows)
        self.drop(spec)
        self.finish_replacement(spec)

    def finish_replacement(self, spec: TableSpec) -> None:
        """Finish a replacement that was stopped after the old table was dropped; undo any other."""
        successor = replace(spec, name=spec.name + NEXT)
        if self.exists(successor.name) and not self.exists(spec.name):
            self.spark.sql(f"ALTER TABLE {self.name(successor.name)} RENAME TO {self.name(spec.name)}")
        self.drop(successor)

    def analyze(self, table: str, columns: bool = True) -> None:
        """Refresh stored table (and column) statistics, as ``STATUPDATE ON`` does."""
        suffix = " FOR ALL COLUMNS" if columns else ""
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS{suffix}")

    def size_in_bytes(self, table: str) -> int | None:
        """Stored size statistic of a table, if known."""
        stats = self._described(table, "Statistics")
        return int(stats.split(" bytes")[0].replace(",", "")) if stats else None

    def _described(self, table: str, item: str) -> str | None:
        """One item of the catalog's description of a table."""
        row = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}") \
            .where(F.col("col_name") == item).select("data_type").first()
        return row[0] if row else None

    def row_counts(self, specs: list[TableSpec]) -> DataFrame:
        """``table_name, row_count`` for each table, as they are now."""
        frames = [self.table(s.name).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(s.name).alias("table_name"), "row_count") for s in specs]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        shared_dir(self.spark)
        return out.checkpoint(eager=True)


def join_replicated(fact: DataFrame, dim: DataFrame, on: str | list[str], dim_bytes: int | None,
                    threshold: int | None = None, how: str = "inner") -> DataFrame:
    """Join a replicated dimension: broadcast it when its known size is under the threshold.

    Beyond the threshold (or when the size is unknown) the planner's own
    choice applies, which is a shuffle join unless runtime sizes say otherwise.
    """
    limit = threshold if threshold is not None else _broadcast_threshold(fact.sparkSession)
    if dim_bytes is not None and 0 <= dim_bytes <= limit:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def _broadcast_threshold(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (values such as ``10MB`` allowed)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b").strip()
    if value.lstrip("-").isdigit():
        return int(value)
    utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    return int(utils.byteStringAsBytes(value))
