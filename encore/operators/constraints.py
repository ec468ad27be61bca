"""Declared constraints: guards that fail a write, and audits that only report.

Parquet tables accept ``NOT NULL`` in DDL and then ignore it, and have no
primary or foreign keys.  Guards are therefore column expressions placed in the
plan that produces the rows: ``raise_error`` fires inside the task that meets a
bad value, so a failing write stops before its commit and the table keeps its
earlier rows.  Audits are ordinary aggregations and anti-joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import utf8_bytes
from encore.schema import TableSpec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: str | Column, to: str, label: str) -> Column:
    """Cast that fails the job when a non-NULL value does not convert or fit.

    Independent of ``spark.sql.ansi.enabled``: the value is converted with
    ``try_cast`` and a NULL result from a non-NULL input raises.
    """
    x = _col(c)
    converted = x.try_cast(to)
    message = F.concat(F.lit(f"{label}: value does not fit {to}: "), x.cast("string"))
    return F.when(x.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)


def not_null_guard(c: str | Column, table: str, column: str) -> Column:
    """The column's value, or a job failure naming the table when it is NULL."""
    x = _col(c)
    message = F.lit(f"NOT NULL violated: {table}.{column} is NULL")
    return F.when(x.isNull(), F.raise_error(message)).otherwise(x)


def guard_not_null(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Wrap each listed column of ``df`` in :func:`not_null_guard`."""
    required = set(columns)
    return df.select(*[
        not_null_guard(c, table, c).alias(c) if c in required else F.col(c) for c in df.columns])


def width_guard(c: str | Column, width: int, table: str, column: str) -> Column:
    """The value, or a job failure when it is longer than ``width`` UTF-8 bytes."""
    x = _col(c)
    message = F.lit(f"width violated: {table}.{column} exceeds {width} bytes")
    return F.when(utf8_bytes(x) > width, F.raise_error(message)).otherwise(x)


def guard_spec(df: DataFrame, spec: TableSpec, check_widths: bool = False) -> DataFrame:
    """Apply the NOT NULL guards (and optionally width guards) of ``spec``."""
    out = []
    for c in df.columns:
        x = F.col(c)
        if check_widths and c in spec.string_columns():
            x = width_guard(x, spec.width_of(c), spec.name, c)
        if c in spec.required:
            x = not_null_guard(x, spec.name, c)
        out.append(x.alias(c))
    return df.select(*out)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``table_name``, ``column_name``, ``null_rows``.

    A single aggregation pass over ``df`` (map-side partial counts), then an
    unpivot of the one result row.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_rows"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows")


def width_counts(df: DataFrame, table: str, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """One row per string column: ``table_name``, ``column_name``, ``width``, ``violations``."""
    agg = df.agg(*[F.count_if(utf8_bytes(c) > w).alias(f"c{i}")
                   for i, (c, w) in enumerate(widths)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(w).cast("int").alias("width"),
                 F.col(f"c{i}").alias("violations"))
        for i, (c, w) in enumerate(widths)])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.width",
                          "s.violations")


def primary_key_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated values of a declared key; nothing is rejected.

    ``repeated_keys`` counts distinct non-NULL values on more than one row,
    ``rows_with_repeated_keys`` the rows holding them, ``null_keys`` NULL keys.
    The per-key counts are one partial-aggregated shuffle on the key.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("rows_with_repeated_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")


def foreign_key_report(fact: DataFrame, column: str, dim: DataFrame, ref_table: str,
                       ref_column: str) -> DataFrame:
    """Fact rows whose non-NULL ``column`` finds no ``ref_column`` value in ``dim``.

    The fact is first reduced to one row per distinct value with its row
    count (partial aggregation before the shuffle), so the anti-join moves one
    row per value, not one per fact row.
    """
    values = (fact.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    refs = dim.select(F.col(ref_column).alias(column)).distinct()
    orphans = values.join(refs, column, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(F.lit(column).alias("fk_column"), F.lit(ref_table).alias("ref_table"),
             "orphan_rows", "orphan_values")
