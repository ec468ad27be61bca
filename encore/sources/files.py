"""File sources: every file under a prefix, nested folders included.

Object-store prefixes hold log files of JSON lines and catalog files of one or
more JSON objects.  Both readers list recursively (without it, files in nested
folders would silently read as zero rows) and split large inputs across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_prefix(spark: SparkSession, prefix: str, with_line_numbers: bool = True) -> DataFrame:
    """Lines of every text file under ``prefix`` as ``log_file, line_no, line``.

    The object key is the path relative to ``prefix``.  Line numbers come from
    reading each file whole (log files are bounded in size by the shipper), so
    they are exact; ``with_line_numbers=False`` reads line by line instead and
    lets Spark split big files.
    """
    base = prefix.rstrip("/")
    reader = spark.read.option("recursiveFileLookup", "true")
    if not with_line_numbers:
        df = reader.text(base)
        return df.select(_relative_key(F.col("_metadata.file_path"), base).alias("log_file"),
                         F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    whole = reader.text(base, wholetext=True).select(
        _relative_key(F.col("_metadata.file_path"), base).alias("log_file"),
        F.split(F.col("value"), r"\r?\n").alias("lines"))
    exploded = whole.select("log_file", F.size("lines").alias("n"),
                            F.posexplode("lines").alias("pos", "line"))
    # A file ending in a newline yields one empty last element; drop it.
    trailing = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return exploded.where(~trailing).select(
        "log_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_file_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """Raw bytes of every file under ``prefix`` as ``path, body``."""
    base = prefix.rstrip("/")
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    return df.select(_relative_key(F.col("path"), base).alias("path"),
                     F.col("content").alias("body"))


def _relative_key(path, base: str):
    """Object key of ``path`` below ``base``."""
    tail = F.regexp_extract(path, r"^.*?" + _regex_literal(base.split(":", 1)[-1].lstrip("/"))
                            + r"/(.*)$", 1)
    return F.when(tail == "", path).otherwise(tail)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)
