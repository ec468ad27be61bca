"""Whole texts as bytes and words inside Arrow batches.

Texts stay UTF-8 bytes: ``bytes.lower`` changes A-Z only, and ``bytes.split`` splits
on exactly space, tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ship_with_udfs

# Lower-cases A-Z and turns every other ASCII byte that is no digit or letter into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = "67108864b"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let a Python worker of this session take at most ``size`` of whole texts at a time.

    A bound that the session has set itself stays.  Results do not depend on it.
    """
    if spark.conf.get(BATCH_BYTES) == DEFAULT_BATCH_BYTES:
        spark.conf.set(BATCH_BYTES, size)


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one copied at a time; a null text is empty."""
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def space_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.lower().split()


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``; rows without an id stay.

    Spark broadcasts the ids when they are few and shuffles both sides otherwise.
    """
    return docs.join(dropped.select(F.col(id_col)), id_col, "left_anti").select(docs.columns)


ship_with_udfs(__name__)
