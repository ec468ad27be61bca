"""Credentials in documents, with weak parts reported only next to their counterparts.

Passwords in assignments, cloud access keys and long hex strings are reported wherever they
stand.  A login name, a bare 40-character key or the address of an endpoint says little by
itself.  It is reported when a part that completes it lies within ``SCOPE`` characters: an
identifier or an endpoint next to a key, a secret next to a login name or an endpoint.  Parts are linked with
an interval join on blocks of ``SCOPE`` characters.

Everything runs as Spark SQL expressions.  A text is searched where it is read and never
shuffled; only documents with weak parts send short rows to the join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir
from encore.sources.tables import read_table


class Part(NamedTuple):
    """A kind of credential part: its pattern, and the group that needs a least length."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 0


STRONG = [
    Part("assign", "secret",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
         r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18),
    Part("hex", "none", r"[0-9a-f]{16,}"),
]
WEAK = [
    Part("login", "identifier",
         r"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    # Forty hex digits are a commit or a checksum, not a key.
    Part("key", "secret",
         r"(?<![A-Za-z0-9+/=])(?![0-9a-f]{40}|[0-9A-F]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Part("endpoint", "endpoint", r"""\b(?i:https?|jdbc:[a-z]+|s3|postgres(?:ql)?|mongodb|redis)://[^\s"'<>]+"""),
]
# The roles that complete a weak part of each role.
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}
SCOPE = 400


def _running_ends(steps: Column) -> Column:
    """``steps`` with ``end`` summed up to each step.

    Each turn adds the sum that stands 1, 2, 4, ... places before, so the work grows with
    n log n for n steps.  Appending to an array step by step would copy it every time.
    """
    turns = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(steps))).cast("int")),
                        lambda turn: F.pow(F.lit(2), turn).cast("int"))

    def add(done: Column, back: Column) -> Column:
        return F.transform(done, lambda step, at: F.struct(
            (step["end"] + F.coalesce(F.get(done, at - back)["end"], F.lit(0))).alias("end"),
            step["size"].alias("size"), step["checked"].alias("checked")))

    return F.aggregate(turns, steps, add)


def spans_of(text: Column, part: Part, rank: int) -> Column:
    """Array of structs ``start, rank, kind, end`` of a part's matches, in code points.

    ``split`` gives the text between the matches, and the running length of both the offsets.
    """
    pattern = F.lit(part.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(part.group)) if part.group else matches
    steps = F.transform(
        F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), matches.alias("match"),
                     checked.alias("checked")),
        lambda step: F.struct(
            (F.char_length(step["gap"]) + F.coalesce(F.char_length(step["match"]), F.lit(0))).alias("end"),
            F.char_length(step["match"]).alias("size"), F.char_length(step["checked"]).alias("checked")))
    # Wrapped in an array, the steps are computed once and then named by the lambda.
    ends = F.transform(F.array(steps), _running_ends)[0]
    found = F.transform(
        F.filter(ends, lambda step: step["checked"] >= part.least),
        lambda step: F.struct((step["end"] - step["size"]).alias("start"), F.lit(rank).alias("rank"),
                              F.lit(part.kind).alias("kind"), step["end"].alias("end")))
    span = "array<struct<start: int, rank: int, kind: string, end: int>>"
    return F.when(text.rlike(part.pattern), found.cast(span)).otherwise(F.array().cast(span))


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id>, strong, linked``.

    Both are arrays of structs ``start, rank, kind, end`` in order of the text: the parts that
    are reported anywhere, and the weak ones with their counterpart in scope.  Offsets count
    code points from 0, ``end`` exclusive.  Null and empty texts have no spans.  Rows with
    equal ids are told apart by their text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = [*STRONG, *WEAK]
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                        *(spans_of(text, part, rank).alias(part.kind)
                          for rank, part in enumerate(parts))).checkpoint()
    strong = F.array_sort(F.concat(*(part.kind for part in STRONG)))
    role = F.create_map(*(F.lit(value) for part in parts for value in (part.kind, part.role)))
    completed_by = F.create_map(*(column for own, others in COMPLETED_BY.items()
                                  for column in (F.lit(own), F.array(*map(F.lit, others)))))
    rows = (found.where(F.size(F.concat(*(part.kind for part in WEAK))) > 0)
            .select("id", "text_hash",
                    F.explode(F.concat(*(part.kind for part in parts))).alias("span"))
            .distinct())
    weak = (rows.where(F.col("span.kind").isin([part.kind for part in WEAK]))
            .select("id", "text_hash", "span",
                    F.explode(completed_by[role[F.col("span.kind")]]).alias("role"))
            .select("id", "text_hash", "span", "role",
                    F.explode(F.sequence(
                        F.floor((F.col("span.start") - scope) / scope),
                        F.floor((F.col("span.end") + scope) / scope))).alias("block")))
    others = rows.select(F.col("id").alias("other_id"), F.col("text_hash").alias("other_hash"),
                         F.col("span").alias("other"), role[F.col("span.kind")].alias("other_role"),
                         F.explode(F.sequence(
                             F.floor(F.col("span.start") / scope),
                             F.floor(F.col("span.end") / scope))).alias("other_block"))
    in_scope = ((F.col("other.start") <= F.col("span.end") + scope)
                & (F.col("other.end") >= F.col("span.start") - scope))
    linked = (weak.join(others, F.col("id").eqNullSafe(F.col("other_id"))
                        & (F.col("text_hash") == F.col("other_hash"))
                        & (F.col("block") == F.col("other_block"))
                        & (F.col("role") == F.col("other_role")) & in_scope, "left_semi")
              .groupBy(F.col("id").alias("linked_id"), F.col("text_hash").alias("linked_hash"))
              .agg(F.array_sort(F.collect_set("span")).alias("linked")))
    return (found.join(linked, F.col("id").eqNullSafe(F.col("linked_id"))
                       & (F.col("text_hash") == F.col("linked_hash")), "left")
            .select(F.col("id").alias(id_col), strong.alias("strong"),
                    F.coalesce("linked", F.array().cast(found.schema["key"].dataType)).alias("linked")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: counts by kind, and where they stand."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.array_remove(F.transform("strong", lambda span: span["kind"] == part.kind),
                                    False)).cast("long").alias(f"n_{part.kind}")
              for part in STRONG]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strong", "linked"))).alias("spans"))
