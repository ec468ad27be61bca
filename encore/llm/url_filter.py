"""Accepting and rejecting pages by their URL.

Host rules come first; the longest rule that fits decides.  All other URLs are judged by
a weighted vocabulary.  An Aho-Corasick automaton finds all its terms in one pass over the
URL, and a term counts only where it stands alone between characters that are no ASCII letters
or digits.  One strict term rejects a URL, and so do ``SOFT_HITS`` different soft terms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.words import text_bytes
from encore.session import ship_with_udfs
from encore.sources.tables import read_table

# Verdict, host and start of the path.
HOST_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
STRICT_TERMS = ["adult", "casino", "escorts", "hardcore", "malware", "phishing", "porn", "spam",
                "warez", "xxx"]
SOFT_TERMS = ["bet", "bets", "bonus", "cheap", "crack", "dating", "free", "jackpot", "keygen",
              "loan", "nude", "pills", "poker", "sex", "sexy", "slots", "torrent", "win"]
SOFT_HITS = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both are empty for a null or a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.coalesce(F.regexp_extract(url, parts, 1), F.lit("")), UPPER, LOWER),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null.

    A rule fits its host and every subdomain where the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(*[
        F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
               F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule_host, rule_path in longest_first])


def vocabulary_hits(strict: Sequence[str], soft: Sequence[str]) -> Callable[[str], Column]:
    """A column function giving the different strict and soft terms in a URL.

    The terms are lower-case ASCII; letters A-Z of the URL may be in either case.
    """
    terms = ahocorasick.Automaton()
    for kind, group in (("soft", soft), ("strict", strict)):
        for term in group:
            terms.add_word(term, (kind, term))
    terms.make_automaton()

    @arrow_udf("struct<strict: array<string>, soft: array<string>>")
    def hits(urls: pa.Array) -> pa.Array:
        rows = []
        for url in text_bytes(urls):
            # One character a byte; a term can only match ASCII ones.
            url = f" {url.lower().decode('latin-1')} "
            ascii_word = [char.isascii() and char.isalnum() for char in url]
            found = {hit for end, hit in terms.iter(url)
                     if not ascii_word[end + 1] and not ascii_word[end - len(hit[1])]}
            rows.append({kind: sorted(term for own, term in found if own == kind)
                         for kind in ("strict", "soft")})
        kind = pa.struct([("strict", pa.list_(pa.string())), ("soft", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return hits


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_hits: int = SOFT_HITS, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``<id>, host, path, rule, verdict, strict, soft``.

    ``verdict`` is ``allow`` or ``block``, ``rule`` the host rule behind it or null, and the last
    two columns list the terms found.  A null URL has no host, path or terms and is allowed.
    """
    hits = vocabulary_hits(strict, soft)
    parsed = pages.select(F.col(id_col), *(part.alias(name) for name, part in
                                           zip(("host", "path"), host_and_path(F.col(url_col)))),
                          hits(url_col).alias("hits"))
    judged = parsed.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    rejected = (F.size("hits.strict") > 0) | (F.size("hits.soft") >= soft_hits)
    return judged.select(
        id_col, "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        "hits.strict", "hits.soft")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL verdict, with the rule or the terms behind it."""
    return judge_urls(read_table(spark, data_dir, "pages"))


ship_with_udfs(__name__)
