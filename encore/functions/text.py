"""Text rules shared by the jobs: white space, name normalisation, UTF-8 repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions.  (?U) makes \s match Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"

# Character that replaces each invalid UTF-8 sequence in repaired input.
REPLACEMENT_MARK = "^"
_UFFFD = "�"
_UFFFD_JSON_ESCAPE = "\\ufffd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends (tabs and Unicode spaces included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


_BLANK = r"(?U)^\s*$"


def is_blank(c: str | Column) -> Column:
    """True for an empty or all-white-space string (anchored, so it stops at the first
    other character)."""
    return _col(c).rlike(_BLANK)


def blank_to_null(c: str | Column) -> Column:
    """``NULL`` for an empty string, the value otherwise."""
    x = _col(c)
    return F.when(x == F.lit(""), F.lit(None).cast("string")).otherwise(x)


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case (Unicode)."""
    return F.lower(F.regexp_replace(strip_space(c), _INNER_SPACE, " "))


def utf8_bytes(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def repair_utf8_json(raw: str | Column) -> Column:
    """Replace each invalid UTF-8 sequence of JSON text with ``^``.

    A real U+FFFD already in the text must survive, so it is first written as
    its JSON escape (which the JSON parser turns back into U+FFFD inside a
    string); ``make_valid_utf8`` then marks each invalid sequence with U+FFFD,
    and those marks become ``^``.
    """
    text = _col(raw).cast("string")
    escaped = F.replace(text, F.lit(_UFFFD), F.lit(_UFFFD_JSON_ESCAPE))
    return F.replace(F.make_valid_utf8(escaped), F.lit(_UFFFD), F.lit(REPLACEMENT_MARK))
