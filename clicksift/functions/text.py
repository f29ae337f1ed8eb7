"""Text helpers: white-space trimming, blank tests and field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The beacon envelope separator is the two characters '^' 'A' (not byte 0x01).
BEACON_SEPARATOR = "^A"
BEACON_SEPARATOR_REGEX = r"\^A"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | c.rlike(r"^\s*$")


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def split_all(c: Column | str, regex: str) -> Column:
    """Split keeping every field, also trailing empty ones."""
    return F.split(col_of(c), regex, -1)


def split_dropping_trailing(c: Column | str, sep_regex: str) -> Column:
    """Split like Java's ``String.split``: trailing empty fields are removed.

    An empty text, or one made only of separators, has no fields at all.
    """
    stripped = F.regexp_replace(col_of(c), rf"(?:{sep_regex})+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep_regex, -1))


def field(arr: Column, index: int) -> Column:
    """1-based field of an array, NULL when the array is shorter."""
    return F.get(arr, index - 1)
