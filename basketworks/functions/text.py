"""Text expressions.

Names are matched ignoring case but with accents kept exact: the match key of a
name is its lower-cased text, and a group of spellings is shown by its smallest
spelling in binary (code point) order. Every join, group and distinct on a name
goes through :func:`ci_key` so the layers agree on which rows belong together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes treat \s as ASCII unless UNICODE_CHARACTER_CLASS is on.
UNICODE_SPACE = r"(?U)\s"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_key(c: str | Column) -> Column:
    """Case-insensitive match key: lower-cased, accents and spacing exact."""
    return F.lower(col(c))


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces from both ends (tabs and no-break spaces stay)."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """True for text that is empty after trimming spaces; null for null."""
    return F.trim(col(c)) == F.lit("")


def strip_unicode_space(c: str | Column) -> Column:
    """Remove any Unicode white space from both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def spacing_insensitive_key(c: str | Column) -> Column:
    """Lower-cased name with every run of Unicode white space made one space, trimmed."""
    return F.lower(F.trim(F.regexp_replace(col(c), r"(?U)\s+", " ")))


def first_words(c: str | Column, words: int = 3) -> Column:
    """Short label: tab, LF and CR become spaces, ends trimmed, space runs collapsed,
    then the first ``words`` space-separated words. Other white space is kept."""
    cleaned = F.regexp_replace(F.trim(F.regexp_replace(col(c), "[\t\n\r]", " ")), " +", " ")
    return F.substring_index(cleaned, " ", words)


def is_active_status(c: str | Column) -> Column:
    """An order is active when its trimmed status is longer than three characters.

    This separates 'Hủy' (cancelled) from 'Không hủy' (kept); a null status is inactive.
    """
    return F.coalesce(F.length(F.trim(col(c))) > 3, F.lit(False))


def literal_alternation(values: list[str], flags: str = "") -> str:
    """A Java regex matching any of ``values`` literally."""
    body = "|".join(r"\Q" + v + r"\E" for v in values)
    return f"{flags}(?:{body})"
