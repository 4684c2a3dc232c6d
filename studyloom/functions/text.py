"""Text column expressions.

*Squish* means: trim, then collapse every run of white space to one space.
White space is the full Unicode set that Python's ``str.split()`` splits on,
which is wider than Java's ``\\s``: it includes the information separators
U+001C..U+001F, the no-break spaces and the typographic spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white-space code points (Python str.isspace() == True), as a Java
# regex character class: tab, LF, VT, FF, CR, U+001C..U+001F, space, NEL,
# NBSP, Ogham space, U+2000..U+200A, line and paragraph separators, narrow
# NBSP, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def squish(col: Column | str) -> Column:
    """Trim and collapse white-space runs to one space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def squish_or_empty(col: Column | str) -> Column:
    """Squish, with null turned into the empty string."""
    return F.coalesce(squish(col), F.lit(""))


def word_count(squished: Column) -> Column:
    """Number of space-separated words of an already squished text (0 if empty)."""
    return F.when(squished == "", F.lit(0)).otherwise(F.size(F.split(squished, " ")))


def normalise_token(col: Column | str) -> Column:
    """Trim (all white space) and lower-case, for enum-like fields."""
    return F.lower(utrim(col))


def capitalise_first(col: Column) -> Column:
    """Upper-case the first character and keep the rest as is."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))
