"""Text rules as Column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: every character with the Unicode White_Space property (Java's
# \s under UNICODE_CHARACTER_CLASS) plus the separators U+001C..U+001F, which
# Python's str.split and str.strip also treat as white space.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"
WS_EDGES = r"(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$"
NON_WS = r"(?U)[^\s\x1c-\x1f]"

# A name's stem: everything before the last '.', provided some character other
# than '.' precedes that dot ('.123' has no extension, 'a.tar.gz' -> 'a.tar').
STEM_PATTERN = r"(?s)^(.*[^.].*)\.[^.]*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), WS_EDGES, "")


def normalize_ws(c: Column | str) -> Column:
    """Collapse each run of white space to one space, then trim.  Null stays
    null; a value of only white space becomes ''."""
    return F.trim(F.regexp_replace(col_of(c), WS_RUN, " "))


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds any character that is not white space."""
    return col_of(c).rlike(NON_WS)


def file_stem(c: Column | str) -> Column:
    """The name without its last extension; a name without one is its stem."""
    c = col_of(c)
    return F.when(c.rlike(STEM_PATTERN), F.regexp_extract(c, STEM_PATTERN, 1)).otherwise(c)


def file_key(c: Column | str) -> Column:
    """Lookup key of a requested file name: stem, lower-cased character by
    character, not trimmed.  ``lower`` alone would write a sigma at the end of a
    word in its final form."""
    return F.lower(F.translate(file_stem(c), "Σ", "σ"))


def last_path_segment(c: Column | str) -> Column:
    """What follows the final '/' of a path."""
    return F.regexp_extract(col_of(c), r"(?s)([^/]*)$", 1)


def json_output_name(c: Column | str) -> Column:
    """'<stem>.json' for a document or record name."""
    return F.concat(file_stem(c), F.lit(".json"))


def reject_output_name(c: Column | str) -> Column:
    """'<stem>_raw.txt', where an extraction's unparseable answer is kept."""
    return F.concat(file_stem(c), F.lit("_raw.txt"))


def nullif_empty(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
