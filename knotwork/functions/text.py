"""Name normalization and fuzzy search expressions.

Fuzzy search is a case-insensitive substring match. In the search term, `%` matches any sequence
of characters and `_` matches exactly one. All other characters, including backslash, are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Lowercase a name and collapse and trim whitespace, preserving accents and punctuation."""
    # The pattern skips single spaces, so most names need no replacement.
    return F.trim(F.regexp_replace(F.lower(name), r"\s(?:\s++|(?<! ))", " "))


def country_list(codes: Column | str) -> Column:
    """Split a `;`-delimited list into trimmed, uppercase codes, dropping empty entries."""
    return F.array_remove(F.split(F.upper(F.trim(codes)), " *; *"), "")


def searchable_text(value: Column) -> Column:
    """Convert a value to a lowercase string for fuzzy matching."""
    return F.lower(value.cast("string"))


def fuzzy_regex(search_term: Column) -> Column:
    """Build the regex that matches a search term against `searchable_text`.

    Each `%`-delimited segment is an atomic group that commits to its earliest match, so a term
    with many wildcards cannot cause catastrophic backtracking.
    """
    escaped = F.regexp_replace(F.lower(search_term), r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    segments = F.regexp_replace(F.translate(escaped, "_", "."), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))


def fuzzy_pattern(search_term: Column) -> Column:
    """Build a `fuzzy_match` pattern: the term's longest literal segment and, if needed, a regex."""
    segments = F.split(F.lower(search_term), "[%_]")
    longest = F.array_max(
        F.transform(segments, lambda x: F.struct(F.length(x), x.alias("run")))
    )
    regex = F.when(search_term.rlike("[%_]"), fuzzy_regex(search_term))
    return F.struct(longest["run"].alias("literal"), regex.alias("regex"))


def fuzzy_match(text: Column, pattern: Column) -> Column:
    """Check whether `searchable_text` matches a `fuzzy_pattern` that may vary by row.

    A non-constant regex is recompiled for each row, so it is evaluated only when the substring
    check is inconclusive.
    """
    regex = pattern["regex"]
    return F.contains(text, pattern["literal"]) & (
        regex.isNull() | F.rlike(text, regex)
    )
