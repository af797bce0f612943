"""Strict parsing of a column of raw CSV lines.

Spark's CSV parser silently repairs stray quotes. These expressions detect such malformed lines
so that they can be quarantined. All quantifiers are possessive, so a line of any length is
parsed in one pass without deep recursion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from knotwork.functions.values import empty_to_null

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",]*+)'


def is_well_formed(line: Column) -> Column:
    """Check that each field has no double quotes or is fully quoted with inner quotes doubled."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def field_count(line: Column) -> Column:
    """Count the fields in a well-formed line, including trailing empty fields."""
    return F.length(F.regexp_replace(line, r'"[^"]*+"|[^",]++', "")) + 1


def field(line: Column, position: int) -> Column:
    """Extract and unquote a well-formed line's field at 1-based `position`; null if empty or absent."""
    pattern = rf'\A(?:{_FIELD},){{{position - 1}}}"?+((?<="){_QUOTED_TEXT}|[^",]*+)'
    return empty_to_null(
        F.replace(F.regexp_extract(line, pattern, 1), F.lit('""'), F.lit('"'))
    )


def integer_field(line: Column, position: int) -> Column:
    """Parse a field as a bigint (optional minus, ASCII digits); null if invalid or out of range."""
    pattern = rf'\A(?:{_FIELD},){{{position - 1}}}("?+)(-?[0-9]++)\1(?:,|\z)'
    return F.regexp_extract(line, pattern, 2).try_cast("bigint")
