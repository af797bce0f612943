"""Helpers to parse strings into typed values and null out values that responses cannot encode."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from knotwork.functions.columns import column

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted formats for each type. A plain cast would also accept ' 1', '1e3' or '2011-2'.
_TYPE_PATTERNS = (
    (IntegralType, r"-?[0-9]++"),
    (FractionalType, r"-?[0-9]++(\.[0-9]++)?"),
    (DateType, _DAY),
    ((TimestampType, TimestampNTZType), _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"),
)

# Month abbreviations used in the source files.
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse `text` as `data_type`, returning null for invalid input."""
    if isinstance(data_type, StringType):
        return text
    if not isinstance(data_type, AtomicType):
        return F.lit(None).cast(data_type)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_export_date(text: Column) -> Column:
    """Parse a date like 04-NOV-2013, ignoring case; null for other formats and invalid dates."""
    month = F.array_position(F.lit(list(_MONTHS)), F.upper(text.substr(4, 3)))
    iso = F.concat_ws("-", text.substr(8, 4), month.cast("string"), text.substr(1, 2))
    return F.when(
        text.rlike(r"\A[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"), iso.try_cast("date")
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every float and double column."""
    return _nullify_floats(df, F.isnan)


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return _nullify_floats(
        df, lambda value: F.isnan(value) | (F.abs(value) == float("inf"))
    )


def _nullify_floats(
    df: DataFrame, should_nullify: Callable[[Column], Column]
) -> DataFrame:
    float_cols = {
        name: column(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    cleaned_cols = {
        name: F.when(~should_nullify(value), value)
        for name, value in float_cols.items()
    }
    return df.withColumns(cleaned_cols) if cleaned_cols else df
