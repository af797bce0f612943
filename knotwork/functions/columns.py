"""Helpers for referencing, ordering and combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def ascending(*names: str) -> list[Column]:
    """Return the library's standard sort order: ascending, strings by code point, nulls last."""
    return [column(name).asc_nulls_last() for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_label(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    result = F.when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(otherwise)
