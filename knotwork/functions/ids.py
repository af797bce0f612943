"""Parsing of user-supplied node ids. Invalid ids become null instead of raising an error."""

import re
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_RANGE = range(-(2**63), 2**63)


def parse_node_ref(text: Column) -> Column:
    """Parse `text` as a node id: ASCII digits only, leading zeros allowed, within bigint range."""
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))


def read_node_ref(ref: int | str | None) -> int | None:
    """Parse a Python value like `parse_node_ref`. In-range integers pass through, even if negative."""
    if isinstance(ref, str):
        match = re.fullmatch(r"0*([0-9]{1,19})", ref)
        ref = int(match[1]) if match else None
    return int(ref) if isinstance(ref, Integral) and int(ref) in _BIGINT_RANGE else None
