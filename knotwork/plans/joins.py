"""Joins on potentially skewed keys, such as the id of a hub node."""

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.staging import staged

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build an inner, left, semi or anti equi-join whose skewed keys AQE can split.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later
    step reuses the join's partitioning. Grouping by the join key just before or after the join
    silently disables the optimization. Comparing masked keys gives this join its own
    partitioning, so both conditions hold.

    Skewed keys in `left` are always split; those in `right` only for inner joins. No hints are
    added, so Spark broadcasts a side only if it is below the session's broadcast threshold.
    """
    key_aliases = {
        key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    right = right.withColumnsRenamed(key_aliases)
    first_pair, *other_pairs = key_aliases.items()
    # Joins of one table to both endpoints of an edge get the same mask, so its shuffle is reused.
    mask = zlib.crc32(f"{how} {[dtype for _, dtype in right.dtypes]}".encode())
    conditions = [
        _masked_equality(left, right, *first_pair, mask),
        *(f"{a} = {b}" for a, b in other_pairs),
    ]
    joined = left.join(right, F.expr(" AND ".join(conditions)), how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def attach(
    df: DataFrame, lookup_df: DataFrame, *id_columns: str, how: str = "left"
) -> DataFrame:
    """Join `lookup_df`, which has one row per `id`, on each of `id_columns`.

    Added columns are prefixed by the id column: `degree` for `from_id` becomes `from_degree`.
    Prefer a left join even if every id has a match. In an inner join Spark may broadcast a small
    `df` instead of `lookup_df`, leaving a single task to process all the rows of a hub.
    """
    for id_column in id_columns:
        prefix = id_column.removesuffix("_id")
        aliases = [
            id_column if name == "id" else f"{prefix}_{name}"
            for name in lookup_df.columns
        ]
        df = skew_join(df, lookup_df.toDF(*aliases), id_column, how)
    return df


def filter_by_ids(df: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """Keep rows of `df` whose `columns` are all in `ids`, a single column of distinct values."""
    for name in columns:
        df = skew_join(df, ids.toDF(name), name, "left_semi")
    return df


def flag_membership(df: DataFrame, ids: DataFrame, **flags: str) -> DataFrame:
    """Add a boolean per `flag=column` that is true if the value is in the distinct `ids`."""
    for flag, name in flags.items():
        df = skew_join(df, ids.toDF(name).withColumn(flag, F.lit(True)), name, "left")
    return df.withColumns({flag: F.col(flag).isNotNull() for flag in flags})


def null_safe_anti_join(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `incoming` rows with no match in `existing` on `keys`, treating nulls as equal.

    The existing table is first filtered to the incoming keys. If there are few of them, it is only
    scanned, whereas a direct anti join would shuffle the entire table.
    """
    key_struct = F.struct(*keys).alias("_key")
    matched_keys = filter_by_ids(
        existing.select(key_struct), incoming.select(key_struct).distinct(), "_key"
    ).distinct()
    return skew_join(
        incoming.select("*", key_struct), matched_keys, "_key", "left_anti"
    ).drop("_key")


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 * 2**20) -> DataFrame:
    """Add a broadcast hint to `df` if its rows total at most `max_bytes` as JSON.

    Measuring the size scans `df` once, so pass a stored or staged table. Larger ones are shuffled.
    """
    (size,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def stage_ids(ids: DataFrame, max_ids: int = 4_000_000) -> DataFrame:
    """Stage a column of ids, adding a broadcast hint if it holds at most `max_ids` integers.

    Broadcasting is worthwhile well above Spark's threshold when it avoids shuffling full rows.
    """
    staged_ids, ((_, dtype),) = staged(ids), ids.dtypes
    return (
        F.broadcast(staged_ids)
        if dtype in _INTEGER_TYPES and staged_ids.count() <= max_ids
        else staged_ids
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _masked_equality(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, mask: int
) -> str:
    """Build a SQL condition equivalent to `left_key = right_key` with different partitioning."""
    left_type = dict(left.dtypes)[left_key]
    right_type = dict(right.dtypes)[right_key]
    if {left_type, right_type} <= _INTEGER_TYPES:
        # XOR keeps the join key a single integer, so Spark can still use its fast hash table.
        return f"{left_key} ^ {mask}L = {right_key} ^ {mask}L"
    left_expr = (
        left_key if left_type == right_type else f"try_cast({left_key} AS {right_type})"
    )
    return f"{left_key} = {right_key} AND hash({mask}, {left_expr}) = hash({mask}, {right_key})"
