"""Rank and number rows without shuffling an entire group or table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.columns import ascending
from knotwork.plans.joins import skew_join
from knotwork.plans.staging import staged

# The largest k that Spark applies before the shuffle (its window group limit threshold).
MAX_TOP_K = 1000

# When k exceeds _LARGE_K, each group's map output is first reduced across _MERGE_TASKS tasks.
_LARGE_K = 100
_MERGE_TASKS = 256

# Low bits of monotonically_increasing_id() that hold the row index; the rest hold the partition id.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_column`.

    Each map task keeps only its local top `k` rows per group, so skewed groups shuffle little data.
    For a large `k` this still adds up across many tasks, so rows are merged in two stages.
    Above `MAX_TOP_K`, a distributed sort is used instead.
    """
    if k > MAX_TOP_K:
        top_rows = number_within(df, group_by, order_by, rank_column).filter(
            F.col(rank_column) <= k
        )
        return top_rows.withColumn(rank_column, F.col(rank_column).cast("int"))

    def limit_per_group(rows: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)

    if k > _LARGE_K:
        merged = limit_per_group(
            df.withColumn("_merger", F.spark_partition_id() % _MERGE_TASKS),
            *group_by,
            "_merger",
        )
        df = merged.drop("_merger", rank_column)
    return limit_per_group(df, *group_by)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_by, order_by, 1, "_rank").drop("_rank")


def sort_in_ranges(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort `df`, allowing ties in `order_by` to span multiple partitions.

    Ties are broken by source partition id, which unlike a random salt is stable across task
    retries. Spark reads `df` twice, first to sample the range bounds, so stage any input that is
    expensive to compute.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_column: str, start: int = 1
) -> DataFrame:
    """Add a bigint `output_column` of consecutive row numbers from `start`, sorted by `order_by`.

    Rows are numbered within each range partition, then offset by the sizes of preceding partitions.
    """
    ranges, range_offset = _sorted_ranges(df, order_by, F.lit(1))
    local_index = F.col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return ranges.withColumn(output_column, start + range_offset + local_index).drop(
        "_slot", "_range"
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], weight: str, output_column: str
) -> DataFrame:
    """Add a bigint `output_column` that sums the integer column `weight` over all preceding rows."""
    ranges, range_offset = _sorted_ranges(df, order_by, F.col(weight))
    range_window = Window.partitionBy("_range").orderBy("_slot")
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    local_sum = F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))
    return ranges.withColumn(output_column, range_offset + local_sum).drop(
        "_slot", "_range"
    )


def number_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    output_column: str,
) -> DataFrame:
    """Add a 1-based bigint row number within groups of any size. Null keys form their own group."""
    numbered = number_rows(df, [*ascending(*group_by), *order_by], output_column)
    numbered = numbered.withColumn("_group", F.struct(*group_by))
    group_starts = numbered.groupBy("_group").agg(F.min(output_column).alias("_start"))
    return (
        skew_join(numbered, group_starts, "_group", "left")
        .withColumn(output_column, F.col(output_column) - F.col("_start") + 1)
        .drop("_group", "_start")
    )


def _sorted_ranges(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> tuple[DataFrame, Column]:
    """Return sorted rows with `_range` and `_slot`, and the total weight of preceding ranges.

    The ranges are staged first, because their sampled bounds could change on recomputation.
    """
    sorted_df = sort_in_ranges(df, order_by).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    ranges = staged(sorted_df).withColumn("_range", F.shiftright("_slot", _ROW_BITS))
    # Collects only one row per shuffle partition, regardless of table size.
    weights = dict(ranges.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(index) or 0 for index in range(max(weights, default=0))
    )
    offsets = ", ".join(f"{value}L" for value in accumulate(ordered_weights, initial=0))
    return ranges, F.expr(f"array({offsets})[int(_range)]")
