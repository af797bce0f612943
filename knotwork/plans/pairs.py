"""Pair generation within groups, for jobs that output the pairs themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.joins import skew_join
from knotwork.plans.partitions import task_count


def tiled_pairs(
    members: DataFrame, group_column: str, member_column: str, tile_side: int = 500
) -> DataFrame:
    """Return each group's member pairs with `first` < `second`. Input rows must be distinct.

    Large groups are hashed into slices of about `tile_side` members, and each pair of slices (a
    tile) gets its own join key. This spreads a group's pairs over many tasks in bounded-size tiles.
    """
    slice_counts = (
        members.groupBy(group_column)
        .count()
        .filter("count > 1")
        .select(group_column, F.ceil(F.col("count") / tile_side).alias("slices"))
    )
    sliced = skew_join(members, slice_counts, group_column).withColumn(
        "slice", F.pmod(F.xxhash64(member_column), "slices")
    )
    left_tiles = sliced.selectExpr(
        group_column,
        f"{member_column} AS a",
        "slice AS tile_row",
        "explode(sequence(slice, slices - 1)) AS tile_col",
    )
    right_tiles = sliced.selectExpr(
        group_column,
        f"{member_column} AS b",
        "explode(sequence(0L, slice)) AS tile_row",
        "slice AS tile_col",
    )
    tile_keys = [group_column, "tile_row", "tile_col"]
    # A fixed partition count stops Spark from coalescing tiles with small input but large output.
    num_partitions = task_count(members.sparkSession)
    return (
        left_tiles.repartition(num_partitions, *tile_keys)
        .join(right_tiles.repartition(num_partitions, *tile_keys), tile_keys)
        .filter("tile_row < tile_col OR a < b")
        .selectExpr(group_column, "least(a, b) AS first", "greatest(a, b) AS second")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_side: int = 500
) -> DataFrame:
    """Build a salted inner equi-join for keys that may be skewed on both sides.

    On each side, a key's rows are hashed into slices of about `tile_side` rows, and each pair of
    slices gets its own join key. AQE would not split these keys, because only the output is large.
    Both sides are read twice, so pass stored or staged tables.
    """

    def count_slices(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*on).agg(F.ceil(F.count("*") / tile_side).alias(f"{axis}s"))

    grid_sizes = count_slices(left, "_row").join(
        count_slices(right, "_column"), list(on)
    )
    tile_keys = [*on, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        return (
            skew_join(df, grid_sizes, on)
            .select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), f"{salt_axis}s").alias(salt_axis),
                F.expr(
                    f"explode(sequence(0L, {replicate_axis}s - 1)) AS {replicate_axis}"
                ),
            )
            .repartition(task_count(df.sparkSession), *tile_keys)
        )

    left_tiles = assign_tiles(left, "_row", "_column")
    right_tiles = assign_tiles(right, "_column", "_row")
    return left_tiles.join(right_tiles, tile_keys).drop("_row", "_column")
