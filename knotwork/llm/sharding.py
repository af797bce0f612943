"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is quantized into equal-frequency cells. Rows are sorted by the Hilbert index of
their cell and split into shards. The curve preserves locality in every dimension, so each file
covers a narrow range of each column.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.functions.columns import all_of, column
from knotwork.llm.documents import pack_row
from knotwork.plans.partitions import run_concurrently
from knotwork.plans.ranking import number_rows, add_exclusive_prefix_sum
from knotwork.plans.staging import scratch_scope
from knotwork.sources.store import read_table, table_path

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_break: Sequence[Column] = (),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot`, the zero-based row number in the shard.

    Shard sizes differ by at most one row, even if most rows fall in one cell: those rows are
    ordered by `tie_break` and span as many shards and tasks as needed. A dimension is a column of
    any orderable type, quantized into 2 ** `bits` cells, with nulls in the lowest cell.

    All rows are preserved, including duplicates. Existing columns with the output names are
    replaced. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "Use a shard and a dimension at least, of 1 to 16 bits and 63 in all"
        )

    def quantize(name: str) -> Column:
        return _find_cell(column(name), _cell_lower_bounds(df, name, 2**bits), bits)

    @F.arrow_udf("long")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

    cells = run_concurrently(df.sparkSession, quantize, dimensions)
    keyed = df.drop(*_SHARD_COLUMNS).select(
        pack_row(),
        curve_index(*cells).alias("curve_index"),
        F.struct(F.lit(0), *tie_break).alias("tie"),
    )
    ranked = number_rows(keyed, [F.col("curve_index"), F.col("tie")], "rank", start=0)
    total = max(ranked.count(), 1)
    return ranked.withColumn(
        "shard", F.expr(f"int(rank * {n_shards} div {total})")
    ).selectExpr(
        "row.*",
        "curve_index",
        "shard",
        f"rank - (shard * {total}L + {n_shards - 1}) div {n_shards} AS slot",
    )


def write_shards(
    sharded: DataFrame, folder: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the output of `assign_hilbert_shards` to a new folder and return the stored table.

    `shards.parquet` is partitioned by shard and written without a shuffle. `manifest.parquet` is
    written last and has one row per file, with `n_rows` and the min (`low`) and max (`high`) of
    every dimension.
    """
    path = table_path(folder, "shards")
    ordered = sharded.sortWithinPartitions("shard", "slot")
    # An empty partitioned write produces no data files, which would lose the schema.
    partition_columns = [] if sharded.isEmpty() else ["shard"]
    ordered.write.parquet(path, partitionBy=partition_columns, compression="zstd")
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    file_name = F.concat_ws(
        "/", F.format_string("shard=%d", "shard"), _file_name(stored)
    )
    stored.groupBy(file_name.alias("file")).agg(
        F.count("*").alias("n_rows"),
        F.struct(*(F.min(column(name)).alias(name) for name in dimensions)).alias(
            "low"
        ),
        F.struct(*(F.max(column(name)).alias(name) for name in dimensions)).alias(
            "high"
        ),
    ).write.parquet(table_path(folder, "manifest"))
    return stored


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read rows within the inclusive (low, high) `ranges`, using the manifest to prune files."""
    path = table_path(folder, "shards")
    overlaps = all_of(
        (F.col("low")[name] <= high) & (F.col("high")[name] >= low)
        for name, (low, high) in ranges.items()
    )
    # Safe to collect: one row per file, and Spark would list the files on the driver anyway.
    matching_files = (
        read_table(spark, folder, "manifest").filter(overlaps).select("file").collect()
    )
    if not matching_files:
        return spark.read.parquet(path).limit(0)
    stored = spark.read.option("basePath", path).parquet(
        *(files.join(path, *f) for f in matching_files)
    )
    return stored.filter(
        all_of(column(name).between(*bounds) for name, bounds in ranges.items())
    )


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one coordinate array per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap)
            axis ^= swap
    # The interleaved bits form the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _cell_lower_bounds(df: DataFrame, name: str, n_cells: int) -> Column:
    """Return an array of the minimum value in or above each cell.

    Lookups past the last occupied cell return null. Values are assigned to cells by their midrank
    among all rows, so low-cardinality columns are spread evenly.
    """
    counts = df.groupBy(column(name).alias("value")).count().filter("value IS NOT NULL")
    with scratch_scope():
        ranked = add_exclusive_prefix_sum(counts, [F.col("value")], "count", "before")
        (total,) = ranked.agg(F.sum("count")).first()
        cell = F.expr(f"(before + count div 2) * {n_cells} div {total or 1}")
        # Safe to collect: at most one row per cell.
        cell_minimums = sorted(ranked.groupBy(cell).agg(F.min("value")).collect())
    lower_bounds = []
    for cell_index, value in cell_minimums:
        lower_bounds += [F.lit(value)] * (cell_index + 1 - len(lower_bounds))
    return F.array(*lower_bounds).cast(
        f"array<{counts.schema['value'].dataType.simpleString()}>"
    )


def _find_cell(value: Column, bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most `value`."""
    return F.aggregate(
        F.lit([2**level for level in reversed(range(bits))]),
        F.lit(0),
        lambda cell, step: F.when(
            F.get(bounds, cell + step) <= value, cell + step
        ).otherwise(cell),
    )


def _file_name(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_name"]
