"""Short vectors that place closely connected nodes near each other."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.topology import SimpleGraph
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.staging import staged

# Send the helpers to executors as code, so that they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def node_embeddings(
    simple: SimpleGraph, dimensions: int = 32, steps: int = 2, seed: int = 0
) -> DataFrame:
    """For each id with neighbors, its `neighbor_count` and a unit-length `embedding` array.

    Each id starts from a hashed random vector and repeatedly adds up its own and its neighbors',
    scaled to unit length (Chen et al., FastRP, 2019). The result is a random projection of where
    short walks from the id lead. Each axis is a column, so sums are combined before the shuffle.
    """
    axes = [f"x{index}" for index in range(dimensions)]
    closed = simple.adjacency.union(simple.ids.selectExpr("id", "id"))
    if steps > 1 and dict(closed.dtypes)["id"] == "bigint":
        done = 2
        vectors = _propagate_second_step(closed, simple.degrees, axes, seed)
    else:
        done = 1
        vectors = _propagate_first_step(closed, axes, seed)
    for _ in range(done, steps):
        sent = vectors.selectExpr("id AS neighbor_id", "1L AS senders", *axes)
        vectors = _sum_and_normalize(
            skew_join(closed, sent, "neighbor_id", "left"), axes
        )
    return vectors.select("id", "neighbor_count", F.array(*axes).alias("embedding"))


def _sum_and_normalize(received: DataFrame, axes: list[str]) -> DataFrame:
    """The sum of each `id`'s rows at unit length, if it has other `senders` than itself."""
    scale = f"1 / sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)}) AS scale"
    return (
        received.groupBy("id")
        .agg(
            F.expr("sum(senders) - 1 AS neighbor_count"),
            *(F.expr(f"sum({a}) {a}") for a in axes),
        )
        .filter("neighbor_count > 0")
        .selectExpr("*", scale)
        .selectExpr(
            "id", "neighbor_count", *(f"float({a} * scale) AS {a}" for a in axes)
        )
    )


def _propagate_first_step(closed: DataFrame, axes: list[str], seed: int) -> DataFrame:
    """Starting vectors are a function of the id, so the first step moves ids instead of vectors."""
    hashed = [
        f"double(hash({seed:d}, {n}, neighbor_id)) AS {axis}"
        for n, axis in enumerate(axes)
    ]
    return _sum_and_normalize(
        closed.hint("rebalance", "id").selectExpr("id", "1L senders", *hashed), axes
    )


def _propagate_second_step(
    closed: DataFrame, degrees: DataFrame, axes: list[str], seed: int
) -> DataFrame:
    """An id with fewer neighbors than axes sends their ids, and the receiver makes its vector."""
    busy = staged(degrees.filter(F.col("degree") >= len(axes)).select("id"))
    circles = (
        skew_join(closed, busy, "id", "left_anti")
        .repartition("id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("neighbor_id")).alias("circle"))
        .selectExpr("explode(circle) AS id", "circle", "NULL AS vector")
    )
    sent = _propagate_first_step(filter_by_ids(closed, busy, "id"), axes, seed)
    vectors = skew_join(
        filter_by_ids(closed, busy, "id"),
        sent.select("id", F.array(*axes).alias("vector")),
        "id",
        "left",
    ).selectExpr("neighbor_id", "NULL", "vector")
    starts = (
        degrees.sparkSession.range(len(axes))
        .selectExpr(f"hash({seed:d}, int(id))")
        .collect()
    )
    states = np.array(starts).astype(np.uint32)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
            heard = np.empty((len(axes), len(batch)), np.float32)
            heard[:, ready] = (
                batch["vector"].flatten().to_numpy().reshape(-1, len(axes)).T
            )
            heard[:, ~ready] = _compute_neighborhood_vectors(
                batch["circle"].drop_null(), states
            )
            ids, firsts, counts = np.unique(
                batch["id"], return_index=True, return_counts=True
            )
            sums = np.add.reduceat(heard.astype(np.float64), firsts, axis=1)
            yield pa.record_batch([ids, counts, *sums], names=["id", "senders", *axes])

    received = circles.union(vectors).hint("rebalance", "id").sortWithinPartitions("id")
    schema = ", ".join(
        ["id bigint", "senders bigint", *(f"{axis} double" for axis in axes)]
    )
    return _sum_and_normalize(received.mapInArrow(add_up, schema), axes)


def _compute_neighborhood_vectors(
    circles: pa.ListArray, states: np.ndarray
) -> np.ndarray:
    """For each list of ids, a column with the sum of their starting vectors at unit length."""
    sizes = circles.value_lengths().to_numpy()
    ids, places = np.unique(circles.flatten().to_numpy(), return_inverse=True)
    firsts = sizes.cumsum() - sizes
    starts = (_murmur3(ids, state).astype(np.float64) for state in states)
    sums = np.array([np.add.reduceat(axis[places], firsts) for axis in starts])
    return sums * (1 / np.sqrt((sums * sums).sum(axis=0)))


def _murmur3(ids: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The 32-bit MurmurHash3 of 64-bit ids from the seed `state`, equal to SQL's `hash`."""
    for half in (ids, ids >> 32):
        word = half.astype(np.uint32) * 0xCC9E2D51
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state = state ^ ids.itemsize
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32)
