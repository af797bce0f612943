"""Near-duplicate text detection using MinHash locality-sensitive hashing (LSH)."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.joins import attach
from knotwork.plans.pairs import tiled_pairs
from knotwork.plans.partitions import task_count
from knotwork.plans.staging import discard, staged

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of band keys per hash range, small enough for 32 bits to distinguish them.
_KEYS_PER_RANGE = 2**21

# Each row packs one hash range's keys for texts whose row ids differ only in the low 16 bits (`last`).
_PACKED_KEYS_SCHEMA = "range bigint, base bigint, last binary, keys binary"


def near_duplicate_texts(
    texts: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.99,
    background: float = 0.45,
) -> DataFrame:
    """Find `text` pairs (`text_a` < `text_b`) with trigram `similarity` of at least `threshold`.

    Similarity is the exact Jaccard index of the two sets of character trigrams.
    Candidates are generated by `candidate_pairs`.
    """
    distinct_texts = texts.select("text").where("length(text) >= 3").distinct()
    trigrams = (
        "transform(sequence(1, size(c) - 2), i -> concat(c[i - 1], c[i], c[i + 1]))"
    )
    tokenized = staged(
        distinct_texts.selectExpr(
            "xxhash64(text) AS id",
            "text",
            f"transform(array(split(text, '')), c -> array_distinct({trigrams}))[0] AS trigrams",
        )
    )
    text_cols = ("first_text", "second_text")
    trigram_cols = ("first_trigrams", "second_trigrams")
    sizes = [F.size(name) for name in trigram_cols]
    candidates = candidate_pairs(tokenized, threshold, recall, background)
    return (
        attach(candidates, tokenized, "first", "second")
        .where(F.least(*sizes) / F.greatest(*sizes) >= threshold)
        # Wrap the intersection in a generator so that Spark does not recompute it for the filter.
        .withColumn(
            "shared", F.explode(F.array(F.size(F.array_intersect(*trigram_cols))))
        )
        .select(
            F.least(*text_cols).alias("text_a"),
            F.greatest(*text_cols).alias("text_b"),
            (F.col("shared") / (sum(sizes) - F.col("shared"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )


def candidate_pairs(
    texts: DataFrame, threshold: float, recall: float, background: float
) -> DataFrame:
    """Return `id` pairs (`first` < `second`) whose `text` values collide in a MinHash band.

    Band width grows with the number of texts, so that each text has about one collision per band
    with texts at the `background` similarity, regardless of input size. The band count is chosen
    so that a pair exactly at the threshold is found with probability `recall`.

    Almost all band keys are unique, so keys are packed into six bytes each for the shuffle and
    only colliding keys are expanded into rows.
    """
    n_texts = max(texts.count(), 2)
    spark = texts.sparkSession
    band_width = math.ceil(math.log(n_texts, 1 / background))
    miss_probability = 1 - threshold**band_width
    n_bands = (
        math.ceil(math.log(1 - recall) / math.log(miss_probability))
        if miss_probability
        else 1
    )
    n_ranges = math.ceil(n_texts * n_bands / _KEYS_PER_RANGE)

    def pack_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _compute_band_keys(batch["text"].to_pandas(), n_bands, band_width)
            yield from _pack_keys_by_range(batch["number"].to_numpy(), keys, n_ranges)

    # Size partitions by key count, since keys rather than texts dominate task cost and output.
    n_partitions = max(spark.sparkContext.defaultParallelism, n_ranges // 4)
    repartitioned = texts.select("id", "text").repartition(n_partitions, "id")
    indexed_texts = staged(
        repartitioned.withColumn("number", F.monotonically_increasing_id())
    )
    collisions = (
        indexed_texts.mapInArrow(pack_band_keys, _PACKED_KEYS_SCHEMA)
        .repartition(task_count(spark), "range")
        .groupBy("range")
        .applyInArrow(_find_colliding_keys, "number bigint, bucket bigint")
    )
    buckets = staged(collisions.join(indexed_texts, "number").select("id", "bucket"))
    discard(indexed_texts)
    return tiled_pairs(buckets, "bucket", "id").select("first", "second").distinct()


def _pack_keys_by_range(
    row_ids: np.ndarray, keys: np.ndarray, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pack band keys by hash range. `keys` has one row per entry in `row_ids`."""
    bases = row_ids >> 16 << 16
    for base in np.unique(bases):
        hashes = pd.util.hash_array(keys[bases == base].ravel())
        low_bits = np.repeat(row_ids[bases == base].astype(np.uint16), keys.shape[1])
        range_ids = ((hashes >> 32) * n_ranges >> 32).astype(
            np.min_scalar_type(n_ranges)
        )
        order, sizes = np.argsort(range_ids, kind="stable"), np.bincount(range_ids)
        ranges = np.flatnonzero(sizes)
        packed = [
            [
                part.tobytes()
                for part in np.split(values[order], sizes[ranges].cumsum()[:-1])
            ]
            for values in (low_bits, hashes.astype(np.uint32))
        ]
        columns = [ranges, np.full(len(ranges), base), *packed]
        yield pa.record_batch(columns, names=["range", "base", "last", "keys"])


def _find_colliding_keys(parcels: pa.Table) -> pa.Table:
    """Return the row id (`number`) and `bucket` of each duplicate key occurrence in a hash range."""
    packed = parcels["keys"].to_pylist()
    keys = np.frombuffer(b"".join(packed), np.uint32)
    low_bits = np.frombuffer(b"".join(parcels["last"].to_pylist()), np.uint16)
    bases = np.repeat(
        parcels["base"].to_numpy(), [len(part) // keys.itemsize for part in packed]
    )
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    collision_indices = order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    buckets = parcels["range"][0].as_py() << 32 | keys[collision_indices].astype(
        np.int64
    )
    return pa.table(
        {
            "number": bases[collision_indices] + low_bits[collision_indices],
            "bucket": buckets,
        }
    )


def _compute_band_keys(texts: pd.Series, n_bands: int, band_width: int) -> np.ndarray:
    """Hash each text's bands. NumPy outperforms SQL aggregates for hundreds of MinHash values."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    ends = texts.str.len().cumsum().to_numpy()[:-1]
    trigrams = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    hashes = pd.util.hash_array(
        np.delete(trigrams, np.concatenate([ends - 2, ends - 1]))
    )
    starts = np.append(0, ends) - 2 * np.arange(len(texts))

    multipliers = pd.util.hash_array(np.arange(1, n_bands * band_width + 1)) | 1
    keys = np.zeros((n_bands, len(texts)), np.uint64)
    for index, multiplier in enumerate(multipliers):
        band = index // band_width
        keys[band] = (
            keys[band] ^ np.minimum.reduceat(hashes * multiplier, starts)
        ) * multiplier
    return keys.T
