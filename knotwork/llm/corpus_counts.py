"""Compute corpus-wide frequencies for each text's features, such as shingles.

Joining features to their counts would shuffle one row per word twice and skew on common features.
Instead, the distinct texts are hash-partitioned into blocks. Each block sends its partial counts,
packed by hash range, to reducer tasks and receives the corpus totals in the same order. A feature
that occurs in every text therefore produces only one entry per block.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.functions.columns import ascending
from knotwork.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_binary_array,
    map_batches,
    to_bytes_and_offsets,
    slice_batches,
)
from knotwork.llm.documents import SEPARATORS, doc_id, null_to_empty
from knotwork.plans.partitions import task_count
from knotwork.plans.ranking import first_per_group, number_rows
from knotwork.plans.staging import staged

_IS_WORD_BYTE = np.array(
    [not re.match(f"[{SEPARATORS}]", chr(byte)) for byte in range(256)]
)

# Fixed per-text overhead, so that tiny texts also count towards the size of a block.
_TEXT_BYTES = 256

_TEXTS_SCHEMA = pa.schema(
    {"text_id": pa.binary(), "doc_id": pa.int64(), "words": pa.binary()}
)
_TOTALS_SCHEMA = pa.schema(
    {"block": pa.int64(), "range": pa.int64(), "values": pa.binary()}
)
_REQUESTS_SCHEMA = _TOTALS_SCHEMA.append(pa.field("keys", pa.binary()))


class Features(NamedTuple):
    """A text's uint64 feature `keys` to count, each with an associated numeric value."""

    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by text and partitioned into blocks.

    Attributes:
        members: The `doc_id` and `text_id` of every input row.
        texts: One row per `text_id`, with its minimum `doc_id`, hashed `words` and `block`.
        n_blocks: The number of blocks, which scales with corpus size.
    """

    members: DataFrame
    texts: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = 4 * 2**20) -> "Corpus":
        """Deduplicate the texts in `docs_df` and partition them into blocks of about `block_bytes`."""
        keyed_df = docs_df.select(
            text_id(), doc_id(), null_to_empty("text").alias("text")
        )
        members_df = staged(
            keyed_df.withColumn("bytes", F.octet_length("text")).drop("text")
        )
        (total_bytes,) = members_df.agg(F.sum(F.col("bytes") + _TEXT_BYTES)).first()
        parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)
        sorted_df = keyed_df.sortWithinPartitions(*ascending("text_id", "doc_id"))
        blocks_df = (
            map_batches(sorted_df, _distinct_word_lists, _TEXTS_SCHEMA)
            .withColumn("block", _block_id(n_blocks))
            .repartition(task_count(docs_df.sparkSession), "block")
        )
        texts_df = first_per_group(blocks_df, ["block", "text_id"], ascending("doc_id"))
        return cls(members_df.drop("bytes"), texts_df, n_blocks)

    def numbered(self) -> DataFrame:
        """Return `texts` with a zero-based `number` assigned in `doc_id`, `text_id` order."""
        min_ids_df = self.members.groupBy("text_id").agg(
            F.min("doc_id").alias("doc_id")
        )
        numbered_df = number_rows(
            min_ids_df, ascending("doc_id", "text_id"), "number", 0
        ).drop("doc_id")
        with_block_df = numbered_df.withColumn("block", _block_id(self.n_blocks))
        return self.texts.join(with_block_df, ["block", "text_id"], "left")

    def describe(
        self,
        extract_features: Callable[[np.ndarray], Features],
        summarize: Callable[[np.ndarray, Features, np.ndarray], dict | None],
        fields: dict[str, pa.DataType],
    ) -> DataFrame:
        """Summarize each text as a row of `text_id`, `doc_id` and `fields`.

        `extract_features` receives a text's words. `summarize` receives the words, their features
        and each key's total count across all distinct texts. Texts with no summary are omitted.
        """
        schema = pa.schema({"text_id": pa.binary(), "doc_id": pa.int64(), **fields})

        def pre_aggregate(block: pa.Table) -> Features:
            keys = np.concatenate(
                [extract_features(words).keys for words in _unpack_word_lists(block)]
            )
            return Features(*np.unique(keys, return_counts=True))

        def finalize(block: pa.Table, totals: np.ndarray) -> pa.Table:
            word_lists = _unpack_word_lists(block)
            features = [extract_features(words) for words in word_lists]
            _, inverse = np.unique(
                np.concatenate([f.keys for f in features]), return_inverse=True
            )
            counts = np.split(
                totals[inverse],
                lengths_to_offsets([len(f.keys) for f in features])[1:-1],
            )
            id_rows = block.select(["text_id", "doc_id"]).to_pylist()
            rows = zip(
                id_rows, map(summarize, word_lists, features, counts), strict=True
            )
            return pa.Table.from_pylist(
                [ids | summary for ids, summary in rows if summary], schema
            )

        return _exchange(
            self.texts,
            self.n_blocks,
            pre_aggregate,
            np.add,
            finalize,
            schema,
            2**63 - 1,
        )


def combine_by_key(
    blocks_df: DataFrame,
    n_blocks: int,
    extract_features: Callable[[pa.Table], Features],
    combine: np.ufunc,
    summarize: Callable[[pa.Table, Features, np.ndarray], pa.Table],
    schema: pa.Schema,
    max_value: int,
) -> DataFrame:
    """Aggregate feature values by key across all blocks and return each block's summary rows.

    `blocks_df` must be partitioned by `block`. `summarize` receives a block, its features and each
    feature's global aggregate under `combine`, such as a sum or minimum. Values must be
    non-negative. Results are capped at `max_value` and shuffled in the fewest bytes that hold it.
    """

    def pre_aggregate(block: pa.Table) -> Features:
        keys, values = extract_features(block)
        order, is_first = _argsort_hashes(keys)
        return Features(
            keys[order[is_first]],
            combine.reduceat(values[order], is_first.nonzero()[0]),
        )

    def finalize(block: pa.Table, totals: np.ndarray) -> pa.Table:
        features = extract_features(block)
        return summarize(
            block, features, _scatter_totals(totals, *_argsort_hashes(features.keys))
        )

    return _exchange(
        blocks_df, n_blocks, pre_aggregate, combine, finalize, schema, max_value
    )


def text_id() -> Column:
    """Return a 128-bit content hash of the `text` column."""
    return F.unhex(F.md5(null_to_empty("text"))).alias("text_id")


def hash_words(texts: pa.Array) -> pa.BinaryArray:
    """Lowercase each text, split it on the ASCII `SEPARATORS` and hash each word to a uint32."""
    data, text_offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[text_offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    vocab_hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    hashes = vocab_hashes.astype(np.uint32)[encoded.indices.to_numpy()]
    return to_binary_array(
        hashes, np.searchsorted(np.flatnonzero(is_start), text_offsets)
    )


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Return a uint64 hash of each n-gram of `size` words, in positional order."""
    count = max(len(words) - size + 1, 0)
    mixed_words = mix64(words.astype(np.uint64))
    hashes = np.full(count, size, np.uint64)
    for offset in range(size):
        hashes *= 0x9E3779B97F4A7C15
        hashes += mixed_words[offset : offset + count]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def unpack(binaries: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode `binaries` into a flat `dtype` array and each binary value's offsets into it."""
    data, offsets = to_bytes_and_offsets(binaries.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("text_id"), F.lit(n_blocks))


def _distinct_word_lists(batches: Batches) -> Batches:
    """Drop consecutive duplicate texts to avoid shuffling them, and hash the words of the rest."""
    previous_id = pa.array([b""])
    for batch in slice_batches(batches, "text"):
        ids = batch["text_id"].cast(pa.binary())
        deduped = batch.filter(
            pc.not_equal(ids, pa.concat_arrays([previous_id, ids[:-1]]))
        )
        previous_id = ids[-1:]
        columns = [deduped["text_id"], deduped["doc_id"], hash_words(deduped["text"])]
        yield pa.record_batch(columns, schema=_TEXTS_SCHEMA)


def _unpack_word_lists(block: pa.Table) -> list[np.ndarray]:
    words, offsets = unpack(block["words"], np.uint32)
    return np.split(words, offsets[1:-1])


def _exchange(
    blocks_df: DataFrame,
    n_ranges: int,
    pre_aggregate: Callable[[pa.Table], Features],
    combine: np.ufunc,
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: pa.Schema,
    max_value: int,
) -> DataFrame:
    """Merge per-block partial aggregates by key and pass each block's totals to `finalize`.

    `pre_aggregate` must return keys in ascending order; the totals come back in that same order.
    """
    byte_width = math.ceil(max_value.bit_length() / 8)

    def pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        value_bytes = (
            np.minimum(values, max_value).astype("<i8").view(np.uint8).reshape(-1, 8)
        )
        return to_binary_array(
            value_bytes[:, :byte_width].flatten(), offsets * byte_width
        )

    def unpack_values(messages: pa.Table) -> np.ndarray:
        value_bytes = unpack(messages["values"], np.uint8)[0].reshape(-1, byte_width)
        padded = np.zeros((len(value_bytes), 8), np.uint8)
        padded[:, :byte_width] = value_bytes
        return padded.view("<i8").ravel()

    def build_requests(block: pa.Table) -> pa.Table:
        keys, values = pre_aggregate(block)
        ranges, starts = np.unique((keys >> 32) * n_ranges >> 32, return_index=True)
        offsets = np.append(starts, len(keys))
        block_ids = pa.repeat(block["block"][0], len(ranges))
        columns = [
            block_ids,
            ranges,
            pack_values(values, offsets),
            to_binary_array(keys, offsets),
        ]
        return pa.table(columns, schema=_REQUESTS_SCHEMA)

    def reduce_range(requests: pa.Table) -> pa.Table:
        keys, offsets = unpack(requests["keys"], np.uint64)
        order, is_first = _argsort_hashes(keys)
        totals = combine.reduceat(unpack_values(requests)[order], is_first.nonzero()[0])
        values = pack_values(_scatter_totals(totals, order, is_first), offsets)
        columns = [requests["block"], requests["range"], values]
        return pa.table(columns, schema=_TOTALS_SCHEMA)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(block, unpack_values(responses.sort_by("range")))

    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, from_arrow_schema(_REQUESTS_SCHEMA)
    )
    responses_df = (
        requests_df.repartition(task_count(requests_df.sparkSession), "range")
        .groupBy("range")
        .applyInArrow(reduce_range, from_arrow_schema(_TOTALS_SCHEMA))
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(finalize_block, from_arrow_schema(schema))


def _argsort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort uint64 hashes and a first-occurrence mask in sorted order.

    Sorting values is much faster than argsort, so the indices are packed into the low bits. This
    leaves very few hashes out of order for the exact fallback sort.
    """
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.view(np.int64) & 2**index_bits - 1
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[sorted_keys.argsort(kind="stable")]
        sorted_keys = keys[order]
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return order, is_first


def _scatter_totals(
    totals: np.ndarray, order: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Map per-key `totals` back to the original key order, using the output of `_argsort_hashes`."""
    scattered = np.empty(len(order), totals.dtype)
    scattered[order] = totals[np.cumsum(is_first) - 1]
    return scattered
