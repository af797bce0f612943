"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths, assuming no cross-document attention). Pieces are placed longest first. Each goes into
the sequence that satisfies all three limits and minimizes the weighted norm of the residual
capacity (Panigrahy et al., Heuristics for Vector Bin Packing, 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_binary_array,
    map_batches,
    slice_batches,
)
from knotwork.llm.documents import doc_id, null_to_empty, pack_row
from knotwork.llm.tokenizing import BYTES_PER_CALL, make_shared_encoder, tokenizer_path
from knotwork.plans.partitions import repartition_if_small, task_count
from knotwork.plans.staging import staged

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one training sequence.

    Attributes:
        tokens: Maximum sequence length in tokens.
        documents: Maximum number of pieces.
        attention_share: Maximum attention cost, as a fraction of the cost of one full-length
            piece. A piece that exceeds this limit by itself gets its own sequence.
        weights: Weights of unused token, document and attention capacity when choosing a sequence.
    """

    tokens: int = 2048
    documents: int = 64
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention_share) <= 0:
            raise ValueError("Every capacity must be positive")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the result into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and binary `ids`. Only documents longer than
    `max_tokens` are split: the first piece holds the remainder and all others are full length.
    Null or empty text yields one piece containing `end_id`. Each row is a separate document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    encode = make_shared_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", BYTES_PER_CALL):
            ids, doc_offsets = encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            n_pieces = -(-doc_lengths // max_tokens)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            end = (
                doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
            )
            length = np.minimum(end, max_tokens)
            columns = [
                piece_idx,
                end - length,
                length,
                to_binary_array(ids, lengths_to_offsets(length)),
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(doc_idx), *columns], schema=_PIECES_SCHEMA
            )

    texts = repartition_if_small(
        docs.select(doc_id(), null_to_empty("text").alias("text"))
    )
    return map_batches(texts, tokenize_and_split, _PIECES_SCHEMA)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `split_into_pieces` with byte-level BPE, end id 0 and default length; add `ids_crc32`."""
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(
        docs, tokenizer, end_id=0, max_tokens=SequenceCapacity().tokens
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_size: int = 8192,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    Rows are distributed evenly into groups of about `group_size`, regardless of id or content, and
    each group is packed independently. This bounds the work per task and wastes little capacity,
    since each group follows the length distribution of the whole corpus.

    Existing `sequence_id` and `offset` columns are replaced; all others are preserved. A null
    length counts as 0, and a length over the capacity is an error. Ties are placed in input order.
    """
    rows = pieces.drop("sequence_id", "offset")
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    # Materialize so that row ids, and therefore group assignments, are stable across task retries.
    indexed = staged(
        rows.select(pack_row(), length, F.monotonically_increasing_id().alias("n"))
    )
    n_groups = max(math.ceil(indexed.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        order = np.argsort(group["n"].to_numpy())
        sequence, offset = pack_best_fit(group["length"].to_numpy()[order], capacity)
        sequence_id = sequence * n_groups + group["group"][0].as_py()
        ranks = np.argsort(order)
        return pa.table(
            [group["row"], sequence_id[ranks], offset[ranks]], names=schema.names
        )

    schema = (
        StructType([indexed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        indexed.withColumn("group", F.pmod(F.xxhash64("n"), F.lit(n_groups)))
        .repartition(task_count(pieces.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's 0-based sequence index and offset, using best-fit decreasing."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity.tokens:
        raise ValueError(f"Every length must be between 0 and {capacity.tokens}")
    max_attention = capacity.attention_share * capacity.tokens**2
    limits = np.array([capacity.tokens, capacity.documents, max_attention], float)
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(float)
    unused = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for piece_idx in np.argsort(-lengths, kind="stable"):
        candidates = np.flatnonzero(unused[0, :n_open] >= lengths[piece_idx])
        residual = unused[:, candidates] - demands[:, piece_idx, None]
        fits = (residual >= 0).all(axis=0)
        if fits.any():
            best_idx = candidates[
                np.where(fits, weights @ residual**2, np.inf).argmin()
            ]
        else:
            best_idx, n_open = n_open, n_open + 1
        sequences[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - unused[0, best_idx],
        )
        unused[:, best_idx] -= demands[:, piece_idx]
    return sequences, offsets
