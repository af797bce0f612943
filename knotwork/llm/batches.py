"""Working on Arrow batches inside tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterator[pa.RecordBatch]

# Working arrays are many times the size of the text they describe, so tasks take it in slices.
_SLICE_BYTES = 2 * 2**20


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """`mapInArrow` with an Arrow schema, the same that `work` builds its batches with."""
    return frame.mapInArrow(work, from_arrow_schema(schema))


def slice_batches(
    batches: Batches, column: str, max_bytes: int = _SLICE_BYTES
) -> Batches:
    """The same rows in batches that hold `max_bytes` of `column`, plus at most one more value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, firsts = np.unique(
            lengths_to_offsets(sizes)[:-1] // max_bytes, return_index=True
        )
        for start, stop in pairwise([*firsts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size: int = 256
) -> Batches:
    """Gather a stream of rows into batches of `size`."""
    for some in batched(rows, size):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and at last where all of them end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and each value's bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The runs of `values` between `bounds` as binaries, without copying them."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
