"""Token file format that stores each block of ids as compressed bit planes or byte planes.

The high bits of token ids have much lower entropy than the low bits. Transposing a block groups
bits of equal significance, so zstandard can compress each plane separately.

A token folder contains:

- `planes/*.bin`: sequences of chunks. A chunk has a header (id count, CRC-32 of the ids, bits per
  plane, plane count), the compressed size of each plane, and one zstandard frame per plane, least
  significant first.
- `chunks.parquet`: the chunk index, with `first_token` (the chunk's global token offset),
  `n_tokens`, `file`, `byte_offset`, `byte_length` and the `documents` that start in the chunk.

Each task attempt writes a uniquely named file, and only files listed in the index are read. A lost
executor may therefore leave an orphan file, but never incorrect or duplicate tokens.
"""

import struct
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.llm.batches import Batches, map_batches, rows_to_batches, slice_batches
from knotwork.llm.documents import doc_id, null_to_empty
from knotwork.llm.tokenizing import BYTES_PER_CALL, ID_TYPE, make_shared_encoder
from knotwork.plans.partitions import task_count
from knotwork.plans.ranking import sort_in_ranges, add_exclusive_prefix_sum
from knotwork.plans.staging import staged
from knotwork.sources.store import has_table, read_table, table_path

_HEADER_FORMAT = "<IIBB"

# Reads are partitioned into contiguous ranges of this many tokens to keep file access sequential.
_TOKENS_PER_READ = 2**21

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "byte_length": pa.int64(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_RUNS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def write_token_planes(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 65_536,
    plane_bits: int = 8,
) -> None:
    """Tokenize each document, append `end_id`, and write the ids in ascending `doc_id` order.

    Every block except the last in a file has `block_tokens` ids; a long document spans multiple
    blocks. `plane_bits` is 8 for byte planes or 1 for bit planes. Texts are shuffled once and token
    ids are never shuffled. `folder` must be accessible to both Spark and pyarrow.

    A null or empty text produces only `end_id`. Rows with duplicate `doc_id`s are all written,
    ordered by text hash, and null `doc_id`s sort last. Other columns are ignored, and empty input
    produces an empty index. An interrupted write can be retried, but a folder with a completed
    write raises `FileExistsError`.
    """
    if plane_bits not in (1, 8) or block_tokens < 1:
        raise ValueError(
            "Planes are 1 or 8 bits wide, and a block holds at least one id"
        )
    spark = docs.sparkSession
    if has_table(spark, folder, "chunks"):
        raise FileExistsError(f"{folder} already holds tokens")
    encode = make_shared_encoder(spark, tokenizer_file, end_id)
    uri = _planes_uri(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        blocks = _iter_token_blocks(batches, encode, block_tokens)
        return rows_to_batches(_write_file(blocks, uri, plane_bits), _INDEX_SCHEMA)

    texts = docs.select(doc_id(), null_to_empty("text").alias("text"))
    ordered = sort_in_ranges(texts, [F.asc_nulls_last("doc_id"), F.xxhash64("text")])
    chunks = staged(map_batches(ordered, write_partition, _INDEX_SCHEMA))
    index = add_exclusive_prefix_sum(
        chunks, [F.col("file"), F.col("byte_offset")], "n_tokens", "first_token"
    )
    temp_path = files.join(folder, f"_index-{uuid.uuid4().hex}")
    index.write.parquet(temp_path)
    files.rename(spark, temp_path, table_path(folder, "chunks"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset) and binary `ids`."""
    return _read_runs(read_table(spark, folder, "chunks"), folder)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`) as one row per chunk, with its `start` and `ids`.

    The index is used to skip chunks outside the range.
    """
    chunk_start = F.col("first_token")
    chunk_size = F.col("n_tokens")
    offset = F.greatest(start - chunk_start, F.lit(0))
    run = F.struct(
        F.lit(None).cast("long").alias("doc_id"),
        offset.alias("offset"),
        (F.least(stop - chunk_start, chunk_size) - offset).alias("n_tokens"),
    )
    chunks = read_table(spark, folder, "chunks").filter(
        (chunk_start < stop) & (run["n_tokens"] > 0)
    )
    return _read_runs(chunks.withColumn("documents", F.array(run)), folder).drop(
        "doc_id"
    )


def encode_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Encode a block of ids as a chunk, omitting planes above the highest set bit."""
    n_planes = -(-int(ids.max()).bit_length() // plane_bits)
    compressor = zstandard.ZstdCompressor()
    frames = []
    for plane_index in range(n_planes):
        plane = (ids >> plane_index * plane_bits).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        )
    header = struct.pack(
        _HEADER_FORMAT, len(ids), zlib.crc32(ids), plane_bits, n_planes
    )
    return b"".join([header, struct.pack(f"<{n_planes}I", *map(len, frames)), *frames])


def decode_chunk(source: pa.NativeFile, byte_offset: int) -> tuple[np.ndarray, int]:
    """Decode the chunk at `byte_offset` and return its ids and the offset of the next chunk."""
    source.seek(byte_offset)
    header = source.read(struct.calcsize(_HEADER_FORMAT))
    n_ids, checksum, plane_bits, n_planes = struct.unpack(_HEADER_FORMAT, header)
    ids = np.zeros(n_ids, ID_TYPE)
    for plane_index, size in enumerate(
        struct.unpack(f"<{n_planes}I", source.read(4 * n_planes))
    ):
        plane = np.frombuffer(zstandard.decompress(source.read(size)), np.uint8)
        values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= values.astype(ID_TYPE) << plane_index * plane_bits
    if zlib.crc32(ids) != checksum:
        raise OSError(f"The chunk at byte {byte_offset} is damaged")
    return ids, source.tell()


def _planes_uri(spark: SparkSession, folder: str) -> str:
    return files.absolute_uri(spark, files.join(folder, "planes")).replace(
        "s3a://", "s3://", 1
    )


def _iter_token_blocks(
    batches: Batches, encode: Callable, block_size: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield a partition's ids in blocks of `block_size`, with the documents that start in each."""
    buffer, documents, block_start = np.empty(0, ID_TYPE), deque(), 0

    def take_block() -> tuple[np.ndarray, list]:
        nonlocal buffer, block_start
        block, buffer = buffer[:block_size], buffer[block_size:]
        block_documents = []
        while documents and documents[0][1] < block_start + block_size:
            document_id, start, n_tokens = documents.popleft()
            block_documents.append((document_id, start - block_start, n_tokens))
        block_start += block_size
        return block, block_documents

    for batch in slice_batches(batches, "text", BYTES_PER_CALL):
        ids, offsets = encode(batch["text"])
        starts = offsets[:-1] + block_start + len(buffer)
        documents.extend(
            zip(batch["doc_id"].to_pylist(), starts, np.diff(offsets), strict=True)
        )
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_size:
            yield take_block()
    if len(buffer):
        yield take_block()


def _write_file(blocks: Iterator, uri: str, plane_bits: int) -> Iterator[dict]:
    """Write a partition's blocks, if any, to a new file and yield their index rows."""
    first_block = next(blocks, None)
    if first_block is None:
        return
    file_system, parent = FileSystem.from_uri(uri)
    file_system.create_dir(parent)
    name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    with file_system.open_output_stream(f"{parent}/{name}") as sink:
        for ids, documents in chain([first_block], blocks):
            byte_offset = sink.tell()
            byte_length = sink.write(encode_chunk(ids, plane_bits))
            yield {
                "n_tokens": len(ids),
                "file": name,
                "byte_offset": byte_offset,
                "byte_length": byte_length,
                "documents": documents,
            }


def _read_runs(chunks: DataFrame, folder: str) -> DataFrame:
    """Read the ids of each index row's `documents`, continuing into later chunks as needed."""
    spark = chunks.sparkSession
    uri = _planes_uri(spark, folder)

    def read_partition(batches: Batches) -> Iterator[dict]:
        file_system, parent = FileSystem.from_uri(uri)
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for name, file_chunks in groupby(rows, itemgetter("file")):
            with file_system.open_input_file(f"{parent}/{name}") as source:
                decode = lru_cache(maxsize=1)(partial(decode_chunk, source))
                for chunk in file_chunks:
                    yield from (
                        _read_run(decode, chunk, run) for run in chunk["documents"]
                    )

    partitioned = (
        chunks.filter("size(documents) > 0")
        .repartition(task_count(spark), F.expr(f"first_token div {_TOKENS_PER_READ}"))
        .sortWithinPartitions("first_token")
    )
    return map_batches(
        partitioned,
        lambda batches: rows_to_batches(read_partition(batches), _RUNS_SCHEMA),
        _RUNS_SCHEMA,
    )


def _read_run(decode: Callable, chunk: dict, run: dict) -> dict:
    parts = []
    skip = run["offset"]
    remaining = run["n_tokens"]
    byte_offset = chunk["byte_offset"]
    while remaining:
        ids, byte_offset = decode(byte_offset)
        parts.append(ids[skip : skip + remaining])
        skip, remaining = 0, remaining - len(parts[-1])
    start = chunk["first_token"] + run["offset"]
    return {"doc_id": run["doc_id"], "start": start, "ids": b"".join(parts)}
