"""Format conversations as training texts with a loss mask, using columnar byte operations.

    <s>[SYS]system text[/SYS][INST]user text[/INST]assistant text</s>[ROLE]tool[/ROLE]text[/TURN]

Control strings inside a text, including already escaped ones, are escaped with a backslash after
their first character. This prevents marker injection, and `unescape` reverses it losslessly.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_binary_array,
    map_batches,
    to_bytes_and_offsets,
    rows_to_batches,
    slice_batches,
)
from knotwork.llm.documents import null_to_empty
from knotwork.plans.joins import filter_by_ids, broadcast_if_small, skew_join
from knotwork.plans.ranking import add_exclusive_prefix_sum
from knotwork.plans.staging import staged

# Chat template: the beginning-of-sequence marker and each role's turn header and footer.
BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_FOOTER = "[/TURN]"

_CONTROLS = [BEGIN, ROLE_OPEN, ROLE_CLOSE, OTHER_FOOTER, *sum(MARKERS.values(), ())]
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in _CONTROLS if control
)
_UNESCAPED = rf"([<\[])(\\*(?:{_CONTROL_SUFFIX_PATTERN}))"
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_CONTROL_SUFFIX_PATTERN}))")
_ROLE_BY_FOOTER = {footer: role for role, (_, footer) in MARKERS.items()}
_FOOTER = re.compile(f"({'|'.join(map(re.escape, [*_ROLE_BY_FOOTER, OTHER_FOOTER]))})")

# Fixed per-turn overhead, so that empty turns also count towards the size of a part.
_TURN_BYTES = 32

# Scatter in chunks of this size, because the indices take eight bytes per byte of data.
_SCATTER_BYTES = 2**20

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_chats(turns_df: DataFrame, max_part_bytes: int = 8 * 2**20) -> DataFrame:
    """Format `conv_id`, `turn`, `role`, `text` rows as `conv_id`, `part`, `text`, `loss_spans`.

    Loss spans are the code point ranges of assistant messages. Each conversation produces one row
    with `part` 0. Conversations over `max_part_bytes` are instead split at turn boundaries into rows
    with `part` increasing from 1, which are formatted in parallel. A single turn is never split.

    Null texts and roles are treated as empty, and rows with a null `conv_id` form one conversation.
    Turns are sorted by number (nulls last), then role and text. Duplicate rows are preserved, extra
    columns are ignored, and empty input produces empty output.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    entries_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "entry"
        ),
        (F.octet_length(role) + F.octet_length(text) + _TURN_BYTES).alias("size"),
    )
    parts_df = (
        _assign_parts(entries_df, max_part_bytes)
        .groupBy("chat", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("chat.conv_id", "part", "entries.role", "entries.text")
    )
    return map_batches(
        parts_df, lambda batches: map(_format_batch, batches), _FORMATTED_SCHEMA
    )


def parse_chat(text: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation, yielding the role and original text of each turn."""
    segments = _FOOTER.split(text.removeprefix(BEGIN))
    for body, footer in zip(segments[::2], segments[1::2], strict=False):
        if role := _ROLE_BY_FOOTER.get(footer):
            yield role, unescape(body.removeprefix(MARKERS[role][0]))
        else:
            role, _, body = body.removeprefix(ROLE_OPEN).partition(ROLE_CLOSE)
            yield unescape(role), unescape(body)


def unescape(text: str) -> str:
    """Unescape control strings to restore a turn's original text."""
    return _ESCAPED.sub(r"\1\2", text)


def chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse each conversation and compute counts and SHA-256 digests of its turns and loss spans.

    Single-row conversations are hashed without a shuffle. Only split conversations are shuffled:
    a digest must be computed sequentially, so their parts stream through one task in order.
    """

    def digest_batches(batches: Batches) -> Batches:
        parts = (
            part
            for batch in slice_batches(batches, "text")
            for part in batch.to_pylist()
        )
        chats = groupby(parts, itemgetter("conv_id"))
        return rows_to_batches(
            (_digest_conversation(*chat) for chat in chats), _DIGESTS_SCHEMA
        )

    split_df = (
        formatted_df.filter("part > 0")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_digests_df = map_batches(
        formatted_df.filter("part = 0"), digest_batches, _DIGESTS_SCHEMA
    )
    return unsplit_digests_df.union(
        map_batches(split_df, digest_batches, _DIGESTS_SCHEMA)
    )


def _assign_parts(entries_df: DataFrame, max_bytes: int) -> DataFrame:
    sizes_df = entries_df.groupBy("chat").agg(F.sum("size").alias("size"))
    oversized_df = staged(sizes_df.filter(F.col("size") > max_bytes).select("chat"))
    unsplit_df = entries_df.withColumn("part", F.expr("0L"))
    if oversized_df.isEmpty():
        return unsplit_df
    oversized_df = broadcast_if_small(oversized_df)
    order_by = [F.col("chat"), F.col("entry")]
    offsets_df = add_exclusive_prefix_sum(
        filter_by_ids(entries_df, oversized_df, "chat"), order_by, "size", "before"
    )
    starts_df = offsets_df.groupBy("chat").agg(F.min("before").alias("start"))
    split_df = skew_join(offsets_df, starts_df, "chat", "left").selectExpr(
        "chat", "entry", "size", f"1 + (before - start) div {max_bytes} AS part"
    )
    return skew_join(unsplit_df, oversized_df, "chat", "left_anti").unionByName(
        split_df
    )


def _format_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Format rows of role and text lists, vectorized over both rows and turns."""
    turn_counts = pc.list_value_length(batch["role"]).to_numpy()
    turn_offsets = lengths_to_offsets(turn_counts)
    roles = batch["role"].flatten()
    contents = _escape(batch["text"].flatten())
    is_first = np.zeros(len(roles), bool)
    is_first[turn_offsets[:-1]] = True
    headers, footers = _build_turn_markers(roles)
    segments = [pc.if_else(is_first, BEGIN, ""), headers, contents, footers]

    byte_offsets = _segment_bounds(segments, pc.binary_length)
    output = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for i, segment in enumerate(segments):
        _scatter(segment, byte_offsets[i : -1 : len(segments)], output)
    texts = to_binary_array(output, byte_offsets[turn_offsets * len(segments)]).view(
        pa.string()
    )

    turn_start, _, start, end = (
        _segment_bounds(segments, pc.utf8_length)[:-1].reshape(-1, 4).T
    )
    row_start = np.repeat(turn_start[turn_offsets[:-1]], turn_counts)
    is_assistant = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [start - row_start, end - row_start], ["start", "end"]
    )
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_assistant)[turn_offsets], spans.filter(is_assistant)
    )
    return pa.record_batch(
        [batch["conv_id"], batch["part"], texts, loss_spans], schema=_FORMATTED_SCHEMA
    )


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _UNESCAPED, r"\1\\\2")


def _build_turn_markers(roles: pa.Array) -> list[pa.Array]:
    """Return arrays of the header and footer for each turn."""
    encoded = _escape(roles).dictionary_encode()
    markers = [
        MARKERS.get(role, (ROLE_OPEN + role + ROLE_CLOSE, OTHER_FOOTER))
        for role in encoded.dictionary.to_pylist()
    ]
    return [
        pa.array(col, pa.string()).take(encoded.indices)
        for col in zip(*markers, strict=True)
    ]


def _segment_bounds(segments: Sequence[pa.Array], length_fn) -> np.ndarray:
    """Return the offsets of all segments when concatenated turn by turn."""
    return lengths_to_offsets(
        np.column_stack([length_fn(segment).to_numpy() for segment in segments]).ravel()
    )


def _scatter(values: pa.Array, target_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each value's bytes to its target offset in `output`."""
    data, offsets = to_bytes_and_offsets(values)
    shifts = target_offsets - offsets[:-1]
    for start in range(0, len(data), _SCATTER_BYTES):
        stop = min(start + _SCATTER_BYTES, len(data))
        indices = np.arange(start, stop) + np.repeat(
            shifts, np.diff(offsets.clip(start, stop))
        )
        output[indices] = data[start:stop]


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_chat(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
