"""Text-to-search-term joins that use substring join keys to avoid a cross join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.text import fuzzy_match
from knotwork.plans.joins import skew_join, union_all

# Prefix lengths in bytes. A pattern's anchor (join key) is the longest such prefix of its literal.
_ANCHOR_LENGTHS = (8, 3, 1, 0)

# A slot encodes a channel and an anchor length as one integer: channel * base + length.
_SLOT_BASE = 16


def fuzzy_join(
    texts: DataFrame,
    patterns: DataFrame,
    channel: str | None = None,
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return one row per matching pair of `text` (lowercase) and `pattern` (a `fuzzy_pattern`).

    Each position in a text probes a hash table of pattern anchors, and only the resulting
    candidates are fully matched, so the cost per text does not grow with the number of patterns.
    Texts are never shuffled: the patterns are split by estimated size into chunks that fit in
    `max_broadcast_bytes`, and each chunk is broadcast. `channel` optionally names a small integer
    column to use as an additional join key.
    """
    literal = F.col("pattern.literal")
    anchor_length = F.coalesce(
        *(F.when(F.octet_length(literal) >= n, n) for n in _ANCHOR_LENGTHS)
    )
    slot = F.expr(f"{channel or 0} * {_SLOT_BASE}") + anchor_length
    keyed_patterns = patterns.filter(literal.isNotNull()).withColumn("_slot", slot)
    row_json = F.to_json(F.struct(*patterns.columns))
    total_bytes, slots = keyed_patterns.agg(
        F.sum(F.octet_length(row_json)), F.collect_set("_slot")
    ).first()
    num_chunks = math.ceil((total_bytes or 1) / max_broadcast_bytes)

    def build_anchor_expr(source: str, position: str) -> str:
        return f"hash(substr({source}, {position}, _slot % {_SLOT_BASE})) AS _anchor"

    def get_chunk(index: int) -> DataFrame:
        chunk = keyed_patterns.filter(F.pmod(F.xxhash64(row_json), num_chunks) == index)
        return chunk.selectExpr(
            "*", build_anchor_expr("binary(pattern.literal)", "1")
        ).drop(channel or "")

    last_position = f"if(_slot % {_SLOT_BASE} = 0, 1, greatest(length(_bytes), 1))"
    probes = (
        texts.withColumn("_bytes", F.expr("binary(text)"))
        .withColumn("_slot", F.explode(F.lit(sorted(slots) or [0])))
        .filter(f"_bytes IS NOT NULL AND _slot div {_SLOT_BASE} = {channel or 0}")
        .selectExpr("*", f"explode(sequence(1, {last_position})) AS _position")
        .selectExpr("*", build_anchor_expr("_bytes", "_position"))
    )
    join_keys = ["_slot", "_anchor"]
    return (
        union_all(
            probes.join(F.broadcast(get_chunk(i)), join_keys) for i in range(num_chunks)
        )
        # Deduplicate matches per pattern by keeping only the literal's first occurrence.
        .filter(
            "_position - 1 = octet_length(substring_index(text, pattern.literal, 1))"
        )
        .filter(fuzzy_match(F.col("text"), F.col("pattern")))
        .drop("_bytes", "_position", *join_keys)
    )


def edit_distance_join(
    texts: DataFrame, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Join rows whose `text` and `term` are within `max_distance` edits, adding `distance`.

    Each term is split into `max_distance` + 1 segments. At least one appears unchanged at a nearby
    position in any matching text, so an equi-join on segments finds every match (Li et al.,
    Pass-Join, 2011). Results are not deduplicated: a pair appears once per shared segment.
    """
    num_segments = max_distance + 1

    def extract_segment(col_name: str, shift: str) -> Column:
        start = f"_part * _term_length div {num_segments}"
        end = f"(_part + 1) * _term_length div {num_segments}"
        return F.expr(
            f"substr({col_name}, int({start} + {shift} + 1), int({end} - {start}))"
        )

    alignments = ", ".join(
        f"struct({length_diff} AS _growth, {segment_index} AS _part, {shift} AS _shift)"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    )
    probes = (
        texts.withColumn("_length", F.length("text"))
        .selectExpr("*", f"inline(array({alignments}))")
        .withColumn("_term_length", F.col("_length") - F.col("_growth"))
        .withColumn("_segment", extract_segment("text", "_shift"))
    )
    term_segments = terms.selectExpr(
        "*",
        "length(term) AS _term_length",
        f"explode(sequence(0, {max_distance})) AS _part",
    ).withColumn("_segment", extract_segment("term", "0"))
    join_keys = ["_term_length", "_part", "_segment"]
    return (
        skew_join(probes, term_segments, join_keys)
        .withColumn("distance", F.levenshtein("text", "term", max_distance))
        .filter("distance >= 0")
        .drop(*join_keys, "_length", "_growth", "_shift")
    )
