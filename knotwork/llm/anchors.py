"""Find alignment anchors: positions where a text may duplicate part of an earlier one.

There are about as many seeds as words, so they are never materialized as rows or persisted. They
are hashed on demand per block of texts and shuffled as packed arrays. Only runs of seeds are
emitted as rows, which identify their `text` and its `source` by number.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.batches import lengths_to_offsets, to_binary_array
from knotwork.llm.chaining import PassageRules
from knotwork.llm.corpus_counts import (
    Corpus,
    Features,
    combine_by_key,
    gram_hashes,
    mix64,
    unpack,
)
from knotwork.plans.partitions import task_count
from knotwork.plans.staging import discard, staged, union_staged
from knotwork.session import default_setting

PAIR_COLUMNS = ["text", "source"]
SEED_COLUMNS = ["place", "source_place", "length"]
LANDMARK_WORDS = 8

# Seed kinds: a k-mer that occurs twice, one that occurs more often, or a span of common k-mers.
_RARE, _COMMON, _STRETCH = _KINDS = range(3)
_COMMON_KMER_THRESHOLD = 3

_KMER_COUNTS_SCHEMA = pa.schema(
    {
        "text_id": pa.binary(),
        **dict.fromkeys(["doc_id", "number", "n_words"], pa.int64()),
        **dict.fromkeys(["words", "counts"], pa.binary()),
    }
)
SEEDS_SCHEMA = pa.schema(
    dict.fromkeys(PAIR_COLUMNS, pa.int64()) | dict.fromkeys(SEED_COLUMNS, pa.int32())
)
_RUNS_AND_LANDMARKS_SCHEMA = pa.schema(
    [*SEEDS_SCHEMA, ("has_few", pa.bool_()), ("n_bridges", pa.int32())]
)

# Shuffles that can exceed the corpus size are split into passes of roughly this size.
_PASS_BYTES_PER_WORD = 6
_MIN_PASS_BYTES = 128 * 2**20

_BRIDGE_BYTES = 24
_BRIDGES_PER_BLOCK = 500_000

# Unless this is disabled, Spark reshuffles texts partitioned by block to join on block and id.
_CO_PARTITION_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"

# Parallel arrays with one entry per key occurrence: text number, position and a small integer tag.
_Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SeededTexts:
    """Deduplicated texts that are long enough to contain a passage.

    Attributes:
        table: One row per `text_id`, with its minimum `doc_id`, its `number` in that order,
            `n_words`, `words` and `counts`. `counts` holds one byte per word, indicating whether
            its k-mer occurs once, twice or more often.
        n_blocks: Number of blocks the texts are partitioned into.
        n_numbers: Exclusive upper bound on the text numbers.
        n_places: Word count of the longest text.
        n_words: Total word count of all texts.
    """

    table: DataFrame
    n_blocks: int
    n_numbers: int
    n_places: int
    n_words: int

    @classmethod
    def of(cls, corpus: Corpus, rules: PassageRules) -> "SeededTexts":
        """Count the k-mers of `corpus` and stage its texts."""
        spark = corpus.texts.sparkSession
        texts = corpus.numbered().where(F.length("words") >= 4 * rules.min_words)
        extract_features = partial(_hash_kmers, rules)
        finalize = partial(_add_kmer_counts, rules)
        with_counts = combine_by_key(
            texts,
            corpus.n_blocks,
            extract_features,
            np.add,
            finalize,
            _KMER_COUNTS_SCHEMA,
            _COMMON_KMER_THRESHOLD,
        )
        with default_setting(spark, _CO_PARTITION_KEYS_CONF, "false"):
            with default_setting(spark, _PARQUET_CODEC_CONF, "zstd"):
                table = staged(with_counts)
        sizes = table.selectExpr(
            "max(number) + 1", "max(n_words)", "sum(n_words)"
        ).first()
        return cls(table, corpus.n_blocks, *(size or 1 for size in sizes))

    def n_passes(self, n_bytes: int) -> int:
        """Return the passes needed to shuffle `n_bytes` with disk usage linear in corpus size."""
        return n_bytes // max(self.n_words * _PASS_BYTES_PER_WORD, _MIN_PASS_BYTES) + 1


def find_anchors(texts: SeededTexts, rules: PassageRules) -> list[DataFrame]:
    """Return staged tables of seeds for aligning each `text` with an earlier `source`.

    Pairs with fewer than `min_words` seeds (`has_few`) list only the first seed of each run. Rows
    with a null `has_few` are landmarks, not seeds. Seeds from bridges (landmark pairs) are counted
    separately, in the second table. They are starting points for alignment and may contain edits.
    """
    runs_and_landmarks = _join_first_occurrences(
        texts.table.selectExpr("number AS text", "words", "counts"),
        texts.n_blocks,
        partial(_find_repeated_seeds, rules),
        (texts.n_numbers, texts.n_places, len(_KINDS)),
        partial(_build_runs_and_landmarks, rules),
        _RUNS_AND_LANDMARKS_SCHEMA,
    )
    bridges = _find_bridges(
        runs_and_landmarks.where("n_bridges IS NOT NULL"), texts, rules
    )
    # Pack both positions into one integer, which Spark compares much faster than a struct.
    run_starts_expr = (
        f"array_except(seeds, transform(seeds, places -> places + {2**32 + 1}))"
    )
    bridge_seeds = (
        union_staged(bridges)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr(f"collect_set(place * {2**32} + source_place) AS seeds"))
        .withColumn("has_few", F.size("seeds") < rules.min_words)
        .selectExpr(
            *PAIR_COLUMNS,
            f"explode(if(has_few, {run_starts_expr}, seeds)) AS places",
            "has_few",
        )
        .selectExpr(
            *PAIR_COLUMNS,
            f"int(places div {2**32}) AS place",
            f"int(places % {2**32}) AS source_place",
            f"{rules.seed_words} AS length",
            "has_few",
        )
    )
    anchors = [runs_and_landmarks, staged(bridge_seeds)]
    discard(*bridges)
    return anchors


def _join_first_occurrences(
    df: DataFrame,
    n_blocks: int,
    extract_occurrences: Callable[[pa.Table], tuple[np.ndarray, _Occurrences]],
    dims: tuple[int, int, int],
    build_rows: Callable[[_Occurrences, _Occurrences], pd.DataFrame],
    schema: pa.Schema,
) -> DataFrame:
    """Pair each key occurrence with the key's first one, apply `build_rows` and stage the result.

    `df` is hash-partitioned into blocks by `text`. `extract_occurrences` returns a block's keys and
    occurrences, whose three components must be below `dims` so they can be packed into one integer.
    """

    def extract_features(block: pa.Table) -> Features:
        keys, occurrences = extract_occurrences(block)
        return Features(keys, np.ravel_multi_index(occurrences, dims))

    def finalize(_: pa.Table, features: Features, firsts: np.ndarray) -> pa.Table:
        rows = build_rows(
            np.unravel_index(features.values, dims), np.unravel_index(firsts, dims)
        )
        return pa.table(
            [pa.array(rows[field.name], field.type) for field in schema], schema=schema
        )

    with_block = df.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)))
    blocks = with_block.repartition(task_count(df.sparkSession), "block")
    max_value = math.prod(dims)
    return staged(
        combine_by_key(
            blocks, n_blocks, extract_features, np.minimum, finalize, schema, max_value
        )
    )


def _hash_kmers(rules: PassageRules, block: pa.Table) -> Features:
    """Return the hash of every k-mer in a block's texts, each with a count of 1."""
    words, offsets = unpack(block["words"], np.uint32)
    hashes = gram_hashes(words, rules.seed_words)
    keys = hashes[_window_start_mask(offsets, rules.seed_words)[: len(hashes)]]
    return Features(keys, np.ones(len(keys), np.int64))


def _add_kmer_counts(
    rules: PassageRules, block: pa.Table, _: Features, totals: np.ndarray
) -> pa.Table:
    words, offsets = unpack(block["words"], np.uint32)
    counts = np.zeros(len(words), np.uint8)
    counts[_window_start_mask(offsets, rules.seed_words)] = totals
    id_columns = block.select(["text_id", "doc_id", "number"]).columns
    columns = [
        *id_columns,
        np.diff(offsets),
        block["words"],
        to_binary_array(counts, offsets),
    ]
    return pa.table(columns, schema=_KMER_COUNTS_SCHEMA)


def _window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Flag positions in concatenated texts that start `window_size` words within one text."""
    n_starts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    lengths = np.column_stack([n_starts, np.diff(offsets) - n_starts])
    return np.repeat(np.tile([True, False], len(lengths)), lengths.ravel())


def _find_repeated_seeds(
    rules: PassageRules, block: pa.Table
) -> tuple[np.ndarray, _Occurrences]:
    """Return repeated k-mers, then spans of common k-mers, with their text, position and kind."""
    words, offsets = unpack(block["words"], np.uint32)
    counts, _ = unpack(block["counts"], np.uint8)
    kmer_starts = np.flatnonzero(counts > 1)
    is_common = counts == _COMMON_KMER_THRESHOLD
    common_starts = np.flatnonzero(is_common)
    last_offset = rules.min_words - rules.seed_words
    starts = common_starts[: len(common_starts[last_offset:])]
    span_starts = starts[
        (common_starts[last_offset:] - starts == last_offset)
        & _window_start_mask(offsets, rules.min_words)[starts]
    ]
    # Hash only the words inside spans at this length, including each word once.
    n_new_words = np.minimum(np.diff(span_starts, append=len(words)), rules.min_words)
    span_hashes = gram_hashes(
        words[_concat_ranges(span_starts, n_new_words)], rules.min_words
    )
    keys = np.append(
        gram_hashes(words, rules.seed_words)[kmer_starts],
        span_hashes[lengths_to_offsets(n_new_words)[:-1]],
    )
    kinds = np.append(
        np.where(is_common[kmer_starts], _COMMON, _RARE),
        np.full(len(span_starts), _STRETCH),
    )
    positions = np.append(kmer_starts, span_starts)
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    return keys, (
        block["text"].to_numpy()[row_indices],
        positions - offsets[row_indices],
        kinds,
    )


def _build_runs_and_landmarks(
    rules: PassageRules, ours: _Occurrences, firsts: _Occurrences
) -> pd.DataFrame:
    (text, pos, kind), (source, source_pos, _) = ours, firsts
    length = np.where(kind == _STRETCH, rules.min_words, rules.seed_words)
    seeds = _build_seed_frame(text, source, pos, source_pos, length)
    is_repeat = (text != source) | (pos != source_pos)
    landmarks = _select_landmarks(seeds[is_repeat & (kind == _COMMON)], rules)
    return pd.concat([_collapse_seed_runs(seeds[text != source], rules), landmarks])


def _collapse_seed_runs(seeds: pd.DataFrame, rules: PassageRules) -> pd.DataFrame:
    """Keep the first seed of each consecutive run, extended to cover the run unless `has_few`."""
    continues_run = np.arange(len(seeds)) > 0
    for name, step in zip(SEEDS_SCHEMA.names, [0, 0, 1, 1, 0], strict=True):
        continues_run[1:] &= np.diff(seeds[name]) == step
    run_starts = np.flatnonzero(~continues_run)
    runs = seeds.iloc[run_starts].assign(n_seeds=np.diff(run_starts, append=len(seeds)))
    has_few = runs.groupby(PAIR_COLUMNS)["n_seeds"].transform("sum") < rules.min_words
    length = runs["length"] + np.where(has_few, 0, runs["n_seeds"] - 1)
    # A pair with many seeds is always aligned, and alignment recovers all of its k-mers.
    keep_mask = (
        has_few | (runs["length"] > rules.seed_words) | ~runs.duplicated(PAIR_COLUMNS)
    )
    return runs.assign(length=length, has_few=has_few.astype("boolean"))[keep_mask]


def _select_landmarks(seeds: pd.DataFrame, rules: PassageRules) -> pd.DataFrame:
    """Reduce common `seeds` to landmarks and count the bridges that start at each.

    A landmark represents the seeds that first occur in one tile of a source, which may be the text
    itself. The tile starts at `source_place` in the source, corresponding to `place` in the text.
    """
    tile_offset = seeds["source_place"] % LANDMARK_WORDS
    landmarks = seeds.assign(
        **{name: seeds[name] - tile_offset for name in ("place", "source_place")}
    )
    # A periodic text repeats a landmark at every word, so deduplicate within each of its tiles.
    landmarks["own_tile"] = np.maximum(landmarks["place"], 0) // LANDMARK_WORDS
    landmarks = _sort_landmarks(landmarks).drop_duplicates(
        [*PAIR_COLUMNS, "source_place", "own_tile"]
    )
    return landmarks.assign(n_bridges=_find_bridge_targets(landmarks, rules)[1])


def _find_bridges(
    landmarks: DataFrame, texts: SeededTexts, rules: PassageRules
) -> list[DataFrame]:
    """Locate each landmark pair in its `text` and in the first `source` that contains both.

    Returns one staged table per pass. An excerpt lacks one of two distant landmarks, whereas an
    edit removes a landmark only if it breaks all of its seeds.
    """
    n_landmarks, n_bridges = landmarks.selectExpr(
        "count(*)", "nvl(sum(n_bridges), 0)"
    ).first()
    n_passes = texts.n_passes(n_bridges * _BRIDGE_BYTES)
    parallelism = landmarks.sparkSession.sparkContext.defaultParallelism
    return [
        _join_first_occurrences(
            landmarks.select(*PAIR_COLUMNS, "place", "source_place"),
            max(
                (n_landmarks + n_bridges // n_passes) // _BRIDGES_PER_BLOCK, parallelism
            ),
            partial(_generate_landmark_pairs, rules, pass_index, n_passes),
            (
                texts.n_numbers,
                texts.n_places + LANDMARK_WORDS,
                _bridge_lengths(rules).stop,
            ),
            partial(_bridges_to_seeds, rules),
            SEEDS_SCHEMA,
        )
        for pass_index in range(n_passes)
    ]


def _bridge_lengths(rules: PassageRules) -> range:
    max_length = int(rules.min_words / rules.min_identity) + LANDMARK_WORDS
    return range(rules.min_words // 3, max_length + 1)


def _to_global_positions(landmarks: pd.DataFrame) -> np.ndarray:
    """Map landmark positions onto one axis, spacing texts 2**32 apart in order of appearance."""
    return pd.factorize(landmarks["text"])[0] * 2**32 + landmarks["place"].to_numpy()


def _sort_landmarks(landmarks: pd.DataFrame) -> pd.DataFrame:
    return landmarks.take(_to_global_positions(landmarks).argsort(kind="stable"))


def _find_bridge_targets(
    landmarks: pd.DataFrame, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each landmark's first bridge target and its number of targets.

    `landmarks` must be sorted with `_sort_landmarks`.
    """
    positions = _to_global_positions(landmarks)
    lengths = _bridge_lengths(rules)
    first_targets = np.searchsorted(positions, positions + lengths.start)
    return (
        first_targets,
        np.searchsorted(positions, positions + lengths.stop) - first_targets,
    )


def _generate_landmark_pairs(
    rules: PassageRules, turn: int, n_passes: int, block: pa.Table
) -> tuple[np.ndarray, _Occurrences]:
    """Return the bridge keys for pass `turn`, with their text, position and length.

    Positions are measured from one tile before the start of the text.
    """
    landmarks = _sort_landmarks(block.to_pandas())
    text = landmarks["text"].to_numpy()
    pos = landmarks["place"].to_numpy()
    source, tile = (
        landmarks[name].to_numpy(np.uint64) for name in ("source", "source_place")
    )
    landmark_hashes = mix64(mix64(source) + tile)
    first_targets, n_bridges = _find_bridge_targets(landmarks, rules)
    n_bridges[landmark_hashes % n_passes != turn] = 0
    left = np.repeat(np.arange(len(landmarks)), n_bridges)
    right = _concat_ranges(first_targets, n_bridges)
    keys = mix64(~landmark_hashes)[left] + landmark_hashes[right]
    return keys, (text[left], pos[left] + LANDMARK_WORDS, pos[right] - pos[left])


def _bridges_to_seeds(
    rules: PassageRules, ours: _Occurrences, firsts: _Occurrences
) -> pd.DataFrame:
    is_repeat = ours[0] != firsts[0]

    def get_endpoints(bridges: _Occurrences) -> tuple[np.ndarray, np.ndarray]:
        text, start, length = (component[is_repeat] for component in bridges)
        return np.tile(text, 2), np.append(start, start + length) - LANDMARK_WORDS

    (text, pos), (source, source_pos) = get_endpoints(ours), get_endpoints(firsts)
    negative_offset = np.minimum(np.minimum(pos, source_pos), 0)
    seeds = _build_seed_frame(
        text,
        source,
        pos - negative_offset,
        source_pos - negative_offset,
        rules.seed_words,
    )
    return seeds.drop_duplicates()


def _build_seed_frame(*columns: np.ndarray | int) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(SEEDS_SCHEMA.names, columns, strict=True)), copy=False)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
