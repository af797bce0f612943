"""Find and remove exact and near-duplicate passages across documents.

Every word k-mer is a seed, with k small enough that every passage contains one. A repeated seed is
joined only to its first occurrence in the corpus, so a passage in a million documents produces a
million anchors rather than all pairs. The words around each anchor are aligned first. Only for
candidate passages are the full texts joined, and their shared k-mers chained and aligned.

The first text containing a frequent seed may share nothing else with a later text. So when all
seeds in a span are frequent, the whole span of `min_words` is also used as a seed. This guarantees
that every word of every exact duplicate of at least `min_words` is found. For near-duplicates, each
pair of well-separated frequent seeds is joined to the first text containing that pair, regardless
of the words between them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.anchors import (
    LANDMARK_WORDS,
    PAIR_COLUMNS,
    SEED_COLUMNS,
    SEEDS_SCHEMA,
    SeededTexts,
    find_anchors,
)
from knotwork.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    to_bytes_and_offsets,
    rows_to_batches,
    slice_batches,
)
from knotwork.llm.chaining import Match, PassageRules, find_matches, may_be_passages
from knotwork.llm.corpus_counts import Corpus, gram_hashes, text_id
from knotwork.llm.documents import (
    SEPARATORS,
    doc_id,
    extract_matches,
    unpack_row_with_text,
    pack_row,
    drop_positions,
)
from knotwork.plans.joins import attach, skew_join, union_all
from knotwork.plans.staging import discard, staged, union_staged

_SKETCHES_SCHEMA = pa.schema({"id": pa.int64(), "sketch": pa.binary()})
_PROBE_BATCH_SIZE = 1000
_PASSAGES_SCHEMA = pa.schema(
    {
        "text_id": pa.binary(),
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        **dict.fromkeys(Match._fields, pa.int64()),
    }
)


def find_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return one row for each passage that also appears in an earlier document.

    Words [`start`, `end`) of `doc_id`, whose text digest is `text_id`, are within `n_edits` edits
    of words [`source_start`, `source_end`) of `source_doc_id`. Words are indexed from 0 and
    compared in lowercase, without ASCII punctuation. Earlier means a lower ID, with nulls last and
    ties broken by digest. An exact duplicate yields a single passage spanning its entire text.

    Null, empty and short texts have no passages, and repetition within a text is not reported.
    Rows with the same ID and text count as one document. Other columns are ignored, and empty
    input yields an empty result.
    """
    corpus = Corpus.of(docs)
    texts = SeededTexts.of(corpus, rules)

    def align_batches(batches: Batches) -> Batches:
        passages = (row for batch in batches for row in _align_pairs(batch, rules))
        return rows_to_batches(passages, _PASSAGES_SCHEMA)

    words = texts.table.selectExpr(
        "number AS id", "text_id AS digest", "doc_id", "words"
    )
    anchors = find_anchors(texts, rules)
    candidates = _stage_candidate_pairs(
        union_all(anchors).select(*PAIR_COLUMNS, *SEED_COLUMNS, "has_few"), texts, rules
    )
    discard(*anchors)
    pairs = attach(candidates, words, "source", "text")
    originals = texts.table.selectExpr("text_id", "doc_id AS original", "n_words")
    exact_duplicates = (
        skew_join(corpus.members.distinct(), originals, "text_id")
        .filter("NOT doc_id <=> original")
        .selectExpr(
            "text_id", "doc_id", "original", "0L", "n_words", "0L", "n_words", "0L"
        )
    )
    return map_batches(pairs, align_batches, _PASSAGES_SCHEMA).union(exact_duplicates)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in `passages`, and their trailing punctuation, from the texts in `docs`.

    All rows and columns are preserved. The first occurrence of a passage is kept because
    `find_passages` does not report it.
    """
    spans = passages.groupBy(F.struct("doc_id", "text_id").alias("key")).agg(
        F.expr("collect_set(struct(int(start) + 1 AS first, int(end) AS last)) AS cuts")
    )
    text = F.col("row.text")
    positions = F.flatten(
        F.transform("cuts", lambda span: F.sequence(span["first"], span["last"]))
    )
    remaining_text = F.concat(
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0),
        F.array_join(
            drop_positions(
                extract_matches(text, f"[^{SEPARATORS}]+[{SEPARATORS}]*"), positions
            ),
            "",
        ),
    )
    keyed_docs = docs.select(F.struct(doc_id(), text_id()).alias("key"), pack_row())
    cleaned_text = F.when(F.isnull("cuts"), text).otherwise(remaining_text)
    return unpack_row_with_text(
        skew_join(keyed_docs, spans, "key", "left"), cleaned_text
    )


def _stage_candidate_pairs(
    anchors: DataFrame, texts: SeededTexts, rules: PassageRules
) -> DataFrame:
    """Stage the text pairs that may share a passage, along with their candidate `seeds`.

    Most pairs with few seeds share only a phrase. Pruning them needs just one byte per word around
    a run of seeds: equal words map to equal bytes, so sketches never overestimate edit distance.
    """
    sketches = staged(
        map_batches(
            texts.table.select("number", "words"), _compute_sketches, _SKETCHES_SCHEMA
        )
    )
    probes = anchors.filter("has_few").drop("has_few")
    n_passes = texts.n_passes(probes.count() * 2 * (rules.reach + rules.max_edits))
    pass_id = F.pmod(F.xxhash64("source", "source_place"), F.lit(n_passes))
    filtered_probes = [
        staged(_filter_seeds(probes.filter(pass_id == i), sketches, rules))
        for i in range(n_passes)
    ]
    candidate_seeds = (
        anchors.filter("NOT has_few")
        .drop("has_few")
        .union(union_staged(filtered_probes))
    )
    pairs = staged(
        candidate_seeds.groupBy(*PAIR_COLUMNS).agg(
            F.collect_list(F.struct(*SEED_COLUMNS)).alias("seeds")
        )
    )
    discard(sketches, *filtered_probes)
    return pairs


def _compute_sketches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "words"):
        data, offsets = to_bytes_and_offsets(batch["words"])
        sketches = to_binary_array(
            (data.view(np.uint32) % 254).astype(np.uint8), offsets // 4
        )
        yield pa.record_batch([batch["number"], sketches], schema=_SKETCHES_SCHEMA)


def _filter_seeds(
    probes: DataFrame, sketches: DataFrame, rules: PassageRules
) -> DataFrame:
    """Keep the seeds in `probes` that may be part of a passage, based on the text `sketches`."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _PROBE_BATCH_SIZE):
                chunk = batch.slice(start, _PROBE_BATCH_SIZE)
                buffers = (
                    to_bytes_and_offsets(chunk[name])[0]
                    for name in ("text_sketch", "source_sketch")
                )
                mask = may_be_passages(
                    *(buffer.reshape(len(chunk), -1) for buffer in buffers), rules
                )
                yield chunk.select(SEEDS_SCHEMA.names).filter(mask).cast(SEEDS_SCHEMA)

    radius = rules.reach + rules.max_edits
    # Pad past the text boundaries with a different byte on each side; no word maps to either.
    for side, position_col, pad_byte in (
        ("source", "source_place", "x'fe'"),
        ("text", "place", "x'ff'"),
    ):
        before = f"substr({side}_sketch, greatest({position_col} - {radius}, 0) + 1, least({position_col}, {radius}))"
        after = f"substr({side}_sketch, {position_col} + 1, {radius})"
        context = F.expr(
            f"concat(lpad({before}, {radius}, {pad_byte}), rpad({after}, {radius}, {pad_byte}))"
        )
        probes = attach(probes, sketches, side).withColumn(f"{side}_sketch", context)
    return map_batches(probes, filter_batches, SEEDS_SCHEMA)


def _align_pairs(pairs: pa.RecordBatch, rules: PassageRules) -> Iterator[dict]:
    def decode_words(side: str) -> list[np.ndarray]:
        data, offsets = to_bytes_and_offsets(pairs[f"{side}_words"])
        return np.split(data.view(np.uint32), offsets[1:-1] // 4)

    ids = pairs.select(["text_digest", "text_doc_id", "source_doc_id"])
    pair_keys = ids.rename_columns(["text_id", "doc_id", "source_doc_id"]).to_pylist()
    all_seeds = np.column_stack(
        [field.to_numpy() for field in pairs["seeds"].flatten().flatten()]
    )
    seeds_by_pair = np.split(
        all_seeds, pairs["seeds"].value_lengths().to_numpy().cumsum()
    )
    for pair_key, known_seeds, words, source_words in zip(
        pair_keys, seeds_by_pair, *map(decode_words, PAIR_COLUMNS), strict=False
    ):
        seeds = _find_shared_seeds(words, source_words, known_seeds, rules.seed_words)
        matches = find_matches(words, source_words, seeds, rules) if len(seeds) else ()
        yield from (pair_key | match._asdict() for match in matches)


def _find_shared_seeds(
    words: np.ndarray,
    source_words: np.ndarray,
    known_seeds: np.ndarray,
    seed_length: int,
) -> np.ndarray:
    """Return the valid `known_seeds`, plus each shared k-mer with its first source position.

    A known seed whose k-mers differ is the edited start of a landmark. It is replaced by the
    matching k-mers in the rest of its tile.
    """
    hashes = gram_hashes(np.concatenate([words, source_words]), seed_length)
    text_hashes = hashes[: len(words) - seed_length + 1]
    source_hashes = hashes[len(words) :]

    def is_valid(seeds: np.ndarray) -> np.ndarray:
        text_pos, source_pos, _ = seeds.T
        hashes_match = text_hashes.take(text_pos, mode="clip") == source_hashes.take(
            source_pos, mode="clip"
        )
        return (
            hashes_match
            & (text_pos < len(text_hashes))
            & (source_pos < len(source_hashes))
        )

    first_positions = pc.index_in(
        pa.array(text_hashes), pa.array(source_hashes)
    ).to_numpy(zero_copy_only=False)
    shared_positions = (first_positions >= 0).nonzero()[0]
    valid_mask = is_valid(known_seeds)
    shared_seeds = np.full((len(shared_positions), 3), seed_length)
    shared_seeds[:, 0], shared_seeds[:, 1] = (
        shared_positions,
        first_positions[shared_positions],
    )
    if not valid_mask.all():
        tile_seeds = (
            known_seeds[~valid_mask, None] + np.outer(range(LANDMARK_WORDS), [1, 1, 0])
        ).reshape(-1, 3)
        known_seeds = np.concatenate(
            [known_seeds[valid_mask], tile_seeds[is_valid(tile_seeds)]]
        )
    return np.concatenate([known_seeds, shared_seeds])
