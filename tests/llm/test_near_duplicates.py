import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm import jobs
from knotwork.llm.corpus_counts import Corpus, Features, hash_words
from knotwork.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from knotwork.llm.weighted_sampling import (
    consistent_samples,
    inverse_document_frequency,
)
from knotwork.sources.store import read_table
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    tokenize_words,
)


def brute_force_near_duplicates(rows) -> Counter:
    """Compute the expected output of `near_duplicate_classes` by comparing all pairs of texts."""
    shingle_counts = {}
    for text in {row[1] or "" for row in rows}:
        words = tokenize_words(text)
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in starts
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    weights = {
        text: {
            s: n * inverse_document_frequency(doc_freq[s], len(shingle_counts))
            for s, n in counts.items()
        }
        for text, counts in shingle_counts.items()
    }
    totals = {
        text: sum(text_weights.values()) for text, text_weights in weights.items()
    }
    shared_shingles = {
        text: {s for s in counts if doc_freq[s] > 1}
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in weights}
    for a, b in combinations(weights, 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in shared_shingles[a] & shared_shingles[b]
        )
        if overlap and overlap >= 0.8 * (totals[a] + totals[b] - overlap):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    def build_expected_row(doc_id, text):
        ids = [row[0] for row in rows if (row[1] or "") in clusters[text or ""]]
        return (
            doc_id,
            min(
                (member_id for member_id in ids if member_id is not None), default=None
            ),
            len(ids),
        )

    return Counter(build_expected_row(*row[:2]) for row in rows)


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(f"{seed} {position}", 1)
    return " ".join(words)


def test_hash_words_ignores_case_and_punctuation_and_respects_text_boundaries():
    texts = ["Été, a-b", "", "c", "c", "...", "éTÉ a\nB!"]
    hashed = [
        np.frombuffer(packed.as_py(), np.uint32).tolist()
        for packed in hash_words(pa.array(texts))
    ]
    assert list(map(len, hashed)) == [3, 0, 1, 1, 0, 3]
    assert (
        hashed[0] == hashed[5]
        and hashed[2] == hashed[3]
        and len({*hashed[0], *hashed[2]}) == 4
    )


def test_counts_cover_all_distinct_texts_across_blocks(spark):
    rows = [
        (n, "all " + "more " * (n % 50) + random_text(n % 50, 1), "a")
        for n in range(200)
    ]
    feature_counts = Corpus.of(documents(spark, rows), block_bytes=4000).describe(
        lambda words: Features(words.astype(np.uint64) << 32, words),
        lambda words, features, counts: {"counts": counts},
        {"counts": pa.list_(pa.int64())},
    )
    assert {row.doc_id: row.counts for row in feature_counts.collect()} == {
        n: [50, *[sum(range(50))] * n, 1] for n in range(50)
    }


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 300).astype(np.uint64)
    a = rng.lognormal(0, 1, 300).astype(np.float32)
    b = a * rng.lognormal(0, spread, 300).astype(np.float32)
    samples_a = consistent_samples(keys, a, 8000)
    samples_b = consistent_samples(keys[::-1], b[::-1], 8000)
    collision_rate = (samples_a == samples_b).mean()
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )


def test_finds_all_duplicates_in_hot_buckets_and_transitive_chains(spark):
    base = random_text("crowd", 150)
    rows = [
        (n, apply_random_edits(apply_random_edits(base, n // 3, 4), -n, n % 3), "a")
        for n in range(90)
    ]
    rows += [(100, random_text("chain", 200), "a")]
    for n in range(101, 130):
        rows.append((n, apply_random_edits(rows[-1][1], n, 2), "a"))
    rows += [(200 + n, random_text(n, 30), "a") for n in range(300)]
    expected = brute_force_near_duplicates(rows)
    assert {1, 3, 30} == {size for *_, size in expected}
    assert (
        row_multiset(near_duplicate_classes(documents(spark, rows), tile_shingles=5000))
        == expected
    )


def test_clusters_edge_case_rows_and_keeps_one_row_per_class(spark):
    rows = edge_case_rows() + [
        (7, apply_random_edits(random_text(4, 30_000), 1, 100), None)
    ]
    rows += [(8, random_text(3, 55).upper(), "a")]
    rows += [(9, "Two words", "a"), (10, "two, WORDS!", "a"), (11, "two", "a")]
    docs = documents(spark, rows)
    assert row_multiset(near_duplicate_classes(docs)) == brute_force_near_duplicates(
        rows
    )
    joined_docs = docs.join(spark.range(-9, -7).toDF("doc_id"), "doc_id", "left_anti")
    deduplicated = drop_near_duplicates(joined_docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -5,
        1,
        1,
        2,
        4,
        7,
        8,
        9,
        11,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_corpus(spark, medium_folder):
    docs = read_table(spark, medium_folder, "documents").collect()
    assert row_multiset(
        jobs.near_duplicate_documents(spark, medium_folder)
    ) == brute_force_near_duplicates(docs)
