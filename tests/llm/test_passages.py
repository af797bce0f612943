import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from knotwork.llm import chaining, jobs
from knotwork.llm.chaining import (
    Match,
    PassageRules,
    chain_anchors,
    find_matches,
    merge_seeds,
)
from knotwork.llm.passages import find_passages, remove_passages
from knotwork.sources.store import read_table
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    tokenize_words,
)

PASSAGE_COLUMNS = (
    "doc_id start end source_doc_id source_start source_end n_edits".split()
)


def edit_distance(a, b) -> int:
    row = np.arange(len(b) + 1)
    steps = np.arange(len(b) + 1)
    b = np.array(b)
    for word in a:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != word)))
        row = np.minimum.accumulate(row - steps) + steps
    return row[-1]


def corrupt_words(words: list[str], positions) -> str:
    """Join `words` into a text, appending 'x' to those at `positions` as synthetic edits."""
    return " ".join(
        f"{word}x" if i in positions else word for i, word in enumerate(words)
    )


def assert_sound_and_complete(docs, passages):
    """Assert that passages meet their edit bounds and cover all 50-word repeats of earlier docs."""
    words = {doc[0]: tokenize_words(doc[1]) for doc in docs}
    covered = defaultdict(set)
    for passage in passages:
        target_words = words[passage.doc_id][passage.start : passage.end]
        source_words = words[passage.source_doc_id][
            passage.source_start : passage.source_end
        ]
        assert (
            passage.source_doc_id < passage.doc_id
            and len(target_words) == passage.end - passage.start >= 50
        )
        assert (
            target_words == source_words
            or edit_distance(target_words, source_words) <= passage.n_edits
        )
        assert 5 * passage.n_edits <= max(len(target_words), len(source_words))
        covered[passage.doc_id].update(range(passage.start, passage.end))
    seen = set()
    for doc_id, doc_words in sorted(words.items()):
        window_hashes = [
            hash(tuple(doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        for start, window_hash in enumerate(window_hashes):
            assert window_hash not in seen or covered[doc_id].issuperset(
                range(start, start + 50)
            )
        seen.update(window_hashes)


def test_merges_contiguous_seeds_on_same_diagonal_into_one_anchor():
    seeds = np.array([[10, 0, 50], [12, 2, 6], [60, 50, 6], [67, 57, 6], [0, 3, 6]])
    expected = [Match(0, 6, 3, 9), Match(10, 66, 0, 56), Match(67, 73, 57, 63)]
    assert sorted(merge_seeds(seeds)) == expected


@pytest.mark.parametrize("seed", range(10))
def test_best_chain_score_matches_quadratic_dynamic_programming(seed):
    rng = random.Random(seed)
    spans = [
        (rng.randrange(300), rng.randrange(300), rng.randint(1, 20)) for _ in range(80)
    ]
    anchors = sorted(Match(x, x + size, y, y + size) for x, y, size in spans)

    def gap_cost(a: Match, b: Match) -> float:
        gaps = b.start - a.end, b.source_start - a.source_end
        return 0.1 * sum(gaps) if min(gaps) >= 0 else np.inf

    best_scores = []
    for anchor in anchors:
        gains = (
            score - gap_cost(anchors[i], anchor) for i, score in enumerate(best_scores)
        )
        best_scores.append(anchor.n_words + max([0, *gains]))
    chains = chain_anchors(anchors, 0.1)
    score = sum(anchor.n_words for anchor in chains[0]) - sum(
        map(gap_cost, chains[0], chains[0][1:])
    )
    assert score == pytest.approx(max(best_scores))
    assert sorted(sum(chains, [])) == anchors


def test_extends_single_seed_across_edits_in_both_directions():
    source = list(range(100))
    words = [
        500,
        501,
        *source[5:20],
        502,
        *source[21:60],
        *source[62:80],
        503,
        *source[80:90],
        504,
    ]
    texts = (np.array(text, np.uint32) for text in (words, source))
    matches = find_matches(*texts, np.array([[27, 30, 6]]), PassageRules())
    assert list(matches) == [Match(2, 86, 5, 90, 4)]


def test_finds_fuzzy_frequent_periodic_and_composite_passages(spark):
    passage = random_text("passage", 125).split()
    fuzzy = [word if i % 14 != 13 else "other word" for i, word in enumerate(passage)]
    rows = [
        (0, " ".join(passage)),
        (1, f"{random_text(1, 40)} {' '.join(fuzzy)} {random_text(2, 9)}"),
    ]
    # Every seed of the composite passage first occurs in a document with only 30 of its words.
    composite = random_text("quilt", 50).split()
    rows += [
        (10 + n, f"{random_text(10 + n, 40)} {' '.join(composite[20 * n :][:30])}")
        for n in range(2)
    ]
    rows += [
        (20 + n, f"{random_text(20 + n, n)} {' '.join(composite)} {random_text(-n, 7)}")
        for n in range(150)
    ]
    rows += [
        (200, "la di " * 60),
        (201, "di la " * 3000),
        (202, f"{random_text('self', 60)} " * 2),
    ]
    rows += [
        (300 + n, f"{random_text(300 + n, 30)} {random_text('short', 49)}")
        for n in range(2)
    ]
    passages = find_passages(documents(spark, [(*row, "a") for row in rows])).collect()
    assert_sound_and_complete(rows, passages)
    assert {row.doc_id for row in passages} == {1, *range(21, 170), 201}
    assert [(row.start, row.source_end) for row in passages if row.doc_id == 1] == [
        (40, 125)
    ]
    assert sum(20 < row.doc_id < 170 for row in passages) < 2 * 150


def test_finds_edited_copies_of_frequent_passages(spark):
    rows = []
    for first_id in range(0, 400, 10):
        passage = random_text(f"quoted {first_id}", 60)
        rows += [
            (first_id + n, f"{random_text(first_id + n, 9)} {passage}")
            for n in range(9)
        ]
        rows += [(first_id + 9, corrupt_words(passage.split(), range(5, 60, 10)))]
    passages = find_passages(documents(spark, [(*row, "a") for row in rows])).collect()
    assert_sound_and_complete(rows, passages)
    assert {row.doc_id for row in passages} == {n for n in range(400) if n % 10}


def test_finds_source_of_edited_copy_despite_earlier_excerpts(spark):
    rows, expected = [], set()
    cases = [(50, 30, 20, [25]), (60, 40, 5, [30]), (70, 45, 5, range(5, 70, 10))]
    for case, (n_words, excerpt_len, step, edits) in enumerate(cases * 5):
        passage, first_id = random_text(f"quilt {case}", n_words).split(), 100 * case
        excerpts = [
            passage[start : start + excerpt_len]
            for start in range(0, n_words - excerpt_len + 1, step)
        ]
        texts = [
            *map(" ".join, excerpts * 3 + [passage] * 3),
            corrupt_words(passage, edits),
        ]
        rows += [
            (n, f"{random_text(n, 25 + n % 7)} {text}")
            for n, text in enumerate(texts, first_id)
        ]
        expected |= {(doc_id, n_words) for doc_id, _ in rows[-3:]}
    passages = find_passages(documents(spark, [(*row, "a") for row in rows])).collect()
    assert_sound_and_complete(rows, passages)
    assert {(row.doc_id, row.end - row.start) for row in passages} == expected


def test_finds_copies_at_minimum_identity_threshold(spark):
    rng = random.Random(8)
    cases = [(100, range(3, 100, 7)), (100, range(2, 100, 5)), (50, range(3, 50, 5))]
    cases += [(n, rng.sample(range(1, n - 1), n // 5)) for n in [50, 60, 100] * 20]
    rows = []
    for case, (n_words, edits) in enumerate(cases):
        original, longer = (
            random_text(f"{kind} {case}", n_words).split() for kind in "ab"
        )
        shorter = " ".join(word for i, word in enumerate(longer) if i not in edits)
        texts = [
            " ".join(original),
            corrupt_words(original, edits),
            shorter,
            " ".join(longer),
        ]
        rows += [
            (n, f"{random_text(n, 10 + n % 5)} {text}")
            for n, text in enumerate(texts, 4 * case)
        ]
    passages = find_passages(documents(spark, [(*row, "a") for row in rows])).collect()
    assert_sound_and_complete(rows, passages)
    assert {row.doc_id for row in passages} == set(range(1, len(rows), 2))


def test_removes_repeated_passages_from_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (5, f"- Hi, é! {random_text(1, 70).upper()}... bye.", None)
    ]
    rows += [(6, random_text(2, 60), "a")]
    rows += [(0, random_text(3, 55), "a"), (7, f"{random_text(4, 30_000)} end", "a")]
    docs = documents(spark, rows)
    passages = find_passages(docs)
    assert row_multiset(passages, *PASSAGE_COLUMNS) == Counter(
        [
            (5, 2, 72, 1, 0, 70, 0),
            (6, 0, 60, 1, 0, 60, 0),
            (None, 0, 55, 0, 0, 55, 0),
            (2**62, 0, 30_000, 7, 0, 30_000, 0),
        ]
    )
    cleaned = remove_passages(docs, passages)
    changed_texts = {6: "", 9: "", 10: "- Hi, é! bye.", 11: ""}
    assert cleaned.columns == docs.columns
    assert row_multiset(cleaned, "doc_id", "text") == Counter(
        (row[0], changed_texts.get(i, row[1])) for i, row in enumerate(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_passages(documents(spark, [])).count() == 0


def test_job_finds_all_repeated_passages_in_sample_corpus(spark, medium_folder):
    docs = read_table(spark, medium_folder, "documents").collect()
    assert_sound_and_complete(
        docs, jobs.repeated_passages(spark, medium_folder).collect()
    )


def test_prunes_scattered_short_matches_without_aligning_each(monkeypatch):
    source = np.arange(4000, dtype=np.uint32)
    words = np.arange(5000, 9000, dtype=np.uint32)
    starts = range(0, 3800, 100)
    for start in starts:
        words[start : start + 12] = source[start : start + 12]
    words[3900:3960] = source[3900:3960]
    seeds = np.array([*([start, start, 12] for start in starts), [3900, 3900, 60]])
    monkeypatch.setattr(
        chaining, "_end_costs", end_costs_spy := Mock(wraps=chaining._end_costs)
    )
    matches = find_matches(words, source, seeds, PassageRules())
    assert list(matches) == [Match(3900, 3960, 3900, 3960)]
    assert end_costs_spy.call_count == 1
