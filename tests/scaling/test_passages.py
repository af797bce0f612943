from pathlib import Path
from unittest.mock import Mock

import numpy as np

from knotwork import files
from knotwork.llm import chaining
from knotwork.llm.chaining import Match, PassageRules, find_matches, may_be_passages
from knotwork.llm.passages import find_passages
from knotwork.plans.staging import shared_folder
from tests.llm.corpora import row_multiset, documents, random_text
from tests.llm.test_passages import corrupt_words


def test_staging_duplicate_seeds_uses_less_disk_than_input_text(spark, monkeypatch):
    def count_staged_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(shared_folder(spark)).rglob("*.parquet")
        )

    rows = [(n, f"page{n} {random_text(n // 2, 5000)}", "a") for n in range(40)]
    monkeypatch.setattr(files, "remove_own", Mock())
    bytes_before = count_staged_bytes()
    result = find_passages(documents(spark, rows))
    assert sorted(
        row_multiset(result, "doc_id", "source_doc_id", "start", "end").elements()
    ) == [(n + 1, n, 1, 5001) for n in range(0, 40, 2)]
    assert count_staged_bytes() - bytes_before < sum(len(text) for _, text, _ in rows)


def test_multi_pass_results_match_single_pass(spark, monkeypatch):
    rows = []
    for first_doc_id in range(0, 300, 30):
        words = random_text(f"quilt {first_doc_id}", 60).split()
        excerpts = [" ".join(words[start : start + 40]) for start in range(0, 21, 5)]
        # The last text contains synthetic word corruptions.
        texts = [*excerpts * 3, " ".join(words), corrupt_words(words, range(5, 60, 10))]
        rows += [
            (n, f"{random_text(n, 30)} {text}", "a")
            for n, text in enumerate(texts, first_doc_id)
        ]
    docs = documents(spark, rows)
    expected = row_multiset(find_passages(docs))
    monkeypatch.setattr("knotwork.llm.anchors.SeededTexts.n_passes", lambda *_: 3)
    assert len(expected) == 10 and row_multiset(find_passages(docs)) == expected


def test_prefilter_bounds_agree_with_full_alignment():
    rng = np.random.default_rng(0)
    rules = PassageRules()
    words, noise = rng.integers(30, size=(2, 900, 300), dtype=np.uint8)
    mutated = np.where(rng.random(words.shape) < rng.random((900, 1)), noise, words)
    skips = np.cumsum(rng.random(words.shape) < 0.05, axis=1)[:, :250]
    source_words = np.take_along_axis(
        mutated, np.arange(250) + skips - skips[:, [125]], axis=1
    )
    min_costs = (
        chaining._end_costs(words[:, :250], source_words, rules).min(axis=1).astype(int)
    )
    lengths = np.arange(101)
    forward_scores, backward_scores = np.hsplit(
        np.where(min_costs > 25, -1000, lengths[:, None] - 4 * min_costs), 2
    )
    expected = (forward_scores[:, None] + backward_scores)[
        lengths[:, None] + lengths >= 50
    ].max(axis=0) >= 0
    assert 100 < expected.sum() < 800
    assert (
        may_be_passages(words[:, :250], source_words, rules).tolist()
        == expected.tolist()
    )


def test_skips_alignment_when_repeated_line_occurs_once_in_source(monkeypatch):
    source = np.arange(200, dtype=np.uint32)
    seeds = np.array([[start, 90, 14] for start in range(0, 7000, 14)])
    monkeypatch.setattr(chaining, "_extend", spy_extend := Mock(wraps=chaining._extend))
    assert not list(
        find_matches(np.tile(source[90:104], 500), source, seeds, PassageRules())
    )
    assert spy_extend.call_count == 0


def test_aligns_passage_at_shared_word_threshold():
    source = np.arange(50, dtype=np.uint32)
    words = np.where(source % 5 == 3, source + 100, source)
    seeds = np.array([[start, start, 4] for start in range(4, 45, 5)])
    assert list(find_matches(words, source, seeds, PassageRules())) == [
        Match(0, 50, 0, 50, 10)
    ]
