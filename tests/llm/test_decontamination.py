import random
import re
from collections import Counter, defaultdict

import pytest

from knotwork.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_matches(docs, items, window=10) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_key = "" if item_id is None else str(item_id)
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_key)
    results = Counter()
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        results[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(matched_ids)),
        ] += 1
    return results


def winnowing_matches(spark, docs, items, **options) -> Counter:
    benchmark = with_conflicting_columns(make_dataframe(spark, items, ITEMS_SCHEMA))
    rows = find_contamination(documents(spark, docs), benchmark, **options).collect()
    return Counter(
        (doc_id, n, tuple(positions), tuple(item_ids))
        for doc_id, n, positions, item_ids in rows
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 2)])
def test_finds_every_shared_window_among_near_misses(spark, window, gram):
    rng = random.Random(window)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "b,", "é"], [9, 4, 4, 1], k=n_words))

    items = [(n, make_text(n % 25 + 5)) for n in range(30)] + [
        (30, "é é"),
        (31, "é b é"),
    ]
    docs = [(n, make_text(n), "a") for n in range(120)]
    actual = winnowing_matches(spark, docs, items, window=window, gram=gram)
    assert actual == brute_force_matches(docs, items, window)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(random_text(4, 30_000).split()[-10:])
    items = [
        (1, random_text(1, 12)),
        (1, random_text(3, 10)),
        (10, suffix),
        (10, suffix),
        (2, None),
        (3, "?!"),
    ]
    items += [(None, "ÉTé"), (9, suffix.upper()), (4, random_text(2, 9) + " no")]
    rows = edge_case_rows()
    assert winnowing_matches(spark, rows, items) == brute_force_matches(rows, items)

    docs = documents(spark, rows)
    cleaned = drop_contaminated(docs, make_dataframe(spark, items, ITEMS_SCHEMA))
    assert cleaned.columns == docs.columns
    assert row_multiset(cleaned, "doc_id", "text", "source") == Counter(
        [*rows[2:6], rows[7]]
    )


def test_handles_empty_tables(spark):
    assert winnowing_matches(spark, [(1, "a b", "a")], []) == {(1, 2, (), ()): 1}
    assert not winnowing_matches(spark, [], [(1, "a b")])
