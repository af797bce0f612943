import re
from collections import Counter

from knotwork.llm.quality import QualityRules, assess_documents, filter_documents
from tests.llm.corpora import row_multiset, documents, edge_case_rows, random_text

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_metrics(doc_id, text) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_for_edge_cases(spark):
    rows = edge_case_rows() + [
        (20, "a b c a b c d\n \n \nx\nx\nx \n#*$ <b>", "a"),
        (21, "la " * 20_000, "a"),
        (22, "a\x0bb\x1cc\u2028d", "a"),
    ]
    result = assess_documents(documents(spark, rows))
    assert row_multiset(result, *METRIC_COLUMNS) == Counter(
        expected_metrics(*row[:2]) for row in rows
    )
    assert result.filter("kept = base_failed").count() == 0


def test_removes_per_host_boilerplate_and_depleted_documents(spark):
    menu = random_text("menu", 70)
    rows = [
        (n, f"{random_text(n, 80)}\nCopyright {2000 + n}, US!\n\n{menu}", None)
        for n in range(5)
    ]
    rows += [
        rows[0],
        (5, f"{menu.upper()}\n{random_text(5, 45)}", None),
        (0, random_text(6, 50), None),
    ]
    rows += [(7, f"{menu}\n{random_text(7, 45)}", "elsewhere")]
    rows += [(10 + n, random_text("copy", 60), None) for n in range(9)]
    docs = documents(spark, rows)

    filtered_df = filter_documents(docs)
    assert filtered_df.columns == docs.columns
    expected = [(n, random_text(n, 80) + "\n") for n in [0, *range(5)]] + [
        row[:2] for row in rows[7:]
    ]
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(expected)
    assessed_df = assess_documents(docs).filter("doc_id IN (1, 5)")
    assert row_multiset(
        assessed_df, "doc_id", "n_removed_lines", "n_removed_words", "depleted"
    ) == Counter([(1, 2, 73, False), (5, 1, 70, True)])
    lenient_df = filter_documents(docs, rules=QualityRules(max_line_share=0.9))
    assert row_multiset(lenient_df, "doc_id", "text", "source") == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert filter_documents(documents(spark, [])).count() == 0
