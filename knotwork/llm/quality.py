"""Compute text quality metrics and remove per-host boilerplate lines.

Lines are normalized, hashed and counted once per distinct text within each host. Lines above the
frequency thresholds are removed as boilerplate, and documents that lose too much text as a result
are rejected. The module uses only DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import column
from knotwork.llm.documents import (
    doc_key,
    let,
    extract_matches,
    sequence_from_one,
    null_to_empty,
    unpack_row_with_text,
    pack_row,
    drop_positions,
)
from knotwork.plans.joins import broadcast_if_small, skew_join
from knotwork.plans.staging import staged

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        max_line_texts: A line is boilerplate if it appears in more than this many of its host's
            distinct texts and also exceeds `max_line_share`.
        max_line_share: The same threshold as a fraction of the host's distinct texts.
        min_words_left: A document is `depleted` if line removal leaves fewer words than this.
        max_removed_share: A document is also `depleted` if line removal drops more than this
            fraction of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_texts: int = 4
    max_line_share: float = 0.005
    min_words_left: int = 40
    max_removed_share: float = 0.5


def assess_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id` with quality metrics and flags for its full text.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words`, `n_removed_lines` and `n_removed_words`. A
    document is `kept` unless it is flagged as `base_failed` or `depleted`.

    Exact duplicates count as one text, so they do not inflate line frequencies, and each of their
    rows gets the same result. Null or empty texts have no words and fail. Null hosts form one
    group, and null IDs pass through. Other columns are ignored. Empty input yields an empty result.
    """
    return (
        _apply_quality_rules(docs, host, rules)
        .select("key.doc_id", "*")
        .drop("key", "row", "removed_lines")
    )


def filter_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows kept by `assess_documents`, with all columns and no boilerplate lines."""
    text = F.col("row.text")
    removed_lines = F.col("removed_lines")
    remaining_text = F.array_join(
        drop_positions(F.split(text, "\n"), removed_lines), "\n"
    )
    cleaned_text = F.when(removed_lines.isNull(), text).otherwise(remaining_text)
    return unpack_row_with_text(
        _apply_quality_rules(docs, host, rules).filter("kept"), cleaned_text
    )


def _apply_quality_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    keyed_docs = docs.select(
        doc_key(),
        F.xxhash64(column(host)).alias("host"),
        null_to_empty("text").alias("text"),
        pack_row(),
    )
    # The `inline` generator computes the metrics once, no matter how many filters reference them.
    with_metrics = keyed_docs.select(
        "key", "host", "row", F.inline(F.array(_text_metrics(F.col("text"))))
    )
    n_words = F.col("n_words")
    n_removed = F.coalesce("removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = (n_removed > 0) & (n_words - n_removed < rules.min_words_left)
    is_depleted = is_too_short | (n_removed > rules.max_removed_share * n_words)
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_depleted,
        "depleted": is_depleted,
        "n_removed_lines": F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed,
    }
    return (
        skew_join(
            with_metrics,
            _find_boilerplate_lines(keyed_docs, rules),
            ["key", "host"],
            "left",
        )
        .withColumns(result_columns)
        .drop("host", "removed_words")
    )


def _find_boilerplate_lines(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `removed_lines` (1-based) and `removed_words` for each `key` with boilerplate."""
    raw_lines = keyed_docs.select("key", "host", "text").select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("index", "line")
    )
    lines = staged(
        raw_lines.select(
            "key",
            "host",
            (F.col("index") + 1).alias("number"),
            let(
                _normalize_line(F.col("line")), lambda s: F.when(s != "", F.xxhash64(s))
            ).alias("line"),
            F.regexp_count("line", F.lit(_WORD)).alias("n_words"),
        )
    )
    n_texts = F.count_distinct("key.text_hash")
    host_counts = (
        lines.filter("number = 1").groupBy("host").agg(n_texts.alias("host_texts"))
    )
    line_counts = (
        lines.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(n_texts.alias("texts"))
    )
    boilerplate = staged(
        skew_join(
            line_counts.filter(F.col("texts") > rules.max_line_texts),
            host_counts,
            "host",
        )
        .filter(F.col("texts") > rules.max_line_share * F.col("host_texts"))
        .select("line", "host")
    )
    return (
        skew_join(lines, broadcast_if_small(boilerplate), ["line", "host"], "left_semi")
        .groupBy("key", "host")
        .agg(F.collect_set(F.struct("number", "n_words")).alias("lines"))
        .selectExpr(
            "key",
            "host",
            "lines.number AS removed_lines",
            "aggregate(lines.n_words, 0L, (total, n) -> total + n) AS removed_words",
        )
    )


def _normalize_line(line: Column) -> Column:
    """Keep only lowercased letters, so lines that differ only in dates or counters still match."""
    return F.lower(F.regexp_replace(line, r"[^\p{L}\p{M}]+", ""))


def _text_metrics(text: Column) -> Column:
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                nonblank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(extract_matches(text, _WORD), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to make duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset - 1] for offset in range(_REPEAT_WINDOW))
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = F.transform(
        sequence_from_one(F.size(words) - _REPEAT_WINDOW + 1), hash_ngram
    )
    return let(F.sort_array(ngrams), count_covered_words)
