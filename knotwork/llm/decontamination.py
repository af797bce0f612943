"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Winnowing selects the minimum k-gram hash in each sliding window as a fingerprint, so two texts
that share a full window also share a fingerprint within it. Documents are joined to the benchmark
on fingerprint, and each hit is extended word by word in both directions, so no window is missed
and hash collisions cause no false positives. The module uses only built-in DataFrame functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A window is `window` consecutive words of a benchmark item, or the whole item if it is shorter.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.documents import (
    SEPARATORS,
    doc_key,
    let,
    sequence_from_one,
    null_to_empty,
    pack_row,
)
from knotwork.plans.joins import broadcast_if_small, skew_join, union_all
from knotwork.plans.staging import staged

_SEPARATOR_CHARS = re.sub(f"[^{SEPARATORS}]", "", "".join(map(chr, range(128))))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find the overlap between each row of `docs` and the `text` of the items in `benchmark`.

    Returns `doc_id`, `n_words`, `hit_words` (the sorted 0-based positions of the words in any
    matching window) and `item_ids` (the sorted ids of the matching items, as strings).

    Null text has no words, in both documents and items. Duplicate documents each get an output row.
    Benchmark rows with the same `item_id` count as one item, and a null `item_id` becomes the empty
    string. Other columns are ignored. Empty `docs` yields no rows; an empty benchmark, no hits.
    """
    hits = (
        _find_shared_spans(docs, benchmark, window, gram)
        .groupBy("key")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_words = F.size(_words()).cast("long").alias("n_words")
    positions = F.flatten(
        F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))
    )
    return skew_join(docs.select(doc_key(), n_words), hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce(F.sort_array(F.array_distinct(positions)), F.array()).alias(
            "hit_words"
        ),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no hits."""
    hit_keys = staged(
        _find_shared_spans(docs, benchmark, window, gram).select("key").distinct()
    )
    rows = docs.select(doc_key(), pack_row())
    return skew_join(rows, broadcast_if_small(hit_keys), "key", "left_anti").select(
        "row.*"
    )


def winnow(texts: DataFrame, gram: int, window: int) -> DataFrame:
    """Return one row per k-gram `fingerprint` of `words`, with its 1-based position in `place`.

    Hash windows are exploded into rows rather than kept in an array so that Spark uses codegen for
    the loop over them. Expressions are kept short because the JVM won't JIT-compile huge methods.
    """
    n_grams, start = window - gram + 1, F.col("start")
    windows = texts.withColumn("hashes", _gram_hashes(F.col("words"), gram)).withColumn(
        "start", F.explode(sequence_from_one(F.size("hashes") - n_grams + 1))
    )
    outgoing, *overlap, incoming = (
        F.get("hashes", start + i) for i in range(-2, n_grams - 1)
    )
    min_hash = incoming
    if overlap:
        # The fingerprint changes only when the minimum leaves the window or a smaller hash enters.
        overlap_min = F.least(*overlap) if len(overlap) > 1 else overlap[0]
        windows = windows.filter(
            (start == 1) | (outgoing <= overlap_min) | (incoming < overlap_min)
        )
        min_hash = F.least(overlap_min, incoming)
    offset = (
        F.array_position(F.slice("hashes", start, n_grams), min_hash).cast("int") - 1
    )
    return windows.select(
        *texts.columns, min_hash.alias("fingerprint"), (start + offset).alias("place")
    )


def _gram_hashes(words: Column, gram: int) -> Column:
    """Hash every `gram` consecutive words by recursively combining the hashes of both halves."""
    if gram == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    shift = gram // 2

    def combine_halves(hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - shift, F.lit(0))
        left_hashes = F.slice(hashes, 1, count)
        right_hashes = F.slice(hashes, shift + 1, count)
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return let(_gram_hashes(words, gram - shift), combine_halves)


def _find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return rows of `key`, `item_id` and word `span` that together cover all shared windows."""
    if not 1 <= gram <= window:
        raise ValueError("A gram has at least one word and at most those of a window")
    index, schemes = _index_benchmark(benchmark, window, gram)
    texts = docs.select(doc_key(), "text")
    tokenized = texts.select("key", _words().alias("words"))
    # Drop the words to avoid shuffling them; only documents with a hit are tokenized again.
    fingerprints = union_all(
        winnow(tokenized, *scheme).drop("words") for scheme in schemes
    )
    benchmark_fingerprints = broadcast_if_small(index.select("fingerprint"))
    hits = staged(
        skew_join(fingerprints, benchmark_fingerprints, "fingerprint", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("fingerprint", "place")).alias("hits"))
    )
    candidates = (
        skew_join(texts, broadcast_if_small(hits), "key")
        .select("key", "hits", _words().alias("words"))
        .select("key", "words", F.inline("hits"))
        .select(
            "key", "fingerprint", "place", _extract_context(window, gram).alias("here")
        )
    )
    start = F.col("place") - 1 - _common_prefix_length("here.behind", "there.behind")
    end = F.col("place") - 1 + _common_prefix_length("here.ahead", "there.ahead")
    return (
        skew_join(candidates, index, "fingerprint")
        .filter(end - start >= F.col("window"))
        .select(
            "key",
            "item_id",
            F.struct(start.alias("start"), end.alias("end")).alias("span"),
        )
    )


def _index_benchmark(
    benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, list]:
    """Return the benchmark's fingerprints with their context, and the (gram, window) pairs used.

    Items shorter than a window need denser fingerprints, and those shorter than a k-gram need
    a smaller k. Documents are winnowed once for each k-gram length in use.
    """
    items = staged(
        benchmark.select(
            null_to_empty("item_id").alias("item_id"), _words().alias("words")
        )
        .withColumn("window", F.least(F.size("words"), F.lit(window)))
        .withColumn("gram", F.least("window", F.lit(gram)))
    ).filter("window > 0")
    # This collects at most `gram` rows to the driver.
    schemes = sorted(items.groupBy("gram").agg(F.min("window")).collect()) or [
        (gram, window)
    ]
    index = union_all(
        winnow(items.filter(F.col("gram") == k), k, w) for k, w in schemes
    ).select(
        "fingerprint",
        "item_id",
        "window",
        _extract_context(window, gram).alias("there"),
    )
    return staged(index.distinct()), schemes


def _words() -> Column:
    """Split `text` into words. Translate-and-split is faster than matching, and also lowercases."""
    replacements = ascii_lowercase + " " * len(_SEPARATOR_CHARS)
    normalized = F.translate(
        null_to_empty("text"), ascii_uppercase + _SEPARATOR_CHARS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _extract_context(window: int, gram: int) -> Column:
    """Return the `words` before `place` (reversed) and from `place` on, within a window's range."""
    context_start = F.greatest(F.col("place") - (window - gram), F.lit(1))
    return F.struct(
        F.reverse(
            F.slice("words", context_start, F.col("place") - context_start)
        ).alias("behind"),
        F.slice("words", "place", window).alias("ahead"),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1
