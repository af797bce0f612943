"""Detect and redact personal data (PII) using rules and bootstrapped context patterns.

Rule matches serve as seeds. The words around each mention are lexical patterns, and patterns and
values form a bipartite graph. The two sides are scored alternately: patterns by their values, and
values by their reliable patterns (Agichtein and Gravano, 2000; Pantel and Pennacchiotti, 2006).
This discovers identifiers in formats that no rule covers, which in turn yield new patterns. The
module uses only DataFrame functions.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.documents import doc_key, let, unpack_row_with_text, pack_row
from knotwork.llm.mentions import CANDIDATE, KINDS, find_mentions
from knotwork.plans.joins import broadcast_if_small, skew_join
from knotwork.plans.staging import discard, staged


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters that limit seed expansion.

    Attributes:
        min_confidence: Minimum score for a reliable pattern or a discovered value.
        min_support: Minimum number of distinct known values of one kind for a reliable pattern.
        doubt: Pseudocount of unknown values added to each pattern to penalize rare patterns.
        min_context_share: Minimum fraction of a value's patterns that must be reliable, so that
            a common token is not flagged because of one chance context among thousands.
        decay: Factor applied to scores at each iteration away from the seeds.
        generations: Maximum number of iterations. Later ones suffer from semantic drift.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    doubt: float = 2.0
    min_context_share: float = 0.05
    decay: float = 0.95
    generations: int = 4


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per span: document `key`, `kind`, `start`, `end`, `like` and `confidence`.

    Rules detect the kinds email, ip, card, phone and secret with a confidence of 1, and the kind
    numbers when a phone or card number continues into other digit groups. `seeds` optionally adds
    known identifiers as rows of `kind` and `value`. Every occurrence of these and of discovered
    values has the kind identifier, with `like` set to the kind of its seeds. Spans of different
    kinds may overlap. Offsets are 0-based code points, and `end` is exclusive.

    Null and empty texts have no spans. Duplicate rows share a `key` and count once, as do duplicate
    values, so duplicates add no evidence. If kinds tie for a value, the last alphabetically is
    used. Seeds containing a null and other columns are ignored. Empty input yields an empty result.
    """
    mentions = staged(find_mentions(docs))
    known_values = mentions.filter(F.col("kind") != CANDIDATE).select("value", "kind")
    if seeds is not None:
        known_values = known_values.union(seeds.select("value", "kind").dropna())
    scores = _expand_seeds(mentions, known_values, bootstrap).toDF(
        "value", "like", "confidence"
    )
    is_rule_match = F.col("kind") != CANDIDATE
    return (
        skew_join(mentions, scores, "value", "left")
        .filter(is_rule_match | F.col("like").isNotNull())
        .withColumn(
            "like", F.when(is_rule_match, F.col("kind")).otherwise(F.col("like"))
        )
        .select("key", "kind", "start", "end", "like", "confidence")
    )


def spans_by_document(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `spans` (start, kind, end), sorted by start and kind."""
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    ranked_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, "kind", "end"))
    )
    sorted_spans = F.transform(ranked_spans, lambda span: span.dropFields("rank"))
    spans = detections.groupBy("key").agg(sorted_spans.alias("spans"))
    return skew_join(docs.select(doc_key()), spans, "key", "left").select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each detected span with a tag like [EMAIL], keeping all rows and columns of `docs`.

    Overlapping spans are merged and take the tag of the first, with ties going to the longest.
    Texts with no spans are unchanged.
    """
    span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = F.when(
        F.col("start") >= F.col("resume"), F.struct("resume", "start", "kind")
    )
    edits = staged(
        detections.withColumn("resume", F.coalesce(previous_end, F.lit(0)))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(edit)).alias("edits"),
            F.max("end").alias("last_end"),
        )
    )
    text = F.col("row.text")

    def apply_edits(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_edit(edit: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(edit["kind"]), F.lit("]"))
            return F.concat(slice_text(edit["resume"], edit["start"]), tag)

        suffix = slice_text(F.col("last_end"), F.length(text))
        return F.concat_ws("", F.transform("edits", render_edit), suffix)

    # UTF-32 is fixed-width, so slicing needs no scan and the cost stays linear with many spans.
    redacted_text = F.when(F.isnull("edits"), text).otherwise(
        let(F.encode(text, "UTF-32"), apply_edits)
    )
    keyed_docs = docs.select(doc_key(), pack_row())
    return unpack_row_with_text(
        skew_join(keyed_docs, broadcast_if_small(edits), "key", "left"), redacted_text
    )


def _expand_seeds(
    mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `score` of every seed or discovered `value`."""
    edges = staged(
        mentions.select(
            "value", F.explode(_context_patterns()).alias("pattern")
        ).distinct()
    )
    seed_score = F.lit(1.0).alias("score")
    scores = staged(seeds.groupBy("value").agg(F.max("kind").alias("kind"), seed_score))
    for _ in range(bootstrap.generations):
        discovered = staged(_discover_values(edges, scores, bootstrap))
        if discovered.isEmpty():
            break
        scores = scores.union(discovered)
    discard(edges)
    return scores


def _discover_values(
    edges: DataFrame, scores: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Score patterns from the known values, then score unknown values from those patterns."""
    scored_edges = skew_join(edges, scores, "value", "left")
    evidence = F.when(F.col("kind").isNotNull(), F.struct("weight", "n_values", "kind"))
    reliable_patterns = (
        scored_edges.groupBy("pattern", "kind")
        .agg(F.sum("score").alias("weight"), F.count("*").alias("n_values"))
        .groupBy("pattern")
        .agg(
            F.max(evidence).alias("best"),
            (F.sum("n_values") + bootstrap.doubt).alias("trials"),
        )
        .filter(F.col("best.n_values") >= bootstrap.min_support)
        .selectExpr("pattern", "best.kind", "best.weight / trials AS confidence")
        .filter(F.col("confidence") >= bootstrap.min_confidence)
    )
    unlabeled_edges = scored_edges.filter("kind IS NULL").select("value", "pattern")
    noisy_or_score = bootstrap.decay * (1 - F.product(1 - F.col("confidence")))
    return (
        skew_join(unlabeled_edges, reliable_patterns, "pattern", "left")
        .groupBy("value", "kind")
        .agg(F.round(noisy_or_score, 6).alias("score"), F.count("*").alias("n"))
        .groupBy("value")
        .agg(F.max(F.struct("score", "kind", "n")).alias("best"), F.sum("n").alias("n"))
        .filter(F.col("best.score") >= bootstrap.min_confidence)
        .filter(F.col("best.n") >= bootstrap.min_context_share * F.col("n"))
        .select("value", "best.kind", "best.score")
    )


def _context_patterns() -> Column:
    """Build a mention's same-line contexts: one or two words before, two after, or one per side."""
    word = r"\p{L}++"
    separator = r"[^\p{L}\p{N}\n]*+"
    placeholder = F.lit("\n")

    def extract_context(side: str, pattern: str) -> Column:
        normalized = F.lower(F.regexp_replace(side, r"[ \t]+", " "))
        return F.nullif(F.regexp_extract(normalized, pattern, 0), F.lit(""))

    def words_before(n_words: int) -> Column:
        return extract_context("before", (word + separator) * n_words + r"\z")

    def words_after(n_words: int) -> Column:
        return extract_context("after", r"\A" + (separator + word) * n_words)

    return F.array_compact(
        F.array(
            F.concat(words_before(1), placeholder),
            F.concat(words_before(2), placeholder),
            F.concat(words_before(1), placeholder, words_after(1)),
            F.concat(placeholder, words_after(2)),
        )
    )
