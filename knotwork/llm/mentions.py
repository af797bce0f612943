"""Rule-based detection of personal data (PII) and other candidate identifiers.

The patterns use possessive quantifiers and lookbehinds to match long runs of digits or letters in
linear time without growing the stack. They are equivalent to the simpler forms in their comments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.documents import doc_key, let, extract_matches, null_to_empty

BASE_KINDS = ("email", "ip", "card", "phone")
CANDIDATE = "identifier"
ADJACENT_NUMBERS = "numbers"

# Keywords that precede a credential in a configuration file or message.
_CREDENTIAL_NAMES = "password|passwd|secret|token|api_key|apikey"

# AWS access key ids and GitHub tokens, identified by their well-known prefixes.
_KEY_FORMATS = r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}"

_ALNUM = r"\p{L}\p{N}"

# Patterns by kind. Their order breaks ties between spans with the same start.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+){3}
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": (
        rf"(?<![A-Za-z0-9])(?:(?:{_KEY_FORMATS})(?![A-Za-z0-9])"
        r"|(?=[A-Za-z_/+-]{0,64}+[0-9])"
        rf"(?<=(?i:{_CREDENTIAL_NAMES})[\"']?[ ]?[=:][ ]?[\"']?)[A-Za-z0-9_/+-]{{8,}}+)"
    ),
    # Groups of digits, or a word containing a digit, an underscore or an at sign.
    CANDIDATE: (
        rf"(?<![{_ALNUM}_@./+-])"
        r"(?:\+?\(?[0-9]++(?:(?:[ .-]|[ ]?\(|\)[ ]?)[0-9]++(?![\p{L}_@/]))++"
        rf"|(?=[\p{{L}}./+-]*+[0-9_@])[{_ALNUM}_@]++(?:[./+-][{_ALNUM}_@]++)*+)"
    ),
}

KINDS = (*PATTERNS, ADJACENT_NUMBERS)

# A phone number followed by a space and more digits, and a card number in the usual four groups.
_LEADING_PHONE = r"\A\+(?:[ ().-]*+[0-9]){9,15}\.?[ ]"
_GROUPED_CARD = r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"

_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each distinct `key`'s spans: `kind`, `start`, `end`, `value`, `before` and `after`.

    Each kind is matched independently, left to right, and a match that fails validation is dropped
    without a retry. If it only failed because a leading or trailing phone or card number adjoins
    other numbers, the whole match is kept as `ADJACENT_NUMBERS`. Candidates that overlap a span of
    another kind are excluded. The result has one row per span. Offsets are 0-based code points,
    and `before` and `after` hold the surrounding text.
    """
    # Prefilter: no pattern can match a text that contains none of these.
    may_match = F.col("text").rlike("[0-9@_]|A[KS]IA")
    texts = docs.select(doc_key(), null_to_empty("text").alias("text")).filter(
        may_match
    )
    matches = F.concat(
        *(_matches_with_gaps(kind, pattern) for kind, pattern in PATTERNS.items())
    )
    # Deduplicate first so that each window partition is bounded by the length of one text.
    distinct_matches = (
        texts.select("key", F.inline(matches)).distinct().repartition("key")
    )
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    spans = (
        distinct_matches.withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(match_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "kind",
            F.when(_is_valid_match(), F.col("kind")).when(
                _has_adjacent_numbers(), ADJACENT_NUMBERS
            ),
        )
        .filter("kind IS NOT NULL")
    )
    is_candidate = F.col("kind") == CANDIDATE
    # Order candidates by their end offset so that all spans starting before it are in the frame.
    sweep_window = Window.partitionBy("key").orderBy(
        F.when(is_candidate, F.col("end") - 1).otherwise(F.col("start"))
    )
    max_span_end = F.max(F.when(~is_candidate, F.col("end")).otherwise(0)).over(
        sweep_window
    )
    return (
        spans.withColumn("is_free", ~is_candidate | (max_span_end <= F.col("start")))
        .filter("is_free")
        .select("key", "kind", "start", "end", "value", "before", "after")
    )


def _matches_with_gaps(kind: str, pattern: str) -> Column:
    """Return the matches of `pattern` in `text`, each with its `gap` from the previous match."""

    def build_match_structs(gaps: Column) -> Column:
        return F.transform(
            extract_matches(F.col("text"), pattern),
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(F.split("text", pattern), build_match_structs)


def _is_valid_match() -> Column:
    kind = F.col("kind")
    digits = _extract_digits(F.col("value"))
    return (
        F.when(
            kind == "ip",
            F.forall(F.split("value", r"\."), lambda n: n.cast("double") <= 255),
        )
        .when(kind == "card", _is_card(digits))
        .when(kind == "phone", F.size(digits).between(9, 15))
        .when(kind == CANDIDATE, F.length("value") >= _MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _has_adjacent_numbers() -> Column:
    kind, value = F.col("kind"), F.col("value")
    card_at_start, card_at_end = (
        _is_card(_extract_digits(F.regexp_extract(value, pattern, 0)))
        for pattern in (rf"\A{_GROUPED_CARD}[ ]", rf"[ ]{_GROUPED_CARD}\z")
    )
    return F.when(kind == "phone", value.rlike(_LEADING_PHONE)).when(
        kind == "card", card_at_start | card_at_end
    )


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, "[0-9]").cast("array<int>")


def _is_card(digits: Column) -> Column:
    # Luhn checksum: from the right, double every second digit and sum the digits of the result.
    terms = F.transform(
        F.reverse(digits),
        lambda d, index: F.when(index % 2 == 0, d)
        .when(d < 5, 2 * d)
        .otherwise(2 * d - 9),
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.size(digits).between(12, 19) & passes_luhn
