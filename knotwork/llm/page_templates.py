"""Extract the main text of web pages by inferring each host's template.

Tokens that a template renders together occur equally often on every page, so tokens with the same
occurrence vector over a host's pages form an equivalence class. The large, frequent classes that
are ordered and properly nested make up the template, and the content in the gaps between their
tokens is data (Arasu and Garcia-Molina, Extracting Structured Data from Web Pages, 2003).

Vectors are compared by a hash that supports partial aggregation, and all other statistics are
ordinary aggregates too, so the pages of a large host are never collected into a single task.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.batches import Batches, map_batches, rows_to_batches, slice_batches
from knotwork.llm.documents import null_to_empty
from knotwork.llm.markup import Token, tokenize_page
from knotwork.llm.page_layout import Template
from knotwork.plans.joins import broadcast_if_small, skew_join
from knotwork.plans.partitions import repartition_if_small
from knotwork.plans.ranking import first_per_group
from knotwork.plans.staging import discard, staged

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]+)"

_OCCURRENCES_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "content": pa.int64(),
        "token": pa.list_(pa.int64()),
        "times": pa.list_(pa.int32()),
        "is_tag": pa.list_(pa.bool_()),
    }
)
_SLOT_VALUE_TYPE = pa.struct(
    dict.fromkeys(["class_id", "gap", "value", "chars", "link_chars"], pa.int64())
)
_TEMPLATE_MATCHES_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "content": pa.int64(),
        "broken": pa.list_(pa.int64()),
        "filled": pa.list_(_SLOT_VALUE_TYPE),
    }
)
_TEXTS_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for template inference.

    Attributes:
        min_pages: Minimum number of a host's distinct pages that a class must appear on.
        min_share: Minimum fraction of a host's distinct pages that a class must appear on.
        max_broken_share: A class is invalid if it is out of order or improperly nested on more
            than this fraction of the pages it appears on.
        max_link_share: A slot is boilerplate, such as a menu or rotating ad, if more than this
            fraction of its text is link text.
        min_novel_share: A slot is also boilerplate if its fraction of distinct values is below this.
    """

    min_pages: int = 4
    min_share: float = 0.2
    max_broken_share: float = 0.1
    max_link_share: float = 0.7
    min_novel_share: float = 0.2


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` of its `html`, one line per block.

    Excludes template text, boilerplate slots, anything marked up as a menu, header, footer,
    sidebar, notice, ad, form or comment, and everything outside the main element.

    Null or empty pages yield an empty string, and long pages are never truncated. If the URL is
    null or the host has few pages, only the page's own markup and text are used. Duplicate rows
    each get a result, but pages with the same content count once towards a template. Other
    columns are ignored, and empty input yields an empty result.
    """

    def extract_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            texts = [
                template.main_text(tokens)
                for _, tokens, template in _parse_pages(batch)
            ]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], texts], schema=_TEXTS_SCHEMA
            )

    templates = broadcast_if_small(infer_templates(pages, rules))
    return map_batches(
        skew_join(_with_host_hash(pages), templates, "host", "left"),
        extract_texts,
        _TEXTS_SCHEMA,
    )


def infer_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the valid `classes` per hashed `host`, each with its ordered `tokens` and `slots`.

    Row size is bounded: a host has at most 1 / `min_share` times the tokens of an average page.
    """
    host_pages = (
        _with_host_hash(pages).filter("host IS NOT NULL").select("host", "html")
    )
    occurrences = staged(
        _deduplicate_pages(map_batches(host_pages, _count_tokens, _OCCURRENCES_SCHEMA))
    )
    classes = staged(_equivalence_classes(occurrences, rules))
    candidates = staged(_collect_classes_by_host(classes, "tokens"))
    with_classes = skew_join(host_pages, broadcast_if_small(candidates), "host")
    matches = staged(
        _deduplicate_pages(
            map_batches(with_classes, _match_templates, _TEMPLATE_MATCHES_SCHEMA)
        )
    )

    violations = matches.select("host", F.explode("broken").alias("class_id")).groupBy(
        "host", "class_id"
    )
    valid_classes = (
        classes.join(violations.count(), ["host", "class_id"], "left")
        .filter(
            F.coalesce("count", F.lit(0)) <= rules.max_broken_share * F.col("support")
        )
        .join(_slots(matches, rules), ["host", "class_id"], "left")
    )
    templates = staged(_collect_classes_by_host(valid_classes, "tokens", "slots"))
    discard(occurrences, classes, candidates, matches)
    return templates


def _with_host_hash(pages: DataFrame) -> DataFrame:
    hostname = F.lower(F.regexp_extract(null_to_empty("url"), _HOST, 1))
    return repartition_if_small(
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            F.when(hostname != "", F.xxhash64(hostname)).alias("host"),
            null_to_empty("html").alias("html"),
        )
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    return first_per_group(pages, ["host", "content"], [F.xxhash64(*pages.columns)])


def _equivalence_classes(occurrences: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return frequent classes containing a tag, with their `support` and `tokens` in page order."""
    token_entries = F.arrays_zip("token", "times", "is_tag")
    tokens = occurrences.select(
        "host", "content", F.posexplode(token_entries).alias("place", "one")
    ).select("host", "content", "place", "one.*")
    vectors = tokens.groupBy("host", "token", "is_tag").agg(
        F.bit_xor(F.xxhash64("content", "times")).alias("class_id"),
        F.count("*").alias("support"),
        F.sum("place").alias("place"),
    )
    page_counts = occurrences.groupBy("host").count()
    return (
        skew_join(
            vectors.filter(F.col("support") >= rules.min_pages), page_counts, "host"
        )
        .filter(F.col("support") >= rules.min_share * F.col("count"))
        .groupBy("host", "class_id", "support")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token")))["token"].alias(
                "tokens"
            ),
            F.bool_or("is_tag").alias("has_tag"),
        )
        .filter("has_tag")
    )


def _collect_classes_by_host(classes: DataFrame, *fields: str) -> DataFrame:
    class_struct = F.struct(
        "support", F.size("tokens").alias("size"), "class_id", *fields
    )
    sorted_classes = F.sort_array(F.collect_list(class_struct), asc=False)
    return classes.groupBy("host").agg(sorted_classes.alias("classes"))


def _slots(matches: DataFrame, rules: TemplateRules) -> DataFrame:
    """Aggregate `slots` per class: `gap`, `weight` (new text per block) and the `is_stock` flag."""
    slot_keys = ["host", "class_id", "gap"]
    by_value = matches.select("host", F.inline("filled")).groupBy(
        *slot_keys, "value", "chars", "link_chars"
    )
    slot_stats = (
        by_value.count()
        .groupBy(*slot_keys)
        .agg(
            (F.sum(F.col("chars") - F.col("link_chars")) / F.sum("count")).alias(
                "weight"
            ),
            (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
            (F.count("*") / F.sum("count")).alias("novel_share"),
        )
    )
    is_boilerplate = (F.col("link_share") > rules.max_link_share) | (
        F.col("novel_share") < rules.min_novel_share
    )
    slot_struct = F.struct("gap", "weight", is_boilerplate.alias("is_stock"))
    return slot_stats.groupBy("host", "class_id").agg(
        F.collect_list(slot_struct).alias("slots")
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Token], Template]]:
    """Yield (host, tokens, template) for each page, building a host's template once per batch."""
    templates = {}
    hosts = batch["host"].to_pylist()
    pages = batch["html"].to_pylist()
    for index, (host, html) in enumerate(zip(hosts, pages, strict=True)):
        if host not in templates:
            classes = (
                "classes" in batch.schema.names and batch["classes"][index].as_py()
            )
            templates[host] = Template(classes or [])
        yield host, tokenize_page(html), templates[host]


def _content_hash(tokens: list[Token]) -> int:
    """Hash a page's text blocks for deduplication, ignoring surrounding ads and menus."""
    keys = (
        token.key for token in tokens if token.text and not token.element.is_furniture
    )
    return sum(keys) % 2**63


def _count_tokens(batches: Batches) -> Batches:
    def count_page_tokens(host: int, tokens: list[Token], _: Template) -> dict:
        counts = Counter(
            token.key for token in tokens if not (token.text and token.element.is_prose)
        )
        text_keys = {token.key for token in tokens if token.text}
        return {
            "host": host,
            "content": _content_hash(tokens),
            "token": list(counts),
            "times": list(counts.values()),
            "is_tag": [key not in text_keys for key in counts],
        }

    pages = (
        page for batch in slice_batches(batches, "html") for page in _parse_pages(batch)
    )
    return rows_to_batches(
        (count_page_tokens(*page) for page in pages), _OCCURRENCES_SCHEMA
    )


def _match_templates(batches: Batches) -> Batches:
    def match_page(host: int, tokens: list[Token], template: Template) -> dict:
        broken_ids, blocks = template.fit(tokens)
        slot_values = [
            (*slot, block.key, len(block.text), block.link_chars)
            for block, slot in blocks
            if slot and not block.element.is_furniture
        ]
        page_key = {"host": host, "content": _content_hash(tokens)}
        return page_key | {"broken": sorted(broken_ids), "filled": slot_values}

    pages = (
        page for batch in slice_batches(batches, "html") for page in _parse_pages(batch)
    )
    return rows_to_batches(
        (match_page(*page) for page in pages), _TEMPLATE_MATCHES_SCHEMA
    )
