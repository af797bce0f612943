"""Jobs that run the operators on a directory of Parquet tables and return auditable results.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text). Jobs that write files
take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Tokenizer files are
loaded from `tokenizer_dir` or $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.chat import format_chats
from knotwork.llm.decontamination import find_contamination
from knotwork.llm.documents import null_to_empty
from knotwork.llm.mentions import BASE_KINDS
from knotwork.llm.near_duplicates import near_duplicate_classes
from knotwork.llm.packing import pack_pieces, build_training_pieces
from knotwork.llm.page_templates import extract_main_text
from knotwork.llm.passages import find_passages
from knotwork.llm.personal_data import find_personal_data, spans_by_document
from knotwork.llm.quality import assess_documents
from knotwork.llm.sharding import assign_hilbert_shards, write_shards
from knotwork.llm.token_planes import read_documents, write_token_planes
from knotwork.llm.tokenizing import ID_TYPE, tokenizer_path
from knotwork.plans.staging import new_output_path
from knotwork.sources.store import read_table

SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def token_planes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token planes and read back their offsets, lengths and checksums."""
    out_dir = out_dir or new_output_path(spark, "tokens")
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_planes(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer, end_id=2
    )
    return read_documents(spark, out_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether to keep it after boilerplate removal."""
    return assess_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages of 50 words or more that a document shares with an earlier one."""
    return find_passages(read_table(spark, data_dir, "documents")).drop("text_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IPs, card and phone numbers, and list all its PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return spans_by_document(docs, find_personal_data(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a 2,048-token sequence, and include the piece's checksum."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"))


def build_document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Write documents to shards with equal row counts and read back their locations and checksums.

    Documents with identical text and metadata are adjacent. `grown_shard` is null because adding
    a shard shifts every shard boundary on the Hilbert curve.
    """
    text = null_to_empty("text")
    docs = read_table(spark, data_dir, "documents")
    sharded = assign_hilbert_shards(
        docs, SHARD_DIMENSIONS, n_shards, [F.xxhash64(text), F.col("doc_id")]
    )
    return write_shards(
        sharded, out_dir or new_output_path(spark, "shards"), SHARD_DIMENSIONS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
