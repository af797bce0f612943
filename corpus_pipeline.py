"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`
and `benchmark` tables, and processes the full output of the previous stage. All stages but the last
preserve the columns of `docs`, whatever their names, and update `n_chars` if they modify the text.

No stage truncates long texts, nulls in columns other than `text` are passed through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.decontamination import drop_contaminated
from knotwork.llm.near_duplicates import drop_near_duplicates
from knotwork.llm.packing import pack_pieces, build_training_pieces
from knotwork.llm.personal_data import find_personal_data, redact
from knotwork.llm.quality import filter_documents
from knotwork.plans.staging import new_output_path, scratch_scope
from knotwork.sources.store import read_table, table_path


def keep_quality_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and null sources
    are treated as a single source.
    """
    return _update_char_counts(filter_documents(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts form one group. Null ids sort last, and only one row is kept among ties or
    duplicate rows.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is not unique.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace contact details, card numbers, secrets and detected identifiers with placeholder tags.

    All rows are kept, including duplicates. Null and empty texts are left unchanged.
    """
    return _update_char_counts(redact(docs, find_personal_data(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`.

    A null or empty text yields a chunk with only the end token. Duplicate rows are each packed.
    """
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("quality_rules", keep_quality_text),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to a Parquet table named after its stage.

    Tables are written to `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    out_dir = out_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(table_path(out_dir, name))
        docs = read_table(spark, out_dir, name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
