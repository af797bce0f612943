"""Ingest deliveries from a table of raw CSV lines, quarantining invalid lines.

The input columns are `batch_id`, `file_name`, `line_no` (1 is the header) and `line_text`. Lines
are validated independently, so a file of any size can be processed in parallel. Quarantined lines
keep these columns and add a `reason` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions import csv_fields
from knotwork.functions.columns import first_label
from knotwork.plans.staging import staged
from knotwork.sources.delivery import (
    NODE_SOURCES,
    RELATIONSHIPS_FIELD_COUNT,
    RELATIONSHIPS_FILE,
    IngestResult,
    assign_edge_ids,
)

_LINE_CLASSES = ("empty", "malformed", "bad_id", "ragged", "clean")


def ingest_nodes(lines: DataFrame) -> IngestResult:
    """Parse nodes from the lines of the four node files, tolerating field count mismatches."""
    accepted, quarantine = _validate_lines(
        lines, [source.file_name for source in NODE_SOURCES]
    )
    name_by_file = {
        source.file_name: _field(source.name_position) for source in NODE_SOURCES
    }
    type_by_file = {
        source.file_name: F.lit(source.node_type) for source in NODE_SOURCES
    }
    nodes = accepted.select(
        "batch_id",
        "file_name",
        "line_no",
        _id_field(1).alias("id"),
        _value_by_file(name_by_file).alias("display_name"),
        _value_by_file(type_by_file).alias("node_type"),
    )
    return IngestResult(nodes, quarantine)


def ingest_edges(lines: DataFrame) -> IngestResult:
    """Parse edges from relationship file lines, assigning IDs from 1 in delivery order."""
    accepted, quarantine = _validate_lines(lines, [RELATIONSHIPS_FILE])
    edges = accepted.select(
        _id_field(1).alias("source_id"),
        _id_field(2).alias("target_id"),
        _field(3).alias("edge_type"),
        "batch_id",
        "line_no",
    )
    return IngestResult(
        assign_edge_ids(staged(edges), order_by=("batch_id", "line_no")), quarantine
    )


def build_load_report(lines: DataFrame) -> DataFrame:
    """Count the empty, malformed, bad-ID, ragged and clean lines per batch and file."""
    expected_counts = {
        source.file_name: F.lit(source.field_count) for source in NODE_SOURCES
    }
    expected_counts[RELATIONSHIPS_FILE] = F.lit(RELATIONSHIPS_FIELD_COUNT)
    is_ragged = csv_fields.field_count(F.col("line_text")) != _value_by_file(
        expected_counts
    )
    line_class = first_label(
        {**_rejection_conditions(), "ragged": is_ragged}, otherwise="clean"
    )
    return (
        lines.filter(F.col("file_name").isin(*expected_counts))
        .withColumn("line_class", F.when(F.col("line_no") != 1, line_class))
        .groupBy("batch_id", "file_name")
        .agg(
            F.count("line_class").alias("data_lines"),
            *(
                F.count_if(F.col("line_class") == c).alias(f"{c}_lines")
                for c in _LINE_CLASSES
            ),
        )
    )


def _validate_lines(lines: DataFrame, file_names: list[str]) -> IngestResult:
    records = lines.filter(
        F.col("file_name").isin(file_names) & (F.col("line_no") != 1)
    )
    validated = records.withColumn("reason", first_label(_rejection_conditions()))
    return IngestResult(
        validated.filter("reason IS NULL"), validated.filter("reason IS NOT NULL")
    )


def _rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its condition, in order of precedence."""
    line = F.col("line_text")
    is_relationship = F.col("file_name") == RELATIONSHIPS_FILE
    return {
        "empty": line == "",
        "malformed": ~csv_fields.is_well_formed(line),
        "bad_id": _id_field(1).isNull() | (is_relationship & _id_field(2).isNull()),
    }


def _field(position: int) -> Column:
    return csv_fields.field(F.col("line_text"), position)


def _id_field(position: int) -> Column:
    return csv_fields.integer_field(F.col("line_text"), position)


def _value_by_file(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("file_name") == name, v) for name, v in values.items())
    )
