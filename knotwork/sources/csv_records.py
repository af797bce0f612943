"""Read large CSV files in parallel, including records with multiline quoted fields.

Files can be split at any line. A line with an odd number of quotes toggles the quote state by
opening or closing a multiline field, so the number of preceding toggles determines which record a
line belongs to. Toggles are counted per input split, and a running total across splits gives that
number for every line.
"""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork import files
from knotwork.functions.csv_fields import is_well_formed
from knotwork.plans.joins import union_all
from knotwork.plans.staging import staged

_SPLIT_KEY = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the raw CSV records at `path` and a list of files with ambiguous record boundaries.

    The DataFrame has the columns `record` (without its line ending) and `is_header`. An unmatched
    quote inside an unquoted field makes record boundaries ambiguous. Such files contribute only
    their header and are listed by `_metadata.file_path`.
    """
    lines = staged(_read_lines(spark, path))
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_stats = staged(
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("number").alias("first"), F.sum("toggles").alias("own"))
        .withColumn("before", F.coalesce(F.sum("own").over(preceding_splits), F.lit(0)))
    )
    is_header = F.expr("split = 0 AND number = first")
    annotated_lines = lines.join(split_stats, _SPLIT_KEY).withColumn(
        "is_header", is_header
    )
    # Most splits contain only single-line records and can skip the sort.
    is_simple_split = F.expr("own = 0 AND before % 2 = 0")
    records = annotated_lines.filter(is_simple_split).select("line", "is_header")
    ambiguous_files = []
    if not split_stats.filter(~is_simple_split).isEmpty():
        split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("number")
        toggles_before = (
            F.col("before") + F.sum("toggles").over(split_window) - F.col("toggles")
        )
        lines_with_counts = staged(
            annotated_lines.filter(~is_simple_split).withColumn(
                "before", toggles_before
            )
        )
        opening_lines = lines_with_counts.filter("toggles = 1 AND before % 2 = 0")
        malformed_lines = opening_lines.filter(
            ~is_well_formed(F.concat("line", F.lit('"')))
        )
        ambiguous_files = [
            row.file for row in malformed_lines.select("file").distinct().collect()
        ]
        is_unambiguous = ~F.col("file").isin(ambiguous_files) | F.expr(
            "is_header AND toggles = 0"
        )
        records = annotated_lines.filter(is_simple_split & is_unambiguous).select(
            "line", "is_header"
        )
        records = records.union(
            _merge_multiline_records(lines_with_counts.filter(is_unambiguous))
        )
    record = F.regexp_replace("line", r"\r\z", "").alias("record")
    return records.select(record, "is_header").filter("record != ''"), ambiguous_files


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files as lines, using the line ending of each file's header as its separator."""
    paths_by_sep = defaultdict(list)
    for file_path in map(unquote, spark.read.text(path).inputFiles()):
        line_sep = "\r" if files.detect_line_ending(spark, file_path) == b"\r" else "\n"
        paths_by_sep[line_sep].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path))
    if len(paths_by_sep) < 2:
        paths_by_sep = {next(iter(paths_by_sep), "\n"): [path]}
    return union_all(
        spark.read.text(paths, lineSep=line_sep)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS number",
            "value AS line",
            "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 AS toggles",
        )
        .withColumn("ending", F.lit(line_sep))
        for line_sep, paths in paths_by_sep.items()
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    is_complete_record = F.expr("toggles = 0 AND before % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "line")))
    merged_records = (
        lines.filter(~is_complete_record)
        .groupBy("file", "ending", F.expr("before div 2"))
        .agg(sorted_lines["line"].alias("lines"), F.expr("any(is_header) is_header"))
        .selectExpr("array_join(lines, ending) AS line", "is_header")
    )
    return (
        lines.filter(is_complete_record)
        .select(*merged_records.columns)
        .union(merged_records)
    )
