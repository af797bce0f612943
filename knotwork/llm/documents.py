"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators for all text comparisons: every non-alphanumeric ASCII character.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def doc_id() -> Column:
    """Cast `doc_id` to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build the `key` for joining results to their rows, even if an id is null or not unique."""
    return F.struct(
        doc_id(), F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("key")


def pack_row() -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct, replacing its `text` field."""
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark may otherwise inline the expression into a lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to `stop` inclusive, or an empty array if `stop` is below 1."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the 1-based `positions` from the array `items`, in linear time."""

    def select_remaining(array: Column) -> Column:
        remaining_positions = F.array_except(
            sequence_from_one(F.size(array)), positions
        )
        return F.transform(remaining_positions, lambda position: array[position - 1])

    return let(items, select_remaining)


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
