"""A plain Parquet table with exactly-once appends from micro-batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from knotwork import files
from knotwork.plans.joins import null_safe_anti_join
from knotwork.plans.staging import staged

# Name prefix of the marker file that records the most recently started batch.
_STARTED_MARKER_PREFIX = "_started-"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, unique on `key`, written by one stream and readable as plain Parquet.

    Existing keys are scanned for deduplication only when a batch is retried, or for the first
    batch appended to a table populated by another writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the rows written so far."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch idempotently."""
        previous_marker, current_marker = (
            files.join(self.path, f"{_STARTED_MARKER_PREFIX}{n}")
            for n in (batch_id - 1, batch_id)
        )
        if files.exists(self.spark, previous_marker) and not files.exists(
            self.spark, current_marker
        ):
            files.rename(self.spark, previous_marker, current_marker)
        else:
            if files.exists(self.spark, self.path):
                batch_df = null_safe_anti_join(self.read(), staged(batch_df), self.key)
            files.touch(self.spark, current_marker)
        batch_df.write.mode("append").parquet(self.path)
