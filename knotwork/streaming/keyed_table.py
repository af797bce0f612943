"""A plain Parquet table with one row per key and exactly-once upserts from micro-batches."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork import files
from knotwork.plans.partitions import small_tasks
from knotwork.plans.staging import staged
from knotwork.streaming.runner import run_batches

DEFAULT_BUCKETS = 16

_PARTITION_COLUMN = "table_part"

# Hidden folders for staged output (by batch ID) and for replaced files from earlier runs.
_STAGING_FOLDER = "_drafts"
_REPLACED_FOLDER = "_replaced"
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table in `folder`, which any Parquet reader can open.

    Each batch reads and rewrites only the affected partitions. New files are fully staged before
    they replace the old ones, so a batch interrupted or replayed after staging only finishes the
    commit. Replaced files are deleted if this run wrote them. Otherwise they are moved to
    `_replaced`, which is never read and can be cleared at any time.

    Attributes:
        combine: Reduces the rows for each key to a single row.
        partition: An integer SQL expression that depends only on the key, such as `hash_bucket`
            or `date_bucket`. It cannot be changed once the table has rows.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    partition: str
    _own_drafts: list[str] = field(default_factory=list, init=False)
    _own_files: set[str] = field(default_factory=set, init=False)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._open(self.folder).drop(_PARTITION_COLUMN)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Return all current rows in the partitions that `keys` map to."""
        # Collects at most one value per partition to the driver.
        (affected_partitions,) = keys.agg(F.collect_set(self._part)).first()
        return (
            self._open(self.folder)
            .filter(F.col(_PARTITION_COLUMN).isin(affected_partitions))
            .drop(_PARTITION_COLUMN)
        )

    def follow(
        self, stream: DataFrame, get_changes: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge `get_changes(batch_df)` for each new batch of `stream`; return the current rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.apply(lambda: get_changes(batch_df), batch_id):
                # Upstream stateful operators only commit state if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

        run_batches(stream, self.folder, process_batch)
        return self.read()

    def apply(self, get_changes: Callable[[], DataFrame], batch_id: int) -> bool:
        """Merge a batch's changes and return whether the batch was new.

        `get_changes` is only called for new batches.
        """
        if self.redo(batch_id):
            return False
        self._keep_partitioning()
        changes = get_changes()
        # A micro-batch uses the streaming query's cloned SparkSession.
        with small_tasks(changes.sparkSession):
            changes = staged(changes)
        merged_df = self.combine(self.read_around(changes).unionByName(changes))
        partitioned_df = merged_df.withColumn(_PARTITION_COLUMN, self._part).hint(
            "rebalance", _PARTITION_COLUMN
        )
        staging_folder = files.join(
            self.folder, _STAGING_FOLDER, str(batch_id), uuid.uuid4().hex
        )
        with small_tasks(self.spark):
            partitioned_df.write.parquet(staging_folder, partitionBy=_PARTITION_COLUMN)
        files.touch(self.spark, files.join(staging_folder, _COMPLETE_MARKER))
        # Only the latest batch can be replayed, so its staging folder is enough to detect a replay.
        for previous_folder in self._own_drafts:
            files.remove_own(self.spark, previous_folder)
        self._own_drafts[:] = [staging_folder]
        return self.redo(batch_id)

    def redo(self, batch_id: int) -> bool:
        """Commit a batch's files if it was fully staged, and return whether it was."""
        batch_folder = files.join(self.folder, _STAGING_FOLDER, str(batch_id))
        for attempt_id in files.list_child_names(self.spark, batch_folder):
            staging_folder = files.join(batch_folder, attempt_id)
            names = files.list_child_names(self.spark, staging_folder)
            if _COMPLETE_MARKER in names:
                for partition_name in (
                    name for name in names if name.startswith(_PARTITION_COLUMN)
                ):
                    self._exchange(staging_folder, partition_name, f"batch-{batch_id}-")
                return True
        return False

    def _exchange(
        self, staging_folder: str, partition_name: str, batch_prefix: str
    ) -> None:
        """Replace a partition's files with the staged files.

        Files already committed by this batch start with `batch_prefix` and are left in place.
        """
        existing_names = files.list_child_names(
            self.spark, files.join(self.folder, partition_name)
        )
        for name in existing_names:
            if not name.startswith(batch_prefix):
                self._retire(files.join(self.folder, partition_name, name))
        for name in files.list_child_names(
            self.spark, files.join(staging_folder, partition_name)
        ):
            if batch_prefix + name not in existing_names:
                path = files.join(self.folder, partition_name, batch_prefix + name)
                files.rename(
                    self.spark, files.join(staging_folder, partition_name, name), path
                )
                if staging_folder in self._own_drafts:
                    self._own_files.add(path)

    def _retire(self, path: str) -> None:
        if path in self._own_files:
            files.remove_own(self.spark, path)
            self._own_files.remove(path)
        else:
            files.rename(
                self.spark,
                path,
                files.join(self.folder, _REPLACED_FOLDER, uuid.uuid4().hex),
            )

    @property
    def _part(self) -> Column:
        return F.expr(f"int(coalesce({self.partition}, 0))")

    def _open(self, path: str) -> DataFrame:
        paths = [path] if files.exists(self.spark, path) else []
        schema = StructType([*self.schema]).add(_PARTITION_COLUMN, "integer")
        return self.spark.read.schema(schema).parquet(*paths)

    def _keep_partitioning(self) -> None:
        marker = "_by-" + "".join(c if c.isalnum() else "-" for c in self.partition)
        existing_markers = [
            n
            for n in files.list_child_names(self.spark, self.folder)
            if n.startswith("_by-")
        ]
        if existing_markers and existing_markers != [marker]:
            raise ValueError(
                f"The table in {self.folder} is not partitioned by {self.partition}"
            )
        files.touch(self.spark, files.join(self.folder, marker))


def hash_bucket(key_col: str, num_buckets: int) -> str:
    """Return a SQL expression that partitions rows by the hash of `key_col`.

    Choose enough buckets that a batch leaves most of them unchanged.
    """
    return f"pmod(hash({key_col}), {num_buckets:d})"


def date_bucket(date_col: str, days: int) -> str:
    """Return a SQL expression that partitions rows by `date_col` into intervals of `days` days."""
    return f"floor(unix_date({date_col}) / {days:d})"
