"""Helpers for reading a table's files as a stream and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.plans.staging import scratch_scope
from knotwork.session import default_setting
from knotwork.sources.store import locate_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Read the table `name` in `folder` as a Parquet file stream with the given `schema`."""
    path = locate_table(spark, folder, name)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Unlike `dropDuplicates`, which sends all duplicates of a row to one task, an aggregation merges
    them before the shuffle. In a stream, `current_timestamp` is the batch time, even on replay.
    """
    batch_time = F.current_timestamp()
    return (
        stream.withColumn("_seen", batch_time)
        .groupBy(*stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_batches(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call `handler(batch, batch_id)` for each new micro-batch since the checkpoint in `folder`.

    After a crash, the last batch is replayed with the same rows and batch id.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", files.join(folder, "_checkpoint"))
        .trigger(availableNow=True)
    )
    # State without a watermark outgrows memory, so store it on disk with RocksDB.
    with default_setting(
        stream.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
