"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, protects against executor loss and gives
Spark its size on disk, so later joins are not planned on estimates that compound across iterations.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from knotwork import files
from knotwork.session import default_setting

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame]] = ContextVar(
    "staged in the innermost scratch_scope"
)


def staged(frame: DataFrame) -> DataFrame:
    """Eagerly materialize `frame` as Parquet, kept until it is discarded or the application ends."""
    spark = frame.sparkSession
    path = files.join(_scratch_folder(spark, shared_folder(spark)), uuid.uuid4().hex)
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    _SCOPE.get([]).append(staged_df)
    return staged_df


def stage_bucketed(
    frames: Sequence[DataFrame], key: str, num_buckets: int
) -> DataFrame:
    """Stage `frames` as one table bucketed by `key`, so equally bucketed joins need no shuffle.

    An input that was just grouped or joined by `key` is written without reshuffling. Spark only
    supports bucketing for catalog tables, so an external table is registered during the write.
    """
    spark = frames[0].sparkSession
    table_name = f"knotwork_{uuid.uuid4().hex}"
    path = files.absolute_uri(
        spark, files.join(_scratch_folder(spark, shared_folder(spark)), table_name)
    )
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), ExitStack() as stack:
        stack.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
        stack.callback(
            spark.conf.set,
            _SHUFFLE_PARTITIONS_KEY,
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        )
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_buckets)
        for frame in frames:
            writer = (
                frame.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(table_name, "parquet", "append", path=path)
        staged_df = spark.table(table_name).select(*frames[0].columns)
    _STAGED_PATHS[staged_df] = path
    _SCOPE.get([]).append(staged_df)
    return staged_df


def restaged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stage `new`, which may be computed from the staged table `old`, and then discard `old`."""
    staged_df = staged(new)
    discard(old)
    return staged_df


def union_staged(frames: Sequence[DataFrame]) -> DataFrame:
    """Union any number of same-schema tables returned by `staged` in a single scan."""
    reader = frames[0].sparkSession.read.schema(frames[0].schema)
    return reader.parquet(*(_STAGED_PATHS[frame] for frame in frames))


def discard(*frames: DataFrame) -> None:
    """Delete the files of tables returned by `staged`. The tables must not be read afterwards."""
    for frame in frames:
        files.remove_own(frame.sparkSession, _STAGED_PATHS.pop(frame))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard all tables staged in the block on exit. Results must be consumed within the block."""
    frames = []
    token = _SCOPE.set(frames)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        discard(*(frame for frame in frames if frame in _STAGED_PATHS))


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="knotwork-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory for output with no explicit destination."""
    return files.join(shared_folder(spark), f"knotwork-{label}-{uuid.uuid4().hex}")


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    folder = files.join(parent, f"knotwork-scratch-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    return folder
