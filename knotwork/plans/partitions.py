"""Tune parallelism and task size for steps where input size alone is a poor guide."""

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from knotwork.session import default_setting

_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 * 2**20,
}


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one task per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap task input size and lower the skew join thresholds within the block.

    Spark sizes tasks by compressed bytes. Rows of ids expand about 15x when sorted and grouped,
    so a default-sized task needs a gigabyte of memory, and one that processes a hub needs several.
    Lower sizes already configured on the session are preserved.
    """
    with ExitStack() as stack:
        skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
        stack.enter_context(default_setting(spark, skew_factor_key, "2"))
        for key, max_bytes in _SMALL_TASK_SETTINGS.items():
            stack.enter_context(default_setting(spark, key, str(max_bytes)))
            if _parse_byte_size(original_value := spark.conf.get(key)) > max_bytes:
                stack.callback(spark.conf.set, key, original_value)
                spark.conf.set(key, max_bytes)
        yield


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Return `func(item)` for each item, running their Spark jobs concurrently."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(func), item) for item in items
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as '64m', to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
