"""File operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

import posixpath
import re
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a single path."""
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def detect_line_ending(spark: SparkSession, path: str) -> bytes:
    """Return the first LF, CRLF or CR in a plain or compressed file, or empty bytes if none."""
    file_system, hadoop_path = _resolve(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        while chunk := stream.readNBytes(4096):
            if chunk.endswith(b"\r"):
                chunk += stream.readNBytes(1)
            if match := re.search(rb"\r\n?|\n", chunk):
                return bytes(match[0])
    return b""


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, True).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not exist, creating parents as needed."""
    file_system, hadoop_path = _resolve(spark, path)
    _, new_hadoop_path = _resolve(spark, new_path)
    file_system.mkdirs(new_hadoop_path.getParent())
    if file_system.exists(new_hadoop_path) or not file_system.rename(
        hadoop_path, new_hadoop_path
    ):
        raise OSError(f"Cannot move {path} to {new_path}")


def move_contents(spark: SparkSession, folder: str, target: str) -> None:
    """Move the files in `folder` to `target`, skipping names that already exist there.

    Safe to retry: calling this again completes a move that was interrupted at any point.
    """
    existing_names = set(list_child_names(spark, target))
    if not exists(spark, target):
        rename(spark, folder, target)
    for name in list_child_names(spark, folder):
        if name not in existing_names:
            rename(spark, join(folder, name), join(target, name))


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is removed when the application ends."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Use only for paths the caller created earlier in this run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
