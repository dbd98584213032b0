"""File operations for table storage, on any Hadoop file system available to the session."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark treats every input path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, name: str) -> str:
    """Return the fully qualified form of a path."""
    fs, path = _get_fs_and_path(spark, name)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List paths under ``folder`` that match a glob pattern, fetched from the JVM in one batch."""
    fs, path = _get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    if not (statuses := fs.globStatus(path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\t")
    )
    return joined_paths.split("\t")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of each file under ``paths``, without reading it."""
    listing = spark.read.load(
        list(map(literal, paths)), "binaryFile", recursiveFileLookup=True
    )
    checksum_df = listing.selectExpr(
        "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    )
    return checksum_df.first()[0]


def touch(spark: SparkSession, name: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, name)
    fs.create(path, False).close()


def publish(spark: SparkSession, staged: str, name: str) -> None:
    """Rename a staging directory to ``name``, failing if the target already exists."""
    fs, target = _get_fs_and_path(spark, name)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, staged)[1], target):
        raise OSError(f"cannot publish {name}; is another job writing the same table?")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/tickerloom-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, name: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
