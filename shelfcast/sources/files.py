"""Small-file I/O and directory listings on any Hadoop-compatible file system (local, HDFS, object stores)."""

import json
from typing import Any

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically in every process."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def fingerprint(spark: SparkSession, pattern: str) -> list[list]:
    """Return each glob match's name, modification time, file count and size, to detect added or replaced files."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    entries = []
    for status in file_system.globStatus(hadoop_path) or []:
        summary = file_system.getContentSummary(status.getPath())
        name = status.getPath().getName()
        entries.append(
            [
                name,
                status.getModificationTime(),
                summary.getFileCount(),
                summary.getLength(),
            ]
        )
    return entries


def copy(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a file within or across file systems."""
    copy_args = (
        *get_filesystem_and_path(spark, source),
        *get_filesystem_and_path(spark, destination),
    )
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting any existing file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a document written by ``write_json``; return ``None`` if it is missing or only partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None
