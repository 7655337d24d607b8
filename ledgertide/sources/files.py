"""Helpers for small metadata files on Spark's configured file system. None of them delete files."""

import re
import uuid

from pyspark.sql import SparkSession

from ledgertide.errors import MissingInputError, WorkspaceError

_HIDDEN_FILE_PATTERN = re.compile(r"(?:^|/)(?!_SUCCESS$)[_.][^/]*(?<!\.crc)$")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or matches anything as a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_input(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no input at {path}.")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the files at a path that Spark skips as hidden, excluding its own marker files."""
    paths = (
        [path]
        if is_file(spark, path)
        else [f"{path}/{name}" for name in list_names(spark, path)]
    )
    return [
        entry
        for entry in paths
        if _HIDDEN_FILE_PATTERN.search(entry) and is_file(spark, entry)
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or of all files under a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark resolves."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory. Intended for small files only."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of a job's output files in a directory."""
    for name in list_names(spark, folder):
        if name.endswith(old_ext):
            fs, source_path = _get_fs_and_path(spark, f"{folder}/{name}")
            _, target_path = _get_fs_and_path(
                spark, f"{folder}/{name.removesuffix(old_ext)}{new_ext}"
            )
            if not fs.rename(source_path, target_path):
                raise WorkspaceError(f"{folder}/{name} could not be renamed.")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text using ``write_bytes_atomic``."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``WorkspaceError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise WorkspaceError(f"{path} has been written by someone else.")
