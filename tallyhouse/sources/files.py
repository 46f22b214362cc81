"""Hadoop FileSystem helpers for small files on HDFS, an object store or a shared disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return a file's modification time and size as a signature for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the cluster's default file system if ``path`` has no scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob_path)]


def next_folder_number(spark: SparkSession, parent: str) -> str:
    """Return the name of the next numbered subfolder of ``parent``: 000001, 000002 and so on."""
    existing_numbers = [
        int(path[-6:]) for path in glob_paths(spark, f"{parent}/{'[0-9]' * 6}")
    ]
    return f"{max(existing_numbers, default=0) + 1:06d}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def transient_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like ``make_temp_folder``, but delete the folder as soon as the context exits."""
    path = make_temp_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot create {target}: another writer got there first")


def publish_numbered_folder(spark: SparkSession, staging_dir: str, parent: str) -> str:
    """Rename ``staging_dir`` to the next numbered subfolder of ``parent`` and return its number."""
    number = next_folder_number(spark, parent)
    rename(spark, staging_dir, f"{parent}/{number}")
    return number


def copy_file(spark: SparkSession, pattern: str, target: str) -> None:
    """Copy the file that matches a glob pattern to ``target``. Exactly one file must match."""
    (source_fs, glob_path), (target_fs, target_path) = _get_fs_and_path(
        spark, pattern
    ), _get_fs_and_path(spark, target)
    [source_status] = source_fs.globStatus(glob_path)
    streams = source_fs.open(source_status.getPath()), target_fs.create(
        target_path, True
    )
    getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
        *streams, spark._jsc.hadoopConfiguration(), True
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)
