"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the URI-encoded paths in `folder` that match a glob pattern."""
    return [
        status.getPath().toUri().getRawPath()
        for status in _glob(spark, folder, pattern)
    ]


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list entries that Spark scans may skip, except `_SUCCESS` and checksum files."""
    paths, glob_prefix = [], ""
    while _glob(spark, folder, f"{glob_prefix}*"):
        paths += list_matching_paths(spark, folder, glob_prefix + "{_*,.*,*._COPYING_}")
        glob_prefix += "*/"
    return [path for path in paths if not re.search(r"/(_SUCCESS|\.[^/]*\.crc)$", path)]


def copy_file(spark: SparkSession, pattern: str, target: str) -> None:
    """Copy the single file matching a glob to `target`, creating the parent folder if needed."""
    source_fs, source_glob = _resolve(spark, pattern)
    (source_status,) = source_fs.globStatus(source_glob)
    target_fs, target_path = _resolve(spark, target)
    delete_source, overwrite = False, True
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs,
        source_status.getPath(),
        # Bypass the local file system's checksum, which would make the file unreadable once edited.
        target_fs.getRaw() if target_fs.getScheme() == "file" else target_fs,
        target_path,
        delete_source,
        overwrite,
        target_fs.getConf(),
    )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create a folder if it does not exist, and return whether it was created."""
    fs, hadoop_path = _resolve(spark, path)
    return not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder and register it for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `make_temporary_folder` in this run; raise for any other path."""
    if path not in _temporary_folders:
        raise ValueError(f"{path} is not a temporary folder of this run")
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _temporary_folders.remove(path)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Any:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
