"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, uris: Sequence[str]) -> int:
    """Return the total size of the files, given URIs in ``DataFrame.inputFiles`` format."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    hadoop_paths = (path_cls(unquote(uri)) for uri in uris)
    return sum(
        path.getFileSystem(conf).getFileStatus(path).getLen() for path in hadoop_paths
    )


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, temp_path = get_fs_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, True)) as file:
        file.write(text.encode())
    move(spark, f"{path}.draft", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the scheme and host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme and host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a PyArrow-compatible URI for tasks that open files directly."""
    uri = quote(full_uri(spark, path), ":/@")
    return "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent if needed."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
