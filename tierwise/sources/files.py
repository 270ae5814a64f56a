"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options that make an overwrite replace the whole folder and write a _SUCCESS marker,
# regardless of the cluster's defaults.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Reader option that makes a stream pick up files of any age, not just those from the last week.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    fs, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def walk(spark: SparkSession, pattern: str) -> Iterator[tuple[str, list[str], int]]:
    """Yield the path, relative path components and size of each file at or below a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def iter_files(
        status, path_parts: list[str]
    ) -> Iterator[tuple[str, list[str], int]]:
        for child in fs.listStatus(status.getPath()):
            path = child.getPath().toString()
            if child.isDirectory():
                yield from iter_files(child, [*path_parts, posixpath.basename(path)])
            else:
                yield path, [*path_parts, posixpath.basename(path)], child.getLen()

    for root in fs.globStatus(hadoop_path) or []:
        yield from iter_files(root, [])


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, within or across file systems."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        source_fs, source_path, target_fs, target_path, False, target_fs.getConf()
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write."""
    folder, name = posixpath.split(path)
    fs, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    qualified_paths = [
        fs.makeQualified(hadoop_path) for hadoop_path in (temp_path, hadoop.Path(path))
    ]
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        *qualified_paths, rename_options
    )
