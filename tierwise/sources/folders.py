"""Read every workbook under a folder as an upload, including those that Spark would skip.

Spark's file sources skip empty files, and files and folders whose names start with ``_`` or ``.``.
Its streams also ignore files with an old timestamp. This module uses the directory listing as the
source of truth. Empty files become zero-byte uploads, which are later quarantined, and hidden
files are read on the executors with Arrow. If only Hadoop can open a hidden file, because of its
file system or credentials, it is read from a copy with a non-hidden name.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64

from tierwise.operators.lookups import look_up
from tierwise.operators.totals import with_global_row_number
from tierwise.runtime import materialize, new_work_folder, create_small_dataframe
from tierwise.sources import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_READ_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": True}
_LISTING_SCHEMA = "path string, is_empty boolean, is_hidden boolean"
_FILES_PER_PAGE = 50_000
# File and folder names that Spark excludes from its listings.
_HIDDEN_NAME_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(\..*|_[^=]*|.*\._COPYING_)", re.DOTALL
)
# Hadoop paths consist of a scheme, an optional host and an unescaped path.
_ROOT_AND_PATH_PATTERN = re.compile(r"([^:/]+:(?://[^/]*)?/)(.*)", re.DOTALL)
_WATCHED_FOLDER_KEY = "watched_folder"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks under a folder as uploads, numbered from 1 in path order."""
    binary_files = spark.read.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **_READ_OPTIONS
    )
    listing = with_global_row_number(
        _list_workbooks(spark, folder), ["path"], "file_id"
    )
    visible_files = look_up(
        binary_files, listing.filter("NOT is_empty AND NOT is_hidden"), ["path"]
    )
    return _as_uploads(visible_files).union(
        _read_skipped_files(listing.filter("is_empty OR is_hidden"))
    )


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the workbooks that appear under a folder; a file's id is a hash of its path.

    Files must be added atomically, for example by a move. A rate source that adds no rows forces a
    micro-batch on every trigger, so ``read_skipped_uploads`` can pick up the files Spark skips.
    """
    options = {
        **_READ_OPTIONS,
        **files.NO_FILE_AGE_LIMIT_OPTIONS,
        "maxFilesPerTrigger": files_per_batch,
    }
    binary_files = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    empty_stream = rate_stream.filter(col("value") < 0).select(
        col("value").alias("file_id")
    )
    return (
        _as_uploads(binary_files.withColumn("file_id", xxhash64("path")))
        .unionByName(empty_stream, allowMissingColumns=True)
        .withMetadata("file_name", {_WATCHED_FOLDER_KEY: folder})
    )


def get_watched_folder(uploads: DataFrame) -> str | None:
    """Return the source folder of a ``watch_folder`` stream, or None for any other uploads."""
    return uploads.schema["file_name"].metadata.get(_WATCHED_FOLDER_KEY)


def read_skipped_uploads(folder: str, known_uploads: DataFrame) -> DataFrame:
    """Read a folder's empty and hidden workbooks whose ``file_id`` is not in ``known_uploads``."""
    listing = _list_workbooks(known_uploads.sparkSession, folder, only_overlooked=True)
    listing_with_ids = listing.withColumn("file_id", xxhash64("path"))
    return _read_skipped_files(
        materialize(listing_with_ids.join(known_uploads, "file_id", "left_anti"))
    )


def _list_workbooks(
    spark: SparkSession, folder: str, only_overlooked: bool = False
) -> DataFrame:
    """List workbooks in pages, so that neither driver memory nor the query plan holds all paths."""
    entries = (
        (path, size == 0, any(map(_HIDDEN_NAME_PATTERN.fullmatch, path_parts)))
        for path, path_parts, size in files.walk(spark, folder)
        if path.lower().endswith(".xlsx")
    )
    filtered_entries = (
        entry for entry in entries if any(entry[1:]) or not only_overlooked
    )
    listing = create_small_dataframe(spark, [], _LISTING_SCHEMA)
    for page in batched(filtered_entries, _FILES_PER_PAGE):
        listing = listing.union(
            materialize(create_small_dataframe(spark, page, _LISTING_SCHEMA))
        )
    return listing


def _read_skipped_files(listing: DataFrame) -> DataFrame:
    spark = listing.sparkSession
    uploads = _as_uploads(listing.filter("is_empty").withColumn("content", lit(b"")))
    hidden_files = listing.filter("NOT is_empty").select("file_id", "path")
    if hidden_files.isEmpty():
        return uploads
    repartitioned = hidden_files.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_id"
    )
    contents = materialize(
        repartitioned.mapInArrow(
            _with_content, "file_id long, path string, content binary"
        )
    )
    uploads = uploads.union(_as_uploads(contents.filter("content IS NOT NULL")))
    failed_reads = contents.filter("content IS NULL").drop("content")
    return (
        uploads
        if failed_reads.isEmpty()
        else uploads.union(_read_hidden_file_copies(failed_reads))
    )


def _with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's bytes as ``content``, one file at a time; null if Arrow cannot read it."""
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            columns = [
                *batch.slice(row_index, 1).columns,
                pa.array([_read_bytes(path)], pa.binary()),
            ]
            yield pa.record_batch(columns, [*batch.schema.names, "content"])


def _read_bytes(path: str) -> bytes | None:
    root, relative_path = _ROOT_AND_PATH_PATTERN.fullmatch(path).groups()
    try:
        fs, base_path = _get_file_system(root)
        with fs.open_input_file(f"{base_path.rstrip('/')}/{relative_path}") as file:
            return file.read()
    except (OSError, ImportError, ValueError, pa.ArrowException):
        return None


@cache
def _get_file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root)


def _read_hidden_file_copies(hidden_files: DataFrame) -> DataFrame:
    spark = hidden_files.sparkSession
    staging_dir = new_work_folder(spark, "uploads")
    for file_id, path in hidden_files.toLocalIterator():
        files.copy(spark, path, f"{staging_dir}/{file_id}.xlsx")
    contents = spark.read.load(staging_dir, "binaryFile", _BINARY_FILE_SCHEMA).select(
        regexp_extract("path", r"(-?\d+)\.xlsx$", 1).cast("long").alias("file_id"),
        "content",
    )
    return _as_uploads(look_up(contents, hidden_files, ["file_id"]))


def _as_uploads(df: DataFrame) -> DataFrame:
    return df.select(
        "file_id", df.path.alias("file_name"), df.content.alias("file_bytes")
    )
