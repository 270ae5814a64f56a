"""Parse uploaded spreadsheet ledgers into typed invoice lines.

Uploads are rows of ``file_id``, ``file_name`` and ``file_bytes``. Workbooks are not splittable, so
parsing is parallelized across files. Row 1 of the first sheet is the header, which is recorded but
not interpreted: columns A to H map to the line columns by position.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    get,
    isnull,
    nullif,
    rint,
    sha2,
    size,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from tierwise.functions.dates import timestamp_ntz_literal
from tierwise.functions.money import total
from tierwise.operators.lookups import look_up
from tierwise.operators.skew import ensure_parallelism
from tierwise.runtime import materialize
from tierwise.schema import LINE_COLUMNS, LINE_SCHEMA, PRICE
from tierwise.sources.xlsx import READ_ERRORS, read_first_sheet

UPLOAD_SCHEMA = "file_id bigint, file_name string, file_bytes binary"
OK = "ok"

# Excel serial dates count days from this epoch, or from 1,462 days later in the 1904 date system.
_EXCEL_EPOCH = "1899-12-30"
_EPOCH_1904_OFFSET_DAYS = 1462
# The serial dates of 0001-01-01 and 10000-01-01.
_FIRST_DAY, _END_DAY = -693_593, 2_958_466
_SECONDS_PER_DAY = 86_400

_ROWS_PER_BATCH = 10_000
_CELLS_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "digest": pa.string(),
        "n_columns": pa.int32(),
        "header": pa.list_(pa.string()),
        "day_shift": pa.int32(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
    }
)


def decode(uploads: DataFrame) -> DataFrame:
    """Decode uploads into one row per non-empty sheet row below the header.

    Each file also produces a metadata row with a null ``sheet_row``, holding its name, ``digest``,
    ``header`` and ``status``. Sheets are streamed, so only that row shows whether the file was read
    completely and its data rows can be used.
    """
    hashed_uploads = ensure_parallelism(uploads, "file_id").select(
        "file_id", "file_name", sha2("file_bytes", 256).alias("digest"), "file_bytes"
    )
    status = (
        when(col("sheet_row").isNotNull(), None)
        .when(col("n_columns").isNull(), "unreadable")
        .when(col("n_columns") < len(LINE_COLUMNS), "too_few_columns")
        .otherwise(OK)
    )
    converters = {
        StringType(): _as_text,
        LongType(): _as_long,
        TimestampNTZType(): _as_timestamp,
        PRICE: _as_price,
    }
    typed_columns = {
        field.name: converters[field.dataType](
            get("cells", index), get("numeric", index)
        )
        for index, field in enumerate(LINE_SCHEMA)
    }
    extra_slices = [
        F.slice(name, len(LINE_COLUMNS) + 1, size(name))
        for name in ("cells", "numeric")
    ]
    invalid_cell_count = sum(
        (get("cells", index).isNotNull() & col(name).isNull()).cast("int")
        for index, name in enumerate(LINE_COLUMNS)
    )
    return (
        hashed_uploads.mapInArrow(
            _decode_workbook_batches, from_arrow_schema(_CELLS_SCHEMA)
        )
        .withColumns(
            {
                "status": status,
                **typed_columns,
                "extra": zip_with(*extra_slices, _as_text),
            }
        )
        .withColumn("unfit_cells", invalid_cell_count)
        .drop("day_shift", "cells", "numeric")
    )


def get_accepted_lines(decoded: DataFrame) -> DataFrame:
    """Return the lines of readable files with enough columns; ``extra`` holds the cells after H."""
    rejected_files = get_rejected_files(decoded).select("file_id", "reason")
    lines_with_reason = look_up(
        decoded.where(col("sheet_row").isNotNull()), rejected_files, ["file_id"], "left"
    )
    return lines_with_reason.where(isnull("reason")).select(
        "file_id", "sheet_row", *LINE_COLUMNS, "extra"
    )


def get_decoded_files(decoded: DataFrame) -> DataFrame:
    """Return one row per upload, with its status and header."""
    uploads = decoded.where(col("sheet_row").isNull())
    return uploads.select("file_id", "file_name", "status", "header")


def get_rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the files rejected for being unreadable or having too few columns."""
    rejected_files = (
        get_decoded_files(decoded).where(col("status") != OK).drop("header")
    )
    return rejected_files.withColumnRenamed("status", "reason")


def audit_uploads(decoded: DataFrame) -> DataFrame:
    """Return each upload's status, dimensions, invalid cell count and the upload it duplicates."""
    uploads = materialize(
        decoded.groupBy("file_id").agg(
            *[F.max(name).alias(name) for name in ("status", "n_columns", "digest")],
            when(F.max("n_columns").isNotNull(), count("sheet_row")).alias("data_rows"),
            when(F.max("status") == OK, total("unfit_cells")).alias("unfit_cells"),
        )
    )
    originals = uploads.groupBy("digest").agg(F.min("file_id").alias("first"))
    return (
        look_up(uploads, originals, ["digest"], "left")
        .withColumn("copy_of", nullif("first", "file_id"))
        .drop("digest", "first")
    )


def _as_number(cell: Column, numeric: Column) -> Column:
    return when(numeric, cell.try_cast("double"))


def _as_exact_integer(cell: Column, numeric: Column) -> Column:
    """Cast a numeric cell to an exact integer, or null if it has a fractional part."""
    number = _as_number(cell, numeric)
    return when(number == rint(number), cell.try_cast(DecimalType(38, 0)))


def _as_text(cell: Column, numeric: Column) -> Column:
    return coalesce(_as_exact_integer(cell, numeric).cast("string"), cell)


def _as_long(cell: Column, numeric: Column) -> Column:
    return _as_exact_integer(cell, numeric).try_cast("long")


def _as_price(cell: Column, numeric: Column) -> Column:
    return bround(_as_number(cell, numeric), PRICE.scale).try_cast(PRICE)


def _as_timestamp(cell: Column, numeric: Column) -> Column:
    seconds = rint((_as_number(cell, numeric) + col("day_shift")) * _SECONDS_PER_DAY)
    is_in_range = seconds.between(
        _FIRST_DAY * _SECONDS_PER_DAY, _END_DAY * _SECONDS_PER_DAY - 1
    )
    elapsed = when(is_in_range, seconds).cast("long").cast("interval second")
    return timestamp_ntz_literal(_EXCEL_EPOCH) + elapsed


def _decode_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for upload in batch.to_pylist()
        for row in _iter_sheet_rows(upload)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _CELLS_SCHEMA)


def _iter_sheet_rows(upload: dict) -> Iterator[dict]:
    n_columns, header = 0, []
    try:
        sheet = read_first_sheet(upload.pop("file_bytes") or b"")
        common_fields = {
            "file_id": upload["file_id"],
            "day_shift": _EPOCH_1904_OFFSET_DAYS * sheet.counts_from_1904,
        }
        for row in sheet.rows:
            n_columns = max(n_columns, len(row.cells))
            if row.sheet_row == 1:
                header = row.cells
            else:
                yield common_fields | row._asdict()
    except READ_ERRORS:
        yield upload
    else:
        yield upload | {"n_columns": n_columns, "header": header}
