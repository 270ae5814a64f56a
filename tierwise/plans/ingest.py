"""Ingest uploaded ledgers as Parquet and quarantine invalid files and records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tierwise.runtime import materialize_as_parquet
from tierwise.schema import LINE_COLUMNS
from tierwise.sources import csv_exports, folders, workbooks
from tierwise.sources.outputs import OutputFolder


def ingest_workbooks(uploads: DataFrame | str, output: OutputFolder) -> DataFrame:
    """Ingest workbooks from a DataFrame of uploads or a folder and return the accepted lines.

    Each file's status and original headers are also written, to help trace swapped columns.
    """
    if not isinstance(uploads, DataFrame):
        uploads = folders.read_folder(output.spark, uploads)
    decoded = materialize_as_parquet(workbooks.decode(uploads))
    output.write_table("workbook_files", workbooks.get_decoded_files(decoded))
    output.write_table("quarantine/workbooks", workbooks.get_rejected_files(decoded))
    return output.write_table("workbook_lines", workbooks.get_accepted_lines(decoded))


def ingest_csv_exports(exports: DataFrame, output: OutputFolder) -> DataFrame:
    """Write accepted CSV lines, quarantine rejected ones and return both with their status."""
    is_accepted = col("status") == csv_exports.OK
    rejected_text = when(~is_accepted, col("raw_text"))
    parsed = materialize_as_parquet(
        csv_exports.parse_exports(exports).withColumn("raw_text", rejected_text)
    )
    accepted = parsed.filter(is_accepted).select("line_id", "status", *LINE_COLUMNS)
    rejected = parsed.filter(~is_accepted).select(
        *exports.columns, col("status").alias("reason")
    )
    quarantine = output.write_table("quarantine/export_lines", rejected)
    return output.write_table("export_lines", accepted).unionByName(
        quarantine.select("line_id", col("reason").alias("status")),
        allowMissingColumns=True,
    )
