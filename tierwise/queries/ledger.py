"""Ingest, clean and audit raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators import cleaning, distributions, reconciliation
from tierwise.plans import ingest, master_tables
from tierwise.queries import inputs
from tierwise.schema import LINE_COLUMNS
from tierwise.sources import workbooks
from tierwise.sources.outputs import OutputFolder
from tierwise.sources.tables import read_table


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded workbooks into one typed invoice line table and quarantine invalid files."""
    output = OutputFolder.at(spark, output_dir)
    return ingest.ingest_workbooks(inputs.uploads(spark, data_dir), output)


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploads for unreadable files, missing columns, invalid types and duplicate files."""
    return workbooks.audit_uploads(workbooks.decode(inputs.uploads(spark, data_dir)))


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV ledger exports as typed invoice lines and quarantine malformed records."""
    exports_df = read_table(spark, data_dir, "export_lines")
    return ingest.ingest_csv_exports(exports_df, OutputFolder.at(spark, output_dir))


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger's purchases, cancellations and audit counts; return the cleaned lines."""
    output = OutputFolder.at(spark, output_dir)
    result = master_tables.write_clean_lines(
        inputs.read_ledger(spark, data_dir), output
    )
    return cast_amounts_to_double(result.lines)


def export_master_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned lines and the customer RFM table; return their control totals."""
    output = OutputFolder.at(spark, output_dir)
    result = master_tables.export_master_tables(
        inputs.read_ledger(spark, data_dir), output
    )
    return cast_amounts_to_double(result.control_totals())


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule removes."""
    return cleaning.cleaning_report(inputs.read_ledger(spark, data_dir))


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed during cleaning, each with its drop reason."""
    return cleaning.dropped_lines(inputs.read_ledger(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw ledger."""
    return cleaning.count_missing_values(inputs.read_ledger(spark, data_dir))


def cancellation_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between the cancellation prefix and the quantity sign."""
    return cleaning.cancellation_sign_check(inputs.read_ledger(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the ledger before cleaning."""
    return distributions.raw_profile(inputs.read_ledger(spark, data_dir), LINE_COLUMNS)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw ledger total with the revenue from rated customers."""
    return cast_amounts_to_double(
        reconciliation.revenue_reconciliation(inputs.read_ledger(spark, data_dir))
    )
