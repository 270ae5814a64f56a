"""Clean a ledger and write the master tables used by all downstream stages."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tierwise.functions.columns import alias_columns
from tierwise.functions.money import total
from tierwise.operators import cleaning
from tierwise.operators.rfm import RfmResult, build_rfm, customer_totals_with_attributes
from tierwise.runtime import run_concurrently, create_small_dataframe
from tierwise.schema import LEDGER_ORDER
from tierwise.settings import DEFAULT_RULES, TradeRules
from tierwise.sources import files
from tierwise.sources.outputs import OutputFolder

PURCHASES = "purchases"
CANCELLATIONS = "cancellations"
RFM = "rfm"
CLEAN_LINES = "clean_lines"

# Status marker, overwritten before an export writes its first table and again after its last.
_STATUS = "export_status.txt"
_STARTED = "started\n"
_COMPLETE = "complete\n"


@dataclass(frozen=True)
class CleanTables:
    """The tables written by the cleaning stage."""

    purchases: DataFrame
    cancellations: DataFrame
    report: DataFrame

    @property
    def lines(self) -> DataFrame:
        """The union of purchases and cancellations."""
        return self.purchases.unionByName(self.cancellations)


@dataclass(frozen=True)
class MasterTables:
    """The exported clean lines and customer table."""

    clean: CleanTables
    rfm: RfmResult
    rfm_parquet: DataFrame
    rfm_csv: DataFrame

    def control_totals(self) -> DataFrame:
        """Read back each table and return its row count, distinct customers and total amount."""
        datasets = [
            (PURCHASES, "parquet", self.clean.purchases, "total_price"),
            (CANCELLATIONS, "parquet", self.clean.cancellations, "total_price"),
            (RFM, "parquet", self.rfm_parquet, "monetary"),
            (RFM, "csv", self.rfm_csv, "monetary"),
        ]
        totals = [
            df.select(
                lit(dataset).alias("dataset"),
                lit(file_format).alias("file_format"),
                count("*").alias("row_count"),
                count_distinct("customer_id").alias("customers"),
                total(amount_col).alias("amount"),
            )
            for dataset, file_format, df, amount_col in datasets
        ]
        return reduce(DataFrame.unionByName, totals)


def write_clean_lines(
    lines: DataFrame,
    output: OutputFolder,
    order: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> CleanTables:
    """Clean the lines and write the purchases, cancellations and audit counts.

    Each row is shuffled once, both tables are written in a single pass, and the counts are
    collected as observed metrics during the write.
    """
    observation = Observation()
    valid = (
        cleaning.distinct_lines(lines, order)
        .observe(observation, *alias_columns(cleaning.cleaning_counts(rules)))
        .filter(cleaning.passes_rules(rules))
        .drop("copies")
    )
    files.write_text(output.spark, output.path(_STATUS), _STARTED)
    line_type = when(col("is_cancellation"), CANCELLATIONS).otherwise(PURCHASES)
    enriched = cleaning.with_derived_columns(valid, rules)
    tables = output.write_tables(
        CLEAN_LINES, enriched, line_type, [PURCHASES, CANCELLATIONS]
    )
    audit_counts = [observation.get[name] for name in cleaning.cleaning_counts()]
    report = create_small_dataframe(
        output.spark, [audit_counts], cleaning.COUNTS_SCHEMA
    )
    return CleanTables(*tables, output.write_report("cleaning_report", report))


def export_master_tables(
    lines: DataFrame,
    output: OutputFolder,
    order: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> MasterTables:
    """Write the clean lines as Parquet and the customer table as both Parquet and CSV."""
    clean = write_clean_lines(lines, output, order, rules)
    rfm = build_rfm(
        customer_totals_with_attributes(clean.lines, order, rules), rules=rules
    )
    results = run_concurrently(
        output.spark,
        {
            "parquet": lambda: output.write_table(RFM, rfm.table),
            "csv": lambda: output.write_csv(RFM, rfm.table),
            "summary": lambda: write_rfm_summary(rfm, output),
        },
    )
    files.write_text(output.spark, output.path(_STATUS), _COMPLETE)
    return MasterTables(clean, rfm, results["parquet"], results["csv"])


def write_rfm_summary(rfm: RfmResult, output: OutputFolder) -> DataFrame:
    """Write the RFM snapshot date and the counts of retained and dropped customers."""
    return output.write_report("rfm_run_summary", rfm.summary())


def has_complete_export(output: OutputFolder) -> bool:
    """Return whether all master tables in ``output`` come from a single completed export."""
    return files.read_text(output.spark, output.path(_STATUS)) == _COMPLETE


def read_export(output: OutputFolder) -> tuple[DataFrame, DataFrame]:
    """Read the exported customer table and purchases."""
    purchases = output.spark.read.parquet(output.part_path(CLEAN_LINES, PURCHASES))
    return output.read_table(RFM), purchases
