"""The folder that a job writes its tables and reports to."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.runtime import new_work_folder, run_concurrently, create_small_dataframe
from tierwise.sources import files

# Standard CSV that round-trips strings unchanged. By default Spark would trim whitespace and
# escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only
# if nullValue is a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}


@dataclass(frozen=True)
class ReportSpec:
    """A report's build function and sort order, which defaults to its first two columns."""

    build: Callable[[], DataFrame]
    order: Sequence[str | Column] = ()


@dataclass(frozen=True)
class OutputFolder:
    """Writes named outputs and returns DataFrames that read them back.

    Writes are idempotent: each overwrites the output of the same name, so rerunning a job, even
    after an interruption, creates no duplicates.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "OutputFolder":
        """Use ``root`` if given, otherwise a new folder inside the cluster's shared folder."""
        return cls(spark, str(root) if root else new_work_folder(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table_path(self, name: str) -> str:
        """Return the path of the named Parquet table."""
        return self.path(f"{name}.parquet")

    def has_table(self, name: str) -> bool:
        """Return whether the Parquet table has been written completely."""
        return files.is_complete(self.spark, self.table_path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table that an earlier job wrote."""
        return self.spark.read.parquet(self.table_path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size as Parquet."""
        path = self.table_path(name)
        df.write.mode("overwrite").options(**files.STATIC_OVERWRITE_OPTIONS).parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(
        self,
        name: str,
        df: DataFrame,
        partition_column: Column,
        table_names: Sequence[str],
    ) -> list[DataFrame]:
        """Write each row to the Parquet table named by ``partition_column``, in a single pass."""
        writer = df.withColumn("table", partition_column).write.options(
            **files.STATIC_OVERWRITE_OPTIONS
        )
        writer.mode("overwrite").partitionBy("table").parquet(self.path(name))
        paths = [self.part_path(name, table_name) for table_name in table_names]
        for path in paths:
            # A table with no rows still gets its folder and schema.
            create_small_dataframe(self.spark, [], df.schema).write.mode(
                "ignore"
            ).parquet(path)
        return [self.spark.read.schema(df.schema).parquet(path) for path in paths]

    def part_path(self, name: str, table_name: str) -> str:
        """Return the partition path of a table written by ``write_tables``."""
        return self.path(f"{name}/table={table_name}")

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV table that an earlier job wrote."""
        return self.spark.read.options(**_CSV_READ_OPTIONS).csv(
            self.path(f"{name}.csv"), schema
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size as a folder of CSV files, each with a header."""
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(self.path(f"{name}.csv"))
        return self.read_csv(name, df.schema)

    def write_report(
        self, name: str, df: DataFrame, *sort_columns: str | Column
    ) -> DataFrame:
        """Write a small report as a single sorted CSV file under ``reports``."""
        sorted_df = df.repartition(1).sortWithinPartitions(
            *sort_columns, *df.columns[:2]
        )
        return self.write_csv(f"reports/{name}", sorted_df)

    def write_reports(self, reports: Mapping[str, ReportSpec]) -> dict[str, DataFrame]:
        """Build and write several reports concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_report(name, reports[name].build(), *reports[name].order)

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in reports}
        )
