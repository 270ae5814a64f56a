"""Read input tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.cleaning import bind_columns
from tierwise.schema import FILE_ORDER


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines with any headers, adding file path and row index as ``FILE_ORDER``."""
    raw_df = spark.read.parquet(path)
    indexed_df = raw_df.select("_metadata.file_path", "_metadata.row_index", "*")
    return bind_columns(indexed_df.toDF(*FILE_ORDER, *raw_df.columns), FILE_ORDER)
