"""Input table readers and preprocessing steps shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import cleaning, tiers
from tierwise.operators.clustering.points import PointSet
from tierwise.operators.ratings import Ratings, rate_lines
from tierwise.operators.rfm import RfmResult, build_rfm, customer_totals
from tierwise.schema import FEED_ORDER, LEDGER_ORDER, LINE_COLUMNS
from tierwise.sources.tables import read_table


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales ledger."""
    return _select_line_columns(
        read_table(spark, data_dir, "invoice_lines"), LEDGER_ORDER
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines received as messages after the ledger cutoff."""
    return _select_line_columns(read_table(spark, data_dir, "line_feed"), FEED_ORDER)


def _select_line_columns(df: DataFrame, order_columns: tuple[str, ...]) -> DataFrame:
    cleaning.validate_line_columns(df, order_columns)
    return df.select(*order_columns, *LINE_COLUMNS)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded workbooks."""
    return read_table(spark, data_dir, "workbooks")


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained customer groupings."""
    return read_table(spark, data_dir, "account_groups")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned purchase and cancellation lines from the ledger."""
    return cleaning.clean_lines(read_ledger(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned purchase lines from the ledger."""
    return cleaning.filter_purchases(clean(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str) -> RfmResult:
    """Build the customer RFM table from the ledger."""
    return build_rfm(customer_totals(clean(spark, data_dir)))


def load_ratings(spark: SparkSession, data_dir: str) -> Ratings:
    """Compute customer ratings from the ledger."""
    return rate_lines(clean(spark, data_dir))


def load_points(spark: SparkSession, data_dir: str) -> PointSet:
    """Return the customer ratings as points for clustering."""
    return PointSet.of_ratings(load_ratings(spark, data_dir))


def load_tiered_customers(
    spark: SparkSession, data_dir: str, clean_lines_df: DataFrame | None = None
) -> DataFrame:
    """Return rated customers with their group and tier in each account grouping scheme.

    Pass ``clean_lines_df`` to reuse an already cleaned ledger.
    """
    ratings = (
        load_ratings(spark, data_dir)
        if clean_lines_df is None
        else rate_lines(clean_lines_df)
    )
    customers_df = ratings.table.select("customer_id", *tiers.PROFILE_INPUTS)
    members_df = tiers.join_account_groups(
        customers_df, account_groups(spark, data_dir)
    )
    return tiers.assign_customer_tiers(members_df, "group_no", ["scheme"])
