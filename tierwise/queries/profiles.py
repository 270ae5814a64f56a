"""Exact distribution statistics for purchases and customers."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators import categories, distributions
from tierwise.operators.cleaning import filter_purchases
from tierwise.operators.distributions import value_counts
from tierwise.operators.rfm import MEASURES, build_rfm, customer_totals
from tierwise.plans import master_tables, reports
from tierwise.plans.reports import CUSTOMER_MEASURES, LINE_MEASURES, LOG_MEASURES
from tierwise.queries import inputs
from tierwise.runtime import materialize_as_parquet
from tierwise.sources.outputs import OutputFolder

_PROFILE_TABLES = (
    "numeric_summary_transactions",
    "numeric_summary_rfm",
    "categorical_profile",
    "rfm_correlation",
)


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiles and chart data, and return the four main tables in long format."""
    output = OutputFolder.at(spark, output_dir)
    clean = master_tables.write_clean_lines(inputs.read_ledger(spark, data_dir), output)
    rfm = build_rfm(customer_totals(clean.lines))
    report_dfs = reports.write_profile_report(clean.purchases, rfm.table, output)
    return reports.unpivot_reports(
        report_dfs, dict.fromkeys(_PROFILE_TABLES, "attribute")
    )


def numeric_summary_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for purchase line quantity, unit price and total price."""
    return distributions.summarise_columns(
        inputs.purchases(spark, data_dir), LINE_MEASURES
    )


def numeric_summary_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the RFM measures and average order value."""
    return distributions.summarise_columns(
        inputs.rfm(spark, data_dir).table, CUSTOMER_MEASURES
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count, mode and null count of each categorical purchase column."""
    purchases = inputs.purchases(spark, data_dir)
    counts = categories.category_counts(purchases, categories.CATEGORY_COLUMNS)
    return categories.categorical_profile(counts)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries and descriptions with the most purchase lines."""
    purchases = inputs.purchases(spark, data_dir)
    counts = categories.category_counts(purchases, list(categories.TOP_VALUE_COUNTS))
    return categories.top_values(counts)


def home_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of purchase lines from the home market."""
    counts = categories.category_counts(inputs.purchases(spark, data_dir), ["country"])
    return categories.home_market_share(counts)


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the RFM measures and average order value."""
    return distributions.correlation_matrix(
        inputs.rfm(spark, data_dir).table, CUSTOMER_MEASURES
    )


def purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of purchase line quantity, unit price and total price."""
    counts = value_counts(inputs.purchases(spark, data_dir), LINE_MEASURES)
    return distributions.histogram(counts, "lines")


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the RFM measures and of log-transformed frequency and spend."""
    rfm = inputs.rfm(spark, data_dir).table
    return reports.rfm_histograms(
        value_counts(rfm, MEASURES), value_counts(rfm, LOG_MEASURES)
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate for each purchase and customer histogram."""
    clean_df = materialize_as_parquet(
        inputs.clean(spark, data_dir).drop("stock_code", "description")
    )
    line_counts = value_counts(filter_purchases(clean_df), LINE_MEASURES)
    rfm_counts = value_counts(
        build_rfm(customer_totals(clean_df)).table, (*MEASURES, *LOG_MEASURES)
    )
    return distributions.density_curve(line_counts.unionByName(rfm_counts))


def rfm_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for customer recency, frequency and spend."""
    return distributions.box_stats(
        value_counts(inputs.rfm(spark, data_dir).table, MEASURES)
    )


def rfm_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose recency, frequency or spend is an outlier."""
    customers = inputs.rfm(spark, data_dir).table.select("customer_id", *MEASURES)
    return cast_amounts_to_double(distributions.flag_outliers(customers, MEASURES))
