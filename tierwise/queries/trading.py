"""Queries for trading times, refunds and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators import products, refunds, trading_times
from tierwise.operators.cleaning import filter_cancellations
from tierwise.plans import master_tables, reports
from tierwise.queries import inputs
from tierwise.runtime import materialize
from tierwise.sources.outputs import OutputFolder

# Maps each table in the trading report to its key column (None for single-row tables).
_TRADING_REPORT_KEYS = {
    "weekday_profile": "day",
    "hourly_profile": "hour",
    "cancellation_summary": None,
    "top_products": "stock_code",
    "description_variants": "stock_code",
    "description_consistency": None,
    "days_absent": "day",
}


def _load_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading_times.invoice_totals(inputs.purchases(spark, data_dir))


def _load_refund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds.refund_totals(inputs.clean(spark, data_dir))


def _load_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_sales(inputs.clean(spark, data_dir))


def trading_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekday, hourly, refund and product reports, and return them in long format."""
    output = OutputFolder.at(spark, output_dir)
    clean = master_tables.write_clean_lines(inputs.read_ledger(spark, data_dir), output)
    report_dfs = reports.write_trading_report(clean.lines, output)
    inactive_days_df = report_dfs["weekday_profile"].filter(col("transactions") == 0)
    report_dfs["days_absent"] = inactive_days_df.select("day", "transactions")
    return reports.unpivot_reports(report_dfs, _TRADING_REPORT_KEYS)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue and invoice count per calendar month, including months with no sales."""
    return trading_times.monthly_revenue(_load_invoice_totals(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count, line count and revenue per day of the week."""
    return trading_times.weekday_profile(_load_invoice_totals(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count and revenue per hour of the day."""
    return trading_times.hourly_profile(_load_invoice_totals(spark, data_dir))


def trading_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue weekday, the busiest hour and the weekdays with no sales."""
    return trading_times.trading_peaks(
        materialize(_load_invoice_totals(spark, data_dir))
    )


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund totals and the percentage by which gross revenue overstates net revenue."""
    return refunds.cancellation_summary(
        materialize(_load_refund_totals(spark, data_dir))
    )


def refund_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of refunds to gross spend for each customer with refunds."""
    return cast_amounts_to_double(
        refunds.refund_ratios(_load_refund_totals(spark, data_dir))
    )


def refund_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of refund percentages for customers with refunds."""
    return refunds.refund_ratio_histogram(_load_refund_totals(spark, data_dir))


def monthly_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund total for each month with cancellations."""
    return refunds.monthly_refunds(filter_cancellations(inputs.clean(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by gross revenue, with their refunds and net revenue."""
    return products.top_products(
        products.product_sales_with_buyers(inputs.clean(spark, data_dir))
    )


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stock codes with the most distinct descriptions."""
    return products.description_variants(_load_product_sales(spark, data_dir))


def description_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently stock codes and descriptions map one-to-one."""
    return products.description_consistency(_load_product_sales(spark, data_dir))


def product_net_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all products by gross and net revenue, write the ranking to CSV and read it back."""
    ranking = products.product_net_ranking(_load_product_sales(spark, data_dir))
    output = OutputFolder.at(spark, output_dir)
    return cast_amounts_to_double(output.write_csv("product_net_ranking", ranking))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions, so a relisted product is counted once."""
    return cast_amounts_to_double(
        products.product_code_families(_load_product_sales(spark, data_dir))
    )
