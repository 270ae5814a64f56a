"""Sketch-based approximate profiles and ratings, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators import sketches
from tierwise.operators.categories import CATEGORY_COLUMNS
from tierwise.plans.reports import LINE_MEASURES
from tierwise.queries import inputs


def approx_purchase_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of quantity, price and line total with a rank error of at most 0.1%."""
    return sketches.approx_quartiles(inputs.purchases(spark, data_dir), LINE_MEASURES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct counts.

    Covers invoices, products, descriptions, customers and countries.
    """
    return sketches.approx_distinct_counts(
        inputs.purchases(spark, data_dir), CATEGORY_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, descriptions, customers and countries on at least 0.5% of purchase lines."""
    columns = ("stock_code", "description", "customer_id", "country")
    return sketches.approx_frequent_values(inputs.purchases(spark, data_dir), columns)


def approx_customer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's three RFM ratings to within 0.01 without computing exact ranks."""
    return cast_amounts_to_double(sketches.approx_ratings(inputs.rfm(spark, data_dir)))
