"""Queries for customer recency, frequency, monetary value (RFM) and ratings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators import history, rfm, tiers
from tierwise.operators.ratings import SCORES
from tierwise.plans.master_tables import write_rfm_summary
from tierwise.queries import inputs
from tierwise.sources.outputs import OutputFolder

DECEMBER_SNAPSHOT = datetime(2024, 12, 1)


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_totals(inputs.clean(spark, data_dir))


def customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's recency, frequency and spend net of refunds.

    Also write a summary report with the snapshot time and the number of dropped customers.
    """
    rfm_result = inputs.rfm(spark, data_dir)
    write_rfm_summary(rfm_result, OutputFolder.at(spark, output_dir))
    return cast_amounts_to_double(rfm_result.table)


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime = DECEMBER_SNAPSHOT
) -> DataFrame:
    """Return the RFM table with recency relative to ``snapshot``; later lines are still included."""
    return cast_amounts_to_double(
        rfm.build_rfm(_load_customer_totals(spark, data_dir), snapshot).table
    )


def rfm_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM snapshot time and the counts of retained and dropped customers."""
    return inputs.rfm(spark, data_dir).summary()


def excluded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have transactions but no tier, with the exclusion reason."""
    return cast_amounts_to_double(
        rfm.excluded_customers(_load_customer_totals(spark, data_dir))
    )


def customer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model features per customer: ratings, quartile scores, country and seasonal share."""
    return cast_amounts_to_double(inputs.load_ratings(spark, data_dir).table)


def monthly_rfm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and net spend at each month end."""
    return cast_amounts_to_double(
        history.monthly_rfm_history(inputs.clean(spark, data_dir))
    )


def rfm_score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer migration between RFM scores over the last 90 days."""
    return cast_amounts_to_double(
        history.score_migration(inputs.clean(spark, data_dir))
    )


def refund_netting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's rating and score with and without cancellations."""
    return cast_amounts_to_double(
        history.refund_netting_impact(_load_customer_totals(spark, data_dir))
    )


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and value per quartile score combination, for campaign targeting."""
    return tiers.group_profile(inputs.load_ratings(spark, data_dir).table, SCORES)


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, purchasing metrics and revenue per country."""
    return tiers.group_profile(inputs.load_ratings(spark, data_dir).table, ["country"])
