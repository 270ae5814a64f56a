"""Refund metrics: overall, per customer and per month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tierwise.functions.dates import month_label, month_start
from tierwise.functions.money import if_cancellation, if_purchase, ratio, total
from tierwise.functions.rounding import percentage, round_to_double
from tierwise.operators.distributions import BINS, histogram, quartiles, value_counts


def refund_totals(clean: DataFrame) -> DataFrame:
    """Aggregate purchases and cancellations per customer; guests are grouped under a null id."""
    return clean.groupBy("customer_id").agg(
        count_if(~col("is_cancellation")).alias("purchase_lines"),
        count_if("is_cancellation").alias("cancellation_lines"),
        total(if_purchase("total_price")).alias("gross_monetary"),
        total(if_cancellation("total_price")).alias("cancelled"),
        total(F.abs(if_cancellation("total_price"))).alias("refund_value"),
    )


def refund_ratios(totals: DataFrame) -> DataFrame:
    """Compute the refund-to-gross-spend ratio of customers with purchases and cancellations."""
    has_both = (col("purchase_lines") > 0) & (col("cancellation_lines") > 0)
    gross = col("gross_monetary")
    refunds = F.abs("cancelled")
    return totals.filter(col("customer_id").isNotNull() & has_both).select(
        "customer_id",
        gross.alias("gross"),
        refunds.alias("refunds"),
        # Adding zero normalises -0.0 (zero refunds divided by a negative gross) to 0.0.
        (ratio(refunds, gross) + 0.0).alias("refund_ratio"),
    )


def is_mostly_refunded() -> Column:
    """Return a predicate for ``refund_ratios`` rows with over half of their spend refunded."""
    return (col("gross") > 0) & (2 * col("refunds") > col("gross"))


def _refund_percent_counts(ratios: DataFrame) -> DataFrame:
    return value_counts(
        ratios.select((100 * col("refund_ratio")).alias("percent")), ["percent"]
    )


def refund_ratio_histogram(totals: DataFrame, bins: int = BINS) -> DataFrame:
    """Build a histogram of customers by refund percentage, excluding those above 100%."""
    counts = _refund_percent_counts(
        refund_ratios(totals).filter(col("refund_ratio") <= 1)
    )
    return histogram(counts, "customers", bins).drop("attribute")


def cancellation_summary(totals: DataFrame) -> DataFrame:
    """Return a one-row summary of refunds and how much ignoring them would overstate revenue.

    The overall refund value sums the absolute value of every cancellation line, whereas a
    customer's cancellations of opposite sign offset each other. ``totals``, the output of
    ``refund_totals``, is scanned several times and should be materialised.
    """
    ratios = refund_ratios(totals)
    median = quartiles(_refund_percent_counts(ratios)).agg(F.max("median")).scalar()
    refunded_counts = ratios.agg(
        struct(
            count("*").alias("at_all"),
            count_if(is_mostly_refunded()).alias("mostly"),
            count_if(col("refund_ratio") >= 1).alias("fully"),
        )
    ).scalar()
    gross = col("gross_monetary")
    refund = col("refund_value")
    sum_cols = (
        "cancellation_lines",
        "purchase_lines",
        "gross_monetary",
        "refund_value",
    )
    buyer_count = count(when(col("purchase_lines") > 0, col("customer_id")))
    return (
        totals.agg(
            *[total(name).alias(name) for name in sum_cols],
            buyer_count.alias("customers_total")
        )
        .withColumns({"refunded": refunded_counts, "median": median})
        .select(
            "cancellation_lines",
            "purchase_lines",
            round_to_double(refund, 2).alias("refund_value"),
            round_to_double(gross, 2).alias("gross_revenue"),
            round_to_double(gross - refund, 2).alias("net_revenue"),
            percentage(refund, gross - refund, 2).alias("overstatement_pct"),
            col("refunded.at_all").alias("customers_with_cancellation"),
            "customers_total",
            round_to_double(col("median"), 1).alias("median_refund_ratio_pct"),
            col("refunded.mostly").alias("customers_refund_over_50pct"),
            col("refunded.fully").alias("customers_net_nonpositive"),
        )
    )


def monthly_refunds(cancellations: DataFrame) -> DataFrame:
    """Return the line count and refund value for each month with cancellations."""
    return (
        cancellations.filter(col("invoice_date").isNotNull())
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(
            count("*").alias("cancellation_lines"),
            round_to_double(F.abs(total("total_price")), 2).alias("refund_value"),
        )
        .withColumn("month", month_label("month"))
    )
