"""Revenue and invoice counts by month, weekday and hour.

Purchases are aggregated once by ``invoice_totals``, and every profile is built from the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    hour,
    sequence,
    sort_array,
    struct,
    transform,
    weekday,
    when,
)

from tierwise.functions.dates import DAY_NAMES, day_name, month_label, month_start
from tierwise.functions.money import total
from tierwise.functions.rounding import percentage, round_to_double, rounded_ratio
from tierwise.operators.cleaning import aggregate_by_invoice
from tierwise.operators.totals import with_totals
from tierwise.runtime import materialize, create_small_dataframe


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases with a non-null date to roughly one row per invoice."""
    return aggregate_by_invoice(purchases.filter(col("invoice_date").isNotNull()))


def _aggregate_sales_by(invoices: DataFrame, period: Column) -> DataFrame:
    return invoices.groupBy(period).agg(
        count_distinct("invoice_id").alias("transactions"),
        F.sum("lines").alias("line_items"),
        total("total_price").alias("amount"),
    )


def _with_revenue_measures(sales: DataFrame) -> DataFrame:
    amount = col("amount")
    return with_totals(sales, overall=F.sum("amount")).withColumns(
        {
            "revenue": round_to_double(amount, 2),
            "revenue_per_txn": rounded_ratio(amount, col("transactions"), 2),
            "revenue_pct": percentage(amount, col("overall"), 1),
        }
    )


def _sales_by_weekday(invoices: DataFrame) -> DataFrame:
    weekdays = create_small_dataframe(
        invoices.sparkSession, enumerate(DAY_NAMES), "weekday int, day string"
    )
    sales = _aggregate_sales_by(invoices, weekday("invoice_date").alias("weekday"))
    return weekdays.join(sales, "weekday", "left").fillna(0)


def _sales_by_hour(invoices: DataFrame) -> DataFrame:
    return _aggregate_sales_by(invoices, hour("invoice_date").alias("hour"))


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Return gross revenue and invoice counts per month, zero-filling months without sales."""
    sales = materialize(
        _aggregate_sales_by(invoices, month_start("invoice_date").alias("month"))
    )
    month_range = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    calendar = sales.agg(month_range.alias("months")).select(
        explode("months").alias("month")
    )
    return (
        calendar.join(sales, "month", "left")
        .fillna(0)
        .select(
            month_label("month").alias("month"),
            round_to_double(col("amount"), 2).alias("revenue"),
            col("transactions").alias("invoices"),
        )
    )


def weekday_profile(invoices: DataFrame) -> DataFrame:
    """Return invoice counts, line counts and revenue for all seven days of the week."""
    return (
        _with_revenue_measures(_sales_by_weekday(invoices))
        .fillna(0, "revenue_per_txn")
        .select(
            "day",
            "transactions",
            "line_items",
            "revenue",
            "revenue_per_txn",
            "revenue_pct",
        )
    )


def hourly_profile(invoices: DataFrame) -> DataFrame:
    """Return invoice counts and revenue for each hour of the day that has sales."""
    return _with_revenue_measures(_sales_by_hour(invoices)).select(
        "hour", "transactions", "revenue", "revenue_per_txn", "revenue_pct"
    )


def trading_peaks(invoices: DataFrame) -> DataFrame:
    """Return the peak weekday by revenue, peak hour by invoice count and weekdays without sales.

    The earliest day or hour wins ties. ``invoices`` is read twice, so it should be materialised.
    """
    peak_day = F.min(struct((-col("amount")).alias("lack"), "weekday"))
    peak_hour = F.min(struct((-col("transactions")).alias("lack"), "hour"))
    inactive_days = sort_array(
        collect_list(when(col("transactions") == 0, col("weekday")))
    )
    peaks = (
        _sales_by_weekday(invoices)
        .agg(peak_day.alias("day"), inactive_days.alias("closed"))
        .withColumn("hour", _sales_by_hour(invoices).agg(peak_hour).scalar())
        .withColumn("day", when(col("hour").isNotNull(), col("day")))
    )
    return peaks.select(
        day_name(col("day.weekday")).alias("peak_day"),
        round_to_double(-col("day.lack"), 2).alias("peak_day_revenue"),
        col("hour.hour").alias("peak_hour"),
        (-col("hour.lack")).alias("peak_hour_transactions"),
        transform("closed", day_name).alias("days_absent"),
    )
