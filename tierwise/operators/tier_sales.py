"""Monthly revenue and top products by customer tier.

Lines are pre-aggregated per customer before the join to tiers, which greatly reduces the rows
shuffled and avoids skew from high-volume customers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from tierwise.functions.dates import month_label, month_start
from tierwise.functions.money import if_cancellation, if_purchase, total
from tierwise.operators.cleaning import filter_purchases
from tierwise.operators.lookups import Lookup, look_up
from tierwise.operators.products import TOP_PRODUCTS
from tierwise.operators.totals import top_rows

UNASSIGNED = "Unassigned"

# Each sale is replicated once per scheme, so exceeding this limit is treated as an input error.
MAX_SCHEMES = 10_000


@dataclass(frozen=True)
class TierLookup:
    """Lookup table of each customer's tier per scheme, for joining to sales."""

    # One row per customer, with a map from scheme to segment.
    customers: Lookup
    schemes: list[str]

    @classmethod
    def of(cls, customer_tiers: DataFrame) -> "TierLookup":
        """Build the lookup from rows of ``scheme``, ``customer_id`` and ``segment``."""
        schemes = customer_tiers.select("scheme").distinct().take(MAX_SCHEMES + 1)
        if len(schemes) > MAX_SCHEMES:
            raise ValueError(
                f"sales can be split by at most {MAX_SCHEMES} schemes at a time"
            )
        segments = map_from_entries(collect_list(struct("scheme", "segment")))
        customers = customer_tiers.groupBy("customer_id").agg(
            segments.alias("_segments")
        )
        return cls(Lookup.of(customers), sorted(row.scheme for row in schemes))

    def tag(self, sales: DataFrame) -> DataFrame:
        """Explode each sale into one row per ``scheme`` and add the customer's ``segment``."""
        segment = try_element_at("_segments", col("scheme"))
        return (
            self.customers.join_to(sales, ["customer_id"], "left")
            .withColumn("scheme", explode(lit(self.schemes).cast("array<string>")))
            .withColumn("segment", coalesce(segment, lit(UNASSIGNED)))
            .drop("_segments")
        )


def tier_monthly_revenue(invoices: DataFrame, customer_tiers: DataFrame) -> DataFrame:
    """Aggregate buyers, invoices, revenue and refunds by tier and month.

    ``invoices`` holds pre-aggregated lines and is read twice, so it should be materialised. An
    invoice can have several customers, so the invoice count cannot be pre-aggregated per customer.
    """
    tiers = TierLookup.of(customer_tiers)
    keys = ["scheme", "segment", "month"]
    dated = invoices.withColumn("month", month_start("invoice_date")).dropna(
        subset="month"
    )
    per_customer = dated.groupBy("customer_id", "month", "is_cancellation").agg(
        F.sum("total_price").alias("total_price")
    )
    monthly_totals = (
        tiers.tag(per_customer)
        .groupBy(*keys)
        .agg(
            count(if_purchase("customer_id")).alias("buyers"),
            total(if_purchase("total_price")).alias("revenue"),
            F.abs(total(if_cancellation("total_price"))).alias("refunds"),
        )
    )
    invoice_counts = (
        tiers.tag(filter_purchases(dated).select("customer_id", "month", "invoice_id"))
        .groupBy(*keys)
        .agg(count_distinct("invoice_id").alias("invoices"))
    )
    return (
        monthly_totals.join(invoice_counts, keys, "left")
        .fillna({"invoices": 0})
        .withColumn("month", month_label("month"))
        .select(*keys, "buyers", "invoices", "revenue", "refunds")
    )


def tier_top_products(
    purchases: DataFrame, customer_tiers: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``limit`` products per tier by revenue before refunds."""
    per_customer = (
        purchases.dropna(subset=["customer_id", "stock_code"])
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    )
    sales = (
        look_up(
            per_customer,
            customer_tiers.select("customer_id", "scheme", "segment"),
            ["customer_id"],
        )
        .groupBy("scheme", "segment", "stock_code")
        .agg(
            total("revenue").alias("revenue"),
            total("units").alias("units"),
            count("*").alias("customers"),
        )
    )
    ranked = top_rows(
        sales, [desc("revenue"), "stock_code"], limit, ["scheme", "segment"]
    )
    return ranked.select("scheme", "segment", "position", *sales.columns[2:])
