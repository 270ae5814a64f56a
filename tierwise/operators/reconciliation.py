"""Reconcile the value of the raw ledger with the revenue attributed to customer tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tierwise.functions.money import if_cancellation, if_purchase, total
from tierwise.operators import cleaning, rfm
from tierwise.runtime import create_small_dataframe
from tierwise.schema import LEDGER_ORDER
from tierwise.settings import DEFAULT_RULES, TradeRules

NO_CUSTOMER, RATED = "no_customer", "rated"
BUCKETS = (
    cleaning.DUPLICATE,
    cleaning.SERVICE_CODE,
    cleaning.BAD_PRICE,
    NO_CUSTOMER,
    rfm.REFUND_ONLY,
    rfm.NET_NONPOSITIVE,
    rfm.UNDATED,
    RATED,
)


def revenue_reconciliation(
    lines: DataFrame,
    order_by: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each raw line to the first matching bucket in ``BUCKETS`` and total each bucket.

    All of a customer's valid lines fall in the same bucket, determined by their totals, so the
    ledger is scanned once and never joined back to the customer table.
    """
    first_copy = struct(
        cleaning.first_failed_rule(rules).alias("dropped"), lit(1).alias("n")
    )
    duplicates = struct(
        lit(cleaning.DUPLICATE).alias("dropped"), (col("copies") - 1).alias("n")
    )
    classified_lines = (
        cleaning.with_derived_columns(cleaning.distinct_lines(lines, order_by), rules)
        .select("*", inline(array(first_copy, duplicates)))
        .filter(col("n") > 0)
    )
    customer_key = when(col("dropped").isNull(), col("customer_id"))
    totals = classified_lines.groupBy("dropped", customer_key.alias("customer_id")).agg(
        F.sum("n").alias("lines"),
        count(if_purchase("n")).alias("purchase_lines"),
        F.max(if_purchase("invoice_date")).alias("last_purchase"),
        total(if_purchase("total_price") * col("n")).alias("gross_monetary"),
        total(if_cancellation("total_price") * col("n")).alias("cancelled"),
    )
    bucket = coalesce(
        "dropped",
        when(col("customer_id").isNull(), NO_CUSTOMER),
        rfm.exclusion_reason(rules),
        lit(RATED),
    )
    all_buckets = create_small_dataframe(
        lines.sparkSession, [(name,) for name in BUCKETS], "bucket string"
    )
    return (
        rfm.with_net_spend(totals)
        .withColumn("bucket", bucket)
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            total("lines").alias("lines"),
            total("gross_monetary").alias("purchase_value"),
            total("cancelled").alias("cancellation_value"),
        )
    )
