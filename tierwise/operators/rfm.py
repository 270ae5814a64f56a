"""Recency, frequency and spend net of refunds (RFM) for every customer."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    month,
    struct,
    when,
)

from tierwise.functions.dates import days, timestamp_ntz_literal, whole_days_between
from tierwise.functions.money import if_cancellation, if_purchase, ratio, total
from tierwise.operators.cleaning import aggregate_by_invoice
from tierwise.runtime import materialize_with_metrics, create_small_dataframe
from tierwise.schema import LEDGER_ORDER
from tierwise.settings import DEFAULT_RULES, TradeRules

logger = logging.getLogger(__name__)

MEASURES = ("recency", "frequency", "monetary")
RFM_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "gross_monetary",
    "refunds",
    "monetary",
    "avg_order_value",
    "recency_log",
    "frequency_log",
    "monetary_log",
)
REFUND_ONLY = "refund_only"
NET_NONPOSITIVE = "net_nonpositive"
UNDATED = "undated"

# Output schema of ``customer_totals``. ``cancelled`` is the signed sum of the cancellations.
TOTALS_SCHEMA = (
    "customer_id bigint, frequency bigint, last_purchase timestamp_ntz, purchase_lines bigint, "
    "cancellation_lines bigint, gross_monetary decimal(38,3), cancelled decimal(38,3)"
)
_ADDITIVE_COLUMNS = (
    "frequency",
    "purchase_lines",
    "cancellation_lines",
    "gross_monetary",
    "cancelled",
)


@dataclass(frozen=True)
class RfmResult:
    """The RFM table with its snapshot timestamp and customer counts."""

    # The RFM columns and the totals they are derived from.
    detail: DataFrame
    snapshot: str | None
    kept: int
    dropped: int
    # Number of retained customers with a dated purchase, and therefore a non-null recency.
    dated: int

    @property
    def table(self) -> DataFrame:
        """One row per retained customer."""
        return self.detail.select(*RFM_COLUMNS)

    @property
    def rateable(self) -> DataFrame:
        """The rows of ``detail`` with a non-null recency, as counted by ``dated``."""
        return self.detail.filter(col("recency").isNotNull())

    def summary(self) -> DataFrame:
        """Return one row with the snapshot and counts of purchasing customers kept and dropped."""
        counts = create_small_dataframe(
            self.detail.sparkSession,
            [(self.kept + self.dropped, self.kept, self.dropped)],
            "purchasing_customers long, n_customers long, dropped_net_nonpositive_customers long",
        )
        snapshot_ts = timestamp_ntz_literal(self.snapshot)
        snapshot_date = snapshot_ts.cast("date")
        return counts.select(
            snapshot_ts.alias("snapshot"), snapshot_date.alias("snapshot_date"), "*"
        )


def _customer_aggregates() -> list[Column]:
    """Return the customer aggregates except frequency. Input rows need a ``lines`` count."""
    return [
        F.max(if_purchase("invoice_date")).alias("last_purchase"),
        total(if_purchase("lines")).alias("purchase_lines"),
        total(if_cancellation("lines")).alias("cancellation_lines"),
        total(if_purchase("total_price")).alias("gross_monetary"),
        total(if_cancellation("total_price")).alias("cancelled"),
    ]


def _frequency() -> Column:
    return count_distinct(if_purchase("invoice_id")).alias("frequency")


def customer_totals(clean: DataFrame) -> DataFrame:
    """Aggregate clean lines to one row per customer; guests are grouped under a null id.

    Purchases and refunds are summed in the same aggregation, so netting needs no join. Lines are
    pre-aggregated by invoice to avoid skew from high-volume customers.
    """
    return (
        aggregate_by_invoice(clean)
        .groupBy("customer_id")
        .agg(_frequency(), *_customer_aggregates())
    )


def customer_totals_with_attributes(
    clean: DataFrame,
    order_by: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``customer_totals`` plus the first purchase's ``country`` and ``season_spend``."""
    in_season = month("invoice_date").isin(*rules.season_months)
    ordered_country = when(
        if_purchase("country").isNotNull(), struct(*order_by, "country")
    )
    return (
        aggregate_by_invoice(clean, order_by)
        .groupBy("customer_id")
        .agg(
            _frequency(),
            *_customer_aggregates(),
            F.min(ordered_country)["country"].alias("country"),
            total(when(in_season, if_purchase("total_price"))).alias("season_spend"),
        )
    )


def incremental_totals(new_lines: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """Compute per-customer increments from new clean lines and new purchase invoices."""
    amounts = new_lines.select(
        "customer_id",
        "is_cancellation",
        "invoice_date",
        "total_price",
        lit(1).alias("lines"),
    )
    return (
        amounts.unionByName(new_invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(count("invoice_id").alias("frequency"), *_customer_aggregates())
    )


def merge_totals(existing: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge the output of ``incremental_totals`` into the existing totals."""
    last_purchase = F.max("last_purchase").alias("last_purchase")
    sums = [F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]
    return (
        existing.unionByName(increments)
        .groupBy("customer_id")
        .agg(last_purchase, *sums)
    )


def with_net_spend(totals: DataFrame) -> DataFrame:
    """Add ``refunds`` and ``monetary`` (gross spend minus refunds)."""
    refunds = F.abs("cancelled")
    return totals.withColumns(
        {"refunds": refunds, "monetary": col("gross_monetary") - refunds}
    )


def with_log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_log``, the log1p transform of each column, to reduce skewness."""
    return df.withColumns({f"{name}_log": log1p(name) for name in columns})


def build_rfm(
    totals: DataFrame,
    snapshot: datetime | None = None,
    rules: TradeRules = DEFAULT_RULES,
) -> RfmResult:
    """Build the RFM table from ``customer_totals``.

    Recency is measured from ``snapshot``, by default 24 hours after the latest purchase.
    Customers without a purchase, or with less than the minimum net spend, are excluded.
    """
    has_purchased = col("customer_id").isNotNull() & (col("purchase_lines") > 0)
    is_eligible = has_purchased & (col("monetary") >= rules.minimum_spend)
    snapshot_ts = (
        timestamp_ntz_literal(snapshot)
        if snapshot
        else F.max("last_purchase") + days(1)
    )
    net_totals, metrics = materialize_with_metrics(
        with_net_spend(totals),
        snapshot=snapshot_ts.cast("string"),
        kept=count_if(is_eligible),
        dropped=count_if(has_purchased & ~is_eligible),
        dated=count_if(is_eligible & col("last_purchase").isNotNull()),
    )
    logger.info(
        "snapshot %(snapshot)s: %(kept)d customers kept, %(dropped)d dropped as net non-positive",
        metrics,
    )
    customers = net_totals.filter(is_eligible).withColumns(
        {
            "recency": whole_days_between(
                col("last_purchase"), timestamp_ntz_literal(metrics["snapshot"])
            ),
            "avg_order_value": ratio(col("monetary"), col("frequency")),
        }
    )
    return RfmResult(with_log_columns(customers, MEASURES), **metrics)


def exclusion_reason(rules: TradeRules = DEFAULT_RULES) -> Column:
    """Return the reason a row of net totals is excluded from rating, or null if it is not."""
    return (
        when(col("purchase_lines") == 0, REFUND_ONLY)
        .when(col("monetary") < rules.minimum_spend, NET_NONPOSITIVE)
        .when(col("last_purchase").isNull(), UNDATED)
    )


def excluded_customers(
    totals: DataFrame, rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Return customers who have transactions but no tier, with their exclusion reason."""
    return (
        with_net_spend(totals)
        .withColumn("reason", exclusion_reason(rules))
        .dropna(subset=["customer_id", "reason"])
        .select("customer_id", "reason", "gross_monetary", "refunds", "monetary")
    )
