"""RFM comparisons: monthly history, score migration and the impact of netting refunds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    struct,
    when,
)

from tierwise.functions.dates import (
    days,
    month_label,
    month_start,
    timestamp_ntz_literal,
    whole_days_between,
)
from tierwise.functions.money import if_cancellation, if_purchase, total
from tierwise.operators.cleaning import aggregate_by_invoice
from tierwise.operators.ratings import with_scores
from tierwise.operators.rfm import build_rfm, customer_totals, with_net_spend
from tierwise.runtime import materialize, materialize_with_metrics, run_concurrently
from tierwise.schema import MONEY
from tierwise.settings import DEFAULT_RULES, TradeRules

MIGRATION_DAYS = 90


def monthly_rfm_history(
    clean: DataFrame, rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's RFM measures as of the end of every month with purchases.

    The input is scanned once. Each window partition has at most one row per month, regardless of
    customer volume. Cumulative totals are forward-filled until the customer's next active month.
    """
    amount_sums = [total(name).alias(name) for name in ("gross_monetary", "cancelled")]
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_id"))
    monthly_activity = materialize(
        clean.filter(col("invoice_date").isNotNull())
        .groupBy(
            "customer_id",
            if_purchase("invoice_id").alias("invoice_id"),
            month_start("invoice_date").alias("month"),
        )
        .agg(
            F.max(if_purchase("invoice_date")).alias("last_purchase"),
            F.sum(if_purchase("total_price")).alias("gross_monetary"),
            F.sum(if_cancellation("total_price")).alias("cancelled"),
        )
        .withColumn("new_invoice", when(col("month") == first_month, col("invoice_id")))
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count("new_invoice").alias("frequency"),
            *amount_sums,
        )
    )
    has_purchased = col("last_purchase").isNotNull()
    window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_totals = monthly_activity.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        col("month").alias("since"),
        lead("month").over(window).alias("until"),
        F.max("last_purchase").over(window).alias("last_purchase"),
        *[
            F.sum(c).over(window).alias(c)
            for c in ("frequency", "gross_monetary", "cancelled")
        ],
    )
    effective_months = F.filter(
        "trading_months",
        lambda month: (month >= col("since"))
        & coalesce(month < col("until"), lit(True)),
    )
    cutoff = add_months("month", 1).cast("timestamp_ntz")
    trading_months = (
        monthly_activity.filter(has_purchased).agg(collect_set("month")).scalar()
    )
    return (
        with_net_spend(cumulative_totals)
        .filter(has_purchased & (col("monetary") >= rules.minimum_spend))
        .withColumn("trading_months", trading_months)
        .withColumn("month", explode(effective_months))
        .select(
            month_label("month").alias("month"),
            "customer_id",
            whole_days_between(col("last_purchase"), cutoff).alias("recency"),
            "frequency",
            "monetary",
        )
    )


def _score_totals(totals: DataFrame, output_col: str, rules: TradeRules) -> DataFrame:
    """Score customers from their totals and return the results in the struct ``output_col``."""
    scores = struct("monetary", "monetary_rating", "rfm_score")
    rfm = build_rfm(totals, rules=rules)
    return with_scores(rfm.rateable, rfm.dated).select(
        "customer_id", scores.alias(output_col)
    )


def score_migration(
    clean: DataFrame,
    period_days: int = MIGRATION_DAYS,
    rules: TradeRules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers by their RFM score at the snapshot and ``period_days`` before it.

    The earlier scores are recomputed from the lines dated before the cutoff. A customer who is
    unrated at either point gets a score of 0 for that point.
    """
    invoices, metrics = materialize_with_metrics(
        aggregate_by_invoice(clean),
        cutoff=(F.max(if_purchase("invoice_date")) + days(1 - period_days)).cast(
            "string"
        ),
    )
    prior_invoices = invoices.filter(
        col("invoice_date") < timestamp_ntz_literal(metrics["cutoff"])
    )
    scores = run_concurrently(
        clean.sparkSession,
        {
            "before": lambda: _score_totals(
                customer_totals(prior_invoices), "before", rules
            ),
            "after": lambda: _score_totals(customer_totals(invoices), "after", rules),
        },
    )
    return (
        scores["before"]
        .join(scores["after"], "customer_id", "full")
        .groupBy(
            *[coalesce(f"{s}.rfm_score", lit(0)).alias(f"score_{s}") for s in scores]
        )
        .agg(
            count("*").alias("customers"),
            (total("after.monetary") - total("before.monetary")).alias(
                "monetary_change"
            ),
        )
    )


def refund_netting_impact(
    totals: DataFrame, rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each customer's spend, rating and score before and after netting cancellations."""
    net_totals = materialize(totals)
    gross_totals = net_totals.withColumn("cancelled", lit(0).cast(MONEY))
    scores = run_concurrently(
        totals.sparkSession,
        {
            "gross": lambda: _score_totals(gross_totals, "gross", rules),
            "net": lambda: _score_totals(net_totals, "net", rules),
        },
    )
    fields = {"monetary": "monetary", "rating": "monetary_rating", "score": "rfm_score"}
    columns = [
        col(basis)[field].alias(f"{basis}_{suffix}")
        for basis in scores
        for suffix, field in fields.items()
    ]
    joined = scores["gross"].join(scores["net"], "customer_id", "left")
    return joined.select("customer_id", *columns).withColumn(
        "score_changed", ~col("gross_score").eqNullSafe(col("net_score"))
    )
