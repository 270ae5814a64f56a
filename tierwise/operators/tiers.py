"""Assign customer groups to Gold, Silver and Bronze tiers, and profile the groups.

``by`` lists the columns that distinguish independent groupings of the same customers, such as the
``scheme`` of the manually maintained account groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bround,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tierwise.functions.rounding import percentage, round_to_double, rounded_ratio
from tierwise.operators.distributions import box_stats, value_counts
from tierwise.operators.lookups import look_up
from tierwise.operators.rfm import MEASURES
from tierwise.operators.totals import with_totals
from tierwise.runtime import materialize

GOLD, SILVER, BRONZE = TIERS = ("Gold", "Silver", "Bronze")

_SUM_COLUMNS = (*MEASURES, "rfm_score", "is_uk")
# Columns of the rated customer table required for tier assignment and profiling.
PROFILE_INPUTS = (*_SUM_COLUMNS, "avg_order_value")


def join_account_groups(customers: DataFrame, account_groups: DataFrame) -> DataFrame:
    """Deduplicate the account group assignments and inner join them to the customers."""
    groups = account_groups.select("scheme", "customer_id", "group_no").distinct()
    return materialize(groups.join(customers, "customer_id"))


def assign_group_tiers(
    customers: DataFrame, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank groups by descending ``group_mean_score`` and assign each a ``segment``.

    The last group is Bronze, the first Gold and the rest Silver, so two groups yield no Silver
    and a single group is Bronze. On a tie, the lower group ID ranks first.
    """
    scores = customers.groupBy(*by, group_col).agg(
        avg("rfm_score").alias("group_mean_score")
    )
    sort_key = struct((-col("group_mean_score")).alias("lack"), group_col)
    ranked = with_totals(scores, by, best=F.min(sort_key), worst=F.max(sort_key))
    segment = (
        when(sort_key == col("worst"), BRONZE)
        .when(sort_key == col("best"), GOLD)
        .otherwise(SILVER)
    )
    return ranked.select(*by, group_col, "group_mean_score", segment.alias("segment"))


def assign_customer_tiers(
    customers: DataFrame, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``group_mean_score`` and ``segment`` of each customer's group."""
    joined = look_up(
        customers, assign_group_tiers(customers, group_col, by), [*by, group_col]
    )
    return joined.select(*customers.columns, "group_mean_score", "segment")


def group_profile(
    df: DataFrame, group_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the size, purchase behaviour and revenue of each group of rated customers.

    Customers with a null group are omitted, but count in the denominator of ``customer_pct``. The
    revenue share and the revenue per customer (``arpc``) and per transaction (``arpt``) use the
    reported revenue, which is rounded to two decimal places.
    """
    aggregated = df.groupBy(*by, *group_cols).agg(
        count("*").alias("customers"),
        avg("avg_order_value").alias("order_value"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    has_group = array_min(array(*[col(name).isNotNull() for name in group_cols]))
    customers = col("customers")
    revenue = bround("monetary", 2)
    totals = with_totals(
        aggregated,
        by,
        all_customers=F.sum(customers),
        all_revenue=F.sum(when(has_group, revenue)),
    )
    return totals.filter(has_group).select(
        *by,
        *group_cols,
        "customers",
        percentage(customers, col("all_customers"), 1).alias("customer_pct"),
        rounded_ratio(col("recency"), customers, 1).alias("mean_recency"),
        rounded_ratio(col("frequency"), customers, 2).alias("mean_frequency"),
        rounded_ratio(col("monetary"), customers, 2).alias("mean_monetary"),
        round_to_double(col("order_value"), 2).alias("mean_aov"),
        rounded_ratio(col("rfm_score"), customers, 2).alias("mean_rfm_score"),
        percentage(col("is_uk"), customers, 1).alias("uk_pct"),
        col("frequency").alias("transactions"),
        revenue.cast("double").alias("revenue"),
        percentage(revenue, col("all_revenue"), 1).alias("revenue_pct"),
        rounded_ratio(revenue, customers, 2).alias("arpc"),
        rounded_ratio(revenue, col("frequency"), 2).alias("arpt"),
    )


def segment_profile(customer_tiers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``group_profile`` of all three tiers, with null measures for empty tiers."""
    profile = materialize(group_profile(customer_tiers, ["segment"], by))
    groupings = profile.groupBy(*by).count()
    tiers = groupings.select(*by, explode(lit(list(TIERS))).alias("segment"))
    return tiers.join(profile, [*by, "segment"], "left")


def segment_box_stats(customer_tiers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics for recency, frequency and monetary value per tier."""
    return box_stats(value_counts(customer_tiers, MEASURES, [*by, "segment"]))
