"""Percentile ratings and quartile scores, used as input to every clustering model.

A rating is five times the customer's rank divided by the number of rated customers. Ties take the
minimum rank. This puts recency, frequency and spend on one scale without further standardisation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tierwise.functions.rounding import rounded_ratio
from tierwise.operators.lookups import FIELD_BYTES, Lookup
from tierwise.operators.rfm import (
    MEASURES,
    RFM_COLUMNS,
    RfmResult,
    build_rfm,
    customer_totals_with_attributes,
)
from tierwise.operators.totals import with_running_total
from tierwise.runtime import materialize_with_count, materialize_with_metrics
from tierwise.schema import LEDGER_ORDER, MONEY
from tierwise.settings import DEFAULT_RULES, TradeRules

TOP_RATING = 5
RANKS = tuple(f"{measure}_rank" for measure in MEASURES)
RATINGS = tuple(f"{measure}_rating" for measure in MEASURES)
SCORES = ("r_score", "f_score", "m_score")
RATED_COLUMNS = (
    *RFM_COLUMNS,
    *RATINGS,
    *SCORES,
    "rfm_score",
    "country",
    "is_uk",
    "q4_spend_share",
)

# Frequency has too many ties to split into quartiles by value. Its score instead comes from
# ordering customers by frequency and then id. That ordering is ranked along with the measures.
_FREQUENCY_ORDER_COLUMN = "frequency_queue"


@dataclass(frozen=True)
class Ratings:
    """The rated customers and their row count."""

    # The output columns, followed by the integer ranks that the ratings are derived from.
    detail: DataFrame
    size: int

    @property
    def table(self) -> DataFrame:
        """One row per rated customer."""
        return self.detail.select(*RATED_COLUMNS)


def ranking_value(measure: str) -> Column:
    """Return the value to rank a measure by, negating recency so that higher is always better."""
    return (-col(measure) if measure == "recency" else col(measure)).cast(MONEY)


def build_rating_scale(customers: DataFrame) -> DataFrame:
    """Count customers (``n``) by ``measure`` and ranking value (``merit``)."""
    ranking_values = customers.select(
        *[ranking_value(measure).alias(measure) for measure in MEASURES]
    )
    unpivoted = ranking_values.unpivot([], list(MEASURES), "measure", "merit")
    return unpivoted.groupBy("measure", "merit").agg(count("*").alias("n"))


def rate_lines(
    clean: DataFrame,
    order_by: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> Ratings:
    """Rate customers from clean lines, scanning the input only once."""
    return rate_rfm(
        build_rfm(customer_totals_with_attributes(clean, order_by, rules), rules=rules),
        rules,
    )


def rate_rfm(rfm: RfmResult, rules: TradeRules = DEFAULT_RULES) -> Ratings:
    """Rate an RFM table built from ``customer_totals_with_attributes``."""
    return _rate_customers(rfm.rateable, rfm.dated, rules)


def rate_exported_customers(
    rfm_table: DataFrame,
    purchases: DataFrame,
    order_by: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
) -> Ratings:
    """Rate an exported RFM table, deriving country and seasonal spend from exported purchases."""
    totals = customer_totals_with_attributes(purchases, order_by, rules)
    attributes = totals.select("customer_id", "country", "season_spend")
    customers = rfm_table.filter(col("recency").isNotNull()).join(
        attributes, "customer_id", "left"
    )
    return _rate_customers(*materialize_with_count(customers), rules)


def _rate_customers(
    customers: DataFrame, num_customers: int, rules: TradeRules
) -> Ratings:
    rated = with_scores(customers, num_customers).withColumns(
        {
            "is_uk": col("country").eqNullSafe(rules.home_country).cast("int"),
            "q4_spend_share": rounded_ratio(
                col("season_spend"), col("gross_monetary"), 4
            ),
        }
    )
    return Ratings(rated.select(*RATED_COLUMNS, *RANKS), num_customers)


def with_scores(customers: DataFrame, num_customers: int) -> DataFrame:
    """Add ranks, ratings and quartile scores to a materialised table of ``num_customers`` rows.

    A value exceeds an interpolated quartile exactly when the count of lower values exceeds the
    quartile's position, so scores are derived from ranks without computing any quantiles.
    """
    positions = [quartile * (num_customers - 1) // 4 for quartile in (1, 2, 3)]
    sort_key = struct("frequency", "customer_id").alias("place")
    frequency_order = customers.select(
        lit(_FREQUENCY_ORDER_COLUMN).alias("measure"), sort_key, lit(1).alias("n")
    )
    counts = build_rating_scale(customers).unionByName(
        frequency_order, allowMissingColumns=True
    )
    boundaries = [F.max(when(col("before") == p, col("place"))) for p in positions]
    scale, metrics = materialize_with_metrics(
        with_running_total(counts, ["merit", "place"], ["measure"]),
        queue_quartiles=array_compact(array(*boundaries)),
        **_scale_size_per_measure(),
    )

    def count_quartiles_below(lower_count: Column) -> Column:
        return sum((lower_count > position).cast("int") for position in positions)

    more_recent_count = num_customers - (col("recency_rank") - 1) - col("recency_ties")
    scored = _look_up_ratings(customers, scale, metrics, num_customers).withColumns(
        {
            "r_score": 4 - count_quartiles_below(more_recent_count),
            "f_score": _frequency_quartile(metrics["queue_quartiles"]),
            "m_score": 1 + count_quartiles_below(col("monetary_rank") - 1),
        }
    )
    return scored.withColumn("rfm_score", sum(col(name) for name in SCORES))


def _frequency_quartile(boundaries: Sequence[Row]) -> Column:
    """Return the frequency quartile given the boundary rows, breaking ties by customer id."""
    frequency = col("frequency")
    customer_id = col("customer_id")
    exceeds_boundary = [
        when(
            frequency == boundary.frequency, customer_id > boundary.customer_id
        ).otherwise(frequency > boundary.frequency)
        for boundary in boundaries
    ]
    return sum((condition.cast("int") for condition in exceeds_boundary), lit(1))


def rate_on_scale(
    customers: DataFrame, scale: DataFrame, reference_size: int
) -> DataFrame:
    """Rate customers against a stored rating scale built from ``reference_size`` other customers.

    New values are added to the scale with a count of zero, so a single running total gives the
    number of reference customers ranked below each value.
    """
    counts = (
        scale.unionByName(build_rating_scale(customers).withColumn("n", lit(0)))
        .groupBy("measure", "merit")
        .agg(F.sum("n").alias("n"))
    )
    merged_scale, scale_sizes = materialize_with_metrics(
        with_running_total(counts, ["merit"], ["measure"]), **_scale_size_per_measure()
    )
    return _look_up_ratings(customers, merged_scale, scale_sizes, reference_size)


def rating_of(rank: Column, num_customers: int) -> Column:
    """Convert a rank out of ``num_customers`` to a rating."""
    return try_divide(TOP_RATING * least(rank, lit(num_customers)), lit(num_customers))


def _scale_size_per_measure() -> dict[str, Column]:
    return {measure: count_if(col("measure") == measure) for measure in MEASURES}


def _look_up_ratings(
    customers: DataFrame,
    scale: DataFrame,
    scale_sizes: dict[str, int],
    num_customers: int,
) -> DataFrame:
    for measure, rank in zip(MEASURES, RANKS):
        ranks = scale.filter(col("measure") == measure).select(
            "merit", (col("before") + 1).alias(rank), col("n").alias(f"{measure}_ties")
        )
        lookup = Lookup(ranks, scale_sizes[measure] * len(ranks.columns) * FIELD_BYTES)
        customers = lookup.join_to(
            customers.withColumn("merit", ranking_value(measure)), ["merit"], "left"
        )
    return customers.drop("merit").withColumns(
        {
            rating: rating_of(col(rank), num_customers)
            for rating, rank in zip(RATINGS, RANKS)
        }
    )
