"""Approximate statistics with known error, for datasets too large to profile exactly.

Each task summarises its rows in a fixed-size sketch, and only the sketches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    ceil,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tierwise.functions.columns import array_literal
from tierwise.functions.dates import month_label, month_start
from tierwise.operators.ratings import RATINGS, ranking_value, rating_of
from tierwise.operators.rfm import MEASURES, RfmResult

PERCENTS = (25, 50, 75)

# 2^14 registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Top-k sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 64
# Approximate ratings are quantised into 2^10 buckets.
_RATING_BITS = 10


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's quartiles to within ``rank_error`` of the true rank."""
    probabilities = [percent / 100 for percent in PERCENTS]
    accuracy = math.ceil(2 / rank_error)
    sketches = [
        struct(
            lit(name).alias("attribute"),
            count(name).alias("count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(PERCENTS))).alias("slot", "percent"))
        .select(
            "attribute", "percent", "count", get("estimates", "slot").alias("estimate")
        )
    )


def approx_distinct_counts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count per month and overall (period ``all``).

    The overall estimate comes from the union of the monthly HyperLogLog sketches.
    """

    def build_sketch(name: str) -> Column:
        # Hash values first because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("attribute"),
            count(name).alias("filled"),
            hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )

    periods = array_compact(array(month_label("month"), lit("all")))
    return (
        lines.groupBy(month_start("invoice_date").alias("month"))
        .agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select("month", inline("sketches"))
        .withColumn("period", explode(periods))
        .groupBy("period", "attribute")
        .agg(
            F.sum("filled").alias("filled_lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_frequent_values(
    lines: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that occur in at least a ``min_support`` fraction of all lines.

    Counts are accurate to within ``error`` times the total line count. No value with support below
    ``min_support - error`` is reported.
    """
    threshold = min_support - error / 2
    # Request one more item than can reach the threshold, because null may be among the top k.
    k = lit(math.ceil(1 / threshold) + 1)
    max_tracked = lit(math.ceil(8 / error))
    partial_sketches = lines.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("_lines"),
        *[
            call_function(
                "approx_top_k_accumulate", col(name).cast("string"), max_tracked
            ).alias(name)
            for name in columns
        ],
    )
    merged = (
        partial_sketches.unpivot("_lines", list(columns), "attribute", "sketch")
        .groupBy("attribute")
        .agg(
            F.sum("_lines").alias("total_lines"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged.select(
            "attribute", inline(top_k).alias("value", "estimated_lines"), "total_lines"
        )
        .filter(col("value").isNotNull())
        .filter(col("estimated_lines") >= threshold * col("total_lines"))
    )


def approx_ratings(rfm: RfmResult) -> DataFrame:
    """Estimate ratings to within 0.01 in one sketch pass, without ranking or shuffling customers.

    Each value is bucketed against about a thousand approximate quantiles, and its rank is estimated
    from the number of quantiles below it. Equal values therefore get equal ratings.
    """
    num_buckets = 2**_RATING_BITS
    customers = rfm.rateable.select("customer_id", *MEASURES)
    ranking_values = {
        measure: ranking_value(measure).cast("double") for measure in MEASURES
    }
    probabilities = array_literal(
        [i / num_buckets for i in range(1, num_buckets)], "double"
    )
    quantiles = customers.agg(
        *[
            percentile_approx(value, probabilities, 4 * num_buckets)
            for value in ranking_values.values()
        ]
    ).first()

    def estimate_rating(value: Column, edges: list[float] | None) -> Column:
        bucket = _count_edges_below(array_literal(edges or [], "double"), value)
        return rating_of(ceil(bucket / num_buckets * rfm.dated) + 1, rfm.dated)

    return customers.withColumns(
        dict(zip(RATINGS, map(estimate_rating, ranking_values.values(), quantiles)))
    )


def _count_edges_below(edges: Column, value: Column) -> Column:
    """Count the sorted ``edges`` strictly below ``value`` using binary search."""
    strides = lit([2**bit for bit in reversed(range(_RATING_BITS))])

    def advance(index: Column, stride: Column) -> Column:
        return when(get(edges, index + stride - 1) < value, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)
