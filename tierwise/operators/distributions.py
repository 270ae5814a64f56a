"""Exact numeric summaries: quartiles, histograms, densities, box plots and correlations.

The data is aggregated once by ``value_counts``, and the other operators work from those counts.
Even a heavily skewed value becomes a single row, and a report that needs several summaries scans
the data only once.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tierwise.functions.money import ratio
from tierwise.functions.rounding import round_to_double, rounded_ratio
from tierwise.operators.lookups import Lookup, look_up
from tierwise.operators.skew import ensure_parallelism
from tierwise.operators.totals import with_running_total
from tierwise.runtime import materialize, create_small_dataframe
from tierwise.schema import MONEY

BINS = 40
CURVE_POINTS = 200
IQR_MULTIPLIER = Decimal("1.5")

# Tolerance, in bin widths, for treating a floating-point value as lying on a bin edge.
_EDGE_TOLERANCE = 1e-11
# A Gaussian kernel underflows to zero beyond this many bandwidths from its centre.
_KERNEL_REACH = 39
_DENSITY_FLOOR = 1e-15


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` of each non-null ``value`` per ``attribute`` and ``by`` group.

    Values stay exact decimals unless one of the columns is floating-point.
    """
    all_exact = all(_is_exact_type(df.schema[name].dataType) for name in columns)
    counts = df.groupingSets([[*by, name] for name in columns], *by, *columns).agg(
        count("*").alias("n")
    )
    cast_counts = counts.withColumns(
        {name: col(name).cast(MONEY if all_exact else "double") for name in columns}
    )
    unpivoted = cast_counts.unpivot([*by, "n"], list(columns), "attribute", "value")
    return materialize(unpivoted.dropna(subset="value"))


def _is_exact_type(data_type: DataType) -> bool:
    fits_money_scale = (
        isinstance(data_type, DecimalType) and data_type.scale <= MONEY.scale
    )
    return fits_money_scale or isinstance(data_type, IntegralType)


def _group_keys(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in ("value", "n")]


def quartiles(counts: DataFrame) -> DataFrame:
    """Compute each attribute's exact ``q1``, ``median`` and ``q3`` with linear interpolation."""
    keys = _group_keys(counts)
    first_rank = col("before")
    last_rank = col("before") + col("n") - 1

    def quartile(quarter: int) -> Column:
        position = quarter * (col("total") - 1)
        lower = F.max(when(4 * first_rank <= position, col("value")))
        upper = F.min(when(4 * last_rank >= position, col("value")))
        return lower + (upper - lower) * F.max(position % 4) / 4

    ranked = with_running_total(counts, ["value"], keys)
    return ranked.groupBy(*keys).agg(
        quartile(1).alias("q1"), quartile(2).alias("median"), quartile(3).alias("q3")
    )


def moments(counts: DataFrame) -> DataFrame:
    """Compute the ``count``, ``sum``, ``min``, ``max`` and sample ``std`` of each attribute."""
    keys = _group_keys(counts)
    value, n = col("value"), col("n")
    means = counts.groupBy(*keys).agg(ratio(F.sum(value * n), F.sum(n)).alias("mean"))
    with_means = look_up(counts, means, keys)
    sum_of_squares = F.sum(n * F.pow(value - col("mean"), 2))
    return with_means.groupBy(*keys).agg(
        F.sum(n).alias("count"),
        F.sum(value * n).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
    )


def numeric_summary(counts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return statistics per attribute to two decimal places; an empty attribute has count 0."""
    attributes_df = create_small_dataframe(
        counts.sparkSession, [(name,) for name in attributes], "attribute string"
    )
    stats = moments(counts).join(quartiles(counts), "attribute")
    if _is_exact_type(counts.schema["value"].dataType):
        mean = rounded_ratio(col("sum"), col("count"), 2)
    else:
        mean = round_to_double(col("sum") / col("count"), 2)
    source_cols = {
        "median": "median",
        "std": "std",
        "min": "min",
        "p25": "q1",
        "p50": "median",
        "p75": "q3",
        "max": "max",
    }
    return attributes_df.join(stats, "attribute", "left").select(
        "attribute",
        coalesce("count", lit(0)).alias("count"),
        mean.alias("mean"),
        *[
            round_to_double(col(source), 2).alias(name)
            for name, source in source_cols.items()
        ],
    )


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``numeric_summary`` separately on exact and floating-point columns to keep precision."""
    exact_cols = [name for name in columns if _is_exact_type(df.schema[name].dataType)]
    column_groups = filter(
        None, [exact_cols, [name for name in columns if name not in exact_cols]]
    )
    summaries = [
        numeric_summary(value_counts(df, names), names) for names in column_groups
    ]
    return reduce(DataFrame.unionByName, summaries)


def raw_profile(lines: DataFrame, line_columns: Sequence[str]) -> DataFrame:
    """Profile the raw lines: row count, column names, and quantity and price statistics."""
    summary = summarise_columns(lines, ["quantity", "unit_price"]).drop("median")
    return summary.select(
        "attribute",
        lines.agg(count("*")).scalar().alias("raw_rows"),
        lit(list(line_columns)).alias("raw_cols"),
        *summary.columns[1:],
    )


def histogram(counts: DataFrame, count_col: str, bins: int = BINS) -> DataFrame:
    """Count each attribute's values in equal-width bins between its minimum and maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. The range of a
    constant attribute is padded by 0.5 on each side. Empty bins are included.
    """
    keys = _group_keys(counts)
    low = col("low")
    span = col("high") - col("low")
    padding = when(F.min("value") == F.max("value"), Decimal("0.5")).otherwise(0)
    ranges = Lookup.of(
        counts.groupBy(*keys).agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
        )
    )
    scaled = (col("value") - low) * bins
    if _is_exact_type(counts.schema["value"].dataType):
        bin_index = (scaled - scaled % span) / span
    else:
        bin_index = floor(scaled / span + _EDGE_TOLERANCE)
    bin_counts = (
        ranges.join_to(counts, keys)
        .groupBy(*keys, least(bin_index.cast("int") + 1, lit(bins)).alias("bin"))
        .agg(F.sum("n").alias("n"))
    )

    def bin_edge(index: Column) -> Column:
        return (low * bins + span * index).cast("double") / bins

    return (
        ranges.table.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .join(bin_counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            bin_edge(col("bin") - 1).alias("lower_edge"),
            bin_edge(col("bin")).alias("upper_edge"),
            coalesce("n", lit(0)).alias(count_col),
        )
    )


def density_curve(
    counts: DataFrame, num_points: int = CURVE_POINTS, bins: int = BINS
) -> DataFrame:
    """Estimate each attribute's Gaussian kernel density on a uniform grid, with Scott's bandwidth.

    ``scaled_count`` scales the density to match a histogram with ``bins`` bins. Constant attributes
    are omitted. Each distinct value contributes only to grid points within its kernel's cutoff.
    """
    keys = _group_keys(counts)
    span = (col("max") - col("min")).cast("double")
    kde_params = Lookup.of(
        moments(counts)
        .filter(span > 0)
        .select(
            *keys,
            "count",
            col("min").cast("double").alias("low"),
            span.alias("span"),
            (col("std") * F.pow("count", -1 / 5)).alias("bandwidth"),
        )
    )
    value = col("value").cast("double")
    bandwidth = col("bandwidth")
    step = col("span") / (num_points - 1)
    x = col("low") + (col("point") - 1) * step
    centre = (value - col("low")) / step + 1
    radius = _KERNEL_REACH * bandwidth / step
    support_points = sequence(
        greatest(floor(centre - radius), lit(1)).cast("int"),
        least(ceil(centre + radius), lit(num_points)).cast("int"),
    )
    kernel_sums = (
        kde_params.join_to(
            ensure_parallelism(counts, "value").withColumn("value", value), keys
        )
        .withColumn("point", explode(support_points))
        .groupBy(*keys, "point")
        .agg(
            F.sum(col("n") * exp(-F.pow((x - value) / bandwidth, 2) / 2)).alias(
                "height"
            )
        )
    )
    estimate = col("height") / (col("count") * bandwidth * math.sqrt(2 * math.pi))
    density = when(estimate >= _DENSITY_FLOOR, estimate).otherwise(0.0)
    return (
        kde_params.table.withColumn("point", explode(sequence(lit(1), lit(num_points))))
        .join(kernel_sums, [*keys, "point"], "left")
        .select(
            *keys,
            "point",
            x.alias("x"),
            "bandwidth",
            density.alias("density"),
            (density * col("count") * col("span") / bins).alias("scaled_count"),
        )
    )


def _outlier_fences(counts: DataFrame) -> DataFrame:
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return quartiles(counts).withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def box_stats(counts: DataFrame, count_col: str = "customers") -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers, and low and high outlier counts."""
    keys = _group_keys(counts)
    value = col("value")
    too_low = value < col("low_fence")
    too_high = value > col("high_fence")
    whisker_low = least(F.min(when(~too_low, value)), F.min("q1"))
    whisker_high = greatest(F.max(when(~too_high, value)), F.min("q3"))
    return (
        look_up(counts, _outlier_fences(counts), keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias(count_col),
            *[
                F.min(name).cast("double").alias(name)
                for name in ("q1", "median", "q3")
            ],
            whisker_low.cast("double").alias("whisker_low"),
            whisker_high.cast("double").alias("whisker_high"),
            F.sum(when(too_low, col("n")).otherwise(0)).alias("outliers_low"),
            F.sum(when(too_high, col("n")).otherwise(0)).alias("outliers_high"),
        )
    )


def flag_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_outlier``: 1 for values strictly outside the 1.5 * IQR fences, else 0."""
    flags = {f"{name}_outlier": lit(0) for name in columns}
    for fence in _outlier_fences(value_counts(df, columns)).take(len(columns)):
        in_range = col(fence.attribute).between(fence.low_fence, fence.high_fence)
        flags[f"{fence.attribute}_outlier"] = when(~in_range, 1).otherwise(0)
    return df.withColumns(flags)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations over pairwise non-null rows, rounded to two decimal places.

    The correlation is null if either column is constant, where Spark's ``corr`` would fail.
    """

    def pair_alias(left: str, right: str) -> str:
        return " with ".join(sorted((left, right)))

    def pearson(left: str, right: str) -> Column:
        both_non_null = col(left).isNotNull() & col(right).isNotNull()
        x, y = (when(both_non_null, col(name).cast("double")) for name in (left, right))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    pairs = combinations_with_replacement(columns, 2)
    correlations = df.agg(*[pearson(*pair).alias(pair_alias(*pair)) for pair in pairs])
    rows = [
        struct(
            lit(row).alias("attribute"),
            *[col(pair_alias(row, column)).alias(column) for column in columns],
        )
        for row in columns
    ]
    matrix = correlations.select(inline(array(*rows)))
    return matrix.withColumns({name: round_to_double(col(name), 2) for name in columns})
