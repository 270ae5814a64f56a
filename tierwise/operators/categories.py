"""Profile categorical columns. Strings are compared exactly, and ties are broken by byte order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tierwise.functions.money import total
from tierwise.functions.rounding import percentage
from tierwise.operators.totals import top_rows
from tierwise.runtime import create_small_dataframe
from tierwise.settings import DEFAULT_RULES, TradeRules

CATEGORY_COLUMNS = ("invoice_id", "stock_code", "description", "customer_id", "country")
TOP_VALUE_COUNTS = {"country": 10, "description": 15}


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode, breaking ties by the lowest value."""
    candidate = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count ``n`` per ``attribute`` and ``value`` in one pass, including nulls."""
    string_df = df.select(*[col(name).cast("string") for name in columns])
    unpivoted = string_df.unpivot([], list(columns), "attribute", "value")
    return unpivoted.groupBy("attribute", "value").agg(count("*").alias("n"))


def categorical_profile(
    counts: DataFrame, attributes: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute each attribute's distinct count, mode with its count and share, and null count."""
    is_not_null = col("value").isNotNull()
    top_count = coalesce(F.max(when(is_not_null, col("n"))), lit(0))
    # A zero count keeps an attribute in the profile when the table is empty.
    zero_counts = create_small_dataframe(
        counts.sparkSession,
        [(name, None, 0) for name in attributes],
        "attribute string, value string, n bigint",
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("attribute")
        .agg(
            count("value").alias("distinct_values"),
            most_frequent_value("value", "n").alias("most_frequent"),
            top_count.alias("most_frequent_count"),
            percentage(top_count, F.sum("n"), 1).alias("most_frequent_pct"),
            total(when(~is_not_null, col("n"))).alias("missing"),
        )
    )


def top_values(
    counts: DataFrame, top_n: Mapping[str, int] = TOP_VALUE_COUNTS
) -> DataFrame:
    """Rank the most frequent non-null values, up to each attribute's limit in ``top_n``."""
    limits = map_from_arrays(lit(list(top_n)), lit(list(top_n.values())))
    candidates = counts.filter(col("attribute").isin(*top_n) & col("value").isNotNull())
    ranked = top_rows(
        candidates, [desc("n"), "value"], max(top_n.values()), ["attribute"]
    )
    return ranked.filter(col("position") <= limits[col("attribute")]).select(
        "attribute", "position", "value", col("n").alias("line_items")
    )


def home_market_share(
    counts: DataFrame, rules: TradeRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the home market's share of purchase lines from the ``country`` value counts."""
    n_lines = total("n")
    n_home = total(when(col("value") == rules.home_country, col("n")))
    return counts.filter(col("attribute") == "country").agg(
        n_lines.alias("purchase_lines"),
        n_home.alias("uk_lines"),
        percentage(n_home, n_lines, 1).alias("uk_share_pct"),
    )
