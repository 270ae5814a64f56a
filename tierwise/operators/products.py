"""Product rankings and consistency checks between stock codes and descriptions.

Clean lines are aggregated once by ``product_sales``, and every report is built from the result.
Strings are compared exactly, and ties are broken by ascending byte order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    format_string,
    grouping,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tierwise.functions.money import if_cancellation, if_purchase, total
from tierwise.functions.rounding import percentage, round_to_double, rounded_ratio
from tierwise.operators.categories import most_frequent_value
from tierwise.operators.components import connected_components
from tierwise.operators.lookups import look_up
from tierwise.operators.totals import with_ranks
from tierwise.runtime import materialize

TOP_PRODUCTS = 10
SALES_KEYS = ("stock_code", "description")
SALES_SCHEMA = (
    "stock_code string, description string, line_items bigint, units bigint, "
    "revenue decimal(38,3), price_sum decimal(38,3), cancelled decimal(38,3), customers bigint"
)
TOP_PRODUCTS_SCHEMA = (
    "stock_code string, position int, description string, line_items bigint, units bigint, "
    "revenue double, customers bigint, avg_unit_price double, refunds double, "
    "net_revenue double, revenue_pct double"
)
_ADDITIVE_COLUMNS = ("line_items", "units", "revenue", "price_sum", "cancelled")


def _line_contributions() -> dict[str, Column]:
    """Return the per-line expressions for sales aggregation. Refunds get a null description."""
    return {
        "description": if_purchase("description"),
        "line_items": (~col("is_cancellation")).cast("long"),
        "units": if_purchase("quantity"),
        "revenue": if_purchase("total_price"),
        "price_sum": if_purchase("unit_price"),
        "cancelled": if_cancellation("total_price"),
    }


def _sums(*columns: str) -> list[Column]:
    return [total(name).alias(name) for name in columns]


def product_sales(clean: DataFrame) -> DataFrame:
    """Aggregate line counts, units and amounts by stock code and description."""
    lines = clean.withColumns(_line_contributions())
    return materialize(lines.groupBy(*SALES_KEYS).agg(*_sums(*_ADDITIVE_COLUMNS)))


def partial_sales(new_lines: DataFrame, new_buyers: DataFrame) -> DataFrame:
    """Build incremental sales rows from new clean lines and each code's first-time buyers."""
    amounts = new_lines.withColumns(_line_contributions()).select(
        *SALES_KEYS, *_ADDITIVE_COLUMNS
    )
    buyers = new_buyers.select("stock_code", lit(1).alias("customers"))
    return amounts.unionByName(buyers, allowMissingColumns=True)


def merge_sales(partials: DataFrame) -> DataFrame:
    """Sum partial sales. Each buyer of a code must be counted in ``customers`` only once."""
    return partials.groupBy(*SALES_KEYS).agg(*_sums(*_ADDITIVE_COLUMNS, "customers"))


def product_sales_with_buyers(clean: DataFrame) -> DataFrame:
    """Return ``product_sales`` with distinct ``customers`` on each code's null-description row."""
    lines = clean.withColumns(
        {**_line_contributions(), "buyer": if_purchase("customer_id")}
    )
    is_buyer_row = grouping("buyer") == 0
    partials = lines.groupingSets(
        [list(SALES_KEYS), ["stock_code", "buyer"]], *SALES_KEYS, "buyer"
    ).agg(*[when(~is_buyer_row, F.sum(name)).alias(name) for name in _ADDITIVE_COLUMNS])
    buyer_flag = col("buyer").isNotNull().cast("long")
    return materialize(merge_sales(partials.withColumn("customers", buyer_flag)))


def _summarise_sold_codes(sales: DataFrame) -> DataFrame:
    """Aggregate sales per purchased code, with its most frequent description and variant count."""
    metric_cols = [name for name in sales.columns if name not in SALES_KEYS]
    return (
        sales.groupBy("stock_code")
        .agg(
            most_frequent_value("description", "line_items").alias("description"),
            count("description").alias("variants"),
            *_sums(*metric_cols),
        )
        .filter(col("stock_code").isNotNull() & (col("line_items") > 0))
    )


def _drop_null_sales_keys(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset=list(SALES_KEYS))


def top_products(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top stock codes by gross revenue, with their refunds and net revenue.

    The ``customers`` column is included if ``sales`` has it. Net revenue and the share of total
    revenue are computed from the displayed amounts, which are rounded to two decimal places.
    """
    sort_struct = struct((-col("revenue")).alias("lack"), "*")
    top_codes = (
        _summarise_sold_codes(sales)
        .orderBy(desc("revenue"), "stock_code")
        .limit(top_n)
        .select(sort_array(collect_list(sort_struct)).alias("ranking"))
        .select(posexplode("ranking"))
        .select((col("pos") + 1).alias("position"), "col.*")
    )
    revenue = bround("revenue", 2)
    refunds = bround(F.abs("cancelled"), 2)
    return top_codes.withColumn("overall", sales.agg(F.sum("revenue")).scalar()).select(
        "stock_code",
        "position",
        "description",
        "line_items",
        "units",
        revenue.cast("double").alias("revenue"),
        *(["customers"] if "customers" in sales.columns else []),
        rounded_ratio(col("price_sum"), col("line_items"), 2).alias("avg_unit_price"),
        refunds.cast("double").alias("refunds"),
        (revenue - refunds).cast("double").alias("net_revenue"),
        percentage(revenue, col("overall"), 2).alias("revenue_pct"),
    )


def description_variants(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the codes with the most descriptions, listing each variant with its line count."""
    variant_counts = (
        _summarise_sold_codes(sales)
        .filter(col("variants") > 1)
        .select("stock_code", "variants")
    )
    top_codes = variant_counts.orderBy(desc("variants"), "stock_code").limit(top_n)
    sort_struct = struct(
        (-col("line_items")).alias("rarity"),
        "description",
        format_string("%s (x%d)", "description", "line_items").alias("text"),
    )
    descriptions = array_join(sort_array(collect_list(sort_struct))["text"], " | ")
    return (
        _drop_null_sales_keys(sales)
        .join(top_codes, "stock_code")
        .groupBy("stock_code", "variants")
        .agg(descriptions.alias("descriptions"))
    )


def description_consistency(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return a one-row summary of deviations from a one-to-one code-to-description mapping."""
    codes_per_description = _drop_null_sales_keys(sales).groupBy("description").count()
    shared_description_count = codes_per_description.agg(count_if(col("count") > 1))
    top_revenue_pct = top_products(sales, top_n).agg(
        round_to_double(total("revenue_pct"), 1)
    )
    multi_variant_count = count_if(col("variants") > 1)
    return (
        _summarise_sold_codes(sales)
        .agg(
            count("*").alias("stock_codes"),
            multi_variant_count.alias("codes_with_multiple_descriptions"),
            percentage(multi_variant_count, count("*"), 1).alias(
                "codes_with_multiple_pct"
            ),
            F.max("variants").alias("max_descriptions_on_one_code"),
        )
        .withColumn("descriptions_on_multiple_codes", shared_description_count.scalar())
        .withColumn("top_n_revenue_pct", top_revenue_pct.scalar())
    )


def product_net_ranking(sales: DataFrame) -> DataFrame:
    """Rank every product by gross and net revenue to identify heavily refunded bestsellers."""
    refunds = F.abs("cancelled")
    codes = _summarise_sold_codes(sales).select(
        "stock_code",
        "description",
        "revenue",
        refunds.alias("refunds"),
        (col("revenue") - refunds).alias("net_revenue"),
    )
    return with_ranks(
        materialize(codes), gross_rank=-col("revenue"), net_rank=-col("net_revenue")
    )


def product_code_families(sales: DataFrame) -> DataFrame:
    """Group codes sold under one another's most frequent descriptions into connected components.

    Each description is represented by the lowest code that has it as its most frequent one. Codes
    link only to that representative, so the edge count is linear rather than quadratic.
    """
    codes = materialize(
        _summarise_sold_codes(sales).select("stock_code", "description", "revenue")
    )
    representatives = codes.groupBy("description").agg(
        F.min("stock_code").alias("other")
    )
    edges = (
        look_up(_drop_null_sales_keys(sales), representatives, ["description"])
        .filter(col("stock_code") != col("other"))
        .select(lit(0).alias("graph"), col("stock_code").alias("node"), "other")
    )
    components = connected_components(edges).select(
        col("node").alias("stock_code"), "component"
    )
    members = codes.join(components, "stock_code", "left").withColumn(
        "component", coalesce("component", "stock_code")
    )
    families = members.groupBy("component").agg(
        F.min("stock_code").alias("family"),
        count("*").alias("family_size"),
        F.sum("revenue").alias("family_revenue"),
    )
    return look_up(members, families, ["component"]).select(
        "stock_code", "family", "family_size", "family_revenue"
    )
