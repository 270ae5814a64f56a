"""Write the report tables and chart data for the profiling and trading stages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, desc, inline, lit, struct

from tierwise.functions.columns import index_in
from tierwise.functions.dates import DAY_NAMES
from tierwise.operators import (
    categories,
    distributions,
    products,
    refunds,
    trading_times,
)
from tierwise.operators.cleaning import filter_cancellations, filter_purchases
from tierwise.operators.rfm import MEASURES
from tierwise.runtime import materialize, run_concurrently
from tierwise.settings import DEFAULT_RULES, TradeRules
from tierwise.sources.outputs import OutputFolder, ReportSpec

LINE_MEASURES = ("quantity", "unit_price", "total_price")
CUSTOMER_MEASURES = (*MEASURES, "avg_order_value")
LOG_MEASURES = ("frequency_log", "monetary_log")


def write_profile_report(
    purchases: DataFrame,
    rfm: DataFrame,
    output: OutputFolder,
    rules: TradeRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Write profiling reports for the stored purchases and customers, and read them back."""
    counts = run_concurrently(
        output.spark,
        {
            "lines": lambda: distributions.value_counts(purchases, LINE_MEASURES),
            "customers": lambda: distributions.value_counts(rfm, MEASURES),
            "logs": lambda: distributions.value_counts(rfm, LOG_MEASURES),
            "texts": lambda: materialize(
                categories.category_counts(purchases, categories.CATEGORY_COLUMNS)
            ),
        },
    )
    line_counts, rfm_counts, log_counts, category_counts = counts.values()
    builders = {
        "numeric_summary_transactions": lambda: distributions.numeric_summary(
            line_counts, LINE_MEASURES
        ),
        "numeric_summary_rfm": lambda: distributions.numeric_summary(
            rfm_counts, MEASURES
        ).union(distributions.summarise_columns(rfm, ["avg_order_value"])),
        "categorical_profile": lambda: categories.categorical_profile(category_counts),
        "rfm_correlation": lambda: distributions.correlation_matrix(
            rfm, CUSTOMER_MEASURES
        ),
        "purchase_histograms": lambda: distributions.histogram(line_counts, "lines"),
        "rfm_histograms": lambda: rfm_histograms(rfm_counts, log_counts),
        "density_curves": lambda: distributions.density_curve(
            line_counts.union(rfm_counts).union(log_counts)
        ),
        "rfm_box_stats": lambda: distributions.box_stats(rfm_counts),
        "top_values": lambda: categories.top_values(category_counts),
        "home_market_share": lambda: categories.home_market_share(
            category_counts, rules
        ),
        "monthly_revenue": lambda: trading_times.monthly_revenue(
            trading_times.invoice_totals(purchases)
        ),
    }
    return output.write_reports(
        {name: ReportSpec(build) for name, build in builders.items()}
    )


def rfm_histograms(measure_counts: DataFrame, log_counts: DataFrame) -> DataFrame:
    """Build histograms of the exact RFM measures and their floating-point log transforms."""
    linear, log = (
        distributions.histogram(c, "customers") for c in (measure_counts, log_counts)
    )
    return linear.unionByName(log)


def write_trading_report(
    lines: DataFrame, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write time, refund and product reports for the stored clean lines, and read them back."""
    purchases = filter_purchases(lines)
    invoices, sales, refund_totals = run_concurrently(
        output.spark,
        {
            "invoices": lambda: materialize(trading_times.invoice_totals(purchases)),
            "sales": lambda: products.product_sales_with_buyers(lines),
            "refunded": lambda: materialize(refunds.refund_totals(lines)),
        },
    ).values()
    weekday_order = index_in(DAY_NAMES, "day")

    def build_peaks_report() -> DataFrame:
        peaks = trading_times.trading_peaks(invoices)
        return peaks.withColumn("days_absent", array_join("days_absent", " "))

    return output.write_reports(
        {
            "weekday_profile": ReportSpec(
                lambda: trading_times.weekday_profile(invoices), [weekday_order]
            ),
            "hourly_profile": ReportSpec(
                lambda: trading_times.hourly_profile(invoices)
            ),
            "trading_peaks": ReportSpec(build_peaks_report),
            "cancellation_summary": ReportSpec(
                lambda: refunds.cancellation_summary(refund_totals)
            ),
            "monthly_refunds": ReportSpec(
                lambda: refunds.monthly_refunds(filter_cancellations(lines))
            ),
            "refund_ratio_histogram": ReportSpec(
                lambda: refunds.refund_ratio_histogram(refund_totals)
            ),
            "top_products": ReportSpec(
                lambda: products.top_products(sales), ["position"]
            ),
            "description_variants": ReportSpec(
                lambda: products.description_variants(sales), [desc("variants")]
            ),
            "description_consistency": ReportSpec(
                lambda: products.description_consistency(sales)
            ),
        }
    )


def unpivot_reports(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str | None]
) -> DataFrame:
    """Unpivot reports to one row per cell, identified by ``report``, ``item`` and ``measure``.

    ``keys`` maps each report to include to its key column, or to ``None`` for a single-row report,
    whose item is ``all``. Numeric values go in ``number`` and strings in ``label``.
    """

    def build_cell(name: str, dtype: str) -> Column:
        number, label = (None, col(name)) if dtype == "string" else (col(name), None)
        return struct(
            lit(name).alias("measure"),
            lit(number).cast("double").alias("number"),
            lit(label).cast("string").alias("label"),
        )

    def unpivot_report(report: str, key: str | None) -> DataFrame:
        cells = [
            build_cell(name, dtype)
            for name, dtype in tables[report].dtypes
            if name != key
        ]
        item = col(key).cast("string") if key else lit("all")
        return tables[report].select(
            lit(report).alias("report"), item.alias("item"), inline(array(*cells))
        )

    return reduce(
        DataFrame.unionByName, [unpivot_report(*entry) for entry in keys.items()]
    )
