"""Streaming jobs that incrementally aggregate sales by hour, product and tier."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierwise.functions.dates import days, hour_start
from tierwise.functions.money import if_cancellation, if_purchase, total
from tierwise.operators import products
from tierwise.operators.cleaning import filter_purchases
from tierwise.operators.tier_sales import TierLookup
from tierwise.runtime import materialize
from tierwise.settings import DEFAULT_RULES, TradeRules
from tierwise.sources.batches import AppendTable, UpsertTable
from tierwise.sources.outputs import OutputFolder
from tierwise.streaming.job import StreamJob, deduplicate_stream

# A line is late if it first arrives more than this many days after its invoice date.
LATE_AFTER_DAYS = 1


class HourlyTrade(StreamJob):
    """Aggregate invoices, revenue and refunds by hour. Late lines update their event-time hour."""

    @cached_property
    def hours(self) -> UpsertTable:
        """Upsert table with one row for each hour that has activity."""
        schema = (
            "hour_start timestamp_ntz, transactions bigint, revenue decimal(38,3), "
            "refunds decimal(38,3), lines bigint, late_lines bigint"
        )
        return self._keyed_table("hourly_trade", schema, ["hour_start"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Compute hourly metrics, counting a line as late if none of its deliveries was on time.

        This makes the late count independent of the order in which duplicates are processed.
        """
        with_hour_df = source_df.withColumn("hour_start", hour_start("invoice_date"))
        dated_df = with_hour_df.dropna(subset="invoice_date")
        deadline = col("invoice_date") + days(LATE_AFTER_DAYS)
        on_time_deliveries_df = dated_df.filter(col("received_at") <= deadline)
        invoices_df = (
            filter_purchases(self._valid(dated_df))
            .select("hour_start", "invoice_id")
            .dropna()
        )
        lines_df = self._clean(dated_df, "hour_start")
        on_time_lines_df = self._clean(on_time_deliveries_df, "hour_start")
        on_time_flags_df = on_time_lines_df.select(
            "hour_start", lit(True).alias("on_time")
        )
        return (
            lines_df.unionByName(
                deduplicate_stream(invoices_df), allowMissingColumns=True
            )
            .unionByName(on_time_flags_df, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                count("invoice_id").alias("transactions"),
                total(if_purchase("total_price")).alias("revenue"),
                F.abs(total(if_cancellation("total_price"))).alias("refunds"),
                count("is_cancellation").alias("lines"),
                (count("is_cancellation") - count("on_time")).alias("late_lines"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class TopProducts(StreamJob):
    """Maintain running sales totals per product and publish the top ten after each micro-batch."""

    @cached_property
    def sales(self) -> UpsertTable:
        """Upsert table of sales totals, keyed by stock code and description."""
        return self._keyed_table(
            "product_sales", products.SALES_SCHEMA, products.SALES_KEYS
        )

    @cached_property
    def published(self) -> AppendTable:
        """Append table with a snapshot of the top products after each micro-batch."""
        return self._table("top_products", products.TOP_PRODUCTS_SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        buyers_df = (
            filter_purchases(self._valid(source_df))
            .select("stock_code", "customer_id")
            .dropna()
        )
        lines_df = self._clean(
            source_df, *products.SALES_KEYS, "quantity", "unit_price"
        )
        return products.merge_sales(
            products.partial_sales(lines_df, deduplicate_stream(buyers_df))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sales.upsert(batch_id, batch_df)
        self.published.write(
            batch_id, products.top_products(materialize(self.sales.read()))
        )

    def result(self) -> DataFrame:
        return self.published.read_last()


class TierRevenue(StreamJob):
    """Maintain daily revenue and refunds per tier using a static customer tier lookup."""

    def __init__(
        self, output: OutputFolder, tiers: TierLookup, rules: TradeRules = DEFAULT_RULES
    ):
        super().__init__(output, rules)
        self.tiers = tiers

    @cached_property
    def days(self) -> UpsertTable:
        """Upsert table keyed by scheme, tier and day. ``cancelled`` is a signed sum."""
        schema = (
            "scheme string, segment string, day date, lines bigint, "
            "revenue decimal(38,3), cancelled decimal(38,3)"
        )
        return self._keyed_table("tier_revenue", schema, ["scheme", "segment", "day"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return self._clean(
            source_df.dropna(subset="invoice_date"), "customer_id", "invoice_date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert daily tier totals, pre-aggregating by customer and day to avoid join skew."""
        daily_df = batch_df.groupBy(
            "customer_id", col("invoice_date").cast("date").alias("day")
        ).agg(
            count("*").alias("lines"),
            F.sum(if_purchase("total_price")).alias("revenue"),
            F.sum(if_cancellation("total_price")).alias("cancelled"),
        )
        daily_df = materialize(daily_df)
        increments_df = self.tiers.tag(daily_df).drop("customer_id")
        previous_df = self.days.read(before=batch_id).join(
            daily_df.select("day").distinct(), "day"
        )
        agg_exprs = [
            total(name).alias(name) for name in ("lines", "revenue", "cancelled")
        ]
        self.days.upsert(
            batch_id,
            previous_df.unionByName(increments_df)
            .groupBy(*self.days.keys)
            .agg(*agg_exprs),
        )

    def result(self) -> DataFrame:
        return (
            self.days.read().withColumn("refunds", F.abs("cancelled")).drop("cancelled")
        )
