"""Incrementally update the customer table and the refund watchlist as lines arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierwise.operators import refunds, rfm
from tierwise.operators.cleaning import filter_purchases
from tierwise.plans.incremental import (
    LEDGER_BATCH,
    CustomerStore,
    Delivery,
    customer_totals_table,
)
from tierwise.sources.batches import AppendTable, UpsertTable
from tierwise.streaming.job import StreamJob, deduplicate_stream


class CustomerRfm(StreamJob):
    """Maintain each customer's recency, frequency and net spend."""

    @cached_property
    def customers(self) -> UpsertTable:
        """Each customer's latest purchase, frequency and amounts. Recency is computed on read."""
        return customer_totals_table(self.output)

    def transform(self, source: DataFrame) -> DataFrame:
        invoices = (
            filter_purchases(self._valid(source))
            .select("customer_id", "invoice_id")
            .dropna()
        )
        lines = self._clean(source, "customer_id", "invoice_date")
        return rfm.incremental_totals(lines, deduplicate_stream(invoices))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the customer table, with recency relative to the stream's latest purchase."""
        return rfm.build_rfm(self.customers.read(), rules=self.rules).table


class RefundWatchlist(StreamJob):
    """List the customers who have had more than half of their spend refunded.

    The ledger is far too large to load into streaming state, so incoming lines are deduplicated
    against the stored lines of the same months instead.
    """

    @cached_property
    def customers(self) -> CustomerStore:
        """The combined lines and totals of the ledger and the stream."""
        return CustomerStore(self.output, self.rules)

    @cached_property
    def watchlist(self) -> AppendTable:
        """A snapshot of the watchlist after each batch."""
        amounts_ddl = "gross decimal(38,3), refunds decimal(38,3), refund_ratio double"
        return self._table("watchlist", f"customer_id bigint, {amounts_ddl}")

    def load_history(self, ledger: DataFrame) -> None:
        """Load the ledger as the initial batch, unless an earlier run has already done so."""
        if LEDGER_BATCH not in self.watchlist.batches():
            self._apply(LEDGER_BATCH, Delivery.of_ledger(ledger))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._apply(LEDGER_BATCH + 1 + batch_id, Delivery.of_feed(batch_df))

    def result(self) -> DataFrame:
        """Return the watchlist; ``is_new`` flags customers not in the initial ledger snapshot."""
        initial_snapshot = self.watchlist.read_last(before=LEDGER_BATCH + 1)
        initial_customers = initial_snapshot.select(
            "customer_id", lit(False).alias("is_new")
        )
        return (
            self.watchlist.read_last()
            .join(initial_customers, "customer_id", "left")
            .fillna(True)
        )

    def _apply(self, batch_id: int, delivery: Delivery) -> None:
        updated_totals = self.customers.apply(batch_id, delivery)
        flagged = refunds.refund_ratios(updated_totals).filter(
            refunds.is_mostly_refunded()
        )
        unchanged = self.watchlist.read_last(before=batch_id).join(
            updated_totals, "customer_id", "left_anti"
        )
        self.watchlist.write(batch_id, unchanged.unionByName(flagged))
