"""Incrementally update the clean lines and the customer table as batches arrive.

Batch IDs start at 0, which is usually a full load of the ledger. Each batch is compared only with
earlier batches, so reprocessing one, for example after a restart, is idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, percentile_approx, struct, when

from tierwise.functions.dates import month_start, timestamp_ntz_literal
from tierwise.operators import rfm
from tierwise.operators.cleaning import (
    filter_cancellations,
    clean_lines,
    passes_rules,
    filter_purchases,
    split_duplicate_candidates,
    with_derived_columns,
)
from tierwise.operators.sieve import Sieve
from tierwise.runtime import materialize, materialize_with_metrics, run_concurrently
from tierwise.schema import CLEAN_LINE_SCHEMA, FEED_ORDER, LEDGER_ORDER, LINE_COLUMNS
from tierwise.settings import DEFAULT_RULES, TradeRules
from tierwise.sources.batches import AppendTable, UpsertTable, rows_not_stored
from tierwise.sources.outputs import OutputFolder

LEDGER_BATCH = 0

_INVOICE_KEYS = ("customer_id", "invoice_id")
_INVOICE_SCHEMA = "customer_id bigint, invoice_id string"


@dataclass(frozen=True)
class Delivery:
    """A batch of raw lines from one source. The last ``order`` column is the source line number."""

    lines: DataFrame
    source: str
    order: Sequence[str]

    @classmethod
    def of_ledger(cls, ledger: DataFrame) -> "Delivery":
        """Create a batch from the full ledger."""
        return cls(ledger, "ledger", LEDGER_ORDER)

    @classmethod
    def of_feed(cls, messages: DataFrame) -> "Delivery":
        """Create a batch from feed messages."""
        return cls(messages, "feed", FEED_ORDER)


def split_feed(feed: DataFrame, count: int) -> list[Delivery]:
    """Split a message backlog into ``count`` batches of roughly equal size, in arrival order."""
    quantiles = [i / count for i in range(1, count + 1)]
    bounds_expr = percentile_approx("received_at", quantiles).cast("array<string>")
    bounds = feed.agg(bounds_expr).first()[0] or []
    batch_index = sum(
        (col("received_at") > timestamp_ntz_literal(bound)).cast("int")
        for bound in bounds
    )
    return [Delivery.of_feed(feed.filter(lit(batch_index) == i)) for i in range(count)]


class LineStore:
    """Deduplicated tables of purchase and cancellation lines.

    Both are partitioned by invoice month. A duplicate has the same date as its original, so a
    batch scans only the affected partitions and shuffles only the lines of its own invoices.
    """

    def __init__(self, output: OutputFolder, rules: TradeRules = DEFAULT_RULES):
        schema = f"source string, source_no bigint, {CLEAN_LINE_SCHEMA}, month date"
        self.spark, self.rules = output.spark, rules
        self.purchases = AppendTable(
            self.spark, output.path("purchases"), schema, ["month"]
        )
        self.cancellations = AppendTable(
            self.spark, output.path("cancellations"), schema, ["month"]
        )

    def lines(self) -> DataFrame:
        """Return all lines, each with the ``source`` and ``source_no`` of its first occurrence."""
        return self._stored().drop("month")

    def merge(self, batch_id: int, delivery: Delivery) -> DataFrame:
        """Clean a batch, then append and return the lines that are not already stored."""
        lines = self._clean(delivery).withColumns(
            {
                "source": lit(delivery.source),
                "source_no": col(delivery.order[-1]),
                "month": month_start("invoice_date"),
            }
        )
        is_first = not self.purchases.batches(before=batch_id)
        if not is_first:
            lines = self._not_stored(lines, batch_id)
        writes = {
            "purchases": partial(
                self.purchases.write, batch_id, filter_purchases(lines), is_first
            ),
            "cancellations": partial(
                self.cancellations.write, batch_id, filter_cancellations(lines)
            ),
        }
        return DataFrame.unionByName(*run_concurrently(self.spark, writes).values())

    def _clean(self, delivery: Delivery) -> DataFrame:
        """Validate and deduplicate a batch, shuffling only the duplicate candidates."""
        unique, candidates = split_duplicate_candidates(delivery.lines, delivery.order)
        valid = with_derived_columns(
            unique.filter(passes_rules(self.rules)), self.rules
        )
        return valid.unionByName(clean_lines(candidates, delivery.order, self.rules))

    def _stored(self, before: int | None = None) -> DataFrame:
        return self.purchases.read(before).unionByName(self.cancellations.read(before))

    def _not_stored(self, lines: DataFrame, batch_id: int) -> DataFrame:
        month = col("month").cast("string")
        lines, metrics = materialize_with_metrics(lines, months=collect_set(month))
        existing = self._stored(before=batch_id).filter(
            month.isin(metrics["months"]) | month.isNull()
        )
        candidates, _ = Sieve.of(lines, (*_INVOICE_KEYS, "invoice_date")).split(
            existing
        )
        return materialize(rows_not_stored(lines, candidates, LINE_COLUMNS))


class CustomerStore:
    """Stored per-customer totals, from which the current customer table is derived.

    A batch scans the stored invoice IDs and totals, but writes only the affected customers.
    Recency is not stored, because it depends on the latest purchase across all customers.
    Totals below the minimum spend are retained, so customers who qualify later keep their history.
    """

    def __init__(self, output: OutputFolder, rules: TradeRules = DEFAULT_RULES):
        self.rules = rules
        self.lines = LineStore(output, rules)
        self.invoices = AppendTable(
            output.spark, output.path("invoices"), _INVOICE_SCHEMA
        )
        self.totals = customer_totals_table(output)

    def apply(self, batch_id: int, delivery: Delivery) -> DataFrame:
        """Merge a batch, then upsert and return the totals of the affected customers."""
        new_lines = self.lines.merge(batch_id, delivery)
        invoices = (
            filter_purchases(new_lines).select(*_INVOICE_KEYS).dropna().distinct()
        )
        new_invoices = rows_not_stored(
            invoices, self.invoices.read(before=batch_id), _INVOICE_KEYS
        )
        deltas = rfm.incremental_totals(
            new_lines, self.invoices.write(batch_id, new_invoices)
        )
        previous = self.totals.read(before=batch_id, among=new_lines)
        return self.totals.upsert(batch_id, rfm.merge_totals(previous, deltas))

    def table(self, before: int | None = None) -> DataFrame:
        """Return the current customer table, or its snapshot prior to batch ``before``."""
        return rfm.build_rfm(self.totals.read(before), rules=self.rules).table

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the current table with each row's ``change`` since ``batch_id`` was applied."""
        tracked = struct("frequency", "gross_monetary", "refunds")
        previous = self.table(before=batch_id + 1).select(
            "customer_id", tracked.alias("earlier")
        )
        change_type = (
            when(col("earlier").isNull(), "inserted")
            .when(col("earlier") != tracked, "updated")
            .otherwise("kept")
        )
        joined = self.table().join(previous, "customer_id", "left")
        return joined.withColumn("change", change_type).drop("earlier")


def customer_totals_table(output: OutputFolder) -> UpsertTable:
    """Return the upsert table of current customer totals, keyed by ``customer_id``."""
    changelog = AppendTable(output.spark, output.path("customers"), rfm.TOTALS_SCHEMA)
    return UpsertTable(changelog, ["customer_id"])
