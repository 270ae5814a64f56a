"""Incrementally update stored results from the line feed, in batch or streaming mode.

The streaming jobs replay the archived feed in the data directory. When rerun with the same
``output_dir``, they resume where they stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators.cleaning import clean_lines
from tierwise.operators.rfm import build_rfm, customer_totals
from tierwise.operators.tier_sales import TierLookup
from tierwise.plans import incremental, scoring
from tierwise.queries import inputs
from tierwise.queries.clusterings import KMEANS_CLUSTERS
from tierwise.runtime import materialize, run_concurrently
from tierwise.schema import FEED_ORDER, FEED_SCHEMA, LINE_COLUMNS
from tierwise.sources.outputs import OutputFolder
from tierwise.sources.workbooks import UPLOAD_SCHEMA
from tierwise.streaming import customers, ingest, trade
from tierwise.streaming.job import StreamJob, replay

FEED_BATCHES = 2


def _load_batches(spark: SparkSession, data_dir: str) -> list[incremental.Delivery]:
    ledger_batch = incremental.Delivery.of_ledger(inputs.read_ledger(spark, data_dir))
    return [
        ledger_batch,
        *incremental.split_feed(inputs.read_feed(spark, data_dir), FEED_BATCHES),
    ]


def _run_feed_stream(job: StreamJob, data_dir: str) -> DataFrame:
    feed_df = inputs.read_feed(job.output.spark, data_dir)
    source = replay(feed_df, FEED_SCHEMA, FEED_ORDER, job.output)
    return cast_amounts_to_double(job.catch_up(source))


def merge_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned ledger and merge the feed into it without inserting duplicates."""
    store = incremental.LineStore(OutputFolder.at(spark, output_dir))
    for batch_id, batch in enumerate(_load_batches(spark, data_dir)):
        store.merge(batch_id, batch)
    return cast_amounts_to_double(store.lines())


def upsert_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger's RFM table, upsert the feed and return customers with their change type."""
    store = incremental.CustomerStore(OutputFolder.at(spark, output_dir))
    for batch_id, batch in enumerate(_load_batches(spark, data_dir)):
        store.apply(batch_id, batch)
    return cast_amounts_to_double(store.changes_since(incremental.LEDGER_BATCH))


def score_feed_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the ledger, save it and use it to assign tiers to customers in the feed."""
    output = OutputFolder.at(spark, output_dir)
    feed_df = inputs.read_feed(spark, data_dir)

    def train_model() -> None:
        scoring.train_and_save_model(
            inputs.load_ratings(spark, data_dir), KMEANS_CLUSTERS, output
        )

    def compute_rfm() -> DataFrame:
        ledger_df = inputs.read_ledger(spark, data_dir).select(*LINE_COLUMNS)
        lines_df = ledger_df.unionByName(feed_df.select(*LINE_COLUMNS))
        rfm = build_rfm(customer_totals(clean_lines(lines_df, order=())))
        return materialize(
            rfm.rateable.join(feed_df.select("customer_id").distinct(), "customer_id")
        )

    feed_customers_df = run_concurrently(
        spark, {"model": train_model, "customers": compute_rfm}
    )["customers"]
    return cast_amounts_to_double(scoring.score_customers(feed_customers_df, output))


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives and return control totals per file."""
    job = ingest.WorkbookIngest(OutputFolder.at(spark, output_dir))
    uploads_df = inputs.uploads(spark, data_dir)
    source = replay(uploads_df, UPLOAD_SCHEMA, ["file_id"], job.output)
    return cast_amounts_to_double(job.catch_up(source))


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean lines as they arrive and route them to the purchase and cancellation tables."""
    return _run_feed_stream(
        ingest.CleanLines(OutputFolder.at(spark, output_dir)), data_dir
    )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's recency, frequency and net spend as lines arrive."""
    return _run_feed_stream(
        customers.CustomerRfm(OutputFolder.at(spark, output_dir)), data_dir
    )


def stream_hourly_trade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate invoices, revenue, refunds and late-arriving lines by hour from the stream."""
    return _run_feed_stream(
        trade.HourlyTrade(OutputFolder.at(spark, output_dir)), data_dir
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ten best-selling products as lines arrive."""
    return _run_feed_stream(
        trade.TopProducts(OutputFolder.at(spark, output_dir)), data_dir
    )


def stream_refund_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track customers whose refunds exceed 50% of gross spend across the ledger and the feed."""
    job = customers.RefundWatchlist(OutputFolder.at(spark, output_dir))
    job.load_history(inputs.read_ledger(spark, data_dir))
    return _run_feed_stream(job, data_dir)


def stream_tier_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily revenue and refunds per tier as lines arrive."""
    tier_lookup = TierLookup.of(inputs.load_tiered_customers(spark, data_dir))
    return _run_feed_stream(
        trade.TierRevenue(OutputFolder.at(spark, output_dir), tier_lookup), data_dir
    )
