"""Tests for streaming jobs with out-of-order input and a restart after a batch is written."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from tests.comparing import assert_same_rows, rows, run_sql
from tests.sample_data import HEADER, line, table, build_workbook
from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators.cleaning import cleaning_report
from tierwise.operators.tier_sales import TierLookup
from tierwise.queries import feeds, feeds_sql, inputs, ledger
from tierwise.schema import FEED_ORDER, FEED_SCHEMA
from tierwise.sources.folders import watch_folder
from tierwise.streaming.customers import CustomerRfm, RefundWatchlist
from tierwise.streaming.ingest import CleanLines, WorkbookIngest
from tierwise.streaming.job import replay, watch_parquet
from tierwise.streaming.trade import HourlyTrade, TierRevenue, TopProducts


def run_with_crash_before_commit(job, source):
    """Crash the job after it writes its second batch but before Spark commits it, then restart."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("simulated loss of the application")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_crash)
        with pytest.raises(StreamingQueryException, match="simulated"):
            job.catch_up(source)
    return cast_amounts_to_double(job.catch_up(source))


@pytest.fixture
def shuffled_feed(spark, output, awkward_data):
    feed_df = inputs.read_feed(spark, awkward_data)
    return replay(feed_df, FEED_SCHEMA, [xxhash64("feed_no")], output, batches=4)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(CustomerRfm, feeds_sql.STREAM_CUSTOMER_RFM, id="customers"),
        pytest.param(HourlyTrade, feeds_sql.STREAM_HOURLY_TRADE, id="hours"),
        pytest.param(TopProducts, feeds_sql.STREAM_TOP_PRODUCTS, id="products"),
    ],
)
def test_aggregates_recover_after_crash(
    output, shuffled_feed, awkward_data, kind, statement
):
    result_df = run_with_crash_before_commit(kind(output), shuffled_feed)
    assert_same_rows(result_df, run_sql(statement, awkward_data))


def test_cleaning_recovers_lines_and_report_after_crash(
    spark, output, shuffled_feed, awkward_data
):
    job = CleanLines(output)
    expected = run_sql(feeds_sql.STREAM_CLEAN_TRANSACTIONS, awkward_data)
    assert_same_rows(run_with_crash_before_commit(job, shuffled_feed), expected)
    assert_same_rows(
        job.report(), cleaning_report(inputs.read_feed(spark, awkward_data), FEED_ORDER)
    )


def test_refund_watchlist_recovers_after_crash(
    spark, output, shuffled_feed, awkward_data
):
    job = RefundWatchlist(output)
    job.load_history(inputs.read_ledger(spark, awkward_data))
    expected = run_sql(feeds_sql.STREAM_REFUND_WATCHLIST, awkward_data)
    assert_same_rows(run_with_crash_before_commit(job, shuffled_feed), expected)


def test_tier_revenue_recovers_after_crash(spark, output, shuffled_feed, awkward_data):
    job = TierRevenue(
        output, TierLookup.of(inputs.load_tiered_customers(spark, awkward_data))
    )
    expected = run_sql(feeds_sql.STREAM_TIER_REVENUE, awkward_data)
    assert_same_rows(run_with_crash_before_commit(job, shuffled_feed), expected)


def test_watched_folder_ingests_each_workbook_exactly_once(spark, output, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for line_count in (1, 2):
        (upload_dir / f"{line_count}.xlsx").write_bytes(
            build_workbook([HEADER, *[line()] * line_count])
        )
    # Simulate a corrupt workbook.
    (upload_dir / "damaged.xlsx").write_bytes(b"not a workbook")
    job = WorkbookIngest(output)
    source = watch_folder(spark, str(upload_dir), files_per_batch=1)
    run_with_crash_before_commit(job, source)
    (upload_dir / "later.xlsx").write_bytes(build_workbook([HEADER, *[line()] * 3]))
    loaded_df = job.catch_up(source).select("status", "lines", "line_value")
    assert rows(loaded_df) == [
        ("ok", 1, 5),
        ("ok", 2, 10),
        ("ok", 3, 15),
        ("unreadable", 0, 0),
    ]
    assert rows(job.quarantine.read().select("reason")) == [("unreadable",)]


def test_backdated_hidden_and_empty_uploads_are_processed_exactly_once(
    spark, output, tmp_path
):
    upload_dir = tmp_path / "uploads"
    (upload_dir / "_old").mkdir(parents=True)

    def upload(name, line_count):
        (upload_dir / name).write_bytes(
            build_workbook([HEADER, *[line()] * line_count]) if line_count else b""
        )

    for line_count, name in enumerate(["empty.xlsx", "a.xlsx", "_south.xlsx"]):
        upload(name, line_count)
    source = watch_folder(spark, str(upload_dir), files_per_batch=1)
    run_with_crash_before_commit(WorkbookIngest(output), source)
    upload("moved in.xlsx", 3)
    os.utime(upload_dir / "moved in.xlsx", (1, 1))
    assert WorkbookIngest(output).catch_up(source).count() == 4
    for line_count, name in enumerate(["_north.xlsx", "_old/b.xlsx"], 4):
        upload(name, line_count)
    loaded_df = WorkbookIngest(output).catch_up(source).select("status", "lines")
    assert rows(loaded_df) == [
        *[("ok", line_count) for line_count in range(1, 6)],
        ("unreadable", 0),
    ]
    assert rows(WorkbookIngest(output).quarantine.read().select("reason")) == [
        ("unreadable",)
    ]


def test_backdated_file_is_read_and_near_duplicates_are_preserved(
    spark, output, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [line(text=text) for text in (None, "null", "", 'a","b')]
    lines += [
        line(text="", when="2021-01-04 09:00:00.000001"),
        line(code='101A","a', text="b"),
    ]
    messages = [
        (feed_no, line()[4], *values) for feed_no, values in enumerate(lines * 2)
    ]
    job = CleanLines(output)
    source = watch_parquet(spark, str(landing_dir), FEED_SCHEMA, 5)
    pq.write_table(table("line_feed", messages[:2]), landing_dir / "new.parquet")
    job.catch_up(source)
    pq.write_table(table("line_feed", messages[2:]), landing_dir / "old.parquet")
    os.utime(landing_dir / "old.parquet", (1, 1))
    assert job.catch_up(source).count() == len(lines)


def test_streaming_workbook_ingest_matches_batch_ingest(spark, output, small_data):
    feeds.stream_workbook_ingest(spark, small_data, output.root)
    lines_table = WorkbookIngest(output).lines
    assert len(lines_table.batches()) > 1
    assert_same_rows(lines_table.read(), ledger.ingest_workbooks(spark, small_data))
