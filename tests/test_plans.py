"""Tests for the physical plan properties needed to handle large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, isnull, when

from tests import sample_data
from tests.comparing import assert_same_rows, run_sql
from tierwise.operators import lookups
from tierwise.operators.skew import split_hot_keys
from tierwise.plans.incremental import Delivery, LineStore
from tierwise.queries import (
    customers,
    customers_sql,
    inputs,
    ledger,
    ledger_sql,
    profiles,
    trading,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def checkpointed_plans(spark, configure, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    df_class, plans = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return plans


@pytest.fixture
def stored_plans(checkpointed_plans, monkeypatch):
    """Capture the physical plan of every checkpoint and Parquet write during a test."""
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        checkpointed_plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return checkpointed_plans


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory):
    """Write skewed lines: a third are duplicates, a third share a customer, and most spends tie."""
    size, make_line = 3000, sample_data.line
    lines = [make_line(text="COPIED")] * size
    lines += [make_line(str(i), quantity=i) for i in range(size)]
    lines += [make_line(customer=i, quantity=1 if i % 4 else i) for i in range(size)]
    return sample_data.write_data_dir(
        tmp_path_factory.mktemp("skewed"),
        invoice_lines=sample_data.add_row_numbers(lines),
        account_groups=[(i, "desk", i % 3) for i in range(size)],
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(ledger.dropped_lines, ledger_sql.DROPPED_LINES, id="copies"),
        pytest.param(
            customers.customer_ratings, customers_sql.CUSTOMER_RATINGS, id="ties"
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, configure, many_partitions, monkeypatch, skewed_data, query, statement
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 200)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(query(spark, skewed_data), run_sql(statement, skewed_data))


def test_split_hot_keys_isolates_only_hot_bucket(spark):
    df = spark.range(30_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert regular_df.filter(isnull("key")).isEmpty()
    assert regular_df.count() == 30_000 - hot_df.count() > 19_900


def test_cleaning_filters_are_pushed_down_to_scan(
    spark, small_data, checkpointed_plans
):
    inputs.rfm(spark, small_data)
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema", checkpointed_plans[0]
    )
    assert "GreaterThan(unit_price" in pushed_filters
    assert "Not(In(stock_code" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        customers.rfm_score_migration,
        customers.monthly_rfm_history,
        ledger.revenue_reconciliation,
        profiles.density_curves,
        trading.top_products,
        trading.cancellation_summary,
    ],
)
def test_query_scans_ledger_once_without_cross_join_or_udf(
    spark, small_data, stored_plans, query
):
    plans = "\n".join([get_executed_plan(query(spark, small_data)), *stored_plans])
    assert plans.count("invoice_lines.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)


@pytest.mark.parametrize("query", [profiles.density_curves, ledger.ingest_workbooks])
def test_line_level_data_is_not_checkpointed(spark, small_data, monkeypatch, query):
    df_class = type(spark.range(1))
    checkpointed_columns = []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.append(set(df.columns))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    query(spark, small_data)
    assert not any(
        {"invoice_id", "quantity"} <= columns for columns in checkpointed_columns
    )


def test_clean_transactions_scans_ledger_once(spark, small_data, stored_plans):
    ledger.clean_transactions(spark, small_data)
    assert "\n".join(stored_plans).count("invoice_lines.parquet") == 1


def test_top_values_applies_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(profiles.top_values(spark, small_data)),
    )


def test_merge_prunes_unaffected_month_partitions(spark, output, checkpointed_plans):
    store = LineStore(output)
    lines = [sample_data.line(when=f"2021-0{month}-01 09:00") for month in (1, 2, 3)]
    for batch_id, batch_lines in enumerate([lines, lines[1:2]]):
        store.merge(
            batch_id,
            Delivery.of_ledger(sample_data.make_invoice_lines(spark, batch_lines)),
        )
    assert re.search(r"PartitionFilters: \[[^\]]*2021-02-01", checkpointed_plans[-1])
