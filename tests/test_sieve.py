from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import nullifzero

from tests import sample_data
from tierwise.operators import cleaning, sieve
from tierwise.plans import incremental
from tierwise.plans.incremental import Delivery, LineStore


def invoices(count):
    return [sample_data.line(str(invoice_id)) for invoice_id in range(count)]


def spy_on_row_counts(monkeypatch, module, func_name, arg_index):
    """Patch a function to record the row count of its `arg_index` argument on each call."""
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(*args):
        row_counts.append(args[arg_index].count())
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_undersized_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORD_BITS", 2)
    df = spark.range(1000).withColumn("key", nullifzero("id"))
    splits = sieve.Sieve.of(df.filter("id < 100"), ["key"]).split(df)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert set(range(100)) < set(candidate_ids) < set(range(1000))
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))


def test_merge_joins_only_stored_lines_with_matching_invoices(
    spark, output, monkeypatch
):
    join_row_counts = spy_on_row_counts(monkeypatch, incremental, "rows_not_stored", 1)
    store, lines = LineStore(output), invoices(500)
    for batch_id, batch_lines in enumerate([lines[:498], lines[495:]]):
        inserted_df = store.merge(
            batch_id,
            Delivery.of_ledger(sample_data.make_invoice_lines(spark, batch_lines)),
        )
    assert sorted(row.invoice_id for row in inserted_df.collect()) == ["498", "499"]
    assert join_row_counts == [3]


def test_dropped_lines_shuffles_only_duplicates(spark, monkeypatch):
    dedup_row_counts = spy_on_row_counts(monkeypatch, cleaning, "distinct_lines", 0)
    join_row_counts = spy_on_row_counts(monkeypatch, cleaning, "look_up", 0)
    dropped_df = cleaning.dropped_lines(
        sample_data.make_invoice_lines(spark, invoices(500) + invoices(2))
    )
    assert [row.row_no - row.duplicate_of for row in dropped_df.collect()] == [500, 500]
    assert dedup_row_counts == join_row_counts == [4]


def test_delivery_deduplication_shuffles_only_duplicates(spark, output, monkeypatch):
    dedup_row_counts = spy_on_row_counts(monkeypatch, cleaning, "distinct_lines", 0)
    delivery = Delivery.of_ledger(
        sample_data.make_invoice_lines(spark, invoices(500) + invoices(2))
    )
    assert LineStore(output).merge(0, delivery).count() == 500
    assert dedup_row_counts == [4]


def test_initial_load_writes_purchases_without_rebalancing_by_month(
    spark, output, monkeypatch
):
    plans_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans_by_path[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    store = incremental.CustomerStore(output)
    lines = [sample_data.line(when=f"{year}-01-01 09:00") for year in range(1980, 2020)]
    store.apply(
        0, Delivery.of_ledger(sample_data.make_invoice_lines(spark, lines).coalesce(1))
    )
    assert "REBALANCE" not in plans_by_path[f"{store.lines.purchases.path}/batch=0"]
    assert store.lines.purchases.read().select("month").distinct().count() == 40
