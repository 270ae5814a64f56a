from pathlib import Path

from tests.comparing import assert_same_rows, rows, run_sql
from tierwise.functions.money import cast_amounts_to_double
from tierwise.plans.incremental import CustomerStore, Delivery, split_feed
from tierwise.queries import feeds_sql, inputs
from tierwise.runtime import create_small_dataframe
from tierwise.sources.batches import AppendTable, UpsertTable

SCHEMA = "key int, value string"


def test_upsert_table_returns_latest_row_per_key_across_compactions(spark, output):
    table = UpsertTable(
        AppendTable(spark, output.path("t"), SCHEMA), ["key"], compact_every=2
    )
    changes = [
        {1: "a", 2: "b", None: "c"},
        {1: None},
        {3: "d"},
        {},
        {None: "e"},
        {2: "f"},
    ]
    expected = {}
    for batch_id, change in enumerate(changes):
        table.upsert(batch_id, create_small_dataframe(spark, change.items(), SCHEMA))
        assert dict(rows(table.read(before=batch_id))) == expected
        expected |= change
        assert dict(rows(table.read())) == expected
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_read_skips_uncommitted_batch(spark, output):
    table = AppendTable(spark, output.path("t"), SCHEMA)
    for batch_id in (0, 1):
        table.write(batch_id, create_small_dataframe(spark, [(batch_id, "a")], SCHEMA))
    Path(table.path, "batch=1", "_SUCCESS").unlink()
    assert rows(table.read()) == [(0, "a")]


def test_applying_deliveries_is_idempotent(spark, output, awkward_data):
    store = CustomerStore(output)
    store.apply(0, Delivery.of_ledger(inputs.read_ledger(spark, awkward_data)))
    first, second, third = split_feed(inputs.read_feed(spark, awkward_data), 3)
    batches_with_replays = [
        (1, first),
        (1, first),
        (2, second),
        (3, third),
        (2, second),
        (4, first),
    ]
    for batch_id, delivery in batches_with_replays:
        store.apply(batch_id, delivery)
    lines_df = store.lines.lines()
    customers_df = store.changes_since(0)
    assert_same_rows(
        cast_amounts_to_double(lines_df),
        run_sql(feeds_sql.MERGE_FEED_LINES, awkward_data),
    )
    expected = run_sql(feeds_sql.UPSERT_CUSTOMER_RFM, awkward_data)
    assert_same_rows(cast_amounts_to_double(customers_df), expected)
