"""Tests on an eleven-line ledger with hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparing import index_by_key, get_single_record, to_records, rows
from tests.sample_data import UK, make_invoice_lines, line
from tierwise.operators import cleaning, products, ratings, refunds, rfm, trading_times
from tierwise.runtime import create_small_dataframe
from tierwise.schema import LINE_COLUMNS

LINES = [
    line("1001", "101A", "MUG", 2, "2021-01-04 09:00", "5", 1, UK),
    line("1001", "101A", "MUG", 2, "2021-01-04 09:00", "5", 1, UK),
    line("1001", "POST", "POSTAGE", 1, "2021-01-04 09:00", "18", 1, UK),
    line("1002", "101A", "MUG ", 4, "2021-09-01 18:00", "5", 1, "France"),
    line("C1003", "101A", "MUG", -1, "2021-09-02 10:00", "5", 1, UK),
    line("1004", "202B", "LAMP", 3, "2021-03-06 12:00", "0.1", 2, "Germany"),
    line("C1005", "202B", "LAMP", -1, "2021-03-07 12:00", "0.3", 2, "Germany"),
    line("1006", "202B", "LAMP", 5, "2021-03-08 11:00", "0", 3, "Spain"),
    line("1007", "303C", "LAMP", 1, "2021-12-09 12:50", "40", 3, "Spain"),
    line("C1008", "303C", "LAMP", -1, "2021-12-20 08:00", "7", 4, "Spain"),
    line("1009", None, None, 1, "2021-06-01 10:00", "2", None, "Spain"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_invoice_lines(spark, LINES)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_lines(raw)


def test_each_rule_drops_one_line(raw):
    assert rows(cleaning.cleaning_report(raw)) == [(11, 1, 1, 1, 3, 5, 5)]
    dropped = cleaning.dropped_lines(raw).select("row_no", "reason", "duplicate_of")
    assert rows(dropped) == [
        (2, "duplicate", 1),
        (3, "service_code", None),
        (8, "bad_price", None),
    ]


def test_cleaning_is_idempotent(raw, clean):
    assert rows(cleaning.clean_lines(clean.select(*raw.columns))) == rows(clean)


def test_lines_differing_in_extra_column_are_not_duplicates(raw):
    counts = get_single_record(
        cleaning.cleaning_report(raw.withColumn("till", raw.row_no))
    )
    assert counts["dropped_duplicates"] == 0


def test_missing_column_raises_value_error(raw):
    for operator in (cleaning.clean_lines, cleaning.bind_columns):
        with pytest.raises(ValueError, match="country"):
            operator(raw.drop("country"))


def test_binds_columns_by_position_and_removes_float_artefacts(spark):
    source_df = create_small_dataframe(
        spark,
        [
            (
                10010010.0,
                7.5,
                "MUG",
                2,
                "2021-01-04 09:00:00",
                0.55,
                float("nan"),
                UK,
                "gift",
            )
        ],
        "No double, Code double, Text string, Qty int, Day string, Price double, Who double, "
        "Where string, note string",
    )
    bound_df = cleaning.bind_columns(source_df, order=())
    assert bound_df.columns == [*LINE_COLUMNS, "note"]
    expected = line("10010010", "7.5", quantity=2, price="0.55", customer=None)
    assert rows(bound_df) == [(*expected, "gift")]


def test_full_refund_excludes_customer_and_late_refund_does_not_shift_snapshot(clean):
    totals = rfm.customer_totals(clean)
    summary = get_single_record(rfm.build_rfm(totals).summary())
    assert summary["snapshot"] == datetime(2021, 12, 10, 12, 50)
    assert (summary["n_customers"], summary["dropped_net_nonpositive_customers"]) == (
        2,
        1,
    )
    excluded = rfm.excluded_customers(totals).select("customer_id", "reason")
    assert rows(excluded) == [(2, "net_nonpositive"), (4, "refund_only")]


def test_refund_lowers_spend_without_affecting_recency_or_frequency(clean):
    measures = (
        "recency",
        "frequency",
        "monetary",
        "avg_order_value",
        "country",
        "q4_spend_share",
    )
    assert rows(ratings.rate_lines(clean).table.select("customer_id", *measures)) == [
        (1, 99, 2, Decimal(25), 12.5, UK, 0.6667),
        (3, 1, 1, Decimal(40), 40.0, "Spain", 1.0),
    ]


def test_refund_percentage_is_relative_to_net_revenue(clean):
    summary = refunds.cancellation_summary(refunds.refund_totals(clean))
    assert rows(summary) == [(3, 5, 12.3, 72.3, 60.0, 20.5, 2, 3, 58.3, 1, 1)]


def test_reports_include_months_and_days_without_sales(clean):
    invoices = trading_times.invoice_totals(cleaning.filter_purchases(clean))
    revenue = [
        month["revenue"]
        for month in to_records(trading_times.monthly_revenue(invoices))
    ]
    assert (len(revenue), revenue.count(0)) == (12, 7)
    assert rows(trading_times.trading_peaks(invoices)) == [
        ("Thu", 40.0, 12, 2, ["Fri", "Sun"])
    ]


def test_tie_break_selects_first_description(clean):
    sales = products.product_sales_with_buyers(clean)
    assert (
        index_by_key(products.top_products(sales), "stock_code")["101A"]["description"]
        == "MUG"
    )
    assert rows(products.description_variants(sales)) == [
        ("101A", 2, "MUG (x1) | MUG  (x1)")
    ]
    assert rows(products.description_consistency(sales)) == [(3, 1, 33.3, 2, 1, 97.2)]
