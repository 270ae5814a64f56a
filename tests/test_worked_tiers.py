"""Tests on three customers with hand-calculated scores, tiers and history.

Customer   recency   frequency   gross   net   scores R + F + M   tier
       1         1           2      70    70       4 + 4 + 4      Gold
       2       162           1      30    30       1 + 1 + 2      Bronze
       3        30           1     100    10       3 + 2 + 1      Bronze
"""

import pytest

from tests.comparing import index_by_key, get_single_record, rows
from tests.sample_data import line, add_row_numbers, write_data_dir
from tierwise.queries import customers, ledger, profiles, trading

LINES = [
    line("1", "A", "MUG", 10, "2021-01-10", "5", 1),
    line("1", "A", "MUG", 10, "2021-01-10", "5", 1),
    line("1", "POST", "POSTAGE", 1, "2021-01-10", "18", 1),
    line("2", "B", "LAMP", 3, "2021-01-20", "10", 2, "France"),
    line("3", "C", "MUG", 4, "2021-06-30", "5", 1),
    line("4", "B", "LAMP", 10, "2021-06-01", "10", 3),
    line("C5", "B", "LAMP", -9, "2021-06-02", "10", 3),
    line("6", "A", "MUG", 1, "2021-06-03", "5", None),
]
GOLD = (1, 33.3, 1.0, 2.0, 70.0, 35.0, 12.0, 100.0, 2, 70.0, 63.6, 70.0, 35.0)
BRONZE = (2, 66.7, 96.0, 1.0, 20.0, 20.0, 5.0, 50.0, 2, 40.0, 36.4, 20.0, 20.0)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    groups = [(1, "desk", 0), (2, "desk", 1), (3, "desk", 1)]
    data_dir = tmp_path_factory.mktemp("worked")
    return write_data_dir(
        data_dir, invoice_lines=add_row_numbers(LINES), account_groups=groups
    )


def test_rfm_history_uses_month_end_snapshots_for_active_months(spark, data):
    assert rows(customers.monthly_rfm_history(spark, data)) == [
        ("2021-01", 1, 22, 1, 50),
        ("2021-01", 2, 12, 1, 30),
        ("2021-06", 1, 1, 2, 70),
        ("2021-06", 2, 162, 1, 30),
        ("2021-06", 3, 30, 1, 10),
    ]


def test_score_migration_from_january_baseline(spark, data):
    # On January data, customer 1 scored 1 + 1 + 4, customer 2 scored 4 + 4 + 1, and 3 was absent.
    expected = [(0, 6, 1, 10), (6, 12, 1, 20), (9, 4, 1, 0)]
    assert rows(customers.rfm_score_migration(spark, data)) == expected


def test_single_refund_changes_all_customer_scores(spark, data):
    assert rows(customers.refund_netting_impact(spark, data)) == [
        (1, 70, 10 / 3, 10, 70, 5, 12, True),
        (2, 30, 5 / 3, 3, 30, 10 / 3, 4, True),
        (3, 100, 5, 9, 10, 5 / 3, 6, True),
    ]


def test_every_line_is_reconciled(spark, data):
    assert rows(ledger.revenue_reconciliation(spark, data).filter("lines > 0")) == [
        ("duplicate", 1, 50, 0),
        ("no_customer", 1, 5, 0),
        ("rated", 5, 200, -90),
        ("service_code", 1, 18, 0),
    ]


def test_stock_codes_sharing_a_description_form_a_product_family(spark, data):
    families = [("A", "A", 2, 75), ("B", "B", 1, 130), ("C", "A", 2, 75)]
    assert rows(trading.product_code_families(spark, data)) == families


def test_kernel_density_at_minimum_spend(spark, data):
    # The standard deviation is 30.5505; the spends are 0, 0.8155 and 2.4466 bandwidths from 10.
    first_point = get_single_record(
        profiles.density_curves(spark, data).filter(
            "attribute = 'monetary' AND point = 1"
        )
    )
    actual = [
        first_point[name] for name in ("x", "bandwidth", "density", "scaled_count")
    ]
    assert actual == pytest.approx([10, 24.524, 0.009583, 0.04312], rel=2e-4)


def test_customer_rfm_writes_run_summary(spark, data, output):
    customers.customer_rfm(spark, data, output.root)
    summary = customers.rfm_run_summary(spark, data)
    assert rows(output.read_csv("reports/rfm_run_summary", summary.schema)) == rows(
        summary
    )


def test_large_amounts_round_half_to_even(spark, tmp_path):
    lines = [line(price="8735724.27"), line(price="8735724.28", customer=2)]
    data = write_data_dir(tmp_path, invoice_lines=add_row_numbers(lines))
    summary = index_by_key(profiles.numeric_summary_rfm(spark, data), "attribute")[
        "monetary"
    ]
    report_df = profiles.profile_report(spark, data).filter(
        "report = 'numeric_summary_rfm'"
    )
    reported = index_by_key(report_df.filter("item = 'monetary'"), "measure")
    for name in ("mean", "median", "p50"):
        assert summary[name] == reported[name]["number"] == 8735724.28
