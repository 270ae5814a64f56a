"""Check that approximate results stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import get_single_record, to_records, run_sql
from tierwise.functions.dates import timestamp_ntz_literal
from tierwise.operators import sketches
from tierwise.operators.rfm import MEASURES
from tierwise.queries import estimates
from tierwise.queries.customers_sql import CUSTOMER_RATINGS
from tierwise.queries.inputs_sql import CLEAN_CTES

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def purchases(data):
    month_expr = "strftime(invoice_date, '%Y-%m') AS month"
    columns = f"* REPLACE (customer_id::VARCHAR AS customer_id), {month_expr}"
    return run_sql(
        f"WITH {CLEAN_CTES} SELECT {columns} FROM purchases", data
    ).to_pandas()


def test_quartiles_are_within_rank_error_bound(spark, data, purchases):
    records = to_records(estimates.approx_purchase_quartiles(spark, data))
    assert len(records) == 9
    for row in records:
        values = purchases[row["attribute"]].dropna().astype(float)
        quantile = row["percent"] / 100
        assert row["count"] == len(values)
        assert (row["estimate"] is None) == values.empty
        if len(values):
            assert (values < row["estimate"]).sum() <= (quantile + 0.001) * len(
                values
            ) + 1
            assert (values <= row["estimate"]).sum() >= (quantile - 0.001) * len(
                values
            ) - 1


def test_distinct_counts_are_within_relative_error_bound(spark, data, purchases):
    records = to_records(estimates.approx_distinct_counts(spark, data))
    assert len(records) == 5 * (purchases.month.nunique() + bool(len(purchases)))
    for row in records:
        in_period = (purchases.month == row["period"]) | (row["period"] == "all")
        values = purchases.loc[in_period, row["attribute"]]
        assert row["filled_lines"] == values.count()
        assert row["distinct_estimate"] == pytest.approx(values.nunique(), rel=0.03)


def test_reports_frequent_values_and_excludes_rare_values(spark, data, purchases):
    records = to_records(estimates.approx_frequent_values(spark, data))
    total_lines = len(purchases)
    assert all(row["total_lines"] == total_lines for row in records)
    for attribute in ("stock_code", "description", "customer_id", "country"):
        counts = purchases[attribute].value_counts()
        reported = {
            r["value"]: r["estimated_lines"]
            for r in records
            if r["attribute"] == attribute
        }
        assert set(counts[counts >= 0.005 * total_lines].index) <= set(reported)
        for value, estimate in reported.items():
            assert counts[value] >= 0.004 * total_lines
            assert abs(estimate - counts[value]) <= 0.001 * total_lines


def test_ratings_are_within_tolerance_and_preserve_order(spark, data):
    exact = run_sql(CUSTOMER_RATINGS, data).sort_by("customer_id").to_pandas()
    approx = (
        estimates.approx_customer_ratings(spark, data).orderBy("customer_id").toPandas()
    )
    assert approx.customer_id.tolist() == exact.customer_id.tolist()
    for measure in MEASURES:
        expected = exact[f"{measure}_rating"]
        estimate = approx[f"{measure}_rating"]
        assert np.allclose(estimate, expected, rtol=0, atol=0.01)
        assert estimate.between(0, 5, inclusive="right").all()
        assert estimate.groupby(expected).nunique().le(1).all()
        assert estimate.groupby(expected).min().is_monotonic_increasing


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    """Use data where 0.5% of rows are 0, 0.3% are 1 and all other values are unique."""
    num_rows, bucket = 400_000, col("id") % 1000
    value = when(bucket < 5, 0).when(bucket < 8, 1).otherwise(col("id"))
    lines_df = spark.range(num_rows).select(
        value.alias("v"), timestamp_ntz_literal(None).alias("invoice_date")
    )
    frequent = get_single_record(sketches.approx_frequent_values(lines_df, ["v"]))
    assert (frequent["value"], frequent["estimated_lines"]) == (
        "0",
        pytest.approx(2000, abs=400),
    )
    distinct = get_single_record(sketches.approx_distinct_counts(lines_df, ["v"]))
    assert distinct["distinct_estimate"] == pytest.approx(0.992 * num_rows, rel=0.03)
    for row in to_records(sketches.approx_quartiles(lines_df, ["v"])):
        fraction_below = 0.008 + 0.992 * row["estimate"] / num_rows
        assert fraction_below == pytest.approx(row["percent"] / 100, abs=0.001)
