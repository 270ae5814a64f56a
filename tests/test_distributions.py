import math
from decimal import Decimal

import pytest

from tests.comparing import index_by_key, get_single_record, to_records, rows
from tierwise.operators import distributions
from tierwise.runtime import create_small_dataframe


def make_single_column_df(spark, values, dtype="decimal(12,3)"):
    convert = float if dtype == "double" else Decimal
    return create_small_dataframe(
        spark, [(None if v is None else convert(v),) for v in values], f"v {dtype}"
    )


def get_nonempty_bins(df):
    bins = to_records(
        distributions.histogram(distributions.value_counts(df, ["v"]), "n")
    )
    assert len(bins) == 40
    return {row["bin"]: row["n"] for row in bins if row["n"]}


def test_quartiles_are_interpolated(spark, many_partitions):
    summary = distributions.summarise_columns(
        make_single_column_df(spark, [10, 1, None, 4, 2]), ["v"]
    )
    assert rows(summary) == [("v", 4, 4.25, 3.0, 4.03, 1.0, 1.75, 3.0, 5.5, 10.0)]


def test_stddev_is_numerically_stable_with_large_mean(spark):
    values = ["900000000.000", "900000000.125", "900000000.250"]
    summary = get_single_record(
        distributions.summarise_columns(make_single_column_df(spark, values), ["v"])
    )
    assert (summary["mean"], summary["std"]) == (900000000.12, 0.12)


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    df = make_single_column_df(spark, ["0.1", "0.299", "0.3", "4.1"])
    assert get_nonempty_bins(df) == {1: 1, 2: 1, 3: 1, 40: 1}


def test_log_values_on_bin_edges_tolerate_floating_point_error(spark):
    log_df = make_single_column_df(
        spark, [math.log(3**power) for power in range(1, 10)], "double"
    )
    assert sorted(get_nonempty_bins(log_df)) == [1, 6, 11, 16, 21, 26, 31, 36, 40]


def test_constant_column_has_widened_histogram_range_and_no_density(spark):
    constant_df = make_single_column_df(spark, [7, 7])
    assert get_nonempty_bins(constant_df) == {21: 2}
    assert distributions.density_curve(
        distributions.value_counts(constant_df, ["v"])
    ).isEmpty()


@pytest.mark.parametrize(
    ("highest", "outliers", "whisker"), [("0.7", 0, 0.7), ("0.701", 1, 0.4)]
)
def test_value_on_iqr_fence_is_not_an_outlier(spark, highest, outliers, whisker):
    df = make_single_column_df(spark, ["0.1", "0.2", "0.3", "0.4", highest, None])
    stats = get_single_record(
        distributions.box_stats(distributions.value_counts(df, ["v"]))
    )
    assert (stats["outliers_high"], stats["whisker_high"]) == (outliers, whisker)
    flags = [
        row["v_outlier"] for row in to_records(distributions.flag_outliers(df, ["v"]))
    ]
    assert flags == [0, 0, 0, 0, outliers, 0]


def test_correlations_use_complete_pairs_and_skip_constants(spark):
    values = [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1), (9, None, 5.0)]
    df = create_small_dataframe(spark, values, "a long, b long, c double")
    matrix = index_by_key(
        distributions.correlation_matrix(df, ["a", "b", "c"]), "attribute"
    )
    assert matrix["b"] == {"attribute": "b", "a": -1.0, "b": 1.0, "c": None}
