"""End-to-end clustering tests, checked against brute-force results on the SQL ratings."""

from fractions import Fraction

import numpy as np
import pytest

from tests import brute_force, sample_data
from tests.comparing import assert_same_rows, rows, run_sql
from tests.point_clouds import collect_column
from tierwise.operators.clustering.selection import NoEligibleModelError
from tierwise.operators.ratings import RATINGS
from tierwise.plans import master_tables
from tierwise.queries import ledger, segmentation
from tierwise.queries.customers_sql import CUSTOMER_RATINGS
from tierwise.queries.feeds_sql import UPSERT_CUSTOMER_RFM


@pytest.fixture(scope="module")
def rated(small_data):
    return run_sql(CUSTOMER_RATINGS, small_data).sort_by("customer_id").to_pandas()


@pytest.fixture(scope="module")
def ratings(rated):
    return rated[list(RATINGS)].to_numpy()


@pytest.fixture(scope="module")
def ranks(ratings):
    return np.rint(ratings * len(ratings) / 5).astype(np.int64)


def to_rank_units(distance, ranks):
    return Fraction(str(distance)) * len(ranks) / 5


def expected_silhouette(ranks, labels, exact=False):
    score = brute_force.silhouette(ranks, labels)
    return round(score, 4) if exact else pytest.approx(score, abs=0.001)


def assert_metrics_match(run, ranks, labels, exact=False):
    assert run["n_clusters"] == len(set(labels) - {-1})
    expected = [None] * 3
    if run["n_clusters"] > 1:
        expected = [
            expected_silhouette(ranks, labels, exact),
            round(brute_force.calinski_harabasz(ranks, labels), 1),
            round(brute_force.davies_bouldin(ranks, labels), 4),
        ]
    assert [
        run["silhouette"],
        run["calinski_harabasz"],
        run["davies_bouldin"],
    ] == expected


def expected_tiers(labels, scores):
    ranked_labels = sorted(
        set(labels), key=lambda label: (-scores[labels == label].mean(), label)
    )
    return dict.fromkeys(ranked_labels, "Silver") | {
        ranked_labels[0]: "Gold",
        ranked_labels[-1]: "Bronze",
    }


def test_kmeans_tiers_reuses_exported_tables(
    spark, output, small_data, empty_data, rated, ranks
):
    tiers_df = segmentation.kmeans_tiers(spark, small_data, output.root)
    labels = collect_column(tiers_df)
    first_result = tiers_df.toArrow()
    expected = expected_tiers(labels, rated.rfm_score)
    assert collect_column(tiers_df, "segment").tolist() == [
        expected[label] for label in labels
    ]
    assert collect_column(tiers_df, "rfm_score").tolist() == rated.rfm_score.tolist()
    silhouette = expected_silhouette(ranks, labels)
    assert rows(tiers_df.select("k", "silhouette").distinct()) == [
        (len(expected), silhouette)
    ]
    assert_same_rows(
        segmentation.kmeans_tiers(spark, empty_data, output.root), first_result
    )


def test_kmeans_tiers_ignores_partially_overwritten_export(
    spark, output, monkeypatch, small_data, awkward_data, rated
):
    def simulate_crash(*_, **__):
        raise OSError("simulated loss of the application")

    ledger.export_master_tables(spark, awkward_data, output.root)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(master_tables, "build_rfm", simulate_crash)
        ledger.export_master_tables(spark, small_data, output.root)
    tiers_df = segmentation.kmeans_tiers(spark, small_data, output.root)
    assert (
        collect_column(tiers_df, "customer_id").tolist() == rated.customer_id.tolist()
    )


def test_kmeans_tiers_raises_with_fewer_customers_than_tiers(spark, tmp_path):
    lines = [sample_data.line(customer=i, quantity=i) for i in (1, 2)]
    data_dir = sample_data.write_data_dir(
        tmp_path, invoice_lines=sample_data.add_row_numbers(lines)
    )
    with pytest.raises(NoEligibleModelError):
        segmentation.kmeans_tiers(spark, data_dir)
