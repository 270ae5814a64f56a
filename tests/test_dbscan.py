from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests import point_clouds as clouds
from tests.comparing import to_records
from tierwise.operators.clustering.dbscan import dbscan_customers, dbscan_sites


def assert_matches_reference(spark, points, eps_values, min_samples_values):
    points = np.array(points)
    point_set = clouds.to_point_set(spark, points)
    records = to_records(dbscan_sites(point_set, eps_values, min_samples_values))
    actual = {
        (r["run"], r["x"], r["y"], r["z"]): (r["cluster"], r["is_core"])
        for r in records
    }
    assert len(actual) == len(records)
    for run, (eps, min_samples) in enumerate(product(eps_values, min_samples_values)):
        labels, is_core = brute_force.dbscan(points, point_set.steps(eps), min_samples)
        assert [actual[run, *point] for point in points.tolist()] == list(
            zip(labels, is_core)
        )


@pytest.mark.parametrize("shape", clouds.SHAPES)
def test_labels_match_brute_force(spark, layout, shape):
    assert_matches_reference(spark, shape(), [0.2, 0.25, 0.6], [3, 1, 8])


def test_dense_cells_match_brute_force(spark):
    assert_matches_reference(spark, clouds.rating_like(5000), [0.2, 0.35, 0.5], [2, 5])


def test_merges_dense_cells_connected_only_by_non_representative_points(spark, layout):
    # With eps 0.35, cells are 41 steps wide; only their last points are within eps of each other.
    left_cell = [[0, 0, 0], [1, 0, 0], [40, 0, 0]]
    right_cell = [[122, 0, 0], [121, 0, 0], [110, 0, 0]]
    unreachable = [[0, 122, 0], [0, 121, 0], [0, 71, 0]]
    assert_matches_reference(
        spark, left_cell + right_cell + unreachable, [0.35], [2, 3]
    )
    labelled_df = dbscan_customers(
        clouds.to_point_set(spark, left_cell + right_cell), 0.35, 3
    )
    assert clouds.collect_column(labelled_df).tolist() == [0] * 6


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    x_coords = [300, 310, 320, 330, 200, 100, 90, 80, 70, 900]
    labelled_df = dbscan_customers(
        clouds.to_point_set(spark, [[x, 0, 0] for x in x_coords]), 0.5, 4
    )
    assert clouds.collect_column(labelled_df).tolist() == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        -1,
    ]
    assert clouds.collect_column(labelled_df, "is_core").tolist() == [
        *[True] * 4,
        False,
        *[True] * 4,
        False,
    ]


def test_eps_below_lattice_step_clusters_only_identical_points(spark):
    assert_matches_reference(spark, clouds.lattice(), [0.001], [2])
