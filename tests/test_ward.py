import numpy as np
import pytest

from tests import brute_force
from tests import point_clouds as clouds
from tierwise.operators.clustering import ward

CLUSTER_COUNTS = [1, 2, 3, 7, 12]


def cut_hierarchy(hierarchy, k_values):
    labels = hierarchy.labels(k_values).orderBy("run", "customer_id").toArrow()
    return dict(zip(k_values, labels["cluster"].to_numpy().reshape(len(k_values), -1)))


def assert_matches_reference(spark, coords):
    hierarchy = ward.build_hierarchy(
        clouds.to_point_set(spark, coords), max(CLUSTER_COUNTS)
    )
    expected = brute_force.ward(np.array(coords), CLUSTER_COUNTS)
    for k, labels in cut_hierarchy(hierarchy, CLUSTER_COUNTS).items():
        assert labels.tolist() == expected[k].tolist()
        assert hierarchy.sizes(k) == np.bincount(labels).tolist()


@pytest.mark.parametrize("shape", clouds.SHAPES)
def test_cuts_match_brute_force_ward(spark, layout, shape):
    assert_matches_reference(spark, shape())


def test_late_merging_outlier_pair_matches_reference(spark, layout):
    inliers = np.random.default_rng(1).integers(0, 20, (300, 3))
    assert_matches_reference(spark, [*inliers, [1000, 1000, 1000], [1000, 1000, 850]])


def test_tile_size_stays_bounded_when_chain_merges_from_one_end(spark, monkeypatch):
    merge_tile = ward.merge_tile

    def merge_with_size_limit(bounds, branches, clusters):
        if len(clusters) > 1.5 * 60:
            raise MemoryError(f"a tile of {len(clusters)} clusters")
        return merge_tile(bounds, branches, clusters)

    monkeypatch.setattr(ward, "TILE_CLUSTERS", 60)
    monkeypatch.setattr(ward, "merge_tile", merge_with_size_limit)
    assert_matches_reference(spark, [[3 * i, 0, 0] for i in range(300)])


def test_merges_cheapest_pair_across_tiles_when_no_tile_can_merge(spark, monkeypatch):
    merge_tile = ward.merge_tile

    def skip_local_merges(bounds, branches, clusters):
        return merge_tile(bounds, len(clusters) if bounds else branches, clusters)

    monkeypatch.setattr(ward, "TILE_CLUSTERS", 24)
    monkeypatch.setattr(ward, "merge_tile", skip_local_merges)
    assert_matches_reference(
        spark, [[x * abs(x) + 20 * x + 500, 0, 0] for x in range(-14, 14)]
    )


@pytest.mark.parametrize(
    "places",
    [
        [[5, 5, 5]],
        [[0, 0, 0], [1, 0, 0], [4, 0, 0], [6, 0, 0]],
        [[7, 7, 7]] * 15,
        [[0, 0, 0], [9, 9, 9], [5, 0, 0]] * 6,
    ],
)
def test_fewer_distinct_points_than_clusters(spark, places):
    assert_matches_reference(spark, places)


@pytest.mark.parametrize("size", [150, 30_000])
def test_approximate_hierarchy_is_nested_with_sse_close_to_exact(spark, size):
    coords = clouds.rating_like(size)
    k_values = list(range(2, 13))
    points = clouds.to_point_set(spark, coords)
    exact = cut_hierarchy(ward.build_hierarchy(points, 12), k_values)
    approx = cut_hierarchy(ward.build_hierarchy(points, 12, approximate=True), k_values)
    for k in k_values:
        assert list(dict.fromkeys(approx[k])) == list(range(k))
        assert len(set(zip(approx[k], approx[12]))) == 12
        assert brute_force.sse(coords, approx[k]) <= 1.3 * brute_force.sse(
            coords, exact[k]
        )
