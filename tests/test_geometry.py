import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tierwise.operators.clustering import geometry
from tierwise.operators.clustering.geometry import sums_within_radius
from tierwise.operators.clustering.points import MAX_EXTENT


@pytest.mark.parametrize("extent", [3, 1000, MAX_EXTENT])
@settings(max_examples=15, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 2000), st.integers(1, 600))
def test_sums_within_radius_are_exact_at_boundary(
    extent, seed, point_count, centre_count
):
    rng = np.random.default_rng(seed)
    coords = rng.integers(0, extent + 1, (point_count, 3))
    centres = rng.integers(0, extent + 1, (centre_count, 3))
    values = rng.integers(0, extent * 10**6, (point_count, 2))
    sq_distances = brute_force.pairwise_squared_distances(centres, coords)
    sq_radii = np.maximum(sq_distances[:, 0] - rng.integers(0, 2, centre_count), 0)
    expected = (sq_distances <= sq_radii[:, None]) @ values
    assert np.array_equal(
        sums_within_radius(coords, values, centres, sq_radii), expected
    )


def measure_distance_fraction(monkeypatch, search_fn, coords, centres):
    """Verify a radius search on boundary points and return the fraction of distances it computes."""
    distance_counts = []
    original_sums_within = geometry._sums_within

    def spy_sums_within(query_centres, query_sq_radii, points, values):
        distance_counts.append(len(query_centres) * len(points))
        return original_sums_within(query_centres, query_sq_radii, points, values)

    monkeypatch.setattr(geometry, "_sums_within", spy_sums_within)
    sq_distances = brute_force.pairwise_squared_distances(centres, coords)
    sq_radii = np.sort(sq_distances)[:, len(coords) // 30] - np.arange(len(centres)) % 2
    assert np.array_equal(
        search_fn(coords, coords * 1000, centres, sq_radii),
        (sq_distances <= sq_radii[:, None]) @ coords * 1000,
    )
    return sum(distance_counts) / sq_distances.size


@pytest.mark.parametrize("extent", [200, 10**6, MAX_EXTENT])
def test_dense_centres_compute_distances_only_near_boundary(monkeypatch, extent):
    rng = np.random.default_rng(0)
    coords = rng.integers(0, extent, (20_000, 3))
    centres = extent // 2 + rng.integers(0, extent // 100, (300, 3))
    assert (
        measure_distance_fraction(
            monkeypatch, geometry.crowded_ball_sums, coords, centres
        )
        < 0.03
    )


@pytest.mark.parametrize("extent", [8, MAX_EXTENT])
def test_nearest_centre_search_runs_only_near_cluster_boundaries(monkeypatch, extent):
    coords = np.random.default_rng(0).integers(0, extent + 1, (100_001, 3))
    coords = coords[geometry.spatial_order(coords)]
    centres = np.array([[0.75, 0.5, 0.5], [0.25, 0.5, 0.5], [9, 9, 9]]) * extent
    point_counts = []
    original_nearest_centre = geometry.nearest_centre
    expected = geometry.sums_by_label(
        original_nearest_centre(coords, centres), coords, 3
    )

    def spy_nearest_centre(points, centres):
        point_counts.append(len(points))
        return original_nearest_centre(points, centres)

    monkeypatch.setattr(geometry, "nearest_centre", spy_nearest_centre)
    sums = geometry.sums_by_nearest_centre(coords, coords, [centres, centres[:1]])
    assert np.array_equal(sums, [*expected, coords.sum(axis=0)])
    assert sum(point_counts) < len(coords) / 2


@pytest.mark.parametrize("extent", [200, 10**6, MAX_EXTENT])
def test_spatial_ordering_prunes_distance_computations(monkeypatch, extent):
    rng = np.random.default_rng(0)
    coords, centres = (rng.integers(0, extent, (count, 3)) for count in (50_001, 60))
    sorted_coords = coords[geometry.spatial_order(coords)]
    assert (
        measure_distance_fraction(
            monkeypatch, geometry.ordered_ball_sums, coords, centres
        )
        == 1
    )
    assert (
        measure_distance_fraction(
            monkeypatch, geometry.ordered_ball_sums, sorted_coords, centres
        )
        < 0.2
    )
