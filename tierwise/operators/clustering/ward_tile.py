"""Compute the Ward merges that a task can safely make within a single tile of clusters."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierwise.operators.clustering.geometry import (
    min_squared_box_distances,
    centroids,
    row_chunks,
    squared_distances,
    sums_by_label,
)
from tierwise.operators.clustering.points import MOMENTS, to_matrix
from tierwise.operators.components import label_local_components

# Floating-point costs within this factor of each other are compared again as exact fractions.
_NEAR_TIE_FACTOR = 1 + 1e-6
# Number of nearest tiles that get per-cluster cost bounds; the rest use a tile-to-tile bound.
_NEAREST_TILES = 64


class TileBounds(NamedTuple):
    """The minimum cluster weight and centroid bounding box of each tile."""

    tile: np.ndarray
    lightest: np.ndarray
    low: np.ndarray
    high: np.ndarray


def merge_sort_key(
    name_a: int, name_b: int, moments_a: np.ndarray, moments_b: np.ndarray
) -> tuple:
    """Return the sort key (exact cost, lower name, higher name); lower keys merge first."""
    (n_a, *sums_a), (n_b, *sums_b) = moments_a.tolist(), moments_b.tolist()
    sum_of_squares = sum(
        (n_b * left - n_a * right) ** 2 for left, right in zip(sums_a, sums_b)
    )
    return (
        Fraction(sum_of_squares, n_a * n_b * (n_a + n_b)),
        min(name_a, name_b),
        max(name_a, name_b),
    )


def merge_tile(
    bounds: TileBounds | None, branches: int, clusters: pa.Table
) -> pa.Table:
    """Assign each cluster a ``parent``; roots are their own parent and hold the merged moments.

    The ``branches - 1`` highest-cost merges found are skipped because they could be among the
    final merges of the full hierarchy, which a cut must be able to undo.
    """
    # Sort by name so that row indices can be used in place of names.
    clusters = clusters.sort_by("name")
    names = clusters["name"].to_numpy()
    moments = to_matrix(clusters, MOMENTS)
    cross_tile_bounds = np.full(len(names), np.inf)
    if bounds:
        cross_tile_bounds = _cross_tile_cost_bound(
            moments, clusters["tile"][0].as_py(), bounds
        )
    merges = _drop_highest_cost_merges(
        _merge_mutual_neighbours(moments.copy(), cross_tile_bounds), branches - 1
    )
    pairs = np.array([(merge.kept, merge.gone) for merge in merges], dtype=np.int64)
    parent = label_local_components(len(names), *pairs.reshape(-1, 2).T)
    merged_moments = sums_by_label(parent, moments, len(names))
    return pa.table(
        [names, names[parent], *merged_moments.T], ["name", "parent", *MOMENTS]
    )


def cheapest_pair(seekers: pa.Table, others: pa.Table) -> pa.Table:
    """Return the names and moments of the lowest-cost ``pair`` involving ``seekers``, if any."""
    columns = ["name", *MOMENTS]
    clusters = np.unique(
        np.vstack([to_matrix(seekers, columns), to_matrix(others, columns)]), axis=0
    )
    pairs = []
    if len(clusters) > 1:
        queries = clusters[:, 0].searchsorted(seekers["name"])
        moments = clusters[:, 1:]
        neighbours, costs = _find_nearest_neighbours(
            queries, np.arange(len(clusters)), moments
        )
        candidates = np.column_stack([queries, neighbours])[
            costs <= costs.min() * _NEAR_TIE_FACTOR
        ]
        _, *pair = min(
            merge_sort_key(a, b, moments[a], moments[b]) for a, b in candidates
        )
        pairs.append(clusters[pair].ravel())
    return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64()))})


def _cross_tile_cost_bound(
    moments: np.ndarray, tile: int, bounds: TileBounds
) -> np.ndarray:
    """Return a lower bound on each cluster's cost of merging with a cluster in another tile."""
    coords = centroids(moments)
    inv_weights = 1 / moments[:, :1]
    _, min_weights, low, high = (column[bounds.tile != tile] for column in bounds)
    distances_sq = min_squared_box_distances(
        coords.min(axis=0), coords.max(axis=0), low, high
    )
    costs = distances_sq / (inv_weights.max() + 1 / min_weights)
    near, far = np.split(costs.argsort(), [_NEAREST_TILES])
    distances_sq = min_squared_box_distances(
        coords[:, None], coords[:, None], low[near], high[near]
    )
    min_far_cost = costs[far].min(initial=np.inf)
    return (distances_sq / (inv_weights + 1 / min_weights[near])).min(
        axis=1, initial=min_far_cost
    )


class _Merge(NamedTuple):
    cost: float
    kept: int
    gone: int
    kept_moments: np.ndarray
    gone_moments: np.ndarray


def _merge_mutual_neighbours(
    moments: np.ndarray, cross_tile_bounds: np.ndarray
) -> list[_Merge]:
    """Merge mutual nearest neighbours while their cost is below both cross-tile bounds.

    Ward linkage is reducible: a merged cluster is never nearer than the nearer of its two parts.
    The bounds therefore stay valid, and only clusters whose neighbour was merged need a new search.
    """
    nearest = np.zeros(len(moments), dtype=np.int64)
    cost = np.zeros(len(moments))
    active = queries = np.arange(len(moments))
    merges = []
    while len(queries) and len(active) > 1:
        nearest[queries], cost[queries] = _find_nearest_neighbours(
            queries, active, moments
        )
        neighbours = nearest[active]
        is_safe = cost[active] * _NEAR_TIE_FACTOR < np.minimum(
            cross_tile_bounds[active], cross_tile_bounds[neighbours]
        )
        target = active[
            (nearest[neighbours] == active) & (active < neighbours) & is_safe
        ]
        source = nearest[target]
        merges += map(
            _Merge, cost[target], target, source, moments[target], moments[source]
        )
        fraction = moments[target, 0] / (moments[target, 0] + moments[source, 0])
        cross_tile_bounds[target] = (
            fraction * cross_tile_bounds[target]
            + (1 - fraction) * cross_tile_bounds[source]
        )
        moments[target] += moments[source]
        active = np.setdiff1d(active, source, assume_unique=True)
        queries = active[np.isin(nearest[active], [target, source])]
    return merges


def _find_nearest_neighbours(
    queries: np.ndarray, active: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coords = np.asfortranarray(centroids(moments[active]))
    inv_weights = 1 / moments[active, 0]
    query_positions = active.searchsorted(queries)
    neighbours = np.empty_like(queries)
    min_costs = np.empty(len(queries))
    for chunk in row_chunks(len(queries), len(active)):
        positions = query_positions[chunk]
        rows = np.arange(len(query_positions[chunk]))
        costs = squared_distances(coords[positions], coords)
        costs /= np.add.outer(inv_weights[positions], inv_weights)
        costs[rows, positions] = np.inf
        best = costs.argmin(axis=1)
        min_costs[chunk] = costs[rows, best]
        costs[rows, best] = np.inf
        for row in np.flatnonzero(
            costs.min(axis=1) <= min_costs[chunk] * _NEAR_TIE_FACTOR
        ):
            ties = [
                best[row],
                *np.flatnonzero(costs[row] <= min_costs[chunk][row] * _NEAR_TIE_FACTOR),
            ]
            query = active[positions[row]]
            sort_keys = [
                merge_sort_key(query, c, moments[query], moments[c])
                for c in active[ties]
            ]
            best[row] = ties[sort_keys.index(min(sort_keys))]
        neighbours[chunk] = active[best]
    return neighbours, min_costs


def _drop_highest_cost_merges(merges: list[_Merge], count: int) -> list[_Merge]:
    """Return all merges except the last ``count`` in exact merge order."""
    if len(merges) <= count:
        return []
    threshold = sorted(merge.cost for merge in merges)[-count - 1] / _NEAR_TIE_FACTOR
    low_cost = [merge for merge in merges if merge.cost < threshold]
    high_cost = sorted(
        (merge for merge in merges if merge.cost >= threshold),
        key=lambda m: merge_sort_key(m.kept, m.gone, m.kept_moments, m.gone_moments),
    )
    return low_cost + high_cost[: len(high_cost) - count]
