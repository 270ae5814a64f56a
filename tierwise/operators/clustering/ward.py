"""Exact, distributed hierarchical clustering with Ward's minimum-variance linkage (Ward, 1963).

Mutual nearest neighbours are always merged eventually, regardless of other merges (Murtagh, 1983).
Clusters are therefore partitioned into spatial tiles, and each tile merges the mutual pairs that
cannot have a nearer neighbour outside it. The remaining clusters are repartitioned with different
boundaries until a single tile completes the hierarchy. Tiles never grow: if a pass makes no merge,
a search across tiles finds the pair with the globally minimum cost.

A cluster is represented by its ``MOMENTS`` and a ``name``, which is its lowest customer id.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    sqrt,
    when,
)

from tierwise.functions.columns import array_literal
from tierwise.operators.clustering.points import (
    AXES,
    MOMENTS,
    MOMENTS_SCHEMA,
    PointSet,
    grid_cell,
    to_matrix,
    moment_columns,
    aggregate_to_grid,
    summed_moments,
)
from tierwise.operators.clustering.tiles import TiledSites, Tiling
from tierwise.operators.clustering.ward_tile import (
    TileBounds,
    cheapest_pair,
    merge_sort_key,
    merge_tile,
)
from tierwise.operators.lookups import look_up
from tierwise.operators.tasks import Groups
from tierwise.runtime import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

# Target number of clusters per tile; the work per tile is quadratic in this value.
TILE_CLUSTERS = 4_000
# Resolution of the grid whose cells are the leaves of an approximate hierarchy.
APPROXIMATE_CELLS_PER_AXIS = 24

_LEVELS_PER_PLAN = 8
_LEVEL_SCHEMA = f"name long, parent long, {MOMENTS_SCHEMA}"


@dataclass(frozen=True)
class Hierarchy:
    """A truncated Ward dendrogram: its top clusters (*branches*) and their merge order."""

    # The customers, each with the name of their ``branch``.
    customers: DataFrame
    # Customer count per branch, keyed by branch name.
    branch_sizes: dict[int, int]
    # Pairs of cluster names in merge order. The merged cluster takes the lower name.
    merges: list[tuple[int, int]]

    def cut(self, k: int) -> dict[int, int]:
        """Map each branch to its label in the ``k``-cluster cut, numbered in cluster name order."""
        roots = {name: name for name in self.branch_sizes}
        for target, source in self.merges[: max(len(roots) - k, 0)]:
            roots = {
                branch: target if name == source else name
                for branch, name in roots.items()
            }
        names = sorted(set(roots.values()))
        return {branch: names.index(name) for branch, name in roots.items()}

    def sizes(self, k: int) -> list[int]:
        """Return the customer count of each cluster in the ``k``-cluster cut."""
        sizes = [0] * min(k, len(self.branch_sizes))
        for branch, cluster in self.cut(k).items():
            sizes[cluster] += self.branch_sizes[branch]
        return sizes

    def labels(self, counts: Sequence[int]) -> DataFrame:
        """Return each customer's ``cluster``, with one ``run`` per ``k`` in ``counts``."""
        return self._label(self.customers, counts)

    def site_labels(self, counts: Sequence[int]) -> DataFrame:
        """Like ``labels``, but aggregate duplicate points in a branch into one weighted site."""
        sites = self.customers.groupBy(*AXES, "branch").agg(
            F.count("*").alias("weight")
        )
        return self._label(materialize(sites), counts)

    def _label(self, members: DataFrame, counts: Sequence[int]) -> DataFrame:
        branch_pos = array_position(
            array_literal(list(self.branch_sizes), "bigint"), col("branch")
        )
        cuts = array_literal([list(self.cut(k).values()) for k in counts], "array<int>")
        return (
            members.select("*", posexplode(lit(list(counts))).alias("run", "k"))
            .withColumn("cluster", cuts[col("run")][branch_pos - 1])
            .drop("branch")
        )


def build_hierarchy(
    points: PointSet, num_branches: int, approximate: bool = False
) -> Hierarchy:
    """Build a Ward hierarchy that can be cut into at most ``num_branches`` clusters.

    Cost ties are broken by cluster name. An ``approximate`` hierarchy starts from a bounded number
    of grid cells, computed in a single aggregation, instead of individual points.
    """
    if points.site_count < num_branches:
        return _merge_remaining_branches(*_split_duplicate_points(points, num_branches))
    if approximate:
        leaves, cell_size = aggregate_to_grid(points, APPROXIMATE_CELLS_PER_AXIS)
        count = leaves.count()
    else:
        cell_size, count = 1, points.site_count
        leaves = points.sites.withColumns(
            {"cell": grid_cell(cell_size), **moment_columns()}
        )
    branches, leaf_to_branch = _merge_down_to(
        leaves.select("name", *MOMENTS), count, num_branches
    )
    cells = leaves.join(leaf_to_branch, "name").select("cell", "branch")
    customers = look_up(
        points.customers.withColumn("cell", grid_cell(cell_size)), cells, ["cell"]
    )
    return _merge_remaining_branches(customers.drop("cell"), branches)


def _merge_down_to(
    clusters: DataFrame, count: int, num_branches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the final ``num_branches`` clusters and the ``branch`` of each input cluster."""
    levels = []
    tile_size = max(TILE_CLUSTERS, 2 * num_branches)
    is_root = col("name") == col("parent")
    while count > num_branches:
        centroids = clusters.withColumns(
            {a: col(f"sum_{a}") / col("weight") for a in AXES}
        )
        tiling = Tiling.fit(centroids, count, tile_size, seed=len(levels))
        tiled = TiledSites(tiling.place(centroids), tiling)
        level, metrics = materialize_with_metrics(
            _merge_in_tiles(tiled, num_branches), survivors=count_if(is_root)
        )
        if metrics["survivors"] == count:
            level = materialize(_merge_min_cost_pair(tiled, count))
        levels.append(level.select("name", "parent"))
        clusters = level.filter(is_root).drop("parent")
        count = min(metrics["survivors"], count - 1)
    assignments = clusters.select("name", col("name").alias("branch"))
    for depth, level in enumerate(reversed(levels), 1):
        parent_assignments = assignments.withColumnRenamed("name", "parent")
        assignments = level.join(parent_assignments, "parent").select("name", "branch")
        if depth % _LEVELS_PER_PLAN == 0:
            assignments = materialize(assignments)
    return clusters, assignments


def _merge_in_tiles(tiled: TiledSites, num_branches: int) -> DataFrame:
    bounds = _collect_tile_bounds(tiled.frame) if tiled.tiling.size > 1 else None
    partitioner = Groups(["tile"], tiled.tiling.size, col("tile"))
    return partitioner.apply(
        tiled.frame, partial(merge_tile, bounds, num_branches), _LEVEL_SCHEMA
    )


def _merge_min_cost_pair(tiled: TiledSites, count: int) -> DataFrame:
    """Merge the pair with the globally minimum cost, which is always the next Ward merge.

    The lowest within-tile cost bounds the search radius around the lower-weight cluster of any
    cheaper pair.
    """

    def find_min_cost_pair(radius: Column) -> tuple[tuple, np.ndarray]:
        queries = tiled.frame.drop("tile").withColumn("reach", radius)
        candidates = tiled.search(queries, count, cheapest_pair, "pair array<long>")
        pairs = np.reshape(
            candidates.toArrow()["pair"].to_pylist(), (-1, 2, 1 + len(MOMENTS))
        )
        sort_keys = [merge_sort_key(*pair[:, 0], *pair[:, 1:]) for pair in pairs]
        return min(sort_keys), pairs[sort_keys.index(min(sort_keys)), :, 1:].sum(axis=0)

    (cost_bound, _, _), _ = find_min_cost_pair(lit(0.0))
    (_, target, source), moments = find_min_cost_pair(
        sqrt(2.001 * float(cost_bound) / col("weight"))
    )
    merged = [(name, target, *moments) for name in (target, source)]
    others = tiled.frame.filter(~col("name").isin(int(target), int(source)))
    unchanged = others.select("name", col("name").alias("parent"), *MOMENTS)
    return unchanged.union(
        create_small_dataframe(others.sparkSession, merged, _LEVEL_SCHEMA)
    )


def _collect_tile_bounds(tiled: DataFrame) -> TileBounds:
    """Collect each tile's bounds to the driver; ``Tiling`` caps the tile count."""
    low_cols, high_cols = (
        [f"{bound}_{axis}" for axis in AXES] for bound in ("low", "high")
    )
    bounds = tiled.groupBy("tile").agg(
        F.min("weight").alias("lightest"),
        *[F.min(axis).alias(name) for axis, name in zip(AXES, low_cols)],
        *[F.max(axis).alias(name) for axis, name in zip(AXES, high_cols)],
    )
    table = bounds.toArrow()
    tile_ids, min_weights = to_matrix(table, ["tile", "lightest"]).T
    return TileBounds(
        tile_ids, min_weights, to_matrix(table, low_cols), to_matrix(table, high_cols)
    )


def _split_duplicate_points(
    points: PointSet, num_branches: int
) -> tuple[DataFrame, DataFrame]:
    """Undo the last zero-cost merges of duplicate points when there are too few distinct sites."""
    sites = points.sites.select(*AXES, col("name").alias("branch"))
    members = look_up(points.customers, sites, AXES)
    duplicates = members.filter(col("customer_id") != col("branch"))
    sorted_ids = duplicates.orderBy(desc("branch"), desc("customer_id")).select(
        "customer_id"
    )
    singleton_ids = [
        row.customer_id for row in sorted_ids.take(num_branches - points.site_count)
    ]
    branch = when(col("customer_id").isin(singleton_ids), col("customer_id"))
    customers = members.withColumn("branch", branch.otherwise(col("branch")))
    branches = (
        customers.withColumn("weight", lit(1))
        .withColumns(moment_columns())
        .groupBy(col("branch").alias("name"))
        .agg(*summed_moments())
    )
    return customers, branches


def _merge_remaining_branches(customers: DataFrame, branches: DataFrame) -> Hierarchy:
    """Collect the few remaining branches and merge the lowest-cost pair until one is left."""
    rows = sorted(branches.select("name", *MOMENTS).collect())
    clusters = {name: np.array(moments) for name, *moments in rows}
    merges = []
    while len(clusters) > 1:
        _, target, source = min(
            merge_sort_key(a, b, clusters[a], clusters[b])
            for a, b in combinations(clusters, 2)
        )
        clusters[target] += clusters.pop(source)
        merges.append((target, source))
    return Hierarchy(customers, {row.name: row.weight for row in rows}, merges)
