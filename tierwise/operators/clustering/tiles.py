"""Spatially partition points so that neighbours are processed in the same task.

Tiles are the leaves of a k-d tree built on a sample, so dense regions get more tiles instead of
larger ones. Sampling affects only load balancing, never the results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tierwise.operators.clustering.geometry import (
    min_squared_box_distances,
    max_squared_box_distances,
)
from tierwise.operators.clustering.points import (
    AXES,
    MOMENTS,
    MOMENTS_SCHEMA,
    PointSet,
    to_matrix,
    moment_columns,
    summed_moments,
)
from tierwise.operators.tasks import Groups, assign_groups, replicate_to_groups
from tierwise.runtime import materialize

# Target number of sites and queries passed to a single neighbour search call.
TILE_SITES = 100_000
TILE_QUERIES = 500_000

_SAMPLE_PER_TILE = 64
# The sample is collected to the driver, so the tile count is capped. Beyond it, tiles get larger.
_MAX_TILES = 100_000
_LEAF = -1
# Relative margin that guards ball/box containment and overlap tests against rounding errors.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Tiling:
    """A k-d tree whose leaves are tiles. A point on a split boundary goes to the lower child."""

    axis: np.ndarray
    cut: np.ndarray
    # Index of each node's lower child; the upper child is at the next index.
    lower: np.ndarray

    @classmethod
    def fit(
        cls, points: DataFrame, point_count: int, tile_size: int, seed: int = 0
    ) -> "Tiling":
        """Build a tiling with at most roughly ``tile_size`` points per tile.

        Different seeds produce different split boundaries.
        """
        capacity = max(tile_size, point_count / _MAX_TILES)
        if point_count <= capacity:
            return cls(np.array([0]), np.array([0.0]), np.array([_LEAF]))
        fraction = min(_SAMPLE_PER_TILE / capacity, 1.0)
        sample = to_matrix(points.select(*AXES).sample(fraction, seed).toArrow(), AXES)
        rng = np.random.default_rng(seed)
        regions, nodes = [sample], []
        for coords in regions:
            if len(coords) <= capacity * fraction or not np.ptp(coords, axis=0).any():
                nodes.append((0, 0.0, _LEAF))
                continue
            axis = (coords.std(axis=0) * rng.uniform(0.8, 1.2, len(AXES))).argmax()
            values = coords[:, axis]
            max_split = values[values < values.max()].max()
            split = min(np.quantile(values, rng.uniform(0.35, 0.65)), max_split)
            nodes.append((axis, split, len(regions)))
            regions += [coords[values <= split], coords[values > split]]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def size(self) -> int:
        """The number of tiles."""
        return int((self.lower == _LEAF).sum())

    def place(self, points: DataFrame, radius_col: str | None = None) -> DataFrame:
        """Add each point's ``tile``, replicating it to all tiles within ``radius_col`` if given."""

        def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                radii = (
                    batch[radius_col].to_numpy()
                    if radius_col
                    else np.zeros(batch.num_rows)
                )
                for rows, tiles in self._descend(to_matrix(batch, AXES), radii):
                    yield batch.take(rows).append_column("tile", tiles)

        return points.mapInArrow(assign_tiles, f"{points.schema.toDDL()}, tile bigint")

    def _descend(self, coords: np.ndarray, radii: np.ndarray) -> Iterator[tuple]:
        rows = np.arange(len(coords))
        nodes = np.zeros(len(coords), dtype=np.int64)
        leaf_to_tile = np.cumsum(self.lower == _LEAF) - 1
        while len(rows):
            is_leaf = self.lower[nodes] == _LEAF
            if is_leaf.any():
                yield rows[is_leaf], leaf_to_tile[nodes[is_leaf]]
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            offsets = coords[rows, self.axis[nodes]] - self.cut[nodes]
            in_lower = offsets <= radii[rows]
            in_upper = offsets > -radii[rows]
            rows = np.concatenate([rows[in_lower], rows[in_upper]])
            nodes = np.concatenate(
                [self.lower[nodes[in_lower]], self.lower[nodes[in_upper]] + 1]
            )


@dataclass(frozen=True)
class _NodeBounds:
    """The bounding box and summed moments of the sites under each node of a tiling."""

    lower: np.ndarray
    low: np.ndarray
    high: np.ndarray
    moments: np.ndarray

    def cover(self, balls: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each ball's moments from enclosed nodes, and the partial (ball, tile) overlaps."""
        coords = to_matrix(balls, AXES)
        radii_sq = np.square(balls["reach"].to_numpy())
        inner_moments = np.zeros((len(balls), len(MOMENTS)), dtype=np.int64)
        partial_overlaps = []
        rows = np.arange(len(balls))
        nodes = np.zeros(len(balls), dtype=np.int64)
        while len(rows):
            centres = coords[rows]
            low = self.low[nodes]
            high = self.high[nodes]
            is_inside = max_squared_box_distances(centres, low, high) < radii_sq[
                rows
            ] * (1 - _MARGIN)
            np.add.at(inner_moments, rows[is_inside], self.moments[nodes[is_inside]])
            is_partial = ~is_inside & (
                min_squared_box_distances(centres, centres, low, high)
                <= radii_sq[rows] * (1 + _MARGIN)
            )
            rows, nodes = rows[is_partial], nodes[is_partial]
            is_leaf = self.lower[nodes] == _LEAF
            partial_overlaps.append((rows[is_leaf], nodes[is_leaf]))
            children = self.lower[nodes[~is_leaf]]
            rows = np.tile(rows[~is_leaf], 2)
            nodes = np.concatenate([children, children + 1])
        rows, leaves = map(np.concatenate, zip(*partial_overlaps))
        return inner_moments, rows, np.cumsum(self.lower == _LEAF)[leaves] - 1


@dataclass(frozen=True)
class TiledSites:
    """Sites with an assigned ``tile`` column, used for neighbour searches."""

    frame: DataFrame
    tiling: Tiling

    @classmethod
    def of(cls, points: PointSet) -> "TiledSites":
        """Tile and materialise the sites of a point set."""
        tile_size = min(TILE_SITES, math.ceil(points.site_count / points.partitions))
        tiling = Tiling.fit(points.sites, points.site_count, tile_size)
        return cls(materialize(tiling.place(points.sites)), tiling)

    def search(
        self,
        queries: DataFrame,
        query_count: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func(queries, sites)`` per tile, with the queries whose ``reach`` overlaps it.

        Each query is paired exactly once with every site within its radius. Large query sets are
        salted into buckets, so the input to each call stays bounded as the data grows.
        """
        return self._meet(
            self.tiling.place(queries, "reach"), query_count, func, schema
        )

    def sum_balls(
        self,
        balls: DataFrame,
        ball_count: int,
        sum_tile: Callable[[pa.Table, pa.Table], np.ndarray],
    ) -> DataFrame:
        """Return rows of partial ``MOMENTS`` sums over the sites within each ball's ``reach``.

        Fully enclosed tiles contribute their precomputed totals. A ball is shuffled only to the
        tiles it partially overlaps, where ``sum_tile`` sums the moments of the sites inside it.
        """
        node_bounds = self._regions
        columns = balls.columns

        def with_moments(rows: pa.Table | pa.RecordBatch, sums: np.ndarray) -> pa.Table:
            result = pa.table(
                [*rows.select(columns).columns, *sums.T], [*columns, *MOMENTS]
            )
            return result.filter(sums[:, 0] > 0)

        def sum_inner_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from with_moments(batch, node_bounds.cover(batch)[0]).to_batches()

        def assign_boundary_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, rows, tiles = node_bounds.cover(batch)
                yield batch.take(rows).append_column("tile", tiles)

        def sum_boundary_tile(queries: pa.Table, sites: pa.Table) -> pa.Table:
            return with_moments(queries, sum_tile(queries, sites))

        input_schema = balls.schema.toDDL()
        schema = f"{input_schema}, {MOMENTS_SCHEMA}"
        tiled_balls = balls.mapInArrow(
            assign_boundary_tiles, f"{input_schema}, tile long"
        )
        inner_sums = balls.mapInArrow(sum_inner_tiles, schema)
        return inner_sums.union(
            self._meet(tiled_balls, ball_count, sum_boundary_tile, schema)
        )

    @cached_property
    def _regions(self) -> _NodeBounds:
        """Collect per-tile aggregates and roll them up the tree; ``Tiling`` caps the tile count."""
        low_cols, high_cols = (
            [f"{bound}_{axis}" for axis in AXES] for bound in ("low", "high")
        )
        by_tile = self.frame.withColumns(moment_columns()).groupBy("tile")
        tile_stats = by_tile.agg(
            *[F.min(axis).alias(name) for axis, name in zip(AXES, low_cols)],
            *[F.max(axis).alias(name) for axis, name in zip(AXES, high_cols)],
            *summed_moments(),
        ).toArrow()
        lower = self.tiling.lower
        leaves = np.flatnonzero(lower == _LEAF)[tile_stats["tile"].to_numpy()]
        reductions = (
            (low_cols, np.inf, np.minimum),
            (high_cols, -np.inf, np.maximum),
            (MOMENTS, 0, np.add),
        )
        node_stats = []
        for names, identity, combine in reductions:
            values = np.full((len(lower), len(names)), identity)
            values[leaves] = to_matrix(tile_stats, names)
            for node in np.flatnonzero(lower != _LEAF)[::-1]:
                values[node] = combine(values[lower[node]], values[lower[node] + 1])
            node_stats.append(values)
        return _NodeBounds(lower, *node_stats)

    def _meet(
        self,
        tiled_queries: DataFrame,
        query_count: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        num_buckets = max(math.ceil(query_count / TILE_QUERIES), 1)
        salted_queries = assign_groups(
            tiled_queries, "hand", num_buckets, xxhash64(*AXES)
        )
        group_id = col("tile") * num_buckets + col("hand")
        partitioner = Groups(["tile", "hand"], self.tiling.size * num_buckets, group_id)
        return partitioner.apply_to_matches(
            salted_queries,
            replicate_to_groups(self.frame, "hand", num_buckets),
            func,
            schema,
        )
