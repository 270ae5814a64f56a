"""Exact grid-based DBSCAN (Gan and Tao, 2015), for several parameter settings at once.

Ratings lie in a fixed cube, so enumerating all neighbour pairs would be quadratic in the number of
customers. Instead, space is partitioned into cells small enough that any two points in a cell are
neighbours:

* All points in a dense cell (``is_crowded``) are core points and need no neighbour count. Only
  points in sparse cells need one, and the grid bounds how many such points there can be.
* The core points of a cell share a cluster, so clusters are connected components of a cell graph.
* Querying one representative point (``scout``) per dense cell finds nearly all edges between dense
  cells. Adjacent cells that remain in different clusters are then compared point by point.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    row_number,
    when,
)

from tierwise.functions.columns import array_literal
from tierwise.operators.clustering import dbscan_tile
from tierwise.operators.clustering.dbscan_tile import Grid
from tierwise.operators.clustering.points import AXES, NOISE, PointSet
from tierwise.operators.clustering.tiles import TiledSites
from tierwise.operators.components import connected_components
from tierwise.operators.lookups import Lookup, look_up
from tierwise.runtime import materialize, materialize_with_count

# Neighbours lie at most this many cells apart along each axis.
_CELL_REACH = 2
_CELL = ["grid", "cell"]


def dbscan_customers(points: PointSet, eps: float, min_samples: int) -> DataFrame:
    """Run DBSCAN once and add ``cluster`` and ``is_core`` to the customers."""
    labels = dbscan_sites(points, [eps], [min_samples]).select(
        *AXES, "cluster", "is_core"
    )
    return look_up(points.customers, labels, AXES)


def dbscan_sites(
    points: PointSet, eps_values: Sequence[float], min_samples_values: Sequence[int]
) -> DataFrame:
    """Label the sites with ``cluster`` and ``is_core`` once per ``run``.

    Runs are numbered from 0 by eps and then by min_samples. Clusters are numbered by their lowest
    core customer, a border point joins its lowest-numbered neighbouring cluster, and noise is -1.
    """
    grids = [_build_grid(points, eps) for eps in eps_values]
    dense_threshold = max(min_samples_values)
    tiled = TiledSites.of(points)
    gridded = _assign_cells(tiled.frame, grids)
    cells = Lookup.of(_summarise_cells(gridded, dense_threshold))
    sites, n_representatives = _with_neighbour_counts(
        gridded, cells, tiled, grids, dense_threshold
    )

    def find_edges(queries: DataFrame, count: int, targets: DataFrame) -> DataFrame:
        search_fn = partial(dbscan_tile.find_contacts, grids, min_samples_values)
        tiled_targets = replace(tiled, frame=targets)
        return tiled_targets.search(
            queries.drop("tile"), count, search_fn, dbscan_tile.EDGE_SCHEMA
        )

    core_sites = sites.filter(col("neighbours") >= min(min_samples_values))
    edges = materialize(
        find_edges(sites.filter("is_scout"), n_representatives, core_sites)
    )
    core_edges = edges.filter(~col("is_border"))
    components = connected_components(core_edges)

    # Dense cells connected at the largest min_samples are also connected at all smaller values.
    strictest_run = col("grid") * len(min_samples_values) + min_samples_values.index(
        dense_threshold
    )
    dense_cells = cells.table.filter("is_crowded").withColumn("graph", strictest_run)
    candidates, n_pairs = materialize_with_count(
        _candidate_cell_pairs(dense_cells, components, grids)
    )
    if n_pairs:
        query_sites, target_sites = (
            look_up(
                sites,
                candidates.select("grid", cell_col).toDF(*_CELL).distinct(),
                _CELL,
            )
            for cell_col in ("cell", "other")
        )
        extra_edges = find_edges(*materialize_with_count(query_sites), target_sites)
        components = connected_components(core_edges.unionByName(extra_edges))
    return _label(sites, min_samples_values, components, edges.filter("is_border"))


def _build_grid(points: PointSet, eps: float) -> Grid:
    max_squared_dist = min(
        math.floor(points.steps(eps) ** 2), len(AXES) * points.extent**2
    )
    side = math.isqrt(max_squared_dist // len(AXES)) + 1
    width = points.extent // side + 1 + _CELL_REACH
    if width ** len(AXES) >= 2**63:
        raise ValueError(f"eps {eps} is too small to number its grid cells")
    return Grid(max_squared_dist, side, width)


def _lookup_by_grid(values: list[int]) -> Column:
    return array_literal(values, "bigint")[col("grid")]


def _cell_id(indices: Sequence[Column], grids: Sequence[Grid]) -> Column:
    width = _lookup_by_grid([grid.width for grid in grids])
    return (indices[0] * width + indices[1]) * width + indices[2]


def _assign_cells(sites: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Replicate the sites per ``grid``, adding their ``cell`` and the search radius ``reach``."""
    radii = array_literal([math.isqrt(grid.limit) for grid in grids], "bigint")
    side = _lookup_by_grid([grid.side for grid in grids])
    cell = _cell_id([floor(col(axis) / side) for axis in AXES], grids)
    return sites.select("*", posexplode(radii).alias("grid", "reach")).withColumn(
        "cell", cell
    )


def _summarise_cells(gridded: DataFrame, dense_threshold: int) -> DataFrame:
    return gridded.groupBy(*_CELL).agg(
        (F.sum("weight") >= dense_threshold).alias("is_crowded"),
        F.min("name").alias("scout"),
        array(*map(F.min, AXES)).alias("low"),
        array(*map(F.max, AXES)).alias("high"),
    )


def _with_neighbour_counts(
    gridded: DataFrame,
    cells: Lookup,
    tiled: TiledSites,
    grids: Sequence[Grid],
    dense_threshold: int,
) -> tuple[DataFrame, int]:
    """Return the sites with ``neighbours`` and ``is_scout``, and the number of representatives.

    Neighbour counts are exact up to ``dense_threshold``. ``is_scout`` flags the representatives:
    one site per dense cell and every site in a sparse cell.
    """
    is_sparse = ~col("is_crowded")
    flagged = cells.join_to(gridded, _CELL).withColumn(
        "is_scout", is_sparse | (col("name") == col("scout"))
    )
    representatives, count = materialize_with_count(
        flagged.filter("is_scout").select("grid", "name", "reach", "is_crowded", *AXES)
    )
    search_fn = partial(dbscan_tile.count_neighbours, grids)
    counts = (
        tiled.search(
            representatives.filter(is_sparse),
            count,
            search_fn,
            dbscan_tile.COUNT_SCHEMA,
        )
        .groupBy("grid", "name")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    sites = look_up(
        flagged.select(*gridded.columns, "is_scout"), counts, ["grid", "name"], "left"
    )
    return materialize(sites.fillna({"neighbours": dense_threshold})), count


def _candidate_cell_pairs(
    dense_cells: DataFrame, components: DataFrame, grids: Sequence[Grid]
) -> DataFrame:
    """Find pairs of dense cells in different components whose bounding boxes are within eps."""
    joined = dense_cells.join(
        components.withColumnRenamed("node", "cell"), ["graph", "cell"], "left"
    )
    cells = joined.select(
        *_CELL, coalesce("component", "cell").alias("part"), "low", "high"
    )
    other_cells = cells.toDF("grid", "other", "other_part", "other_low", "other_high")
    offsets = list(product(range(-_CELL_REACH, _CELL_REACH + 1), repeat=len(AXES)))

    def squared_gap(axis: int) -> Column:
        above = col("low")[axis] - col("other_high")[axis]
        below = col("other_low")[axis] - col("high")[axis]
        gap = greatest(above, below, lit(0))
        return gap * gap

    axes = range(len(AXES))
    return (
        cells.withColumn("step", explode(array_literal(offsets, "array<int>")))
        .withColumn(
            "other", col("cell") + _cell_id([col("step")[a] for a in axes], grids)
        )
        .join(other_cells, ["grid", "other"])
        .filter(col("part") < col("other_part"))
        .filter(
            sum(map(squared_gap, axes))
            <= _lookup_by_grid([grid.limit for grid in grids])
        )
        .select(*_CELL, "other")
    )


def _label(
    sites: DataFrame,
    min_samples_values: Sequence[int],
    components: DataFrame,
    border_edges: DataFrame,
) -> DataFrame:
    component_lookup = Lookup.of(components.toDF("run", "cell", "component"))

    def with_component(df: DataFrame) -> DataFrame:
        joined = component_lookup.join_to(df, ["run", "cell"], "left")
        return joined.withColumn("component", coalesce("component", "cell"))

    run_sites = with_component(
        sites.select(
            "*", posexplode(lit(list(min_samples_values))).alias("level", "needed")
        )
        .withColumn("run", col("grid") * len(min_samples_values) + col("level"))
        .withColumn("is_core", col("neighbours") >= col("needed"))
    )
    # Each window partition has one row per cluster, so its size is bounded by the number of cells.
    cluster_id = row_number().over(Window.partitionBy("run").orderBy("first_core")) - 1
    # A dense cell's representative is its lowest customer, so numbering needs only representatives.
    cluster_lookup = Lookup.of(
        run_sites.filter(col("is_scout") & col("is_core"))
        .groupBy("run", "component")
        .agg(F.min("name").alias("first_core"))
        .select("run", "component", cluster_id.alias("core_of"))
    )
    border_components = with_component(
        border_edges.select("graph", "node", "other").toDF("run", "name", "cell")
    )
    border_labels = (
        cluster_lookup.join_to(border_components, ["run", "component"])
        .groupBy("run", "name")
        .agg(F.min("core_of").alias("border_of"))
    )
    with_clusters = cluster_lookup.join_to(run_sites, ["run", "component"], "left")
    cluster = coalesce(when(col("is_core"), col("core_of")), "border_of", lit(NOISE))
    labelled = look_up(with_clusters, border_labels, ["run", "name"], "left")
    return labelled.select("run", *AXES, "weight", cluster.alias("cluster"), "is_core")
