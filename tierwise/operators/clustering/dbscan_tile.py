"""The DBSCAN grid, and what one task finds out from a single tile of sites."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierwise.operators.clustering.geometry import (
    sums_within_radius,
    find_radius_neighbours,
)
from tierwise.operators.clustering.points import AXES, to_matrix
from tierwise.operators.components import label_local_components

COUNT_SCHEMA = "grid int, name long, neighbours long"
# Each run is one ``graph``. A link joins the cells ``node`` and ``other``; for a border point,
# ``node`` is the point's name instead.
EDGE_SCHEMA = "graph long, is_border boolean, node long, other long"


class Grid(NamedTuple):
    """The cells that go with one eps, in lattice steps."""

    # The largest squared distance between neighbours.
    limit: int
    side: int
    # Cells per axis, with a margin so that stepping off one edge never lands on another.
    width: int


def count_neighbours(
    grids: Sequence[Grid], queries: pa.Table, sites: pa.Table
) -> pa.Table:
    """How many of the tile's points are neighbours of each query, under the query's grid."""
    limits = np.array([grid.limit for grid in grids])[queries["grid"].to_numpy()]
    places = to_matrix(sites, AXES)
    weights = to_matrix(sites, ["weight"])
    counts = sums_within_radius(places, weights, to_matrix(queries, AXES), limits)[:, 0]
    return queries.select(["grid", "name"]).append_column(
        "neighbours", pa.array(counts)
    )


def find_contacts(
    grids: Sequence[Grid],
    min_samples_values: Sequence[int],
    queries: pa.Table,
    sites: pa.Table,
) -> pa.Table:
    """The links and border points that the tile shows, with its links reduced to a forest."""
    found = []
    for number, grid in enumerate(grids):
        asking = queries.filter(queries["grid"].to_numpy() == number)
        targets = sites.filter(sites["grid"].to_numpy() == number).sort_by("cell")
        query, touched, best_count = _find_neighbour_cells(asking, targets, grid.limit)
        own_cell, own_count, name = to_matrix(asking, ["cell", "neighbours", "name"])[
            query
        ].T
        cells, ends = np.unique(
            np.concatenate([own_cell, touched]), return_inverse=True
        )
        source, target = np.split(ends, 2)
        for run, needed in enumerate(
            min_samples_values, number * len(min_samples_values)
        ):
            is_core = own_count >= needed
            touches_core = best_count >= needed
            linked = touches_core & is_core
            bordering = touches_core & ~is_core
            root = cells[
                label_local_components(len(cells), source[linked], target[linked])
            ]
            found.append(
                _build_edge_table(run, False, cells[root != cells], root[root != cells])
            )
            found.append(
                _build_edge_table(run, True, name[bordering], root[target[bordering]])
            )
    contacts = pa.concat_tables(found)
    return contacts.group_by(contacts.column_names, use_threads=False).aggregate([])


def _build_edge_table(
    run: int, is_border: bool, node: np.ndarray, other: np.ndarray
) -> pa.Table:
    kind = {
        "graph": np.full(len(node), run),
        "is_border": np.full(len(node), is_border),
    }
    return pa.table({**kind, "node": node, "other": other})


def _find_neighbour_cells(queries: pa.Table, sites: pa.Table, limit: int) -> np.ndarray:
    """Three rows: a query, a cell with neighbours of it, and the highest count among those.

    The sites must be sorted by cell.
    """
    cell = sites["cell"].to_numpy()
    neighbours = sites["neighbours"].to_numpy()
    touches = [np.empty((3, 0), dtype=np.int64)]
    for asking, found, within in find_radius_neighbours(
        to_matrix(queries, AXES), to_matrix(sites, AXES), limit
    ):
        cells, starts = np.unique(cell[found], return_index=True)
        counts = neighbours[found] if within is None else within * neighbours[found]
        best = np.maximum.reduceat(counts, starts, axis=-1)
        best = np.broadcast_to(best, (len(asking), len(cells)))
        rows, columns = best.nonzero()
        touches.append(np.stack([asking[rows], cells[columns], best[rows, columns]]))
    return np.hstack(touches)
