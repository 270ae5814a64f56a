"""The distance arithmetic that runs inside tasks, on one partition or tile of points."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

# Means are fractions, which floats hold only nearly. Squared distances that agree to this relative
# precision are equal, so a point exactly on a boundary falls on the intended side.
TIE_TOLERANCE = 1e-12

# Distance matrices are built in pieces of about this many entries, which fit the processor's cache.
MATRIX_CHUNK_ENTRIES = 65_536
# A neighbour search stops halving the points at this many, and the balls at that many.
_POINTS_PER_LEAF, _BALLS_PER_LEAF = 256, 32
# A ball must clear a box by this relative margin, so that rounding cannot misjudge it.
_MARGIN = 1e-9
# Floating-point arithmetic on whole numbers is exact below this.
_MAX_EXACT_FLOAT_INT = 2**53


def centroids(moments: np.ndarray) -> np.ndarray:
    """The mean of each row of moments."""
    return moments[:, 1:] / moments[:, :1]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of squared distances, accurate even between points that nearly coincide."""
    squares = np.subtract.outer(left[:, 0], right[:, 0])
    squares *= squares
    for axis in range(1, left.shape[1]):
        gaps = np.subtract.outer(left[:, axis], right[:, axis])
        gaps *= gaps
        squares += gaps
    return squares


def row_chunks(rows: int, columns: int) -> Iterator[slice]:
    """Cut the rows of a matrix into pieces of about ``MATRIX_ENTRIES`` entries."""
    step = max(MATRIX_CHUNK_ENTRIES // max(columns, 1), 4)
    return (slice(start, start + step) for start in range(0, rows, step))


def nearest_centre(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre, ties to the lower number."""
    nearest = np.empty(len(places), dtype=np.int32)
    for rows in row_chunks(len(places), len(centres)):
        squares = squared_distances(centres, places[rows])
        nearest[rows] = (squares <= squares.min(axis=0) * (1 + TIE_TOLERANCE)).argmax(
            axis=0
        )
    return nearest


def sums_by_label(labels: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Add up the rows of ``values`` for each label from 0 to ``count - 1``."""
    sums = np.zeros((values.shape[1], count), dtype=values.dtype)
    for total, column in zip(sums, values.T):
        np.add.at(total, labels, column)
    return sums.T


def min_squared_box_distances(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """The squared distance between boxes; a point is a box whose corners coincide."""
    gaps = np.maximum(np.maximum(lows - high, low - highs), 0)
    return np.einsum("...i,...i->...", gaps, gaps)


def max_squared_box_distances(
    places: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """The squared distance from points to the furthest corner of boxes."""
    spans = np.maximum(np.abs(places - lows), np.abs(places - highs))
    return np.einsum("...i,...i->...", spans, spans)


def distance_factors(
    here: np.ndarray, there: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Matrices ``a`` and ``b`` for which ``a @ b.T`` holds the squared distances.

    One product is several times quicker than subtracting coordinates. It is exact for integer
    coordinates, which stay integers if floats could not hold the intermediate sums.
    """
    origin = there[0].round()
    here, there = here - origin, there - origin
    if (
        12 * float(max(np.abs(here).max(), np.abs(there).max())) ** 2
        < _MAX_EXACT_FLOAT_INT
    ):
        here = here.astype(float)
        there = there.astype(float)

    def norms_and_ones(places: np.ndarray) -> list[np.ndarray]:
        return [
            np.einsum("ij,ij->i", places, places),
            np.ones(len(places), dtype=places.dtype),
        ]

    return (
        np.column_stack([here, *norms_and_ones(here)]),
        np.column_stack([-2 * there, *reversed(norms_and_ones(there))]),
    )


def find_radius_neighbours(
    places: np.ndarray, centres: np.ndarray, limits: np.ndarray | int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Find the points within squared distance ``limits`` of the centres, without listing pairs.

    Yields point numbers, ascending ball numbers and a matrix that says which of those points lie
    in which of those balls, or ``None`` if all do. The points are halved again and again, and a
    ball that holds all or none of a half is settled without measuring further.
    """
    if not len(places) or not len(centres):
        return
    left, right = distance_factors(places, centres)
    limits = np.broadcast_to(limits, len(centres))
    radii = np.sqrt(limits)
    centre_axes = np.array(centres.T, dtype=float, order="C")
    pending = [
        (np.arange(len(places)), np.array(places.T, order="C"), np.arange(len(centres)))
    ]
    while pending:
        points, axes, balls = pending.pop()
        low, high = axes.min(axis=1), axes.max(axis=1)
        middle = (low + high) / 2
        half_diagonal = math.dist(low, high) / 2
        distances = np.linalg.norm(
            centre_axes.take(balls, axis=1) - middle[:, None], axis=0
        )
        depths = radii[balls] - distances
        is_settled = np.abs(depths) > half_diagonal + _MARGIN * (
            distances + half_diagonal
        )
        if len(holding_all := balls[is_settled & (depths > 0)]):
            yield points, holding_all, None
        balls = balls[~is_settled]
        if (
            len(points) > _POINTS_PER_LEAF
            and len(points) * len(balls) > MATRIX_CHUNK_ENTRIES
        ):
            order = axes[(high - low).argmax()].argpartition(len(points) // 2)
            for half in np.split(order, [len(points) // 2]):
                pending.append((points[half], axes.take(half, axis=1), balls))
            continue
        here = left.take(points, axis=0)
        there = right.take(balls, axis=0)
        for chunk in row_chunks(len(balls), len(points)):
            yield points, balls[chunk], here @ there[chunk].T <= limits[balls[chunk]]


def sums_within_radius(
    places: np.ndarray, values: np.ndarray, centres: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each ball, the exact sum of the integer ``values`` of the points in it."""
    values = _to_float_if_exact(values)
    sums = np.zeros((len(centres), values.shape[1]), dtype=values.dtype)
    for points, balls, within in find_radius_neighbours(places, centres, limits):
        counted = np.ones(len(points)) if within is None else within.T
        sums[balls] += counted.astype(values.dtype) @ values.take(points, axis=0)
    return sums.astype(np.int64)


def spatial_order(places: np.ndarray) -> np.ndarray:
    """An order of the points in which each leaf, a run of consecutive ones, fills a small box."""
    order = np.arange(len(places))
    pending = [(0, len(places))]
    while pending:
        start, end = pending.pop()
        if end - start > _POINTS_PER_LEAF:
            half = math.ceil((end - start) / _POINTS_PER_LEAF) // 2 * _POINTS_PER_LEAF
            axes = np.ascontiguousarray(places[order[start:end]].T)
            along = axes[np.ptp(axes, axis=1).argmax()]
            order[start:end] = order[start:end][along.argpartition(half)]
            pending += [(start, start + half), (start + half, end)]
    return order


def _summarise_leaves(places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each leaf starts, the middle and half the sides of its box, and its summed values."""
    starts = np.arange(0, len(places), _POINTS_PER_LEAF)
    lows, highs = (end.reduceat(places, starts) for end in (np.minimum, np.maximum))
    return (
        starts,
        (lows + highs) / 2,
        (highs - lows) / 2,
        np.add.reduceat(values, starts),
    )


def sums_by_nearest_centre(
    places: np.ndarray, values: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """For each centre of each set, the sum of the ``values`` of the points that it is nearest to.

    A leaf that lies wholly on one centre's side of every border is added from its total (Kanungo et
    al., 2002). The sums are exact in any order, and quick in the ``spatial_order``.
    """
    _, middles, halves, totals = _summarise_leaves(places, values)
    sums = []
    for centres in centre_sets:
        squares = squared_distances(middles, centres)
        nearest = squares.argmin(axis=1)
        sway = 2 * np.einsum(
            "ijk,ik->ij", np.abs(centres - centres[nearest, None]), halves
        )
        leads = squares - squares.min(axis=1, keepdims=True) - sway
        margins = _MARGIN * (squares + np.square(halves).sum(axis=1, keepdims=True))
        is_cut = (leads <= margins).sum(axis=1) > 1
        cut = np.repeat(is_cut, _POINTS_PER_LEAF)[: len(places)].nonzero()[0]
        labels = np.concatenate(
            [nearest[~is_cut], nearest_centre(places.take(cut, 0), centres)]
        )
        summed = np.concatenate([totals[~is_cut], values.take(cut, 0)])
        sums.append(sums_by_label(labels, summed, len(centres)))
    return np.vstack(sums)


def ordered_ball_sums(
    places: np.ndarray, values: np.ndarray, centres: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """``ball_sums`` for points that are searched again and again, without building a tree.

    Consecutive points form a leaf, and only the leaves that a ball's border cuts are measured. The
    sums are exact in any order, and quick in the ``spatial_order``.
    """
    values = _to_float_if_exact(values)
    left, right = distance_factors(places, centres)
    starts, middles, halves, totals = _summarise_leaves(places, values)
    sums = np.zeros((len(centres), values.shape[1]), dtype=values.dtype)
    for leaves in row_chunks(len(starts), len(centres)):
        nearest = furthest = 0
        for axis in range(places.shape[1]):
            gaps = np.abs(np.subtract.outer(middles[leaves, axis], centres[:, axis]))
            nearest += np.square(np.maximum(gaps - halves[leaves, axis, None], 0))
            furthest += np.square(gaps + halves[leaves, axis, None])
        inside = furthest < limits * (1 - _MARGIN)
        sums += inside.T.astype(values.dtype) @ totals[leaves]
        for start, is_cut in zip(
            starts[leaves], ~inside & (nearest <= limits * (1 + _MARGIN))
        ):
            if len(balls := is_cut.nonzero()[0]):
                leaf = slice(start, start + _POINTS_PER_LEAF)
                sums[balls] += _sums_within(
                    right[balls], limits[balls], left[leaf], values[leaf]
                )
    return sums.astype(np.int64)


def crowded_ball_sums(
    places: np.ndarray, values: np.ndarray, centres: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """``ball_sums`` for many balls that nearly coincide.

    The balls are halved again and again. A point that lies in all or none of a crowd is settled for
    it at once, so each ball is measured only against a shell that thins as the crowd gathers.
    """
    values = _to_float_if_exact(values)
    left, right = distance_factors(places, centres)
    sums = np.zeros((len(centres), values.shape[1]), dtype=values.dtype)
    pending = [(np.arange(len(centres)), left, values)]
    while pending:
        balls, points, held = pending.pop()
        if (
            len(balls) <= _BALLS_PER_LEAF
            or len(balls) * len(points) <= MATRIX_CHUNK_ENTRIES
        ):
            sums[balls] += _sums_within(right[balls], limits[balls], points, held)
            continue
        axes = np.array(centres.take(balls, axis=0).T, float, order="C")
        bounds = limits[balls]
        low, high = axes.min(axis=1), axes.max(axis=1)
        middle = np.square(axes - (low + high)[:, None] / 2).sum(axis=0).argmin()
        spread = math.sqrt(np.square(axes - axes[:, middle, None]).sum(axis=0).max())
        inner = max(math.sqrt(bounds.min()) - spread, 0)
        outer = math.sqrt(bounds.max()) + spread
        squares = points @ right[balls[middle]]
        in_all = squares < inner**2 - _MARGIN * outer**2
        sums[balls] += in_all.astype(held.dtype) @ held
        if len(
            shell := np.flatnonzero(~in_all & (squares <= outer**2 * (1 + _MARGIN)))
        ):
            points = points.take(shell, axis=0)
            held = held.take(shell, axis=0)
            half = len(balls) // 2
            ordered = balls[axes[(high - low).argmax()].argpartition(half)]
            pending += [(ordered[:half], points, held), (ordered[half:], points, held)]
    return sums.astype(np.int64)


def _to_float_if_exact(values: np.ndarray) -> np.ndarray:
    """The values as floats, which multiply faster, if their sums stay exact that way."""
    return values.astype(float) if values.sum() < _MAX_EXACT_FLOAT_INT else values


def _sums_within(
    balls: np.ndarray, limits: np.ndarray, points: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Measure every ball against every point; both are given as ``distance_factors``."""
    sums = np.zeros((len(balls), values.shape[1]), dtype=values.dtype)
    for rows in row_chunks(len(points), len(balls)):
        within = balls @ np.ascontiguousarray(points[rows].T) <= limits[:, None]
        sums += within.astype(values.dtype) @ values[rows]
    return sums
