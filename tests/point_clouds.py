"""Synthetic lattice point clouds that cover difficult cases for clustering algorithms."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tierwise.operators.clustering.points import AXES, PointSet

EXTENT = 1000
UNIT = Fraction(5, EXTENT)
FIRST_ID = 2**33


def blobs(size=240, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[150, 150, 150], [850, 200, 500], [500, 850, 850]])
    return (centres[np.arange(size) % 3] + rng.normal(0, 30, (size, 3))).astype(
        np.int64
    )


def rating_like(size=500, seed=2):
    """Generate correlated ranks with many ties on the frequency axis, like real RFM ratings."""
    rng = np.random.default_rng(seed)
    frequency = rng.geometric(0.35, size)
    recency = rng.exponential(200 / frequency).astype(int)
    measures = (-recency, frequency, frequency * rng.lognormal(0, 0.8, size))
    ranks = [np.searchsorted(np.sort(measure), measure) + 1 for measure in measures]
    return np.column_stack(ranks) * EXTENT // size


def lattice(size=300, seed=3):
    """Sample a coarse grid to get many duplicates, tied costs and points exactly on boundaries."""
    return np.random.default_rng(seed).integers(0, 7, (size, 3)) * 50


def chain(size=200, seed=4):
    """Generate points along a helix, in shuffled order."""
    angle = np.linspace(0, 4 * np.pi, size)
    curve = np.column_stack(
        [500 + 450 * np.cos(angle), 500 + 450 * np.sin(angle), angle * 75]
    )
    return np.random.default_rng(seed).permutation(curve.astype(np.int64))


def one_hot_point(size=300, seed=5):
    """Generate skewed data in which a third of the customers share the same point."""
    points = rating_like(size, seed)
    points[::3] = points[0]
    return points


SHAPES = [blobs, rating_like, lattice, chain, one_hot_point]


def to_dataframe(spark, points, **extra_columns):
    ids = FIRST_ID + np.arange(len(points))
    coordinates = dict(zip(AXES, np.asarray(points, dtype=np.int64).reshape(-1, 3).T))
    return spark.createDataFrame(
        pa.table({"customer_id": ids, **coordinates, **extra_columns})
    )


def to_point_set(spark, points, num_partitions=3):
    return PointSet.of(
        to_dataframe(spark, points).repartition(num_partitions), EXTENT, UNIT
    )


def collect_column(labelled_df, column="cluster"):
    """Collect a column as a NumPy array, sorted by customer_id to match the input point order."""
    return np.array(labelled_df.toArrow().sort_by("customer_id")[column].to_pylist())
