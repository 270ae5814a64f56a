"""Represent customers as points on a three-dimensional integer lattice.

A rating is a rank times a constant, so the models work on the ranks. Sums and squared distances
are then exact integers, and results do not depend on row order or partitioning. Duplicate points
are aggregated into one weighted *site*, which also removes the skew of heavily tied customers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    floor,
    get,
    nullifzero,
    struct,
    transform,
)

from tierwise.functions.columns import array_literal
from tierwise.operators.clustering.geometry import (
    TIE_TOLERANCE,
    nearest_centre,
    spatial_order,
)
from tierwise.operators.ratings import RANKS, TOP_RATING, Ratings
from tierwise.runtime import materialize_with_count

AXES = ("x", "y", "z")
# A set of weighted points is summarised by its total weight and weighted coordinate sums.
MOMENTS = ("weight", "sum_x", "sum_y", "sum_z")
MOMENTS_SCHEMA = ", ".join(f"{name} bigint" for name in MOMENTS)
# The label of a point that belongs to no cluster.
NOISE = -1

# The largest coordinate for which a squared distance still fits in 64 bits.
MAX_EXTENT = 1_750_000_000
# Partition size bounds: large enough to justify a task, small enough to fit in worker memory.
MIN_PARTITION_SITES = 3_500
MAX_PARTITION_SITES = 1_000_000
# Partial sums are collected directly up to this many partitions; above it, Spark aggregates first.
DIRECT_PARTITIONS = 32


@dataclass(frozen=True)
class PointSet:
    """The customers to be clustered."""

    # One row per customer: ``customer_id``, the ``AXES`` and any additional columns.
    customers: DataFrame
    # One row per distinct point: the ``AXES``, ``weight`` and the minimum customer id as ``name``.
    sites: DataFrame
    size: int
    site_count: int
    partitions: int
    # Coordinates range from 0 to ``extent``; one lattice step equals ``unit`` rating points.
    extent: int
    unit: Fraction

    @classmethod
    def of(cls, customers: DataFrame, extent: int, unit: Fraction) -> "PointSet":
        """Materialise customers whose ``AXES`` are integers from 0 to ``extent``."""
        if extent > MAX_EXTENT:
            raise ValueError(
                f"at most {MAX_EXTENT:,} customers can be clustered together"
            )
        customers, size = materialize_with_count(customers)
        cores = customers.sparkSession.sparkContext.defaultParallelism
        partitions = max(
            min(cores, size // MIN_PARTITION_SITES),
            math.ceil(size / MAX_PARTITION_SITES),
            1,
        )
        sites, site_count = materialize_with_count(
            customers.groupBy(*AXES)
            .agg(count("*").alias("weight"), F.min("customer_id").alias("name"))
            .repartitionByRange(partitions, *AXES)
        )
        return cls(customers, sites, size, site_count, partitions, extent, unit)

    @classmethod
    def of_ratings(cls, ratings: Ratings) -> "PointSet":
        """Build a point set from rated customers, using their three ranks as coordinates."""
        return cls.of(with_axes(ratings.detail), ratings.size, rating_unit(ratings))

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrames."""
        return self.sites.sparkSession

    def steps(self, distance: float) -> Fraction:
        """Convert a distance in rating points, parsed as an exact decimal, to lattice steps."""
        return Fraction(str(distance)) / self.unit

    @contextmanager
    def cached(self, ordered: bool = False) -> Iterator["PointSet"]:
        """Cache the sites on the executors for repeated passes; lost partitions are recomputed.

        If ``ordered``, each partition is cached in ``spatial_order``.
        """

        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                yield from table.take(
                    spatial_order(to_matrix(table, AXES))
                ).to_batches()

        sites = self.sites.select(*AXES, "weight", "name")
        sites = (
            sites.mapInArrow(sort_partition, sites.schema) if ordered else sites
        ).persist()
        try:
            yield replace(self, sites=sites)
        finally:
            sites.unpersist()

    def sum_moments(
        self,
        num_slots: int,
        partial_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Make one pass over the sites and return ``num_slots`` rows of summed ``MOMENTS``.

        ``partial_sums`` maps one partition's coordinates and moments to its partial aggregates.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                sites = pa.Table.from_batches(batches)
                sums = partial_sums(to_matrix(sites, AXES), site_moments(sites))
                yield pa.record_batch(
                    [np.arange(num_slots), *sums.T], ["slot", *MOMENTS]
                )

        weighted = self.sites.select(*AXES, "weight")
        partials = weighted.mapInArrow(sum_partition, f"slot bigint, {MOMENTS_SCHEMA}")
        if self.partitions > DIRECT_PARTITIONS:
            partials = partials.groupBy("slot").agg(*summed_moments())
        collected = partials.toArrow()
        totals = np.zeros((num_slots, len(MOMENTS)), dtype=np.int64)
        np.add.at(totals, collected["slot"].to_numpy(), to_matrix(collected, MOMENTS))
        return totals

    def label_sites(self, centre_sets: Sequence[np.ndarray]) -> DataFrame:
        """Return a row per site and centre set (``run``), with the nearest centre as ``cluster``."""

        def label_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                coords = to_matrix(batch, AXES)
                for run, centres in enumerate(centre_sets):
                    run_batch = batch.append_column(
                        "run", np.full(len(coords), run, np.int32)
                    )
                    yield run_batch.append_column(
                        "cluster", nearest_centre(coords, centres)
                    )

        return self.sites.mapInArrow(
            label_partition, f"{self.sites.schema.toDDL()}, run int, cluster int"
        )

    def label_customers(self, centres: np.ndarray) -> DataFrame:
        """Add the nearest centre's index as ``cluster``, and its ratings as ``centre``."""
        return with_nearest_centre(self.customers, centres, self.unit)


def with_axes(ranked: DataFrame) -> DataFrame:
    """Rename the three rank columns to ``AXES``."""
    return ranked.withColumnsRenamed(dict(zip(RANKS, AXES)))


def rating_unit(ratings: Ratings) -> Fraction:
    """Return the number of rating points per rank."""
    return Fraction(TOP_RATING, max(ratings.size, 1))


def with_nearest_centre(
    df: DataFrame, centres: np.ndarray, unit: Fraction
) -> DataFrame:
    """Add ``cluster`` and ``centre``, null if there are no centres; ties go to the lowest index."""
    distances = transform(
        _vectors_literal(centres),
        lambda centre: sum(
            F.pow(col(axis) - centre[i], 2) for i, axis in enumerate(AXES)
        ),
    )
    is_nearest = transform(
        "_distances", lambda distance: distance <= col("_least") * (1 + TIE_TOLERANCE)
    )
    return (
        df.withColumn("_distances", distances)
        .withColumn("_least", array_min("_distances"))
        .withColumn(
            "cluster", nullifzero(array_position(is_nearest, True)).cast("int") - 1
        )
        .withColumn("centre", get(_vectors_literal(centres * float(unit)), "cluster"))
        .drop("_distances", "_least")
    )


def _vectors_literal(vectors: np.ndarray) -> Column:
    return array_literal(vectors.tolist(), "array<double>")


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given numeric Arrow columns to a matrix with one row per record."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def site_moments(sites: pa.Table) -> np.ndarray:
    """Compute the ``MOMENTS`` of every site."""
    weight = sites["weight"].to_numpy()[:, None]
    return np.hstack([weight, weight * to_matrix(sites, AXES)])


def moment_columns() -> dict[str, Column]:
    """Return column expressions for the ``MOMENTS`` of a site."""
    weight = col("weight")
    return dict(zip(MOMENTS, [weight, *[weight * col(axis) for axis in AXES]]))


def summed_moments() -> list[Column]:
    """Return aggregate expressions that sum the ``MOMENTS`` columns."""
    return [F.sum(name).alias(name) for name in MOMENTS]


def grid_cell(cell_size: int | Column) -> Column:
    """Return the grid cell containing a point; ``cell_size`` is the side length in lattice steps."""
    return struct(*[floor(col(axis) / cell_size).alias(axis) for axis in AXES])


def aggregate_to_grid(points: PointSet, cells_per_axis: int) -> tuple[DataFrame, int]:
    """Aggregate the sites into at most ``cells_per_axis ** 3`` grid cells.

    Returns the cells and their side length. Each cell has its ``MOMENTS`` and its minimum customer
    id as ``name``. The grid is refined if the points are concentrated in a few cells.
    """
    max_cells = cells_per_axis**3
    cell_size = points.extent // cells_per_axis + 1
    while True:
        cells, cell_count = materialize_with_count(
            points.sites.withColumns(moment_columns())
            .groupBy(grid_cell(cell_size).alias("cell"))
            .agg(F.min("name").alias("name"), *summed_moments())
        )
        # A cell overlaps at most 27 cells of half its side, so refining cannot exceed the limit.
        if cell_count == points.site_count or cell_count * 27 > max_cells:
            return cells, cell_size
        cell_size = math.ceil(cell_size / 2)
