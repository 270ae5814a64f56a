"""Aggregate labelled points into the cluster and patch statistics used by the validity scores.

The input has one row per ``run`` and weighted point, with its ``cluster``. All runs are
aggregated in the same passes. All lengths are in lattice steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    sqrt,
    when,
)

from tierwise.operators.clustering.blocks import Blocks
from tierwise.operators.clustering.points import AXES, NOISE
from tierwise.operators.lookups import Lookup
from tierwise.operators.totals import with_totals
from tierwise.runtime import materialize, materialize_with_metrics

# A patch is the part of a cluster inside one grid cell, with this many cells per cluster radius.
PATCHES_PER_RADIUS = 6
# A cluster's grid is refined while within-patch distances exceed this fraction of its spread.
MAX_HIDDEN_SHARE = 0.0005

GROUP_KEYS = ("run", "cluster")
CENTRE_COLUMNS = tuple(f"centre_{axis}" for axis in AXES)
_CLUSTER_STATS_COLUMNS = (*GROUP_KEYS, "members", *CENTRE_COLUMNS, "scatter", "side")
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ClusterShapes:
    """Materialised cluster and patch statistics for a set of runs."""

    # One row per cluster: ``members``, the centroid as ``AXES``, ``sse``, ``spread``, its
    # between-cluster sum of squares as ``between``, and the ``n_clusters`` of its run.
    groups: DataFrame
    group_blocks: Blocks
    # One row per patch: its ``weight``, centroid as ``AXES``, ``variance``, and its cluster's
    # ``members``, ``CENTRE_COLUMNS`` and ``scatter``, the mean squared distance from that centre.
    patches: DataFrame
    patch_blocks: Blocks


def compute_cluster_shapes(
    labelled: DataFrame, single_points: bool = False
) -> ClusterShapes:
    """Compute cluster and patch statistics; ``single_points`` gives one patch per distinct point.

    Otherwise the number of patches depends on a cluster's shape but very little on its size.
    """
    cluster_stats = Lookup.of(_compute_cluster_stats(labelled, single_points))
    patches = materialize(_aggregate_patches(labelled, cluster_stats))
    is_coarse = col("hidden") > MAX_HIDDEN_SHARE * col("spread")
    while True:
        groups, counts = materialize_with_metrics(
            _aggregate_groups(patches),
            coarse=count_if(is_coarse),
            runs=count_if(col("cluster") == col("first_cluster")),
            groups=F.max("run_groups"),
            patches=F.max("run_patches"),
        )
        if not counts["coarse"]:
            return ClusterShapes(
                groups.withColumnsRenamed(dict(zip(CENTRE_COLUMNS, AXES))),
                Blocks(counts["runs"], counts["groups"] or 0),
                patches.drop("side", "sse", "distance"),
                Blocks(counts["runs"], counts["patches"] or 0),
            )
        to_refine = groups.filter(is_coarse).withColumn("side", ceil(col("side") / 3))
        refine_flags = replace(
            cluster_stats, table=to_refine.select(*GROUP_KEYS, lit(True).alias("again"))
        )
        unchanged = (
            refine_flags.join_to(patches, GROUP_KEYS, "left")
            .filter(isnull("again"))
            .drop("again")
        )
        refined = _aggregate_patches(
            labelled,
            replace(cluster_stats, table=to_refine.select(*_CLUSTER_STATS_COLUMNS)),
        )
        patches = materialize(unchanged.unionByName(refined))


def _squared_distance(left: Sequence[str], right: Sequence[Column]) -> Column:
    deltas = [col(name) - other for name, other in zip(left, right)]
    return sum(delta * delta for delta in deltas)


def _weighted_means() -> list[Column]:
    return [F.sum(col("weight") * col(axis)) / F.sum("weight") for axis in AXES]


def _compute_cluster_stats(labelled: DataFrame, single_points: bool) -> DataFrame:
    members = F.sum("weight")
    means = _weighted_means()
    # Exact sums keep the cell size, and therefore the patches, independent of row order.
    squared_norm = sum(col(axis) * col(axis) for axis in AXES).cast("decimal(19,0)")
    mean_square = F.sum(squared_norm * col("weight")) / members
    variance = mean_square - sum(mean * mean for mean in means)
    cell_size = floor(sqrt(F.abs(variance)) / PATCHES_PER_RADIUS) + 1
    return labelled.groupBy(*GROUP_KEYS).agg(
        members.alias("members"),
        *[mean.alias(name) for mean, name in zip(means, CENTRE_COLUMNS)],
        # Rounding errors grow with the mean square; pad the scatter to avoid underestimating it.
        (variance + _ROUNDING_TOLERANCE * mean_square).alias("scatter"),
        (lit(1) if single_points else cell_size).alias("side"),
    )


def _aggregate_patches(labelled: DataFrame, cluster_stats: Lookup) -> DataFrame:
    weight = col("weight")
    centre_sq_dist = _squared_distance(AXES, [col(name) for name in CENTRE_COLUMNS])
    cell_keys = [floor(col(axis) / col("side")).alias(f"cube_{axis}") for axis in AXES]
    variance = F.abs(col("sse") / weight - centre_sq_dist)
    return (
        cluster_stats.join_to(labelled, GROUP_KEYS)
        .groupBy(*_CLUSTER_STATS_COLUMNS, *cell_keys)
        .agg(
            F.sum(weight).alias("weight"),
            *[mean.alias(axis) for mean, axis in zip(_weighted_means(), AXES)],
            F.sum(weight * centre_sq_dist).alias("sse"),
            F.sum(weight * sqrt(centre_sq_dist)).alias("distance"),
        )
        .select(*_CLUSTER_STATS_COLUMNS, "weight", *AXES, "sse", "distance")
        .withColumn("variance", when(col("side") > 1, variance).otherwise(0.0))
    )


def _aggregate_groups(patches: DataFrame) -> DataFrame:
    members = col("members")
    groups = patches.groupBy(*_CLUSTER_STATS_COLUMNS).agg(
        count("*").alias("patches"),
        F.sum("sse").alias("sse"),
        (F.sum("distance") / members).alias("spread"),
        F.sum(F.pow(col("weight") / members, 2) * sqrt("variance")).alias("hidden"),
    )
    with_run_totals = with_totals(
        groups,
        ["run"],
        n_clusters=count_if(col("cluster") != NOISE),
        first_cluster=F.min("cluster"),
        run_groups=count("*"),
        run_patches=F.sum("patches"),
        run_members=F.sum(members),
        **{f"run_{name}": F.sum(members * col(name)) for name in CENTRE_COLUMNS},
    )
    run_centroid = [col(f"run_{name}") / col("run_members") for name in CENTRE_COLUMNS]
    return with_run_totals.withColumn(
        "between", members * _squared_distance(CENTRE_COLUMNS, run_centroid)
    )
