"""Evaluate customer clusterings with silhouette, Calinski-Harabasz and Davies-Bouldin scores.

The input has one row per ``run`` and weighted point, with its ``cluster``. Distances are
Euclidean, and the scores treat noise as one additional group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log1p,
    nvl,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tierwise.functions.money import total
from tierwise.functions.rounding import round_to_double
from tierwise.operators.clustering.geometry import (
    TIE_TOLERANCE,
    row_chunks,
    squared_distances,
)
from tierwise.operators.clustering.points import AXES, NOISE, to_matrix
from tierwise.operators.clustering.shapes import (
    GROUP_KEYS,
    ClusterShapes,
    compute_cluster_shapes,
)
from tierwise.operators.clustering.silhouette import mean_silhouettes

METRICS = ("silhouette", "calinski_harabasz", "davies_bouldin")


def score_labellings(
    labelled: DataFrame, unit: Fraction, exact: bool = True
) -> DataFrame:
    """Return ``members``, ``noise_points``, ``n_clusters``, ``sse`` and the ``METRICS`` per run.

    The metrics are null for runs with fewer than two clusters. With ``exact``, the silhouette uses
    all pairwise distances, which is quadratic in the number of points. Otherwise it is estimated
    from patches of points, typically to within 0.001. All other values are always exact.
    """
    shapes = compute_cluster_shapes(labelled, single_points=exact)
    members = col("members")
    groups = col("groups")
    is_scorable = col("n_clusters") >= 2
    run_stats = shapes.groups.groupBy("run", "n_clusters").agg(
        F.sum(members).alias("members"),
        total(when(col("cluster") == NOISE, members)).alias("noise_points"),
        count("*").alias("groups"),
        F.sum("sse").alias("within"),
        F.sum("between").alias("between"),
    )
    patches = shapes.patches.join(
        run_stats.filter(is_scorable).select("run"), "run", "left_semi"
    )
    silhouettes = mean_silhouettes(patches, shapes.patch_blocks)
    davies_bouldin = (
        _find_most_similar_groups(shapes)
        .groupBy("run")
        .agg(avg("worst_ratio").alias("blur"))
    )
    variance_ratio = try_divide(
        col("between") * (members - groups), col("within") * (groups - 1)
    )
    return (
        run_stats.join(silhouettes, "run", "left")
        .join(davies_bouldin, "run", "left")
        .select(
            "run",
            "members",
            "noise_points",
            "n_clusters",
            round_to_double(col("within") * float(unit**2), 1).alias("sse"),
            round_to_double(col("silhouette"), 4).alias("silhouette"),
            when(is_scorable, round_to_double(nvl(variance_ratio, lit(1.0)), 1)).alias(
                "calinski_harabasz"
            ),
            when(is_scorable, round_to_double(col("blur"), 4)).alias("davies_bouldin"),
        )
    )


def group_separation(labelled: DataFrame, unit: Fraction) -> DataFrame:
    """Return each group's centroid and spread in rating points, and its most similar group."""
    shapes = compute_cluster_shapes(labelled)
    scale = float(unit)
    return shapes.groups.join(
        _find_most_similar_groups(shapes), list(GROUP_KEYS), "left"
    ).select(
        *GROUP_KEYS,
        "members",
        *[(col(axis) * scale).alias(axis) for axis in AXES],
        (col("sse") * scale**2).alias("sse"),
        (col("spread") * scale).alias("spread"),
        "rival_group",
        "worst_ratio",
    )


def _find_most_similar_groups(shapes: ClusterShapes) -> DataFrame:
    """For each group, find the one with the highest ratio of summed spread to centroid distance."""
    groups = shapes.groups.select(*GROUP_KEYS, *AXES, "spread")
    key = xxhash64("cluster")
    schema = f"{groups.select(*GROUP_KEYS).schema.toDDL()}, rival_group int, worst_ratio double"
    # Treat ratios that differ only by floating-point error as ties, broken by lowest group id.
    sort_key = struct(-F.round(log1p("worst_ratio"), 11), "rival_group")
    return (
        shapes.group_blocks.compare(groups, key, _most_similar_in_blocks, schema)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.min(sort_key)["rival_group"].alias("rival_group"),
            F.max("worst_ratio").alias("worst_ratio"),
        )
    )


def _most_similar_in_blocks(ours: pa.Table, theirs: pa.Table | None) -> pa.Table:
    if theirs is None:
        return _most_similar_among(ours, ours)
    return pa.concat_tables(
        [_most_similar_among(ours, theirs), _most_similar_among(theirs, ours)]
    )


def _most_similar_among(groups: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("cluster")
    group_ids = groups["cluster"].to_numpy()
    candidate_ids = candidates["cluster"].to_numpy()
    centroids = to_matrix(groups, AXES)
    candidate_centroids = to_matrix(candidates, AXES)
    most_similar = np.empty_like(group_ids)
    max_ratios = np.empty(len(group_ids))
    for rows in row_chunks(len(group_ids), len(candidate_ids)):
        spreads = np.add.outer(
            groups["spread"].to_numpy()[rows], candidates["spread"].to_numpy()
        )
        distances = np.sqrt(squared_distances(centroids[rows], candidate_centroids))
        ratios = np.divide(
            spreads, distances, out=np.zeros_like(spreads), where=distances > 0
        )
        ratios[np.equal.outer(group_ids[rows], candidate_ids)] = -1
        max_ratios[rows] = ratios.max(axis=1)
        most_similar[rows] = candidate_ids[
            (ratios >= max_ratios[rows, None] * (1 - TIE_TOLERANCE)).argmax(axis=1)
        ]
    result = groups.select(GROUP_KEYS).append_column(
        "rival_group", pa.array(most_similar)
    )
    return result.append_column("worst_ratio", pa.array(max_ratios)).filter(
        max_ratios >= 0
    )
