"""Validate a clustering on a holdout set of customers."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tierwise.operators.clustering.kmeans import fit_kmeans
from tierwise.operators.clustering.points import PointSet, with_nearest_centre
from tierwise.operators.clustering.validity import score_labellings
from tierwise.operators.totals import with_global_row_number
from tierwise.settings import DEFAULT_MODELS, ModelSettings


@dataclass(frozen=True)
class HoldoutResult:
    """Labels from a K-Means model fitted on the training set, and its holdout silhouette score."""

    # All customers, with ``is_holdout``, ``cluster`` and ``centre``.
    customers: DataFrame
    silhouette: float | None


def split_holdout(
    customers: DataFrame, size: int, settings: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Set ``is_holdout`` for exactly the holdout share of the ``size`` customers, rounded up.

    Customers are ordered by a seeded hash of their id, so the split is independent of partitioning.
    """
    id_hash = xxhash64(lit(settings.seed), "customer_id")
    holdout_size = math.ceil(Fraction(str(settings.holdout_share)) * size)
    hashed = customers.select(id_hash.alias("lot"), "customer_id")
    cutoff = (
        with_global_row_number(hashed, hashed.columns, "turn")
        .filter(col("turn") == holdout_size)
        .first()
    )
    if cutoff is None:
        return customers.withColumn("is_holdout", lit(False))
    is_included_tie = (id_hash == cutoff.lot) & (
        col("customer_id") <= cutoff.customer_id
    )
    return customers.withColumn("is_holdout", (id_hash < cutoff.lot) | is_included_tie)


def evaluate_holdout(
    points: PointSet, k: int, settings: ModelSettings = DEFAULT_MODELS
) -> HoldoutResult:
    """Fit ``k`` clusters on the training set and compute the silhouette on the holdout set only."""
    split = split_holdout(points.customers, points.size, settings)
    training = PointSet.of(split.filter(~col("is_holdout")), points.extent, points.unit)
    (centres,) = fit_kmeans(training, [k], settings)
    labelled = with_nearest_centre(split, centres, points.unit)
    holdout = labelled.filter(col("is_holdout") & col("cluster").isNotNull())
    holdout = holdout.withColumns({"run": lit(0), "weight": lit(1)})
    scores = score_labellings(holdout, points.unit, settings.exact_silhouette)
    score = scores.select("silhouette").first()
    return HoldoutResult(labelled, score.silhouette if score else None)
