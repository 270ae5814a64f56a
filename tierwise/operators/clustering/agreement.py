"""Compare the customer tiers assigned by K-Means and Ward clustering."""

from pyspark.sql import DataFrame

from tierwise.operators.clustering.kmeans import fit_kmeans
from tierwise.operators.clustering.points import PointSet, with_nearest_centre
from tierwise.operators.clustering.ward import build_hierarchy
from tierwise.operators.tiers import (
    PROFILE_INPUTS,
    assign_customer_tiers,
    group_profile,
)
from tierwise.runtime import materialize
from tierwise.settings import DEFAULT_MODELS, ModelSettings


def tier_agreement(
    points: PointSet, k: int, settings: ModelSettings = DEFAULT_MODELS
) -> DataFrame:
    """Profile customers grouped by ``kmeans_segment`` and ``ward_segment``.

    Rows where the tiers differ show the customer count and revenue whose tier depends on the
    choice of algorithm.
    """
    (centroids,) = fit_kmeans(points, [k], settings)
    ward_labels = (
        build_hierarchy(points, k).labels([k]).withColumnRenamed("cluster", "ward")
    )
    labels = with_nearest_centre(ward_labels, centroids, points.unit)
    customers = materialize(
        labels.select(labels.cluster.alias("kmeans"), "ward", *PROFILE_INPUTS)
    )
    for model in ("kmeans", "ward"):
        tiered = assign_customer_tiers(customers, model).drop("group_mean_score")
        customers = tiered.withColumnRenamed("segment", f"{model}_segment")
    return group_profile(customers, ["kmeans_segment", "ward_segment"])
