"""Train and save a tier model, and score new and returning customers without refitting it."""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from tierwise.functions.money import total
from tierwise.operators.clustering.kmeans import fit_kmeans
from tierwise.operators.clustering.points import AXES, PointSet, with_nearest_centre
from tierwise.operators.ratings import (
    RATINGS,
    Ratings,
    rate_on_scale,
    build_rating_scale,
)
from tierwise.operators.rfm import MEASURES
from tierwise.operators.tiers import assign_group_tiers
from tierwise.runtime import create_small_dataframe
from tierwise.settings import DEFAULT_MODELS, ModelSettings
from tierwise.sources.outputs import OutputFolder

_CLUSTERS = "model/clusters"
_SCALE = "model/rating_scale"


def train_and_save_model(
    ratings: Ratings,
    k: int,
    output: OutputFolder,
    settings: ModelSettings = DEFAULT_MODELS,
) -> None:
    """Fit k-means with ``k`` clusters and save the centres, their tiers and the rating scale."""
    points = PointSet.of_ratings(ratings)
    (centres,) = fit_kmeans(points, [k], settings)
    rescaled_centres = enumerate((centres * float(points.unit)).tolist())
    clusters = create_small_dataframe(
        output.spark, rescaled_centres, "cluster int, centre array<double>"
    )
    tiers = assign_group_tiers(points.label_customers(centres), "cluster")
    output.write_table(_CLUSTERS, clusters.join(tiers, "cluster"))
    output.write_table(_SCALE, build_rating_scale(points.customers))


def score_customers(customers: DataFrame, output: OutputFolder) -> DataFrame:
    """Rate customers on the training set's scale and assign each the nearest cluster's tier.

    ``customers`` must have recency, frequency and monetary columns, and should be materialised.
    """
    scale = output.read_table(_SCALE)
    training_size = (
        scale.filter(col("measure") == MEASURES[0]).agg(total("n")).first()[0]
    )
    clusters = sorted(output.read_table(_CLUSTERS).collect())
    rated = rate_on_scale(customers, scale, training_size).withColumns(
        {axis: col(rating) for axis, rating in zip(AXES, RATINGS)}
    )
    segments = lit([cluster.segment for cluster in clusters]).cast("array<string>")
    return (
        with_nearest_centre(
            rated, np.array([cluster.centre for cluster in clusters]), Fraction(1)
        )
        .filter(col("cluster").isNotNull())
        .withColumn("segment", get(segments, "cluster"))
        .select("customer_id", *MEASURES, *RATINGS, "cluster", "centre", "segment")
    )
