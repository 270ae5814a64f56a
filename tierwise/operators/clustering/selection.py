"""Compare the runs of all four algorithms and select the model used to build the tiers."""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    lit,
    when,
)

from tierwise.operators.clustering import sweeps
from tierwise.operators.clustering.mean_shift import GRID
from tierwise.operators.clustering.points import AXES, PointSet
from tierwise.operators.clustering.validity import METRICS, score_labellings
from tierwise.operators.totals import top_rows
from tierwise.runtime import materialize, run_concurrently
from tierwise.settings import DEFAULT_MODELS, ModelSettings

# A few runs find hundreds of clusters, which would distort the scale of a plotted curve.
CURVE_MAX_CLUSTERS = 15

_SWEEPS = {
    sweeps.KMEANS: sweeps.kmeans_sweep,
    sweeps.MEAN_SHIFT: sweeps.mean_shift_sweep,
    sweeps.DBSCAN: sweeps.dbscan_sweep,
    sweeps.WARD: sweeps.ward_sweep,
}


class NoEligibleModelError(ValueError):
    """Raised when there are customers but no run produced a usable number of clusters."""


@dataclass(frozen=True)
class ModelComparison:
    """All runs in one table, numbered from 1 in ``run_order``, and their source sweeps."""

    runs: DataFrame
    sweeps: dict[str, sweeps.Sweep]


def compare_models(
    points: PointSet, settings: ModelSettings = DEFAULT_MODELS
) -> ModelComparison:
    """Run the four sweeps concurrently and score them together; inapplicable columns are null."""
    results = run_concurrently(
        points.spark,
        {name: partial(sweep, points, settings) for name, sweep in _SWEEPS.items()},
    )
    run_offsets = list(
        accumulate((sweep.setting_count for sweep in results.values()), initial=1)
    )

    def union_runs(dfs: list[DataFrame]) -> DataFrame:
        renumbered = [
            df.withColumn("run", col("run") + offset)
            for df, offset in zip(dfs, run_offsets)
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), renumbered
        )

    labelled = union_runs(
        [s.labelled.select("run", "cluster", *AXES, "weight") for s in results.values()]
    )
    scores = score_labellings(labelled, points.unit, settings.exact_silhouette)
    scored = union_runs([sweep.described for sweep in results.values()]).join(
        scores, "run"
    )
    scored = scored.withColumns(
        {
            "run_order": col("run"),
            "sse": when(col("algorithm") == sweeps.KMEANS, col("sse")),
            "noise_points": when(
                col("algorithm") == sweeps.DBSCAN, col("noise_points")
            ),
        }
    )
    is_approximate = coalesce("approximate", col("seeding") == GRID, lit(False))
    run_columns = ("run_order", "algorithm", "parameter", "k", "sse", "n_clusters")
    runs = scored.select(
        *run_columns, *METRICS, "noise_points", is_approximate.alias("approximate")
    )
    return ModelComparison(materialize(runs), results)


def select_best_run(
    runs: DataFrame, settings: ModelSettings = DEFAULT_MODELS
) -> Row | None:
    """Return the eligible run with the highest reported silhouette, breaking ties by run order.

    Returns ``None`` if there are no runs at all, which means that there are no customers.
    """
    has_valid_count = col("n_clusters").between(
        settings.min_clusters, settings.max_clusters
    )
    eligible = runs.filter(has_valid_count & col("silhouette").isNotNull())
    best_run = eligible.orderBy(desc("silhouette"), "run_order").first()
    if best_run is None and not runs.isEmpty():
        raise NoEligibleModelError(
            f"no run found {settings.min_clusters} to {settings.max_clusters} clusters; "
            "the customers are too few or too alike to be put in tiers"
        )
    return best_run


def select_labelling_model(best_run: Row) -> str:
    """Select the labelling algorithm: Ward if it scored best, else K-Means with the best run's k."""
    return sweeps.WARD if best_run.algorithm == sweeps.WARD else sweeps.KMEANS


def best_per_algorithm(runs: DataFrame) -> DataFrame:
    """Return each algorithm's run with the highest silhouette, regardless of cluster count."""
    scored = runs.filter(col("silhouette").isNotNull())
    best = top_rows(scored, [desc("silhouette"), "run_order"], 1, ["algorithm"])
    return best.select("algorithm", "run_order", "parameter", "n_clusters", *METRICS)


def validity_curves(
    runs: DataFrame, max_clusters: int = CURVE_MAX_CLUSTERS
) -> DataFrame:
    """Return the K-Means ``elbow`` curve and the ``silhouette`` of all runs by cluster count."""
    on_elbow = col("algorithm") == sweeps.KMEANS
    on_silhouette = col("silhouette").isNotNull() & (col("n_clusters") <= max_clusters)
    curves = array(when(on_elbow, "elbow"), when(on_silhouette, "silhouette"))
    return runs.withColumn("curve", explode(array_compact(curves))).select(
        *("curve", "run_order", "algorithm", "parameter", "n_clusters"),
        when(col("curve") == "elbow", col("sse")).alias("sse"),
        "silhouette",
    )
