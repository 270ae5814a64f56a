import numpy as np
import pytest

from tests import brute_force
from tests import point_clouds as clouds
from tests.comparing import rows
from tierwise.operators.clustering import holdout, selection
from tierwise.runtime import create_small_dataframe
from tierwise.settings import ModelSettings

RUNS = [
    ("K-Means", 1, None),
    ("K-Means", 2, 0.6),
    ("Mean Shift", 4, 0.4),
    ("DBSCAN", 9, 0.5),
    ("DBSCAN", 16, 0.7),
    ("Agglomerative", 3, 0.4),
]


def make_runs_df(spark, runs):
    return create_small_dataframe(
        spark,
        [(run_order, *run, "", 1.0, 1.0, 1.0) for run_order, run in enumerate(runs, 1)],
        "run_order int, algorithm string, n_clusters long, silhouette double, parameter string, "
        "sse double, calinski_harabasz double, davies_bouldin double",
    )


def test_selects_best_eligible_run_breaking_ties_by_run_order(spark):
    best_run = selection.select_best_run(make_runs_df(spark, RUNS))
    assert (best_run.algorithm, selection.select_labelling_model(best_run)) == (
        "Mean Shift",
        "K-Means",
    )
    best_run = selection.select_best_run(make_runs_df(spark, RUNS[::-1]))
    assert selection.select_labelling_model(best_run) == "Agglomerative"


def test_no_eligible_run_raises_unless_input_is_empty(spark):
    assert selection.select_best_run(make_runs_df(spark, [])) is None
    with pytest.raises(selection.NoEligibleModelError, match="3 to 8 clusters"):
        selection.select_best_run(make_runs_df(spark, RUNS[:2]))


def test_best_per_algorithm_ignores_cluster_count_limits(spark):
    best_runs_df = selection.best_per_algorithm(make_runs_df(spark, RUNS))
    assert rows(best_runs_df.select("run_order")) == [(2,), (3,), (5,), (6,)]


def test_silhouette_curve_excludes_runs_with_no_score_or_too_many_clusters(spark):
    curves_df = selection.validity_curves(make_runs_df(spark, RUNS)).select(
        "curve", "run_order", "sse"
    )
    silhouette_rows = [("silhouette", run_order, None) for run_order in (2, 3, 4, 6)]
    assert rows(curves_df) == [("elbow", 1, 1.0), ("elbow", 2, 1.0), *silhouette_rows]


@pytest.mark.parametrize(("size", "held_out"), [(1, 1), (5, 1), (6, 2), (2001, 401)])
def test_holdout_is_one_fifth_regardless_of_partitioning(
    spark, many_partitions, size, held_out
):
    customers_df = clouds.to_dataframe(spark, clouds.blobs(size))
    mask, repartitioned_mask = (
        clouds.collect_column(
            holdout.split_holdout(customers_df.repartition(num_partitions), size),
            "is_holdout",
        )
        for num_partitions in (1, 7)
    )
    assert mask.tolist() == repartitioned_mask.tolist()
    assert mask.sum() == held_out
    assert abs(mask[: size // 2].sum() - held_out / 2) <= max(1, 0.1 * held_out)


def test_holdout_is_scored_with_centres_fitted_on_training_set(spark):
    coords = clouds.blobs()
    evaluation = holdout.evaluate_holdout(clouds.to_point_set(spark, coords), 3)
    is_holdout, labels, centres = (
        clouds.collect_column(evaluation.customers, name)
        for name in ("is_holdout", "cluster", "centre")
    )
    train_means = np.array(
        [coords[~is_holdout & (labels == label)].mean(axis=0) for label in labels]
    )
    assert centres == pytest.approx(train_means * float(clouds.UNIT))
    assert evaluation.silhouette == round(
        brute_force.silhouette(coords[is_holdout], labels[is_holdout]), 4
    )


def test_single_customer_holdout_has_no_cluster_or_score(spark):
    evaluation = holdout.evaluate_holdout(clouds.to_point_set(spark, [[1, 1, 1]]), 4)
    assert rows(evaluation.customers.select("is_holdout", "cluster", "centre")) == [
        (True, None, None)
    ]
    assert evaluation.silhouette is None


def test_approximate_runs_are_flagged_and_ward_can_be_selected(spark):
    settings = ModelSettings(
        kmeans_counts=(2,),
        bandwidths=(9.0,),
        eps_values=(0.01,),
        min_samples_values=(5,),
        ward_counts=(3, 4),
        approximate_ward=True,
    )
    comparison = selection.compare_models(
        clouds.to_point_set(spark, clouds.blobs(900)), settings
    )
    assert rows(
        comparison.runs.select("run_order", "parameter", "n_clusters", "approximate")
    ) == [
        (1, "k=2", 2, False),
        (2, "bandwidth=9.0", 1, True),
        (3, "eps=0.01, min_samples=5", 0, False),
        (4, "k=3", 3, True),
        (5, "k=4", 4, True),
    ]
    best_run = selection.select_best_run(comparison.runs, settings)
    labelled_df = comparison.sweeps[selection.select_labelling_model(best_run)].label(
        best_run.n_clusters
    )
    assert (best_run.run_order, clouds.collect_column(labelled_df).tolist()) == (
        4,
        [0, 1, 2] * 300,
    )
