from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests import point_clouds as clouds
from tests.comparing import index_by_key, get_single_record
from tierwise.operators.clustering.validity import group_separation, score_labellings
from tierwise.operators.tasks import Groups


def labelled(spark, labellings):
    coords, labels = (np.concatenate(arrays) for arrays in zip(*labellings.values()))
    runs = [run for run, (run_coords, _) in labellings.items() for _ in run_coords]
    weights = np.ones(len(coords), dtype=np.int64)
    return clouds.to_dataframe(
        spark, coords, run=runs, cluster=labels.astype(np.int32), weight=weights
    )


def test_scores_match_hand_computed_values(spark):
    coords = [[0, 0, 0], [100, 0, 0], [400, 0, 0], [600, 0, 0]]
    scores = get_single_record(
        score_labellings(
            labelled(spark, {"a": (coords, [0, 0, 1, 1])}), clouds.UNIT * 2
        )
    )
    assert scores == {
        "run": "a",
        "members": 4,
        "noise_points": 0,
        "n_clusters": 2,
        "sse": 2.5,
        "silhouette": 0.6537,
        "calinski_harabasz": 16.2,
        "davies_bouldin": 0.3333,
    }


def test_exact_scores_match_brute_force(spark, layout):
    rng = np.random.default_rng(0)
    coords = clouds.one_hot_point()
    repeated_pair = np.array([[0, 0, 0], [9, 9, 9]] * 3)
    labellings = {
        "halves": (coords, coords[:, 0] // 501),
        "noisy": (coords, rng.integers(-1, 3, len(coords))),
        "many": (coords, rng.integers(0, 150, len(coords))),
        "one large": (coords, np.maximum(np.arange(len(coords)) - 295, 0)),
        "tied": (clouds.lattice(), clouds.lattice()[:, 1] // 100),
        "no scatter": (repeated_pair, np.array([0, 1] * 3)),
        "same centroid": (repeated_pair, np.array([0, 0, 1, 1, 1, 1])),
        "all equal": (repeated_pair * 0, np.array([0, 1] * 3)),
    }
    scores = index_by_key(
        score_labellings(labelled(spark, labellings), clouds.UNIT), "run"
    )
    for run, labelling in labellings.items():
        assert scores[run]["silhouette"] == round(brute_force.silhouette(*labelling), 4)
        assert scores[run]["calinski_harabasz"] == round(
            brute_force.calinski_harabasz(*labelling), 1
        )
        assert scores[run]["davies_bouldin"] == round(
            brute_force.davies_bouldin(*labelling), 4
        )


def test_metrics_are_null_for_single_cluster_with_noise(spark):
    coords = [[0, 0, 0], [1, 0, 0], [500, 0, 0]]
    scores = get_single_record(
        score_labellings(labelled(spark, {0: (coords, [4, 4, -1])}), clouds.UNIT)
    )
    assert (scores["n_clusters"], scores["noise_points"]) == (1, 1)
    assert {
        scores[m] for m in ("silhouette", "calinski_harabasz", "davies_bouldin")
    } == {None}


def test_approximate_silhouette_is_accurate_for_imbalanced_clusters(spark):
    rng, size = np.random.default_rng(0), 6000
    coords = clouds.rating_like(size)
    parity = np.arange(size) % 2
    diagonal = np.repeat(np.arange(size)[:, None] // 6, 3, axis=1)
    dense_clusters = 500 + rng.integers(0, 8, (size, 3)) + 10 * parity[:, None]
    dense_clusters[:60] = rng.integers(0, 1000, (60, 3))
    labellings = {
        "slabs": (coords, coords[:, 2] // 251),
        "random": (coords, rng.integers(0, 3, size)),
        "singletons": (coords, np.maximum(np.arange(size) - size + 30, 0)),
        "diagonal": (diagonal, diagonal[:, 0] // 400),
        "stripes": (diagonal, diagonal[:, 0] // 100 % 2),
        "tight cores, far outliers": (dense_clusters, parity),
        "hot point": (
            clouds.one_hot_point(size),
            clouds.one_hot_point(size)[:, 0] // 300,
        ),
    }
    scores = index_by_key(
        score_labellings(labelled(spark, labellings), clouds.UNIT, exact=False), "run"
    )
    errors = {
        run: scores[run]["silhouette"] - brute_force.silhouette(*labelling)
        for run, labelling in labellings.items()
    }
    assert errors == pytest.approx(dict.fromkeys(labellings, 0), abs=0.002)


def test_approximate_silhouette_is_accurate_for_small_clusters(spark):
    rng, labellings = np.random.default_rng(0), {}
    for make_coords, size, n_clusters in product(
        clouds.SHAPES, (5, 12, 40, 150, 600), (2, 5)
    ):
        coords = make_coords(size)
        labels = (
            np.argsort(np.argsort(coords[:, 0], kind="stable")) * n_clusters // size
        )
        labellings[f"{make_coords.__name__} {size} {n_clusters}"] = coords, labels
        labellings[f"{make_coords.__name__} {size} {n_clusters} mixed"] = (
            coords,
            rng.permutation(labels),
        )
    scores = index_by_key(
        score_labellings(labelled(spark, labellings), clouds.UNIT, exact=False), "run"
    )
    expected = {
        run: brute_force.silhouette(*labelling) for run, labelling in labellings.items()
    }
    assert {run: scores[run]["silhouette"] for run in scores} == pytest.approx(
        expected, abs=0.002
    )


def test_pruning_large_clusters_preserves_exact_silhouette(spark):
    coords = clouds.rating_like(7000)
    labels = np.where(
        np.arange(7000) < 90, 9 + np.arange(7000) // 3, coords[:, 2] // 201
    )
    scores = get_single_record(
        score_labellings(labelled(spark, {0: (coords, labels)}), clouds.UNIT)
    )
    assert scores["silhouette"] == round(brute_force.silhouette(coords, labels), 4)


def test_group_separation_breaks_ties_by_lowest_cluster_id(spark, layout):
    coords = [[x, 0, 0] for x in (0, 20, 100, 120, 200, 220)]
    labelled_df = labelled(
        spark, {"row": (coords, [9, 9, 5, 5, 2, 2]), "lone": (coords, [0] * 6)}
    )
    separation = index_by_key(group_separation(labelled_df, clouds.UNIT), "cluster")
    assert (separation[5]["rival_group"], separation[5]["worst_ratio"]) == (
        2,
        pytest.approx(0.2),
    )
    assert (separation[0]["rival_group"], separation[0]["worst_ratio"]) == (None, None)


def test_shuffle_size_does_not_grow_with_block_count(spark, monkeypatch):
    shuffle_row_counts = []
    original_apply = Groups.apply

    def spy_apply(partitioner, df, *args):
        shuffle_row_counts.append(df.count())
        return original_apply(partitioner, df, *args)

    monkeypatch.setattr(Groups, "apply", spy_apply)
    monkeypatch.setattr("tierwise.operators.clustering.blocks.BLOCK_ROWS", 15)
    coords = clouds.rating_like(300)
    labels = coords[:, 2] // 251
    scores = get_single_record(
        score_labellings(labelled(spark, {0: (coords, labels)}), clouds.UNIT)
    )
    assert scores["silhouette"] == round(brute_force.silhouette(coords, labels), 4)
    assert max(shuffle_row_counts) <= len(coords)
