"""Tests for the schemas, invariants and outputs of the queries that compare all 55 model runs."""

import json
from pathlib import Path

import numpy as np
import pytest
from tests.comparing import index_by_key, to_records
from tierwise.operators.clustering import selection
from tierwise.operators.clustering.validity import METRICS
from tierwise.operators.ratings import RATED_COLUMNS
from tierwise.queries import segmentation
from tierwise.queries.customers_sql import CUSTOMER_RATINGS

RUN_COLUMNS = [
    "run_order",
    "algorithm",
    "parameter",
    "k",
    "sse",
    "n_clusters",
    *METRICS,
]


@pytest.fixture(scope="module")
def runs(spark, small_data):
    """Yield the ordered runs, caching the comparison for later queries on the same customers."""
    original_compare_models = selection.compare_models
    cache = {}

    def cached_compare_models(points, settings):
        if points.size not in cache:
            cache[points.size] = original_compare_models(points, settings)
        return cache[points.size]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(selection, "compare_models", cached_compare_models)
        yield to_records(
            segmentation.model_iterations(spark, small_data).orderBy("run_order")
        )


@pytest.fixture(scope="module")
def winner(runs):
    return max(
        (run for run in runs if 3 <= run["n_clusters"] <= 8),
        key=lambda r: r["silhouette"],
    )


def list_written_reports(output):
    return {path.parent.stem for path in Path(output.root).glob("reports/*/_SUCCESS")}


def assert_valid_tiers(segments_df):
    assert segments_df.columns == [*RATED_COLUMNS, "cluster", "segment", "model"]
    segments_pdf = segments_df.toArrow().to_pandas()
    assert segments_pdf.customer_id.is_unique
    mean_scores = segments_pdf.groupby(["cluster", "segment"]).rfm_score.mean()
    tiers = [
        segment
        for _, segment in mean_scores.sort_values(ascending=False, kind="stable").index
    ]
    assert tiers == ["Gold", *["Silver"] * (segments_pdf.cluster.max() - 1), "Bronze"]
    assert 3 <= len(tiers) <= 8


def test_each_algorithm_populates_only_applicable_columns(runs):
    assert list(runs[0]) == [*RUN_COLUMNS, "noise_points", "approximate"]
    assert [run["run_order"] for run in runs] == list(range(1, 56))
    for run in runs:
        non_null_columns = {
            name for name in ("k", "sse", "noise_points") if run[name] is not None
        }
        columns_by_algorithm = {
            "K-Means": {"k", "sse"},
            "DBSCAN": {"noise_points"},
            "Agglomerative": {"k"},
        }
        assert non_null_columns == columns_by_algorithm.get(run["algorithm"], set())
        assert run["approximate"] == (run["algorithm"] == "Mean Shift")
        assert all(
            (run[metric] is None) == (run["n_clusters"] < 2) for metric in METRICS
        )


def test_best_per_algorithm_selects_highest_silhouette(spark, small_data, output, runs):
    best_runs = index_by_key(
        segmentation.best_per_algorithm(spark, small_data, output.root), "algorithm"
    )
    scored_runs = [run for run in runs if run["silhouette"] is not None]
    assert set(best_runs) == {run["algorithm"] for run in scored_runs}
    for algorithm, best_run in best_runs.items():
        algorithm_runs = (run for run in scored_runs if run["algorithm"] == algorithm)
        assert list(best_run) == [
            "algorithm",
            "run_order",
            "parameter",
            "n_clusters",
            *METRICS,
        ]
        assert (
            best_run.items()
            <= max(algorithm_runs, key=lambda run: run["silhouette"]).items()
        )
    assert list_written_reports(output) == {"model_iterations"}


def test_validity_curves_match_model_runs(spark, small_data, output, runs):
    points = to_records(segmentation.validity_curves(spark, small_data, output.root))
    expected = [("elbow", run_order) for run_order in range(1, 13)]
    expected += [
        ("silhouette", run["run_order"]) for run in runs if 2 <= run["n_clusters"] <= 15
    ]
    assert sorted((point["curve"], point["run_order"]) for point in points) == expected
    for point in points:
        overrides = {} if point.pop("curve") == "elbow" else {"sse": None}
        assert point.items() <= (runs[point["run_order"] - 1] | overrides).items()
    assert list_written_reports(output) == {"model_iterations"}


def test_stats_document_matches_model_runs(spark, small_data, output, runs, winner):
    sections = index_by_key(
        segmentation.stats_document(spark, small_data, output.root), "section"
    )
    document = {
        name: json.loads(section["json_value"]) for name, section in sections.items()
    }
    assert document == json.loads(Path(output.path("statistics.json")).read_text())
    assert len(document) == 24
    assert document["model_iterations"] == runs
    assert document["model_selection"]["parameter"] == winner["parameter"]
    assert list_written_reports(output) >= {"best_per_algorithm", "rfm_run_summary"}


def test_full_segmentation_run_produces_tiers_and_reports(spark, small_data, output):
    segments_df = segmentation.full_segmentation_run(spark, small_data, output.root)
    assert_valid_tiers(segments_df)
    assert (
        segments_df.count() == output.read_table("rfm").dropna(subset="recency").count()
    )
    assert len(list_written_reports(output)) >= 12
