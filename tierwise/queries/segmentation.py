"""Compare clustering algorithms, select a model and assign customers to tiers."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.money import cast_amounts_to_double
from tierwise.operators.clustering import selection
from tierwise.plans import full_run, segmentation, statistics
from tierwise.queries import inputs
from tierwise.sources.outputs import OutputFolder


def full_segmentation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from uploaded workbooks to tables, reports and customer tiers."""
    output = OutputFolder.at(spark, output_dir)
    return cast_amounts_to_double(
        full_run.run_from_workbooks(inputs.uploads(spark, data_dir), output)
    )


def stats_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the ledger and return its statistics document by section."""
    output = OutputFolder.at(spark, output_dir)
    full_run.run_from_lines(inputs.read_ledger(spark, data_dir), output)
    return statistics.read_statistics(output)


def model_iterations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 55 scored runs of the four clustering algorithms."""
    output = OutputFolder.at(spark, output_dir)
    return segmentation.write_model_runs(
        inputs.load_points(spark, data_dir), output
    ).runs


def best_per_algorithm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each algorithm's best run by silhouette score."""
    return selection.best_per_algorithm(model_iterations(spark, data_dir, output_dir))


def validity_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the K-Means elbow curve and each algorithm's silhouette score by cluster count."""
    return selection.validity_curves(model_iterations(spark, data_dir, output_dir))


def select_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best run for tier assignment and report its stability on holdout customers."""
    points = inputs.load_points(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    best_run = selection.select_best_run(
        segmentation.write_model_runs(points, output).runs
    )
    return segmentation.write_selection(points, best_run, output)


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all models and write the customer tiers assigned by the best one."""
    points = inputs.load_points(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    return cast_amounts_to_double(
        segmentation.segment_customers(points, output).segments
    )


def kmeans_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the master tables and write the customer tiers assigned by the best K-Means fit."""
    output = OutputFolder.at(spark, output_dir)
    return segmentation.kmeans_tiers(inputs.read_ledger(spark, data_dir), output)
