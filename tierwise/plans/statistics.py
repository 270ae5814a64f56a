"""Combine all statistics and model results of a run into one JSON document."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, parse_json, to_json

from tierwise.runtime import run_concurrently
from tierwise.sources import files
from tierwise.sources.outputs import OutputFolder

STATISTICS_FILENAME = "statistics.json"

# Reports included in the document. Row counts are bounded by the number of months or model runs.
_REPORTS = (
    "raw_profile",
    "cleaning_report",
    "rfm_run_summary",
    "numeric_summary_transactions",
    "numeric_summary_rfm",
    "categorical_profile",
    "monthly_revenue",
    "top_values",
    "home_market_share",
    "rfm_correlation",
    "weekday_profile",
    "hourly_profile",
    "cancellation_summary",
    "top_products",
    "description_consistency",
    "description_variants",
    "model_selection",
    "model_iterations",
    "segment_profile",
)

Records = list[dict[str, Any]]


def write_statistics(reports: Mapping[str, DataFrame], output: OutputFolder) -> None:
    """Collect the reports and write them as JSON. Undefined values are null, never NaN."""
    rows = run_concurrently(
        output.spark, {name: reports[name].collect for name in _REPORTS}
    )
    document = _build_sections(
        {name: [row.asDict() for row in rows[name]] for name in rows}
    )
    text = json.dumps(
        document, indent=2, ensure_ascii=False, allow_nan=False, default=str
    )
    files.write_text(output.spark, output.path(STATISTICS_FILENAME), text)


def read_statistics(output: OutputFolder) -> DataFrame:
    """Read the statistics as one row per ``section``, with its JSON text and value if numeric."""
    document_df = output.spark.read.text(
        output.path(STATISTICS_FILENAME), wholetext=True
    )
    sections = parse_json("value").cast("map<string, variant>")
    return (
        document_df.select(explode(sections).alias("section", "content"))
        .select(
            "section", coalesce(to_json("content"), lit("null")).alias("json_value")
        )
        .withColumn("number", col("json_value").try_cast("double"))
    )


def _build_sections(reports: Mapping[str, Records]) -> dict[str, Any]:
    def get_first_record(name: str) -> dict[str, Any] | None:
        return next(iter(reports[name]), None)

    def index_by_key(name: str, key: str, *exclude: str) -> dict[str, Any]:
        return {
            row[key]: {
                column: row[column] for column in row if column not in (key, *exclude)
            }
            for row in reports[name]
        }

    raw_profile = get_first_record("raw_profile")
    rfm_summary = get_first_record("rfm_run_summary")
    countries = [row for row in reports["top_values"] if row["attribute"] == "country"]
    inactive_days = [
        row["day"] for row in reports["weekday_profile"] if not row["transactions"]
    ]
    return {
        "raw_rows": raw_profile["raw_rows"],
        "raw_cols": raw_profile["raw_cols"],
        "raw_numeric_describe": index_by_key(
            "raw_profile", "attribute", "raw_rows", "raw_cols"
        ),
        "cleaning_report": get_first_record("cleaning_report"),
        "snapshot_date": rfm_summary["snapshot_date"],
        "n_customers": rfm_summary["n_customers"],
        "dropped_net_nonpositive_customers": rfm_summary[
            "dropped_net_nonpositive_customers"
        ],
        "numeric_summary_transactions": index_by_key(
            "numeric_summary_transactions", "attribute"
        ),
        "numeric_summary_rfm": index_by_key("numeric_summary_rfm", "attribute"),
        "categorical_profile": reports["categorical_profile"],
        "monthly_revenue": {
            row["month"]: row["revenue"] for row in reports["monthly_revenue"]
        },
        "top_countries": {row["value"]: row["line_items"] for row in countries},
        "uk_share_pct": get_first_record("home_market_share")["uk_share_pct"],
        "rfm_correlation": index_by_key("rfm_correlation", "attribute"),
        "temporal_day_of_week": index_by_key("weekday_profile", "day"),
        "temporal_hour_of_day": index_by_key("hourly_profile", "hour"),
        "temporal_days_absent": inactive_days,
        "cancellation_summary": get_first_record("cancellation_summary"),
        "top_stock_codes": reports["top_products"],
        "description_consistency": get_first_record("description_consistency"),
        "description_variants": reports["description_variants"],
        "model_selection": get_first_record("model_selection"),
        "model_iterations": reports["model_iterations"],
        "segment_profile": index_by_key("segment_profile", "segment"),
    }
