"""End-to-end pipeline from raw sales lines to clean tables, reports and customer tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierwise.operators.clustering.points import PointSet
from tierwise.operators.distributions import raw_profile
from tierwise.operators.ratings import rate_rfm
from tierwise.plans.ingest import ingest_workbooks
from tierwise.plans.master_tables import export_master_tables
from tierwise.plans.reports import write_profile_report, write_trading_report
from tierwise.plans.segmentation import Segmentation, segment_customers
from tierwise.plans.statistics import write_statistics
from tierwise.runtime import materialize, run_concurrently
from tierwise.schema import LEDGER_ORDER, LINE_COLUMNS, WORKBOOK_ORDER
from tierwise.settings import DEFAULT_MODELS, DEFAULT_RULES, ModelSettings, TradeRules
from tierwise.sources.outputs import OutputFolder


def run_from_workbooks(
    uploads: DataFrame | str,
    output: OutputFolder,
    rules: TradeRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Run the pipeline on a folder or DataFrame of workbooks and return the stored segments."""
    lines = ingest_workbooks(uploads, output)
    return run_from_lines(lines, output, WORKBOOK_ORDER, rules, settings)


def run_from_lines(
    lines: DataFrame,
    output: OutputFolder,
    order: Sequence[str] = LEDGER_ORDER,
    rules: TradeRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Run the pipeline on a DataFrame of raw lines and return the stored segments.

    The lines are cleaned once. Downstream stages read the stored result and run concurrently.
    """
    tables = export_master_tables(lines, output, order, rules)
    clean, rfm = tables.clean, tables.rfm

    def run_segmentation() -> Segmentation:
        return segment_customers(
            PointSet.of_ratings(rate_rfm(rfm, rules)), output, settings
        )

    results = run_concurrently(
        output.spark,
        {
            "models": run_segmentation,
            "raw": lambda: materialize(raw_profile(lines, LINE_COLUMNS)),
            "profile": lambda: write_profile_report(
                clean.purchases, rfm.table, output, rules
            ),
            "trading": lambda: write_trading_report(clean.lines, output),
        },
    )
    segmentation = results["models"]
    reports = {
        "raw_profile": results["raw"],
        "cleaning_report": clean.report,
        "rfm_run_summary": rfm.summary(),
        **results["profile"],
        **results["trading"],
        "model_selection": segmentation.selection,
        "model_iterations": segmentation.runs,
        "segment_profile": segmentation.profile,
    }
    write_statistics(reports, output)
    return segmentation.segments
