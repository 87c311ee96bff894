"""Batch job entry points that run on a directory of shop tables.

Each job writes to ``output_dir`` (a new shared directory by default) and returns a DataFrame based
on the output read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import union_all
from liftframe.operators.inference.decision import COUNT_COLUMNS, analyze_experiments
from liftframe.operators.model import assignment
from liftframe.operators.quality.checks import row_counts
from liftframe.plans import exports, raw_files, readout, review, warehouse
from liftframe.shop import Shop
from liftframe.sources.schemas import LANDING_LINES
from liftframe.sources.workspace import new_output_dir

PUBLISHED_SUMMARIES = (
    "experiment_summary",
    "funnel_summary",
    "segment_results",
    "daily_experiment_results",
)

# Maps each summary's segment, unit count and conversion count columns to common names.
_SUMMARY_COLUMN_ALIASES = {
    **dict.fromkeys(("device", "acquisition_channel", "experiment_date"), "segment"),
    **dict.fromkeys(("sessions", "assigned_users"), "users"),
    "purchases": "purchasers",
}


def experiment_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
    strict: bool = False,
) -> DataFrame:
    """Run checks, models, exports and reports, and return a recommendation per experiment."""
    target_dir = output_dir or new_output_dir(spark, "readout")
    tables = Shop(spark, data_dir, strict=strict).base_tables
    return readout.run_readout(tables, target_dir, design, strict)


def raw_files_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Load raw CSV lines and run a conversion test per experiment."""
    lines = Shop(spark, data_dir).read(LANDING_LINES)
    return raw_files.run_raw_readout(
        lines, output_dir or new_output_dir(spark, "raw"), design
    )


def launch_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Check each experiment's sample ratio, exposures, conversion and guardrails, without bots."""
    target_dir = output_dir or new_output_dir(spark, "review")
    verdicts_df = review.review_launches(Shop(spark, data_dir), target_dir, design)
    return verdicts_df.drop("failed_checks", "document")


def load_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into typed tables and a quarantine table; return each line's status."""
    lines = Shop(spark, data_dir).read(LANDING_LINES)
    target_dir = output_dir or new_output_dir(spark, "raw")
    return raw_files.build_load_audit(raw_files.load_feeds(lines, target_dir))


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base tables and six models, register them as views, and return their row counts."""
    target_dir = output_dir or new_output_dir(spark, "warehouse")
    return row_counts(
        warehouse.build_warehouse(Shop(spark, data_dir).base_tables, target_dir)
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count key, variant and arm violations. In strict mode, raise if there are any."""
    target_dir = output_dir or new_output_dir(spark, "quality")
    return readout.run_quality_gate(
        Shop(spark, data_dir, strict=True).base_tables, target_dir, strict
    )


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_id: str = "next_checkout_test",
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Hash every user into an arm of a new experiment and write the assignments."""
    users = Shop(spark, data_dir).users
    assignments = assignment.assign_variants(users, experiment_id, design)
    return warehouse.write_assignments(
        assignments, users, output_dir or new_output_dir(spark, "split")
    )


def export_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base tables as CSV and profile each exported column."""
    target_dir = output_dir or new_output_dir(spark, "tables")
    exported_tables = exports.export_tables(
        Shop(spark, data_dir).base_tables, target_dir
    )
    return union_all(
        exports.profile_columns(df, name) for name, df in exported_tables.items()
    )


def export_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = PUBLISHED_SUMMARIES,
) -> DataFrame:
    """Write the summaries as CSV and return the unit and purchaser counts of each exported row."""
    _, summaries = warehouse.build_summaries(Shop(spark, data_dir).units_with_revenue)
    target_dir = output_dir or new_output_dir(spark, "summaries")
    exported_summaries = exports.export_summaries(
        {name: summaries[name] for name in names}, target_dir
    )
    return union_all(
        _select_summary_rows(name, df) for name, df in exported_summaries.items()
    )


def export_decision_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Write each experiment's decision as a nested JSON document."""
    shop = Shop(spark, data_dir)
    decisions = analyze_experiments(shop.units, shop.experiments, design)
    exported_df = exports.export_decisions(
        decisions, output_dir or new_output_dir(spark, "decisions")
    )
    srm = F.col("sample_ratio_mismatch")
    return exported_df.select(
        "experiment_id",
        "document",
        *COUNT_COLUMNS,
        *alias_columns(srm_chi_square=srm["chi_square"], srm_passed=srm["passed"]),
    )


def report_payload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Write each experiment's decision and summaries as a JSON dashboard payload."""
    shop = Shop(spark, data_dir)
    totals, summaries = warehouse.build_summaries(shop.units_with_revenue)
    decisions = analyze_experiments(totals, shop.experiments, design)
    target_dir = output_dir or new_output_dir(spark, "reports")
    return exports.export_reports(decisions, summaries, target_dir).select(
        "result.experiment_id",
        *alias_columns(
            payload="document",
            summary_rows=F.size("summary").cast("long"),
            funnel_rows=F.size("funnel").cast("long"),
            device_rows=F.size("devices").cast("long"),
            channel_rows=F.size("channels").cast("long"),
            daily_rows=F.size("daily").cast("long"),
        ),
    )


def _select_summary_rows(name: str, summary: DataFrame) -> DataFrame:
    renamed_df = summary.withColumnsRenamed(_SUMMARY_COLUMN_ALIASES)
    segment = F.col("segment") if "segment" in renamed_df.columns else F.lit(None)
    return renamed_df.select(
        *alias_columns(
            summary=F.lit(name),
            experiment_id="experiment_id",
            segment=segment.cast("string"),
        ),
        "variant",
        "users",
        "purchasers",
    )
