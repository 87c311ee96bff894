"""Pipelines that ingest raw CSV feeds. Malformed lines or files fail a run only in strict mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    sum_by_arm,
    union_all,
)
from liftframe.operators.inference.decision import (
    filter_comparable,
    add_conversion_test,
)
from liftframe.operators.quality.checks import (
    evaluate_checks,
    quality_report,
    require_checks_passed,
)
from liftframe.plans.warehouse import write_model
from liftframe.sources.json_files import write_json
from liftframe.sources.landing import (
    LOADED,
    classify_lines,
    rejected_lines,
    parse_loaded_rows,
)
from liftframe.sources.schemas import FEED_SCHEMAS
from liftframe.sources.workspace import write_all

QUARANTINE = "quarantine"

# Maps each feed's label and timestamp columns to the common names used in the load audit.
_AUDIT_COLUMN_ALIASES = {
    **dict.fromkeys(("acquisition_channel", "variant", "event_name"), "label"),
    **dict.fromkeys(
        ("signup_at", "assigned_at", "event_at", "ordered_at"), "happened_at"
    ),
}


def load_feeds(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Write valid lines to four typed tables and rejected lines to ``quarantine``.

    In strict mode, raise without writing anything if a line is rejected or a quality check fails.
    """
    classified_df = classify_lines(lines)
    tables = {feed: parse_loaded_rows(classified_df, feed) for feed in FEED_SCHEMAS}
    rejected_df = rejected_lines(classified_df)
    if strict:
        rejection_counts = rejected_df.groupBy(
            F.concat_ws(" in ", "reason", "feed")
        ).count()
        require_checks_passed(evaluate_checks(rejection_counts.toDF("name", "figure")))
        require_checks_passed(quality_report(tables))
    return write_all({**tables, QUARANTINE: rejected_df}, output_dir)


def build_load_audit(loaded_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the load status of each input line, with the main column values of loaded lines."""
    accepted_dfs = [
        loaded_tables[feed]
        .withColumnsRenamed(_AUDIT_COLUMN_ALIASES)
        .select("*", *alias_columns(feed=F.lit(feed), status=F.lit(LOADED)))
        for feed in FEED_SCHEMAS
    ]
    rejected_df = loaded_tables[QUARANTINE].withColumnRenamed("reason", "status")
    return union_all([*accepted_dfs, rejected_df]).select(
        "line_id", "feed", "status", "user_id", "label", "happened_at", "revenue"
    )


def run_raw_readout(
    lines: DataFrame, output_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Load the feeds, write the model, and export each two-arm experiment's test result as JSON."""
    model = write_model(load_feeds(lines, output_dir), output_dir)
    arm_totals = sum_by_arm(
        model.filter(F.isnotnull("experiment_id")),
        BY_EXPERIMENT,
        users=F.lit(1),
        conversions="purchased",
        revenue="revenue",
    ).withColumns(
        {name: F.col(name).cast("double") for name in arm_column_names("revenue")}
    )
    results_df = write_json(
        add_conversion_test(filter_comparable(arm_totals), design),
        output_dir,
        "test_results",
    )
    return results_df.select(
        *arm_totals.columns, "absolute_lift", "z_score", "significant"
    )
