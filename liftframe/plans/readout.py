"""Experiment readout: validate the four base tables and build models, exports and decisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import sum_across_arms, union_all
from liftframe.operators.inference.decision import analyze_experiments
from liftframe.operators.model.assignment import distinct_experiment_ids
from liftframe.operators.quality.checks import (
    evaluate_checks,
    compute_input_metrics,
    count_missing_arms,
    quality_report,
    require_checks_passed,
)
from liftframe.plans.exports import export_decisions, export_reports, export_summaries
from liftframe.plans.warehouse import (
    MODEL_TABLE,
    model_rows,
    write_model,
    build_summaries,
)
from liftframe.sources.schemas import BASE_TABLES
from liftframe.sources.workspace import (
    cached,
    materialize,
    run_concurrently,
    write_all,
    write_table,
)


def run_quality_gate(
    tables: Mapping[str, DataFrame], output_dir: str, strict: bool = False
) -> DataFrame:
    """Check the base tables and write the report. In strict mode, a failed check raises instead."""
    with cached(quality_report(tables)) as report:
        if strict:
            require_checks_passed(report)
        return write_table(report, output_dir, "quality_checks")


def run_readout(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    design: Design = DEFAULT_DESIGN,
    strict: bool = False,
) -> DataFrame:
    """Validate the tables, write all outputs, and return one recommendation row per experiment.

    The model is computed once and scanned once. Summaries, decisions and the missing-arm check
    derive from its small pre-aggregated totals. In strict mode, the model is written only after
    all checks have passed.
    """
    spark = tables["users"].sparkSession

    def build_model() -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
        model = (
            materialize(model_rows(tables))
            if strict
            else write_model(tables, output_dir)
        )
        return model, *build_summaries(model)

    (model, totals, summaries), input_metrics, experiments = run_concurrently(
        spark,
        build_model,
        lambda: materialize(compute_input_metrics(tables)),
        lambda: materialize(distinct_experiment_ids(tables["assignments"])),
    )
    checks = evaluate_checks(
        union_all([input_metrics, count_missing_arms(experiments, totals)])
    )
    row_counts = input_metrics.filter(F.col("name").isin(*BASE_TABLES)).toDF(
        "relation_name", "row_count"
    )
    output_tables = {"quality_checks": checks, "row_counts": row_counts}
    if strict:
        require_checks_passed(checks)
        output_tables[MODEL_TABLE] = model
    analysis_df = analyze_experiments(totals, experiments, design)
    decisions, *_ = run_concurrently(
        spark,
        lambda: _publish_decisions(analysis_df, summaries, output_dir),
        lambda: export_summaries(write_all(summaries, output_dir), output_dir),
        lambda: write_all(output_tables, output_dir),
    )
    return decisions.select(
        "experiment_id",
        sum_across_arms().alias("users"),
        "relative_lift",
        "p_value",
        *alias_columns(
            srm_check=_pass_or_fail("sample_ratio_mismatch.passed"),
            power_check=_pass_or_fail("adequately_powered"),
        ),
        "recommendation",
    )


def _publish_decisions(
    analysis_df: DataFrame, summaries: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write the decision and report JSON documents, and return the exported decisions."""
    decisions = materialize(analysis_df)
    exported_df, _ = run_concurrently(
        decisions.sparkSession,
        lambda: export_decisions(decisions, output_dir),
        lambda: export_reports(decisions, summaries, output_dir),
    )
    return exported_df


def _pass_or_fail(flag_col: str) -> Column:
    return F.when(F.col(flag_col), "pass").otherwise("fail")
