"""Decisions and report data as nested documents, one per experiment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import union_all

# Maps each report section to its source summary table.
REPORT_SECTIONS = {
    "summary": "experiment_summary",
    "funnel": "funnel_summary",
    "devices": "segment_results",
    "channels": "acquisition_results",
    "daily": "daily_experiment_results",
}


def build_decision_documents(decisions: DataFrame) -> DataFrame:
    """Nest each decision's sample-ratio test columns in a ``sample_ratio_mismatch`` struct."""
    srm_fields = {
        "chi_square": "srm_chi_square",
        "p_value": "srm_p_value",
        "passed": "srm_passed",
    }
    srm_struct = F.struct(*alias_columns(**srm_fields))
    return decisions.withColumn("sample_ratio_mismatch", srm_struct).drop(
        *srm_fields.values()
    )


def build_report_documents(
    decisions: DataFrame, summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one report per experiment: the decision as ``result`` and a sorted array per summary.

    A summary's keys are its leading columns, so sorting the structs sorts them by key. Each array
    has one entry per label and variant, so its size does not grow with the number of users.
    """
    results = build_decision_documents(decisions).select(
        "experiment_id", F.struct("*").alias("result")
    )
    section_dfs = [
        summaries[summary_name].select(
            "experiment_id",
            F.struct(*summaries[summary_name].columns[1:]).alias(section),
        )
        for section, summary_name in REPORT_SECTIONS.items()
    ]
    return (
        union_all([results, *section_dfs])
        .groupBy("experiment_id")
        .agg(
            F.first("result", ignorenulls=True).alias("result"),
            *[
                F.sort_array(F.collect_list(section)).alias(section)
                for section in REPORT_SECTIONS
            ],
        )
        .drop("experiment_id")
    )
