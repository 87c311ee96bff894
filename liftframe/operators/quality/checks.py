"""Data quality checks on the base tables. Each returns the violating rows and passes if empty."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS
from liftframe.errors import DataQualityError
from liftframe.functions.columns import to_indicator, alias_columns, total
from liftframe.operators.frames import agg_per_arm, union_all
from liftframe.operators.model.assignment import distinct_experiment_ids
from liftframe.operators.model.outcomes import (
    build_units,
    event_flags,
    get_user_profiles,
)
from liftframe.operators.quality.audits import population_attrition
from liftframe.operators.sizing import sized_join
from liftframe.operators.skew import HotKeys
from liftframe.sources.schemas import BASE_TABLES, TableSpec


def invalid_variants(assignments: DataFrame) -> DataFrame:
    """Return the raw rows whose variant is null or does not exactly match one of the two arms."""
    return assignments.filter(_has_invalid_variant())


def duplicate_keys(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return a table's duplicated key values, with the row count of each as ``copies``."""
    return (
        df.groupBy(table.key)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            *alias_columns(
                table_name=F.lit(table.name), key_value=F.col(table.key).cast("string")
            ),
            "copies",
        )
    )


def duplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Return users with multiple rows in an experiment, marked conflicting if variants differ."""
    violation = F.when(F.col("variants") > 1, "conflicting").otherwise("repeated")
    count_aggs = alias_columns(
        assignment_rows=F.count("*"), variants=F.count_distinct("variant")
    )
    user_assignments = assignments.filter(F.isnotnull("user_id"))
    return (
        HotKeys.of(user_assignments, "experiment_id", "user_id")
        .reduce(
            user_assignments,
            lambda df: df.groupBy("experiment_id", "user_id").agg(*count_aggs),
        )
        .filter(F.col("assignment_rows") > 1)
        .select(
            "experiment_id",
            "user_id",
            violation.alias("violation"),
            "assignment_rows",
            "variants",
        )
    )


def unassigned_users(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the known users who are not assigned to any experiment."""
    assigned_user_ids = assignments.select("user_id").distinct()
    return sized_join(
        get_user_profiles(users), assigned_user_ids, "user_id", "left_anti"
    )


def assignment_violations(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return users assigned more than once within an experiment, or never assigned."""
    zero = F.lit(0).cast("long")
    unassigned = unassigned_users(users, assignments).withColumns(
        {"violation": F.lit("unassigned"), "assignment_rows": zero, "variants": zero}
    )
    return union_all([duplicate_assignments(assignments), unassigned])


def missing_variants(
    users: DataFrame, assignments: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the arms that have no units to analyse.

    ``assigned_rows`` distinguishes an arm with no assignments from one whose users were all
    filtered out.
    """
    arm_structs = [
        F.struct(
            *alias_columns(
                variant=F.lit(arm), assigned_rows=f"{arm}_rows", units=f"{arm}_units"
            )
        )
        for arm in ARMS
    ]
    return (
        population_attrition(users, assignments, events)
        .groupBy("experiment_id")
        .agg(
            *agg_per_arm("rows", total, "assigned"),
            *agg_per_arm("units", total, "analysed"),
        )
        .select("experiment_id", F.inline(F.array(*arm_structs)))
        .filter(F.col("units") == 0)
        .drop("units")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named relation."""
    return union_all(
        df.agg(*alias_columns(relation_name=F.lit(name), row_count=F.count("*")))
        for name, df in tables.items()
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each base table's total rows, distinct rows, and rows with a null or unknown user."""
    distinct_counts, user_id_dfs = [], []
    for feed, table in BASE_TABLES.items():
        table_name = F.lit(table.name).alias("table_name")
        distinct_keys = tables[feed].select(table.key or "*").distinct()
        distinct_counts.append(
            distinct_keys.agg(table_name, F.count("*").alias("distinct_rows"))
        )
        user_id_dfs.append(tables[feed].select(table_name, "user_id"))

    known_users = get_user_profiles(tables["users"]).withColumn("known", F.lit(True))
    counts_by_user = union_all(user_id_dfs).groupBy("table_name", "user_id").count()
    row_count = F.col("count")
    is_null_user = F.isnull("user_id")
    return (
        union_all(
            [counts_by_user.join(known_users, "user_id", "left"), *distinct_counts]
        )
        .groupBy("table_name")
        .agg(
            *alias_columns(
                row_count=total(row_count),
                distinct_rows=total("distinct_rows"),
                null_user_rows=total(F.when(is_null_user, row_count)),
                unknown_user_rows=total(
                    F.when(~is_null_user & F.isnull("known"), row_count)
                ),
            )
        )
    )


def compute_input_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute table row counts and check violation counts as (``name``, ``figure``) rows.

    Each table is scanned once. Only :func:`count_missing_arms` needs additional computation.
    """
    assignment_count = F.col("assignments")
    has_user_id = F.isnotnull("user_id")
    assignment_stats = (
        tables["assignments"]
        .groupBy("experiment_id", "user_id")
        .agg(
            *alias_columns(
                assignments=F.count("*"),
                invalid_variant=F.count_if(_has_invalid_variant()),
            )
        )
        .withColumn(
            "repeated_assignment", to_indicator(has_user_id & (assignment_count > 1))
        )
    )
    user_records = union_all(
        [assignment_stats, tables["users"].select("user_id", F.lit(1).alias("users"))]
    )
    count_cols = ("users", "assignments", "invalid_variant", "repeated_assignment")
    sum_aggs = [total(name).alias(name) for name in count_cols]
    violation_aggs = alias_columns(
        duplicate_user_id=F.count_if(F.col("users") > 1),
        unassigned_user=F.count_if(
            (F.col("users") > 0) & ~(has_user_id & (assignment_count > 0))
        ),
    )
    metric_dfs = [
        user_records.groupBy("user_id").agg(*sum_aggs).agg(*violation_aggs, *sum_aggs)
    ]
    for feed in ("events", "orders"):
        key = BASE_TABLES[feed].key
        duplicate_count = F.count_if(F.col("count") > 1).alias(f"duplicate_{key}")
        metric_dfs.append(
            tables[feed]
            .groupBy(key)
            .count()
            .agg(total("count").alias(feed), duplicate_count)
        )
    return union_all(df.unpivot([], None, "name", "figure") for df in metric_dfs)


def count_missing_arms(experiments: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the ``missing_variant`` metric: the number of experiment arms with no units."""
    arm_present_flags = [F.max(to_indicator(F.col("variant") == arm)) for arm in ARMS]
    return (
        union_all([experiments, units.select("experiment_id", "variant")])
        .groupBy("experiment_id")
        .agg((len(ARMS) - sum(arm_present_flags)).alias("missing"))
        .agg(*alias_columns(name=F.lit("missing_variant"), figure=total("missing")))
    )


def evaluate_checks(metrics: DataFrame) -> DataFrame:
    """Select the violation count metrics and flag whether each check passed."""
    checks = metrics.filter(~F.col("name").isin(*BASE_TABLES)).toDF(
        "check_name", "violations"
    )
    return checks.withColumn("passed", F.col("violations") == 0)


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per base table check, with its violation count."""
    assignments = tables["assignments"]
    units = build_units(tables["users"], assignments, event_flags(tables["events"]))
    missing_arms_metric = count_missing_arms(
        distinct_experiment_ids(assignments), units
    )
    return evaluate_checks(
        union_all([compute_input_metrics(tables), missing_arms_metric])
    )


def require_checks_passed(report: DataFrame) -> None:
    """Eagerly evaluate a :func:`quality_report` and raise an error listing any failed checks."""
    failed_checks = sorted(report.filter(~F.col("passed")).collect())
    if failed_checks:
        details = ", ".join(
            f"{check.check_name} ({check.violations})" for check in failed_checks
        )
        raise DataQualityError(f"Failed checks: {details}")


def _has_invalid_variant() -> Column:
    return F.isnull("variant") | ~F.col("variant").isin(*ARMS)
