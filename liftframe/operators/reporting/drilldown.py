"""Precomputed breakdowns for dashboard filters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.functions.display import capitalize_first, percentage
from liftframe.operators.frames import explode_dimensions, filter_to_arms
from liftframe.operators.inference.segments import BY_DIMENSION, BY_SEGMENT
from liftframe.operators.model.outcomes import assignment_cohorts
from liftframe.operators.model.summaries import BY_VARIANT, aggregate_totals


def segment_explorer(units: DataFrame) -> DataFrame:
    """Return each variant's conversion by device, by channel and overall, with display labels."""
    segments = explode_dimensions(
        aggregate_totals(units, [*BY_VARIANT, "device", "acquisition_channel"]),
        [*BY_VARIANT, "users", "purchased"],
        device="device",
        channel="acquisition_channel",
        overall=F.lit(None),
    )
    label = F.when(F.col("dimension") == "overall", "All users").otherwise(
        capitalize_first(F.translate("segment", "_", " "))
    )
    return aggregate_totals(segments, [*BY_SEGMENT, "variant"]).select(
        *BY_SEGMENT,
        label.alias("label"),
        "variant",
        "users",
        *alias_columns(
            purchasers="purchased", conversion_pct=percentage("purchased", "users")
        ),
    )


def dimension_values(
    units: DataFrame,
    dimensions: Sequence[str] = ("device", "acquisition_channel", "experiment_date"),
) -> DataFrame:
    """Return the distinct values per experiment and dimension, with a nulls-first sort order."""
    values = explode_dimensions(
        assignment_cohorts(units),
        ["experiment_id"],
        **{name: name for name in dimensions},
    )
    sort_order = F.row_number().over(
        Window.partitionBy(*BY_DIMENSION).orderBy("segment")
    )
    return values.distinct().withColumn("sort_order", sort_order)


def segment_cube(
    units: DataFrame,
    dimensions: Sequence[str] = ("device", "acquisition_channel", "country"),
) -> DataFrame:
    """Aggregate each arm's totals for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the last dimension as the least
    significant bit. It distinguishes a subtotal from a null in the data. Subtotals are computed
    from the finest-grained aggregates rather than from unit-level rows.
    """
    grouping_sets = [
        [*BY_VARIANT, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        aggregate_totals(filter_to_arms(units), [*BY_VARIANT, *dimensions])
        .groupingSets(grouping_sets, *BY_VARIANT, *dimensions)
        .agg(
            *alias_columns(
                rolled_up=F.grouping_id().cast("int"),
                users=F.sum("users"),
                purchasers=F.sum("purchased"),
                revenue=F.sum("revenue").cast("double"),
            )
        )
        .select(*BY_VARIANT, "rolled_up", *dimensions, "users", "purchasers", "revenue")
    )
