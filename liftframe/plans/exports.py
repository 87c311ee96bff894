"""File exports for downstream consumers. Each export returns the data read back from its files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from liftframe.functions.columns import alias_columns, total
from liftframe.operators.model.summaries import ordered
from liftframe.operators.reporting.documents import (
    build_decision_documents,
    build_report_documents,
)
from liftframe.sources.csv_files import write_csv
from liftframe.sources.json_files import write_json
from liftframe.sources.schemas import BASE_TABLES, ID, TIMESTAMP
from liftframe.sources.workspace import write_all


def export_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the base tables as CSV, in the layout ``Shop`` reads with ``file_format="csv"``."""
    tables_by_name = {BASE_TABLES[feed].name: df for feed, df in tables.items()}
    return write_all(tables_by_name, output_dir, write_csv)


def export_summaries(
    summaries: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each summary as CSV, sorted by its key columns."""
    return write_all(
        {name: ordered(df) for name, df in summaries.items()}, output_dir, write_csv
    )


def export_decisions(decisions: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON document per decision."""
    return write_json(build_decision_documents(decisions), output_dir, "decisions")


def export_reports(
    decisions: DataFrame, summaries: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write one JSON document per experiment containing all of its dashboard data."""
    return write_json(
        build_report_documents(decisions, summaries), output_dir, "reports"
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null and distinct counts per column, for reconciling copies of a table."""
    column_no = F.col("column_no")
    count = F.col("count")
    bits = F.col("bits")
    profiles = [
        F.struct(
            *alias_columns(
                table_name=F.lit(table_name),
                column_name=F.lit(name),
                row_count=total(F.when(column_no == index, count)),
                null_count=total(F.when((column_no == index) & bits.isNull(), count)),
                distinct_values=total(F.when(column_no == index, F.bit_count(bits))),
            )
        )
        for index, name in enumerate(df.columns)
    ]
    return (
        _build_value_bitmaps(df)
        .agg(F.array(*profiles).alias("columns"))
        .select(F.inline("columns"))
    )


def _build_value_bitmaps(df: DataFrame) -> DataFrame:
    """Bucket each column's values, with a row ``count`` and a distinct-value bitmap per bucket.

    Bucket keys of the same type share a field to keep shuffled rows narrow. ``bits`` is null for
    null values.
    """
    positions = [_bitmap_position(field) for field in df.schema]
    key_names = {dtype: f"key_{index}" for index, (dtype, _, _) in enumerate(positions)}
    null_keys = {name: F.lit(None).cast(dtype) for dtype, name in key_names.items()}
    entries = [
        F.struct(
            *alias_columns(
                column_no=F.lit(index), bit=bit, **(null_keys | {key_names[dtype]: key})
            )
        )
        for index, (dtype, key, bit) in enumerate(positions)
    ]
    return (
        df.select(F.inline(F.array(*entries)))
        .groupBy("column_no", *key_names.values())
        .agg(*alias_columns(count=F.count("*"), bits=F.bit_or("bit")))
    )


def _bitmap_position(field: StructField) -> tuple[DataType, Column, Column]:
    """Return the bucket key type, bucket key and bit mask for a field's value.

    A bucket holds up to 64 consecutive integers, or 64 timestamps spaced one second apart.
    """
    value = F.col(field.name)
    one = F.lit(1).cast(ID)
    step = 1
    if field.dataType == TIMESTAMP:
        value, step = F.unix_micros(value), 1_000_000
    elif field.dataType != ID:
        return field.dataType, value, F.when(value.isNotNull(), one)
    bit_index = F.call_function("div", F.pmod(value, F.lit(64 * step)), F.lit(step))
    return (
        ID,
        value - bit_index * step,
        F.call_function("shiftleft", one, bit_index.cast("int")),
    )
