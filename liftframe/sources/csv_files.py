"""Read and write CSV files with headers so that values round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from liftframe.sources.schemas import TEXT

# RFC 4180: a quote inside a quoted field is doubled, and backslash is not an escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Multiline CSV is not splittable, so each file is read by a single task and must stay small.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite ``<folder>/<name>.csv`` and read it back.

    Sort order is preserved across part files in filename order. Nulls are written as empty fields
    and empty strings as ``""``. A ``compression`` codec such as ``gzip`` applies to each part file.
    """
    path = f"{folder}/{name}.csv"
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        compression=compression,
        lineSep="\n",
        timestampFormat=_TIMESTAMP_FORMAT,
    )
    return _read(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, failing if a header or value does not match the schema.

    Line breaks inside quoted fields are preserved, except in a directory of multiple files with
    CRLF line endings, where a quoted CRLF is read as LF.
    """
    df = _read(spark, path, schema)
    if len(df.inputFiles()) != 1 or not _has_crlf_line_endings(spark, path):
        return df
    # Spark would also normalize CRLF inside quotes, so split on LF and strip the trailing CR from
    # the last field.
    *leading_fields, last_field = schema
    raw_df = _read(
        spark,
        path,
        StructType([*leading_fields, StructField(f"{last_field.name}\r", TEXT)]),
        "\n",
    )
    last_value = F.regexp_replace(F.nullif(last_field.name, F.lit("\r")), r"\r\z", "")
    if last_field.dataType != TEXT:
        options = {"timeZone": "UTC", "mode": "FAILFAST"}
        last_value = F.from_csv(last_value, StructType([last_field]).toDDL(), options)[
            last_field.name
        ]
    return raw_df.toDF(*schema.names).withColumn(last_field.name, last_value)


def _has_crlf_line_endings(spark: SparkSession, path: str) -> bool:
    return any(
        line.endswith("\r") for (line,) in spark.read.text(path, lineSep="\n").take(1)
    )


def _read(
    spark: SparkSession, path: str, schema: StructType, line_sep: str | None = None
) -> DataFrame:
    # Spark reads a quoted empty string as null unless nullValue is overridden. Unquoted empty
    # fields stay null regardless, so use a random sentinel that will not match any field.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        lineSep=line_sep,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
