"""JSON Lines output with one document per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>.json`` with ``rows`` and read it back.

    The result has the input columns, parsed from the files, plus the raw line as ``document``. Null
    fields are included, and ``</`` is escaped so that documents are safe inside a script element.
    """
    path = f"{folder}/{name}.json"
    json_text = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    rows.select(F.replace(json_text, F.lit("</"), F.lit("<\\/"))).write.mode(
        "overwrite"
    ).text(path)
    lines = rows.sparkSession.read.text(path).toDF("document")
    parsed = F.from_json("document", rows.schema, {"mode": "FAILFAST"})
    return lines.withColumn("fields", parsed).select("fields.*", "document")
