"""Line-level validation of raw CSV feeds: each data line is loaded or rejected with a reason.

Spark's CSV reader silently repairs broken quoting and accepts many formats for a value, so the
feeds' stricter format is enforced here with regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from liftframe.functions.clock import MINUTE, to_micros
from liftframe.functions.columns import is_true, alias_columns
from liftframe.operators.frames import union_all
from liftframe.operators.skew import HotKeys
from liftframe.sources.schemas import (
    BASE_TABLES,
    FEED_SCHEMAS,
    ID,
    TIMESTAMP,
    MONEY,
    TEXT,
)
from liftframe.sources.workspace import materialize

LOADED = "loaded"

# A field and its trailing comma: quoted with inner quotes doubled, or without commas and quotes.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_VALUE_PATTERN = f'("{_QUOTED_TEXT_PATTERN}"|[^,"]*+)'
_FIELD_PATTERN = rf"\G{_VALUE_PATTERN},"

# A multiline record's first line ends inside a quoted field, and its last line starts inside one.
_MULTILINE_START_PATTERN = rf'\A(?:{_VALUE_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_VALUE_PATTERN})*+\r?\z'

# A record's line numbers are generated in chunks of this size to bound the array length.
_LINES_PER_CHUNK = 10_000

_REJECTED = "rejected"
_KEYED_FEEDS = [feed for feed, table in BASE_TABLES.items() if table.key]

# Accepted string formats for typed values.
_HOURS_MINUTES_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LOCAL_TIME_PATTERN = (
    rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOURS_MINUTES_PATTERN}:[0-5][0-9]"
)
_TYPE_PATTERNS = {
    TIMESTAMP: rf"\A({_LOCAL_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)(?:Z|[+-]{_HOURS_MINUTES_PATTERN})\z",
    ID: r"\A[0-9]{1,18}\z",
    MONEY: r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z",
}

# A feed has at most one field of each of these types, which is parsed into the column named here.
_PARSED_COLUMN_BY_TYPE = {TIMESTAMP: "moment", ID: "number", MONEY: "amount"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``<feed>*.csv`` files as landing lines, numbered in file name order.

    Large files are read in multiple blocks. Lines are counted per block, so the running sum only
    processes block totals. A record with quoted line breaks is merged into a single row that keeps
    the number of its first line.
    """
    feeds = ",".join(FEED_SCHEMAS)
    lines = materialize(
        spark.read.text(f"{folder}/{{{feeds}}}*.csv", lineSep="\n").select(
            *alias_columns(
                file_name="_metadata.file_name",
                block="_metadata.file_block_start",
                position=F.monotonically_increasing_id(),
                line_text="value",
            )
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    global_window = Window.orderBy("file_name", "block")
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(
            *alias_columns(
                lines=F.count("*"),
                last=F.max("position"),
                broken=F.max(_has_odd_quotes()),
            )
        )
        .withColumns(
            {
                "line_no": F.sum("lines").over(file_window) - F.col("last"),
                "line_id": F.sum("lines").over(global_window) - F.col("last"),
            }
        )
    )
    blocks = materialize(blocks)
    numbered = lines.join(blocks, ["file_name", "block"]).select(
        *alias_columns(
            line_id=F.col("line_id") + F.col("position"),
            file_name="file_name",
            line_no=F.col("line_no") + F.col("position"),
            feed=F.regexp_extract("file_name", f"^({'|'.join(FEED_SCHEMAS)})", 1),
            line_text="line_text",
        )
    )
    records = (
        numbered
        if blocks.filter("broken").isEmpty()
        else _merge_multiline_records(numbered)
    )
    return records.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into ``fields`` and assign it a ``status``.

    The status is the first match among ``bad_header`` (the file does not start with its feed's
    header), ``malformed``, ``bad_value``, ``missing_key``, ``duplicate_key`` (an earlier valid line
    has the same key) and ``loaded``. Lines are validated in their input partitions, then stored
    partitioned by ``shelf`` (the feed name for valid lines) to allow partition pruning.
    """
    partition_value = F.when(F.col("status") == LOADED, F.col("feed")).otherwise(
        _REJECTED
    )
    validated = materialize(
        _validate_line_format(_with_header(lines)).withColumn("shelf", partition_value),
        "shelf",
    )
    has_key = F.col("shelf").isin(_KEYED_FEEDS)
    keyed = validated.filter(has_key)
    duplicate_keys = materialize(
        keyed.groupBy("feed", "key")
        .agg(*alias_columns(first_line=F.min("line_id"), lines=F.count("*")))
        .filter(F.col("lines") > 1)
    )
    max_lines_per_key = duplicate_keys.agg(F.max("lines")).first()[0]
    if max_lines_per_key:
        status = F.when(
            F.col("line_id") > F.col("first_line"), "duplicate_key"
        ).otherwise(LOADED)
        joined = HotKeys.of(keyed, "feed", "key", at_most=max_lines_per_key).join(
            keyed, duplicate_keys, "left"
        )
        validated = union_all(
            [validated.filter(~has_key), joined.withColumn("status", status)]
        )
    return validated.select(
        *lines.columns, "fields", *_PARSED_COLUMN_BY_TYPE.values(), "status", "shelf"
    )


def parse_loaded_rows(classified: DataFrame, feed: str) -> DataFrame:
    """Return a feed's loaded lines as rows in its schema, with their source ``line_id``."""
    values = [
        (
            F.get("fields", index)
            if field.dataType == TEXT
            else F.col(_PARSED_COLUMN_BY_TYPE[field.dataType])
        )
        for index, field in enumerate(FEED_SCHEMAS[feed])
    ]
    loaded = classified.filter((F.col("shelf") == feed) & (F.col("status") == LOADED))
    return loaded.select(*values, "line_id").toDF(*FEED_SCHEMAS[feed].names, "line_id")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw lines that were not loaded, with the rejection ``reason``."""
    may_be_rejected = F.col("shelf").isin(_REJECTED, *_KEYED_FEEDS)
    rejected = classified.filter(may_be_rejected & (F.col("status") != LOADED)).drop(
        "shelf"
    )
    return rejected.drop("fields", *_PARSED_COLUMN_BY_TYPE.values()).withColumnRenamed(
        "status", "reason"
    )


def _has_odd_quotes() -> Column:
    return (
        F.length("line_text") - F.length(F.replace("line_text", F.lit('"')))
    ) % 2 == 1


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from one that opens a quoted field through the next with an unpaired quote.

    Lines are merged only if they form a well-formed record of their feed, so a stray quote only
    invalidates its own line. Validation runs line by line, so only the lines of a well-formed
    record are ever collected into one row.
    """
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    line_no = F.col("line_no")
    text = F.col("line_text")
    last_line_no = F.lead("line_no").over(file_window)
    is_paired = is_true(F.col("opens") & F.lead("closes").over(file_window))
    # A line that closes one record cannot open the next, so keep every other pair in a chain.
    chain_start = F.zeroifnull(
        F.max(F.when(~F.col("paired"), F.col("rank"))).over(file_window)
    )
    chunk = F.sequence(
        "piece", F.least(F.col("piece") + (_LINES_PER_CHUNK - 1), F.col("last"))
    )
    line_to_record = (
        lines.filter(_has_odd_quotes())
        .select(
            "file_name",
            line_no,
            *alias_columns(
                opens=text.rlike(_MULTILINE_START_PATTERN),
                closes=text.rlike(_MULTILINE_END_PATTERN),
            ),
        )
        .withColumns({"last": last_line_no, "rank": F.rank().over(file_window)})
        .withColumn("paired", is_paired)
        .withColumn("starts", (F.col("rank") - chain_start) % 2 == 1)
        .filter("starts")
        .withColumn(
            "piece", F.explode(F.sequence(line_no, "last", F.lit(_LINES_PER_CHUNK)))
        )
        .select(
            "file_name",
            "last",
            *alias_columns(record=line_no, line_no=F.explode(chunk)),
        )
    )
    line_keys = ["file_name", "line_no"]
    record_keys = ["file_name", "feed", "record"]
    candidate_lines = materialize(lines.join(materialize(line_to_record), line_keys))
    record_lines = candidate_lines.join(
        materialize(_filter_well_formed_records(candidate_lines)),
        record_keys,
        "left_semi",
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, text)))["line_text"], "\n"
    )
    return (
        record_lines.groupBy(*record_keys)
        .agg(
            *alias_columns(
                line_id=F.min("line_id"), line_no=F.min(line_no), line_text=merged_text
            )
        )
        .select(*lines.columns)
        .unionByName(
            lines.join(record_lines.select(*line_keys), line_keys, "left_anti")
        )
    )


def _filter_well_formed_records(candidate_lines: DataFrame) -> DataFrame:
    """Return the records with valid quoting on every line and the field count of their feed."""
    text, quote = F.col("line_text"), F.lit('"')
    # Add the missing quotes at either end so that each line can be parsed as a standalone record.
    prefix = F.when(F.col("line_no") > F.col("record"), quote).otherwise("")
    suffixed_text = F.when(F.col("line_no") < F.col("last"), F.concat(text, quote))
    balanced_text = F.concat(
        prefix, suffixed_text.otherwise(F.regexp_replace(text, r"\r\z", ""))
    )
    has_valid_quoting = F.bool_and(F.array_join("written", ",") == text)
    field_count = F.sum(F.size("written") - 1) + 1
    return (
        candidate_lines.withColumn("line_text", balanced_text)
        .withColumn("written", _extract_raw_fields(text))
        .groupBy("file_name", "feed", "record")
        .agg(*alias_columns(well_quoted=has_valid_quoting, fields=field_count))
        .filter(F.col("well_quoted") & (F.col("fields") == _feed_schema_lookup(len)))
    )


def _extract_raw_fields(text: Column) -> Column:
    """Extract a line's raw fields, quotes included, stopping at the first malformed one."""
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _is_well_formed(text: Column, raw_fields: Column) -> Column:
    return is_true(
        (F.array_join(raw_fields, ",") == text)
        & (F.size(raw_fields) == _feed_schema_lookup(len))
    )


def _with_header(lines: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == 1
    headers = lines.filter(is_header).select(
        "file_name", F.col("line_text").alias("header")
    )
    # Materialize the headers so that the planner knows their size and broadcasts them if small.
    return lines.filter(~is_header).join(materialize(headers), "file_name", "left")


def _validate_line_format(lines: DataFrame) -> DataFrame:
    """Run the per-line checks, adding ``fields``, ``status`` and, for valid lines, ``key``."""
    expected_header = _feed_schema_lookup(lambda schema: ",".join(schema.names))
    needs_key = F.col("feed").isin(_KEYED_FEEDS)
    key = F.coalesce(
        F.col(_PARSED_COLUMN_BY_TYPE[ID]).cast("string"), F.get("fields", 0)
    )
    text_cols = {
        f"{name}_text": _field_of_type(data_type)
        for data_type, name in _PARSED_COLUMN_BY_TYPE.items()
    }
    parsed_cols = {
        name: _parse_field(F.col(f"{name}_text"), data_type)
        for data_type, name in _PARSED_COLUMN_BY_TYPE.items()
    }
    parse_failures = [
        F.isnotnull(f"{name}_text") & F.isnull(name) for name in parsed_cols
    ]
    status = (
        F.when(~is_true(F.col("header") == expected_header), "bad_header")
        .when(~_is_well_formed(F.col("line_text"), F.col("written")), "malformed")
        .when(F.greatest(*parse_failures), "bad_value")
        .when(needs_key & key.isNull(), "missing_key")
        .otherwise(LOADED)
    )
    return (
        lines.withColumn("written", _extract_raw_fields(F.col("line_text")))
        .withColumn("fields", F.transform("written", _unquote))
        .withColumns(text_cols)
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .withColumn("key", F.when(needs_key & (F.col("status") == LOADED), key))
        .drop("written", "header", *text_cols)
    )


def _feed_schema_lookup(get_value: Callable[[StructType], object]) -> Column:
    """Return ``get_value(schema)`` for each line's feed, or null for an unknown feed."""
    values = [get_value(schema) for schema in FEED_SCHEMAS.values()]
    return F.map_from_arrays(F.lit(list(FEED_SCHEMAS)), F.lit(values))[F.col("feed")]


def _field_of_type(data_type: DataType) -> Column:
    def find_field_index(schema: StructType) -> int | None:
        return next(
            (
                index
                for index, field in enumerate(schema)
                if field.dataType == data_type
            ),
            None,
        )

    return F.get("fields", _feed_schema_lookup(find_field_index))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unescaped).otherwise(field)
    return F.when(~field.isin("", '""'), text)


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or has an invalid format."""
    if data_type != TIMESTAMP:
        return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))
    local_time = F.concat(
        F.regexp_extract(text, _TYPE_PATTERNS[TIMESTAMP], 1), F.lit("Z")
    ).try_cast(TIMESTAMP)
    hours, minutes = (F.substring(text, pos, 2).try_cast("long") for pos in (-5, -2))
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = F.when(text.endswith("Z"), 0).otherwise(
        sign * (hours * 60 + minutes)
    )
    return F.timestamp_micros(
        F.unix_micros(local_time) - offset_minutes * to_micros(MINUTE)
    )
