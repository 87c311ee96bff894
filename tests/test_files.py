"""Tests for CSV and JSON round trips and raw line ingestion. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from liftframe import Shop
from liftframe.errors import DataQualityError
from liftframe.plans import exports, raw_files
from liftframe.sources import landing
from liftframe.sources.csv_files import read_csv, write_csv
from liftframe.sources.json_files import write_json
from liftframe.sources.schemas import LANDING_LINES, ORDERS
from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measured

STRING_FRAGMENTS = [
    '"',
    ",",
    "\n",
    "\r",
    " ",
    "\\",
    "#",
    "é",
    "😀",
    "\ufeff",
    "\0",
    "NA",
    "</",
    "",
]
EDGE_CASE_STRINGS = [
    None,
    *("".join(parts) for parts in product(STRING_FRAGMENTS, repeat=3)),
]
ORDERS_HEADER = "order_id,user_id,ordered_at,revenue"


def test_compressed_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = [(None, None), *zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS))]
    df = make_df(spark, "a string, b string", rows)
    written_df = write_csv(df.coalesce(1), str(tmp_path), "texts", compression="gzip")
    assert [file.rpartition(".")[2] for file in written_df.inputFiles()] == ["gz"]
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path / "texts.csv"), df.schema)), rows
    )


def test_column_profile_is_exact_and_compacts_consecutive_ids_and_timestamps_for_shuffle(
    spark, tmp_path
):
    rows = [(n, at(seconds=n), "", Decimal(n % 3) / 100) for n in range(-3_000, 3_000)]
    rows += [
        (-(2**63), at(microseconds=1), "NA", None),
        (2**63 - 1, at(days=-30_000), None, None),
    ]
    rows += [rows[0], (None, None, None, None)]
    df = make_df(
        spark, "id long, time timestamp, text string, amount decimal(18,2)", rows
    )
    expected = [
        ("t", name, len(rows), values.count(None), len(set(values) - {None}))
        for name, values in zip(df.columns, zip(*rows))
    ]
    with measured(spark, tmp_path) as metrics:
        assert_same_rows(collect_rows(exports.profile_columns(df, "t")), expected)
    assert metrics.shuffled < 1_000


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, write):
    rows = [(None, None), *zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS))]
    written_df = write(
        make_df(spark, "a string, b string", rows), str(tmp_path), "texts"
    )
    assert_same_rows(collect_rows(written_df.select("a", "b")), rows)


def test_exported_csv_tables_match_source_tables(spark, odd_dir, tmp_path):
    tables = Shop(spark, odd_dir).base_tables
    exports.export_tables(tables, str(tmp_path))
    for feed, exported_df in Shop(spark, str(tmp_path), "csv").base_tables.items():
        assert_same_rows(collect_rows(exported_df), collect_rows(tables[feed]))


def test_json_keeps_null_fields_and_escapes_closing_script_tags(spark, tmp_path):
    df = make_df(spark, "text string, figure double", [("</script>", None)])
    document = write_json(df, str(tmp_path), "page").first().document
    assert "</" not in document
    assert json.loads(document) == {"text": "</script>", "figure": None}


def test_external_csv_timestamps_respect_utc_offsets(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(
        f"{ORDERS_HEADER}\r\no1,,2026-01-05T23:30:00-05:00,12.5\r\n".encode()
    )
    expected = ("o1", None, datetime(2026, 1, 6, 4, 30), Decimal("12.50"))
    assert collect_rows(read_csv(spark, str(path), ORDERS.schema)) == [expected]


def test_quoted_newlines_are_preserved_in_crlf_files(spark, tmp_path):
    path = tmp_path / "texts.csv"
    path.write_bytes(b'a,b\r\n"x\r\ny",z\r\n1,"p\r\nq"\r\n2,\r\n3,""\r\n4,last')
    rows = collect_rows(
        read_csv(spark, str(path), make_df(spark, "a string, b string", []).schema)
    )
    assert rows == [
        ("x\r\ny", "z"),
        ("1", "p\r\nq"),
        ("2", None),
        ("3", ""),
        ("4", "last"),
    ]


@pytest.mark.parametrize(
    "content",
    ["user_id,order_id,ordered_at,revenue\nu1,o1,,1\n", f"{ORDERS_HEADER}\no1,u1,,x\n"],
)
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "orders.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), ORDERS.schema).collect()


def test_classify_lines_assigns_first_matching_status(spark):
    escaped_quotes = 'say "" ' * 20_000
    expected_statuses = {
        '"o""1,",u,2024-02-29T23:59:59.5+23:59,-0.5': "loaded",
        f'o2,"{escaped_quotes}",0001-01-02T00:00:00Z,9999999999999999.99': "loaded",
        'o3,"","",""': "loaded",
        '"o3",other,,': "duplicate_key",
        "o3 ,u,,": "loaded",
        '"",u,,': "missing_key",
        ",u,,1.": "bad_value",
        "o4,u,2025-02-29T00:00:00Z,": "bad_value",
        "o4,u,2025-03-01T00:00:60Z,": "bad_value",
        "o4,u,2025-03-01T00:00:00,": "bad_value",
        "o4,u,2025-03-01T00:00:00.1234567Z,": "bad_value",
        "o4,u,,1\n": "bad_value",
        "o4,u,,١": "bad_value",
        "o4,u,,2": "loaded",
        'o5,u,,"1': "malformed",
        'o5, "u",,': "malformed",
        'o5,u,,,"': "malformed",
        "": "malformed",
        None: "malformed",
    }
    numbered_lines = enumerate([ORDERS_HEADER, *expected_statuses], start=1)
    lines_df = make_df(
        spark,
        LANDING_LINES,
        [(n, "f", n, "orders", text) for n, text in numbered_lines],
    )
    classified_df = landing.classify_lines(lines_df)
    assert (
        dict(collect_rows(classified_df.select("line_text", "status")))
        == expected_statuses
    )
    parsed_rows = collect_rows(
        landing.parse_loaded_rows(classified_df, "orders").filter("line_id = 2")
    )
    assert parsed_rows == [
        ('o"1,', "u", datetime(2024, 2, 29, 0, 0, 59, 500_000), Decimal("-0.5"), 2)
    ]


def test_lines_are_numbered_consecutively_across_file_splits(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    csv_lines = [ORDERS_HEADER, *(f"o{i},u,,1" for i in range(300)), "", "o0,late,,2"]
    (raw_dir / "orders-1.csv").write_text("\r\n".join(csv_lines))
    (raw_dir / "orders-2.csv").write_text(f"{ORDERS_HEADER}\no7,later,,3\n")
    (raw_dir / "notes.csv").write_text("not a feed")

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = landing.read_lines(small_split_session, str(raw_dir))
    numbered_lines = sorted(
        collect_rows(lines_df.select("line_id", "line_no", "line_text"))
    )
    assert numbered_lines[:-2] == [
        (n, n, text) for n, text in enumerate(csv_lines, start=1)
    ]

    quarantine_df = raw_files.load_feeds(lines_df, str(tmp_path))[raw_files.QUARANTINE]
    assert sorted(
        collect_rows(
            quarantine_df.select("file_name", "line_no", "line_text", "reason")
        )
    ) == [
        ("orders-1.csv", 302, "", "malformed"),
        ("orders-1.csv", 303, "o0,late,,2", "duplicate_key"),
        ("orders-2.csv", 2, "o7,later,,3", "duplicate_key"),
    ]


def test_multiline_records_load_and_unbalanced_quote_rejects_only_its_line(
    spark, tmp_path
):
    records = [
        ORDERS_HEADER,
        'o1,"two\nlines",,1',
        'o2,"stray,,2',
        "o3,plain,,3",
        '"o\n4","a ""b""\r\n\r\nc,",,4',
        'o5,"\n",,5',
        'o6,"too\nmany",,6,6',
    ]
    (tmp_path / "orders.csv").write_bytes("\r\n".join(records).encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    classified_df = landing.classify_lines(
        landing.read_lines(small_split_session, str(tmp_path))
    )
    loaded_df = landing.parse_loaded_rows(classified_df, "orders").select(
        "order_id", "user_id"
    )
    assert dict(collect_rows(loaded_df)) == {
        "o1": "two\nlines",
        "o3": "plain",
        "o\n4": 'a "b"\r\n\r\nc,',
        "o5": "\n",
    }
    rejected_df = landing.rejected_lines(classified_df).select("line_no", "reason")
    assert dict(collect_rows(rejected_df)) == dict.fromkeys([4, 12, 13], "malformed")


def test_long_record_loads_and_distant_unbalanced_quotes_do_not_merge_lines(
    spark, tmp_path
):
    long_value = "\n".join(f"line {i}," for i in range(25_000))
    unquoted_records = [f"p{i},u,,1" for i in range(12_000)]
    records = [
        ORDERS_HEADER,
        f'o1,"{long_value}",,1',
        'o2,"stray,,2',
        *unquoted_records,
        'o3,stray",,3,3',
    ]
    (tmp_path / "orders.csv").write_text("\n".join(records))
    classified_df = landing.classify_lines(landing.read_lines(spark, str(tmp_path)))
    status_counts = dict(classified_df.groupBy("status").count().collect())
    assert status_counts == {"loaded": 1 + len(unquoted_records), "malformed": 2}
    assert (
        landing.parse_loaded_rows(classified_df, "orders")
        .filter("order_id = 'o1'")
        .first()
        .user_id
        == long_value
    )


@pytest.mark.parametrize("read", [Shop.read, Shop.stream])
def test_missing_parquet_column_is_named_in_error(spark, tmp_path, read):
    renamed_df = make_df(spark, ORDERS, []).withColumnRenamed("revenue", "amount")
    renamed_df.write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(DataQualityError, match="lacks the columns: revenue"):
        read(Shop(spark, str(tmp_path)), ORDERS)


@pytest.mark.parametrize("drifted", range(3))
def test_strict_read_detects_schema_drift_in_a_single_file(spark, tmp_path, drifted):
    orders_df = make_df(spark, ORDERS, [])
    table_path = tmp_path / "shop_orders.parquet"
    for day in range(3):
        partition_df = orders_df.drop("revenue") if day == drifted else orders_df
        partition_df.write.parquet(str(table_path / f"day={day}"))
    with pytest.raises(
        DataQualityError, match=f"day={drifted}/.* lacks the columns: revenue"
    ):
        Shop(spark, str(tmp_path), strict=True).read(ORDERS)
