"""End-to-end tests for batch jobs: outputs, failure handling and the CLI."""

from __future__ import annotations

import csv
import json
from decimal import Decimal

import pytest

from liftframe import cli
from liftframe.catalog import render_sql
from liftframe.design import ARMS
from liftframe.errors import DataQualityError
from liftframe.operators.inference.decision import HOLD, SHIP
from liftframe.operators.model.summaries import SUMMARY_BUILDERS
from liftframe.operators.reporting.documents import REPORT_SECTIONS
from liftframe.plans import queries, rebuild, warehouse
from liftframe.sources.schemas import (
    ASSIGNMENTS,
    BASE_TABLES,
    EVENTS,
    FEED_SCHEMAS,
    ORDERS,
    USERS,
)
from tests.building import at, make_df, write_shop_tables
from tests.comparing import assert_matches_sql, query_records
from tests.measuring import measured
from tests.test_incremental import stopping


def build_clean_tables():
    """Build tables for a 400-user experiment with 10% control and 40% treatment conversion."""
    user_ids = [f"u{i}" for i in range(400)]
    buyer_ids = user_ids[0:40:2] + user_ids[1:160:2]
    event_names = [
        "purchase" if user_id in buyer_ids else "session_start" for user_id in user_ids
    ]
    return {
        USERS: [(user_id, at(), "organic", "mobile", "NA") for user_id in user_ids],
        ASSIGNMENTS: [
            (user_id, "x", ARMS[i % 2], at()) for i, user_id in enumerate(user_ids)
        ],
        EVENTS: [
            (i, user_id, "s", event_names[i], at(), at())
            for i, user_id in enumerate(user_ids)
        ],
        ORDERS: [
            (f"o-{user_id}", user_id, at(), Decimal("9.99")) for user_id in buyer_ids
        ],
    }


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("clean"), build_clean_tables())


def write_raw_files(raw_dir, tables):
    for feed, schema in FEED_SCHEMAS.items():
        with (raw_dir / f"{feed}.csv").open("w", newline="") as file:
            rows = [row[: len(schema)] for row in tables[BASE_TABLES[feed]]]
            csv_rows = [[str(value).replace(" ", "T") for value in row] for row in rows]
            csv.writer(file).writerows([schema.names, *csv_rows])


def documents(json_dir):
    part_files = sorted(json_dir.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def expected_decisions(source_dir):
    for row in query_records(source_dir, render_sql("analyze_experiments")):
        srm = {
            name: row.pop(f"srm_{name}") for name in ("chi_square", "p_value", "passed")
        }
        approx_row = {name: pytest.approx(value) for name, value in row.items()}
        yield row["experiment_id"], {
            **approx_row,
            "sample_ratio_mismatch": pytest.approx(srm),
        }


def test_decision_json_contains_all_statistics(spark, data_dir):
    rows = queries.export_decision_json(spark, data_dir).collect()
    decisions = {row.experiment_id: json.loads(row.document) for row in rows}
    assert decisions == dict(expected_decisions(data_dir))
    for row in rows:
        document = decisions[row.experiment_id]
        assert row.control_users == document["control_users"]
        assert row.srm_chi_square == document["sample_ratio_mismatch"]["chi_square"]


def test_report_payload_contains_decision_and_sorted_summaries(spark, data_dir):
    expected = {
        experiment_id: {"result": result, **{name: [] for name in REPORT_SECTIONS}}
        for experiment_id, result in expected_decisions(data_dir)
    }
    for name, summary in REPORT_SECTIONS.items():
        for row in json.loads(
            json.dumps(query_records(data_dir, render_sql(summary)), default=str)
        ):
            expected[row.pop("experiment_id")][name].append(row)

    rows = queries.report_payload(spark, data_dir).collect()
    assert {row.experiment_id: json.loads(row.payload) for row in rows} == expected
    for row in rows:
        assert "</" not in row.payload
        assert list(row[2:]) == [
            len(expected[row.experiment_id][name]) for name in REPORT_SECTIONS
        ]


def test_summary_csvs_have_headers_and_preserve_row_order(spark, odd_dir, tmp_path):
    queries.export_summaries(spark, odd_dir, str(tmp_path), names=SUMMARY_BUILDERS)
    for name in SUMMARY_BUILDERS:
        csv_rows = []
        for part_file in sorted((tmp_path / f"{name}.csv").glob("part-*")):
            with part_file.open(encoding="utf-8", newline="") as file:
                csv_rows += csv.DictReader(file)
        assert csv_rows == [
            {
                column: "" if value is None else str(value)
                for column, value in row.items()
            }
            for row in query_records(odd_dir, render_sql(name))
        ]


@pytest.mark.parametrize("run", [queries.quality_gate, queries.experiment_readout])
def test_strict_run_reports_failed_checks_and_writes_nothing(
    spark, odd_dir, tmp_path, run
):
    with pytest.raises(
        DataQualityError, match="duplicate_event_id.*invalid_variant.*missing_variant"
    ):
        run(spark, odd_dir, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []


def test_readout_overwrites_all_previous_outputs(spark, odd_dir, clean_dir, tmp_path):
    queries.experiment_readout(spark, odd_dir, str(tmp_path))
    # Simulate a partially written file left by an interrupted run.
    (tmp_path / "user_funnel" / "part-stopped.parquet").write_text("PAR1")
    verdicts = queries.experiment_readout(
        spark, clean_dir, str(tmp_path), strict=True
    ).collect()

    assert [(row.users, row.power_check, row.recommendation) for row in verdicts] == [
        (400, "fail", HOLD)
    ]
    assert spark.read.parquet(f"{tmp_path}/user_funnel").count() == 400
    assert dict(spark.read.parquet(f"{tmp_path}/row_counts").collect())["orders"] == 100
    assert all(
        row.passed for row in spark.read.parquet(f"{tmp_path}/quality_checks").collect()
    )
    assert len(documents(tmp_path / "reports.json")) == 1
    for name in SUMMARY_BUILDERS:
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), name, clean_dir)
        assert spark.read.csv(f"{tmp_path}/{name}.csv", header=True).count() == 2


def test_rebuilt_warehouse_is_queryable_by_name_in_new_session(
    spark, clean_dir, odd_dir, tmp_path
):
    queries.build_warehouse(spark, clean_dir, str(tmp_path))
    queries.build_warehouse(spark, odd_dir, str(tmp_path))
    new_session = spark.newSession()
    warehouse.open_warehouse(new_session, str(tmp_path))
    for name in (warehouse.MODEL_TABLE, *SUMMARY_BUILDERS):
        assert_matches_sql(new_session.sql(f"SELECT * FROM {name}"), name, odd_dir)


def test_warehouse_reads_are_pruned_by_date_and_experiment(spark, tmp_path):
    tables = build_clean_tables()
    warehouse_dir = str(tmp_path / "warehouse")
    edge_case_ids = ["", "X", "a/b=ü", "long" * 100, "__HIVE_DEFAULT_PARTITION__"]
    tables[ASSIGNMENTS] += [
        ("u0", exp_id, ARMS[0], at()) for exp_id in (*edge_case_ids, None)
    ]
    tables[EVENTS] = [(*row[:4], at(hours=row[0]), at()) for row in tables[EVENTS]]
    tables[EVENTS].append((400, "u0", "s", "purchase", None, None))
    queries.build_warehouse(
        spark, write_shop_tables(tmp_path / "shop", tables), warehouse_dir
    )
    assert spark.table("events").columns == EVENTS.schema.names
    assert spark.table("events").count() == 401

    with measured(spark, tmp_path) as metrics:
        events_df = warehouse.read_events_between(
            spark, warehouse_dir, at(days=1).date(), at(days=2).date()
        )
        assert sorted(row.event_id for row in events_df.collect()) == list(
            range(24, 72)
        )
        for exp_id in edge_case_ids:
            units = warehouse.read_experiment_units(
                spark, warehouse_dir, exp_id
            ).collect()
            assert [row.experiment_id for row in units] == [exp_id]
        assert (
            len(
                spark.sql(
                    "SELECT * FROM user_funnel WHERE experiment_id = 'X'"
                ).collect()
            )
            == 1
        )
    assert metrics.read == 48 + len(edge_case_ids) + 1


def test_clock_skewed_events_share_one_partition_and_remain_queryable(spark, tmp_path):
    tables = build_clean_tables()
    warehouse_dir = tmp_path / "warehouse"
    tables[EVENTS] = [(*row[:4], at(), at()) for row in tables[EVENTS]]
    tables[EVENTS] += [
        (n, "u0", "s", "login", at(days=n), at()) for n in range(1_000, 1_200)
    ]
    queries.build_warehouse(
        spark, write_shop_tables(tmp_path / "shop", tables), str(warehouse_dir)
    )
    assert len(list(warehouse_dir.glob("events/event_date=*"))) == 2
    date_range = at(days=1_010).date(), at(days=1_012).date()
    events = warehouse.read_events_between(
        spark, str(warehouse_dir), *date_range
    ).collect()
    assert sorted(row.event_id for row in events) == [1_010, 1_011, 1_012]


def test_empty_warehouse_preserves_schema(spark, clean_dir, empty_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for source_dir in (clean_dir, empty_dir):
        queries.build_warehouse(session, source_dir, str(tmp_path))
    tables = warehouse.open_warehouse(spark.newSession(), str(tmp_path))
    assert tables["events"].columns == EVENTS.schema.names
    assert all(df.isEmpty() for df in tables.values())


def test_write_assignments_rejects_unassigned_users(spark, tmp_path):
    tables = build_clean_tables()
    incomplete_df = make_df(spark, ASSIGNMENTS, tables[ASSIGNMENTS][1:])
    with pytest.raises(DataQualityError, match="exactly once"):
        warehouse.write_assignments(
            incomplete_df, make_df(spark, USERS, tables[USERS]), str(tmp_path)
        )


def test_rebuild_publishes_atomically_or_keeps_previous_release(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    tables = build_clean_tables()
    channel = '"hi",\r\ntwice\n'
    tables[USERS][0] = ("u0", at(), channel, "mobile", "NA")
    write_raw_files(tmp_path, tables)
    assert rebuild.open_published(spark, warehouse_dir) == {}
    audit_df = rebuild.rebuild_warehouse(spark, str(tmp_path), warehouse_dir)
    assert tuple(audit_df.filter("feed = 'users'").first()) == (
        "users",
        400,
        1,
        0,
        True,
    )

    tables[USERS].pop()
    write_raw_files(tmp_path, tables)
    with stopping():
        rebuild.rebuild_warehouse(spark, str(tmp_path), warehouse_dir)
    write_raw_files(tmp_path, {**tables, ORDERS: tables[ORDERS] + tables[ORDERS][:2]})
    with pytest.raises(DataQualityError, match=r"repeated in: orders \(2\)"):
        rebuild.rebuild_warehouse(spark, str(tmp_path), warehouse_dir)

    published = rebuild.open_published(spark.newSession(), warehouse_dir)
    assert tuple(published) == warehouse.RELATIONS
    assert published["users"].count() == published[warehouse.MODEL_TABLE].count() == 400
    assert (
        published["users"].filter("user_id = 'u0'").first().acquisition_channel
        == channel
    )


def test_rejected_batch_is_fully_parsed_but_not_written(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    tables = build_clean_tables()
    tables[ORDERS] *= 2
    write_raw_files(tmp_path, tables)
    with measured(spark, tmp_path) as metrics:
        audit_df = rebuild.attempt_rebuild(spark, str(tmp_path), warehouse_dir)
    assert (
        metrics.written == audit_df.filter("NOT published").count() == len(FEED_SCHEMAS)
    )

    # Inject a synthetic malformed timestamp.
    tables[EVENTS][0] = (0, "u0", "s", "purchase", "noon", at())
    write_raw_files(tmp_path, tables)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        rebuild.attempt_rebuild(spark, str(tmp_path), warehouse_dir)


def test_batch_modified_after_validation_is_not_published(spark, tmp_path, monkeypatch):
    warehouse_dir = str(tmp_path / "warehouse")
    tables = build_clean_tables()
    write_raw_files(tmp_path, tables)
    orders_path = tmp_path / "orders.csv"
    csv_with_duplicate = (
        orders_path.read_text() + orders_path.read_text().splitlines()[-1]
    )
    monkeypatch.setattr(
        rebuild,
        "store_warehouse",
        lambda *_: orders_path.write_text(csv_with_duplicate),
    )
    with pytest.raises(DataQualityError, match="orders.csv changed"):
        rebuild.attempt_rebuild(spark, str(tmp_path), warehouse_dir)
    assert rebuild.open_published(spark, warehouse_dir) == {}


def test_launch_review_overwrites_outputs_and_lists_failed_checks(
    spark, odd_dir, sample_dir, tmp_path
):
    queries.launch_review(spark, odd_dir, str(tmp_path))
    rows = queries.launch_review(spark, sample_dir, str(tmp_path)).collect()
    verdicts = {
        record["experiment_id"]: record
        for record in documents(tmp_path / "verdicts.json")
    }
    assert set(verdicts) == {row.experiment_id for row in rows}
    for row in rows:
        failed_checks = verdicts[row.experiment_id]["failed_checks"]
        assert bool(failed_checks) == (row.verdict in ("invalid", "harmful"))
        assert ("sample_ratio" in failed_checks) != row.srm_passed
        assert ("conversion" in failed_checks) == (row.conversion_z < -1.96)
    bots_df, members_df = (
        spark.read.parquet(f"{tmp_path}/{t}") for t in ("bots", "member_outcomes")
    )
    assert not bots_df.isEmpty() and members_df.join(bots_df, "user_id").isEmpty()


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def shared_session(self, spark, monkeypatch):
        monkeypatch.setattr(cli, "create_session", lambda master: spark)

    def test_raw_readout_produces_decision_from_csv_files(self, tmp_path, capsys):
        write_raw_files(tmp_path, build_clean_tables())
        options = ["--mde", "0.2", "--strict"]
        assert (
            cli.main(["raw-readout", str(tmp_path), f"{tmp_path}/out", *options]) == 0
        )
        assert "0 lines were rejected" in capsys.readouterr().out
        [decision] = documents(tmp_path / "out" / "decisions.json")
        assert (decision["treatment_rate"], decision["recommendation"]) == (0.4, SHIP)

    def test_strict_raw_readout_publishes_nothing_on_duplicate_key(
        self, tmp_path, capsys
    ):
        tables = build_clean_tables()
        tables[USERS].append(("u0", at(), "email", "tablet", "DE"))
        write_raw_files(tmp_path, tables)
        assert (
            cli.main(["raw-readout", str(tmp_path), f"{tmp_path}/out", "--strict"]) == 1
        )
        assert "duplicate_key in users (1)" in capsys.readouterr().err
        assert not (tmp_path / "out").exists()

    def test_required_sample_size_accepts_custom_baseline(
        self, spark, clean_dir, tmp_path
    ):
        options = ["--baseline", "0.18", "--output", str(tmp_path)]
        assert cli.main(["query", "required_sample_size", clean_dir, *options]) == 0
        sample_sizes_df = spark.read.parquet(f"{tmp_path}/result")
        assert (
            sample_sizes_df.filter("mde_basis_points = 250").first().required_users
            == 3_904
        )

    def test_strict_failure_returns_nonzero_exit_code(self, odd_dir, tmp_path, capsys):
        assert cli.main(["readout", odd_dir, str(tmp_path), "--strict"]) == 1
        assert "invalid_variant" in capsys.readouterr().err

    def test_query_writes_result_to_output_dir(self, spark, odd_dir, tmp_path):
        assert (
            cli.main(["query", "user_revenue", odd_dir, "--output", str(tmp_path)]) == 0
        )
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/result"), "user_revenue", odd_dir
        )

    def test_query_forwards_supported_options_and_rejects_others(self, odd_dir, capsys):
        assert (
            cli.main(
                ["query", "assign_variants", odd_dir, "--experiment-id", "new_menu"]
            )
            == 0
        )
        assert "new_menu" in capsys.readouterr().out
        with pytest.raises(SystemExit, match="no setting for: as_of, design"):
            cli.main(
                [
                    "query",
                    "user_revenue",
                    odd_dir,
                    "--as-of",
                    "2025-04-01",
                    "--mde",
                    "0.1",
                ]
            )

    def test_list_prints_queries_with_descriptions(self, capsys):
        assert cli.main(["list"]) == 0
        assert "user_revenue: Count and add up" in capsys.readouterr().out
