import json
from datetime import date

import pytest

from roadledger import catalog
from roadledger.cli import main
from roadledger.sources.store import HistoryUnavailable, Store
from roadledger.sources.tables import read_table
from tests.support import at, sorted_tuples, tuples


def test_nightly_load_supports_time_travel_query(source_of, tmp_path, capsys):
    source = source_of(
        trips=[(1, 1, 1, 1, "2026-06-01 08:00", "2026-06-01 09:00")],
        deliveries=[(5, 1, None, None, None, 10)],
    )
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert (
        main(
            [
                "nightly-load",
                "--source",
                source,
                *warehouse_args,
                "--run-time",
                "2026-06-02T02:00",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["records_loaded"] == 1

    main(
        [
            "sql",
            *warehouse_args,
            "--as-of",
            "2026-06-03",
            "--statement",
            "SELECT tracking_number FROM fact_deliveries",
        ]
    )
    assert "TRK-5" in capsys.readouterr().out


def test_time_travel_beyond_retention_fails_even_before_snapshot_cleanup(
    spark, tmp_path
):
    for day in ("2026-06-01", "2026-07-02"):
        with Store(spark, str(tmp_path)).begin("load", at(day)) as batch:
            batch.replace("members", spark.range(1))
    query_args = [
        "sql",
        "--warehouse",
        str(tmp_path),
        "--statement",
        "SELECT * FROM members",
        "--as-of",
    ]
    assert main([*query_args, "2026-06-02"]) == 0
    for beyond_retention_args in (
        ["2026-06-01T23:59"],
        ["2026-06-02", "--now", "2026-07-03"],
    ):
        with pytest.raises(HistoryUnavailable, match="30 days"):
            main([*query_args, *beyond_retention_args])


@pytest.mark.parametrize(
    "command, printed",
    [
        (
            "merge-updates --warehouse {folder} --run-time 2026-07-01",
            '"vehicle_master": 11',
        ),
        ("build-star --warehouse {folder} --run-time 2026-07-01", '"dim_time": 1440'),
        ("refresh-star --warehouse {folder} --run-time 2026-07-01", '"driver_history"'),
        (
            "stage-payloads --warehouse {folder} --run-time 2026-07-01",
            '"staging_unreadable"',
        ),
        ("conform --output {folder} --run-time 2026-07-01", '"conform_rejects"'),
        ("quarantine --output {folder}", "weight_out_of_range"),
        (
            "summarize --output {folder} --run-time 2026-07-01",
            "validations_passed | false",
        ),
        ("migrate --target {folder}", "differing_rows"),
    ],
)
def test_jobs_print_output_summary(awkward, tmp_path, capsys, command, printed):
    assert (
        main(
            [
                *(arg.format(folder=tmp_path) for arg in command.split()),
                "--source",
                awkward,
            ]
        )
        == 0
    )
    assert printed in capsys.readouterr().out


def test_expire_lists_obsolete_directories(spark, tmp_path, capsys):
    for day in ("2026-01-01", "2026-02-01"):
        with Store(spark, str(tmp_path)).begin("load", at(day)) as batch:
            batch.replace("members", spark.range(1))
    main(["expire", "--warehouse", str(tmp_path), "--now", "2026-07-01"])
    assert capsys.readouterr().out.splitlines() == [
        str(folder) for folder in tmp_path.glob("members/0-*")
    ]


def test_failed_checks_return_nonzero_exit_code(awkward, empty):
    assert (
        main(["check", "--source", awkward]),
        main(["check", "--source", empty]),
    ) == (1, 0)


def test_backup_and_restore_round_trip(spark, awkward, tmp_path):
    archive = str(tmp_path / "archive")
    target = str(tmp_path / "restored")
    main(
        ["back-up", "--source", awkward, "--archive", archive, "--compression", "gzip"]
    )
    main(["restore", "--archive", archive, "--target", target])
    for name in ("maintenance", "app_events"):
        assert sorted_tuples(read_table(spark, target, name)) == sorted_tuples(
            read_table(spark, awkward, name)
        )


def test_query_writes_result(spark, awkward, tmp_path):
    main(
        [
            "query",
            "--name",
            "vehicle_activity",
            "--source",
            awkward,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_only_date_dependent_queries_accept_as_of(spark, source_of, tmp_path):
    source = source_of(drivers=[{"driver_id": 1, "license_expiry": "2030-01-31"}])
    options = [
        "--source",
        source,
        "--as-of",
        "2030-01-01",
        "--output",
        str(tmp_path / "out"),
    ]
    main(["query", "--name", "expiring_licenses", *options])
    assert tuples(
        spark.read.parquet(str(tmp_path / "out")).select("license_expiry")
    ) == [(date(2030, 1, 31),)]
    with pytest.raises(SystemExit, match="does not take as_of"):
        main(["query", "--name", "trips_by_status", *options])


def test_stream_exports_result(spark, source_of, tmp_path):
    source = source_of(
        app_events=[(1, "2026-06-01", "2026-06-01", "verify", '{"delivery_id": 4}')] * 2
    )
    path_args = [
        "--source",
        source,
        "--output",
        str(tmp_path / "job"),
        "--export",
        str(tmp_path / "out"),
    ]
    main(["stream", "--job", "verify-deliveries", *path_args])
    assert tuples(spark.read.parquet(str(tmp_path / "out")).select("outcome")) == [
        ("not_found",)
    ]


def test_trained_model_predicts_on_new_source(spark, source_of, tmp_path):
    routes = [{"route_id": 1, "distance_km": 200}]
    train_source = source_of(
        routes=routes,
        trips=[(n, None, None, 1, "2026-01-01", None, 30) for n in range(5)],
    )
    new_source = source_of(
        routes=routes,
        trips=[(8, None, None, 1, "2026-08-31"), (9, None, None, 1, "2026-09-01")],
    )
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "out")
    main(
        [
            "train",
            "--model",
            "fuel",
            "--source",
            train_source,
            "--output",
            model_path,
            "--holdout-start",
            "2026-04-01",
        ]
    )
    path_args = [
        "--trained",
        model_path,
        "--source",
        new_source,
        "--output",
        output_path,
    ]
    main(["predict", "--model", "fuel", *path_args, "--since", "2026-09-01"])
    assert tuples(spark.read.parquet(output_path)) == [(9, 30)]


def test_published_reports_can_be_queried(source_of, tmp_path, capsys):
    source = source_of(vehicles=[(1, None, "Rickshaw")])
    main(
        [
            "reports",
            "--source",
            source,
            "--output",
            str(tmp_path),
            "--report-date",
            "2026-07-01",
        ]
    )
    assert json.loads(capsys.readouterr().out)["fleet_composition"] == 1
    main(
        [
            "sql",
            "--warehouse",
            str(tmp_path / "2026-07-01"),
            "--statement",
            "SELECT * FROM fleet_composition",
        ]
    )
    assert "Rickshaw" in capsys.readouterr().out


def test_every_query_is_listed_with_a_description(capsys):
    main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys()


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["check"],
        ["query", "--name", "nothing", "--source", "."],
        ["--conf", "bare", "list-queries"],
        ["expire", "--warehouse", ".", "--now", "2026-07-01T02:00+02:00"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
