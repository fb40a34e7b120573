import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from roadledger.session import run_concurrently
from roadledger.sources import scratch
from roadledger.sources.archive import read_archive, write_archive
from roadledger.sources.schemas import SCHEMAS
from roadledger.sources.store import HistoryUnavailable, Store
from roadledger.sources.tables import (
    SHORT_TIME_NAMES,
    JdbcSource,
    ParquetSource,
    read_table_snapshot,
    read_table,
    write_table,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import at, sorted_tuples, tuples


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def ids(df) -> list[int]:
    return [value for value, in sorted_tuples(df.select("id"))]


def test_batch_commit_is_atomic(spark, store):
    store.publish("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.begin() as batch:
        batch.replace("a", spark.range(5, 7))
        batch.append("b", spark.range(3))
        assert ids(batch.read("a")) == [5, 6]
        raise ZeroDivisionError
    assert ids(store.read("a")) == [0] and "b" not in store.snapshot()

    with store.begin() as batch:
        batch.insert_new("a", spark.range(3), "id")
    assert ids(store.read("a")) == [0, 1, 2] and store.snapshot().count("a") == 3


def test_commit_fails_on_concurrent_write_conflict(spark, store):
    stale_batch = store.begin()
    stale_batch.append("a", spark.range(9))
    store.publish("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_batch.commit()
    assert ids(store.read("a")) == [0]


def test_finds_latest_version_after_each_commit(store):
    for version in range(-1, 10):
        assert store.version() == version
        store.begin().commit()


def test_time_travel_reads_snapshots_until_they_expire(spark, store):
    for day in (1, 2, 3):
        with store.begin("load", at(f"2026-01-0{day}")) as batch:
            batch.append("facts", spark.range(day, day + 1))
            batch.replace("members", spark.range(day, day + 1))
    assert ids(store.at(at("2026-01-01 23:59")).read("members")) == [1]
    assert store.unused_folders() == []

    store.expire(before=at("2026-01-02 12:00"))
    assert ids(store.at(at("2026-01-02")).read("facts")) == [1, 2]
    for timestamp in ("2025-12-31", "2026-01-01"):
        with pytest.raises(HistoryUnavailable):
            store.at(at(timestamp))
    [unused] = map(Path, store.unused_folders())
    assert unused.parent.name == "members" and unused.exists()
    for stale_timestamp in ("2026-01-02 12:00", "2026-01-03"):
        with pytest.raises(ValueError, match="later"):
            store.begin("load", at(stale_timestamp))


def test_metrics_are_collected_during_write(spark, store):
    df, metrics = scratch.materialize_with_totals(
        spark.range(5).orderBy(desc("id")), "few", top=F.max("id")
    )
    assert (ids(df), metrics) == ([0, 1, 2, 3, 4], {"top": 4})
    assert (
        scratch.materialize_with_count(
            df.filter("id < 0").distinct().join(df, "id"), "none"
        )[1]
        == 0
    )

    batch = store.begin()
    part = batch.append("a", df, total=F.sum("id"))
    assert (part.rows, part.notes) == (5, {"total": "10"})
    assert batch.append("a", df.filter("false")).rows == 0 and batch.parts("a") == [
        part
    ]


def test_metrics_fall_back_to_written_files_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr("roadledger.sources.folders.OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: time.sleep(5) or {"rows": -1})
    )
    assert scratch.materialize_with_count(spark.range(7), "unobserved")[1] == 7


def test_retried_task_rows_are_written_and_counted_once(spark, store):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("failed on purpose")

    stored_df = store.publish(
        "a", spark.range(0, 50_000, numPartitions=2).mapInArrow(fail_once, "id bigint")
    )
    assert store.snapshot().count("a") == stored_df.count() == 50_000


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = scratch.materialize(spark.range(2), "lasting")
    with scratch.scratch_scope(spark):
        run_concurrently(
            spark,
            {"in a thread": lambda: scratch.materialize(spark.range(1), "passing")},
        )
        assert list(checkpoint_dir.glob("*/passing-*"))
    assert not list(checkpoint_dir.glob("*/passing-*")) and ids(outer_scope_df) == [
        0,
        1,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_source_column_mapping_round_trips(spark, awkward, tmp_path):
    trips_df = read_table(spark, awkward, "trips")
    parquet_source = ParquetSource(str(tmp_path), SHORT_TIME_NAMES)
    write_table(trips_df, parquet_source, "trips")
    assert "arrival_time" in spark.read.parquet(f"{tmp_path}/trips.parquet").columns
    assert sorted_tuples(read_table(spark, parquet_source, "trips")) == sorted_tuples(
        trips_df
    )


def test_jdbc_read_partitions_by_id_and_casts_to_schema(spark, frame, monkeypatch):
    requests = []

    def fake_load(self, session, options):
        requests.append(options)
        if "MIN(trip_id)" in options["dbtable"]:
            return frame("lowest int, highest int", [(3, 900)])
        return frame(
            SCHEMAS["trips"].replace("bigint", "int").replace("_datetime", "_time"),
            [(3,)],
        )

    monkeypatch.setattr(JdbcSource, "_load", fake_load)
    # Dummy URL and password; no connection is opened.
    jdbc_source = JdbcSource(
        "jdbc:postgresql://example.invalid/fleet",
        {"password": "made-up"},
        SHORT_TIME_NAMES,
        4,
    )
    assert (
        read_table(spark, jdbc_source, "trips").dtypes
        == frame(SCHEMAS["trips"], []).dtypes
    )
    partitioning = {
        "partitionColumn": "trip_id",
        "lowerBound": "3",
        "upperBound": "900",
        "numPartitions": "4",
    }
    assert {
        **partitioning,
        "dbtable": "trips",
        "password": "made-up",
    }.items() <= requests[-1].items()
    assert "made-up" not in repr(jdbc_source)


def test_jdbc_write_sets_batch_size_and_limits_connections(frame, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: None)
    # Dummy URL; no connection is opened.
    jdbc_source = JdbcSource(
        "jdbc:postgresql://example.invalid/fleet", connections=3, batch_rows=500
    )
    write_table(frame(SCHEMAS["routes"], [(1,)]), jdbc_source, "routes")
    assert {
        "dbtable": "routes",
        "numPartitions": 3,
        "batchsize": "500",
    }.items() <= captured.items()


def test_jdbc_url_uses_credentials_from_environment(spark, frame, monkeypatch):
    def fake_load(self, session, options):
        return frame(
            SCHEMAS["customer_types"], [(options["user"], options.get("password"))]
        )

    monkeypatch.setattr(JdbcSource, "_load", fake_load)
    # Dummy URL and user; no connection is opened.
    monkeypatch.setenv("ROADLEDGER_DB_USER", "made-up")
    monkeypatch.delenv("ROADLEDGER_DB_PASSWORD", raising=False)
    df = read_table_snapshot(
        spark, "jdbc:postgresql://example.invalid/fleet", "customer_types"
    )
    assert tuples(df) == [("made-up", None)] and df.inputFiles()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_archive_round_trips_and_rejects_overwrite(spark, frame, tmp_path, file_format):
    schema = "id bigint, text string, amount decimal(10,2), moment timestamp_ntz, day date, flag boolean, last string"
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        " ",
        ",",
        '\\"',
        '"\\',
        "%25",
        "\x85\u2028\x1a",
        "😀" * 100_000,
    ]
    rows = [(n, text, None, None, None, None, text) for n, text in enumerate(texts)] + [
        (
            -(2**63),
            "",
            "-0.10",
            "0001-01-01 00:00:00.000001",
            "0001-01-01",
            False,
            None,
        ),
        (
            2**63 - 1,
            None,
            "99999999.99",
            "9999-12-31 23:59:59.999999",
            "1582-10-10",
            True,
            "",
        ),
    ]
    original_df = frame(schema, rows)
    path = str(tmp_path / "archive")
    write_archive(original_df, path, file_format)
    assert sorted_tuples(read_archive(spark, path, file_format, schema)) == sorted(
        tuples(original_df)
    )
    with pytest.raises(AnalysisException):
        write_archive(original_df, path, file_format)
