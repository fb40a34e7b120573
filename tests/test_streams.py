"""Check that streaming results match batch results despite micro-batching, reordering, duplicates and restarts."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadledger.sources.schemas import SCHEMAS
from roadledger.sources.store import Store
from roadledger.sources.tables import read_stream
from roadledger.statements import statement
from roadledger.streaming import deliveries, dispatch, sinks, vehicles
from roadledger.streaming.live import stream_live_estimates
from roadledger.streaming.sinks import AppendedTable, EventLog, KeyedTable
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    count_plan_node_rows,
    sorted_tuples,
    tuples,
    write_source,
)

JOBS = {
    "stream_verify_deliveries": deliveries.VerifyDeliveries,
    "stream_status_upsert": deliveries.StatusUpsert,
    "stream_mark_verification": deliveries.MarkVerification,
    "stream_vehicle_tracking": vehicles.VehicleTracking,
    "stream_eta_refresh": vehicles.EtaRefresh,
    "stream_deviation_alerts": vehicles.DeviationAlerts,
    "stream_deviation_episodes": vehicles.DeviationEpisodes,
    "stream_vehicle_sessions": vehicles.VehicleSessions,
    "stream_dispatch_state": dispatch.DispatchState,
}


def make_failing_job(job_type: type, after_commit: bool) -> type:
    """Return a job subclass that fails just before or after the store commit, so Spark never commits the batch."""

    class FailingJob(job_type):
        def apply(self, df, batch):
            super().apply(df, batch)
            if after_commit:
                batch.commit()
            raise ConnectionError("stopped on purpose")

    return FailingJob


@pytest.fixture(scope="module")
def troubled_runs(spark, awkward_tables, tmp_path_factory):
    """Run each job on early events, later events with failures, an empty file, then late and duplicate events."""

    def run_job(job_type: type, base_dir: Path):
        events = sorted(awkward_tables[job_type.events], key=lambda event: event[1])
        late_and_duplicate_events = [
            event for event in events if event[0] % 3 == 0
        ] + events[::7]
        on_time_events = [event for event in events if event[0] % 3]
        midpoint = len(on_time_events) // 2
        source = write_source(
            base_dir / "source",
            **{**awkward_tables, job_type.events: on_time_events[:midpoint]},
        )
        job_args = spark, source, str(base_dir / "output")

        job_type(*job_args).catch_up()
        add_file(source, job_type.events, on_time_events[midpoint:])
        for after_commit in (False, True):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                make_failing_job(job_type, after_commit)(*job_args).catch_up()
        add_file(source, job_type.events, [])
        add_file(source, job_type.events, late_and_duplicate_events)
        job = job_type(*job_args, max_batch_bytes=1)
        return job, job.catch_up()

    with pytest.MonkeyPatch.context() as patched, ThreadPoolExecutor(
        max_workers=len(JOBS)
    ) as pool:
        patched.setattr("roadledger.streaming.sinks.MERGED_TOGETHER", 3)
        return {
            name: pool.submit(run_job, job_type, tmp_path_factory.mktemp(name))
            for name, job_type in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_restarts(troubled_runs, awkward, name):
    job, result_df = troubled_runs[name].result()
    assert job.store.version() == 4
    assert_matches_sql(result_df, awkward, statement(name))


def test_outbox_contains_one_json_message_per_alert(troubled_runs):
    job, alerts_df = troubled_runs["stream_deviation_alerts"].result()
    files = [
        Path(urlparse(uri).path)
        for uri in job.outbox.unsent(job.store.snapshot()).inputFiles()
    ]
    lines = [line for file in files for line in file.read_text().splitlines()]
    messages = sorted(
        (message["alert_id"], message["driver_id"])
        for message in map(json.loads, lines)
    )
    assert messages == sorted_tuples(alerts_df.select("alert_id", "driver_id"))


def ping(event_id: int, minute: int, lat: float) -> tuple:
    sent_at = at("2026-06-01 12:00") + timedelta(minutes=minute)
    return event_id, sent_at, sent_at, 1, None, 1, (lat, 0.0), (9.0, 0.0), 111.0


def test_late_ping_merges_two_sessions(spark, source_of, tmp_path):
    source = source_of(
        gps_pings=[
            ping(1, -20, 1.0),
            ping(2, 0, 2.0),
            ping(3, 60, 3.0),
            ping(4, 80, 4.0),
            ping(5, 111, 5.0),
        ]
    )
    job = vehicles.VehicleSessions(spark, source, str(tmp_path))
    assert [row[3:] for row in sorted_tuples(job.catch_up())] == [
        (2, 0, 111),
        (2, 0, 111),
        (1, 0, 0),
    ]
    add_file(source, "gps_pings", [ping(6, 30, 1.0)])
    assert [row[3:] for row in sorted_tuples(job.catch_up())] == [
        (5, 0, 555),
        (1, 0, 0),
    ]


def test_outbox_retains_messages_until_acknowledged(spark, source_of, tmp_path):
    source = source_of(routes_waypoints=[(1, [(1.0, 0.0)])])

    def restart_with_pings(*pings: tuple) -> list[str]:
        for ping_row in pings:
            add_file(source, "gps_pings", [ping_row])
        job = vehicles.DeviationAlerts(spark, source, str(tmp_path), max_batch_bytes=1)
        job.catch_up()
        job.store.expire(at("2030-01-01"))
        return [
            alert_id for alert_id, *_ in sorted_tuples(job.store.read(job.outbox.name))
        ]

    store = Store(spark, str(tmp_path))
    assert restart_with_pings(ping(1, 0, 2.0), ping(2, 1, 2.0)) == ["DEV-1", "DEV-2"]
    sender_snapshot = store.snapshot()
    outbox_dirs = {
        f"{store.root}/{part.folder}" for part in sender_snapshot.parts("alert_outbox")
    }
    assert restart_with_pings(ping(1, 0, 2.0), ping(3, 2, 2.0)) == [
        "DEV-1",
        "DEV-2",
        "DEV-3",
    ]
    assert outbox_dirs.isdisjoint(store.unused_folders())

    vehicles.DeviationAlerts.outbox.acknowledge(sender_snapshot)
    assert vehicles.DeviationAlerts.outbox.unsent(store.snapshot()).count() == 1
    assert restart_with_pings(ping(2, 1, 2.0), ping(4, 3, 2.0)) == ["DEV-3", "DEV-4"]
    assert outbox_dirs <= set(store.unused_folders())


def test_app_events_update_positions_and_raise_alerts_like_pings(
    spark, source_of, tmp_path
):
    def make_app_event(
        event_id: int, minute: int, event_type: str, vehicle_id, lat: float
    ) -> tuple:
        coords = {
            "current_location": {"lat": lat, "lon": 0},
            "destination": {"lat": 9, "lon": 0},
        }
        return (
            *ping(event_id, minute, lat)[:3],
            event_type,
            json.dumps({"vehicle_id": vehicle_id, "route_id": 1, **coords}),
        )

    events = [
        make_app_event(9, 0, "eta", 1, 7),
        make_app_event(1, 0, "deviation", 1, 3),
        make_app_event(2, 0, "deviation", "1", 3),
    ]
    events += [
        make_app_event(3, 0, "deviation", 2, 1),
        make_app_event(4, 0, "eta", 3, 8),
    ]
    source = source_of(
        routes_waypoints=[(1, [(1.0, 0.0)])],
        gps_pings=[ping(1, 0, 2.0)],
        app_events=events * 2,
    )
    job = dispatch.DispatchState(spark, source, str(tmp_path))
    columns = (
        "vehicle_id",
        "feed",
        "distance_remaining_km",
        "gps_alerts",
        "app_alerts",
        "messages",
    )
    assert sorted_tuples(job.catch_up().select(*columns)) == [
        (None, None, None, 0, 1, 1),
        (1, "gps", 777, 1, 1, 2),
        (3, "app", 111, 0, 0, 0),
    ]
    add_file(source, "app_events", [make_app_event(5, 1, "eta", 1, 7), events[1]])
    assert tuples(job.catch_up().filter("vehicle_id = 1").select(*columns)) == [
        (1, "app", 222, 1, 1, 2)
    ]


@pytest.mark.parametrize(
    "name", ["stream_vehicle_sessions", "stream_mark_verification"]
)
def test_log_scans_and_part_counts_stay_bounded_with_late_events(
    spark, source_of, tmp_path, monkeypatch, name
):
    def make_event(key: int, minute: int, received_minute: int) -> tuple:
        event_id = minute * 100 + key
        sent_at = ping(0, minute, 0)[1]
        received_at = ping(0, received_minute, 0)[1]
        if name == "stream_vehicle_sessions":
            return (
                event_id,
                sent_at,
                received_at,
                key,
                None,
                1,
                (1 + minute % 7 / 10, 1.0),
            )
        event_type = "mark" if minute % 60 == 0 else "verify"
        return (
            event_id,
            sent_at,
            received_at,
            event_type,
            json.dumps({"delivery_id": key, "status": "delivered"}),
        )

    # Three days of history, then micro-batches with one event per key and one that is nearly three days late.
    keys, job_type = range(1, 41), JOBS[name]
    history = [
        make_event(key, minute, minute) for minute in range(0, 4320, 5) for key in keys
    ]
    source = source_of(**{job_type.events: history})
    for late_key, minute in enumerate(range(4320, 4365, 5), 1):
        add_file(
            source,
            job_type.events,
            [
                *(make_event(k, minute, minute) for k in keys),
                make_event(late_key, 62, minute),
            ],
        )

    scanned_row_counts = []
    original_around = EventLog.around

    def spy_around(log, state, events, margin):
        result_df = original_around(log, state, events, margin)
        scanned_row_counts.append(count_plan_node_rows(result_df, "FileScan"))
        return result_df

    monkeypatch.setattr(EventLog, "around", spy_around)
    monkeypatch.setattr(sinks, "MERGED_TOGETHER", 3)
    monkeypatch.setattr(sinks, "PAGE_ROWS", 100)
    job = job_type(spark, source, str(tmp_path), max_batch_bytes=1)
    assert_matches_sql(job.catch_up(), source, statement(name))
    assert len(scanned_row_counts) == 9 and max(scanned_row_counts) < len(history) / 15
    assert all(len(table.parts) <= 3 for table in job.store.snapshot().tables.values())


def test_file_with_old_modification_time_is_not_skipped(spark, source_of, tmp_path):
    source = source_of(gps_pings=[ping(1, 0, 1.0)])
    job = vehicles.EtaRefresh(spark, source, str(tmp_path))
    job.catch_up()
    add_file(source, "gps_pings", [ping(2, 1, 2.0)])
    os.utime(max(Path(source, "gps_pings.parquet").iterdir()), (1, 1))
    assert tuples(job.catch_up().select("pings", "event_id")) == [(2, 2)]


def test_job_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "gps_pings.parquet").mkdir()
    assert (
        vehicles.VehicleTracking(spark, str(tmp_path), str(tmp_path / "output"))
        .catch_up()
        .isEmpty()
    )


def test_job_accepts_custom_input_stream(spark, frame, source_of, tmp_path):
    frame(SCHEMAS["gps_pings"], [ping(1, 0, 1.0), ping(2, 1, 2.0)]).write.json(
        str(tmp_path / "feed")
    )
    stream_df = spark.readStream.json(str(tmp_path / "feed"), SCHEMAS["gps_pings"])
    job = vehicles.DeviationAlerts(
        spark, source_of(routes_waypoints=[(1, [(1.0, 0.0)])]), str(tmp_path / "output")
    )
    job.start(feed=stream_df).awaitTermination()
    assert tuples(
        job.store.read(job.outbox.name).select("alert_id", "deviation_km")
    ) == [("DEV-2", 111)]


def test_time_range_read_skips_non_overlapping_parts(spark, frame, tmp_path):
    table = AppendedTable("events", ["moment"])
    schema = "id int, moment timestamp_ntz"
    store = Store(spark, str(tmp_path))
    with store.begin() as batch:
        table.add(batch, frame(schema, [(1, "2026-01-01")]))
        table.add(
            batch, frame(schema, [(2, "2026-02-01"), (3, "2026-02-09")]).coalesce(1)
        )
    result_df = table.read(
        store.snapshot(), moment=(at("2026-01-15"), at("2026-02-01"))
    )
    assert tuples(result_df.select("id")) == [(2,)] and len(result_df.inputFiles()) == 1


def test_parts_are_compacted_by_generation_regardless_of_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MERGED_TOGETHER", 2)
    table = AppendedTable("events")
    batch = Store(spark, str(tmp_path)).begin()
    for row_id in range(11):
        table.add(batch, spark.range(row_id, row_id + 1, numPartitions=1))
    assert [part.rows for part in batch.parts(table.name)] == [4, 4, 2, 1]
    assert sorted_tuples(table.read(batch)) == [(row_id,) for row_id in range(11)]


def test_inactive_days_are_read_without_reaggregation(
    spark, frame, tmp_path, monkeypatch
):
    aggregation_inputs = []

    def sum_counts(df):
        aggregation_inputs.append(df)
        return df.groupBy("moment").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(sinks, "MERGED_TOGETHER", 2)
    table = AppendedTable("counts", ["moment"], sum_counts)
    batch = Store(spark, str(tmp_path)).begin()
    for day in range(11, 20):
        table.add(
            batch,
            frame(
                "moment timestamp_ntz, n long",
                [(f"2026-01-{day - lag}", 1) for lag in (0, 1)],
            ),
        )
    assert [n for _, n in sorted_tuples(table.read(batch))] == [1, *[2] * 8, 1]
    assert tuples(aggregation_inputs[-1]) == [(at("2026-01-18"), 1)] * 2


def test_keyed_table_compacts_when_changes_outnumber_base_rows(spark, frame, tmp_path):
    table = KeyedTable("states", ["id"])
    store = Store(spark, str(tmp_path))

    def upsert(rows: list[tuple], deleted_rows: list[tuple]) -> int:
        with store.begin() as batch:
            table.upsert(
                batch,
                frame("id int, state string", rows),
                frame("id int, state string", deleted_rows),
            )
        return len(batch.parts(table.name))

    assert upsert([(n, "old") for n in range(4)], []) == 1
    assert upsert([(0, "new")], [(0, "old"), (1, "old")]) == 2
    assert sorted_tuples(table.read(store.snapshot())) == [
        (0, "new"),
        (2, "old"),
        (3, "old"),
    ]
    assert upsert([(2, "new")], []) == 1
    assert sorted_tuples(table.read(store.snapshot())) == [
        (0, "new"),
        (2, "new"),
        (3, "old"),
    ]


def test_live_estimates_emit_closed_windows_without_duplicates(
    spark, source_of, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "America/Bogota"})
    source = source_of(
        gps_pings=[
            ping(1, 0, 6.0),
            ping(2, 4, 7.0),
            ping(2, 4, 7.0),
            ping(3, 5, 8.0),
            ping(4, 16, 8.5),
        ]
    )
    writer = stream_live_estimates(
        read_stream(spark, source, "gps_pings")
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), "parquet", checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    assert tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, at("2026-06-01 12:00"), 2, 2, 222, at("2026-06-01 14:04"))
    ]
