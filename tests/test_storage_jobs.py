from datetime import date
from uuid import uuid4

import pytest

from roadledger.defaults import RUN_TIME
from roadledger.plans.reports import queries as reports
from roadledger.plans.storage import backup, clustering, cutover, migration
from roadledger.sources.layout import BucketSpec
from roadledger.sources.store import Batch, Store
from roadledger.sources.tables import IncompleteMigration
from tests.support import add_file, get_executed_plan, tuples


def test_failed_migration_resumes_from_incomplete_table(
    spark, awkward_tables, source_of, tmp_path, monkeypatch
):
    source = source_of(**awkward_tables)
    target = str(tmp_path)
    original_commit = Batch.commit

    def fail_on_trips(batch: Batch) -> None:
        if "trips" in batch:
            raise ConnectionError
        original_commit(batch)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Batch, "commit", fail_on_trips)
        migration.migrate(spark, source, target)
    assert list(Store(spark, target).snapshot().tables) == [
        "vehicles",
        "drivers",
        "routes",
    ]
    with pytest.raises(IncompleteMigration, match="trips, deliveries, maintenance"):
        reports.fleet_composition(spark, target)
    assert migration.migrate(spark, source, target) == [
        "trips",
        "deliveries",
        "maintenance",
    ]
    assert migration.migrate(spark, source, target) == []
    assert tuples(reports.driver_workload(spark, target)) == tuples(
        reports.driver_workload(spark, source)
    )

    add_file(source, "routes", [(404,)])
    mismatches_df = migration.reconcile(spark, source, target).filter(
        "differing_rows > 0"
    )
    [row] = mismatches_df.collect()
    assert (row.table_name, row.source_rows - row.target_rows, row.differing_rows) == (
        "routes",
        1,
        1,
    )


def test_cutover_fails_when_source_changes_after_migration(spark, source_of, tmp_path):
    source = source_of(vehicles=[(1, None, "Van")])
    target = str(tmp_path / "target")
    migration.migrate(spark, source, target)
    add_file(source, "vehicles", [(2, None, "Van")])
    with pytest.raises(
        cutover.CutoverMismatchError,
        match="{'fleet_composition': 2, 'maintenance_cost_per_km': 1}",
    ):
        cutover.validate_cutover(
            spark, source, target, str(tmp_path / "output"), RUN_TIME
        )


def test_verification_fails_when_archive_differs_from_source(
    spark, source_of, tmp_path
):
    backup.back_up(
        spark, source_of(vehicles=[(1, "")], drivers=[(1, "E1")]), str(tmp_path)
    )
    with pytest.raises(backup.ArchiveMismatchError, match="{'vehicles': 2}"):
        backup.verify(
            spark, source_of(vehicles=[(1, None)], drivers=[(1, "E1")]), str(tmp_path)
        )


def test_daily_report_prunes_partitions(spark, awkward, tmp_path):
    tables = clustering.cluster_tables(spark, awkward, str(tmp_path))

    def run_report() -> list[tuple]:
        report_df = clustering.count_daily_driver_deliveries(
            tables["trips"], tables["deliveries"], date(2026, 6, 1), date(2026, 5, 1)
        )
        return tuples(report_df.orderBy("delivered_date", "driver_id"))

    expected = run_report()
    pruned_partition_globs = (
        "deliveries/is_delivered=false/*",
        "deliveries/*/delivered_month=2026-03-01",
        "trips/departure_month=2025-*",
    )
    for partition_glob in pruned_partition_globs:
        files = list(tmp_path.glob(f"{partition_glob}/*.parquet"))
        assert files
        for file in files:
            file.write_text("made unreadable for the test")
    assert expected and run_report() == expected


def test_bucketed_join_avoids_shuffle(spark, awkward, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    buckets = {
        name: BucketSpec(f"{name}_{uuid4().hex}", "trip_id", 2)
        for name in ("trips", "deliveries")
    }
    tables = clustering.cluster_tables(spark, awkward, str(tmp_path), buckets)
    plan = get_executed_plan(
        tables["deliveries"]
        .join(tables["trips"], "trip_id")
        .select("delivery_id", "route_id")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
