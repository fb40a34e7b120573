"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from roadledger import catalog
from roadledger.defaults import RUN_TIME
from roadledger.operators import nearest
from roadledger.operators.joins import skew_join
from roadledger.plans.warehouse import star, views
from roadledger.plans.warehouse.dimensions import get_customer_keys
from roadledger.sources.tables import read_table, write_table
from tests.support import get_executed_plan, count_plan_node_rows

QUERIES = catalog.queries()

# Simulate a table too large to broadcast with a few thousand rows; disable the session's forced skew join optimization.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_skew_join_splits_hot_key_in_aggregate_self_join(spark, configure):
    configure(LARGE_TABLE_CONF)
    df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, -1, id div 4)")
    )
    key_counts = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(key_counts, "key"))
    assert "skew=true" in get_executed_plan(skew_join(df, key_counts, "key"))


def test_skew_join_rejects_mismatched_join_key_types(spark, frame):
    with pytest.raises(TypeError, match="cast id"):
        skew_join(spark.range(1), frame("id int", [(0,)]), "id")


@pytest.fixture(scope="module")
def one_huge_trip(spark, sample, tmp_path_factory) -> str:
    """Write a skewed copy of the sample with two thirds of deliveries assigned to one trip and return its path."""
    source = str(tmp_path_factory.mktemp("skewed"))
    deliveries = read_table(spark, sample, "deliveries").repartition(8)
    write_table(
        deliveries.withColumn("trip_id", expr("if(delivery_id % 3 = 0, trip_id, 1)")),
        source,
        "deliveries",
    )
    for name in (
        "trips",
        "routes",
        "vehicles",
        "drivers",
        "maintenance",
        "customer_types",
    ):
        write_table(read_table(spark, sample, name), source, name)
    return source


@pytest.mark.parametrize(
    "name",
    [
        "delivery_cost_metrics",
        "trip_weight_allocation",
        "trip_stop_schedule",
        "quality_violation_rows",
        "approx_distinct_customers",
    ],
)
def test_queries_split_skewed_trip_join(spark, one_huge_trip, configure, name):
    configure(LARGE_TABLE_CONF)
    assert "skew=true" in get_executed_plan(QUERIES[name](spark, one_huge_trip))


def test_star_schema_and_views_split_skewed_trip_joins(
    spark, one_huge_trip, configure, tmp_path
):
    configure(LARGE_TABLE_CONF)
    warehouse = star.build_star(spark, one_huge_trip, str(tmp_path), RUN_TIME)
    deliveries, trips = (
        read_table(spark, one_huge_trip, name) for name in ("deliveries", "trips")
    )
    timed_df, limit = star.timed_trips(deliveries, trips, *star.TRIP_COLUMNS)
    facts = star.build_facts(
        deliveries,
        star.resolve_trip_keys(timed_df, warehouse),
        get_customer_keys(),
        limit,
        RUN_TIME,
    )
    results = [
        facts,
        star.join_facts_to_dimensions(warehouse, vehicle_key=["vehicle_id"]),
    ]
    for result in results + [
        views.register_role_view(warehouse, view) for view in views.ROLE_VIEWS
    ]:
        assert "skew=true" in get_executed_plan(result)


def test_only_off_route_pings_are_shuffled_for_full_waypoint_search(
    spark, sample, configure, monkeypatch
):
    monkeypatch.setattr(nearest, "BROADCAST_SITES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = QUERIES["route_deviation_check"](spark, sample)
    route_shuffle_count = count_plan_node_rows(
        result,
        r"Exchange hashpartitioning\(route_id#\d+L, \d+\)",
        "shuffleRecordsWritten",
    )
    fallback_count = result.filter(
        "route_id IS NOT NULL AND is_deviated IS NOT FALSE"
    ).count()
    assert (
        0
        < route_shuffle_count
        <= fallback_count + read_table(spark, sample, "routes_waypoints").count()
    )
    assert fallback_count < result.count() / 5


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["deliveries_by_destination"](spark, sample))
    assert "GreaterThanOrEqual(departure_datetime,2026-05-01T00:00)" in plan
    assert "ReadSchema: struct<trip_id:bigint>" in plan


def test_payload_is_parsed_once(spark, sample):
    assert (
        get_executed_plan(QUERIES["app_eta_responses"](spark, sample)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "maintenance_cost_per_km",
        "driver_efficiency_rank",
        "data_quality_report",
        "delivery_cost_metrics",
        "operations_deliveries_view",
        "route_deviation_check",
        "route_catalog_expansion",
        "double_booked_trips",
    ],
)
def test_plans_avoid_forced_broadcasts_nested_loops_and_python_udfs(
    spark, sample, configure, monkeypatch, name
):
    monkeypatch.setattr(nearest, "BROADCAST_SITES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        "Broadcast|CartesianProduct|Python",
        get_executed_plan(QUERIES[name](spark, sample)),
    )


@pytest.mark.parametrize("name", ["trip_schedule_leveling", "tracking_number_backfill"])
def test_global_row_numbering_avoids_single_partition(spark, sample, name):
    assert "SinglePartition" not in get_executed_plan(QUERIES[name](spark, sample))


@pytest.mark.parametrize("name", ["fact_time_travel", "eta_accuracy_backtest"])
def test_intermediate_writes_avoid_nested_loops_and_python_udfs(
    spark, awkward, monkeypatch, name
):
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    QUERIES[name](spark, awkward)
    assert plans and not re.findall(
        "NestedLoop|CartesianProduct|Python", "".join(plans)
    )
