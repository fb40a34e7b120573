"""Entry points that run the analytics queries against a source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import TODAY
from roadledger.plans.insights import audits, costs, customers, performance
from roadledger.sources.tables import Source, read_table, read_tables


def revenue_margin_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, cost and margin by month and destination city, with subtotals."""
    return costs.compute_margin_rollup(
        *read_tables(spark, source, "deliveries", "trips", "routes")
    )


def fleet_cost_by_age(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Return operating cost per kilometre by vehicle type and age."""
    return costs.compute_fleet_cost_by_age(
        *read_tables(spark, source, "vehicles", "trips", "routes", "maintenance"), as_of
    )


def route_duration_vs_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual and estimated travel times per route."""
    return performance.compute_route_durations(
        *read_tables(spark, source, "routes", "trips")
    )


def driver_monthly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize trips, fuel use, punctuality and signatures per driver and month."""
    return performance.build_monthly_scorecard(
        *read_tables(spark, source, "drivers", "trips", "routes", "deliveries")
    )


def approx_delivery_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return p50, p90 and p99 delivery times, per month and overall."""
    return performance.compute_delivery_time_quantiles(
        *read_tables(spark, source, "deliveries", "trips")
    )


def fuel_outlier_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips that consumed far more fuel than comparable trips."""
    return audits.find_fuel_outliers(*read_tables(spark, source, "trips", "vehicles"))


def trips_past_service_due(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips that departed while the vehicle was overdue for service."""
    return audits.find_trips_past_service_due(
        *read_tables(spark, source, "trips", "maintenance")
    )


def double_booked_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips that overlap another trip with the same vehicle or driver."""
    return audits.find_double_bookings(read_table(spark, source, "trips"))


def customer_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention by customer type and month of first delivery."""
    return customers.compute_retention_cohorts(
        *read_tables(spark, source, "deliveries", "customer_types")
    )


def customer_revenue_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by revenue and add the cumulative revenue share."""
    return customers.rank_customers_by_revenue(
        *read_tables(spark, source, "deliveries", "trips")
    )


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per destination city, by month and overall."""
    return customers.estimate_distinct_customers(
        *read_tables(spark, source, "deliveries", "trips", "routes")
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer names into accounts."""
    return customers.resolve_customer_identities(
        read_table(spark, source, "deliveries")
    )
