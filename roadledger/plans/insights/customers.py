"""Customer analytics. Customers are identified only by the name on their deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    regexp_replace,
    trim,
    xxhash64,
)

from roadledger.functions.numeric import ratio
from roadledger.functions.temporal import month_number, month_start
from roadledger.operators.graph import connected_components
from roadledger.operators.joins import skew_join
from roadledger.operators.ordered import with_rank
from roadledger.plans.etl.transform import valid_deliveries
from roadledger.plans.warehouse.dimensions import with_customer_type
from roadledger.plans.warehouse.model import customer_name
from roadledger.sources.scratch import materialize, materialize_with_totals

# 2 ** 14 registers estimate a distinct count with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _filter_named_customers(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(col("customer_name") != "")


def compute_retention_cohorts(
    deliveries: DataFrame, customer_types: DataFrame
) -> DataFrame:
    """Compute monthly retention for cohorts defined by customer type and month of first delivery."""
    delivered = _filter_named_customers(deliveries).filter(
        "delivery_status = 'delivered' AND delivered_datetime IS NOT NULL"
    )
    # Partitions stay small in both windows, with at most one row per month.
    customer_months = (
        delivered.select(
            "customer_name", month_start("delivered_datetime").alias("month")
        )
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_name"))
        )
        .withColumn(
            "months_since", month_number("month") - month_number("cohort_month")
        )
    )
    cohort_keys = ("customer_type", "cohort_month")
    return (
        with_customer_type(customer_months, customer_types)
        .groupBy(*cohort_keys, "months_since")
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(*cohort_keys)),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def rank_customers_by_revenue(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Rank all customers by revenue and add the cumulative revenue share, including ties."""
    customers = (
        valid_deliveries(deliveries, trips)
        .groupBy(customer_name())
        .agg(
            count("*").alias("deliveries"),
            F.sum("revenue_per_delivery").alias("revenue"),
        )
    )
    customers, totals = materialize_with_totals(
        customers, "customer-revenue", revenue=F.sum("revenue")
    )
    share = ratio("running_revenue", lit(totals["revenue"]))
    ranked = with_rank(
        customers, -col("revenue"), "revenue_rank", running_revenue="revenue"
    )
    return ranked.withColumn("cumulative_share", share).drop("running_revenue")


def estimate_distinct_customers(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Estimate distinct customers per destination city, by departure month and overall.

    The overall estimate merges the monthly HyperLogLog sketches, so deliveries are scanned only once.
    """
    hashed = _filter_named_customers(deliveries).select(
        "trip_id", xxhash64("customer_name").alias("customer")
    )
    trip_destinations = (
        trips.join(routes, "route_id")
        .filter("departure_datetime IS NOT NULL AND destination_city IS NOT NULL")
        .select(
            "trip_id",
            "destination_city",
            month_start("departure_datetime").alias("month"),
        )
    )
    return (
        hashed.join(trip_destinations, "trip_id")
        .groupBy("destination_city", "month")
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("customer", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("destination_city", "period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def _normalize_text(column: str) -> Column:
    return lower(regexp_replace(trim(column), "  +", " "))


def resolve_customer_identities(deliveries: DataFrame) -> DataFrame:
    """Group customer names into accounts, linking them transitively by normalized name or shared address.

    The group id is the minimum delivery id across all names in the group.
    """
    name_addresses = _count_by_name_and_address(deliveries)
    names = name_addresses.groupBy("customer_name", "node").agg(
        F.sum("deliveries").alias("deliveries")
    )
    members = names.join(
        connected_components(_build_address_edges(name_addresses)), "node", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), "members"
    )
    group_aggs = {
        "group_id": F.min("node"),
        "group_names": count("*"),
        "group_deliveries": F.sum("deliveries"),
    }
    groups = members.groupBy("component").agg(
        *(expr.alias(name) for name, expr in group_aggs.items())
    )
    return skew_join(members, groups, "component").select("customer_name", *group_aggs)


def _count_by_name_and_address(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per exact name and address. ``node`` is the minimum delivery id per normalized name."""
    counts = materialize(
        deliveries.filter(trim("customer_name") != "")
        .groupBy("customer_name", "delivery_address")
        .agg(F.min("delivery_id").alias("first_id"), count("*").alias("deliveries"))
        .withColumns(
            {
                "spelling": _normalize_text("customer_name"),
                "address": _normalize_text("delivery_address"),
            }
        )
        .drop("delivery_address"),
        "sightings",
    )
    nodes = counts.groupBy("spelling").agg(F.min("first_id").alias("node"))
    return materialize(
        skew_join(counts, nodes, "spelling").drop("spelling", "first_id"), "sightings"
    )


def _build_address_edges(name_addresses: DataFrame) -> DataFrame:
    """Link each node at a shared address to that address's minimum node, avoiding a pairwise self-join."""
    address_nodes = name_addresses.filter(col("address") != "").select(
        "address", col("node").alias("a")
    )
    hubs = (
        address_nodes.groupBy("address")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    return skew_join(address_nodes, hubs, "address").select("a", "b")
