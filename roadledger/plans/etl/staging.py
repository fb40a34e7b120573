"""Stage raw JSON payloads and conform operational rows to the warehouse schema."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, map_keys, struct, to_json

from roadledger.functions.payloads import (
    as_number,
    as_text,
    field,
    object_fields,
    with_parsed_json,
)
from roadledger.functions.temporal import is_within, timestamp_literal
from roadledger.functions.text import full_name
from roadledger.operators.conform import conform, storage_schema
from roadledger.operators.versions import MIN_VALID_FROM
from roadledger.plans.warehouse import model
from roadledger.session import apply_payload_settings
from roadledger.sources.store import Snapshot, Store
from roadledger.sources.tables import Source, read_table

UNREADABLE_TABLE = "staging_unreadable"
REJECTS_TABLE = "conform_rejects"

# (source table, id column, target warehouse table)
_CONFORM_TARGETS = (
    ("vehicles", "vehicle_id", "dim_vehicle"),
    ("drivers", "driver_id", "dim_driver"),
    ("routes", "route_id", "dim_route"),
    ("deliveries", "delivery_id", model.STAGING_DELIVERIES_TABLE),
)


def stage_payloads(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    load_time: datetime,
    received_since: datetime | None = None,
) -> Snapshot:
    """Stage each new app event's payload as a variant and quarantine unparseable payloads as text."""
    apply_payload_settings(spark)
    received = read_table(spark, source, "app_events").filter(
        is_within("received_at", received_since)
    )
    events = received.select(
        "event_id", "payload", timestamp_literal(load_time).alias("load_timestamp")
    ).distinct()
    with Store(spark, warehouse).begin() as batch:
        batch.create(
            model.STAGING_TABLE,
            storage_schema(model.TABLE_SCHEMAS[model.STAGING_TABLE]),
        )
        parsed = with_parsed_json(events, "payload", "raw_data").filter(
            col("raw_data").isNotNull()
        )
        batch.insert_new(model.STAGING_TABLE, parsed, "event_id")
        malformed = events.join(
            batch.read(model.STAGING_TABLE).select("event_id"), "event_id", "left_anti"
        )
        batch.insert_new(UNREADABLE_TABLE, malformed, "event_id")
    return batch


def extract_staged_fields(snapshot: Snapshot) -> DataFrame:
    """Return all staged and quarantined events, with selected fields extracted from the staged payloads."""
    staged = snapshot.read(model.STAGING_TABLE).select(
        "event_id",
        "load_timestamp",
        lit(True).alias("staged"),
        array_size(map_keys(object_fields("raw_data"))).alias("field_count"),
        as_text(field("raw_data", "tracking_number")).alias("tracking_number"),
        as_text(field("raw_data", "device.app")).alias("app_version"),
        as_number(field("raw_data", "current_location.lat")).alias("lat"),
    )
    quarantined = snapshot.read(UNREADABLE_TABLE).select(
        "event_id", "load_timestamp", lit(False).alias("staged")
    )
    return staged.unionByName(quarantined, allowMissingColumns=True)


def load_conformed(
    spark: SparkSession, source: Source, output_path: str, load_time: datetime
) -> Snapshot:
    """Overwrite the typed tables at ``output_path`` with conforming rows, and the rejects table with the rest."""
    defaults = {
        "vehicle_key": col("vehicle_id"),
        "driver_key": col("driver_id"),
        "route_key": col("route_id"),
        "full_name": full_name(),
        "valid_from": lit(MIN_VALID_FROM),
        "is_current": lit(True),
        "load_timestamp": timestamp_literal(load_time),
    }
    conformed_tables, rejected_dfs = {}, []
    for table, id_col, target in _CONFORM_TARGETS:
        source_df = read_table(spark, source, table)
        conformed_tables[target], rejected = conform(
            source_df, model.TABLE_SCHEMAS[target], defaults
        )
        record = to_json(struct(*source_df.columns)).alias("record")
        rejected_dfs.append(
            rejected.select(
                lit(table).alias("table_name"),
                col(id_col).alias("row_id"),
                "failed_columns",
                record,
            )
        )
    with Store(spark, output_path).begin() as batch:
        batch.replace_all(
            {
                **conformed_tables,
                REJECTS_TABLE: reduce(DataFrame.unionByName, rejected_dfs),
            }
        )
    return batch


def get_conform_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each source row's load status and failed columns, read from the stored tables."""
    accepted_dfs = [
        snapshot.read(target).select(
            lit(table).alias("table_name"),
            col(id_col).alias("row_id"),
            lit("").alias("failed_columns"),
        )
        for table, id_col, target in _CONFORM_TARGETS
    ]
    outcomes = reduce(
        DataFrame.unionByName, accepted_dfs, snapshot.read(REJECTS_TABLE).drop("record")
    )
    return outcomes.select(
        "table_name",
        "row_id",
        (col("failed_columns") == "").alias("loaded"),
        "failed_columns",
    )
