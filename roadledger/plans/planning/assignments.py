"""Reproducible random assignments and backfills for missing or duplicate codes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roadledger.functions.draws import KeyedRandom
from roadledger.functions.text import plate_code, serial_code
from roadledger.operators.allocation import assign_parent
from roadledger.operators.ordered import position, scan
from roadledger.sources.scratch import materialize

# Relative fleet activity for each hour of the day, starting at midnight.
HOURLY_WEIGHTS = (
    2,
    2,
    2,
    2,
    2,
    2,
    6,
    6,
    8,
    8,
    8,
    8,
    6,
    6,
    7,
    7,
    7,
    7,
    6,
    6,
    2,
    2,
    2,
    2,
)


def assign_dispatch_hours(deliveries: DataFrame, seed: int) -> DataFrame:
    """Sample a dispatch hour for each pending delivery, weighted by ``HOURLY_WEIGHTS``."""
    hour = KeyedRandom(seed, "delivery_id").weighted(
        "dispatch_hour", dict(enumerate(HOURLY_WEIGHTS))
    )
    pending = deliveries.filter(col("delivery_status") == "pending")
    return pending.select("delivery_id", "trip_id", hour.alias("dispatch_hour"))


def assign_inspection_dates(
    vehicles: DataFrame, start_date: date, seed: int, num_days: int = 90
) -> DataFrame:
    """Sample each vehicle's unannounced inspection date uniformly over ``num_days`` days from ``start_date``."""
    inspection_date = KeyedRandom(seed, "vehicle_id").day(
        "inspection", start_date, start_date + timedelta(days=num_days - 1)
    )
    return vehicles.select(
        "vehicle_id", "license_plate", inspection_date.alias("inspection_date")
    )


def assign_standby_crews(
    trips: DataFrame, vehicles: DataFrame, drivers: DataFrame, seed: int
) -> DataFrame:
    """Assign a random active vehicle and active driver as standby for each trip in progress."""
    crews = trips.filter(col("status") == "in_progress").select("trip_id", "route_id")
    for candidates, id_col in ((vehicles, "vehicle_id"), (drivers, "driver_id")):
        active = candidates.filter(col("status") == "active").select(
            col(id_col).alias(f"standby_{id_col}")
        )
        crews = assign_parent(
            crews, active, f"standby_{id_col}", KeyedRandom(seed, "trip_id")
        )
    return crews


def needing_code(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """Return rows whose code is missing or duplicates that of a lower ID, with a gapless ``serial`` starting at 1."""
    codes = df.select(id_col, code_col)
    non_empty = codes.filter(col(code_col) != "")
    duplicate_codes = (
        non_empty.groupBy(code_col)
        .agg(F.min(id_col).alias("_owner"), count("*").alias("_uses"))
        .filter("_uses > 1")
    )
    duplicate_rows = non_empty.join(
        materialize(duplicate_codes, "shared-codes"), code_col
    ).filter(col(id_col) != col("_owner"))
    missing_code_rows = codes.filter(col(code_col).isNull() | (col(code_col) == ""))
    to_backfill = duplicate_rows.select(
        id_col, lit("duplicate").alias("reason"), code_col
    ).unionByName(missing_code_rows.withColumn("reason", lit("missing")))
    return scan(
        materialize(to_backfill, "needing-code"), [], [id_col], serial=position()
    )


def backfill_tracking_numbers(
    deliveries: DataFrame, year: int, prefix: str = "GX"
) -> DataFrame:
    """Generate sequential tracking numbers (e.g. GX202600000001) to replace missing or duplicate ones."""
    return needing_code(deliveries, "delivery_id", "tracking_number").select(
        "delivery_id",
        "reason",
        col("tracking_number").alias("old_tracking_number"),
        serial_code(f"{prefix}{year}", "serial", 8).alias("new_tracking_number"),
    )


def reissue_plates(vehicles: DataFrame) -> DataFrame:
    """Assign the first unused license plates to vehicles with a missing or duplicate plate."""
    # Every vehicle either keeps its plate or needs a new one, so one candidate per vehicle is always enough.
    candidates = vehicles.sparkSession.range(vehicles.count()).withColumn(
        "license_plate", plate_code("id")
    )
    used_plates = vehicles.select("license_plate").distinct()
    unused_plates = materialize(
        candidates.join(used_plates, "license_plate", "left_anti"), "plates"
    )
    numbered_plates = scan(unused_plates, [], ["id"], serial=position()).select(
        "serial", col("license_plate").alias("new_plate")
    )
    return (
        needing_code(vehicles, "vehicle_id", "license_plate")
        .join(numbered_plates, "serial")
        .select(
            "vehicle_id", "reason", col("license_plate").alias("old_plate"), "new_plate"
        )
    )
