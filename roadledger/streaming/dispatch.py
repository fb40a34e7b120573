"""Fleet state for dispatchers, built from the combined GPS ping and app event streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from roadledger.plans.telemetry import calls, deviation, eta
from roadledger.sources.store import Batch, Snapshot
from roadledger.streaming.job import Reader, StreamJob
from roadledger.streaming.sinks import EventLog, KeyedTable, Outbox

# When event times tie, the GPS ping takes precedence because 'gps' sorts after 'app'.
_POSITION_ORDER = ("event_time", "feed", "event_id")


class DispatchState(StreamJob):
    """Maintains a tracking table, an alert history and an outbox shared by both feeds.

    As with GPS pings, an ETA request updates the vehicle's position and an off-route deviation request raises an alert.
    """

    events = "gps_pings"
    tracking = KeyedTable("vehicle_tracking", ["vehicle_id"], _POSITION_ORDER)
    history = EventLog("alerts_history", key="alert_id")
    outbox = Outbox("alert_outbox")

    def feed(self, read: Reader) -> DataFrame:
        pings = read("gps_pings").withColumn("feed", lit("gps"))
        return pings.unionByName(
            read("app_events").withColumn("feed", lit("app")), allowMissingColumns=True
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter("feed = 'gps' OR kind IN ('eta', 'deviation')")

    def apply(self, df: DataFrame, batch: Batch) -> None:
        pings = df.filter("feed = 'gps'")
        app_events = df.filter("feed = 'app'")

        def union_with_pings(requests_df: DataFrame, pings_df: DataFrame) -> DataFrame:
            return pings_df.unionByName(
                requests_df.withColumn("feed", lit("app")), allowMissingColumns=True
            )

        positions = union_with_pings(
            calls.extract_eta_requests(app_events).filter("outcome = 'ok'"), pings
        )
        self.tracking.upsert(
            batch, eta.get_latest_positions(positions, _POSITION_ORDER)
        )

        valid_requests = calls.extract_deviation_requests(app_events).filter(
            "refusal IS NULL"
        )
        positions_to_check = union_with_pings(
            valid_requests, pings.filter(deviation.is_complete())
        )
        alerts = deviation.build_alerts(
            positions_to_check, self.lookup("routes_waypoints"), "feed"
        )
        self.outbox.add(
            batch,
            deviation.build_notifications(
                self.history.add(batch, alerts, drawn_from=df).rows
            ),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return each vehicle's position, alert count per feed and unsent message count.

        Alerts with a null ``vehicle_id`` are grouped into one row.
        """
        position = struct(
            "feed",
            "event_id",
            "event_time",
            "lat",
            "lon",
            "distance_remaining_km",
            "eta",
        )
        positions = self.tracking.read(snapshot).select(
            "vehicle_id", position.alias("position")
        )
        alerts = self.history.read(snapshot).select(
            "vehicle_id", col("feed").alias("counted")
        )
        messages = self.outbox.unsent(snapshot).select("vehicle_id", lit("message"))
        count_columns = {
            "gps": "gps_alerts",
            "app": "app_alerts",
            "message": "messages",
        }
        counts = (
            count_if(col("counted") == kind).alias(name)
            for kind, name in count_columns.items()
        )
        return (
            positions.unionByName(alerts.union(messages), allowMissingColumns=True)
            .groupBy("vehicle_id")
            .agg(F.max("position").alias("position"), *counts)
            .select("vehicle_id", "position.*", *count_columns.values())
        )
