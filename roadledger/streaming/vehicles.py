"""Streaming jobs that process GPS pings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from roadledger.functions.temporal import interval
from roadledger.operators.joins import skew_join
from roadledger.plans.telemetry import deviation, eta, movement
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Batch, Snapshot
from roadledger.streaming.job import StreamJob
from roadledger.streaming.sinks import (
    AppendedTable,
    NewEvents,
    EventLog,
    KeyedTable,
    Outbox,
    widen_period,
)


class VehicleTracking(StreamJob):
    """Maintains each vehicle's latest position, remaining distance and ETA."""

    events = "gps_pings"
    output_mode = "update"
    tracking = KeyedTable("vehicle_tracking", ["vehicle_id"], eta.EVENT_ORDER)

    def transform(self, events_df: DataFrame) -> DataFrame:
        return eta.get_latest_positions(events_df)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.tracking.upsert(batch, batch_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.tracking.read(snapshot)


class EtaRefresh(StreamJob):
    """Maintains one ETA per vehicle and five-minute window. A late ping updates its event-time window."""

    events = "gps_pings"
    log = EventLog("ping_estimates")
    estimates = AppendedTable("eta_refresh", ["window_start"], fold=eta.merge_windows)

    def transform(self, events_df: DataFrame) -> DataFrame:
        return eta.ping_estimates(events_df)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_events = self.log.add(batch, batch_df.distinct(), drawn_from=batch_df)
        self.estimates.add(batch, eta.aggregate_estimates_by_window(new_events.rows))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.estimates.read(snapshot).drop("event_time")


class DeviationAlerts(StreamJob):
    """Maintains the alert history and an outbox with one JSON message per alert, written in the same commit."""

    events = "gps_pings"
    history = EventLog("alerts_history")
    outbox = Outbox("alert_outbox")

    def transform(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter(deviation.is_complete()).select(*deviation.PING_COLUMNS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        alerts_df = deviation.build_alerts(batch_df, self.lookup("routes_waypoints"))
        self.outbox.add(
            batch,
            deviation.build_notifications(
                self.history.add(batch, alerts_df, drawn_from=batch_df).rows
            ),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.history.read(snapshot).drop("received_at")


_SESSION_SPAN = ("session_start", "session_end")


def _find_affected_sessions(
    sessions: KeyedTable, snapshot: Snapshot, new_events: NewEvents, max_gap: timedelta
) -> DataFrame:
    """Return the stored sessions that the new pings may extend, fall within or merge."""
    join_keys = [key for key in sessions.keys if key != "session_start"]
    bounds_df = new_events.rows.groupBy(join_keys).agg(
        F.min("event_time").alias("_from"), F.max("event_time").alias("_to")
    )
    stored_df = sessions.read(snapshot, widen_period(new_events.period, max_gap))
    gap = greatest(col("session_start") - col("_to"), col("_from") - col("session_end"))
    return materialize(
        stored_df.join(bounds_df, join_keys)
        .filter(gap <= interval(max_gap))
        .select(*stored_df.columns),
        "sessions",
    )


class DeviationEpisodes(StreamJob):
    """Maintains one row per deviation episode, so dispatchers do not see every alert. The log is only for deduplication."""

    events = "gps_pings"
    log = EventLog("off_route_pings")
    episodes = KeyedTable(
        "deviation_episodes",
        ["vehicle_id", "route_id", "session_start"],
        span=_SESSION_SPAN,
    )

    def transform(self, events_df: DataFrame) -> DataFrame:
        return events_df.select(*deviation.PING_COLUMNS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_events = self.log.add(
            batch,
            movement.off_route_pings(batch_df, self.lookup("routes_waypoints")),
            drawn_from=batch_df,
        )
        if new_events.are_first:
            self.episodes.upsert(batch, movement.deviation_episodes(new_events.rows))
        elif new_events.period:
            affected_df = _find_affected_sessions(
                self.episodes, batch, new_events, movement.EPISODE_GAP
            )
            self.episodes.upsert(
                batch,
                movement.deviation_episodes(new_events.rows, affected_df),
                removed=affected_df,
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        column_mapping = {
            "session_start": "episode_start",
            "session_end": "episode_end",
        }
        return self.episodes.read(snapshot).withColumnsRenamed(column_mapping)


class VehicleSessions(StreamJob):
    """Maintains each vehicle's driving sessions and the distance covered in them.

    Each session stores its last ping, which is enough to process in-order pings. Only late pings need a log lookup.
    """

    events = "gps_pings"
    log = EventLog("located_pings", subject="vehicle_id")
    sessions = KeyedTable(
        "vehicle_sessions", ["vehicle_id", "session_start"], span=_SESSION_SPAN
    )

    def transform(self, events_df: DataFrame) -> DataFrame:
        return movement.located_pings(events_df)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_events = self.log.add(batch, batch_df.distinct(), drawn_from=batch_df)
        if new_events.are_first:
            self.sessions.upsert(
                batch, movement.build_driving_sessions(new_events.rows)
            )
        elif new_events.period:
            affected_df = _find_affected_sessions(
                self.sessions, batch, new_events, movement.SESSION_GAP
            )
            updated_df = movement.build_driving_sessions(
                new_events.rows,
                affected_df,
                self._neighbours(new_events.rows, affected_df),
            )
            self.sessions.upsert(batch, updated_df, removed=affected_df)

    def _neighbours(self, new_pings_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
        session_ends_df = sessions_df.groupBy("vehicle_id").agg(
            F.max("session_end").alias("session_end")
        )
        late_pings_df = skew_join(new_pings_df, session_ends_df, "vehicle_id").filter(
            "event_time <= session_end"
        )
        logged_df = self.log.around(
            self.store.snapshot(), late_pings_df, movement.SESSION_GAP
        )
        traces_df = logged_df.select("vehicle_id", *movement.TRACE_COLUMNS).union(
            sessions_df.select("vehicle_id", "last_ping.*")
        )
        return materialize(traces_df.distinct(), "neighbours")

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.sessions.read(snapshot).drop("last_ping")
