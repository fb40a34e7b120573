"""Streaming jobs that process the mobile app's API calls."""

from pyspark.sql import DataFrame

from roadledger.operators.versions import newest
from roadledger.plans.telemetry import calls
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Batch, Snapshot
from roadledger.streaming.job import StreamJob
from roadledger.streaming.sinks import EventLog, KeyedTable


class VerifyDeliveries(StreamJob):
    """Writes exactly one response per verify request, stating whether the delivery is completed."""

    events = "app_events"
    responses = EventLog("verify_responses")

    def transform(self, events: DataFrame) -> DataFrame:
        return calls.extract_verify_requests(events)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        requests = materialize(df.distinct(), "requests")
        responses = calls.verify_deliveries(requests, self.lookup("deliveries_status"))
        self.responses.add(batch, responses, drawn_from=requests)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.responses.read(snapshot).drop("event_time", "received_at")


class StatusUpsert(StreamJob):
    """Maintains a copy of the delivery status table by upserting each delivery's latest status update."""

    events = "app_events"
    statuses = KeyedTable(
        "deliveries_status", ["delivery_id"], ["last_event_time", "last_event_id"]
    )

    def transform(self, events: DataFrame) -> DataFrame:
        return calls.extract_status_updates(events)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        if self.statuses.name not in batch:
            df = df.unionByName(
                self.lookup("deliveries_status"), allowMissingColumns=True
            )
        self.statuses.upsert(batch, newest(df, self.statuses.keys, self.statuses.order))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.statuses.read(snapshot).drop("last_event_time")


class MarkVerification(StreamJob):
    """Tracks the verify requests made within ten minutes after each 'delivered' status update."""

    events = "app_events"
    log = EventLog("marks_and_requests", subject="delivery_id")
    # Request counts only increase, so ordering by count stops a partial recount from overwriting a complete one.
    marks = KeyedTable(
        "mark_verification", ["event_id"], ["requests"], span=["mark_time"]
    )

    def transform(self, events: DataFrame) -> DataFrame:
        return calls.marks_and_requests(events)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        inserted = self.log.add(batch, df.distinct(), drawn_from=df)
        if inserted.are_first:
            self.marks.upsert(batch, calls.match_updates_to_verify_calls(inserted.rows))
        elif inserted.period:
            calls_in_window = materialize(
                self.log.around(batch, inserted.rows, calls.VERIFY_WINDOW),
                "nearby-calls",
            )
            self.marks.upsert(
                batch, calls.match_updates_to_verify_calls(calls_in_window)
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return self.marks.read(snapshot)
