"""Idempotent sink tables that tolerate replayed and out-of-order micro-batches."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import chain, dropwhile, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roadledger.functions.temporal import (
    interval,
    shift_datetime,
    timestamp_literal,
    whole_seconds_between,
)
from roadledger.operators.versions import newest
from roadledger.sources import files
from roadledger.sources.store import Batch, TablePart, Snapshot

Period = tuple[datetime, datetime]

# Number of parts in one generation that are compacted into a single part of the next. A part in the last
# generation holds 256 micro-batches, which is most of a day at a five-minute trigger interval.
MERGED_TOGETHER = 16
MAX_GENERATION = 2

# Logs queried by subject are sorted by event hour, then by hash bucket, and written in small Parquet pages.
NUM_BUCKETS = 256
PAGE_ROWS = 1000
MAX_SEARCH_RANGES = 100


def widen_period(period: Period, margin: timedelta) -> Period:
    """Extend the period by ``margin`` at both ends."""
    return shift_datetime(period[0], -margin), shift_datetime(period[1], margin)


@dataclass(frozen=True)
class AppendedTable:
    """A table that appends one part (directory) per micro-batch, so write cost is proportional to batch size.

    Min/max statistics of the non-null ``times`` columns are stored per part for time range pruning. ``fold`` merges
    related rows from different micro-batches. Such rows must have the same value in the first ``times`` column: only
    days that span multiple parts are merged on read, and compaction leaves each inactive day in a single part.
    """

    name: str
    times: Sequence[str] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    def add(self, batch: Batch, rows: DataFrame) -> TablePart:
        """Append rows and compact any generation that has reached the compaction threshold."""
        new_part = self.write(batch, rows)
        for generation in range(MAX_GENERATION):
            if len(parts := self._generation(batch, generation)) >= MERGED_TOGETHER:
                self._merge(batch, parts, generation + 1)
        return new_part

    def read(self, snapshot: Snapshot, **periods: Period) -> DataFrame:
        """Read the rows whose named columns fall within the given periods, skipping parts outside those periods."""

        def overlaps_period(part: TablePart, column: str) -> bool:
            (min_time, max_time), (start, end) = (
                _get_part_period(part, column),
                periods[column],
            )
            return min_time <= end and max_time >= start

        def read_parts(selected_parts: list[TablePart]) -> DataFrame:
            df = snapshot.read(self.name, selected_parts)
            for column, period in periods.items():
                df = df.filter(col(column).between(*map(timestamp_literal, period)))
            return df

        parts = [
            part
            for part in snapshot.parts(self.name)
            if all(overlaps_period(part, column) for column in periods)
        ]
        if not self.fold or len(parts) < 2:
            return read_parts(parts)
        if not self.times:
            return self.fold(read_parts(parts))
        parts_per_day = Counter(day for part in parts for day in _get_part_days(part))
        shared_days = {day for day in parts_per_day if parts_per_day[day] > 1}
        unmerged_df = read_parts(
            [part for part in parts if shared_days & _get_part_days(part)]
        ).filter(self._falls_on(shared_days))
        return (
            read_parts(parts)
            .filter(~self._falls_on(shared_days))
            .unionByName(self.fold(unmerged_df))
        )

    def write(self, batch: Batch, rows: DataFrame, generation: int = 0) -> TablePart:
        """Append rows as a single part and record its statistics."""
        stats = {"generation": F.max(lit(generation))}
        for column in self.times:
            stats |= {f"first_{column}": F.min(column), f"last_{column}": F.max(column)}
        if self.fold and self.times:
            stats["days"] = concat_ws(" ", collect_set(self._day()))
        if self.sorted_by:
            return batch.append(
                self.name, rows.sortWithinPartitions(self.sorted_by), PAGE_ROWS, **stats
            )
        return batch.append(self.name, rows, **stats)

    def _generation(self, snapshot: Snapshot, generation: int) -> list[TablePart]:
        return [
            part
            for part in snapshot.parts(self.name)
            if part.notes.get("generation") == str(generation)
        ]

    def _merge(self, batch: Batch, parts: list[TablePart], generation: int) -> None:
        predicates = [lit(True)]
        if self.fold and self.times and generation == MAX_GENERATION:
            # Also compact earlier parts that share these days. Their other days are inactive and go to a separate part.
            active_days = set().union(*map(_get_part_days, parts))
            parts = parts + [
                part
                for part in self._generation(batch, generation)
                if active_days & _get_part_days(part)
            ]
            predicates = [~self._falls_on(active_days), self._falls_on(active_days)]
        batch.withdraw(self.name, parts)
        for predicate in predicates:
            df = batch.read(self.name, parts).filter(predicate)
            self.write(batch, self.fold(df) if self.fold else df, generation)

    def _day(self) -> Column:
        return col(self.times[0]).cast("date").cast("string")

    def _falls_on(self, days: set[str]) -> Column:
        return self._day().isin(sorted(days))


def _get_part_period(part: TablePart, column: str) -> Period:
    return datetime.fromisoformat(
        part.notes[f"first_{column}"]
    ), datetime.fromisoformat(part.notes[f"last_{column}"])


def _get_part_days(part: TablePart) -> set[str]:
    return set(part.notes["days"].split())


@dataclass(frozen=True)
class NewEvents:
    """The events that a micro-batch added to a log."""

    rows: DataFrame
    # Min and max event time, or None if there are no new events.
    period: Period | None
    # True if the log was empty before this micro-batch.
    are_first: bool


class EventLog:
    """An append-only table deduplicated by ``key``. Setting ``subject`` enables lookups by that column and time."""

    def __init__(self, name: str, key: str = "event_id", subject: str | None = None):
        self.name = name
        self.key = key
        self.subject = subject
        self._table = AppendedTable(
            name, ("event_time", "received_at"), sorted_by="_cell" if subject else None
        )

    def add(self, batch: Batch, events: DataFrame, drawn_from: DataFrame) -> NewEvents:
        """Append the ``events`` that are not yet in the log. The input must already be distinct.

        Duplicates have the same ``received_at``, which is recent even for a late event, so only a short time range of
        the log is scanned. That range is computed from ``drawn_from``, the micro-batch the events came from.
        """
        was_empty = not batch.count(self.name)
        if not was_empty:
            start, end = drawn_from.agg(
                F.min("received_at"), F.max("received_at")
            ).first()
            if start is None:
                return NewEvents(
                    batch.read(self.name, []).drop("_cell"), None, was_empty
                )
            events = events.join(
                self.read(batch, received_at=(start, end)).select(self.key),
                self.key,
                "left_anti",
            )
        if self.subject:
            events = events.withColumn("_cell", self._cell(col("event_time")))
        new_part = self._table.add(batch, events)
        period = _get_part_period(new_part, "event_time") if new_part.rows else None
        return NewEvents(
            batch.read(self.name, [new_part]).drop("_cell"), period, was_empty
        )

    def read(self, snapshot: Snapshot, **periods: Period) -> DataFrame:
        """Read all events, or those whose ``event_time`` or ``received_at`` falls within a period."""
        return self._table.read(snapshot, **periods).drop("_cell")

    def around(
        self, snapshot: Snapshot, events: DataFrame, margin: timedelta
    ) -> DataFrame:
        """Return a superset of the logged events within ``margin`` of any of ``events`` with the same subject.

        Only the matching hours and buckets are read. The collected list is bounded by the hours the events span.
        """
        start, end = (col("event_time") + sign * interval(margin) for sign in (-1, 1))
        cells_df = events.withColumn(
            "_cell",
            explode(sequence(self._cell(start), self._cell(end), lit(NUM_BUCKETS))),
        )
        cells, *period = cells_df.agg(
            collect_set("_cell"), F.min("event_time"), F.max("event_time")
        ).first()
        if not cells:
            return snapshot.read(self.name, []).drop("_cell")
        candidates_df = self._table.read(
            snapshot, event_time=widen_period(period, margin)
        )
        candidates_df = candidates_df.filter(
            " OR ".join(
                f"_cell BETWEEN {low} AND {high}"
                for low, high in _compute_covering_ranges(cells)
            )
        )
        return candidates_df.drop("_cell").join(
            events.select(self.subject).distinct(), self.subject, "left_semi"
        )

    def _cell(self, moment: Column) -> Column:
        hour = floor(
            whole_seconds_between(timestamp_literal(datetime.min), moment) / 3600
        )
        return hour * NUM_BUCKETS + pmod(xxhash64(self.subject), lit(NUM_BUCKETS))


def _compute_covering_ranges(cells: list[int]) -> list[tuple[int, int]]:
    """Cover all cells with a few ranges, excluding the widest gaps. Parquet skips pages by range, not by IN list."""
    gaps = sorted(
        nlargest(
            MAX_SEARCH_RANGES - 1,
            pairwise(sorted(cells)),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    bounds = [min(cells), *chain.from_iterable(gaps), max(cells)]
    return list(zip(bounds[0::2], bounds[1::2]))


class KeyedTable:
    """An upsert table with one row per key: the greatest by ``order_by``, with ties going to the latest write.

    ``span`` names a row's timestamp column, or the start and end columns of its time range. Later updates may
    extend the end of that range but must not change its start.
    """

    def __init__(
        self,
        name: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        span: Sequence[str] = (),
    ):
        self.name = name
        self.keys = list(keys)
        self.order = list(order_by)
        self.span = span
        self._changes = AppendedTable(name, span, self._last_changes)

    def upsert(
        self, batch: Batch, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the ``removed`` rows, then upsert ``rows``, which must be unique by key."""
        changes_df = rows.withColumn("_live", lit(True))
        if removed is not None:
            changes_df = changes_df.unionByName(removed.withColumn("_live", lit(False)))
        self._changes.add(
            batch, changes_df.withColumn("_batch", lit(batch.version).cast("bigint"))
        )

        # Keys without a time span are overwritten repeatedly, so compact away superseded rows once the table doubles.
        parts = batch.parts(self.name)
        if not self.span and parts and batch.count(self.name) >= 2 * parts[0].rows:
            current_df = self._changes.read(batch).filter("_live")
            batch.withdraw(self.name)
            self._changes.write(batch, current_df, MAX_GENERATION)

    def read(self, snapshot: Snapshot, period: Period | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose span overlaps ``period``."""
        column_periods = {}
        if period and len(self.span) == 1:
            column_periods = {self.span[0]: period}
        elif period:
            start_col, end_col = self.span
            column_periods = {
                start_col: (datetime.min, period[1]),
                end_col: (period[0], datetime.max),
            }
        return (
            self._changes.read(snapshot, **column_periods)
            .filter("_live")
            .drop("_live", "_batch")
        )

    def _last_changes(self, changes_df: DataFrame) -> DataFrame:
        return newest(changes_df, self.keys, [*self.order, "_batch", "_live"])


@dataclass(frozen=True)
class Outbox:
    """A transactional outbox that retains JSON messages until a sender acknowledges them.

    The sender takes a snapshot, sends its ``unsent`` messages and acknowledges that snapshot. Acknowledging only
    writes marker files, so it is safe while the stream runs; the stream drops marked parts in its next micro-batch.
    """

    name: str

    def add(self, batch: Batch, messages_df: DataFrame) -> None:
        batch.create(self.name, messages_df.schema, "json")
        unsent_parts = self._unsent_parts(batch)
        batch.withdraw(self.name, batch.parts(self.name)[: -len(unsent_parts) or None])
        batch.append(self.name, messages_df)

    def unsent(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name, self._unsent_parts(snapshot))

    def acknowledge(self, snapshot: Snapshot) -> None:
        for part in self._unsent_parts(snapshot):
            files.write_text_atomic(
                snapshot.spark, _sent_marker_path(snapshot, part), ""
            )

    def _unsent_parts(self, snapshot: Snapshot) -> list[TablePart]:
        return list(
            dropwhile(
                lambda part: files.exists(
                    snapshot.spark, _sent_marker_path(snapshot, part)
                ),
                snapshot.parts(self.name),
            )
        )


def _sent_marker_path(snapshot: Snapshot, part: TablePart) -> str:
    return f"{snapshot.store.root}/{part.folder}/_SENT"
