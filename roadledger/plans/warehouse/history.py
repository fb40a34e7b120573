"""Time travel queries over warehouse tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from roadledger.functions.temporal import timestamp_literal
from roadledger.plans.warehouse import model
from roadledger.sources.store import HistoryUnavailable, Snapshot, Store
from roadledger.sources.tables import create_small_dataframe

RETENTION = timedelta(days=30)

_FACT_STATE_SCHEMA = """
    as_of timestamp_ntz, available boolean, batch_id bigint, facts bigint, total_revenue decimal(20,2),
    max_date_key int"""


def get_snapshot_as_of(
    store: Store,
    as_of: datetime,
    now: datetime | None,
    retention: timedelta = RETENTION,
) -> Snapshot:
    """Return the snapshot from the last run at or before ``as_of``, which must be within the retention period.

    If ``now`` is None, the retention period is measured from the store's latest run.
    """
    now = now or max((run.time for run in store.snapshot().runs), default=as_of)
    if now - as_of > retention:
        raise HistoryUnavailable(
            f"{as_of} is more than {retention.days} days before {now}"
        )
    return store.at(as_of)


def expire_history(
    store: Store, now: datetime, retention: timedelta = RETENTION
) -> None:
    """Expire snapshots that are not needed for reads within the retention period. Current rows are never affected."""
    store.expire(now - retention)


def summarize_fact_snapshots(
    store: Store, timestamps: Iterable[datetime], now: datetime
) -> DataFrame:
    """Return the fact table's row count, revenue and latest date at each timestamp, flagging unavailable snapshots."""
    summaries, unavailable_rows = [], []
    for as_of in timestamps:
        try:
            snapshot = get_snapshot_as_of(store, as_of, now)
        except HistoryUnavailable:
            unavailable_rows.append((as_of, False, None, None, None, None))
            continue
        aggregates = count("*"), F.sum("revenue_per_delivery"), F.max("date_key")
        latest_batch_id = (
            snapshot.read(model.CONTROL_TABLE).agg(F.max("batch_id")).scalar()
        )
        metadata_columns = timestamp_literal(as_of), lit(True), latest_batch_id
        summaries.append(
            snapshot.read(model.FACT_TABLE)
            .agg(*aggregates)
            .select(*metadata_columns, "*")
        )
    return reduce(
        DataFrame.union,
        summaries,
        create_small_dataframe(store.spark, unavailable_rows, _FACT_STATE_SCHEMA),
    ).orderBy("as_of")
