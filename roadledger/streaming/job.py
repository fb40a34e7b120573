"""Base class for streaming jobs that handles the source, checkpointing and micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadledger.session import apply_payload_settings
from roadledger.sources.scratch import scratch_scope
from roadledger.sources.store import Batch, Snapshot, Store
from roadledger.sources.tables import MAX_BATCH_BYTES, read_stream, read_table

# Reads an event table by name as a streaming or batch DataFrame.
Reader = Callable[[str], DataFrame]


class StreamJob(ABC):
    """Streams one event table from the ``source`` directory and writes its tables and checkpoint under ``output``."""

    events: str
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ):
        self.spark = spark
        self.source = source
        self.store = Store(spark, output)
        self.max_batch_bytes = max_batch_bytes

    def feed(self, reader: Reader) -> DataFrame:
        """Return the job's input events."""
        return reader(self.events)

    @abstractmethod
    def transform(self, events_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the stored tables with one transformed micro-batch."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return the output table for downstream consumers."""

    def lookup(self, table_name: str) -> DataFrame:
        """Read the current contents of a source table. Each micro-batch reloads it."""
        return read_table(self.spark, self.source, table_name)

    def start(
        self, trigger_interval: str | None = None, feed: DataFrame | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        Without a ``trigger_interval`` such as '5 minutes', the query stops after processing all available data.
        ``feed`` replaces the file source with a stream that has the event table's columns, such as a parsed Kafka
        topic.
        """
        apply_payload_settings(self.spark)
        if feed is None:
            feed = self.feed(
                lambda name: read_stream(
                    self.spark, self.source, name, self.max_batch_bytes
                )
            )
        return (
            self.transform(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(lambda batch_df, _: self._commit(batch_df))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available events and return the result."""
        self.start().awaitTermination()
        if self.store.version() < 0:
            self._commit(self.transform(self.feed(self.lookup).filter("false")))
        return self.result(self.store.snapshot())

    def _commit(self, batch_df: DataFrame) -> None:
        with scratch_scope(self.spark), self.store.begin() as batch:
            self.apply(batch_df, batch)
