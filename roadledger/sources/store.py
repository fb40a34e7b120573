"""A versioned table store that commits all of a job's output tables atomically.

Spark writes each change to a new folder, ``<root>/<table>/<version>-<random>``. A batch commits by writing a
small manifest, ``<root>/_commits/<version>.json``, that lists the folders of every table. Readers use only the
manifest, so they never see uncommitted data, and older manifests enable time travel. Nothing is overwritten or
deleted. A store supports one writer at a time; a commit fails if another batch has committed since it began.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadledger.session import run_concurrently
from roadledger.sources import files
from roadledger.sources.folders import read_folders, write_folder

logger = logging.getLogger(__name__)


class HistoryUnavailable(LookupError):
    """The requested snapshot predates the first run or has expired."""


@dataclass(frozen=True)
class TablePart:
    """One data folder of a table, and the version that wrote it."""

    folder: str
    version: int
    rows: int
    # Aggregate statistics requested by the writer, stored as strings.
    notes: dict[str, str]


@dataclass
class Table:
    """Table metadata: the schema in Spark's JSON format, and the parts from oldest to newest."""

    schema: dict
    file_format: str
    parts: list[TablePart] = field(default_factory=list)


@dataclass(frozen=True)
class Run:
    """A timestamped job run and the version it committed."""

    job: str
    time: datetime
    version: int


class Snapshot:
    """A store's tables and run history as of one version."""

    def __init__(
        self,
        store: "Store",
        version: int,
        tables: dict[str, Table],
        runs: list[Run],
        oldest: int = 0,
    ):
        self.spark = store.spark
        self.store = store
        self.version = version
        self.tables = tables
        self.runs = runs
        # Oldest retained version; earlier versions have expired.
        self.oldest = oldest

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def has_run(self, job: str, run_time: datetime) -> bool:
        return any(run.job == job and run.time == run_time for run in self.runs)

    def version_at(self, as_of: datetime) -> int | None:
        """Return the version committed by the last run at or before ``as_of``, if any."""
        return max(
            (run.version for run in self.runs if run.time <= as_of), default=None
        )

    def parts(self, table: str) -> list[TablePart]:
        return list(self.tables[table].parts) if table in self else []

    def own_parts(self, table: str) -> list[TablePart]:
        """Return the table's parts that were written by this version."""
        return [part for part in self.parts(table) if part.version == self.version]

    def count(self, table: str) -> int:
        """Return the table's row count from the metadata recorded at write time."""
        return sum(part.rows for part in self.parts(table))

    def read(self, table: str, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts."""
        metadata = self.tables[table]
        paths = [
            f"{self.store.root}/{part.folder}"
            for part in (metadata.parts if parts is None else parts)
        ]
        return read_folders(
            self.spark,
            paths,
            StructType.fromJson(metadata.schema),
            metadata.file_format,
        )


class Batch(Snapshot):
    """A write transaction whose changes are visible only through this object until ``commit``."""

    def create(
        self, table: str, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            table, Table(schema.toNullable().jsonValue(), file_format)
        )

    def append(
        self, table: str, rows: DataFrame, page_rows: int | None = None, **stats: Column
    ) -> TablePart:
        """Write rows as a new part, creating the table if needed. Empty parts are not added to the table."""
        self.create(table, rows.schema)
        metadata = self.tables[table]
        folder = f"{table}/{self.version}-{uuid4().hex[:12]}"
        conformed_df = rows.to(StructType.fromJson(metadata.schema))
        metrics = {"rows": F.count("*"), **stats}
        values = write_folder(
            conformed_df,
            f"{self.store.root}/{folder}",
            metrics,
            metadata.file_format,
            page_rows,
        )
        part = TablePart(
            folder,
            self.version,
            values["rows"],
            {name: str(values[name]) for name in stats},
        )
        if part.rows:
            metadata.parts.append(part)
        return part

    def insert_new(self, table: str, rows: DataFrame, key: str) -> TablePart:
        """Append only the rows whose ``key`` is not already in the table."""
        if self.count(table):
            rows = rows.join(self.read(table).select(key), key, "left_anti")
        return self.append(table, rows)

    def withdraw(self, table: str, parts: Sequence[TablePart] | None = None) -> None:
        """Logically delete the given parts (default: all) from a table. Their files remain readable."""
        for part in self.parts(table) if parts is None else parts:
            self.tables[table].parts.remove(part)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from its current contents."""
        self.withdraw(table)
        self.append(table, rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark,
            {name: partial(self.replace, name, df) for name, df in tables.items()},
        )

    def commit(self) -> None:
        """Commit the batch. Raises ``FileExistsError`` if another batch has committed since it began."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "runs": [asdict(run) | {"time": run.time.isoformat()} for run in self.runs],
            "oldest": self.oldest,
        }
        files.write_text_atomic(
            self.spark, self.store.commit_path(self.version), json.dumps(manifest)
        )
        row_counts = {
            name: count
            for name in self.tables
            if (count := sum(part.rows for part in self.own_parts(name)))
        }
        logger.info(
            "%s is at version %d; rows written: %s",
            self.store.root,
            self.version,
            row_counts,
        )

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()


class Store:
    """The versioned tables under ``root``. Versions start at 0; an empty store is at version -1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version}.json"

    def version(self) -> int:
        """Find the latest version by binary search, since streaming jobs create too many commits to list each time."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self.commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_uncommitted) - 1

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        if version < 0:
            return Snapshot(self, version, {}, [])
        manifest = json.loads(files.read_text(self.spark, self.commit_path(version)))
        tables = {
            name: Table(
                table["schema"],
                table["file_format"],
                [TablePart(**part) for part in table["parts"]],
            )
            for name, table in manifest["tables"].items()
        }
        runs = [
            Run(run["job"], datetime.fromisoformat(run["time"]), run["version"])
            for run in manifest["runs"]
        ]
        return Snapshot(self, version, tables, runs, manifest["oldest"])

    def at(self, as_of: datetime) -> Snapshot:
        """Load the snapshot committed by the last run at or before ``as_of``."""
        latest = self.snapshot()
        version = latest.version_at(as_of)
        if version is None or version < latest.oldest:
            raise HistoryUnavailable(f"{self.root} keeps no state as of {as_of}")
        return self.snapshot(version)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self, job: str | None = None, run_time: datetime | None = None) -> Batch:
        """Begin the next batch. As a context manager, it commits on exit unless the block raises.

        Passing ``job`` and ``run_time`` records the run for ``has_run`` and time travel.
        """
        latest = self.snapshot()
        batch = Batch(
            self, latest.version + 1, latest.tables, latest.runs, latest.oldest
        )
        if run_time is not None:
            if latest.has_run(job, run_time) or any(
                run.time > run_time for run in latest.runs
            ):
                raise ValueError(
                    f"{self.root} already holds the run of {run_time} or a later one"
                )
            batch.runs.append(Run(job, run_time, batch.version))
        return batch

    def publish(
        self, table: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace one table in its own batch and return the committed table."""
        with self.begin() as batch:
            batch.create(table, rows.schema, file_format)
            batch.replace(table, rows)
        return batch.read(table)

    def expire(self, before: datetime) -> None:
        """Expire the versions that are not needed for reads as of ``before`` or later."""
        batch = self.begin()
        oldest_required = (
            (batch.version_at(before) or 0) if batch.runs else batch.version - 1
        )
        if oldest_required > batch.oldest:
            batch.oldest = oldest_required
            batch.commit()

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by any retained version, which the storage owner can safely delete.

        A removed folder is never added back, so these are the folders written at or before the oldest retained
        version but absent from it. Folders from later aborted batches are listed once their version expires.
        """
        latest = self.snapshot()
        oldest = self.snapshot(min(latest.oldest, latest.version))
        referenced_folders = {
            part.folder for table in oldest.tables for part in oldest.parts(table)
        }
        return sorted(
            f"{self.root}/{table}/{name}"
            for table in latest.tables
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if (version := name.partition("-")[0]).isdigit()
            and int(version) <= oldest.version
            if f"{table}/{name}" not in referenced_folders
        )
