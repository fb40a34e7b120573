"""Running NumPy code inside Spark tasks on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.arrays import counts_to_offsets, run_starts
from roadledger.llm.shipping import ship_library

# Working arrays take some twenty times the text they describe. At this size they stay in the processor's cache.
SLICE_BYTES = 1 << 19

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    rows: DataFrame,
    work: Callable[..., Iterator[Columns]],
    schema: str | StructType,
    *arguments
) -> DataFrame:
    """Call ``work(batches, *arguments)`` once per partition. It yields the columns of ``schema``, in order."""
    ship_library(rows.sparkSession)
    fields = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run(batches: Batches) -> Batches:
        for columns in work(batches, *arguments):
            typed = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(typed, schema=fields)

    # Query plans show this name.
    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def _to_arrow_array(column, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def split_batches_by_bytes(
    batches: Batches, size: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """The same rows in batches with about ``size`` bytes in ``column``. A text is never cut."""
    for batch in batches:
        before = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(before // size)).tolist(), len(batch)]
        ):
            yield batch[start:stop]


def rebatch_by_key(batches: Batches, key: str, rows: int) -> Batches:
    """Recut batches that are sorted by ``key`` into ones of about ``rows`` rows, without parting equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        starts = np.flatnonzero(run_starts(batch[key].to_numpy()))
        if held and held[-1][key][-1] == batch[key][0]:
            starts = starts[1:]
        done = 0
        for cut in starts[run_starts(starts // rows)].tolist():
            if held or cut:
                yield pa.concat_batches([*held, batch[done:cut]])
            held, done = [], cut
        held.append(batch[done:])
    if held:
        yield pa.concat_batches(held)
