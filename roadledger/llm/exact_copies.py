"""Sort-based exact deduplication using only built-in Spark functions.

Rows are range-partitioned by sampled splitters, Spark's external sort makes equal texts adjacent in each partition,
and each text is compared in full with the previous one. Equality is never decided by a hash alone.

Rows are ordered by text prefix, then text hash, then full text, so splitters stay short regardless of text length.
Splitters are salted with a hash of the id, which lets a large duplicate group span many partitions. Such groups are
then merged using one row per partition.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    rpad,
    sha2,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from roadledger.llm.corpus import select_texts
from roadledger.llm.working import stored
from roadledger.session import get_shuffle_partitions

Keep = Literal["smallest", "largest"]
Normalise = Callable[[Column], Column]

SAMPLE_SIZE_PER_RANGE = 60

_PREFIX_BYTES = 16
_HEAD_BYTES = _PREFIX_BYTES + 8
_SPLITTER_BYTES = _HEAD_BYTES + 8


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def folded(text: Column) -> Column:
    """Lowercase the text and collapse and trim its whitespace."""
    return lower(trim(regexp_replace(text, r"\s+", " ")))


def find_duplicate_groups(
    documents: DataFrame, keep: Keep = "smallest", normalise: Normalise = unchanged
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Exactly one row is kept per normalised text, even if entire rows are duplicated: one with the smallest or largest
    id. A null id is kept only if all ids in the group are null. The digest is computed on the normalised text.
    """
    run_window = Window.partitionBy("range", "run")
    runs_df = _sorted_runs(select_texts(documents), keep, normalise).select(
        "doc_id",
        "range",
        "run",
        "leads",
        sha2("content", 256).alias("text_sha256"),
        when(col("leads") & col("at_splitter"), col("content")).alias("content"),
    )
    agg = F.min if keep == "smallest" else F.max
    runs_df = runs_df.withColumns(
        {
            "run_id": agg("doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )
    runs_df = stored(runs_df, "copy-runs")

    group_window = Window.partitionBy("content")
    boundary_runs_df = runs_df.filter(col("content").isNotNull()).select(
        "range",
        "run",
        agg("run_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (
            F.row_number().over(group_window.orderBy(_keep_order(keep), "range")) == 1
        ).alias("leads_group"),
    )
    # Safe to broadcast: each range has two boundaries, so the size scales with the partition count, not the data.
    return runs_df.join(broadcast(boundary_runs_df), ["range", "run"], "left").select(
        "doc_id",
        coalesce("group_id", "run_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("leads") & coalesce("leads_group", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: Keep = "smallest", normalise: Normalise = unchanged
) -> DataFrame:
    """Return the input rows that ``find_duplicate_groups`` keeps, unchanged. They pass through one shuffle."""
    first_rows_df = _sorted_runs(
        select_texts(documents, whole_rows=True), keep, normalise
    ).filter("leads")
    row_number = F.row_number().over(
        Window.partitionBy("content").orderBy(_keep_order(keep), "range")
    )
    deduped_boundary_df = (
        first_rows_df.filter("at_splitter")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        first_rows_df.filter("NOT at_splitter")
        .select("row.*")
        .union(deduped_boundary_df.select("row.*"))
    )


def _keep_order(keep: Keep) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")


def _sorted_runs(texts: DataFrame, keep: Keep, normalise: Normalise) -> DataFrame:
    """Sort by ``content`` and number each ``run`` of duplicates within its ``range`` partition.

    ``leads`` flags the preferred row of each run. Only runs flagged ``at_splitter`` can continue in another partition.
    """
    content = normalise(col("text")).cast("binary")
    key_prefix = concat(rpad(content, _PREFIX_BYTES, lit(b"\0")), _hash_bytes(content))
    keyed_df = texts.withColumn("key", concat(key_prefix, _hash_bytes(col("doc_id"))))
    splitters = _sample_splitters(keyed_df)
    with_range_df = keyed_df.withColumn(
        "range", _bisect_splitters(splitters, col("key"))
    )
    if "row" in texts.columns:
        # Read the text from the row struct to avoid shuffling it twice.
        content = normalise(coalesce(col("row.text").cast("string"), lit(""))).cast(
            "binary"
        )
    partitioned_df = with_range_df.repartitionById(
        len(splitters) + 1, "range"
    ).withColumns({"content": content, "head": substring("key", 1, _HEAD_BYTES)})

    window = Window.partitionBy("range").orderBy("head", "content", _keep_order(keep))
    bounds = [
        _splitter_prefix(
            [bytes(_SPLITTER_BYTES), *splitters], col("range") + i, _HEAD_BYTES
        )
        for i in (0, 1)
    ]
    flagged_df = partitioned_df.withColumn(
        "leads", ~col("content").eqNullSafe(lag("content").over(window))
    )
    return flagged_df.withColumns(
        {
            "run": count_if("leads").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "at_splitter": col("head").isin(*bounds),
        }
    )


def _hash_bytes(value: Column) -> Column:
    return unhex(lpad(F.hex(xxhash64(value)), 16, "0"))


def _sample_splitters(keyed_df: DataFrame) -> list[bytes]:
    """Sample sorted boundary keys, giving about one range per shuffle partition. They only affect load balancing."""
    sample_size = SAMPLE_SIZE_PER_RANGE * get_shuffle_partitions(keyed_df.sparkSession)
    sample_df = keyed_df.sample(
        min(1.0, sample_size / max(keyed_df.count(), 1)), seed=0
    )
    keys = sorted(bytes(row.key) for row in sample_df.select("key").collect())
    return sorted(set(keys[SAMPLE_SIZE_PER_RANGE::SAMPLE_SIZE_PER_RANGE]))


def _splitter_prefix(
    splitters: list[bytes], index: Column, length: int = _SPLITTER_BYTES
) -> Column:
    """Return the first ``length`` bytes of the splitter at zero-based ``index``, or empty bytes past the last one."""
    return substring(lit(b"".join(splitters)), index * _SPLITTER_BYTES + 1, length)


def _bisect_splitters(splitters: list[bytes], key: Column) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    steps = [1 << bit for bit in reversed(range(max(len(splitters).bit_length(), 1)))]

    def advance(count: Column, step: Column) -> Column:
        can_advance = (count + step <= len(splitters)) & (
            _splitter_prefix(splitters, count + step - 1) <= key
        )
        return when(can_advance, count + step).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)
