"""Pack tokenized documents into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts pending chunks together with the gaps (free space) in open sequences, largest first. Scanning
that order with a stack of gaps would match each chunk to its successor: the smallest gap that fits it and is not taken
by a higher-ranked chunk. Stack depth is a prefix sum, so all ranges are scanned in parallel, and a chunk's gap is the
preceding row at the same depth. The longest unmatched chunks open new sequences, the gaps are updated, and the
remaining chunks are deferred to the next superstep. Six or seven supersteps are typical at any input size.

Chunks and gaps stay distributed. Only their counts per size are collected, at most twice ``capacity`` rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from roadledger.llm.arrays import counts_to_offsets, expand_counts
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.corpus import select_texts, unpack_row
from roadledger.llm.fragments import ENCODE_BATCH_BYTES, pack_token_ids
from roadledger.llm.vocabularies import Vocabulary, json_encoder
from roadledger.llm.working import stored, materialize_with_cleanup
from roadledger.operators.joins import skew_join
from roadledger.operators.ordered import running_sum, scan

CAPACITY = 2048

# Fraction of the minimum number of additional sequences to open in each early superstep; later supersteps open them
# all. Opening fewer at first leaves short chunks available to fill the gaps left by long ones.
NEW_SEQUENCE_FRACTIONS = (0.3, 0.5, 0.7)


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` as little-endian uint32 values.
    Each row is a separate document, regardless of its id. Null or empty text yields a single one-token chunk.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_texts(documents).drop("version"),
        _encode_pieces,
        schema,
        vocabulary,
        capacity,
        end_id,
    )


def _encode_pieces(
    batches: Batches, vocabulary: Vocabulary, capacity: int, end_id: int
) -> Iterator[Columns]:
    encode = json_encoder(vocabulary.content.value)
    for batch in split_batches_by_bytes(batches, ENCODE_BATCH_BYTES):
        ids, offsets = encode(to_utf8_bytes(batch["text"]))
        n_extra_chunks, first_length = np.divmod(np.diff(offsets), capacity)
        doc_idx, chunk_idx = expand_counts(n_extra_chunks + 1)
        end = first_length[doc_idx] + 1 + chunk_idx * capacity
        length = np.minimum(end, capacity)
        packed_ids = pack_token_ids(
            np.insert(ids, offsets[1:], end_id), counts_to_offsets(length)
        )
        yield batch["doc_id"].take(doc_idx), chunk_idx, end - length, length, packed_ids


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack chunks by ``length``, adding a 0-based ``sequence_id`` and the ``offset`` within that sequence.

    Other columns are shuffled with each chunk and break ties, so keep them few and sortable; the layout is then
    independent of partitioning. Duplicate rows are packed separately. Raises ``ValueError`` if a length is null,
    below 1 or above ``capacity``.
    """

    def build_layout() -> DataFrame:
        null_columns = {
            name: lit(None).cast("long") for name in ("sequence_id", "offset", "gap")
        }
        rows = pieces.select(
            struct("*").alias("row"), col("length").cast("long")
        ).withColumns(null_columns)
        states, n_sequences = [stored(rows, "pieces")], 0
        fractions = chain(NEW_SEQUENCE_FRACTIONS, repeat(1.0))
        while histogram := _Census.take(states[-1], capacity):
            new_sequence_id, n_sequences = _allocate_new_sequences(
                histogram, next(fractions), n_sequences
            )
            states.append(
                stored(
                    _run_packing_step(states[-1], histogram, new_sequence_id),
                    "superstep",
                )
            )
        assigned = reduce(DataFrame.unionByName, states).filter(
            "row IS NOT NULL AND sequence_id IS NOT NULL"
        )
        return assigned.select("row", "sequence_id", "offset")

    return unpack_row(
        materialize_with_cleanup(pieces.sparkSession, "layout", build_layout),
        "sequence_id",
        "offset",
    )


def training_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``chunk_documents`` output into rows of ``sequence_id``, token ``ids`` and chunk metadata (``pieces``)."""
    pieces = stored(pieces.withColumn("digest", unhex(sha2("ids", 256))), "token-ids")
    ids_by_digest = pieces.select("digest", "ids").dropDuplicates(["digest"])
    assigned = skew_join(
        pack_sequences(pieces.drop("ids"), capacity), ids_by_digest, "digest"
    )
    return assigned.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of pending chunks and open gaps, indexed by size."""

    capacity: int
    waiting: np.ndarray
    gaps: np.ndarray
    shortest: int
    longest: int

    @classmethod
    def take(cls, state: DataFrame, capacity: int) -> "_Census | None":
        """Collect the size histograms, or return None if no chunks are pending."""
        is_pending = col("sequence_id").isNull()
        size = when(is_pending, col("length")).otherwise(coalesce("gap", lit(0)))
        pending_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
        for is_chunk, n_tokens, count in (
            state.groupBy(is_pending, size).count().collect()
        ):
            if is_chunk and not 1 <= (n_tokens or 0) <= capacity:
                raise ValueError(
                    f"a piece of length {n_tokens} does not fit sequences of {capacity} tokens"
                )
            (pending_counts if is_chunk else gap_counts)[n_tokens] = count
        lengths = np.flatnonzero(pending_counts).tolist()
        return (
            cls(capacity, pending_counts, gap_counts, lengths[0], lengths[-1])
            if lengths
            else None
        )

    def unmatched(self) -> np.ndarray:
        """For each size, count the chunks of at least that length that will not match a gap in this superstep."""
        slot_counts = self.gaps.copy()
        for size in range(self.capacity - self.longest, self.longest - 1, -1):
            slot_counts[size] += slot_counts[size + self.longest]
        return np.maximum.accumulate(
            np.cumsum((self.waiting - slot_counts)[::-1]).clip(0)
        )[::-1]

    def homeless_tokens(self) -> int:
        """Return a lower bound on the tokens that cannot fit in the open gaps, excluding full-length chunks."""
        excess = ((self.waiting - self.gaps) * np.arange(self.capacity + 1))[:-1]
        return max(int(np.cumsum(excess[::-1]).max()), 0)


def _allocate_new_sequences(
    histogram: _Census, fraction: float, n_sequences: int
) -> tuple[Column, int]:
    """Return a column mapping an unmatched chunk's ``rank`` to a new sequence id or null, and the new sequence total.

    Each new sequence takes up to ``capacity // length`` consecutively ranked chunks, based on its longest chunk.
    """
    unmatched = histogram.unmatched()
    capacity = histogram.capacity
    target_count = (
        n_sequences
        + int(histogram.waiting[capacity])
        + math.ceil(fraction * histogram.homeless_tokens() / capacity)
    )
    cases, rank = [], 0
    while rank < unmatched[0]:
        chunks_per_sequence = capacity // int(np.flatnonzero(unmatched > rank)[-1])
        n_new = math.ceil(
            (int(unmatched[capacity // (chunks_per_sequence + 1) + 1]) - rank)
            / chunks_per_sequence
        )
        # No two chunks over half the capacity can share a sequence, so deferring them has no benefit.
        if (
            chunks_per_sequence > 1
            and (n_new := min(n_new, target_count - n_sequences)) <= 0
        ):
            break
        sequence_idx = floor((col("rank") - rank) / chunks_per_sequence)
        cases.append(when(sequence_idx < n_new, sequence_idx + n_sequences))
        rank = rank + n_new * chunks_per_sequence
        n_sequences = n_sequences + n_new
    return coalesce(*cases, lit(None).cast("long")), n_sequences


def _run_packing_step(
    state: DataFrame, histogram: _Census, new_sequence_id: Column
) -> DataFrame:
    """Run one superstep. Per sequence, a row with a null ``row`` represents prior content; the last row holds ``gap``."""
    pending = state.filter("sequence_id IS NULL")
    gaps = state.filter(col("gap") >= histogram.shortest)
    matched = _match_chunks_to_gaps(pending, gaps, histogram.longest).withColumn(
        "sequence_id", coalesce("successor", new_sequence_id)
    )
    used_capacity = gaps.select(
        "sequence_id", (histogram.capacity - col("gap")).alias("length")
    )

    # Each chunk that is still unassigned gets its own window partition.
    sequence_window = Window.partitionBy("group").orderBy(
        col("row").isNotNull(), desc("length"), "row"
    )
    end = F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = matched.unionByName(used_capacity, allowMissingColumns=True)
    return rows.withColumn("group", coalesce("sequence_id", -1 - col("rank"))).select(
        "row",
        "length",
        "sequence_id",
        (end - col("length")).alias("offset"),
        when(
            lead("length").over(sequence_window).isNull() & (col("group") >= 0),
            histogram.capacity - end,
        ).alias("gap"),
    )


def _match_chunks_to_gaps(
    pending: DataFrame, gaps: DataFrame, max_length: int
) -> DataFrame:
    """Return each pending chunk with its best-fit sequence id (``successor``), or its ``rank`` among unmatched chunks."""
    # Expand a large gap into slots, each smaller by the longest chunk length, so it can take several chunks per superstep.
    slot_sizes = sequence("gap", least("gap", lit(max_length)), lit(-max_length))
    slots = gaps.select(
        "sequence_id", explode(slot_sizes).alias("length"), lit(0).alias("is_piece")
    )
    combined = pending.select("row", "length", lit(1).alias("is_piece")).unionByName(
        slots, allowMissingColumns=True
    )
    sort_keys = ["shortness", "is_piece", "sequence_id", "row"]
    depth = running_sum(1 - 2 * col("is_piece"))
    with_depth = scan(
        combined.withColumn("shortness", -col("length")), [], sort_keys, depth=depth
    )

    # Gaps and chunks alternate at each stack depth, with at most one of each per size.
    depth_window = Window.partitionBy("rank").orderBy("shortness", "is_piece")
    ranked = with_depth.withColumn("rank", -col("depth") - col("is_piece"))
    matched = ranked.withColumn(
        "successor", lag("sequence_id").over(depth_window)
    ).filter("is_piece = 1")
    return matched.select("row", "length", "rank", "successor")
