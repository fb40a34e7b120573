"""Generate candidate family pairs by probing an inverted index of prefixes with block skipping."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from roadledger.llm.arrays import expand_counts, run_starts
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    numpy_columns,
    rebatch_by_key,
)
from roadledger.llm.similar.shingles import Similarity, prefix_length, witnesses
from roadledger.llm.working import stored
from roadledger.operators.joins import skew_join

# These limit task memory and do not affect results. Posting lists longer than LIST_ENTRIES are detected by sampling.
LIST_ENTRIES = 512
SAMPLED_ENTRIES = 16
PROBE_BATCH_ROWS = 1 << 16
PROBE_BATCH_PAIRS = 1 << 20


def candidate_families(signatures: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate family pairs ``a`` < ``b``, a superset of the pairs that contain linked sets."""
    postings = signatures.select(
        "family", "size", posexplode("prefix").alias("position", "list")
    )
    sample_counts = (
        postings.sample(min(1.0, SAMPLED_ENTRIES / LIST_ENTRIES), seed=0)
        .groupBy("list")
        .count()
    )
    hot_keys = stored(
        sample_counts.filter(col("count") >= SAMPLED_ENTRIES).select("list"),
        "crowded-lists",
    )
    posting_lists = postings.join(hot_keys, "list", "left_anti").unionByName(
        _split_long_lists(postings.join(hot_keys, "list", "left_semi"))
    )

    partitioned = posting_lists.repartition("list").sortWithinPartitions("list")
    hits = map_batches(
        partitioned, _probe_lists, "a long, b long, witnesses int", similarity
    )
    return (
        hits.groupBy("a", "b")
        .agg((count("*") >= F.min("witnesses")).alias("shown"))
        .filter("shown")
        .drop("shown")
    )


def _split_long_lists(hot_postings: DataFrame) -> DataFrame:
    """Deduplicate posting lists by family and size, then shard any still too long into one list per shard pair."""
    postings = stored(
        hot_postings.groupBy("list", "family", "size").agg(
            F.min("position").alias("position")
        ),
        "long-lists",
    )
    shard_counts = postings.groupBy("list").agg(
        ceil(count("*") / LIST_ENTRIES).alias("shards")
    )
    shard = pmod(xxhash64("family", "size"), col("shards"))
    other_shard = col("other")
    replicated = skew_join(postings, shard_counts, "list").withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    return replicated.select(
        xxhash64("list", least(shard, other_shard), greatest(shard, other_shard)).alias(
            "list"
        ),
        "family",
        "size",
        "position",
    )


def _probe_lists(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "list", PROBE_BATCH_ROWS):
        key, family, size, position = numpy_columns(
            batch, "list", "family", "size", "position"
        )
        list_id = np.cumsum(run_starts(key))
        has_several_families = (
            np.bincount(list_id, run_starts(key, family))[list_id] > 1
        )
        postings = np.stack([list_id, size, family, position])[:, has_several_families]
        postings = _sort_and_deduplicate(postings)
        chunk_id = (
            np.cumsum(np.bincount(postings[0]) ** 2)[postings[0]] // PROBE_BATCH_PAIRS
        )
        for chunk in np.split(
            postings, np.flatnonzero(run_starts(chunk_id))[1:], axis=1
        ):
            yield probe_posting_lists(*chunk, similarity)


def probe_posting_lists(
    number: np.ndarray,
    size: np.ndarray,
    family: np.ndarray,
    position: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Probe each entry's posting list, identified by ``number``, for sets of equal or smaller size.

    Returns both families and the required number of prefix matches for each list and family pair.
    """
    order = np.lexsort((position, size, number))
    number = number[order]
    size = size[order]
    family = family[order]
    position = position[order]
    is_block_start = run_starts(number, size)
    block = np.cumsum(is_block_start) - 1
    block_start = np.flatnonzero(is_block_start)

    # Length filter: skip blocks whose sets are too small to match.
    first_block = np.searchsorted(
        (number << 32 | size)[block_start],
        number << 32 | similarity.smallest_partner(size),
    )
    entry_idx, offset = expand_counts(block - first_block + 1)
    probed_block = first_block[entry_idx] + offset
    start = block_start[probed_block]
    min_overlap = similarity.needed_overlap(size[entry_idx], size[start])

    # Position filter: all sets in a block need the same overlap, so stop at the first position beyond that prefix.
    stop = np.searchsorted(
        block << 32 | position,
        probed_block << 32 | prefix_length(size[start], min_overlap),
    )
    in_prefix = position[entry_idx] < prefix_length(size[entry_idx], min_overlap)
    probe_idx, offset = expand_counts((np.minimum(stop, entry_idx) - start) * in_prefix)

    probe_family = family[entry_idx[probe_idx]]
    match_family = family[start[probe_idx] + offset]
    hits = np.stack(
        [
            number[entry_idx[probe_idx]],
            np.minimum(probe_family, match_family),
            np.maximum(probe_family, match_family),
            witnesses(min_overlap[probe_idx]),
        ]
    )
    return _sort_and_deduplicate(hits[:, probe_family != match_family])[1:]


def _sort_and_deduplicate(rows: np.ndarray) -> np.ndarray:
    """Sort the array's columns lexicographically and deduplicate on all but the last value, keeping the first."""
    ordered = rows[:, np.lexsort(rows[::-1])]
    return ordered[:, run_starts(*ordered[:-1])]
