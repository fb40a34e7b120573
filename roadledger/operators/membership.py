"""Filter a large table down to a small set of keys without shuffling the full width of non-matching rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from roadledger.sources.scratch import materialize_with_count

# The Bloom filter is a broadcast table of 64-bit words. At its size cap, more keys only raise the false positive rate.
KEYS_PER_WORD = 8
MOST_WORDS = 1 << 20


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str, size: int
) -> DataFrame:
    """Return every row whose ``key`` is in ``keys_df``, plus false positives that an exact join must remove.

    ``keys_df`` has about ``size`` rows and a ``key`` of the same type. ``rows`` is not shuffled.
    """
    key_hash = xxhash64(key)
    word_index = pmod(
        shiftright(key_hash, 18), lit(min(size // KEYS_PER_WORD + 1, MOST_WORDS))
    )
    bitmask = lit(0)
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def anti_join_known(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Run an exact anti-join, optimized for when most rows are already in ``existing``.

    For most matching rows, only the key is shuffled. Rows with null keys and duplicate rows are preserved.
    """
    # Both sides have similar row counts, so neither is worth broadcasting.
    new_keys = (
        rows.select(key)
        .join(existing.select(key).hint("merge"), key, "left_anti")
        .distinct()
    )
    new_keys, key_count = materialize_with_count(new_keys, "unknown-keys")
    candidates = bloom_prefilter(rows, new_keys, key, key_count)
    # Force a sort-merge join: the keys compress so well that, going by file size, Spark would broadcast millions.
    return candidates.join(
        new_keys.toDF("_key").hint("merge"),
        col(key).eqNullSafe(col("_key")),
        "left_semi",
    )
