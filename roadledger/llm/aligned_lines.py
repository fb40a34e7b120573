"""Remove blocks of lines that a document shares with an earlier one, using pairwise alignment.

Blocking hashes generate the candidate pairs. A document is paired with the earliest document that shares each of its
lines, each of its line bigrams and its full text, so the number of pairs is linear in the line count, never quadratic
in the size of a duplicate cluster. Each pair is aligned with patience diff, and matching blocks are removed from the
later document, including any short or blank lines inside them. Alignment preserves line order: a block that is out of
order relative to every candidate is kept.

Pairing ignores line frequency, so the lines removed from a document depend only on earlier documents.
Lines are trimmed, then compared by length and a 96-bit hash. The text is shuffled only once.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    collect_set,
    concat,
    explode,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadledger.llm.batches import Batches, Columns, map_batches
from roadledger.llm.corpus import (
    ROW_KEY,
    select_texts_with_rows,
    select_texts,
    unpack_row,
)
from roadledger.llm.working import stored, materialize_with_cleanup
from roadledger.operators.joins import skew_join

# Shorter blocks, such as a lone "Thanks.", match by chance.
MIN_BLOCK_CHARS = 20


def remove_aligned_blocks(
    documents: DataFrame, shortest_block: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return every row with its ``aligned_blocks`` removed, adding the original ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds. Null text becomes empty, and empty text counts as one blank line.
    """

    def find_lines_to_remove() -> DataFrame:
        blocks_df = aligned_blocks(documents, shortest_block)
        line = explode(
            sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
        ).alias("line")
        return (
            blocks_df.select(*ROW_KEY, line)
            .groupBy(ROW_KEY)
            .agg(collect_set("line").alias("removed"))
        )

    removals_df = materialize_with_cleanup(
        documents.sparkSession, "removed-lines", find_lines_to_remove
    )
    # Force a sort-merge join: line numbers compress so well that on-disk size underestimates the broadcast size.
    joined_df = select_texts_with_rows(documents).join(
        removals_df.hint("merge"), ROW_KEY, "left"
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    deduped_df = joined_df.withColumn("lines", split("text", "\n")).select(
        "row",
        coalesce(deduped_text, "text").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
    )
    return unpack_row(deduped_df, "text", "n_lines", "n_removed_lines")


def aligned_blocks(
    documents: DataFrame, shortest_block: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Find matching blocks of at least ``shortest_block`` characters in the unmodified input.

    Returns ``doc_id``, ``version``, ``first_line``, ``n_lines``, ``earlier_id`` and ``earlier_line``, with zero-based
    line numbers. Earlier means a smaller id: rows with the same id are not aligned with each other, and rows with a
    null id are ignored.
    """
    valid_df = select_texts(documents).filter("doc_id IS NOT NULL")
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    fingerprints_df = valid_df.select(
        *ROW_KEY, transform(trimmed_lines, _fingerprint).alias("lines")
    )
    fingerprints_df = stored(fingerprints_df.dropDuplicates(ROW_KEY), "line-outlines")
    earlier_df = fingerprints_df.toDF("earlier_id", "earlier_version", "earlier_lines")
    pairs_df = skew_join(_overlapping_pairs(fingerprints_df), fingerprints_df, ROW_KEY)
    pairs_df = skew_join(pairs_df, earlier_df, ["earlier_id", "earlier_version"])
    schema = "doc_id long, version long, first_line int, n_lines int, earlier_id long, earlier_line int"
    return map_batches(pairs_df, _align_pairs, schema, shortest_block)


def _fingerprint(line: Column) -> Column:
    return struct(
        xxhash64(line).alias("hash"),
        F.hash(line).alias("check"),
        length(line).alias("chars"),
    )


def _blocking_hashes(fingerprints_df: DataFrame) -> DataFrame:
    """Emit a blocking key, ``hash``, for each non-blank line, each bigram of those lines and the full text.

    Bigrams are padded at both ends of the text, since common prefixes and suffixes always align.
    A line that is unique within its text gets a second hash, since a document that repeats it may provide no anchor.
    """
    line_hashes = F.filter("lines", lambda line: line["chars"] > 0)["hash"]
    padding = array(lit(0).cast("long"))
    bigrams = zip_with(
        concat(padding, "written"),
        concat("written", padding),
        lambda a, b: xxhash64(a, b),
    )
    sorted_hashes = sort_array("written")
    duplicates = zip_with(
        sorted_hashes,
        concat(padding, sorted_hashes),
        lambda x, prev: when(x == prev, x),
    )
    unique_hashes = transform(
        array_except("written", duplicates), lambda line: xxhash64(line)
    )
    hashes = explode(
        concat("written", unique_hashes, bigrams, array(xxhash64("lines")))
    )
    return (
        fingerprints_df.withColumn("written", line_hashes)
        .filter("size(written) > 0")
        .select(*ROW_KEY, hashes.alias("hash"))
    )


def _overlapping_pairs(fingerprints_df: DataFrame) -> DataFrame:
    hashes_df = _blocking_hashes(fingerprints_df)
    buckets_df = hashes_df.groupBy("hash").agg(
        F.min(struct(ROW_KEY)).alias("earliest"), F.max("doc_id").alias("last_id")
    )
    pairs_df = skew_join(
        hashes_df, buckets_df.filter("earliest.doc_id < last_id"), "hash"
    ).filter("earliest.doc_id < doc_id")
    return pairs_df.selectExpr(
        *ROW_KEY, "earliest.doc_id AS earlier_id", "earliest.version AS earlier_version"
    ).distinct()


def _align_pairs(batches: Batches, shortest_block: int) -> Iterator[Columns]:
    for batch in batches:
        blocks = []
        keys = zip(*(batch[name].to_pylist() for name in (*ROW_KEY, "earlier_id")))
        for (doc_id, version, earlier_id), *fingerprints in zip(
            keys, batch["lines"], batch["earlier_lines"]
        ):
            current, earlier = (
                list(zip(*(col.to_pylist() for col in doc.values.flatten())))
                for doc in fingerprints
            )
            for start, earlier_start, n_lines in common_blocks(current, earlier):
                if (
                    sum(chars for _, _, chars in current[start : start + n_lines])
                    >= shortest_block
                ):
                    blocks.append(
                        (doc_id, version, start, n_lines, earlier_id, earlier_start)
                    )
        if blocks:
            yield list(zip(*blocks))


def common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Find matching blocks with patience diff and return them in order as ``(left_start, right_start, length)``.

    Common prefixes and suffixes are matched first. Between them, the longest common subsequence of lines that are
    unique on both sides anchors the alignment, and the ranges between anchors are aligned in the same way.
    """
    matches = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        a, a_end, b, b_end = pending_ranges.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        a_unique, b_unique = _unique_lines(left, a, a_end), _unique_lines(
            right, b, b_end
        )
        if anchors := _longest_increasing_subsequence(
            [(i, b_unique[line]) for line, i in a_unique.items() if line in b_unique]
        ):
            matches += anchors
            for a_next, b_next in [*anchors, (a_end, b_end)]:
                if a < a_next and b < b_next:
                    pending_ranges.append((a, a_next, b, b_next))
                a, b = a_next + 1, b_next + 1

    runs = groupby(
        enumerate(sorted(matches)),
        lambda item: (item[1][0] - item[0], item[1][1] - item[0]),
    )
    return [(*run[0][1], len(run)) for run in (list(items) for _, items in runs)]


def _unique_lines(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {lines[i]: i for i in range(start, stop) if counts[lines[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        index = bisect_left(pile_tops, pair[1])
        pile_tops[index : index + 1] = [pair[1]]
        piles[index : index + 1] = [(pair, piles[index - 1] if index else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
