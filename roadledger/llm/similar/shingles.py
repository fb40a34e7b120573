"""Shingle sets, their global frequency ordering, and the filter bounds derived from a similarity threshold."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roadledger.llm.arrays import counts_to_offsets, distinct, list_column
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.words import Words, ngram_hashes
from roadledger.session import get_shuffle_partitions

# Shingles are counted in a fixed number of hash buckets, so the broadcast rank table takes 8 MB for any corpus.
SEGMENTS = 256
CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Links two texts when the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words forms one shingle.
    A text with no words has an empty set, which never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match a set of ``size``."""
        numerator, denominator = self._ratio
        return -(-numerator * size // denominator)

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap at which sets of these sizes meet the threshold."""
        numerator, denominator = self._ratio
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def links(self, overlap, size_sum):
        """Return whether sets with this overlap and sum of sizes meet the threshold. Also accepts Spark columns."""
        numerator, denominator = self._ratio
        return overlap * (numerator + denominator) >= size_sum * numerator

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        words = Words(texts, lower=True)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.width)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.width:
                yield distinct(shingles[start : stop - self.width + 1])
            else:
                yield ngram_hashes(hashes[start:stop], max(stop - start, 1))


def witnesses(overlap):
    """Return the number of prefix matches required for a candidate pair that needs ``overlap`` shared shingles.

    One is enough for correctness, but requiring several removes nearly all chance matches at the cost of slightly
    longer prefixes.
    """
    return np.minimum(overlap, 3 + overlap // 100)


def prefix_length(size, overlap):
    """Return the prefix length that covers the first ``witnesses(overlap)`` shared shingles in a set of ``size``."""
    return size - overlap + witnesses(overlap)


def compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key with its set's ``digest``, ``size``, ``family`` and ``prefix`` of rarest shingles."""
    frequency_ranks = texts.sparkSession.sparkContext.broadcast(
        _frequency_levels(texts, similarity.width)
    )
    schema = "doc_id long, version long, digest binary, size int, family long, prefix array<long>"
    return map_batches(texts, _outline_sets, schema, similarity, frequency_ranks)


def _outline_sets(
    batches: Batches, similarity: Similarity, levels: Broadcast
) -> Iterator[Columns]:
    frequency_ranks = levels.value
    for batch in split_batches_by_bytes(batches):
        digests = []
        sizes = []
        families = []
        prefixes = []
        for shingles in similarity.sets(to_utf8_bytes(batch["text"])):
            length = prefix_length(
                len(shingles), similarity.smallest_partner(len(shingles))
            )
            rarest = shingles[
                np.argsort(frequency_ranks[shingles & CELLS - 1], kind="stable")[
                    : 2 * length
                ]
            ]
            # A near-duplicate's edits sort first and boilerplate last, so key on the main content after the prefix.
            family = xxhash.xxh3_64_intdigest(np.sort(rarest[-length:])[:2]) >> 1
            digests.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            families.append(family)
            prefixes.append(rarest[:length])
        yield batch["doc_id"], batch[
            "version"
        ], digests, sizes, families, to_list_array(prefixes)


def to_list_array(arrays: list[np.ndarray]):
    """Convert NumPy arrays to an Arrow list column."""
    return list_column(
        np.concatenate(arrays), counts_to_offsets([len(array) for array in arrays])
    )


def _frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Rank the hash buckets by their shingle count across the corpus."""
    schema = "segment int, counts binary"
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partial_counts = map_batches(
        texts.select("text").coalesce(num_partitions), _count_cells, schema, width
    )
    segments = map_batches(
        partial_counts.repartition("segment"), _add_counts, schema
    ).collect()
    bin_edges = distinct(
        np.concatenate(
            [[0], *(distinct(_decompress_counts(counts)) for _, counts in segments)]
        )
    )
    bin_edges = bin_edges[:: len(bin_edges) // (1 << 16) + 1]
    ranks = np.zeros((SEGMENTS, CELLS // SEGMENTS), np.uint16)
    for segment, counts in segments:
        ranks[segment] = np.searchsorted(
            bin_edges[1:], _decompress_counts(counts), "right"
        )
    return ranks.ravel()


def _count_cells(batches: Batches, width: int) -> Iterator[Columns]:
    counts = np.zeros(CELLS, np.int64)
    for batch in split_batches_by_bytes(batches):
        np.add.at(
            counts,
            ngram_hashes(
                Words(to_utf8_bytes(batch["text"]), lower=True).hashes(), width
            )
            & CELLS - 1,
            1,
        )
    yield np.arange(SEGMENTS), [
        zstandard.compress(segment, 1) for segment in counts.reshape(SEGMENTS, -1)
    ]


def _add_counts(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in batches:
        for segment, compressed in zip(
            batch["segment"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[segment] = totals[segment] + _decompress_counts(compressed)
    yield list(totals), [zstandard.compress(counts, 1) for counts in totals.values()]


def _decompress_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), np.int64)
