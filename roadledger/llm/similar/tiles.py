"""Compute exact overlaps between tiles (bounded batches of similar sets) from the overlaps of their base sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, pmod, xxhash64

from roadledger.llm.arrays import (
    counts_to_offsets,
    distinct,
    find_sorted,
    run_starts,
    unpack_lists,
)
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    numpy_columns,
    rebatch_by_key,
)
from roadledger.llm.similar.shingles import Similarity, to_list_array
from roadledger.llm.working import stored
from roadledger.operators.joins import skew_join

# Target tile size. It limits task memory and does not affect results.
TILE_SETS = 512
TILE_SHINGLES = 1 << 20

_MATMUL_BLOCK_SHINGLES = 4096
_FIELDS = ("set_ids", "copies", "sizes", "base", "changes", "change_counts")


@dataclass(frozen=True)
class Tile:
    """Delta-encoded sets: one ``base`` set and each set's ``changes``, the shingles added to or removed from it."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    base: np.ndarray
    changes: np.ndarray
    change_counts: np.ndarray

    @classmethod
    def of(
        cls, set_ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> "Tile":
        sizes, base = np.array([len(shingles) for shingles in sets]), sets[0]
        if len(sets) > 2:
            # Use the medoid as the base: the set with the smallest total difference from the others.
            _, inverse, counts = np.unique(
                np.concatenate(sets), return_inverse=True, return_counts=True
            )
            base = sets[
                np.add.reduceat(
                    2 * counts[inverse] - len(sets), counts_to_offsets(sizes)[:-1]
                ).argmax()
            ]
        deltas = [np.setxor1d(shingles, base, assume_unique=True) for shingles in sets]
        return cls(
            set_ids,
            copies,
            sizes,
            base,
            np.concatenate(deltas),
            np.array([len(delta) for delta in deltas]),
        )

    def overlaps(self, other: "Tile") -> np.ndarray:
        """Return the matrix of intersection sizes between this tile's sets and those of ``other``."""
        base_to_base = np.count_nonzero(find_sorted(other.base, self.base) >= 0)
        base_overlaps = base_to_base + other._gains(self.base)
        overlaps = base_overlaps + self._gains(other.base)[:, None]
        changed_in_both = distinct(
            self.changes[find_sorted(np.sort(other.changes), self.changes) >= 0]
        )
        for start in range(0, len(changed_in_both), _MATMUL_BLOCK_SHINGLES):
            shingles = changed_in_both[start : start + _MATMUL_BLOCK_SHINGLES]
            overlaps += (
                self._change_matrix(shingles) @ other._change_matrix(shingles).T
            ).astype(np.int64)
        return overlaps

    def _changes_among(
        self, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, shingle index and sign (1 added, -1 removed) of each change found in ``shingles``."""
        shingle_idx = find_sorted(shingles, self.changes)
        set_idx = np.repeat(np.arange(len(self.sizes)), self.change_counts)
        mask = shingle_idx >= 0
        return (
            set_idx[mask],
            shingle_idx[mask],
            np.where(find_sorted(self.base, self.changes[mask]) >= 0, -1, 1),
        )

    def _gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``shingles`` minus the base's overlap."""
        set_idx, _, sign = self._changes_among(shingles)
        return np.bincount(set_idx, sign, len(self.sizes)).astype(np.int64)

    def _change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        set_idx, shingle_idx, sign = self._changes_among(shingles)
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[set_idx, shingle_idx] = sign
        return matrix


def can_fill_tile() -> Column:
    """Return an aggregate testing if a group is large enough for dedicated tiles. Smaller groups are better pooled."""
    return count("*") * 8 >= TILE_SETS


def assign_tiles(sets: DataFrame) -> DataFrame:
    """Hash each group's sets into tiles, returning ``set_id``, ``group``, ``tile`` and ``lead`` (first-tile flag)."""
    tiles_needed = greatest(count("*") / TILE_SETS, F.sum("size") / TILE_SHINGLES)
    with_tile_counts = skew_join(
        sets, sets.groupBy("group").agg(ceil(tiles_needed).alias("tiles")), "group"
    )
    tile_idx = pmod(xxhash64("set_id"), col("tiles"))
    assignments = with_tile_counts.select(
        "set_id",
        "group",
        xxhash64("group", tile_idx).alias("tile"),
        (tile_idx == 0).alias("lead"),
    )
    return stored(assignments, "tile-seats")


def paired_tiles(members: DataFrame, seats: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build tiles from member ``shingles`` and the assignments in ``seats``, and join them on ``a`` and ``b``."""
    partitioned = (
        members.join(seats.select("set_id", "tile"), "set_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    schema = ", ".join(["tile long", *(f"{name} array<long>" for name in _FIELDS)])
    tiles = stored(map_batches(partitioned, _build_tiles, schema), "tiles")
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, tiles.toDF(side, *(f"{side}_{name}" for name in _FIELDS)), side
        )
    return pairs


def spanning_links(tile_pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per tile pair and linked set: ``set_id``, its local component ``root`` and its ``links`` count."""
    return map_batches(
        tile_pairs, _summarise_links, "set_id long, root long, links long", similarity
    )


def all_links(tile_pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per link: set ids ``a`` and ``b``, and their ``jaccard`` similarity."""
    return map_batches(
        tile_pairs, _list_links, "a long, b long, jaccard double", similarity
    )


def _build_tiles(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile", TILE_SETS):
        tile_ids, set_ids, copies = numpy_columns(batch, "tile", "set_id", "copies")
        sets, offsets = _split_list_column(batch["shingles"]), [
            *np.flatnonzero(run_starts(tile_ids)),
            len(tile_ids),
        ]
        tiles = [
            Tile.of(set_ids[start:stop], copies[start:stop], sets[start:stop])
            for start, stop in pairwise(offsets)
        ]
        yield tile_ids[offsets[:-1]], *(
            to_list_array([getattr(tile, name) for tile in tiles]) for name in _FIELDS
        )


def _split_list_column(lists: pa.ListArray) -> list[np.ndarray]:
    values, offsets = unpack_lists(lists)
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def _compare_tiles(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[Tile, Tile, np.ndarray]]:
    """Yield each tile pair that contains a link, with an overlap matrix that is 0 for unlinked sets."""
    left_tiles, right_tiles = (
        map(Tile, *(_split_list_column(batch[f"{side}_{name}"]) for name in _FIELDS))
        for side in ("a", "b")
    )
    for left, right, is_self_pair in zip(
        left_tiles, right_tiles, np.equal(*numpy_columns(batch, "a", "b"))
    ):
        overlaps = left.overlaps(right)
        overlaps *= similarity.links(overlaps, left.sizes[:, None] + right.sizes)
        overlaps = np.triu(overlaps, 1) if is_self_pair else overlaps
        if overlaps.any():
            yield left, right, overlaps


def _summarise_links(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for batch in batches:
        summaries = [
            _propagate_min_labels(left, right, overlaps > 0)
            for left, right, overlaps in _compare_tiles(batch, similarity)
        ]
        if summaries:
            yield np.hstack(summaries)


def _propagate_min_labels(left: Tile, right: Tile, adjacency: np.ndarray) -> np.ndarray:
    """Propagate the minimum set id along links until convergence."""
    left_roots = left.set_ids
    right_roots = right.set_ids
    sentinel = np.iinfo(np.int64).max
    while True:
        right_roots = np.minimum(
            right_roots, np.where(adjacency, left_roots[:, None], sentinel).min(axis=0)
        )
        previous_roots = left_roots
        left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, sentinel).min(axis=1)
        )
        if np.array_equal(previous_roots, left_roots):
            break
    summary = np.hstack(
        [
            [left.set_ids, left_roots, adjacency @ right.copies],
            [right.set_ids, right_roots, left.copies @ adjacency],
        ]
    )
    return summary[:, summary[2] > 0]


def _list_links(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for batch in batches:
        for left, right, overlaps in _compare_tiles(batch, similarity):
            left_idx, right_idx = np.nonzero(overlaps)
            overlap = overlaps[left_idx, right_idx]
            yield left.set_ids[left_idx], right.set_ids[right_idx], overlap / (
                left.sizes[left_idx] + right.sizes[right_idx] - overlap
            )
