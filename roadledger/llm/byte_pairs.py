"""Byte-level BPE encoding and decoding using the ranks from a ``.tiktoken`` file.

A segment tree over the byte positions of each pre-tokenized piece tracks the leftmost lowest-rank pair. A merge
updates three leaves: the removed token, the merged token and the token preceding it. A piece of n bytes therefore
always takes O(n log n) steps. Short pieces are vectorised, with their trees stored as columns of one array.

Encoding and decoding are map-only: there is no shuffle, and a failed task can simply be retried.
"""

import base64
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.normalizers import Replace

from roadledger.llm.arrays import binary_column, counts_to_offsets, expand_counts
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.corpus import select_texts
from roadledger.llm.fragments import (
    ENCODE_BATCH_BYTES,
    SPLIT_PATTERN,
    TOKEN_ID,
    FragmentCache,
    pack_token_ids,
)
from roadledger.llm.vocabularies import Vocabulary

_NO_RANK = (1 << 31) - 1
_POSITION_BITS = 32
# Pieces with taller trees are too rare to amortise the overhead of vectorised operations.
_MAX_SHARED_TREE_HEIGHT = 8
_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]{1,4096}"


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` (packed little-endian uint32) for every input row, regardless of its id.

    There are no special tokens. Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD.
    To match the tokenizer libraries, letters and digits missing from their Unicode tables are treated as symbols.
    """
    return map_batches(
        select_texts(documents).drop("version"),
        _encode_texts,
        "doc_id long, ids binary",
        vocabulary,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return map_batches(
        ids_df, _decode_ids, "doc_id long, ids binary, decoded binary", vocabulary
    )


def _encode_texts(batches: Batches, vocabulary: Vocabulary) -> Iterator[Columns]:
    encoder = _cached_encoder(vocabulary.content.value)
    for batch in split_batches_by_bytes(batches, ENCODE_BATCH_BYTES):
        yield batch["doc_id"], pack_token_ids(
            *encoder.encode(to_utf8_bytes(batch["text"]))
        )


def _decode_ids(batches: Batches, vocabulary: Vocabulary) -> Iterator[Columns]:
    tokens_by_rank = {
        rank: token for token, rank in parse_ranks(vocabulary.content.value).items()
    }
    tokens = pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.large_binary()
    )
    for batch in split_batches_by_bytes(batches, ENCODE_BATCH_BYTES, "ids"):
        packed_ids = to_utf8_bytes(batch["ids"])
        decoded_tokens = tokens.take(
            np.minimum(np.frombuffer(b"".join(packed_ids), TOKEN_ID), len(tokens) - 1)
        )
        if decoded_tokens.null_count:
            raise ValueError(f"some ids are not in {vocabulary.version}")
        _, offsets, data = decoded_tokens.buffers()
        doc_offsets = counts_to_offsets(
            [len(ids) // TOKEN_ID.itemsize for ids in packed_ids]
        )
        yield batch["doc_id"], batch["ids"], binary_column(
            data, np.frombuffer(offsets, np.int64)[doc_offsets]
        )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a token-to-rank mapping from lines containing a base64-encoded token and its rank."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


@lru_cache(maxsize=1)
def _cached_encoder(content: bytes) -> FragmentCache:
    return FragmentCache(BytePairEncoder(parse_ranks(content)).encode)


@lru_cache(maxsize=1)
def _compile_split_pattern() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN``, excluding letters and digits found only in the newer Unicode tables of ``regex``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    remove_known = Replace(Regex(_LETTERS_AND_DIGITS), "").normalize_str
    new_code_points = [
        ord(char)
        for run in regex.findall(_LETTERS_AND_DIGITS, all_chars)
        for char in remove_known(run)
    ]
    if not new_code_points:
        return regex.compile(SPLIT_PATTERN)
    runs = np.split(new_code_points, np.flatnonzero(np.diff(new_code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return regex.compile(
        regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{ranges}]]", SPLIT_PATTERN),
        regex.VERSION1,
    )


class BytePairEncoder:
    """Encodes text by repeatedly merging the leftmost adjacent pair that forms the lowest-rank token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._merged = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merged), np.int64)
        self._pair_ranks = np.array([*self._merged.values(), _NO_RANK])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        pretokenize = _compile_split_pattern().findall
        pieces = [
            match.encode()
            for text in texts
            for match in (*pretokenize(text.decode(errors="replace")), "")
        ]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int64
        )
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = counts_to_offsets(lengths)[:-1]

        # Store each token id at the position of its first byte. A piece already in the vocabulary needs no merges.
        ids = np.full(len(byte_ids), _NO_RANK)
        ids[starts[lengths > 0]] = piece_ranks[lengths > 0]
        heights = np.where(piece_ranks == _NO_RANK, np.frexp(lengths)[1], 0)
        for height in np.unique(heights[heights > 0]).tolist():
            selected = np.flatnonzero(heights == height)
            piece_indices, positions = expand_counts(lengths[selected])
            byte_offsets = starts[selected][piece_indices] + positions
            tokens = np.full((1 << height, len(selected)), _NO_RANK)
            tokens[positions, piece_indices] = byte_ids[byte_offsets]
            if height <= _MAX_SHARED_TREE_HEIGHT:
                self._merge_together(tokens)
            else:
                for column in tokens.T:
                    self._merge_alone(column)
            ids[byte_offsets] = tokens[positions, piece_indices]

        # An empty sentinel piece marks the end of each text.
        token_starts = np.flatnonzero(ids != _NO_RANK)
        return ids[token_starts], np.searchsorted(
            token_starts, np.append(0, starts[lengths == 0])
        )

    def _merge_together(self, tokens: np.ndarray) -> None:
        """Apply vectorised BPE merges in place, one piece per column.

        Each column must end with at least one ``_NO_RANK``, which also precedes the piece because indices wrap around.
        """
        size, num_pieces = tokens.shape
        positions = np.arange(size)[:, None].repeat(num_pieces, axis=1)
        next_pos = (positions + 1) % size
        prev_pos = (positions - 1) % size
        trees = _MinSegmentTrees(
            self._rank_of(tokens.ravel(), np.roll(tokens, -1, axis=0).ravel()).reshape(
                tokens.shape
            )
        )
        pieces = np.arange(num_pieces)
        while len(pieces := trees.unfinished(pieces)):
            rank, left = trees.leftmost_minimum(pieces)
            before = prev_pos[left, pieces]
            right = next_pos[left, pieces]
            after = next_pos[right, pieces]
            tokens[left, pieces], tokens[right, pieces] = rank, _NO_RANK
            next_pos[left, pieces], prev_pos[after, pieces] = after, left
            trees.update(pieces, right, _NO_RANK)
            trees.update(pieces, left, self._rank_of(rank, tokens[after, pieces]))
            trees.update(pieces, before, self._rank_of(tokens[before, pieces], rank))

    def _merge_alone(self, column: np.ndarray) -> None:
        """Apply BPE merges to a single piece in place, using scalar operations to avoid NumPy overhead."""
        positions = np.arange(len(column))
        tokens = memoryview(column)
        next_pos = memoryview(np.roll(positions, -1))
        prev_pos = memoryview(np.roll(positions, 1))
        tree = _MinSegmentTrees(
            self._rank_of(column, np.roll(column, -1))[:, None]
        ).single()
        while (rank := tree[1] >> _POSITION_BITS) < _NO_RANK:
            left = tree[1] & (1 << _POSITION_BITS) - 1
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = rank, _NO_RANK
            next_pos[left], prev_pos[after] = after, left
            _set_leaf(tree, right, _NO_RANK)
            _set_leaf(
                tree, left, self._merged.get(rank << 32 | tokens[after], _NO_RANK)
            )
            _set_leaf(
                tree, before, self._merged.get(tokens[before] << 32 | rank, _NO_RANK)
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]


class _MinSegmentTrees:
    """One min segment tree per column of ranks. Nodes bit-pack (rank, position), so ties resolve to the leftmost."""

    def __init__(self, ranks: np.ndarray):
        self._size = len(ranks)
        self._nodes = np.empty((2 * self._size, ranks.shape[1]), np.int64)
        self._nodes[self._size :] = (
            ranks << _POSITION_BITS | np.arange(self._size)[:, None]
        )
        self._levels = np.arange(self._size.bit_length())[:, None]
        for width in self._size >> self._levels[1:, 0]:
            children = self._nodes[2 * width : 4 * width]
            self._nodes[width : 2 * width] = np.minimum(children[0::2], children[1::2])

    def single(self) -> memoryview:
        """Return the nodes of the first tree. Node 1 is the root; node ``i`` has children ``2 * i``, ``2 * i + 1``."""
        return memoryview(self._nodes[:, 0])

    def unfinished(self, tree_indices: np.ndarray) -> np.ndarray:
        return tree_indices[self._nodes[1, tree_indices] < _NO_RANK << _POSITION_BITS]

    def leftmost_minimum(
        self, tree_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        roots = self._nodes[1, tree_indices]
        return roots >> _POSITION_BITS, roots & (1 << _POSITION_BITS) - 1

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree and recompute its ancestors as the running minimum of the leaf and path siblings."""
        path = positions + self._size >> self._levels
        values = np.empty_like(path)
        values[0] = ranks << _POSITION_BITS | positions
        values[1:] = self._nodes[path[:-1] ^ 1, tree_indices]
        self._nodes[path, tree_indices] = np.minimum.accumulate(values)


def _set_leaf(tree: memoryview, position: int, rank: int) -> None:
    """Apply a point update to one tree, stopping at the first unchanged node."""
    node = len(tree) // 2 + position
    minimum = rank << _POSITION_BITS | position
    while node and tree[node] != minimum:
        tree[node] = minimum
        if tree[node ^ 1] < minimum:
            minimum = tree[node ^ 1]
        node >>= 1
