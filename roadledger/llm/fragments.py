"""Tokenization cache that avoids re-encoding repeated text fragments.

Byte-level tokenizers split text by ``SPLIT_PATTERN`` and encode each match independently. Some positions are match
boundaries regardless of context and can be found in a vectorised pass over megabytes of text. The fragments between
them, mostly single words, repeat so often that nearly all lookups are cache hits.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadledger.llm.arrays import binary_column, counts_to_offsets

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps texts to their concatenated token ids and the offsets delimiting each text.
Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Storage dtype for token ids.
TOKEN_ID = np.dtype("<u4")

# Large batches amortise the cost of rehashing the cache on every call.
ENCODE_BATCH_BYTES = 1 << 22

# Maximum cache size before the least frequently used half is evicted. This only affects performance.
CACHED_BYTES = 20 << 20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_DEFINITE_NON_SPACE = bytes(
    value > 32 and value not in _MULTIBYTE_SPACE_LEAD_BYTES for value in range(256)
)
_ASCII_LETTER = bytes(value < 128 and chr(value).isalpha() for value in range(256))


class FragmentCache:
    """Wraps an encoder that splits by ``SPLIT_PATTERN``, passing it only the fragments that are not cached."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._fragments = self._packed_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts using the cache. The result is identical to the wrapped encoder's."""
        text_offsets = counts_to_offsets([len(text) for text in texts])
        data = b"".join(texts)
        boundaries = _fragment_boundaries(data, text_offsets)
        cache_indices = self._look_up(binary_column(data, boundaries))
        _, offsets, ids = self._packed_ids.take(cache_indices).buffers()
        self._forget_unused()
        id_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID.itemsize
        )
        return np.frombuffer(ids, TOKEN_ID, id_offsets[-1]), id_offsets

    def _look_up(self, fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache index, encoding and inserting any misses.

        Indices are assigned in order of first appearance, so existing entries keep theirs.
        """
        n_cached = len(self._fragments)
        indexed = pa.concat_arrays([self._fragments, fragments]).dictionary_encode()
        cache_indices = indexed.indices.to_numpy()[n_cached:]
        new_ids = pack_token_ids(
            *self._encode(
                indexed.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
            )
        )
        use_counts = np.bincount(cache_indices, minlength=len(indexed.dictionary))
        use_counts[:n_cached] += self._uses
        self._fragments, self._packed_ids = indexed.dictionary, pa.concat_arrays(
            [self._packed_ids, new_ids]
        )
        self._uses = use_counts
        return cache_indices

    def _forget_unused(self) -> None:
        while self._fragments.nbytes + self._packed_ids.nbytes > CACHED_BYTES:
            top_indices = np.argsort(-self._uses)[: len(self._uses) // 2]
            self._fragments, self._packed_ids = self._fragments.take(
                top_indices
            ), self._packed_ids.take(top_indices)
            # Decay the use counts so that the cache adapts when the corpus language changes.
            self._uses = self._uses[top_indices] - self._uses[top_indices] // 4


def make_concatenating_encoder(encode: Encode, token_lengths: np.ndarray) -> Encode:
    """Wrap an encoder that splits by ``SPLIT_PATTERN`` to amortise a high per-text overhead.

    A fragment that is guaranteed to start a new match is concatenated to the previous one before encoding.
    ``token_lengths`` holds the byte length of each token.
    """

    def encode_concatenated(fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not _is_utf8(b" ".join(fragments)):
            return encode(fragments)
        data = b"".join(fragments)
        offsets = counts_to_offsets(list(map(len, fragments)))
        split_points = np.union1d(
            0, offsets[~_spaces_before_words(data)[offsets]]
        ).tolist()
        ids, _ = encode([data[start:stop] for start, stop in pairwise(split_points)])
        return ids, np.searchsorted(counts_to_offsets(token_lengths[ids]), offsets)

    return encode_concatenated


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids into a binary value of little-endian uint32 integers."""
    return binary_column(ids.astype(TOKEN_ID, copy=False), offsets * TOKEN_ID.itemsize)


def _is_utf8(data: bytes) -> bool:
    return data.decode(errors="ignore").encode() == data


def _spaces_before_words(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a byte that cannot start whitespace."""
    mask = np.zeros(len(data) + 1, bool)
    is_non_space = np.frombuffer(data.translate(_DEFINITE_NON_SPACE), bool)
    mask[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & is_non_space[1:]
    return mask


def _fragment_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces before words, text boundaries and ASCII non-letters that follow an ASCII letter."""
    is_boundary = _spaces_before_words(data)
    is_letter = np.frombuffer(data.translate(_ASCII_LETTER), bool)
    is_boundary[1:-1] |= (
        is_letter[:-1] & ~is_letter[1:] & (np.frombuffer(data, np.uint8)[1:] < 128)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
