"""Vectorised word splitting and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from roadledger.llm.arrays import (
    binary_column,
    counts_to_offsets,
    expand_counts,
    splitmix64,
)

# Lookup tables marking the byte values that count as word characters. All non-ASCII bytes are included.
NOT_WHITESPACE = bytes(value not in b" \t\n\v\f\r" for value in range(256))
ALPHANUMERIC = bytes(value > 127 or chr(value).isalnum() for value in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words indexed consecutively across a batch of texts. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1] - 1``.

    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: list[bytes], alphabet: bytes = NOT_WHITESPACE, lower: bool = False
    ):
        # Pad with trailing spaces so an 8-byte read from any offset in a word stays in bounds.
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self._inside = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``."""
        return [
            self.data[a:b]
            for a, b in zip(
                self.starts[start:stop].tolist(), self.ends[start:stop].tolist()
            )
        ]

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_column(
            np.frombuffer(self.data, np.uint8)[self._inside],
            counts_to_offsets(self.ends - self.starts),
        )

    def passages(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the word spans with the given start indices and word counts, each joined by single spaces."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        joined = data[keep_mask].tobytes()
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        return [
            joined[a : b - 1]
            for a, b in zip(
                offsets[start_indices].tolist(),
                offsets[start_indices + lengths].tolist(),
            )
        ]

    def without(self, text_index: int, drop_mask: np.ndarray) -> bytes:
        """Return one text with the words flagged in ``drop_mask`` and their trailing whitespace removed."""
        offsets = np.append(
            self.starts[self.bounds[text_index] : self.bounds[text_index + 1]],
            self.text_starts[text_index + 1] - 1,
        )
        transitions = np.flatnonzero(np.diff(drop_mask, prepend=False, append=False))
        boundaries = [self.text_starts[text_index], *offsets[transitions], offsets[-1]]
        return b"".join(
            self.data[start:stop]
            for start, stop in zip(boundaries[0::2], boundaries[1::2])
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        lengths = self.ends - self.starts
        if prefix_length:
            lengths = np.minimum(lengths, prefix_length)
        windows = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        hashes = splitmix64(
            windows[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        if len(long_words := np.flatnonzero(lengths > 8)):
            extra_chunk_counts = (lengths[long_words] - 1) // 8
            parent_indices, chunk_indices = expand_counts(extra_chunk_counts)
            word_indices = long_words[parent_indices]
            offsets = 8 * (chunk_indices + 1)
            chunks = (
                windows[self.starts[word_indices] + offsets]
                & _LOW_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
            )
            chunk_hashes = splitmix64(splitmix64(chunks) + offsets.view(np.uint64))
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
            )
        return splitmix64(hashes)


def casefold_text(text: bytes) -> bytes:
    """Apply Unicode case folding to UTF-8 text."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").casefold().encode()
    )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash of each n-gram, indexed by its first word. N-grams may cross text boundaries."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return splitmix64(hashes).view(np.int64)
