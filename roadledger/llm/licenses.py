"""Detection of licence mentions and notices using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) across templates, along with
their offsets. Looking up a document's words gives a candidate template start for every hit. A candidate is verified
only if the postings of two words agree on that position: the required phrases must match exactly and in order, and
enough of the remaining words must appear nearby. The scan is map-only and needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from roadledger.llm.arrays import isin_sorted, counts_to_offsets, expand_counts
from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.corpus import select_texts
from roadledger.llm.license_notices import TEMPLATES, Template
from roadledger.llm.words import ALPHANUMERIC, Words

INDEXED_WORDS = 5
MIN_MATCHING_WORDS = 2

# Maximum shift in word position from insertions and deletions, and minimum IDF-weighted fraction of words matched.
MAX_DRIFT = 6
MIN_COVERAGE = 0.7


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches`` in text order for every input row, regardless of its id.

    Each match holds the ``template`` index, its ``label``, the zero-based ``word`` position of its first required
    phrase, and its ``coverage`` from 0 to 1. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. Null or empty text has no words and no matches.
    """
    matches_ddl = (
        "array<struct<template: int, label: string, word: long, coverage: double>>"
    )
    df = select_texts(documents).drop("version")
    return map_batches(
        df,
        _scan_texts,
        f"doc_id long, n_words long, matches {matches_ddl}",
        RareWordIndex(templates),
    )


def _scan_texts(batches: Batches, index: "RareWordIndex") -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        words = Words(to_utf8_bytes(batch["text"]), ALPHANUMERIC, lower=True)
        yield batch["doc_id"], words.counts, index.matches(words)


def _split_words(text: str) -> list[bytes]:
    return Words([text.encode()], ALPHANUMERIC, lower=True).column().to_pylist()


@dataclass(frozen=True)
class _Pattern:
    """A parsed template: its words, the index ranges of its required phrases and the allowed positional drift."""

    label: str
    words: list[bytes]
    phrases: list[tuple[int, int]]
    drift: int

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        parts = [_split_words(part) for part in re.split(r"[\[\]]", template.text)]
        if not any(parts) or len(parts) % 2 == 0 or not all(parts[1::2]):
            raise ValueError(
                f"a template needs words, and brackets in pairs around words: {template.text!r}"
            )
        words = sum(parts, [])
        offsets = counts_to_offsets([len(part) for part in parts]).tolist()
        phrases = list(zip(offsets[1:-1:2], offsets[2::2]))
        return cls(
            template.label,
            words,
            phrases or [(0, len(words))],
            MAX_DRIFT if phrases else 0,
        )

    def place_phrases(self, window: list[bytes], start: int) -> int | None:
        """Return the first required phrase's position for a template near ``start``, or None if any is missing."""
        positions, prev_end = [], 0
        for begin, end in self.phrases:
            candidates = range(
                max(start + begin - self.drift, prev_end),
                start + begin + self.drift + 1,
            )
            position = next(
                (
                    i
                    for i in candidates
                    if window[i : i + end - begin] == self.words[begin:end]
                ),
                None,
            )
            if position is None:
                return None
            positions.append(position)
            prev_end = position + end - begin
        return positions[0]

    def coverage(
        self, window: list[bytes], start: int, weights: dict[bytes, float]
    ) -> float:
        matched_weight = sum(
            weights[word]
            for position, word in enumerate(self.words, start)
            if word
            in window[max(position - self.drift, 0) : max(position + self.drift + 1, 0)]
        )
        return matched_weight / sum(weights[word] for word in self.words)


class RareWordIndex:
    """Inverted index from rare-word hashes to (template, offset) postings."""

    def __init__(self, templates: Sequence[Template]):
        self._patterns = [_Pattern.of(template) for template in templates]
        doc_freqs = Counter(
            word for pattern in self._patterns for word in set(pattern.words)
        )
        self._idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freqs.items()
        }
        postings = [
            (word, template_id, offset)
            for template_id, pattern in enumerate(self._patterns)
            for offset, word in sorted(
                enumerate(pattern.words), key=self._rarity, reverse=True
            )[:INDEXED_WORDS]
        ]
        hashes = Words([word for word, _, _ in postings]).hashes()
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._templates, self._offsets = (
            np.array([p[field] for p in postings], np.int64)[order] for field in (1, 2)
        )
        self._drifts = np.array([pattern.drift for pattern in self._patterns], np.int64)
        self._quorums = np.minimum(
            [len(pattern.words) for pattern in self._patterns], MIN_MATCHING_WORDS
        )

    def _rarity(self, posting: tuple[int, bytes]) -> tuple[float, int]:
        """Return an (IDF, length) sort key. Length breaks ties because longer words are rarer in ordinary text."""
        return self._idf[posting[1]], len(posting[1])

    def matches(self, words: Words) -> list[list[tuple[int, str, int, float]]]:
        """Return each text's matches as (template index, label, word position, coverage) tuples."""
        best_scores: list[dict[tuple[int, int], float]] = [{} for _ in words.counts]
        for template_id, text_index, start in self._candidates(words).T.tolist():
            pattern, (text_start, text_end) = (
                self._patterns[template_id],
                words.bounds[text_index : text_index + 2].tolist(),
            )
            low = max(start - pattern.drift, text_start)
            high = min(start + len(pattern.words) + pattern.drift, text_end)
            window = words.between(low, high)
            if (pos := pattern.place_phrases(window, start - low)) is None:
                continue
            key = (low + pos - text_start, template_id)
            coverage = pattern.coverage(window, start - low, self._idf)
            if coverage >= best_scores[text_index].get(key, MIN_COVERAGE):
                best_scores[text_index][key] = coverage
        return [
            [
                (index, self._patterns[index].label, pos, scores[pos, index])
                for pos, index in sorted(scores)
            ]
            for scores in best_scores
        ]

    def _candidates(self, words: Words) -> np.ndarray:
        """Return the template index, text index and start position of each candidate supported by enough postings."""
        hashes = words.hashes()
        hits = np.flatnonzero(isin_sorted(hashes, self._hashes))
        low, high = (
            np.searchsorted(self._hashes, hashes[hits], side)
            for side in ("left", "right")
        )
        hit, offset = expand_counts(high - low)
        template_ids = self._templates[low[hit] + offset]
        starts = hits[hit] - self._offsets[low[hit] + offset]

        votes = (template_ids << 40) + starts
        drift = self._drifts[template_ids]
        sorted_votes = np.sort(votes)
        support = np.searchsorted(
            sorted_votes, votes + drift, "right"
        ) - np.searchsorted(sorted_votes, votes - drift)
        accepted = np.stack([template_ids, words.text_of(hits[hit]), starts])[
            :, support >= self._quorums[template_ids]
        ]
        return np.unique(accepted, axis=1)
