import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm.batches import split_batches_by_bytes, rebatch_by_key
from roadledger.llm.words import ALPHANUMERIC, Words

TEXTS = st.lists(
    st.text("aAbÉ1_.\x00 \n\x0b\x1c\xa0", max_size=40).map(str.encode), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@given(TEXTS)
@HYPOTHESIS_SETTINGS
def test_batch_tokenization_matches_per_text_split(texts):
    words = Words(texts)
    expected = [text.split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.column().to_pylist() == sum(expected, [])
    has_words = words.counts > 0
    assert words.passages(words.bounds[:-1][has_words], words.counts[has_words]) == [
        b" ".join(tokens) for tokens in expected if tokens
    ]
    expected_alphanumeric = [
        word
        for text in texts
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.lower())
    ]
    assert (
        Words(texts, ALPHANUMERIC, lower=True).column().to_pylist()
        == expected_alphanumeric
    )


@given(TEXTS)
@HYPOTHESIS_SETTINGS
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(
        [
            *texts,
            b"12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh 12345678\0 12345678\0\0",
        ]
    )
    pairs = set(zip(words.column().to_pylist(), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 12), st.integers(1, 12))
@HYPOTHESIS_SETTINGS
def test_rebatching_never_splits_a_key_across_batches(
    keys, input_batch_size, target_batch_size
):
    table = pa.table({"key": np.array(sorted(keys), np.int64)})
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            table.to_batches(input_batch_size), "key", target_batch_size
        )
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert all(
        previous[-1] < current[0]
        for previous, current in zip(key_batches, key_batches[1:])
    )


def test_splits_batches_near_target_byte_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 30, "cc", "dd"]})
    assert [
        part["text"].to_pylist() for part in split_batches_by_bytes([batch], 10)
    ] == [["aaaa", None, "b" * 30], ["cc"], ["dd"]]
