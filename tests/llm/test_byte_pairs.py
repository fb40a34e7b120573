import hashlib
import sys
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from roadledger.llm import queries
from roadledger.llm.byte_pairs import (
    BytePairEncoder,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.fragments import SPLIT_PATTERN, FragmentCache
from roadledger.llm.vocabularies import Vocabulary, json_encoder, tokenizer_file
from tests.llm.corpora import with_conflicting_columns
from tests.support import sorted_tuples, tuples

TEXT_FRAGMENTS = [
    *"ab'sZ19.é世🙂 \n\t\x00\x1c\x85\xa0  　’",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(tokenizer_file(queries.MULTILINGUAL_RANKS)).read_bytes())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def merger(ranks):
    return BytePairEncoder(ranks)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(spark, tokenizer_file(queries.MULTILINGUAL_RANKS))


def encode_to_token_ids(encode, texts):
    token_ids, offsets = encode([text.encode() for text in texts])
    return [token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def test_query_matches_tiktoken_and_round_trips_text(spark, corpus, library):
    def build_expected_row(doc_id, text):
        token_ids = np.array(library.encode_ordinary(text or ""), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    rows = tuples(
        read_corpus_table(spark, corpus, "documents").select("doc_id", "text")
    )
    actual = tuples(queries.bpe_round_trip(spark, corpus))
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )


@given(texts=TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_matches_tiktoken_with_and_without_fragment_cache(
    merger, library, texts
):
    expected = [library.encode_ordinary(text) for text in texts]
    assert encode_to_token_ids(merger.encode, texts) == expected
    assert encode_to_token_ids(FragmentCache(merger.encode).encode, texts) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_encoder_matches_huggingface_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    encode = json_encoder(Path(tokenizer_file(name)).read_bytes())

    @given(TEXTS)
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        assert encode_to_token_ids(encode, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize(
    "piece",
    [
        "a" * 255,
        "a" * 256,
        "a" * 4097,
        "ab" * 2048,
        "é世" * 1000,
        "=" * 1023,
        " " * 513,
    ],
)
def test_long_pieces_with_tied_merge_ranks_match_tiktoken(merger, library, piece):
    assert (
        encode_to_token_ids(merger.encode, [piece, piece])
        == [library.encode_ordinary(piece)] * 2
    )


def test_pretokenization_matches_tiktoken_for_all_letters_digits_and_whitespace(
    merger, library
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # After a character outside these classes, the apostrophe is grouped with it instead of starting a contraction.
    texts = [f"{character}'s" for character in characters]
    mismatches = [
        text
        for text, ids in zip(texts, encode_to_token_ids(merger.encode, texts))
        if ids != library.encode_ordinary(text)
    ]
    assert not mismatches


def test_leftmost_pair_merges_first_on_rank_tie():
    encoder = BytePairEncoder(
        {bytes([value]): value for value in range(256)} | {b"aa": 256, b"aab": 257}
    )
    assert encode_to_token_ids(encoder.encode, ["aaab", "aaaab"]) == [
        [256, ord("a"), ord("b")],
        [256, 257],
    ]


def test_cache_overflow_does_not_change_encoding(merger, library, monkeypatch):
    monkeypatch.setattr("roadledger.llm.fragments.CACHED_BYTES", 80)
    cache = FragmentCache(merger.encode)
    for text in ["one two three", "three four five one", "two two six", "one"]:
        assert encode_to_token_ids(cache.encode, [text]) == [
            library.encode_ordinary(text)
        ]


def test_extra_columns_are_ignored(documents_of, vocabulary):
    encoded_df = encode_documents(
        with_conflicting_columns(documents_of([(1, "día"), (2, None)])), vocabulary
    )
    decoded_df = decode_documents(with_conflicting_columns(encoded_df), vocabulary)
    assert sorted_tuples(decoded_df.drop("ids")) == [(1, "día".encode()), (2, b"")]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(frame, vocabulary):
    assert tuples(
        decode_documents(frame("doc_id long, ids binary", [(1, None)]), vocabulary)
    ) == [(1, None, b"")]
    with pytest.raises(PythonException, match="some ids are not in"):
        decode_documents(
            frame("doc_id long, ids binary", [(1, b"\xff" * 4)]), vocabulary
        ).collect()
