import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadledger.llm import queries
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.packing import chunk_documents, pack_sequences, training_sequences
from roadledger.llm.vocabularies import Vocabulary, tokenizer_file
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import sorted_tuples, tuples


@pytest.fixture(scope="module")
def pieces_by_hand():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TRAINING_TOKENIZER))

    def chunk_text(text: str | None, capacity: int) -> list[tuple[int, list[int]]]:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        return [
            (start, token_ids[start:end])
            for start, end in zip([0, *end_offsets], end_offsets)
        ]

    return chunk_text


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_valid_packing(layout_df, capacity: int) -> None:
    """Assert that sequences have consecutive IDs, no gaps or overflow, and a count close to best-fit decreasing."""
    rows = sorted_tuples(layout_df.select("sequence_id", "offset", "length"))
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows:
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.01 * best_fit_decreasing([row[2] for row in rows], capacity) + 1
    )


def test_query_matches_reference_chunking_and_packs_efficiently(
    spark, corpus, pieces_by_hand
):
    expected = [
        (
            doc_id,
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, text, *_ in tuples(read_corpus_table(spark, corpus, "documents"))
        for chunk_index, (start, token_ids) in enumerate(pieces_by_hand(text, 2048))
    ]
    layout_df = queries.packed_pieces(spark, corpus)
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(tuples(layout_df.drop("sequence_id", "offset")), key=str) == sorted(
        expected, key=str
    )
    assert_valid_packing(layout_df, 2048)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 500),
        lambda rng: rng.choice([7, 7, rng.randint(1, 200)]),
        lambda rng: 260 if rng.random() < 0.005 else 1,
    ],
    ids=["even", "one common length", "few long and many tiny"],
)
def test_packs_efficiently_across_length_distributions(frame, draw):
    rng = random.Random(0)
    rows = [(i // 2, draw(rng)) for i in range(4000)]
    layout_df = pack_sequences(frame("id long, length int", rows), 500)
    assert sorted_tuples(layout_df.select("id", "length")) == sorted(rows)
    assert_valid_packing(layout_df, 500)


def test_packing_uses_best_fit_and_prefers_longer_chunk_on_conflict(frame):
    chunks_df = with_conflicting_columns(
        frame("n int", [(n,) for n in (80, 70, 60, 29, 28, 20)])
    ).drop("length")
    layout_df = pack_sequences(chunks_df.withColumn("length", chunks_df.n), 100).select(
        "sequence_id", "offset", "length"
    )
    assert sorted_tuples(layout_df) == [
        (0, 0, 80),
        (0, 80, 20),
        (1, 0, 70),
        (1, 70, 29),
        (2, 0, 60),
        (2, 60, 28),
    ]


def test_layout_is_independent_of_partitioning(frame, configure):
    chunks_df = frame("id long, length int", [(i, i * 37 % 61 + 1) for i in range(900)])
    expected = sorted_tuples(pack_sequences(chunks_df, 100))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted_tuples(pack_sequences(chunks_df.repartition(5), 100)) == expected


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(frame, length):
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(frame("length int", [(5,), (length,)]), 100)


def test_sequences_concatenate_chunk_token_ids(spark, documents_of, pieces_by_hand):
    texts = {doc_id: generate_text(doc_id // 2, doc_id) for doc_id in range(30)}
    vocabulary = Vocabulary.read(spark, tokenizer_file(queries.TRAINING_TOKENIZER))
    sequences = tuples(
        training_sequences(
            chunk_documents(documents_of(list(texts.items())), vocabulary, 32), 32
        )
    )
    for _, token_ids, chunks in sequences:
        expected = [
            pieces_by_hand(texts[chunk["doc_id"]], 32)[chunk["piece"]][1]
            for chunk in chunks
        ]
        assert np.frombuffer(token_ids, "<u4").tolist() == sum(expected, [])
    assert sum(len(row[2]) for row in sequences) == sum(
        len(pieces_by_hand(text, 32)) for text in texts.values()
    )
