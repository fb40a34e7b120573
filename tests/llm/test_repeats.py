import hashlib
import random
from collections import Counter

import pytest

from roadledger.llm import queries, repeats
from roadledger.llm.corpus import ROW_KEY, select_texts_with_rows, read_corpus_table
from roadledger.llm.repeats import remove_repeated_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sorted_tuples, tuples


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, original word count and the words left after removing repeated spans."""
    documents = [(row[0], (row[1] or "").encode().split()) for row in rows]

    def iter_windows(words):
        return (
            (pos, b" ".join(words[pos : pos + window]))
            for pos in range(len(words) - window + 1)
        )

    min_id_by_passage, results = {}, []
    for doc_id, words in sorted(
        (row for row in documents if row[0] is not None), reverse=True
    ):
        min_id_by_passage.update(
            (passage, doc_id) for _, passage in iter_windows(words)
        )
    for doc_id, words in documents:
        starts = (
            []
            if doc_id is None
            else [
                pos
                for pos, passage in iter_windows(words)
                if min_id_by_passage[passage] < doc_id
            ]
        )
        removed_positions = {pos + offset for pos in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(words),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return results


def test_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force_remove_repeats(
            tuples(read_corpus_table(spark, corpus, "documents")), 50
        )
    ]
    assert sorted(tuples(queries.repeated_passages(spark, corpus)), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    "window, bucket_strings", [(1, 3), (2, 1000), (7, 2), (50, 4), (50, 1000)]
)
def test_matches_brute_force_across_window_and_bucket_sizes(
    documents_of, window, bucket_strings
):
    rng = random.Random(window)
    passage = generate_text(0, 120)
    rows = [
        (
            rng.randrange(250),
            f"{generate_text(n, rng.randrange(60), 4)}\n{apply_random_edits(passage, n, n % 4)}\t{generate_text(-n, n % 70)}",
        )
        for n in range(300)
    ]
    result_df = remove_repeated_spans(
        documents_of(rows), window, bucket_strings
    ).select("doc_id", "n_words", "text", "n_removed")
    actual = [
        (doc_id, n_words, text.encode().split(), n_removed)
        for doc_id, n_words, text, n_removed in tuples(result_df)
    ]
    assert sorted(actual) == sorted(
        (*row, row[1] - len(row[2])) for row in brute_force_remove_repeats(rows, window)
    )


def test_preserves_whitespace_and_extra_columns(documents_of):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ty\na  b\nc z\n"),
        (3, "b c z"),
        (4, "a b\n"),
        (None, "a b c"),
        (5, None),
    ]
    result_df = remove_repeated_spans(
        with_conflicting_columns(documents_of(rows).select("doc_id", "text")), window=3
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_words",
        "n_removed",
    ]
    assert [(row[:2], row[-1]) for row in sorted_tuples(result_df)] == [
        ((None, "a b c"), 0),
        ((1, "a b c a b c"), 0),
        ((2, " x\ty\nz\n"), 3),
        ((3, ""), 3),
        ((4, "a b\n"), 0),
        ((5, ""), 0),
    ]


def test_passage_shared_by_all_documents_does_not_skew_buckets(documents_of):
    texts_df = select_texts_with_rows(
        documents_of(
            [
                (n, f"{generate_text(n, 9)} {generate_text(0, 80)}")
                for n in range(1, 2000)
            ]
        )
    )
    batches = (
        texts_df.join(repeats._shared_minimisers(texts_df, 50, 100), ROW_KEY)
        .toArrow()
        .to_batches()
    )
    bucket_sizes = Counter(
        bucket
        for columns in repeats._pack_super_kmers(batches, 50)
        for bucket in columns[0]
    )
    assert max(bucket_sizes.values()) < 160


def test_corpus_is_shuffled_once(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(queries.repeated_passages(spark, sample))
    assert plan.count("documents.parquet") == 1 and "ReusedExchange" in plan
