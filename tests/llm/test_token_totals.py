import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from roadledger.llm import queries
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.token_totals import TokenLedger
from roadledger.llm.vocabularies import tokenizer_file
from roadledger.sources.store import Batch
from tests.llm.corpora import with_conflicting_columns
from tests.support import sorted_tuples, tuples


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture(scope="module")
def counts(frame):
    schema = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
    return lambda *rows: with_conflicting_columns(frame(schema, rows))


@pytest.fixture(scope="module")
def ids(frame):
    return lambda *doc_ids: frame("doc_id long", [(doc_id,) for doc_id in doc_ids])


def compute_expected_totals(rows) -> set[tuple]:
    counts_by_key = defaultdict(list)
    for *group_key, tokens in rows:
        counts_by_key[tuple(group_key)].append(tokens or 0)
    return {
        (*group_key, len(tokens), sum(tokens))
        for group_key, tokens in counts_by_key.items()
    }


def test_query_matches_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TRAINING_TOKENIZER))
    rows = tuples(
        read_corpus_table(spark, corpus, "documents").select("source", "lang", "text")
    )
    expected = compute_expected_totals(
        (source, lang, len(tokenizer.encode(text or "").ids))
        for source, lang, text in rows
    )
    assert (
        set(tuples(queries.token_totals(spark, corpus).drop("tokenizer_version")))
        == expected
    )


def test_totals_reflect_upserts_and_deletes(ledger, counts, ids):
    assert ledger.totals().count() == 0
    ledger.apply(
        "a",
        counts(
            (1, "web", "en", "v1", 10),
            (2, "web", "en", "v1", 5),
            (2, "web", "en", "v2", 4),
        ),
    )
    ledger.apply("b", counts((1, "books", "en", "v1", 12), (3, "books", None, "v1", 7)))
    assert sorted_tuples(ledger.totals()) == [
        ("books", None, "v1", 1, 7),
        ("books", "en", "v1", 1, 12),
        ("web", "en", "v1", 1, 5),
        ("web", "en", "v2", 1, 4),
    ]
    ledger.apply("c", deleted=ids(2, 2, 99))
    assert sorted_tuples(ledger.rollup().filter("level != 'source and lang'")) == [
        (None, None, "v1", "all", 2, 19),
        (None, None, "v1", "lang", 1, 7),
        (None, "en", "v1", "lang", 1, 12),
        ("books", None, "v1", "source", 2, 19),
    ]


def test_batches_are_atomic_and_idempotent(ledger, counts, ids, monkeypatch):
    def fail_commit(batch):
        raise ConnectionError("stopped on purpose")

    assert ledger.apply("a", counts((1, "web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Batch, "commit", fail_commit)
        ledger.apply("b", counts((1, "web", "en", "v1", 20)))
    assert tuples(ledger.totals()) == [("web", "en", "v1", 1, 10)]
    assert ledger.apply("b", counts((1, "web", "en", "v1", 20)))
    assert not ledger.apply("a", counts((1, "web", "en", "v1", 10)), ids(1))
    assert tuples(ledger.totals()) == [("web", "en", "v1", 1, 20)]


def test_incremental_totals_match_full_recompute(ledger, counts, ids):
    rng, current_rows = random.Random(3), []
    column_values = (
        [*range(12), None],
        ["web", "web", None],
        ["en", "de"],
        ["v1", "v2"],
        [*range(50), None],
    )
    for batch_id in range(5):
        rows = [tuple(map(rng.choice, column_values)) for _ in range(rng.randrange(15))]
        deleted_ids = rng.sample(column_values[0], 3)
        ledger.apply(str(batch_id), counts(*rows), ids(*deleted_ids))
        upserted_keys = {(row[0], row[3]) for row in rows}
        current_rows = [
            row
            for row in current_rows
            if row[0] not in deleted_ids and (row[0], row[3]) not in upserted_keys
        ] + rows
        if batch_id == 2:
            ledger.compact()
        assert set(tuples(ledger.totals())) == compute_expected_totals(
            row[1:] for row in current_rows
        )
