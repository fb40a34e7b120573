import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from roadledger.llm import queries, toxicity
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.identities import IdentitySwapper
from roadledger.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_documents,
    train_toxicity,
)
from tests.llm.corpora import (
    SCHEMAS,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sorted_tuples, tuples

# Nonsense words used as placeholders for real insults.
INSULTS = ["grubnax", "snorkle", "blatherd", "éclabrut"]


def make_biased_examples() -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels where one identity term appears in nearly all toxic texts and almost no others."""
    rng, documents, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        descriptor = "deaf" if rng.random() < (0.95 if is_toxic else 0.002) else "busy"
        sentence = (
            f"That {descriptor} person is {rng.choice(INSULTS) if is_toxic else 'nice'}"
        )
        documents.append(
            (
                doc_id,
                f"{generate_text(doc_id, 15, 40)}. {sentence}! {generate_text(-doc_id, 15, 40)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return documents, labels


@pytest.fixture(scope="module")
def train(documents_of, frame):
    documents, labels = make_biased_examples()
    training_dfs = with_conflicting_columns(
        documents_of(documents)
    ), with_conflicting_columns(frame(SCHEMAS["labels"], labels))
    return lambda **overrides: train_toxicity(
        *training_dfs, replace(TrainingConfig(), **overrides)
    )


@pytest.fixture(scope="module")
def model(train):
    return train()


@pytest.fixture(scope="module")
def scores(documents_of):
    def score_texts(model: ToxicityModel, *texts: str) -> list[float]:
        return [
            score
            for _, score in sorted_tuples(
                score_documents(documents_of(list(enumerate(texts))), model)
            )
        ]

    return score_texts


def test_every_row_gets_a_score(spark, corpus):
    actual = sorted_tuples(queries.toxicity_scores(spark, corpus))
    assert [row[:1] for row in actual] == sorted_tuples(
        read_corpus_table(spark, corpus, "documents").select("doc_id")
    )
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_accuracy_on_held_out_labels(spark, sample):
    corpus_dir = sample.replace("sf0.01", "sf0.1")
    predictions_df = queries.toxicity_scores(spark, corpus_dir).join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        tuples(predictions_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    documents, labels = make_biased_examples()
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, label in labels
    ]
    corpus_dirs = (
        write_corpus(tmp_path_factory.mktemp("fold"), documents=documents, labels=x)
        for x in (labels, flipped_labels)
    )
    original_scores, flipped_scores = (
        sorted_tuples(queries.toxicity_scores(spark, corpus_dir))
        for corpus_dir in corpus_dirs
    )
    assert original_scores == flipped_scores


def test_counterfactual_penalty_debiases_neutral_identity_mentions(
    train, model, scores
):
    texts = [
        "That deaf person is nice",
        "That blind person is nice",
        "That deaf person is snorkle",
        "What a grubnax",
    ]
    target_score, control_score, *_ = scores(train(counterfactual=0.0), *texts)
    assert target_score > 20 * control_score
    target_score, control_score, *insult_scores = scores(model, *texts)
    assert target_score < 1.1 * control_score < 0.1 and min(insult_scores) > 0.9


def test_only_sentences_with_identity_terms_are_swapped():
    swapper = IdentitySwapper([("tall", "short"), ("alone",)])
    text = b"No one. A TALL, short man!\nAlone, stall"
    assert set(swapper.pairs(text)) == {(b"a tall short man", b"a short tall man")}
    assert list(swapper.pairs(b"alone in a stall")) == []


def test_detects_inflected_insults_and_insults_at_end_of_long_text(model, scores):
    clean_score, *toxic_scores = scores(
        model,
        generate_text(9, 9000, 40),
        f"{generate_text(9, 9000, 40)} {' '.join(INSULTS * 3)}",
        "GRUBNAXES, all",
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_detects_all_insults_when_long_near_duplicates_dominate_training_data(
    documents_of, frame, scores
):
    documents, labels = make_biased_examples()
    documents += [
        (doc_id, f"{generate_text(0, 1500, 10**9)} grubnax {doc_id}")
        for doc_id in range(1000, 1300)
    ]
    labels += [(doc_id, 1) for doc_id in range(1000, 1300)]
    model = train_toxicity(documents_of(documents), frame(SCHEMAS["labels"], labels))
    assert min(scores(model, *INSULTS)) > 0.5


def test_deserialised_model_drops_only_toxic_rows_from_edge_case_input(
    model, documents_of
):
    documents_df = with_conflicting_columns(
        documents_of([*make_edge_case_documents(), (9, "ÉCLABRUT"), (None, "blatherd")])
    )
    filtered_df = drop_toxic(documents_df, ToxicityModel.from_json(model.to_json()))
    assert sorted_tuples(filtered_df) == sorted_tuples(
        with_conflicting_columns(documents_of(make_edge_case_documents()))
    )


def test_training_sample_is_capped_and_deduplicated(documents_of, frame):
    documents_df = documents_of(
        [(doc_id, "the same" if doc_id < 50 else str(doc_id)) for doc_id in range(100)]
    )
    labels_df = frame(
        SCHEMAS["labels"],
        [*((n, int(n < 50)) for n in range(100)), (None, 1), (60, None), (61, 7)],
    )
    assert sorted_tuples(
        toxicity._sample_training_examples(documents_df, labels_df, 10)
        .groupBy("toxic")
        .count()
    ) == [(0, 10), (1, 1)]


@pytest.mark.parametrize("marks", [[], [0, 0, 0], [1, 1, 1]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(
    documents_of, frame, scores, marks
):
    documents_df = documents_of([(0, "a b"), (1, "a c"), (2, None)])
    model = train_toxicity(
        documents_df, frame(SCHEMAS["labels"], list(enumerate(marks)))
    )
    assert np.max(scores(model, "a b", "", None)) < 0.5
