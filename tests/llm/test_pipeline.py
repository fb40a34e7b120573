import pytest

import corpus_pipeline
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.working import stored
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sorted_tuples, tuples


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write clean documents (0-59), toxic ones containing a placeholder insult (60-79), and one case per later stage."""
    texts = {
        doc_id: generate_text(doc_id, 200) + " grubnax" * 3 * (doc_id >= 60)
        for doc_id in range(80)
    }
    passage = " ".join(texts[2].split()[20:90])
    texts |= {
        100: texts[0],
        101: apply_random_edits(texts[1], 0, 1),
        102: f"{generate_text(102, 100)}\n{passage} {generate_text(-202, 100)}",
        103: passage,
        104: " ".join(texts[60].split()[:100]),
    }
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(10, 75)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=documents, labels=labels
    )


def test_each_stage_changes_only_its_target_documents(spark, planted):
    documents_df, changed_ids = read_corpus_table(spark, planted, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, stored(
            stage(spark, documents_df, planted), name
        )
        assert documents_df.dtypes == input_df.dtypes
        changed_ids[name] = sorted(
            row[0] for row in set(tuples(input_df)) - set(tuples(documents_df))
        )
    assert changed_ids == {
        "toxicity": list(range(60, 80)),
        "exact_dedup": [100],
        "near_dedup": [101],
        "substring_dedup": [102, 103],
    }
    expected_text = f"{generate_text(102, 100)}\n{generate_text(-202, 100)}"
    assert tuples(documents_df.filter("doc_id IN (102, 103)")) == [
        (102, expected_text, "en", "web", len(expected_text))
    ]


def test_run_packs_documents_retained_by_all_stages(spark, planted):
    packed_df = corpus_pipeline.run(spark, planted)
    assert sorted_tuples(packed_df.select("doc_id")) == [
        (doc_id,) for doc_id in (*range(60), 102, 104)
    ]


def test_failed_job_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corpus_pipeline, "drop_near_duplicates", simulate_failure)
        corpus_pipeline.write_training_dataset(spark, planted, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "drop_toxic", simulate_failure)
    sequences_df = corpus_pipeline.write_training_dataset(spark, planted, str(tmp_path))
    assert sorted_tuples(sequences_df.selectExpr("explode(pieces.doc_id)")) == [
        (n,) for n in (*range(60), 102, 104)
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_inputs(
    spark, planted, documents_of, name, rows
):
    documents_df = with_conflicting_columns(documents_of(rows)).selectExpr(
        "*", "array(1) AS n_words", "map(1, 2) AS rest"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, planted)
    assert result_df.filter("doc_id IN (1, 6, 7)").select(
        "doc_id"
    ).distinct().count() == (3 if rows else 0)
    if name != "packing":
        assert result_df.dtypes == documents_df.dtypes
        assert sorted_tuples(result_df.filter("doc_id IN (1, 6)")) == sorted_tuples(
            documents_df.filter("doc_id IN (1, 6)")
        )
