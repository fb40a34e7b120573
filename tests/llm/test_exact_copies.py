from collections import Counter

import pytest
from pyspark.sql.functions import lit

from roadledger.llm import exact_copies, queries
from roadledger.llm.corpus import select_texts
from roadledger.llm.exact_copies import (
    find_duplicate_groups,
    drop_exact_duplicates,
    folded,
    unchanged,
)
from tests.llm.corpora import (
    assert_matches_statement,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sorted_tuples, tuples

SKEWED_DOCUMENTS = [
    (doc_id, "the same text" if doc_id % 3 == 0 else generate_text(doc_id // 2, 5))
    for doc_id in range(3000)
]


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_statement(
        queries.exact_duplicates(spark, corpus), corpus, "exact_duplicates"
    )


def test_keeps_smallest_id_after_normalisation(documents_of):
    documents_df = documents_of(
        [(3, "Good  day"), (2, " good\nDAY"), (1, "goodday"), (5, None), (4, "  ")]
    )
    assert sorted_tuples(
        find_duplicate_groups(documents_df, normalise=folded).drop("text_sha256")
    ) == [
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]


def test_skewed_text_spans_range_partitions_but_forms_one_group(documents_of):
    documents_df = documents_of(SKEWED_DOCUMENTS)
    partition_sizes = Counter(
        tuples(
            exact_copies._sorted_runs(
                select_texts(documents_df), "largest", unchanged
            ).select("range")
        )
    )
    assert max(partition_sizes.values()) < len(SKEWED_DOCUMENTS) / 5
    skewed_group_df = (
        find_duplicate_groups(documents_df, "largest")
        .where("doc_id % 3 = 0")
        .select("keep_id", "group_size", "kept")
    )
    assert Counter(tuples(skewed_group_df)) == {
        (2997, 1000, False): 999,
        (2997, 1000, True): 1,
    }


def test_distinct_texts_with_shared_prefix_and_hash_collision_are_not_merged(
    documents_of, monkeypatch
):
    monkeypatch.setattr(exact_copies, "_hash_bytes", lambda value: lit(bytes(8)))
    documents_df = documents_of(
        [
            (doc_id, "a long common beginning " + str(doc_id % 7))
            for doc_id in range(700)
        ]
    )
    assert sorted_tuples(
        find_duplicate_groups(documents_df).select("doc_id", "keep_id")
    ) == [(n, n % 7) for n in range(700)]


@pytest.mark.parametrize(
    "rows",
    [SKEWED_DOCUMENTS, make_edge_case_documents(), []],
    ids=["crowded", "odd", "empty"],
)
def test_deduplication_returns_kept_rows_with_all_columns(documents_of, rows):
    documents_df = with_conflicting_columns(documents_of(rows))
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert set(tuples(deduplicated_df)) <= set(tuples(documents_df))
    assert sorted_tuples(deduplicated_df.select("doc_id")) == sorted_tuples(
        find_duplicate_groups(documents_df).where("kept").select("doc_id")
    )


def test_plan_has_no_python_udfs(documents_of):
    plan = get_executed_plan(drop_exact_duplicates(documents_of(SKEWED_DOCUMENTS)))
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def test_rejects_unknown_keep_strategy(documents_of):
    with pytest.raises(ValueError, match="keep"):
        find_duplicate_groups(documents_of([]), "newest")
