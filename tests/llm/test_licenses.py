import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.license_notices import BASE_PHRASES, NOTICES, TEMPLATES, Template
from roadledger.llm.licenses import RareWordIndex, scan_licenses
from roadledger.llm.words import ALPHANUMERIC, Words
from tests.llm.corpora import (
    assert_matches_statement,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sorted_tuples

INDEX = RareWordIndex(TEMPLATES)


def matches(*texts: str) -> list[list[tuple]]:
    return INDEX.matches(
        Words([text.encode() for text in texts], ALPHANUMERIC, lower=True)
    )


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_statement(
        queries.license_findings(spark, corpus), corpus, "license_findings"
    )


def test_findings_match_hand_computed_values(spark, tmp_path):
    rows = [
        (1, "MIT-license; the GNU Lesser General\nPublic LICENSE, mit_license"),
        (2, "ends with mit"),
        (3, "license first, émit license, submit license, apache 2 license"),
        (4, f"{generate_text(0, 50_000)} Licensed under CC BY-NC 4.0."),
    ]
    assert sorted_tuples(
        queries.license_findings(spark, write_corpus(tmp_path, documents=rows))
    ) == [
        (1, 10, 3, 0, 8, "gpl,mit", "gpl,lgpl,mit", 1.0),
        (2, 3, 0, None, None, "", "", 0.0),
        (3, 9, 0, None, None, "", "", 0.0),
        (4, 50_007, 0, None, None, "", "cc-by-nc", 1.0),
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from("mit apache general public license x".split()), max_size=12
        ),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_finds_every_base_phrase_occurrence_within_document_boundaries(texts):
    phrases = [template.text.lower().split() for template in BASE_PHRASES]
    expected = [
        [
            (template_id, pos)
            for pos in range(len(words))
            for template_id, p in enumerate(phrases)
            if words[pos : pos + len(p)] == p
        ]
        for words in texts
    ]
    assert [
        [(m[0], m[2]) for m in doc_matches]
        for doc_matches in matches(*map(" ".join, texts))
    ] == expected


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_each_template_matches_its_own_text_with_full_coverage(number):
    (doc_matches,) = matches(
        f"{generate_text(1, 30)} {TEMPLATES[number].text} {generate_text(2, 30)}"
    )
    assert [
        coverage for template_id, _, _, coverage in doc_matches if template_id == number
    ] == [1.0]


def test_notice_matching_tolerates_edits_but_requires_mandatory_phrases():
    notice = NOTICES[0].text
    reworded = notice.replace("any person", "anybody at all who is").replace(
        "documentation files", "docs"
    )
    (match,), missing_phrase_matches, low_coverage_matches = matches(
        reworded,
        notice.replace("free of charge", "for a fee"),
        f"Permission is hereby granted free of charge {generate_text(3, 20)} without restriction",
    )
    assert match[1] == "mit" and 0.7 < match[3] < 1
    assert missing_phrase_matches == low_coverage_matches == []


def test_scan_accepts_custom_templates_and_ignores_extra_columns(documents_of):
    documents_df = with_conflicting_columns(
        documents_of([(1, "under the Unlicense!"), (None, None)])
    )
    findings_df = scan_licenses(documents_df, [Template("free", "unlicense")])
    expected_match = {"template": 0, "label": "free", "word": 2, "coverage": 1.0}
    assert sorted_tuples(findings_df) == [(None, 0, []), (1, 3, [expected_match])]


@pytest.mark.parametrize("text", ["", "an [open bracket", "empty [] brackets"])
def test_rejects_malformed_templates(text):
    with pytest.raises(ValueError, match="template"):
        RareWordIndex([Template("broken", text)])
