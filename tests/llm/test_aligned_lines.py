from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.aligned_lines import (
    MIN_BLOCK_CHARS,
    aligned_blocks,
    common_blocks,
    remove_aligned_blocks,
)
from roadledger.llm.corpus import read_corpus_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_tuples, tuples


def text_of(letters: str) -> str:
    """Generate text with one long, deterministic line per letter."""
    return "\n".join(generate_text(ord(letter), 8) for letter in letters)


def brute_force_aligned_lines(rows: list[tuple]) -> list[tuple]:
    def strip_lines(text):
        return [line.strip(" \t\r") for line in text.split("\n")]

    def get_blocking_keys(text):
        non_empty_lines = list(filter(None, strip_lines(text)))
        unique_lines = [
            (line,) for line, count in Counter(non_empty_lines).items() if count == 1
        ]
        return (
            {
                *non_empty_lines,
                *unique_lines,
                *pairwise([None, *non_empty_lines, None]),
                ("whole", tuple(strip_lines(text))),
            }
            if non_empty_lines
            else ()
        )

    documents = [(row[0], row[1] or "") for row in rows]
    first_doc_by_key, results = {}, []
    for doc_id, text in sorted(row for row in documents if row[0] is not None):
        for key in get_blocking_keys(text):
            first_doc_by_key.setdefault(key, (doc_id, text))
    for doc_id, text in documents:
        lines, removed_indices = strip_lines(text), set()
        for earlier_id, earlier_text in {
            first_doc_by_key[key]
            for key in get_blocking_keys(text)
            if doc_id is not None
        }:
            if earlier_id < doc_id:
                for start, _, count in common_blocks(lines, strip_lines(earlier_text)):
                    if sum(map(len, lines[start : start + count])) >= MIN_BLOCK_CHARS:
                        removed_indices.update(range(start, start + count))
        retained_lines = [
            line
            for index, line in enumerate(text.split("\n"))
            if index not in removed_indices
        ]
        results.append(
            (doc_id, "\n".join(retained_lines), len(lines), len(removed_indices))
        )
    return sorted(results, key=str)


def test_query_matches_brute_force(spark, corpus):
    expected = brute_force_aligned_lines(
        tuples(read_corpus_table(spark, corpus, "documents"))
    )
    assert (
        sorted(tuples(queries.without_copied_lines(spark, corpus)), key=str) == expected
    )


def test_unique_lines_anchor_the_alignment():
    assert common_blocks("xab}c}y", "ab}c}z") == [(1, 0, 5)]
    assert common_blocks("cdeab", "abcde") == [(0, 2, 3)]
    assert common_blocks("x}}y", "z}}w") == []
    assert common_blocks("", "a") == []


@given(st.text("abcdefg", max_size=20), st.text("abcdefg", max_size=20))
@settings(deadline=None, database=None)
def test_blocks_are_equal_and_in_order(left, right):
    blocks = common_blocks(left, right)
    assert all(
        count and left[a : a + count] == right[b : b + count] for a, b, count in blocks
    )
    assert all(
        a + count <= next_a and b + count <= next_b
        for (a, b, count), (next_a, next_b, _) in pairwise(blocks)
    )
    assert common_blocks(left, left) == ([(0, 0, len(left))] if left else [])


def test_removes_shared_line_from_all_later_documents(documents_of):
    layouts = {1: "aFbc", 2: "xaFby", 3: "dFe", 4: "gFh", 5: "cz", None: "aFbc"}
    documents_df = documents_of(
        [(n, text_of(layout)) for n, layout in layouts.items()]
    ).select("doc_id", "text")
    result_df = remove_aligned_blocks(with_conflicting_columns(documents_df))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_removed_lines",
    ]
    expected = layouts | {2: "xy", 3: "de", 4: "gh", 5: "z"}
    assert dict(tuples(result_df.select("doc_id", "text"))) == {
        n: text_of(layout) for n, layout in expected.items()
    }


def test_near_duplicate_cluster_yields_one_pair_per_document(documents_of):
    rows = [(n, f"{text_of('ab')}\n  note {n}\n {text_of('c')}\r") for n in range(1500)]
    blocks_df = aligned_blocks(documents_of(rows)).drop("version")
    assert sorted_tuples(blocks_df) == [
        block for n in range(1, 1500) for block in [(n, 0, 2, 0, 0), (n, 3, 1, 0, 3)]
    ]


@pytest.mark.parametrize("holders", [50, 5000])
@pytest.mark.parametrize("block", ["a", "abc"])
def test_keeps_block_only_in_first_document_regardless_of_frequency(
    documents_of, block, holders
):
    unique_lines = {
        n: (generate_text(1000 + n, 40), generate_text(10_000 + n, 40))
        for n in range(holders)
    }
    rows = [
        (n, f"{head}\n{text_of(block)}\n{tail}")
        for n, (head, tail) in unique_lines.items()
    ]
    result_df = remove_aligned_blocks(documents_of(rows)).select("doc_id", "text")
    assert sorted_tuples(result_df) == [
        rows[0],
        *((n, "\n".join(unique_lines[n])) for n in range(1, holders)),
    ]
    blocks_df = aligned_blocks(documents_of(rows)).drop("version")
    assert sorted_tuples(blocks_df) == [
        (n, 1, len(block), 0, 1) for n in range(1, holders)
    ]


@pytest.mark.parametrize(
    ("layouts", "expected"),
    [
        pytest.param(
            ["abcde", "cdeab", "cdeab", "cdeab"],
            ["abcde", "ab", "", ""],
            id="reordered copies",
        ),
        pytest.param(
            ["abcde", "ucdeabv", "wcdeabx"],
            ["abcde", "uabv", "wx"],
            id="two lines in a row",
        ),
        pytest.param(
            ["uavaw", "ax", "ay", "ra", "sa"],
            ["uavaw", "ax", "y", "r", "s"],
            id="repeated at first",
        ),
        pytest.param(
            ["uav", "axay", "azaw", "raqa", "sata"],
            ["uav", "axay", "zw", "raqa", "st"],
            id="edges",
        ),
        pytest.param(
            ["az", "uabbzv", "waabzzx", "abbbz", "abbbz"],
            ["az", "ubbv", "waabzzx", "b", ""],
            id="whole text",
        ),
    ],
)
def test_removes_block_via_closer_match_when_first_occurrence_does_not_align(
    documents_of, layouts, expected
):
    result_df = remove_aligned_blocks(
        documents_of(list(enumerate(map(text_of, layouts))))
    )
    assert sorted_tuples(result_df.select("doc_id", "text")) == list(
        enumerate(map(text_of, expected))
    )
