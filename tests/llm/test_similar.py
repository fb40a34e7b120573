import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.similar import index, tiles
from roadledger.llm.similar.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from roadledger.llm.similar.shingles import Similarity, prefix_length
from roadledger.llm.similar.tiles import Tile
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_tuples, tuples


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    min_jaccard, pairs = Fraction(str(threshold)), []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and min(len(left), len(right)) >= 0.999 * threshold * max(
            len(left), len(right)
        ):
            if (
                jaccard := Fraction(
                    overlap := len(left & right), len(left) + len(right) - overlap
                )
            ) >= min_jaccard:
                pairs.append((i, j, float(jaccard)))
    return pairs


def brute_force_clusters(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    shingle_sets = [shingles(row[1], similarity.width) for row in rows]
    components, degrees = list(range(len(rows))), [0] * len(rows)
    for i, j, _ in brute_force_similar_pairs(shingle_sets, similarity.threshold):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        if components[i] != components[j]:
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    cluster_ids = {}
    for (doc_id, *_), component in zip(rows, components):
        if doc_id is not None:
            cluster_ids[component] = min(doc_id, cluster_ids.get(component, doc_id))
    return sorted(
        (
            (row[0], len(s), cluster_ids.get(c), n)
            for row, s, c, n in zip(rows, shingle_sets, components, degrees)
        ),
        key=str,
    )


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate near-duplicate chains and clusters from small vocabularies, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for i in range(500):
        if texts and rng.random() < 0.8:
            texts.append(
                apply_random_edits(rng.choice(texts), i, rng.choice([0, 1, 1, 2, 4]))
                or "void"
            )
        else:
            texts.append(
                generate_text(
                    i,
                    rng.choice([1, 2, 4, 9, 30, 70, 200]),
                    vocabulary=rng.choice([3, 8, 900]),
                )
            )
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SETS", 16)
    monkeypatch.setattr(index, "LIST_ENTRIES", 8)


def test_query_matches_brute_force(spark, corpus):
    rows = tuples(read_corpus_table(spark, corpus, "documents"))
    actual = tuples(queries.similar_documents(spark, corpus))
    assert sorted(actual, key=str) == brute_force_clusters(rows, Similarity(3, 0.9))


@pytest.mark.parametrize(
    "similarity, count_links",
    [
        (Similarity(3, 0.9), True),
        (Similarity(5, 0.8), False),
        (Similarity(2, 0.5), True),
        (Similarity(3, 0.9), False),
    ],
)
def test_split_posting_lists_and_small_tiles_match_brute_force(
    documents_of, small_parts, similarity, count_links
):
    rows = make_near_duplicate_corpus(similarity.width)
    actual = tuples(similarity_groups(documents_of(rows), similarity, count_links))
    expected = [
        row[: 3 + count_links] for row in brute_force_clusters(rows, similarity)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_similarity_threshold_is_inclusive(documents_of):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11]).upper()),
        (3, " ".join(words[2:])),
        (4, "É é"),
        (5, "é é"),
    ]
    groups_df = similarity_groups(documents_of(rows), Similarity(3, 0.9))
    assert sorted_tuples(groups_df) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
        (4, 1, 4),
        (5, 1, 5),
    ]


def test_returns_all_similar_pairs_between_distinct_shingle_sets(documents_of):
    rows = sorted(make_near_duplicate_corpus(7))
    id_by_shingles = {}
    for doc_id, text in rows:
        id_by_shingles.setdefault(shingles(text, 5), doc_id)
    canonical_ids = list(id_by_shingles.values())
    pairs_df, members_df = similar_pairs(documents_of(rows))
    assert sorted_tuples(members_df) == [
        (doc_id, id_by_shingles[shingles(text, 5)]) for doc_id, text in rows
    ]
    assert sorted_tuples(pairs_df) == [
        (canonical_ids[i], canonical_ids[j], s)
        for i, j, s in brute_force_similar_pairs(list(id_by_shingles), 0.8)
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    documents_of, small_parts, monkeypatch, count_links
):
    pair_counts = []
    original_paired_tiles = tiles.paired_tiles

    def spy_paired_tiles(members, tile_assignments, pairs):
        pair_counts.append(pairs.count())
        return original_paired_tiles(members, tile_assignments, pairs)

    monkeypatch.setattr(tiles, "paired_tiles", spy_paired_tiles)
    rows = [(doc_id, f"{generate_text(0, 150)} copy{doc_id}") for doc_id in range(3200)]
    groups_df = similarity_groups(documents_of(rows), count_links=count_links).drop(
        "doc_id"
    )
    assert set(tuples(groups_df)) == {(147, 0, 3199) if count_links else (147, 0)}
    assert sum(pair_counts) < 5 * len(rows) / tiles.TILE_SETS


def test_combined_bulk_and_pairwise_link_counts_match_brute_force(
    documents_of, small_parts
):
    rows = [
        (doc_id, apply_random_edits(generate_text(0, 130), doc_id, doc_id % 5))
        for doc_id in range(700)
    ]
    actual = tuples(
        similarity_groups(documents_of(rows), Similarity(3, 0.9), count_links=True)
    )
    assert sorted(actual, key=str) == brute_force_clusters(rows, Similarity(3, 0.9))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_deduplication_keeps_one_unmodified_row_per_group(documents_of, rows):
    documents_df = with_conflicting_columns(documents_of(rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert set(actual := sorted_tuples(deduplicated_df)) <= set(tuples(documents_df))
    assert [row[0] for row in actual] == (
        [None, None, -(2**63), 1, 2, 3, 4, 6, 7, 9, 11, 11] if rows else []
    )


SETS = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6)


@given(SETS, SETS)
@settings(deadline=None, database=None)
def test_tile_overlaps_match_set_intersection_sizes(left, right):
    left_tile, right_tile = (
        Tile.of(np.arange(len(s)), np.ones(len(s)), [np.array(sorted(x)) for x in s])
        for s in (left, right)
    )
    assert left_tile.overlaps(right_tile).tolist() == [
        [len(x & y) for y in right] for x in left
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(30, 50), st.integers(0, 12)),
        min_size=1,
        max_size=30,
    )
)
@settings(deadline=None, database=None)
def test_posting_list_probe_matches_full_scan(entries):
    similarity = Similarity(5, 0.8)

    def is_candidate_pair(left, right):
        min_overlap = similarity.needed_overlap(left[1], right[1])
        passes_size_filter = min(left[1], right[1]) >= similarity.smallest_partner(
            max(left[1], right[1])
        )
        return (
            left[0] == right[0]
            and passes_size_filter
            and all(
                pos < prefix_length(size, min_overlap) for _, size, pos in (left, right)
            )
        )

    list_ids, sizes, positions = np.array(entries).T
    actual = index.probe_posting_lists(
        list_ids, sizes, np.arange(len(entries)), positions, similarity
    )
    expected = [
        [i, j]
        for (i, x), (j, y) in combinations(enumerate(entries), 2)
        if is_candidate_pair(x, y)
    ]
    assert sorted(actual[:2].T.tolist()) == expected
