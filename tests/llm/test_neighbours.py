import math

import numpy as np
import pytest

from roadledger.llm import queries
from roadledger.llm.corpus import read_corpus_table
from roadledger.llm.neighbours import lists
from roadledger.llm.neighbours.centroids import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from roadledger.llm.neighbours.lists import (
    IndexSettings,
    PostingIndex,
    nearest_neighbours,
)
from tests.llm.corpora import SCHEMAS, with_conflicting_columns, write_corpus
from tests.support import sorted_tuples, tuples


@pytest.fixture(scope="module")
def embeddings_of(frame):
    return lambda vectors: frame(
        SCHEMAS["embeddings"], list(enumerate(vectors.tolist()))
    ).repartition(3)


def clustered(count: int, dimension: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 4 * rng.normal(size=(40, dimension))
    return (
        centres[rng.integers(40, size=count)] + rng.normal(size=(count, dimension))
    ).astype(np.float32)


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id].astype(float)) ** 2).sum(axis=1)
        )
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:k]
        neighbours += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest_ids, 1)
        ]
    return neighbours


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(q, n, score) for q, _, n, score in actual}
        & {(q, n, score) for q, _, n, score in expected}
    ) / len(expected)


def test_query_meets_recall_target_with_exact_scores(spark, sample):
    vectors = np.array(
        [
            row[1]
            for row in sorted_tuples(read_corpus_table(spark, sample, "embeddings"))
        ]
    )
    neighbours_df = queries.nearest_embeddings(spark, sample)
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(
            sorted_tuples(neighbours_df),
            brute_force_neighbours(vectors, range(0, len(vectors), 100)),
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", ["clustered", "structureless"])
def test_tuned_ratio_generalises_to_unsampled_queries(embeddings_of, shape):
    vectors = (
        clustered(6000)
        if shape == "clustered"
        else np.random.default_rng(1).normal(size=(6000, 48)).astype("f4")
    )
    embeddings_df = embeddings_of(vectors)
    index = PostingIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    neighbours_df = index.search(
        queries_df, index.ratio_for(queries_df, 0.95, sampled_queries=100)
    )
    recall = compute_recall(
        sorted_tuples(neighbours_df),
        brute_force_neighbours(vectors, range(0, 6000, 10)),
    )
    assert recall >= 0.92 and math.isclose(
        index.recall(queries_df, neighbours_df), recall, abs_tol=0.03
    )
    assert index.owned.sum() == 6000 and 6000 < index.posted.sum() <= 3 * 6000


def test_blocked_search_matches_brute_force_on_heavily_duplicated_vector(
    embeddings_of, monkeypatch
):
    monkeypatch.setattr(lists, "BLOCK_ROWS", 128)
    monkeypatch.setattr(lists, "BLOCK_QUERIES", 16)
    vectors = clustered(900)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings_of(vectors)
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 9 = 0"),
        settings=IndexSettings(list_size=20),
    )
    assert sorted_tuples(neighbours_df) == brute_force_neighbours(
        vectors, range(0, 900, 9)
    )


def test_finds_dense_cluster_when_sparse_clusters_have_closer_centroids(embeddings_of):
    vectors = np.random.default_rng(3).normal(size=(3000, 64))
    vectors[2000:] = 8 * np.eye(64)[0] + 0.01 * vectors[2000:]
    vectors[:20, 0] = 4.5
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    embeddings_df = embeddings_of(vectors)
    neighbours_df = PostingIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id < 20"), ratio=1.0
    )
    cluster_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, range(20))
        if vec_id >= 2000
    }
    assert len(cluster_pairs) > 100 and cluster_pairs <= set(
        tuples(neighbours_df.select("query_id", "vec_id"))
    )


def test_probes_enough_posting_lists_to_return_k_neighbours(embeddings_of):
    embeddings_df = embeddings_of(clustered(60))
    neighbours_df = PostingIndex.build(
        embeddings_df, IndexSettings(list_size=2)
    ).search(embeddings_df, ratio=1.0, k=25)
    assert set(tuples(neighbours_df.groupBy("query_id").count().select("count"))) == {
        (25,)
    }


def test_skips_invalid_vectors_and_deduplicates_by_id(frame):
    rows = [
        (0, [1, 0]),
        (1, [1, 3]),
        (1, [1, 1]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [-3e38, 0]),
        (None, [1, 0]),
    ]
    rows += [
        (100, None),
        (200, [0, 0]),
        (300, [1, None]),
        (4, [math.nan, 1]),
        (5, [-math.inf, 1]),
        (6, [1]),
        (7, []),
    ]
    embeddings_df = with_conflicting_columns(frame(SCHEMAS["embeddings"], rows))
    actual = sorted_tuples(
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id % 100 = 0"))
    )
    assert actual == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, float(np.float32(3e38))),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        queries.nearest_embeddings(
            spark, write_corpus(tmp_path, embeddings=rows)
        ).count()
        == 0
    )


def test_posting_lists_are_balanced_on_skewed_data():
    points = clustered(8000).astype(float)
    points[:4000] *= 0.01
    points = np.random.default_rng(2).permutation(points)
    list_sizes = np.bincount(
        squared_distances(points, balanced_centroids(points, 100)).argmin(axis=1)
    )
    assert list_sizes.max() < 3 * 80


def test_graph_search_finds_nearest_centroid():
    centroids = balanced_centroids(clustered(9000).astype(float), 1500)
    points = clustered(300).astype(float)
    centroid_ids, distances = CentroidGraph.over(centroids).nearest(points, 12)
    assert (
        centroid_ids[:, 0] == squared_distances(points, centroids).argmin(axis=1)
    ).mean() > 0.97
    assert (np.diff(distances, axis=1) >= 0).all()
