"""Build and search an inverted file (IVF) vector index, and measure its recall against brute force.

Input tables have an integer ``vec_id`` and an ``embedding``. A row is ignored if its id is null, or its vector is null,
all zero, contains a null or non-finite value, or does not have the most common dimension. Rows that share an id count
as one item, scored by its nearest vector. The metric is Euclidean distance in double precision.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from roadledger.llm.arrays import counts_to_offsets, list_column
from roadledger.llm.batches import Batches, Columns, map_batches
from roadledger.llm.neighbours.centroids import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from roadledger.llm.working import stored
from roadledger.sources.tables import create_small_dataframe

# Number of vectors and queries a task compares per block. Adjacent lists are grouped up to this size, and larger
# ones are split. These values do not affect results.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 512

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. Centroids are fitted on a sample and broadcast; all vectors are indexed."""

    list_size: int = 128
    # Maximum scalar values in the sample; centroids are capped at an eighth of this. Beyond that, list sizes grow.
    sampled_values: int = 1 << 24
    sampled_per_list: int = 64
    replicas: int = 3
    replica_ratio: float = 1.1
    beam_width: int = 12


@dataclass(frozen=True)
class PostingIndex:
    """An IVF index holding each vector with its posting ``lists``, the centroid graph and per-list vector counts."""

    postings: DataFrame
    graph: Broadcast
    settings: IndexSettings
    posted: np.ndarray
    # Item count per list. Each item is attributed to exactly one list, so sums across lists never double-count.
    owned: np.ndarray
    # Per list, the mean squared distance of its vectors from their nearest centroid.
    spreads: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PostingIndex":
        vectors = filter_valid_vectors(embeddings)
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, count = dimension_counts.orderBy(
            desc("count"), "dimension"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("embedding") == dimension)
        graph = CentroidGraph.over(_fit_centroids(vectors, dimension, count, settings))
        broadcast_graph = embeddings.sparkSession.sparkContext.broadcast(graph)

        closure_args = (settings.beam_width, settings.replicas, settings.replica_ratio)
        postings = stored(
            _with_posting_lists(
                vectors, broadcast_graph, CentroidGraph.closure, *closure_args
            ),
            "postings",
        )
        primary_lists = postings.groupBy("vec_id").agg(
            F.min(col("lists")[0]).alias("list")
        )
        entries = postings.select(explode("lists").alias("list"), "spread")
        list_sizes, primary_counts, spreads = (
            np.zeros(len(graph.centroids), dtype)
            for dtype in (np.int64, np.int64, np.float64)
        )
        for list_id, size, spread in (
            entries.groupBy("list").agg(F.count("*"), avg("spread")).collect()
        ):
            list_sizes[list_id], spreads[list_id] = size, spread
        for list_id, size in primary_lists.groupBy("list").count().collect():
            primary_counts[list_id] = size
        return cls(
            postings.drop("spread"),
            broadcast_graph,
            settings,
            list_sizes,
            primary_counts,
            spreads,
        )

    def search(self, queries: DataFrame, ratio: float, k: int = 10) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score`` for the top ``k`` non-self matches.

        Each query probes lists whose centroid is within ``ratio`` times the nearest centroid's distance, lists whose
        vectors are on average closer than the nearest list's, and always enough lists to return ``k`` items if that
        many exist. Ties are broken by ascending id.
        """
        select_args = (self.settings.beam_width, ratio, self.owned, self.spreads, k + 1)
        probes = _with_posting_lists(
            self._comparable(queries), self.graph, CentroidGraph.select, *select_args
        )
        probes = stored(probes.drop("spread"), "probes")
        group_size = max(int(BLOCK_ROWS / max(self.posted.mean(), 1)), 1)
        n_shards = -(
            -np.add.reduceat(self.posted, range(0, len(self.posted), group_size))
            // BLOCK_ROWS
        )
        query_rows = _explode_by_list_group(probes, group_size)
        posting_rows = _explode_by_list_group(self.postings, group_size)
        grid = (
            query_rows.groupBy("shelf")
            .agg(ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
            .join(
                create_small_dataframe(
                    queries.sparkSession,
                    enumerate(n_shards.tolist()),
                    "shelf long, shards long",
                ),
                "shelf",
            )
            .filter("shards > 0")
        )

        def search_block(query_block: pa.Table, posting_shard: pa.Table) -> pa.Table:
            return _nearest_in_block(query_block, posting_shard, k)

        cells = _group_by_grid_cell(query_rows, grid, "block", "shard").cogroup(
            _group_by_grid_cell(posting_rows, grid, "shard", "block")
        )
        return _select_top_k(cells.applyInArrow(search_block, _NEIGHBOUR_SCHEMA), k)

    def exact_sample(
        self, queries: DataFrame, k: int = 10, sampled_queries: int = 200
    ) -> DataFrame:
        """Compute ground-truth ``search`` results for a sample of the queries by brute force."""
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            self._sample(queries, sampled_queries).toArrow()
        )
        return _select_top_k(
            map_batches(
                self.postings.drop("lists"),
                _scan_all,
                _NEIGHBOUR_SCHEMA,
                broadcast_queries,
                k,
            ),
            k,
        )

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int = 10,
        sampled_queries: int = 200,
    ) -> float:
        """Return recall@k of ``results`` on sampled queries, or 1 if they have no true neighbours."""
        hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
        truth_with_hits = self.exact_sample(queries, k, sampled_queries).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return truth_with_hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[
            0
        ]

    def ratio_for(
        self,
        queries: DataFrame,
        target_recall: float,
        k: int = 10,
        sampled_queries: int = 200,
    ) -> float:
        """Return the smallest pruning ratio that reaches ``target_recall`` on sampled queries."""
        ground_truth = self.exact_sample(queries, k, sampled_queries)
        sample = (
            self._sample(queries, sampled_queries)
            .dropDuplicates(["vec_id"])
            .toDF("query_id", "embedding")
        )
        # Safe to broadcast: at most k rows per sampled query.
        true_postings = self.postings.drop("embedding").join(
            broadcast(ground_truth), "vec_id"
        )
        neighbour_lists = (
            true_postings.groupBy("query_id", "vec_id")
            .agg(F.min("lists").alias("lists"))
            .join(sample, "query_id")
        )
        centroids, ratios = self.graph.value.centroids, []
        for row in (
            neighbour_lists.groupBy("query_id", "embedding")
            .agg(collect_list("lists").alias("holders"))
            .collect()
        ):
            distances = np.linalg.norm(centroids - row.embedding, axis=1)
            if distances.min() > 0:
                mean_sq_distances = distances**2 + self.spreads
                min_ratios = np.where(
                    mean_sq_distances < mean_sq_distances[distances.argmin()],
                    1.0,
                    distances / distances.min(),
                )
                ratios += [min_ratios[list_ids].min() for list_ids in row.holders]
        # Add a small margin for floating-point error in the distances.
        return float(np.quantile(ratios or [1.0], target_recall, method="higher")) * (
            1 + 1e-9
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries).filter(
            F.size("embedding") == self.graph.value.centroids.shape[1]
        )

    def _sample(self, queries: DataFrame, size: int) -> DataFrame:
        return (
            self._comparable(queries)
            .orderBy(xxhash64("vec_id"), "embedding")
            .limit(size)
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index ``embeddings``, tune the pruning ratio against brute force to reach ``target_recall``, and search."""
    index = PostingIndex.build(embeddings, settings)
    return index.search(queries, index.ratio_for(queries, target_recall, k), k)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _embedding_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _fit_centroids(
    vectors: DataFrame, dimension: int, count: int, settings: IndexSettings
) -> np.ndarray:
    max_rows = max(settings.sampled_values // dimension, 8)
    n_lists = min(math.ceil(count / settings.list_size), max_rows // 8)
    sample_size = min(n_lists * settings.sampled_per_list, max_rows)
    sample_key = pmod(xxhash64("vec_id", "embedding"), lit(1 << 52)) / (1 << 52)
    sample = (
        vectors.filter(sample_key < 2 * sample_size / max(count, 1))
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, dimension))
    centroids = balanced_centroids(_embedding_matrix(sample), min(n_lists, len(sample)))
    # Deduplicate, since a very frequent vector produces many identical centroids.
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


def _with_posting_lists(
    vectors: DataFrame, graph: Broadcast, select_lists: Callable, *args
) -> DataFrame:
    """Add the ``lists`` selected by a graph method and ``spread``, the squared distance to the nearest centroid."""

    def assign_lists(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(batches, graph.value.points_at_once()):
            points = _embedding_matrix(batch)
            point_idx, list_ids = select_lists(graph.value, points, *args)
            list_ids = list_ids[np.argsort(point_idx, kind="stable")]
            offsets = counts_to_offsets(np.bincount(point_idx, minlength=len(batch)))
            spread = (
                (points - graph.value.centroids[list_ids[offsets[:-1]]]) ** 2
            ).sum(axis=1)
            yield batch["vec_id"], batch["embedding"], list_column(
                list_ids, offsets
            ), spread

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return map_batches(
        vectors,
        assign_lists,
        f"vec_id long, embedding {embedding_type}, lists array<int>, spread double",
    )


def _split_batches(batches: Batches, rows: int) -> Batches:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _explode_by_list_group(rows: DataFrame, group_size: int) -> DataFrame:
    """Emit each row once per group of adjacent lists (``shelf``), restricting its ``lists`` to that group."""
    group_ids = array_distinct(
        transform("lists", lambda list_id: floor(list_id / group_size))
    )
    lists_in_group = F.filter(
        "lists", lambda list_id: floor(list_id / group_size) == col("shelf")
    )
    return rows.withColumn("shelf", explode(group_ids)).withColumn(
        "lists", lists_in_group
    )


def _group_by_grid_cell(
    rows: DataFrame, grid: DataFrame, hash_axis: str, replica_axis: str
) -> GroupedData:
    """Within each list group, hash-partition rows along one grid axis and replicate them along the other."""
    # Safe to broadcast: the grid has one row per list group, and the settings bound the number of lists.
    entries = rows.join(broadcast(grid), "shelf")
    return entries.select(
        *rows.columns,
        pmod(xxhash64("vec_id", "embedding"), col(f"{hash_axis}s")).alias(hash_axis),
        explode(sequence(lit(0), col(f"{replica_axis}s") - 1)).alias(replica_axis),
    ).groupBy("shelf", "shard", "block")


def _scan_all(batches: Batches, asking: Broadcast, k: int) -> Iterator[Columns]:
    for postings in _split_batches(batches, BLOCK_ROWS):
        yield [
            column.combine_chunks()
            for column in _nearest_in_block(asking.value, postings, k).columns
        ]


def _nearest_in_block(
    asking: pa.Table, postings: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Find each query's exact ``k`` nearest items: prefilter by matrix product with a rounding tolerance, then rerank."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(asking) and len(postings):
        points = _embedding_matrix(asking)
        vectors = _embedding_matrix(postings)
        ids = postings["vec_id"].to_numpy()
        # Keep enough rows to cover k distinct ids besides the query's own.
        cutoff = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        max_sq_norm = (vectors**2).sum(axis=1).max()
        distances = np.full((len(points), len(vectors)), np.inf)
        for query_idx, vector_idx in _iter_list_candidates(asking, postings):
            distances[np.ix_(query_idx, vector_idx)] = squared_distances(
                points[query_idx], vectors[vector_idx]
            )
        for query_id, point, approx_distances in zip(
            asking["vec_id"].to_numpy(), points, distances
        ):
            threshold = np.partition(approx_distances, cutoff)[cutoff] + 1e-10 * (
                max_sq_norm + point @ point
            )
            candidates = np.flatnonzero(
                (approx_distances < threshold) & (ids != query_id)
            )
            scores = np.sqrt(((vectors[candidates] - point) ** 2).sum(axis=1))
            top_idx = np.lexsort((ids[candidates], scores))[: cutoff + 1]
            results.append(
                (
                    np.full(len(top_idx), query_id),
                    ids[candidates[top_idx]],
                    scores[top_idx],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _iter_list_candidates(
    asking: pa.Table, postings: pa.Table | pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and vector row indices for each posting list, or all rows if there is no ``lists`` column."""
    if "lists" not in asking.column_names:
        yield np.arange(len(asking)), np.arange(len(postings))
        return
    (query_lists, query_idx), (vector_lists, vector_idx) = (
        (
            pc.list_flatten(table["lists"]).to_numpy(),
            pc.list_parent_indices(table["lists"]).to_numpy(),
        )
        for table in (asking, postings)
    )
    for list_id in np.intersect1d(query_lists, vector_lists):
        yield query_idx[query_lists == list_id], vector_idx[vector_lists == list_id]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
