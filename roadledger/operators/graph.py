"""Graph algorithms as iterative joins. Each iteration is written to shared storage to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from roadledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_totals,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by the undirected edges ``a`` - ``b``.

    A component is identified by one of its node ids. Each iteration maps every node to the lowest-priority node
    among itself and its neighbours, then contracts the graph to these representatives. The graph shrinks by a
    constant factor in expectation, for both paths and stars, and no task holds a full adjacency list (randomised
    contraction: Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges, edge_count = materialize_with_count(_normalise_edges(edges), "edges")
    mappings = []
    while edge_count:
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        priority, other_priority = (
            _node_priority(name, len(mappings)) for name in ("node", "other")
        )
        representative = min_by(
            when(other_priority < priority, col("other")).otherwise(col("node")),
            least(priority, other_priority),
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("component")), "moves"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "_moved"), endpoint)
                .withColumn(endpoint, col("_moved"))
                .drop("_moved")
            )
        edges, edge_count = materialize_with_count(_normalise_edges(edges), "edges")

    # Compose the mappings in reverse order so each iteration's nodes are joined only once.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "_final"), "component", "left"
        ).select("node", coalesce("_final", "component").alias("component"))
    return components


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return the node id for the first two iterations, then a hash salted with the iteration number.

    Using the id contracts a star centred on a low id in a single iteration.
    """
    return col(node_col) if iteration < 2 else xxhash64(lit(iteration), node_col)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between distinct nodes: ``source``, ``target``, ``length`` and ``hops``.

    ``edges`` has ``source``, ``target`` and a positive ``length`` of an exact type wide enough for the sums.
    Ties are broken by fewest hops. Each iteration doubles the number of hops covered: a new shortest path
    of up to ``2k`` hops is a shortest path of exactly ``k`` hops followed by one already known.
    """
    length_type = edges.schema["length"].dataType
    paths, max_hops = _best_paths(edges.withColumn("hops", lit(1)))
    hop_limit = 1
    while max_hops == hop_limit:
        frontier = paths.filter(col("hops") == hop_limit)
        suffixes = paths.toDF("target", "_end", "_length", "_hops")
        extended = frontier.join(suffixes, "target").select(
            "source",
            col("_end").alias("target"),
            (col("length") + col("_length")).cast(length_type).alias("length"),
            (col("hops") + col("_hops")).alias("hops"),
        )
        paths, max_hops = _best_paths(paths.unionByName(extended))
        hop_limit *= 2
    return paths


def _best_paths(paths: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the shortest path for each node pair and the maximum hop count among those paths."""
    best = F.min(struct("length", "hops")).alias("best")
    shortest = paths.filter("source != target").groupBy("source", "target").agg(best)
    materialized, metrics = materialize_with_totals(
        shortest.select("source", "target", "best.*"), "paths", hops=F.max("hops")
    )
    return materialized, metrics["hops"]
