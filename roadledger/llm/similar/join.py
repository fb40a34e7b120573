"""Group near-duplicate documents, list similar pairs, and deduplicate to one document per group.

Each row is treated as a separate document. Rows that share an id are linked only if their texts are similar. A row
with a null id is matched like any other, but represents its group only if no row in the group has an id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from roadledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from roadledger.llm.corpus import select_texts
from roadledger.llm.similar.index import candidate_families
from roadledger.llm.similar.links import Candidates, with_components
from roadledger.llm.similar.shingles import (
    Similarity,
    to_list_array,
    compute_signatures,
)
from roadledger.llm.working import stored, materialize_with_cleanup
from roadledger.operators.joins import skew_join

NEAR_DUPLICATES = Similarity(width=5, threshold=0.8)


def similarity_groups(
    documents: DataFrame,
    similarity: Similarity = NEAR_DUPLICATES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to the row. This requires comparing
    sets that are already known to be connected, unless their link is guaranteed.
    """

    def compute_groups() -> DataFrame:
        corpus = _IndexedCorpus.of(documents, similarity)
        links = (
            corpus.candidates.counted_links()
            if count_links
            else corpus.candidates.connecting_links()
        )
        sets = corpus.with_leaders(links)
        columns = [
            col("size").cast("long").alias("n_shingles"),
            _group_representative()["doc_id"].alias("component_id"),
        ]
        if count_links:
            sets = sets.join(
                links.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
            columns.append(
                (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links")
            )
        return corpus.rows_with(sets).select("doc_id", *columns)

    return materialize_with_cleanup(
        documents.sparkSession, "similarity-groups", compute_groups
    )


def similar_pairs(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATES
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join, collapsing documents with identical sets into a class keyed by their smallest id.

    Returns the links between classes (``class_id`` <= ``other_class_id``, ``jaccard``) and each row's class
    (``doc_id``, ``class_id``).
    """
    corpus = _IndexedCorpus.of(documents, similarity)
    links = corpus.candidates.listed_links()
    for side in ("a", "b"):
        links = skew_join(
            links,
            corpus.sets.select("set_id", "first.doc_id").toDF(side, f"{side}_id"),
            side,
        )
    pairs = links.selectExpr(
        "least(a_id, b_id) AS class_id",
        "if(a_id < b_id OR b_id IS NULL, b_id, a_id)",
        "jaccard",
    )
    rows = corpus.rows_with(corpus.sets.withColumnRenamed("first", "leader"))
    classes = rows.select("doc_id", _group_representative()["doc_id"].alias("class_id"))
    return pairs.toDF("class_id", "other_class_id", "jaccard"), classes


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATES
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, unchanged.

    Rows without words are kept, deduplicated by row key.
    """

    def find_duplicate_keys() -> DataFrame:
        corpus = _IndexedCorpus.of(documents, similarity)
        rows = corpus.rows_with(
            corpus.with_leaders(corpus.candidates.connecting_links())
        )
        return (
            rows.filter(_group_representative() != _row_key())
            .select(_row_key().alias("key"))
            .distinct()
        )

    duplicate_keys = materialize_with_cleanup(
        documents.sparkSession, "near-duplicates", find_duplicate_keys
    )
    rows = select_texts(documents, whole_rows=True).select(
        _row_key().alias("key"), "row"
    )
    return (
        rows.dropDuplicates(["key"])
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a null-safe document key that sorts null ids last."""
    return struct(isnull("doc_id").alias("is_nameless"), "doc_id", "version")


def _group_representative() -> Column:
    """Return the key of the group's representative, or the row's own key if its shingle set is empty."""
    return coalesce("leader", _row_key())


@dataclass(frozen=True)
class _IndexedCorpus:
    """A corpus's row signatures, distinct shingle sets, and candidates for comparison."""

    outlines: DataFrame
    # Distinct non-empty sets, with their row count (``copies``) and smallest row key (``first``).
    sets: DataFrame
    candidates: Candidates

    @classmethod
    def of(cls, documents: DataFrame, similarity: Similarity) -> "_IndexedCorpus":
        texts = select_texts(documents)
        signatures = stored(compute_signatures(texts, similarity), "outlines")
        sets = (
            signatures.filter("size > 0")
            .groupBy("digest", "family", "size")
            .agg(count("*").alias("copies"), F.min(_row_key()).alias("first"))
        )
        sets = stored(sets.withColumn("set_id", monotonically_increasing_id()), "sets")

        self_pairs = (
            sets.groupBy("family")
            .count()
            .filter("count > 1")
            .selectExpr("family AS a", "family AS b")
        )
        cross_pairs = candidate_families(signatures, similarity).selectExpr(
            "stack(2, a, b, b, a) AS (a, b)"
        )
        family_pairs = stored(self_pairs.union(cross_pairs), "family-pairs")

        candidate_sets = sets.join(
            family_pairs.selectExpr("a AS family"), "family", "left_semi"
        )
        candidate_texts = (
            texts.select(_row_key().alias("first"), "text")
            .join(candidate_sets, "first")
            .dropDuplicates(["first"])
        )
        schema = "set_id long, family long, size int, copies long, shingles array<long>"
        members = stored(
            map_batches(
                candidate_texts.drop("first", "digest"),
                _spell_out_sets,
                schema,
                similarity,
            ),
            "members",
        )
        return cls(signatures, sets, Candidates(similarity, family_pairs, members))

    def with_leaders(self, links: DataFrame) -> DataFrame:
        """Return the sets with a ``leader`` column holding the smallest row key in their connected component."""
        sets = with_components(self.sets, links)
        return skew_join(
            sets,
            sets.groupBy("component").agg(F.min("first").alias("leader")),
            "component",
        )

    def rows_with(self, sets: DataFrame) -> DataFrame:
        """Left-join each input row's signature to its set on ``digest``."""
        return skew_join(self.outlines, sets.drop("size", "family"), "digest", "left")


def _spell_out_sets(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        shingles = to_list_array(list(similarity.sets(to_utf8_bytes(batch["text"]))))
        yield batch["set_id"], batch["family"], batch["size"], batch["copies"], shingles
