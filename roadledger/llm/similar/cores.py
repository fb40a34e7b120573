"""Infer guaranteed links between members of large families without pairwise comparison.

A family's *core* is the shingles present in most sets of its lead tile. The overlap of two sets is at least the overlap
of their cores, minus the shingles each set is missing from its own core. If this lower bound meets the threshold, every
set of one profile (size and missing count) links with every set of the other, and these links are counted in bulk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    struct,
    when,
    xxhash64,
)

from roadledger.llm.similar.shingles import Similarity
from roadledger.llm.similar.tiles import can_fill_tile
from roadledger.llm.working import stored
from roadledger.operators.joins import skew_join


def compute_family_cores(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``family`` and ``core`` for each family that spans multiple tiles."""
    large_families = assignments.filter("NOT lead").select("group").distinct()
    lead_sets = (
        assignments.filter("lead")
        .join(large_families, "group")
        .withColumn("sets", count("*").over(Window.partitionBy("group")))
    )
    lead_shingles = members.join(lead_sets, "set_id").select(
        "family", "sets", explode("shingles").alias("shingle")
    )
    core_shingles = (
        lead_shingles.groupBy("family", "sets", "shingle")
        .count()
        .filter("2 * count > sets")
    )
    return stored(
        core_shingles.groupBy("family").agg(collect_list("shingle").alias("core")),
        "cores",
    )


def group_by_profile(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each set a ``group`` by family and profile, pooling rare profiles within a family.

    Also adds ``lacking``, the number of core shingles missing from the set, or null if the family has no core.
    """
    missing_count = size(array_except("core", "shingles")).alias("lacking")
    missing_by_set = skew_join(members, cores, "family").select("set_id", missing_count)
    sets = (
        members.drop("shingles")
        .join(missing_by_set, "set_id", "left")
        .withColumn("profile", struct("lacking", "size"))
    )
    label = when(can_fill_tile() & col("profile.lacking").isNotNull(), col("profile"))
    groups = sets.groupBy("family", "profile").agg(
        xxhash64("family", label).alias("group")
    )
    return stored(
        skew_join(sets, groups, ["family", "profile"]).drop("profile"), "profiles"
    )


def group_pairs(
    family_pairs: DataFrame, cores: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Expand family pairs to group summaries ``a`` and ``b``, flagged ``certain`` if all links are guaranteed."""
    min_max_aggs = (
        F.max("lacking").alias("lacking"),
        F.max("size").alias("size"),
        F.min("set_id").alias("root"),
    )
    summary = struct("group", F.sum("copies").alias("copies"), *min_max_aggs).alias(
        "summary"
    )
    groups = sets.groupBy("family", "group").agg(summary).drop("group")

    core_pairs = family_pairs.join(cores.toDF("a", "a_core"), "a", "left").join(
        cores.toDF("b", "b_core"), "b", "left"
    )
    pairs = core_pairs.selectExpr(
        "a AS a_family",
        "b AS b_family",
        "array_size(array_intersect(a_core, b_core)) AS shared",
    )
    for side in ("a", "b"):
        pairs = pairs.join(groups.toDF(f"{side}_family", side), f"{side}_family")
    is_guaranteed = similarity.links(
        expr("bigint(shared) - a.lacking - b.lacking"), expr("bigint(a.size) + b.size")
    )
    return stored(
        pairs.select("a", "b", is_guaranteed.eqNullSafe(True).alias("certain")),
        "group-pairs",
    )


def guaranteed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the links of the ``certain`` group pairs, in the same format as ``tiles.spanning_links``."""
    guaranteed_pairs = pairs.filter("certain")
    group_links = guaranteed_pairs.groupBy("a.group").agg(
        F.min("b.root").alias("root"),
        F.sum("b.copies").alias("links"),
        expr("any(a.group = b.group) AS with_itself"),
    )
    link_counts = skew_join(sets, group_links, "group").selectExpr(
        "set_id", "root", "links - if(with_itself, copies, 0)"
    )
    return guaranteed_pairs.selectExpr(
        "a.root AS set_id", "b.root", "0L AS links"
    ).union(link_counts)
