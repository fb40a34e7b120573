"""Select which tiles of the candidate families need to be compared."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from roadledger.llm.similar import cores, tiles
from roadledger.llm.similar.shingles import Similarity
from roadledger.llm.working import stored
from roadledger.operators.graph import connected_components
from roadledger.operators.joins import skew_join


@dataclass(frozen=True)
class Candidates:
    """Candidate sets that remain after index filtering."""

    similarity: Similarity
    # Family pairs ``a`` and ``b`` to compare, in both orders. A family with multiple sets is paired with itself.
    families: DataFrame
    # The sets of those families with their ``shingles``. Only these sets are ever fully materialized.
    members: DataFrame

    def listed_links(self) -> DataFrame:
        """Return one row per link."""
        assignments = self._family_seats()
        tile_pairs = tiles.paired_tiles(
            self.members,
            assignments,
            _tile_pairs(self.families, assignments, assignments),
        )
        return tiles.all_links(tile_pairs, self.similarity)

    def counted_links(self) -> DataFrame:
        """Return spanning links with complete link counts, comparing tiles unless all their links are guaranteed."""
        assignments = self._family_seats()
        if assignments.filter("NOT lead").isEmpty():
            return self._spanning_links(self.families, assignments, assignments)
        family_cores = cores.compute_family_cores(self.members, assignments)
        sets = cores.group_by_profile(self.members, family_cores)
        pairs = cores.group_pairs(self.families, family_cores, sets, self.similarity)
        unresolved_pairs = pairs.filter("NOT certain").selectExpr(
            "a.group AS a", "b.group AS b"
        )
        assignments = tiles.assign_tiles(sets)
        return cores.guaranteed_links(pairs, sets).union(
            self._spanning_links(unresolved_pairs, assignments, assignments)
        )

    def connecting_links(self) -> DataFrame:
        """Return enough spanning links to produce the same connected components as the full similarity graph.

        Every tile is first compared with the lead tiles. Sets outside lead tiles are then reassigned to tiles by
        component and compared only with sets not yet known to be connected to them.
        """
        assignments = self._family_seats()
        links = self._spanning_links(
            self.families, assignments, assignments.filter("lead")
        )
        if (non_lead := assignments.filter("NOT lead")).isEmpty():
            return links

        components = with_components(
            self.members.drop("shingles").join(non_lead, "set_id", "left_semi"), links
        )
        label = when(tiles.can_fill_tile(), col("component")).alias("label")
        groups = (
            components.groupBy("family", "component")
            .agg(label)
            .withColumn("group", xxhash64("family", "label"))
        )
        groups = stored(groups, "known-groups")
        assignments = tiles.assign_tiles(
            skew_join(components, groups, ["family", "component"])
        )
        pairs = self.families
        group_labels = groups.select("family", "label", "group").distinct()
        for side in ("a", "b"):
            pairs = pairs.join(
                group_labels.toDF(side, f"{side}_label", f"{side}_group"), side
            )
        unresolved_pairs = pairs.filter("(a_label = b_label) IS NOT TRUE").selectExpr(
            "a_group AS a", "b_group AS b"
        )
        return links.union(
            self._spanning_links(unresolved_pairs, assignments, assignments)
        )

    def _family_seats(self) -> DataFrame:
        return tiles.assign_tiles(self.members.withColumnRenamed("family", "group"))

    def _spanning_links(
        self,
        group_pairs: DataFrame,
        left_assignments: DataFrame,
        right_assignments: DataFrame,
    ) -> DataFrame:
        tile_pairs = tiles.paired_tiles(
            self.members,
            left_assignments,
            _tile_pairs(group_pairs, left_assignments, right_assignments),
        )
        return stored(tiles.spanning_links(tile_pairs, self.similarity), "links")


def _tile_pairs(
    group_pairs: DataFrame, left_assignments: DataFrame, right_assignments: DataFrame
) -> DataFrame:
    """Expand group pairs ``a`` and ``b`` into distinct unordered tile pairs."""
    for side, assignments in (("a", left_assignments), ("b", right_assignments)):
        group_pairs = skew_join(
            group_pairs,
            assignments.select("group", "tile").distinct().toDF(side, f"{side}_tile"),
            side,
        )
    return group_pairs.selectExpr(
        "least(a_tile, b_tile) AS a", "greatest(a_tile, b_tile) AS b"
    ).distinct()


def with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add each set's connected ``component``, computed from the spanning links."""
    components = connected_components(
        links.selectExpr("set_id AS a", "root AS b")
    ).withColumnRenamed("node", "set_id")
    labelled = sets.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    return stored(labelled, "components")
