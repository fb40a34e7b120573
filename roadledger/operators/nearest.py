"""Nearest-neighbor search: the distance from each point to the closest site with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    isnull,
    rint,
    transform,
    when,
    xxhash64,
)

from roadledger.functions.geo import KM_PER_DEGREE, is_finite_point, planar_km

# Broadcast threshold. Each site is indexed in up to four cells, so a grid of this many sites takes about 50 MB.
BROADCAST_SITES = 250_000


class SiteIndex:
    """Spatial grid index over one site list per ``key``, with cells slightly wider than twice ``near_km``.

    Each cell holds the sites in and around it, including every site within ``near_km`` of any point in the cell.
    A point is compared with its cell's sites first, falling back to its key's full list only if none is within
    ``near_km``. The joins do not fan out: each point remains one row.
    """

    def __init__(self, site_lists: DataFrame, key: str, sites_col: str, near_km: float):
        self.key = key
        self.near_km = near_km
        all_finite = forall(sites_col, is_finite_point)
        # An offset of just under half a cell is slightly more than near_km.
        offsets = expr("explode(array(-0.499d, 0.499d))")
        cells = (
            site_lists.filter(all_finite)
            .select(key, explode(sites_col).alias("_site"))
            .withColumn("_north", offsets)
            .withColumn("_east", offsets)
            .groupBy(
                key, self._cell("_site", col("_north"), col("_east")).alias("_cell")
            )
            .agg(collect_list("_site").alias("_sites"))
        )
        # Set the join strategy explicitly: Spark estimates from file size, and the grid is many times larger.
        total_sites = site_lists.agg(F.sum(array_size(sites_col))).first()[0] or 0
        self._cells = cells.hint(
            "broadcast" if total_sites <= BROADCAST_SITES else "merge"
        )
        self._whole_lists = site_lists.select(
            key,
            when(array_size(sites_col) > 0, float("nan"))
            .otherwise(float("inf"))
            .alias("_unmeasurable"),
            when(all_finite, col(sites_col)).alias("_sites"),
        )

    def distances(
        self, rows: DataFrame, point: str, id_cols: Sequence[str], name: str
    ) -> DataFrame:
        """Return the distinct ``id_cols``, which must identify a point, with its exact distance in column ``name``.

        The distance is null for an unknown key, infinite for a null or empty site list, and otherwise NaN if the
        point or any site in the list has a missing or non-finite coordinate.
        """
        points = self._needed(rows, point, id_cols).distinct()
        # The generator blocks predicate pushdown, so each distance is computed once.
        with_distance = self._with_cell(points, point).withColumn(
            name, explode(array(_min_distance_km(point)))
        )
        resolved = with_distance.filter(
            (col(name) <= self.near_km) | isnull(self.key)
        ).select(*id_cols, name)
        return resolved.union(
            self._try_all(self._unsettled(points, point), point, id_cols, name)
        )

    def distances_if_far(
        self, rows: DataFrame, point: str, id_cols: Sequence[str], name: str
    ) -> DataFrame:
        """Like ``distances``, but exclude points that have a null key or lie within ``near_km`` of a site."""
        return self._try_all(
            self._needed(self._unsettled(rows, point), point, id_cols).distinct(),
            point,
            id_cols,
            name,
        )

    def _needed(self, rows: DataFrame, point: str, id_cols: Sequence[str]) -> DataFrame:
        return rows.select(*dict.fromkeys([*id_cols, self.key, point]))

    def _with_cell(self, rows: DataFrame, point: str) -> DataFrame:
        return rows.withColumn("_cell", self._cell(point)).join(
            self._cells, [self.key, "_cell"], "left"
        )

    def _unsettled(self, rows: DataFrame, point: str) -> DataFrame:
        is_near = exists("_sites", lambda site: planar_km(site, point) <= self.near_km)
        return (
            self._with_cell(rows, point)
            .filter(~coalesce(is_near, isnull(self.key)))
            .drop("_sites")
        )

    def _try_all(
        self, rows: DataFrame, point: str, id_cols: Sequence[str], name: str
    ) -> DataFrame:
        distance_km = coalesce(
            when(is_finite_point(point), _min_distance_km(point)), "_unmeasurable"
        )
        return rows.join(self._whole_lists, self.key, "left").select(
            *id_cols, distance_km.alias(name)
        )

    def _cell(
        self, point: str, north: Column | int = 0, east: Column | int = 0
    ) -> Column:
        """Return the cell ID of a point offset by fractions of a cell. Cells with colliding IDs share a site list."""
        # Keep the grid coordinates as doubles to avoid overflow.
        width = 2.01 * (self.near_km + 0.01) / KM_PER_DEGREE
        grid_coords = (
            col(point)[axis] / width + offset
            for axis, offset in (("lat", north), ("lon", east))
        )
        return xxhash64(*(rint(coord) + 0.0 for coord in grid_coords))


def _min_distance_km(point: str) -> Column:
    return array_min(transform("_sites", lambda site: planar_km(site, point)))
