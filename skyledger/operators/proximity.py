"""Nearest-neighbour search and distance-based clustering of stations.

Both are exact, and neither compares all pairs in a dense area: their cost stays linear in the
number of stations even if many are concentrated in one town or share the same coordinates.
See `skyledger.functions.geo` for the spatial grid that they use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.components import label_components
from skyledger.operators.joins import salted_join, hint_shuffle_join
from skyledger.operators.relational import first_per_group, top_per_group, union_all
from skyledger.session import materialize

_LOCATION_KEY = ["latitude", "longitude"]
# Distances are compared in whole metres, so a station up to a metre farther can still win a tie.
_TIE_MARGIN_M = 1.5
_MIN_CELL_SIZE_M = 4.0


def has_usable_coordinates() -> Column:
    """Return whether a staged station's coordinates are present and in range. Never null."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def sites(stations: DataFrame) -> DataFrame:
    """Deduplicate stations with valid coordinates, keeping the first location in sort order."""
    columns = ["latitude", "longitude", "province"]
    valid_stations = stations.filter(has_usable_coordinates()).select(
        "station_id", *columns
    )
    return first_per_group(
        valid_stations, ["station_id"], [F.asc_nulls_last(c) for c in columns]
    )


def _normalize_coordinates(sites: DataFrame) -> DataFrame:
    """Normalize longitude at the poles and the antimeridian, and add the Cartesian `point`."""
    longitude = (
        F.when(F.abs("latitude") == 90, 0.0)
        .when(F.col("longitude") == -180, 180.0)
        .otherwise(F.col("longitude"))
    )
    normalized = sites.select("station_id", "latitude", longitude.alias("longitude"))
    return normalized.withColumn("point", geo.to_cartesian())


def find_nearest_neighbours(
    sites: DataFrame, k: int = 10, radius_m: int = 50_000
) -> DataFrame:
    """Find up to `k` nearest neighbours within `radius_m` of each site, by distance and then id.

    The search runs once per distinct location, on a multi-resolution grid. The finest enclosing
    cell with more than `k` stations gives an upper bound on the distance to the neighbours, which
    becomes the search radius. Denser areas therefore get a smaller radius.
    """
    # Fetch one extra candidate, because each station is later removed from its own list.
    candidate_limit = k + 1
    site_points = materialize(_normalize_coordinates(sites), "sites")
    # Ties are broken by id, so only the smallest ids at each location can be neighbours.
    candidates = top_per_group(
        site_points, _LOCATION_KEY, ["station_id"], candidate_limit, "place_on_spot"
    )

    max_cell_size = radius_m + _TIE_MARGIN_M
    num_levels = max(1, math.ceil(math.log2(max_cell_size / _MIN_CELL_SIZE_M)) + 1)
    cell_sizes = [max_cell_size / 2**level for level in range(num_levels)]
    gridded = candidates.withColumn("side", F.explode(F.lit(cell_sizes)))
    gridded = gridded.withColumn(
        "cell", geo.get_grid_cell(F.col("point"), F.col("side"))
    )

    candidate_pairs = _find_stations_within_radius(
        _compute_search_radius(gridded, candidate_limit, cell_sizes),
        gridded,
        cell_sizes,
    )
    in_radius = candidate_pairs.filter(F.col("distance_m") <= radius_m)
    neighbour_struct = F.struct("distance_m", "neighbour_id")
    neighbour_lists = (
        top_per_group(
            in_radius,
            _LOCATION_KEY,
            ["distance_m", "neighbour_id"],
            candidate_limit,
            "place",
        )
        .groupBy(_LOCATION_KEY)
        .agg(F.sort_array(F.collect_list(neighbour_struct)).alias("nearest"))
    )
    neighbours = F.filter(
        "nearest", lambda entry: entry["neighbour_id"] != F.col("station_id")
    )
    return (
        salted_join(site_points, neighbour_lists, _LOCATION_KEY, ["station_id"])
        .select(
            "station_id",
            F.posexplode(F.slice(neighbours, 1, k)).alias("index", "other"),
        )
        .select(
            "station_id",
            "other.neighbour_id",
            (F.col("index") + 1).alias("neighbour_rank"),
            "other.distance_m",
        )
    )


def _compute_search_radius(
    gridded: DataFrame, min_stations: int, cell_sizes: list[float]
) -> DataFrame:
    """Compute a radius (`reach`) per location covering `min_stations`, up to the largest cell size.

    The finest enclosing cell with enough stations is the parent of the coarsest sparse one. Sparse
    cells are detected with a per-cell row limit, so a dense cell is never shuffled to a single task
    in full.
    """
    cell_key = ["side", "cell"]
    cell_size = F.col("side")
    sparse_cell_parents = (
        top_per_group(gridded, cell_key, ["station_id"], min_stations, "place_in_cell")
        .withColumn("stations", F.count("*").over(Window.partitionBy(cell_key)))
        .filter(F.col("stations") < min_stations)
        .select(*_LOCATION_KEY, "point", (cell_size * 2).alias("side"))
    )
    finest_cells = gridded.filter(cell_size == min(cell_sizes)).select(
        sparse_cell_parents.columns
    )
    radius_bound = (
        geo.max_distance_in_cell(F.col("point"), F.max(cell_size)) + _TIE_MARGIN_M
    )
    return (
        sparse_cell_parents.unionByName(finest_cells)
        .groupBy(*_LOCATION_KEY, "point")
        .agg(F.least(radius_bound, F.lit(max(cell_sizes))).alias("reach"))
    )


def _find_stations_within_radius(
    locations: DataFrame, gridded: DataFrame, cell_sizes: list[float]
) -> DataFrame:
    """Join each location to the stations within `reach`, on the finest grid whose cells span it."""
    point = F.col("point")
    radius = F.col("reach")
    candidate = F.col("other")
    eligible_sizes = F.filter(F.lit(cell_sizes), lambda cell_size: cell_size >= radius)
    probes = locations.withColumn("side", F.array_min(eligible_sizes))
    probes = probes.withColumn(
        "cell", F.explode(geo.cells_within(point, radius, F.col("side")))
    )
    stations_by_cell = gridded.select(
        "side", "cell", F.struct("station_id", *_LOCATION_KEY, "point").alias("other")
    )
    distance = geo.distance_m(
        *map(F.col, _LOCATION_KEY), candidate["latitude"], candidate["longitude"]
    )
    return (
        probes.join(hint_shuffle_join(stations_by_cell), ["side", "cell"])
        .filter(geo.euclidean_distance(point, candidate["point"]) <= radius)
        .select(
            *_LOCATION_KEY,
            candidate["station_id"].alias("neighbour_id"),
            distance.alias("distance_m"),
        )
    )


def group_colocated_sites(sites: DataFrame, link_distance_m: int = 2000) -> DataFrame:
    """Cluster sites that are transitively connected by links of at most `link_distance_m` metres.

    Grid cells are small enough that all sites in a cell are linked. The clusters are therefore the
    connected components of a graph with cells as nodes and links between cells as edges.
    """
    radius = geo.arc_to_chord_m(link_distance_m + 0.5)
    # The diagonal of a cubic cell of this size is 0.87 times the radius.
    cell_size = radius / 2
    site_points = _normalize_coordinates(sites).withColumn(
        "node", geo.get_grid_cell(F.col("point"), cell_size)
    )
    site_points = materialize(site_points, "sites")

    cells = site_points.groupBy("node").agg(
        F.min("station_id").alias("first_id"), F.count("*").alias("sites")
    )
    cells = materialize(
        label_components(cells, _find_linked_cells(site_points, radius, cell_size)),
        "cells",
    )
    groups = cells.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("sites").alias("group_size")
    )
    group_cols = ["group_id", "group_size"]
    cells = salted_join(cells, groups, ["component"], ["node"]).select(
        "node", *group_cols
    )
    return salted_join(site_points, cells, ["node"], ["station_id"]).select(
        "station_id", *group_cols
    )


def _find_linked_cells(
    site_points: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Find the pairs of cells, `a` and `b`, that have sites within `radius` of each other.

    A pair is linked if its representative sites are within the radius, and pruned if its bounding
    boxes are too far apart. Only unresolved pairs are split into subcells and checked again.
    The loop ends at the latest when each subcell holds one location, where the two tests coincide.
    """
    a, b = F.col("a"), F.col("b")
    subcells = _summarize_subcells(site_points, cell_size, parent_side=radius)
    nearby_cells = geo.cells_within(F.col("part.site"), radius, radius)
    pairs = (
        subcells.select(
            F.col("part").alias("a"), F.explode(nearby_cells).alias("parent")
        )
        .join(hint_shuffle_join(subcells.withColumnRenamed("part", "b")), "parent")
        .filter(a["node"] < b["node"])
    )

    links = []
    while True:
        checked_pairs = pairs.filter(
            geo.min_box_distance(a["box"], b["box"]) <= radius
        ).select(
            F.struct(a["node"].alias("a"), b["node"].alias("b")).alias("link"),
            a["cell"].alias("cell_a"),
            b["cell"].alias("cell_b"),
            (geo.euclidean_distance(a["site"], b["site"]) <= radius).alias("found"),
        )
        checked_pairs = materialize(checked_pairs, "cell-pairs")
        links.append(checked_pairs.filter("found").select("link"))
        unresolved_pairs = checked_pairs.filter(~F.col("found")).join(
            links[-1], "link", "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_all(links).select("link.*").distinct()

        subcells = _summarize_subcells(
            site_points, cell_size / 4, parent_side=cell_size
        )
        cell_size /= 4
        pairs = unresolved_pairs.join(subcells.toDF("cell_a", "a"), "cell_a")
        pairs = pairs.join(subcells.toDF("cell_b", "b"), "cell_b")


def _summarize_subcells(
    site_points: DataFrame, cell_size: float, parent_side: float
) -> DataFrame:
    """Return each non-empty cell's bounding box and representative site (`part`) by `parent`."""
    point = F.col("point")
    return (
        site_points.groupBy("node", geo.get_grid_cell(point, cell_size).alias("cell"))
        .agg(geo.bounding_box(point).alias("box"), F.min(point).alias("site"))
        .select(
            geo.get_grid_cell(F.col("site"), parent_side).alias("parent"),
            F.struct("node", "cell", "box", "site").alias("part"),
        )
    )
