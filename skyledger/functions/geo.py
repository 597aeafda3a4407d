"""Geospatial distance functions and a 3D grid index.

A *position* is a Cartesian struct of x, y and z in metres from the Earth's centre. Euclidean
distance between positions ranks pairs exactly as great-circle distance does, and a 3D grid has no
discontinuity at the antimeridian or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
_AXES = ("x", "y", "z")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between two coordinates, rounded to the nearest metre."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    metres = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.floor(metres + 0.5).cast("int")


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def to_cartesian(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Convert latitude and longitude to a Cartesian position on the sphere."""
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return _vector(
        xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_M * F.sin(lat)
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions."""
    return _vector_norm(*(a[axis] - b[axis] for axis in _AXES))


def get_grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing `point`, for cells with edges of `cell_size` metres."""
    return _vector(*(F.floor(point[axis] / cell_size) for axis in _AXES))


def max_distance_in_cell(point: Column, cell_size: Column) -> Column:
    """Return the distance from `point` to the farthest corner of its grid cell."""
    offsets = (F.pmod(point[axis], cell_size) for axis in _AXES)
    return _vector_norm(*(F.greatest(offset, cell_size - offset) for offset in offsets))


def cells_within(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return an array of grid cells covering every position within `radius` of `point`."""
    xs, ys, zs = (
        F.sequence(
            F.floor((point[axis] - radius) / cell_size),
            F.floor((point[axis] + radius) / cell_size),
        )
        for axis in _AXES
    )

    def get_cells_at_x(x: Column) -> Column:
        return F.flatten(
            F.transform(ys, lambda y: F.transform(zs, lambda z: _vector(x, y, z)))
        )

    return F.flatten(F.transform(xs, get_cells_at_x))


def bounding_box(point: Column) -> Column:
    """Aggregate positions into an axis-aligned bounding box with `low` and `high` corners."""
    low = _vector(*(F.min(point[axis]) for axis in _AXES))
    high = _vector(*(F.max(point[axis]) for axis in _AXES))
    return F.struct(low.alias("low"), high.alias("high"))


def min_box_distance(box: Column, other: Column) -> Column:
    """Return a lower bound on the distance between positions in two bounding boxes."""
    gaps = (
        F.greatest(
            box["low"][a] - other["high"][a],
            other["low"][a] - box["high"][a],
            F.lit(0.0),
        )
        for a in _AXES
    )
    return _vector_norm(*gaps)


def _vector(x: Column, y: Column, z: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(F.pow(x, 2) + F.pow(y, 2) + F.pow(z, 2))
