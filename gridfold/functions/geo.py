"""Geographic column expressions: validity, great-circle distance, map tiles.

Spark has no distance or containment functions for plain coordinates, so
these are column arithmetic that stays inside whole-stage codegen.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridfold.functions.text import col

# Mean Earth radius (km) used for every distance.
EARTH_RADIUS_KM = 6371.0088
# Latitude limit of the Web Mercator projection.
MERCATOR_MAX_LAT = 85.0511
# Kilometres per degree of latitude on that sphere.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """Non-null coordinates with lat in [-90, 90] and lon in [-180, 180]."""
    lat, lon = col(lat), col(lon)
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0)
            & lon.between(-180.0, 180.0))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance with the asin argument capped at 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def tile_xy(lat: Column | str, lon: Column | str, zoom: Column | int) -> tuple[Column, Column]:
    """Web Mercator tile indexes of a point at ``zoom`` (clamped to the grid)."""
    lat, lon = col(lat), col(lon)
    z = F.lit(zoom) if isinstance(zoom, int) else zoom
    n = F.pow(F.lit(2.0), z)
    la = F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    x = F.floor((lon + 180.0) / 360.0 * n)
    y = F.floor((1.0 - F.asinh(F.tan(F.radians(la))) / math.pi) / 2.0 * n)
    top = n - 1
    clamp = lambda v: F.least(F.greatest(v, F.lit(0.0)), top).cast("int")
    return clamp(x), clamp(y)


def _columns(cell_deg: float) -> tuple[int, float]:
    """Number and width of the grid's columns: equal ones, so that the last meets the first at ±180°."""
    n = max(1, int(360.0 // cell_deg))
    return n, 360.0 / n


def grid_cell(lat: Column | str, lon: Column | str, cell_deg: float, wrap: bool = True) -> Column:
    """The grid cell (row, col) of a point on a ``cell_deg`` degree grid.

    With ``wrap`` the column index wraps at ±180° (for circles that cross
    the antimeridian); otherwise it is clamped (for boxes that never do).
    """
    lat, lon = col(lat), col(lon)
    ncols, width = _columns(cell_deg)
    nrows = int(math.ceil(180.0 / cell_deg))
    r = F.least(F.floor((lat + 90.0) / cell_deg).cast("int"), F.lit(nrows - 1))
    c = F.floor((lon + 180.0) / width).cast("int")
    c = F.pmod(c, F.lit(ncols)) if wrap else F.least(F.greatest(c, F.lit(0)), F.lit(ncols - 1))
    return F.struct(r.alias("r"), c.alias("c"))


class Tile(NamedTuple):
    """The centre of a tile, and a distance from there that no point of the tile exceeds."""
    lat: Column
    lon: Column
    reach_km: Column


def cell_tile(lat: Column | str, lon: Column | str, cell_deg: float, halvings: Column) -> Column:
    """The tile (row, col) of a point within its grid cell, which is halved ``halvings`` times each way."""
    lat, lon = col(lat), col(lon)
    row, column = (lat + 90.0) / cell_deg, (lon + 180.0) / _columns(cell_deg)[1]
    n = F.pow(F.lit(2.0), halvings)
    r = F.least(F.floor((row - grid_cell(lat, lon, cell_deg)["r"]) * n), n - 1).cast("int")
    c = F.floor((column - F.floor(column)) * n).cast("int")
    return F.struct(r.alias("r"), c.alias("c"))


def tile_of_cell(cell: Column, tile: Column, halvings: int, cell_deg: float) -> Tile:
    """Where a tile from ``cell_tile`` lies."""
    n, width = 2 ** halvings, _columns(cell_deg)[1]
    lat = (cell["r"] + (tile["r"] + 0.5) / n) * cell_deg - 90.0
    lon = (cell["c"] + (tile["c"] + 0.5) / n) * width - 180.0
    # A degree of longitude is longest at the edge that is closest to the equator.
    edge = F.greatest(F.abs(lat) - cell_deg / n / 2, F.lit(0.0))
    reach = KM_PER_DEGREE / 2 * F.hypot(F.lit(cell_deg / n), F.cos(F.radians(edge)) * (width / n))
    return Tile(lat, lon, reach)


def circle_cells(lat: Column | str, lon: Column | str, km: float, cell_deg: float) -> Column:
    """Every grid cell that a circle of radius ``km`` around the point touches.

    The latitude band is widened by the radius; the longitude band by the
    radius over the cosine of the band's most poleward latitude, wrapped at
    ±180°.  A band that reaches a pole takes every longitude.  Joining a
    point's single cell to these cells finds every pair within ``km`` once.
    """
    lat, lon = col(lat), col(lon)
    ncols, width = _columns(cell_deg)
    nrows = int(math.ceil(180.0 / cell_deg))
    dlat = km / KM_PER_DEGREE
    lat_lo = F.greatest(lat - dlat, F.lit(-90.0))
    lat_hi = F.least(lat + dlat, F.lit(90.0))
    poleward = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    cosv = F.cos(F.radians(poleward))
    dlon = F.when(cosv > 1e-9, F.lit(km / KM_PER_DEGREE) / cosv)
    all_lons = dlon.isNull() | (dlon >= 180.0) | (poleward >= 89.999)
    r_lo = F.greatest(F.floor((lat_lo + 90.0) / cell_deg).cast("int"), F.lit(0))
    r_hi = F.least(F.floor((lat_hi + 90.0) / cell_deg).cast("int"), F.lit(nrows - 1))
    c_lo = F.floor((lon - dlon + 180.0) / width).cast("int")
    c_hi = F.floor((lon + dlon + 180.0) / width).cast("int")
    span_all = F.sequence(F.lit(0), F.lit(ncols - 1))
    span = F.when(all_lons | (c_hi - c_lo + 1 >= ncols), span_all).otherwise(
        F.array_distinct(F.transform(F.sequence(c_lo, c_hi), lambda c: F.pmod(c, F.lit(ncols)))))
    rows = F.sequence(r_lo, F.greatest(r_lo, r_hi))
    return F.flatten(F.transform(rows, lambda r: F.transform(
        span, lambda c: F.struct(r.alias("r"), c.alias("c")))))


def box_cells(lat_lo: Column, lat_hi: Column, lon_lo: Column, lon_hi: Column,
              cell_deg: float) -> Column:
    """Every grid cell a lat/lon bounding box touches (no wrapping)."""
    ncols, width = _columns(cell_deg)
    nrows = int(math.ceil(180.0 / cell_deg))
    r_lo = F.greatest(F.floor((lat_lo + 90.0) / cell_deg).cast("int"), F.lit(0))
    r_hi = F.least(F.floor((lat_hi + 90.0) / cell_deg).cast("int"), F.lit(nrows - 1))
    c_lo = F.greatest(F.floor((lon_lo + 180.0) / width).cast("int"), F.lit(0))
    c_hi = F.least(F.floor((lon_hi + 180.0) / width).cast("int"), F.lit(ncols - 1))
    return F.flatten(F.transform(F.sequence(r_lo, r_hi), lambda r: F.transform(
        F.sequence(c_lo, c_hi), lambda c: F.struct(r.alias("r"), c.alias("c")))))


def ring_crossings(ring: Column, lat: Column, lon: Column) -> Column:
    """Edges of a closed ring crossed by a ray east of the point.

    An edge (a, b) counts when (a.lat > p.lat) != (b.lat > p.lat) and
    p.lon < a.lon + (p.lat - a.lat)(b.lon - a.lon)/(b.lat - a.lat); the
    half-open test puts a point on a shared edge in exactly one polygon.
    """
    def step(acc, i):
        a = F.try_element_at(ring, i)
        b = F.try_element_at(ring, i + 1)
        straddles = (a["lat"] > lat) != (b["lat"] > lat)
        cross_lon = a["lon"] + F.try_divide((lat - a["lat"]) * (b["lon"] - a["lon"]),
                                            b["lat"] - a["lat"])
        return acc + F.when(straddles & (lon < cross_lon), 1).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))),
                       F.lit(0), step)


def in_polygon(rings: Column, lat: Column, lon: Column) -> Column:
    """Even-odd containment: inside the first ring and outside all others."""
    outer = F.try_element_at(rings, F.lit(1))  # a polygon without rings contains nothing
    inside_outer = (ring_crossings(outer, lat, lon) % 2) == 1
    holes = F.slice(rings, F.lit(2), F.greatest(F.size(rings), F.lit(1)))
    in_hole = F.exists(holes, lambda r: (ring_crossings(r, lat, lon) % 2) == 1)
    return inside_outer & ~in_hole
