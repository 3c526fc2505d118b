"""Expressions for the Web Mercator (XYZ) tile grid, where each zoom level splits every tile into four."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ZOOMS = range(8, 15)


def world_x_sql(lon: str) -> str:
    """Return SQL for the normalized x coordinate, from 0 (west) to 1 (east)."""
    return f"(({lon} + 180D) / 360D)"


def world_y_sql(lat: str) -> str:
    """Return SQL for the normalized y coordinate, from 0 (north) to 1 (south), clamping polar latitudes."""
    lat_rad = f"radians(greatest(least({lat}, 89D), -89D))"
    return f"greatest(least((1 - ln(tan({lat_rad}) + 1 / cos({lat_rad})) / pi()) / 2, 1D), 0D)"


def _tile_index(world_coord: str, zoom: str) -> Column:
    tiles_per_axis = f"shiftleft(1L, {zoom})"
    return expr(
        f"int(greatest(least(floor({world_coord} * {tiles_per_axis}), {tiles_per_axis} - 1), 0))"
    )


def tile_x(lon: str, zoom: str = "zoom") -> Column:
    """Return the x index of the tile containing ``lon``, which must not be null."""
    return _tile_index(world_x_sql(lon), zoom)


def tile_y(lat: str, zoom: str = "zoom") -> Column:
    """Return the y index of the tile containing ``lat``, which must not be null."""
    return _tile_index(world_y_sql(lat), zoom)


def explode_zooms(zooms: range) -> Column:
    """Explode into one row per zoom level."""
    return expr(f"explode(array({', '.join(map(str, zooms))}))")
