"""Bounding-box tests on a post's point, ``[longitude, latitude]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geofeed.schemas import WATCHED_BOX


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_point(point) -> Column:
    """True when the point array holds two or more numbers."""
    return F.coalesce(F.size(_col(point)) >= 2, F.lit(False))


def in_box(point, box=WATCHED_BOX) -> Column:
    """True when the first number (longitude) and second (latitude) lie in the box.

    Edges are included. Points are single precision, so the bounds are cast to
    float before comparing; compared as doubles, a point exactly on an edge
    written with ten decimals would fall outside. A missing point, fewer than
    two numbers or a null number give False. ``box`` is (west, south, east, north).
    """
    west, south, east, north = (F.lit(float(b)).cast("float") for b in box)
    point = _col(point)
    lon = F.get(point, 0)
    lat = F.get(point, 1)
    inside = has_point(point) & lon.between(west, east) & lat.between(south, north)
    return F.coalesce(inside, F.lit(False))
