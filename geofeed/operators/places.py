"""Find the places whose rectangle holds a point, without comparing every point with every place.

Each rectangle is cut into a few grid cells of about a quarter of its own size,
so that a country takes no more of them than a café. A point looks into one cell
of each size in use, and only rectangles with a part there are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Degrees of the largest cells; each finer size halves them, down to about ten metres.
LARGEST_CELL, FINEST = 512.0, 22


def _cell(degrees, size) -> Column:
    # Far outside the globe all points share a cell; a larger value never gets a smaller cell.
    return F.floor(F.greatest(F.lit(-1e6), F.least(F.lit(1e6), degrees)) / size)


def _size(level) -> Column:
    return F.lit(LARGEST_CELL) / F.pow(F.lit(2.0), level)


def corners_to_rectangle(corners) -> Column:
    """``west, south, east, north`` around all corners ``[longitude, latitude]`` of a list of rings."""
    flat = F.flatten(corners)
    longitudes, latitudes = F.transform(flat, lambda c: F.get(c, 0)), F.transform(flat, lambda c: F.get(c, 1))
    return F.struct(
        F.array_min(longitudes).alias("west"), F.array_min(latitudes).alias("south"),
        F.array_max(longitudes).alias("east"), F.array_max(latitudes).alias("north"),
    )


def rectangles_at_points(points: DataFrame, rectangles: DataFrame) -> DataFrame:
    """Each row of ``points(longitude, latitude, ...)`` with each of ``rectangles(west, south, east, north, ...)`` that holds it.

    Edges count as inside and numbers are compared as they are. Other column
    names of the two tables must differ.
    """
    side = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    level = F.floor(F.log2(F.lit(LARGEST_CELL) / F.greatest(side, F.lit(LARGEST_CELL / 2 ** (FINEST - 2))))) + 2
    cut = rectangles.withColumn("level", F.greatest(F.lit(0), level).cast("int"))
    for axis, low, high in (("x", "west", "east"), ("y", "south", "north")):
        span = F.sequence(_cell(F.col(low), _size("level")), _cell(F.col(high), _size("level")))
        cut = cut.where(F.col(low) <= F.col(high)).withColumn(axis, F.explode(span))
    levels = [r["level"] for r in cut.select("level").distinct().collect()]  # FINEST + 1 at most
    seen = points.withColumn("level", F.explode(F.array(*map(F.lit, sorted(levels))).cast("array<int>")))
    seen = seen.withColumn("x", _cell(F.col("longitude"), _size("level"))).withColumn("y", _cell(F.col("latitude"), _size("level")))
    met = seen.join(cut, ["level", "x", "y"]).drop("level", "x", "y")
    return met.where(F.col("longitude").between(F.col("west"), F.col("east")) & F.col("latitude").between(F.col("south"), F.col("north")))
