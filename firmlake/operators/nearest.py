"""The nearest of many points in the plane, exactly, by narrowing squares.

The plane is cut into 8 x 8 cells, each of these again, and so on.  Both axes are
first cut into strips that hold equally many points, so a single far-away point
leaves the others as finely divided as before.  Every occupied cell knows the box
around its points.

Queries go down level by level in tiles: some dozens of neighbouring rows, with the
box around them.  A tile keeps the cells whose box can still hold the nearest point
of one of its queries: those no farther than the far corner of the best box.  Only
the points that are left are compared with each query, so what is shuffled on the
way grows with the number of tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUT = 8
STRIPS = 64
LEVELS = 5
TILE = 64  # queries and points in one tile


def _has_position() -> Column:
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("x", "y")]
    return finite[0] & finite[1]


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _evenly(c: str, bounds: list[float]) -> Column:
    """A coordinate's place from 0 to 1 where all strips between ``bounds`` are equally wide."""
    bounds = sorted(set(bounds))
    if len(bounds) == 1:
        return F.lit(0.0)
    strip = F.size(F.filter(F.lit(bounds[1:-1]).cast("array<double>"), lambda b: b <= F.col(c)))
    low, high = F.get(F.lit(bounds), strip), F.get(F.lit(bounds), strip + 1)
    return (strip + F.greatest(F.lit(0.0), F.least((F.col(c) - low) / (high - low), F.lit(1 - 1e-9)))) / (len(bounds) - 1)


def _bounds(rows: DataFrame, *columns: str) -> list[list[float]]:
    """Per column, the borders of ``STRIPS`` strips that hold equally many rows; empty without rows."""
    shares = [k / STRIPS for k in range(1, STRIPS)]
    found = rows.agg(*[f for c in columns for f in (F.min(c), F.percentile_approx(c, shares), F.max(c))]).first()
    return [] if found[0] is None else [[found[k], *found[k + 1], found[k + 2]] for k in range(0, len(found), 3)]


def _tiled(queries: DataFrame, places: DataFrame) -> DataFrame:
    """``queries`` with their ``tile`` and a number, ``row``, that tells rows of a tile apart.

    The plane is cut into strips along x and these into runs along y.  Points count
    too, so that a tile is small where either are dense.
    """
    both = queries.withColumn("asks", F.lit(True)).unionByName(places.select("x", "y", F.lit(False).alias("asks")), allowMissingColumns=True)
    strips = math.ceil(math.sqrt(both.count() / TILE))
    strip = F.floor(_evenly("x", _bounds(both, "x")[0]) * strips)
    order = Window.partitionBy("strip").orderBy("y", "x", *[c for c in queries.columns if c not in ("x", "y")])
    return both.withColumn("strip", strip).withColumn("row", F.row_number().over(order)).where("asks") \
        .withColumn("tile", F.col("strip") * (1 << 32) + F.floor(F.col("row") / TILE)).drop("asks", "strip")


def _within(rows: DataFrame) -> DataFrame:
    """Rows of a tile whose ``least`` distance is not above the smallest ``most`` of the tile, the new ``bound``."""
    best = F.min("most").over(Window.partitionBy("tile"))
    # A little slack covers rounding in the distances to corners.
    return rows.withColumn("bound", best * (1 + 1e-9) + 1e-6).where("least <= bound").drop("least", "most")


def nearest_points(queries: DataFrame, points: DataFrame, key: str, levels: int = LEVELS) -> DataFrame:
    """``(key, nearest, distance)`` for every row of ``queries`` with a position.

    Both tables have ``key, x, y``; rows whose coordinates are missing or not
    finite take no part.  At equal distances the smallest key wins.  Without any
    point ``nearest`` and ``distance`` are NULL.
    """
    queries = queries.where(_has_position()).select(key, "x", "y").checkpoint()
    places = points.where(_has_position()).groupBy("x", "y").agg(F.min(key).alias("nearest")).checkpoint()
    bounds = _bounds(places, "x", "y")
    if not bounds:
        return queries.select(key, F.lit(None).cast("string").alias("nearest"), F.lit(None).cast("double").alias("distance"))
    places = places.select("*", _evenly("x", bounds[0]).alias("u"), _evenly("y", bounds[1]).alias("v")).checkpoint()

    def cell(level: int) -> Column:
        """Number of a point's cell: ``0`` for the whole plane, then row and column on that level."""
        n = CUT ** level
        return F.floor(F.col("v") * n) * n + F.floor(F.col("u") * n)

    def box(*names: str) -> list[Column]:
        return [f(c).alias(n) for f, c, n in zip((F.min, F.max, F.min, F.max), "xxyy", names)]

    west, east, south, north = (F.col(c) for c in ("west", "east", "south", "north"))
    left, right, low, high = (F.col(c) for c in ("left", "right", "low", "high"))
    least = _length(F.greatest(left - east, west - right, F.lit(0.0)), F.greatest(low - north, south - high, F.lit(0.0)))
    most = _length(F.greatest(east - left, right - west), F.greatest(north - low, high - south))
    tile = ["tile", "west", "east", "south", "north"]

    asked = _tiled(queries, places).checkpoint()
    at = asked.groupBy("tile").agg(*box(*tile[1:])).withColumns({"cell": F.lit(0).cast("long"), "bound": F.lit(float("inf"))})
    for level in range(1, levels + 1):
        boxes = places.groupBy(cell(level - 1).alias("cell"), cell(level).alias("child")).agg(*box("left", "right", "low", "high"))
        if level <= 2:
            boxes = F.broadcast(boxes)  # at most CUT ** 4 cells exist on the second level
        at = _within(at.join(boxes, "cell").where(least <= F.col("bound"))
                     .select(*tile, F.col("child").alias("cell"), least.alias("least"), most.alias("most")))
    near = places.select(cell(levels).alias("cell"), "nearest", *[F.col(c).alias(n) for c, n in zip("xxyy", ("left", "right", "low", "high"))])
    near = _within(at.join(near, "cell").where(least <= F.col("bound"))
                   .select("tile", "nearest", left.alias("px"), low.alias("py"), least.alias("least"), most.alias("most"))).drop("bound")

    # First the smallest distance, then the key: an aggregation that holds strings would sort all pairs.
    distance = _length(F.col("px") - F.col("x"), F.col("py") - F.col("y"))
    row = ["tile", "row", key, "x", "y"]
    closest = asked.join(near, "tile").groupBy(*row).agg(F.min(distance).alias("distance"))
    return closest.join(near, "tile").where(distance == F.col("distance")) \
        .groupBy(*row, "distance").agg(F.min("nearest").alias("nearest")).select(key, "nearest", "distance")
