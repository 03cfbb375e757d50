"""Exact nearest-cell assignment as a distributed join.

Points (plots, fires) are matched to the nearest centre of a set of grid
cells by plane distance, with no distance limit and ties going to the
smallest cell key.  A k-d tree does not distribute, so the search is a
bucketed equi-join:

* both sides are bucketed into squares of side ``s``; each square lists the
  cells of the 3 x 3 squares around it, so every point meets all cells of its
  neighbourhood in one row of an equi-join, and points are never multiplied;
* each point keeps the least ``(d2, key...)`` of the list, which breaks ties by key;
* a winner at distance <= ``s`` is certain, because any cell that close lies
  in the neighbourhood.

Points without a certain winner are far from all cells.  They go down a tree
of ever smaller squares, each with the bounds of its cells, and keep only the
squares that may hold the nearest cell: those no farther at their near side
than the best square at its far side.  So a far point meets a few squares of
each size and the cells of the last few, however many cells there are.

Only distinct coordinate pairs are searched, and in practice almost all are
settled in the first step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braise.runtime import written


def _neighbour_cells(cells: DataFrame, cx: str, cy: str, size: float) -> DataFrame:
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    return (cells
            .withColumn("__dx", F.explode(offsets))
            .withColumn("__dy", F.explode(offsets))
            .withColumn("__bx", F.floor(F.col(cx) / F.lit(size)) + F.col("__dx"))
            .withColumn("__by", F.floor(F.col(cy) / F.lit(size)) + F.col("__dy"))
            .drop("__dx", "__dy"))


def _round(points: DataFrame, cells: DataFrame, px: str, py: str, cx: str, cy: str,
           keys: Sequence[str], size: float) -> DataFrame:
    """Best candidate per point among the cells of its 3 x 3 neighbourhood; NULL when there is none."""
    pts = points.withColumns({
        "__bx": F.floor(F.col(px) / F.lit(size)),
        "__by": F.floor(F.col(py) / F.lit(size)),
    })
    near = (_neighbour_cells(cells, cx, cy, size).groupBy("__bx", "__by")
            .agg(F.collect_list(F.struct(cx, cy, *keys)).alias("__near")))

    def candidate(cell):
        d2 = (F.col(px) - cell[cx]) ** 2 + (F.col(py) - cell[cy]) ** 2
        return F.struct(d2.alias("d2"), *[cell[k].alias(k) for k in keys])

    return (pts.join(near, ["__bx", "__by"], "left")
            .select(px, py, F.array_min(F.transform("__near", candidate)).alias("__best")))


def _squares(cells: DataFrame, size: float, branch: int, levels: int) -> DataFrame:
    """Occupied squares of every level with the bounds of their cells, their own place and that of the square above.

    Squares of level 0 have the side ``size``, those of each further level are ``branch`` times as wide.
    """
    place = {c: F.floor(F.col(f"__c{c}") / F.lit(size)) for c in "xy"}
    above = {c: F.floor(F.col(f"__b{c}") / F.lit(branch)) for c in "xy"}
    return (cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
            .groupBy("level", *(F.floor(v / F.pow(F.lit(branch), "level")).alias(f"__b{c}") for c, v in place.items()))
            .agg(F.min("__cx").alias("x0"), F.max("__cx").alias("x1"), F.min("__cy").alias("y0"), F.max("__cy").alias("y1"))
            .select("*", *(v.alias(f"__u{c}") for c, v in above.items())))


def _search_tree(points: DataFrame, cells: DataFrame, keys: Sequence[str], size: float, branch: int, extent: float) -> DataFrame:
    """The nearest cell of each point, found from the widest squares down; ``extent`` is that of the cells."""
    levels = 1
    while size * branch ** (levels - 1) < extent:
        levels += 1
    squares = written(_squares(cells, size, branch, levels), "squares")
    px, py = F.col("__px"), F.col("__py")
    near = (F.greatest(F.col("x0") - px, px - F.col("x1"), F.lit(0.0)) ** 2
            + F.greatest(F.col("y0") - py, py - F.col("y1"), F.lit(0.0)) ** 2)
    far = (F.greatest(F.abs(px - F.col("x0")), F.abs(px - F.col("x1"))) ** 2
           + F.greatest(F.abs(py - F.col("y0")), F.abs(py - F.col("y1"))) ** 2)
    # The widest squares are at most two by two.
    met = points.crossJoin(F.broadcast(squares.where(F.col("level") == levels - 1)))
    for level in reversed(range(levels)):
        if level < levels - 1:
            below = squares.where(F.col("level") == level)
            met = kept.join(below, (kept["sx"] == below["__ux"]) & (kept["sy"] == below["__uy"]))
        kept = (met.select("__px", "__py", F.struct("__bx", "__by", near.alias("near")).alias("square"), far.alias("far"))
                .groupBy("__px", "__py").agg(F.collect_list("square").alias("squares"), F.min("far").alias("far"))
                .select("__px", "__py", "far", F.explode("squares").alias("square")).where("square.near <= far")
                .select("__px", "__py", F.col("square.__bx").alias("sx"), F.col("square.__by").alias("sy")))
    placed = cells.select("*", *(F.floor(F.col(f"__c{c}") / F.lit(size)).alias(f"s{c}") for c in "xy"))
    d2 = (px - F.col("__cx")) ** 2 + (py - F.col("__cy")) ** 2
    return (kept.join(placed, ["sx", "sy"]).groupBy("__px", "__py")
            .agg(F.min(F.struct(d2.alias("d2"), *[F.col(k) for k in keys])).alias("__best")))


def nearest_cell(points: DataFrame, cells: DataFrame, x: str, y: str, keys: Sequence[str] = ("LAMBX", "LAMBY"),
                 cell_x: str = "X_L93", cell_y: str = "Y_L93", dist_col: str = "DIST_MAILLE_M",
                 bucket_m: float = 8000.0, branch: int = 4) -> DataFrame:
    """Add the nearest cell's keys and the distance to every point with both coordinates.

    Points missing a coordinate keep NULL keys and distance.  ``cells`` must
    hold the key columns and the cell centre in the points' coordinate system.
    """
    keys = list(keys)
    cells = cells.select(*keys, F.col(cell_x).alias("__cx"), F.col(cell_y).alias("__cy")).where(
        F.col("__cx").isNotNull() & F.col("__cy").isNotNull() & ~F.isnan("__cx") & ~F.isnan("__cy"))
    located = (F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y)))
    # The points are read twice (search, join back), so they are computed once.
    points = written(points, "points")
    coords = written(points.where(located).select(F.col(x).alias("__px"), F.col(y).alias("__py")).distinct(), "places")

    ext = cells.agg(F.min("__cx"), F.max("__cx"), F.min("__cy"), F.max("__cy")).first()
    base = points.drop(*[c for c in keys + [dist_col] if c in points.columns])
    if ext[0] is None:
        return base.withColumns({**{k: F.lit(None).cast(cells.schema[k].dataType) for k in keys},
                                 dist_col: F.lit(None).cast("double")})
    size = float(bucket_m)
    best = written(_round(coords, cells, "__px", "__py", "__cx", "__cy", keys, size), "nearest")
    certain = F.col("__best").isNotNull() & (F.col("__best.d2") <= F.lit(size * size))
    solved, pending = best.where(certain), best.where(~certain).select("__px", "__py")
    if not pending.isEmpty():
        extent = max(ext[1] - ext[0], ext[3] - ext[2])
        # Far points are few but meet many squares each, so their number of tasks must not follow from their own size.
        pending = pending.repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "__px", "__py")
        solved = solved.unionByName(written(_search_tree(pending, cells, keys, size, branch, extent), "nearest"))
    solved = solved.select(
        "__px", "__py", *[F.col(f"__best.{k}").alias(k) for k in keys],
        F.sqrt(F.col("__best.d2")).alias(dist_col))
    joined = base.join(solved, (F.col(x) == F.col("__px")) & (F.col(y) == F.col("__py")), "left")
    return joined.drop("__px", "__py")
