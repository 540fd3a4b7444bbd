"""Spatial joins that replace the hand GIS steps of a run.

Points and polygons meet through a grid.  Every polygon is cut into the grid cells
that it touches; a cell keeps the edges that cross it and whether one of its corners is
inside, which is all that the exact tests need there.  A polygon's data thus grows with its
edges and its cells, not with their product.  Every point has one cell, and both sides
are equi-joined on it.  The cell size is a parameter; it should be about the size of
the smaller polygons (blocks), since large polygons then cover more cells.  Dense cells
are split by adaptive execution's skew handling, and points with missing coordinates
get cells that match nothing, spread by a hash instead of gathering under a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.functions import geometry as G

# Grid cell edge in coordinate units (feet): a little larger than a city block.
DEFAULT_CELL = 1000.0


def polygon_cells(polygons: DataFrame, cell: float, prefix: str) -> DataFrame:
    """One row per polygon and grid cell that it touches, without ``rings``.

    Adds the cell (``{prefix}gx``, ``{prefix}gy``), the edges that cross it
    (``{prefix}edges``), whether its lower right corner is inside the polygon
    (``{prefix}inside``), the first vertices of rings in it (``{prefix}corners``), and
    the polygon's box (``{prefix}minx`` ...), which rules out most points cheaply.
    Polygons are cut into rows of cells first, so the rows of a polygon hold
    each of its edges about once, however many cells it covers.
    """
    box = {prefix + name: c for name, c in G.bbox("rings").items()}
    polygons = polygons.withColumns(box)
    columns = [F.col(c) for c in polygons.columns if c != "rings"]
    bands = polygons.select(*columns, F.expr(G.corners_sql("rings")).alias("_corners"), F.explode(F.expr(G.bands_sql("rings", cell))).alias("_band"))
    here = f"filter(_corners, p -> floor(p.x / {cell}) = _cell.gx AND floor(p.y / {cell}) = _band.gy)"
    return (bands.where("size(_band.edges) > 0").withColumn("_cell", F.explode(F.expr(G.cells_sql("_band", cell))))
            .select(*columns, F.col("_cell.gx").alias(prefix + "gx"), F.col("_band.gy").alias(prefix + "gy"),
                    F.col("_cell.inside").alias(prefix + "inside"), F.col("_cell.edges").alias(prefix + "edges"),
                    F.expr(here).alias(prefix + "corners")))


# Cells given to points without coordinates: far below any real cell, spread over
# many values so that such points do not gather in one partition.
_NO_CELL_BASE = -(1 << 50)
_NO_CELL_SPREAD = 1 << 16


def point_cells(points: DataFrame, cell: float) -> DataFrame:
    """Grid cell of every point; a point without coordinates gets a cell no polygon covers."""
    missing = F.col("x").isNull() | F.col("y").isNull()
    spread = F.pmod(F.xxhash64(*points.columns), F.lit(_NO_CELL_SPREAD))
    return (points
            .withColumn("gx", F.when(missing, F.lit(_NO_CELL_BASE) - spread).otherwise(G.cell_of("x", cell)))
            .withColumn("gy", F.when(missing, F.lit(_NO_CELL_BASE)).otherwise(G.cell_of("y", cell))))


def _in_box(prefix: str) -> Column:
    return F.col("x").between(F.col(prefix + "minx"), F.col(prefix + "maxx")) & F.col("y").between(F.col(prefix + "miny"), F.col(prefix + "maxy"))


def _join_points(pts: DataFrame, polys: DataFrame, prefix: str, cell: float) -> DataFrame:
    """Left-join located points to the polygons of their cell that contain them."""
    p = polys.drop(prefix + "corners")
    same_cell = (pts["gx"] == p[prefix + "gx"]) & (pts["gy"] == p[prefix + "gy"])
    return pts.join(p, same_cell & _in_box(prefix) & F.expr(G.in_cell_sql("x", "y", cell, prefix)), "left")


def _by_point(joined: DataFrame, own: list[str], tasks: int | None) -> DataFrame:
    """Deal the rows of each point out together, to so many tasks (None: as Spark sees fit)."""
    return joined if tasks is None else joined.repartition(tasks, *own)


def tag_smallest(points: DataFrame, polygons: DataFrame, key: str, name: str, cell: float = DEFAULT_CELL,
                 tasks: int | None = None) -> DataFrame:
    """Point columns and ``name``: the smallest ``key`` among the polygons holding the point, or null.

    Grouping goes by the point's own columns, not by its cell, so a cell that holds many
    points can be split.
    """
    own = points.columns
    p = polygon_cells(polygons.select(F.col(key).alias("p_key"), "rings"), cell, "p_")
    found = _join_points(point_cells(points, cell), p, "p_", cell).select(*own, "p_key")
    return _by_point(found, own, tasks).groupBy(*own).agg(F.min("p_key").alias(name))


def tag_points(points: DataFrame, blocks: DataFrame | None, zones: DataFrame | None,
               cell: float = DEFAULT_CELL, tasks: int | None = None) -> DataFrame:
    """Tag points (id, x, y) with their block and the keys of every zone holding them.

    Output: the point columns, ``GEOID10`` (smallest containing block, or null)
    when ``blocks`` is given, and ``CNTYNAME, code, CityID`` once per distinct
    key set of the containing zones (one null row if none) when ``zones`` is
    given.  Each side is a left join on the grid cell, so every point is kept;
    a point without coordinates matches nothing.  ``tasks`` keeps the points that one task
    groups bounded (see :func:`apportion.sources.tables.task_count`).
    """
    out = points if blocks is None else tag_smallest(points, blocks, "GEOID10", "GEOID10", cell, tasks)
    if zones is not None:
        z = polygon_cells(zones.select("CNTYNAME", "code", "CityID", "rings"), cell, "z_")
        z = z.select(*[F.col(c).alias("z_" + c) for c in ("CNTYNAME", "code", "CityID")],
                     *[c for c in z.columns if c.startswith("z_")])
        found = _join_points(point_cells(out, cell), z, "z_", cell).select(*out.columns, "z_CNTYNAME", "z_code", "z_CityID")
        out = (_by_point(found, points.columns, tasks).distinct()
               .withColumnRenamed("z_CNTYNAME", "CNTYNAME")
               .withColumnRenamed("z_code", "code")
               .withColumnRenamed("z_CityID", "CityID"))
    return out


def blocks_meeting_zones(blocks: DataFrame, zones: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Block ids whose closed region shares a point with some zone's closed region.

    Both layers meet by grid cell, where only the edges that cross it are compared.
    """
    b = polygon_cells(blocks.select("GEOID10", "rings"), cell, "b_")
    z = polygon_cells(zones.select("rings"), cell, "z_")
    same_cell = (b["b_gx"] == z["z_gx"]) & (b["b_gy"] == z["z_gy"])
    return b.join(z, same_cell & G.regions_meet_in_cell("b_", "z_", cell), "left_semi").select("GEOID10").distinct()


def centroids(blocks: DataFrame) -> DataFrame:
    """Area and centroid of every block polygon."""
    moments = blocks.select("GEOID10", "rings", G.ring_moments("rings").alias("_m"))
    return moments.select("GEOID10", G.region_from_moments("_m", "rings").alias("_c")).select(
        "GEOID10", F.col("_c.area").alias("area"), F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))


def overlap_areas(blocks: DataFrame, zones: DataFrame, least: float, cell: float = DEFAULT_CELL) -> DataFrame:
    """Shared area of every block and zone that share more than ``least``, with the area of each.

    Pairs come from common grid cells; each pair's area is then summed over its edges.
    """
    def layer(polygons: DataFrame, key: str, prefix: str) -> tuple[DataFrame, DataFrame]:
        cells = polygon_cells(polygons.select(key, "rings"), cell, prefix).select(key, prefix + "gx", prefix + "gy")
        moments = polygons.select(key, "rings", G.ring_moments("rings").alias("_m"))
        return cells, moments.select(key, F.expr(G.signed_edges_sql("rings", "_m")).alias(prefix + "edges"),
                                     G.region_from_moments("_m", "rings")["area"].alias(prefix + "area"))

    (b_cells, b), (z_cells, z) = layer(blocks, "GEOID10", "b_"), layer(zones, "zone_id", "z_")
    pairs = b_cells.join(z_cells, (F.col("b_gx") == F.col("z_gx")) & (F.col("b_gy") == F.col("z_gy"))).select("GEOID10", "zone_id").distinct()
    # blocks are small; the zones' long edge arrays come last and are not shuffled again
    return (pairs.join(b, "GEOID10").join(z, "zone_id")
            .select("GEOID10", "zone_id", F.expr(G.shared_area_sql("b_edges", "z_edges")).alias("overlap_area"), "b_area", "z_area")
            .where(F.col("overlap_area") > least))
