"""Planar geometry as Spark SQL expressions over polygon columns.

A polygon is ``array<array<struct<x: double, y: double>>>``: closed rings whose
last point repeats the first.  A point is inside when it lies inside an odd
number of the rings (even-odd rule), so holes and separate shells need no
special handling.  A point on a ring is judged as if moved right by a tiny
amount and up by a far tinier one; that makes polygons that tile the plane
share no point.  In ray-casting terms: an edge counts when it straddles the
point's height half-open (one end strictly above, the other not) and the point
is strictly left of the crossing.  The side test is a cross product of
differences, so axis-aligned edges are judged exactly.

All expressions use built-in higher-order functions (``aggregate``,
``transform``, ``exists``), evaluated inside Spark tasks without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edge_count(px: str, py: str, ring: str, tag: str = "") -> str:
    """Number of edges of one ring crossed by the rightward ray from (px, py)."""
    i = f"ei{tag}"
    a = f"{ring}[{i}]"
    b = f"{ring}[{i} + 1]"
    cross = f"(({b}.x - {a}.x) * ({py} - {a}.y) - ({px} - {a}.x) * ({b}.y - {a}.y))"
    return (
        f"size(filter(sequence(0, greatest(size({ring}) - 2, 0)), {i} -> {i} + 1 < size({ring}) "
        f"AND (({a}.y > {py}) <> ({b}.y > {py})) "
        f"AND (CASE WHEN {b}.y > {a}.y THEN {cross} > 0 ELSE {cross} < 0 END)))"
    )


def crossings_sql(px: str, py: str, rings: str, tag: str = "") -> str:
    """SQL: total ray crossings of all rings; odd means inside.

    ``tag`` makes the lambda variable names unique when the expression is nested
    in another lambda whose variables appear in ``px`` or ``py``.
    """
    r = f"cr{tag}"
    return f"aggregate({rings}, 0, (acc{tag}, {r}) -> acc{tag} + {_edge_count(px, py, r, tag)})"


def bbox(rings: str) -> dict[str, Column]:
    """Bounding box of a polygon as four columns (minx, miny, maxx, maxy)."""
    return {f"{end}{axis}": F.expr(f"array_{end}(transform(flatten({rings}), p -> p.{axis}))") for axis in "xy" for end in ("min", "max")}


def cell_of(v: str, cell: float) -> Column:
    return F.expr(f"CAST(floor({v} / {cell}) AS BIGINT)")


def edges_sql(rings: str) -> str:
    """SQL: all edges of a polygon as structs (ax, ay, bx, by)."""
    return (
        f"flatten(transform({rings}, r -> transform("
        f"filter(sequence(0, greatest(size(r) - 2, 0)), i -> i + 1 < size(r)), "
        f"i -> named_struct('ax', r[i].x, 'ay', r[i].y, 'bx', r[i + 1].x, 'by', r[i + 1].y))))"
    )


def _cross(e: str, qx: str, qy: str) -> str:
    """SQL: which side of edge e a point lies on, as the sign of a cross product."""
    return f"(({e}.bx - {e}.ax) * ({qy} - {e}.ay) - ({qx} - {e}.ax) * ({e}.by - {e}.ay))"


def _right_of_corner(e: str, x: str, y: str) -> str:
    """SQL: an edge that spans height y crosses it right of x; ends on one side of x decide alone."""
    return (f"(CASE WHEN ({e}.ax > {x}) = ({e}.bx > {x}) THEN {e}.ax > {x} "
            f"WHEN {e}.by > {e}.ay THEN {_cross(e, x, y)} > 0 ELSE {_cross(e, x, y)} < 0 END)")


def _above_corner(e: str, x: str, y: str) -> str:
    """SQL: an edge that spans x passes above height y there; the same side test as :func:`_right_of_corner`."""
    return (f"(CASE WHEN ({e}.ay > {y}) = ({e}.by > {y}) THEN {e}.ay > {y} "
            f"WHEN {_cross(e, x, y)} = 0 THEN ({e}.by > {e}.ay) = ({e}.bx > {e}.ax) "
            f"WHEN {e}.bx > {e}.ax THEN {_cross(e, x, y)} < 0 ELSE {_cross(e, x, y)} > 0 END)")


def bands_sql(rings: str, cell: float) -> str:
    """SQL: the rows of grid cells that a polygon's edges touch, each with these edges.

    An edge carries the first and last column (from, to) that it touches in the row,
    a little too many rather than too few.
    """
    rows = (f"transform({edges_sql(rings)}, e -> named_struct('e', e, 'low', CAST(floor(least(e.ay, e.by) / {cell}) AS BIGINT), "
            f"'high', CAST(floor(greatest(e.ay, e.by) / {cell}) AS BIGINT)))")
    at = lambda y: f"CASE WHEN r.e.ay = r.e.by THEN r.e.ax ELSE r.e.ax + ({y} - r.e.ay) * (r.e.bx - r.e.ax) / (r.e.by - r.e.ay) END"
    below = at(f"greatest(least(r.e.ay, r.e.by), gy * {cell}D)")
    above = f"CASE WHEN r.e.ay = r.e.by THEN r.e.bx ELSE {at(f'least(greatest(r.e.ay, r.e.by), (gy + 1) * {cell}D)')} END"
    cut = (f"transform(filter(a, r -> r.low <= gy AND r.high >= gy), r -> transform(array(named_struct('p', {below}, 'q', {above})), "
           f"x -> named_struct('ax', r.e.ax, 'ay', r.e.ay, 'bx', r.e.bx, 'by', r.e.by, "
           f"'from', CAST(ceil(least(x.p, x.q) / {cell} - 1e-6) AS BIGINT) - 1, "
           f"'to', CAST(floor(greatest(x.p, x.q) / {cell} + 1e-6) AS BIGINT)))[0])")
    return (f"flatten(transform(array({rows}), a -> transform(CASE WHEN size(a) > 0 THEN "
            f"sequence(array_min(transform(a, r -> r.low)), array_max(transform(a, r -> r.high))) ELSE array() END, "
            f"gy -> named_struct('gy', gy, 'edges', {cut}))))")


def cells_sql(band: str, cell: float) -> str:
    """SQL: the cells of a row that a polygon touches: column, whether the lower right corner is inside, edges."""
    x, y = f"((gx + 1) * {cell}D)", f"({band}.gy * {cell}D)"
    inside = f"size(filter({band}.edges, e -> (e.ay > {y}) <> (e.by > {y}) AND {_right_of_corner('e', x, y)})) % 2 = 1"
    return (f"filter(transform(sequence(array_min(transform({band}.edges, e -> e.from)), array_max(transform({band}.edges, e -> e.to))), "
            f"gx -> named_struct('gx', gx, 'inside', {inside}, 'edges', filter({band}.edges, e -> e.from <= gx AND e.to >= gx))), "
            f"c -> c.inside OR size(c.edges) > 0)")


def in_cell_sql(px: str, py: str, cell: float, prefix: str, tag: str = "c") -> str:
    """SQL: a point inside the polygon, from what one grid cell keeps of it ({prefix}gx, gy, inside, edges).

    The way from the cell's lower right corner up its right border and then left to the
    point crosses only edges of the cell; each crossing changes sides.
    """
    e, x, y = f"e{tag}", f"(({prefix}gx + 1) * {cell}D)", f"({prefix}gy * {cell}D)"
    across = (f"(({e}.ay > {py}) <> ({e}.by > {py}) AND (CASE WHEN {e}.by > {e}.ay THEN {_cross(e, px, py)} > 0 "
              f"ELSE {_cross(e, px, py)} < 0 END) <> {_right_of_corner(e, x, py)})")
    up = f"(({e}.ax > {x}) <> ({e}.bx > {x}) AND {_above_corner(e, x, y)} <> {_above_corner(e, x, py)})"
    return f"({prefix}inside <> (size(filter({prefix}edges, {e} -> {across} <> {up})) % 2 = 1))"


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"sign(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _on_segment(ax, ay, bx, by, qx, qy) -> str:
    return (f"({qx} >= least({ax}, {bx}) AND {qx} <= greatest({ax}, {bx}) "
            f"AND {qy} >= least({ay}, {by}) AND {qy} <= greatest({ay}, {by}))")


def segments_touch_sql(e: str, f: str) -> str:
    """SQL: closed segments e and f share at least one point (touching counts)."""
    p1x, p1y, p2x, p2y = f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by"
    q1x, q1y, q2x, q2y = f"{f}.ax", f"{f}.ay", f"{f}.bx", f"{f}.by"
    d1 = _orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = _orient(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = _orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = _orient(p1x, p1y, p2x, p2y, q2x, q2y)
    return (
        f"(({d1} * {d2} < 0 AND {d3} * {d4} < 0)"
        f" OR ({d1} = 0 AND {_on_segment(q1x, q1y, q2x, q2y, p1x, p1y)})"
        f" OR ({d2} = 0 AND {_on_segment(q1x, q1y, q2x, q2y, p2x, p2y)})"
        f" OR ({d3} = 0 AND {_on_segment(p1x, p1y, p2x, p2y, q1x, q1y)})"
        f" OR ({d4} = 0 AND {_on_segment(p1x, p1y, p2x, p2y, q2x, q2y)}))"
    )


def corners_sql(rings: str) -> str:
    """SQL: the first vertex of every ring."""
    return f"transform(filter({rings}, r -> size(r) > 0), r -> r[0])"


def regions_meet_in_cell(a: str, b: str, cell: float) -> Column:
    """Column: what one grid cell keeps of two polygons shows that their closed regions share a point.

    Either two boundary edges share a point, or, with disjoint boundaries, some
    ring of one lies inside the other, which one vertex of each ring shows in its
    cell.  A polygon lying wholly in the other's hole fails both tests.
    """
    near = ("least(e.ax, e.bx) <= greatest(f.ax, f.bx) AND least(f.ax, f.bx) <= greatest(e.ax, e.bx) AND "
            "least(e.ay, e.by) <= greatest(f.ay, f.by) AND least(f.ay, f.by) <= greatest(e.ay, e.by)")
    edges_meet = f"exists({a}edges, e -> exists({b}edges, f -> {near} AND {segments_touch_sql('e', 'f')}))"
    a_in_b = f"exists({a}corners, p -> {in_cell_sql('p.x', 'p.y', cell, b, 'g')})"
    b_in_a = f"exists({b}corners, q -> {in_cell_sql('q.x', 'q.y', cell, a, 'h')})"
    return F.expr(f"({edges_meet}) OR {a_in_b} OR {b_in_a}")


# Distance of the point just inside a ring from its edge, as a share of the edge's length.
NUDGE = 1e-6


def ring_moments(rings: str) -> Column:
    """Column array of struct(a, mx, my, hole) per ring: signed area, first moments, hole flag.

    Moments are taken relative to the polygon's first vertex, for precision.  A
    ring nested in an odd number of the polygon's other rings is a hole.  It is
    judged at a point just inside it, beside the middle of its first edge, since
    its vertices may lie on other rings.
    """
    x0, y0 = f"{rings}[0][0].x", f"{rings}[0][0].y"
    terms = (
        "transform(filter(sequence(0, greatest(size(r) - 2, 0)), k -> k + 1 < size(r)), k -> "
        f"named_struct('x1', r[k].x - {x0}, 'y1', r[k].y - {y0}, "
        f"'x2', r[k + 1].x - {x0}, 'y2', r[k + 1].y - {y0}))"
    )
    cross = "(t.x1 * t.y2 - t.x2 * t.y1)"
    turn = f"sign(aggregate({terms}, 0D, (acc, t) -> acc + {cross}))"
    edges = "filter(sequence(0, greatest(size(r) - 2, 0)), k -> k + 1 < size(r) AND (r[k].x <> r[k + 1].x OR r[k].y <> r[k + 1].y))"
    inner = (f"transform(array(named_struct('s', {turn} * {NUDGE}D, 'k', coalesce(get({edges}, 0), 0))), n -> named_struct("
             "'x', (r[n.k].x + r[n.k + 1].x) / 2 - n.s * (r[n.k + 1].y - r[n.k].y), "
             "'y', (r[n.k].y + r[n.k + 1].y) / 2 + n.s * (r[n.k + 1].x - r[n.k].x)))[0]")
    depth = (f"transform(array({inner}), m -> size(filter(sequence(0, size({rings}) - 1), j -> j <> i AND "
             f"({crossings_sql('m.x', 'm.y', f'array({rings}[j])', tag='d')}) % 2 = 1)))[0]")
    return F.expr(
        f"transform({rings}, (r, i) -> named_struct("
        f"'a', aggregate({terms}, 0D, (acc, t) -> acc + {cross}) / 2, "
        f"'mx', aggregate({terms}, 0D, (acc, t) -> acc + (t.x1 + t.x2) * {cross}) / 6, "
        f"'my', aggregate({terms}, 0D, (acc, t) -> acc + (t.y1 + t.y2) * {cross}) / 6, "
        f"'hole', CASE WHEN size({rings}) > 1 THEN {depth} % 2 = 1 ELSE false END))"
    )


def region_from_moments(moments: str, rings: str) -> Column:
    """Column struct(area, cx, cy) of the region from ``ring_moments``.

    Shells add their absolute area and holes subtract it, whatever the drawing
    direction; moments follow the same signs.
    """
    x0, y0 = f"{rings}[0][0].x", f"{rings}[0][0].y"
    w = "(CASE WHEN q.hole THEN -1D ELSE 1D END)"
    s = "(CASE WHEN q.a < 0 THEN -1D ELSE 1D END)"
    area = f"aggregate({moments}, 0D, (acc, q) -> acc + {w} * abs(q.a))"
    mx = f"aggregate({moments}, 0D, (acc, q) -> acc + {w} * {s} * q.mx)"
    my = f"aggregate({moments}, 0D, (acc, q) -> acc + {w} * {s} * q.my)"
    # a degenerate polygon (zero area) has no centroid: try_divide gives null
    return F.expr(f"named_struct('area', abs({area}), 'cx', try_divide({mx}, {area}) + {x0}, "
                  f"'cy', try_divide({my}, {area}) + {y0})")


def signed_edges_sql(rings: str, moments: str) -> str:
    """SQL: the edges of a region from left to right, with the sign of the ground below them.

    Adding up the ground below all edges with these signs gives the region: the upper
    edges of shells count 1, the lower ones -1, and those of holes the other way round.
    """
    sign = f"(CASE WHEN {moments}[i].hole = ({moments}[i].a < 0) THEN -1D ELSE 1D END)"
    return (f"flatten(transform({rings}, (r, i) -> transform(filter(sequence(0, greatest(size(r) - 2, 0)), "
            f"k -> k + 1 < size(r) AND r[k].x <> r[k + 1].x), k -> CASE WHEN r[k].x < r[k + 1].x "
            f"THEN named_struct('lx', r[k].x, 'ly', r[k].y, 'rx', r[k + 1].x, 'ry', r[k + 1].y, 's', {sign}) "
            f"ELSE named_struct('lx', r[k + 1].x, 'ly', r[k + 1].y, 'rx', r[k].x, 'ry', r[k].y, 's', -{sign}) END)))")


def shared_area_sql(a: str, b: str) -> str:
    """SQL: area that two regions share, from their signed edges.

    The ground below both of two edges is the integral of the lower one over the range
    that they share; its signed sum over all pairs of edges is the shared area.
    Heights are taken from the first edge, for precision.
    """
    at = lambda e, x: f"({e}.ly - y0 + ({x} - {e}.lx) * ({e}.ry - {e}.ly) / ({e}.rx - {e}.lx))"
    spans = f"filter({b}, f -> f.lx < e.rx AND f.rx > e.lx)"
    ends = "named_struct('l', greatest(e.lx, f.lx), 'r', least(e.rx, f.rx))"
    heights = (f"transform(array({ends}), g -> named_struct('w', g.r - g.l, 'sum', {at('e', 'g.l')} + {at('e', 'g.r')} + {at('f', 'g.l')} + {at('f', 'g.r')}, "
               f"'dl', {at('e', 'g.l')} - {at('f', 'g.l')}, 'dr', {at('e', 'g.r')} - {at('f', 'g.r')}))[0]")
    apart = "(CASE WHEN h.dl * h.dr < 0 THEN (h.dl * h.dl + h.dr * h.dr) / (abs(h.dl) + abs(h.dr)) ELSE abs(h.dl + h.dr) END)"
    below = f"transform(array({heights}), h -> h.w * (h.sum - {apart}) / 4)[0]"
    return (f"coalesce(aggregate(transform({a}, e -> aggregate(transform({spans}, f -> e.s * f.s * {below}), 0D, (t, v) -> t + v)), "
            f"0D, (t, v) -> t + v), 0D)").replace("y0", f"{a}[0].ly")
