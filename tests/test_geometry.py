"""Spatial joins against a brute-force check written in plain Python.

The brute force tests every point against every polygon with the same rules:
even-odd ray casting, and a point on a ring judged as if moved a tiny step right
and a far tinier one up.  Shapes in the first tests are made up for the test.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from compare import data_dir

from apportion.operators import spatial as S


def inside(px, py, rings) -> bool:
    """Even-odd ray casting with exact rational arithmetic."""
    px, py = Fraction(px), Fraction(py)
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
            if (ay > py) != (by > py):
                x = ax + (py - ay) * (bx - ax) / (by - ay)
                if px < x:
                    crossings += 1
    return crossings % 2 == 1


def square(x, y, s, clockwise=True):
    pts = [(x, y), (x, y + s), (x + s, y + s), (x + s, y), (x, y)]
    return pts if clockwise else pts[::-1]


def rings_of(row):
    return [[(p["x"], p["y"]) for p in r] for r in row]


def as_struct(rings):
    return [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]


# Made-up blocks: a 2 x 2 tiling of 100-foot squares, where b00 has a hole filled
# by island block i1, plus a block with two separate shells and a concave block.
BLOCKS = {
    "b00": [square(0, 0, 100), square(40, 40, 20, clockwise=False)],
    "b01": [square(100, 0, 100)],
    "b10": [square(0, 100, 100)],
    "b11": [square(100, 100, 100)],
    "i1": [square(40, 40, 20)],
    "two": [square(300, 0, 50), square(400, 0, 50)],
    "ell": [[(500, 0), (500, 100), (550, 100), (550, 50), (600, 50), (600, 0), (500, 0)]],
    "flat": [[(700, 0), (700, 100), (700, 0)]],
}

POINTS = [
    (1, 10.0, 10.0), (2, 50.0, 50.0), (3, 100.0, 50.0), (4, 100.0, 100.0), (5, 40.0, 50.0),
    (6, 199.0, 199.0), (7, 200.0, 150.0), (8, 325.0, 25.0), (9, 375.0, 25.0), (10, 575.0, 75.0),
    (11, 525.0, 75.0), (12, None, 5.0), (13, -5.0, -5.0), (14, 60.0, 60.0), (15, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def shapes(spark):
    blocks = spark.createDataFrame([(k, as_struct(v)) for k, v in BLOCKS.items()],
                                   "GEOID10 string, rings array<array<struct<x: double, y: double>>>")
    points = spark.createDataFrame(POINTS, "parcel_id long, x double, y double")
    return blocks, points


def brute_block(px, py, blocks):
    if px is None or py is None:
        return None
    hits = sorted(k for k, rings in blocks.items() if inside(px, py, rings))
    return hits[0] if hits else None


def test_points_in_blocks_made_up(shapes):
    blocks, points = shapes
    got = {r.parcel_id: r.GEOID10 for r in S.tag_points(points, blocks, None, cell=70.0).collect()}
    want = {p: brute_block(x, y, BLOCKS) for p, x, y in POINTS}
    assert got == want
    assert got[2] == "i1"        # inside the island, not the block around it
    assert got[3] == "b01"       # on a shared edge: moved right
    assert got[4] == "b11"       # on a shared corner: moved right and up
    assert got[5] == "i1"        # on the island's left edge
    assert got[9] is None        # between the two shells
    assert got[11] == "ell"      # inside the concave part's arm
    assert got[10] is None       # in the notch of the concave block


def test_centroids_made_up(shapes):
    blocks, _ = shapes
    got = {r.GEOID10: (r.area, r.cx, r.cy) for r in S.centroids(blocks).collect()}
    assert got["b00"][0] == pytest.approx(10000 - 400)
    assert got["b00"][1:] == pytest.approx((50.0, 50.0))
    assert got["two"] == pytest.approx((5000.0, 375.0, 25.0))
    ell_area = 100 * 50 + 50 * 50
    ell_cx = (5000 * 525 + 2500 * 575) / ell_area
    ell_cy = (5000 * 50 + 2500 * 25) / ell_area
    assert got["ell"] == pytest.approx((ell_area, ell_cx, ell_cy))
    assert got["flat"] == (0.0, None, None)      # degenerate: no area, no centroid


def test_centroids_of_touching_rings(spark):
    # made up: two shells that share an edge, and a hole that touches its shell's corner
    shapes = {"shells": [square(0, 0, 100), [(100, 0), (100, 100), (150, 100), (150, 0), (100, 0)]],
              "hole": [square(0, 0, 100), [(0, 0), (40, 10), (40, 40), (10, 40), (0, 0)]]}
    blocks = spark.createDataFrame([(k, as_struct(v)) for k, v in shapes.items()],
                                   "GEOID10 string, rings array<array<struct<x: double, y: double>>>")
    got = {r.GEOID10: (r.area, r.cx, r.cy) for r in S.centroids(blocks).collect()}
    assert got["shells"] == pytest.approx((15000, 75, 50))
    assert got["hole"][0] == pytest.approx(10000 - 1200)


def test_regions_meet_made_up(spark):
    zones = spark.createDataFrame(
        [(1, "K", "A", 1, as_struct([square(200, 0, 50)])),           # touches b01 along an edge
         (2, "K", "B", 2, as_struct([square(45, 45, 5)])),            # inside the hole: only i1
         (3, "K", "C", 3, as_struct([square(90, 190, 200)])),         # overlaps b10 and b11
         (4, "K", "D", 4, as_struct([square(390, -10, 80)]))],        # holds the second shell of "two"
        "zone_id long, CNTYNAME string, code string, CityID long, "
        "rings array<array<struct<x: double, y: double>>>")
    blocks = spark.createDataFrame([(k, as_struct(v)) for k, v in BLOCKS.items()],
                                   "GEOID10 string, rings array<array<struct<x: double, y: double>>>")
    got = sorted(r.GEOID10 for r in S.blocks_meeting_zones(blocks, zones, cell=70.0).collect())
    assert got == ["b01", "b10", "b11", "i1", "two"]


def _segments_touch(p1, p2, q1, q2) -> bool:
    def orient(a, b, c):
        v = (Fraction(b[0]) - Fraction(a[0])) * (Fraction(c[1]) - Fraction(a[1])) - \
            (Fraction(b[1]) - Fraction(a[1])) * (Fraction(c[0]) - Fraction(a[0]))
        return (v > 0) - (v < 0)

    def on(a, b, q):
        return min(a[0], b[0]) <= q[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= q[1] <= max(a[1], b[1])

    d1, d2, d3, d4 = orient(q1, q2, p1), orient(q1, q2, p2), orient(p1, p2, q1), orient(p1, p2, q2)
    if d1 * d2 < 0 and d3 * d4 < 0:
        return True
    return ((d1 == 0 and on(q1, q2, p1)) or (d2 == 0 and on(q1, q2, p2))
            or (d3 == 0 and on(p1, p2, q1)) or (d4 == 0 and on(p1, p2, q2)))


def meet(a, b) -> bool:
    ea = [(r[i], r[i + 1]) for r in a for i in range(len(r) - 1)]
    eb = [(r[i], r[i + 1]) for r in b for i in range(len(r) - 1)]
    if any(_segments_touch(p1, p2, q1, q2) for p1, p2 in ea for q1, q2 in eb):
        return True
    return any(inside(*r[0], b) for r in a) or any(inside(*r[0], a) for r in b)


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.001")
    return {n: spark.read.parquet(f"{d}/{n}.parquet") for n in ("parcel_points", "block_shapes", "zone_shapes")}


def test_points_in_blocks_and_zones_table(tables):
    blocks = {r.GEOID10: rings_of(r.rings) for r in tables["block_shapes"].collect()}
    zones = [((r.CNTYNAME, r.code, r.CityID), rings_of(r.rings)) for r in tables["zone_shapes"].collect()]
    points = [(r.parcel_id, r.x, r.y) for r in tables["parcel_points"].collect()]
    tagged = S.tag_points(tables["parcel_points"].select("parcel_id", "x", "y"),
                          tables["block_shapes"], tables["zone_shapes"]).collect()
    got = sorted(((r.parcel_id, r.GEOID10, r.CNTYNAME, r.code, r.CityID) for r in tagged), key=repr)
    want = []
    for pid, x, y in points:
        b = brute_block(x, y, blocks)
        keys = set()
        if x is not None and y is not None:
            keys = {k for k, rings in zones if inside(x, y, rings)}
        for k in (keys or {(None, None, None)}):
            want.append((pid, b, *k))
    assert got == sorted(want, key=repr)


def test_blocks_meeting_zones_table(tables):
    blocks = {r.GEOID10: rings_of(r.rings) for r in tables["block_shapes"].collect()}
    zones = [rings_of(r.rings) for r in tables["zone_shapes"].collect()]
    got = sorted(r.GEOID10 for r in S.blocks_meeting_zones(tables["block_shapes"], tables["zone_shapes"]).collect())
    want = sorted(k for k, rings in blocks.items() if any(meet(rings, z) for z in zones))
    assert got == want


def test_centroids_table(tables):
    def region(rings):
        area = mx = my = 0.0
        for i, r in enumerate(rings):
            a = sum(r[k][0] * r[k + 1][1] - r[k + 1][0] * r[k][1] for k in range(len(r) - 1)) / 2
            cx = sum((r[k][0] + r[k + 1][0]) * (r[k][0] * r[k + 1][1] - r[k + 1][0] * r[k][1])
                     for k in range(len(r) - 1)) / 6
            cy = sum((r[k][1] + r[k + 1][1]) * (r[k][0] * r[k + 1][1] - r[k + 1][0] * r[k][1])
                     for k in range(len(r) - 1)) / 6
            depth = sum(inside(*r[0], [o]) for j, o in enumerate(rings) if j != i)
            sign = -1 if depth % 2 else 1
            s = 1 if a >= 0 else -1
            area += sign * abs(a)
            mx += sign * s * cx
            my += sign * s * cy
        return area, mx / area, my / area

    got = {r.GEOID10: (r.area, r.cx, r.cy) for r in S.centroids(tables["block_shapes"]).collect()}
    for r in tables["block_shapes"].collect():
        a, cx, cy = region(rings_of(r.rings))
        ga, gx, gy = got[r.GEOID10]
        assert math.isclose(ga, a, rel_tol=1e-9)
        assert math.isclose(gx, cx, abs_tol=1e-6) and math.isclose(gy, cy, abs_tol=1e-6)


def _coast(n, radius, centre, seed):
    """A made-up jagged ring of n edges with whole coordinates."""
    rng = np.random.default_rng(seed)
    angles, reach = np.arange(n) * 2 * np.pi / n, radius * rng.uniform(.9, 1, n)
    ring = np.stack([centre[0] + reach * np.cos(angles), centre[1] + reach * np.sin(angles)], axis=1).round().astype(int)
    return [tuple(map(int, p)) for p in [*ring, ring[0]]]


def _inside_whole(px, py, rings):
    """Even-odd ray casting for whole coordinates, exact."""
    crossings = 0
    for ring in rings:
        (ax, ay), (bx, by) = np.array(ring[:-1], np.int64).T, np.array(ring[1:], np.int64).T
        side = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        crossings += int((((ay > py) != (by > py)) & np.where(by > ay, side > 0, side < 0)).sum())
    return crossings % 2 == 1


def _edges_meet(a, b) -> bool:
    """Whether two rings with whole coordinates share a point, exact."""
    p, q = np.array(a, np.int64)[:, None], np.array(b, np.int64)[None]
    turn = lambda a, b, c: np.sign((b - a)[..., 0] * (c - a)[..., 1] - (b - a)[..., 1] * (c - a)[..., 0])
    between = lambda a, b, c: ((np.minimum(a, b) <= c) & (c <= np.maximum(a, b))).all(axis=-1)
    p1, p2, q1, q2 = p[:-1], p[1:], q[:, :-1], q[:, 1:]
    sides = turn(q1, q2, p1), turn(q1, q2, p2), turn(p1, p2, q1), turn(p1, p2, q2)
    on = [(side == 0) & between(*ends) for side, ends in zip(sides, ((q1, q2, p1), (q1, q2, p2), (p1, p2, q1), (p1, p2, q2)))]
    return bool(((sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0) | np.logical_or.reduce(on)).any())


def test_detailed_polygons(spark):
    zones = {1: [_coast(10_000, 60_000, (0, 0), 1), _coast(3_000, 9_000, (5_000, 5_000), 2)[::-1]], 2: [_coast(10_000, 50_000, (90_000, 0), 3)]}
    rng = np.random.default_rng(4)
    corners = [p for rings in zones.values() for ring in rings for p in ring[::150]]
    places = [tuple(map(int, p)) for p in rng.integers(-70_000, 150_000, (400, 2))] + corners
    table = spark.createDataFrame([(k, str(k), None, k, as_struct(v)) for k, v in zones.items()],
                                  "zone_id long, CNTYNAME string, code string, CityID long, rings array<array<struct<x: double, y: double>>>")
    points = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(places)], "parcel_id long, x double, y double")
    tagged = S.tag_points(points, None, table).collect()
    got = {(r.parcel_id, r.CityID) for r in tagged if r.CityID is not None}
    assert got == {(k, z) for k, p in enumerate(places) for z, rings in zones.items() if _inside_whole(*p, rings)}
    assert {r.parcel_id for r in tagged} == set(range(len(places)))

    cells = S.polygon_cells(table, 1000.0, "z_").selectExpr("count(*) as cells", "sum(size(z_edges)) as edges").first()
    assert cells.edges < 4 * 23_000 and cells.cells < 22_000

    squares = {f"{x},{y}": [square(x, y, 400)] for x, y in places[:400]} | {"coast": [_coast(10_000, 40_000, (-95_000, 0), 5)]}
    blocks = spark.createDataFrame([(k, as_struct(v)) for k, v in squares.items()],
                                   "GEOID10 string, rings array<array<struct<x: double, y: double>>>")
    met = {r.GEOID10 for r in S.blocks_meeting_zones(blocks, table).collect()}
    rings = [ring for rings in zones.values() for ring in rings]
    want = {f"{x},{y}" for x, y in places[:400]
            if any(_inside_whole(x, y, z) for z in zones.values()) or any(_edges_meet(square(x, y, 400), ring) for ring in rings)}
    assert met - {"coast"} == want and "coast" in met and 50 < len(want) < 390
