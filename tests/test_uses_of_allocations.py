"""Released allocations, population points and tract reports against plain Python over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from compare import data_dir
from test_geometry import as_struct, inside, square

from apportion.operators import spatial as S
from apportion.plans import points, release, runs, steps

KEYS = ("bCOUNTY", "bSecField", "bSecField2")
NOWHERE = ("Not Available",) * 3


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def _table(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def _close(got: dict, want: dict):
    assert got.keys() == want.keys() and got
    for k in want:
        assert [v is None for v in got[k]] == [v is None for v in want[k]], k
        assert [v or 0 for v in got[k]] == pytest.approx([v or 0 for v in want[k]], rel=1e-9, abs=1e-6), k


def test_released_allocation(spark, tables):
    weights, picks, measures = defaultdict(dict), defaultdict(set), {}
    for r in runs.allocate_population_mode6(spark, tables).collect():
        zone = tuple(r[k] for k in KEYS)
        weights[r.GEOID10][zone] = max(weights[r.GEOID10].get(zone, 0), r.rxHHpop or 0)
        measures[r.GEOID10] = (r.HHP2010, r.GQ2010, r.HU2010, r.OHU2010)
        if r.rxGQpop == 1:
            picks[r.GEOID10].add(zone)
    rule = {r.GEOID10: tuple(r[k] for k in KEYS) for r in steps.gq_pick_rule(spark, tables).collect()}
    want, tracts = {}, defaultdict(lambda: [0.0] * 4)
    for block, zones in weights.items():
        hhp, gq, hu, ohu = measures[block]
        total = sum(zones.values())
        if not total:
            zones = {z: 0 for z in zones} | {NOWHERE: 1}
        for zone, w in zones.items():
            here = min(picks[block], default=rule.get(block)) == zone and (gq or 0) > 0
            ratio = w / (total or 1)
            want[(block, *zone)] = (ratio, float(here), None if hhp is None else hhp * ratio, None if gq is None else gq * here)
            for k, v in enumerate(((hhp or 0) * ratio + (gq or 0) * here, (hhp or 0) * ratio, (ohu or 0) * ratio, (hu or 0) * ratio)):
                tracts[(block[:11], *zone)][k] += v
    rows = release.reconcile_allocation(spark, tables).collect()
    assert len(rows) == len(want)
    _close({tuple(r[:4]): tuple(r[4:]) for r in rows}, want)
    for k in (4, 5):
        sums = defaultdict(float)
        for r in rows:
            sums[r[0]] += r[k]
        assert all(v == pytest.approx(1) or k == 5 and v == 0 and not (measures[b][1] or 0) > 0 for b, v in sums.items())

    totals = defaultdict(lambda: [0.0] * 4)
    for key, v in tracts.items():
        totals[key[0]] = [a + b for a, b in zip(totals[key[0]], v)]
    _close({tuple(r[:4]): tuple(r[4:]) for r in release.tract_zone_crosswalk(spark, tables).collect()},
           {k: tuple(a / b if b else None for a, b in zip(v, totals[k[0]])) for k, v in tracts.items()})


def _homes(spark, tables):
    """Units of each parcel that has any, each building counted once."""
    units = defaultdict(list)
    for r in {r.building_id: r for r in _table(spark, tables, "buildings")}.values():
        units[r.parcel_id].append(r.residential_units)
    return {p: sum(u) for p, u in units.items() if p is not None and None not in u and sum(u) > 0}


def _shared_area(a, b) -> float:
    """Area of the points inside both, by slices between all corners and crossings."""
    edges = [[(p, q) for ring in rings for p, q in zip(ring, ring[1:]) if p[0] != q[0]] for rings in (a, b)]
    xs = {p[0] for rings in (a, b) for ring in rings for p in ring}
    for (ax, ay), (bx, by) in edges[0]:
        for (cx, cy), (dx, dy) in edges[1]:
            slope, other = (by - ay) / (bx - ax), (dy - cy) / (dx - cx)
            if slope != other:
                xs.add((cy - other * cx - ay + slope * ax) / (slope - other))
    xs, total = sorted(xs), 0.0
    for x0, x1 in zip(xs, xs[1:]):
        x, cuts = (x0 + x1) / 2, []
        for k in (0, 1):
            cuts += [(p[1] + (x - p[0]) * (q[1] - p[1]) / (q[0] - p[0]), k) for p, q in edges[k] if min(p[0], q[0]) < x < max(p[0], q[0])]
        within, last = [False, False], 0.0
        for y, k in sorted(cuts):
            total += (x1 - x0) * (y - last) * all(within)
            within[k], last = not within[k], y
    return total


def test_shared_areas_with_holes_and_touching_shapes(spark):
    ring = square(0, 0, 100)
    kind = "rings array<array<struct<x: double, y: double>>>"
    blocks = spark.createDataFrame([("hole", as_struct([ring, square(25, 25, 50, clockwise=False)])), ("turned", as_struct([ring[::-1]]))], f"GEOID10 string, {kind}")
    zones = spark.createDataFrame([(1, as_struct([square(50, 50, 100)])), (2, as_struct([square(100, 0, 10)])), (3, as_struct([square(30, 30, 20)])),
                                   (4, as_struct([[(0, 0), (0, 100), (100, 0), (0, 0)]]))], f"zone_id long, {kind}")
    got = {(r.GEOID10, r.zone_id): r.overlap_area for r in S.overlap_areas(blocks, zones, 1.0).collect()}
    assert got == pytest.approx({("hole", 1): 1875, ("turned", 1): 2500, ("turned", 3): 400, ("hole", 4): 3750, ("turned", 4): 5000})
