"""Hand-traced blocks covering every allocation class and missing-value rule.

All rows below are made up for the test.  A zone is written county/code/city,
with None for a missing key.  Expected values were traced by hand from the
allocation rules.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from apportion.config import settings_for
from apportion.operators import audit as V
from apportion.plans import allocation as A
from apportion.plans import runs
from apportion.sources.tables import Inputs

NA = "Not Available"

# block: (HU, HHP, GQ); OHU = HU, POP = HHP + GQ; county 053 for B05, else 033
BLOCKS = {
    "B01": (10, 25, 0), "B02": (40, 100, 30), "B03": (4, 8, 12), "B04": (3, 6, 0),
    "B05": (0, 0, 50), "B06": (3, 90, 0), "B07": (16, 160, 0), "B08": (9, 20, 0),
    "B09": (0, 0, 0), "B10": (2, 10, 0), "B11": (2, 4, 0), "B12": (2, 7, 9), "B13": (1, 3, 0),
}

# parcel id, block, county, code, city, units of each building (None: unknown count)
PARCELS = [
    (1, "B01", "K", "A", 1, [6, 4]),
    (2, "B02", "K", "A", 1, [30]), (3, "B02", "K", "B", 1, [10]),
    (4, "B04", "K", "A", 1, []), (5, "B04", "K", "B", 1, [0]),
    (6, "B05", "P", "C", 3, []),
    (7, "B06", "K", "A", 1, [1]), (8, "B06", "K", "B", 1, [1]), (9, "B06", "K", None, 1, [1]),
    (10, "B07", "K", "A", 1, [1]), (11, "B07", "K", "B", 1, [15]),
    (12, "B08", "K", "A", 1, [5, None]), (13, "B08", "K", "B", 1, [4]),
    (14, "B09", "K", "A", 1, []),
    (15, "B10", "K", "A", 1, []), (16, "B10", "K", None, 1, []),
    (17, "B11", "K", "A", 1, []), (18, "B11", "K", "B", 1, []),
    (19, "B12", "K", "A", 1, []), (20, "B12", "K", "B", 1, []),
]

CENTROIDS = [("B03", "K", "B", 2), ("B04", "K", "B", 1), ("B10", "K", "A", 1),
             ("B11", "K", None, 1), ("B12", "K", "C", 1)]

PICKS = [("B02", "K", "B", "1", 1)]

# block, keys, rxHHpop, rxGQpop, splitblkHHpop, splitblkGQpop
EXPECTED = [
    ("B01", ("K", "A", "1"), 1, 0, 25, 0),
    ("B02", ("K", "A", "1"), 0.75, 0, 75, 0),
    ("B02", ("K", "B", "1"), 0.25, 1, 25, 30),
    ("B03", ("K", "B", "2"), 1, 1, 8, 12),
    ("B04", ("K", "A", "1"), 0, 0, 0, 0),
    ("B04", ("K", "B", "1"), 1, 0, 6, 0),
    ("B05", ("P", "C", "3"), 1, 1, 0, 50),
    ("B06", ("K", "A", "1"), 0.333, 0, 29.97, 0),
    ("B06", ("K", "B", "1"), 0.333, 0, 29.97, 0),
    ("B06", ("K", NA, "1"), 0.333, 0, 29.97, 0),
    ("B07", ("K", "A", "1"), 0.062, 0, 9.92, 0),
    ("B07", ("K", "B", "1"), 0.938, 0, 150.08, 0),
    ("B08", ("K", "A", "1"), 0, 0, 0, 0),
    ("B08", ("K", "B", "1"), 1, 0, 20, 0),
    ("B10", ("K", "A", "1"), 1, 0, 10, 0),
    ("B10", ("K", "A", "1"), 1, 0, 10, 0),
    ("B11", ("K", "A", "1"), None, 0, None, 0),
    ("B11", ("K", "B", "1"), None, 0, None, 0),
    ("B12", ("K", "A", "1"), 0, 0, 0, 0),
    ("B12", ("K", "B", "1"), 0, 0, 0, 0),
    ("B13", (NA, NA, NA), 0, 0, 0, 0),
]


def example_inputs(spark, parcels=PARCELS, centroids=CENTROIDS, picks=PICKS, blocks=BLOCKS,
                   filters=None, aoi=None) -> Inputs:
    est = spark.createDataFrame(
        [(b, "053" if b == "B05" else "033", float(h + g), float(h), float(g), float(u), float(u))
         for b, (u, h, g) in blocks.items()],
        "GEOID10 string, COUNTYFP10 string, POP2010 double, HHP2010 double, GQ2010 double, "
        "HU2010 double, OHU2010 double")
    prc = spark.createDataFrame(
        [(p, b, c, s, t, (filters or {}).get(p, 1)) for p, b, c, s, t, _ in parcels],
        "parcel_id long, GEOID10 string, CNTYNAME string, code string, CityID long, Filter int")
    bld = spark.createDataFrame(
        [(p, u) for p, *_, units in parcels for u in units] or [(0, 0)],
        "parcel_id long, residential_units long")
    lk = spark.createDataFrame(centroids, "GEOID10 string, CNTYNAME string, code string, CityID long")
    pk = spark.createDataFrame(picks, "GEOID10 string, bCOUNTY string, bSecField string, "
                                      "bSecField2 string, gqyes int")
    aoi_df = None if aoi is None else spark.createDataFrame([(b,) for b in aoi], "GEOID10 string")
    return Inputs(est, prc, bld, lk, pk, aoi_df)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-9)


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0], tuple(str(k) for k in r[1]), str(r[2])))


@pytest.fixture(scope="module")
def example(spark):
    return A.allocate(example_inputs(spark), settings_for(6))


def test_allocation_rows(example):
    got = [(r.GEOID10, (r.bCOUNTY, r.bSecField, r.bSecField2), r.rxHHpop, r.rxGQpop,
            r.splitblkHHpop, r.splitblkGQpop) for r in example.result().collect()]
    assert len(got) == len(EXPECTED)
    for g, e in zip(_sorted(got), _sorted(EXPECTED)):
        assert g[:2] == e[:2], (g, e)
        assert all(_close(a, b) for a, b in zip(g[2:], e[2:])), (g, e)


def test_block_measures_repeat_on_every_piece(example):
    rows = example.result().where("GEOID10 = 'B02'").collect()
    assert {(r.POP2010, r.HU2010, r.OHU2010) for r in rows} == {(130.0, 40.0, 40.0)}


def test_worklists(example):
    lists = runs.worklists(example)
    ids = {k: sorted(r.GEOID10 for r in df.collect()) for k, df in lists.items()}
    assert ids["bnoprcl"] == ["B03", "B13"]
    assert ids["bnoed_split"] == ["B04", "B10", "B11", "B12"]
    assert ids["gqsplit"] == ["B02", "B02", "B12", "B12"]
    whole = example.prepared.profile.where(A.undeveloped_whole()).select("GEOID10").collect()
    assert [r.GEOID10 for r in whole] == ["B05"]


def test_audits(example):
    r = example.result()
    assert sorted(x.GEOID10 for x in V.audit_totals(r, "splitblkHHpop", "HHP2010", "s").collect()) == \
        ["B06", "B10", "B12", "B13"]
    assert [x.GEOID10 for x in V.audit_totals(r, "splitblkGQpop", "GQ2010", "s").collect()] == ["B12"]
    nulls = V.audit_null_ratios(r).collect()
    assert sorted(x.GEOID10 for x in nulls) == ["B11", "B11"]
    src = V.source_county_totals(example.prepared.blocks.select(
        "COUNTYFP10", F.col("HHP").alias("h"), F.col("GQ").alias("g")), "h", "g")
    tot = src.agg(F.sum("OFM_HHP"), F.sum("OFM_GQ")).first()
    assert (tot[0], tot[1]) == (433.0, 101.0)
    county = {x.bCOUNTY: (x.HHP, x.GQ) for x in V.allocated_county_totals(r).collect()}
    assert county == {"K": (None, 42.0), "P": (0.0, 50.0), NA: (0.0, 0.0)}
    repaired = V.allocated_county_totals(V.zero_null_ratios(r, "HHP2010")).collect()
    assert math.isclose({x.bCOUNTY: x.HHP for x in repaired}["K"], 428.91, abs_tol=1e-9)


def test_lookup_audit(spark, example):
    from apportion.plans.reports import worklist_blocks
    lk = example_inputs(spark).centroid_zones
    bad = V.audit_lookup_keys(worklist_blocks(example.prepared), lk).collect()
    assert sorted(x.GEOID10 for x in bad) == ["B11", "B13"]


def test_ratio_closure(example):
    status = {r.GEOID10: r.status for r in V.audit_ratio_closure(example.result(), "GQ2010").collect()}
    assert status["B11"] == "missing"
    assert status["B06"] == "ok"          # 0.999 is within the tolerance
    assert status["B12"] == "off"
    assert status["B10"] == "off"


# --- mode cases: one block in scope; zones are county/code ---------------------------

def _one_block(spark, mode, parcels, centroids=(), aoi=("X",), filters=None):
    blocks = {"X": (4, 10, 0)}
    inputs = example_inputs(spark, parcels=parcels, centroids=list(centroids), picks=[],
                            blocks=blocks, filters=filters, aoi=list(aoi))
    rows = A.allocate(inputs, settings_for(mode)).result().collect()
    return sorted((((r.bCOUNTY, r.bSecField), r.rxHHpop) for r in rows), key=repr)


def test_mode1_keeps_missing_keys(spark):
    got = _one_block(spark, 1, [(1, "X", "K", "A", 1, [3]), (2, "X", "K", None, 1, [1])])
    assert got == sorted([(("K", "A"), 0.75), (("K", None), 0.25)], key=repr)


@pytest.mark.parametrize("mode", [1, 2, 3])
def test_zone_rule_null_code(spark, mode):
    got = _one_block(spark, mode, [(1, "X", "K", "A", 1, []), (2, "X", "K", None, 1, [])],
                     [("X", "K", "A", 1)])
    label = None if mode == 1 else NA
    assert got == sorted([(("K", "A"), 1.0), (("K", label), None)], key=repr)


@pytest.mark.parametrize("mode", [1, 2, 3])
def test_zone_rule_ignores_county(spark, mode):
    got = _one_block(spark, mode, [(1, "X", "K", "A", 1, []), (2, "X", "P", "A", 1, [])],
                     [("X", "K", "A", 1)])
    assert got == sorted([(("K", "A"), 1.0), (("P", "A"), 1.0)], key=repr)


def test_partial_coverage_county_must_match(spark):
    got = _one_block(spark, 5, [(1, "X", "K", "A", 1, []), (2, "X", "P", "A", 1, [])],
                     [("X", "K", "A", 1)])
    assert got == sorted([(("K", "A"), 1.0), (("P", "A"), 0.0)], key=repr)


def test_partial_coverage_label_in_lookup(spark):
    got = _one_block(spark, 5, [(1, "X", "K", "A", 1, []), (2, "X", None, None, 1, [])],
                     [("X", NA, NA, 1)])
    assert got == sorted([(("K", "A"), 0.0), ((NA, NA), 1.0)], key=repr)


@pytest.mark.parametrize("mode", [1, 2, 3, 4, 5, 6])
def test_no_parcels_lookup_without_code(spark, mode):
    got = _one_block(spark, mode, [], [("X", "K", None, 1)])
    assert [r for _, r in got] == [0.0]
    county = [k[0] for k, _ in got][0]
    assert county == (None if mode == 1 else NA)


@pytest.mark.parametrize("mode", [2, 3, 4, 5])
def test_area_of_interest_scope(spark, mode):
    # the block is not listed: it is dropped
    assert _one_block(spark, mode, [(1, "X", "K", "A", 1, [2])], aoi=()) == []
    # listed, but its only parcel is unflagged: it counts as having no parcels
    got = _one_block(spark, mode, [(1, "X", "K", "A", 1, [2])], [("X", "K", "B", 2)],
                     filters={1: 0})
    assert got == [(("K", "B"), 1.0)]
