"""Runs without manual steps, own zone columns, and the reports about them, against plain Python and other runs."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from compare import data_dir

from apportion.config import settings_for
from apportion.plans import reports, runs, steps

KEYS = ("bCOUNTY", "bSecField", "bSecField2")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def _counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_own_zone_columns_can_restate_a_mode(spark, tables):
    own = replace(settings_for(1), zone_keys=(("CNTYNAME", "COUNTY"), ("code", "SecField")),
                  pick_keys=("bCOUNTY", "bSecField"), prefix="restated")
    lookup = spark.read.parquet(f"{tables}/centroid_zones.parquet")
    restated = runs.run_allocation(spark, tables, own, lookups=(lookup, lookup)).allocation
    assert _counted(restated) == _counted(runs.allocate_population_mode1(spark, tables))
    cities = {str(r.CityID) for r in spark.read.parquet(f"{tables}/parcels.parquet").select("CityID").distinct().collect()}
    cities |= {str(r.CityID) for r in lookup.select("CityID").distinct().collect()}
    found = {str(r.bSecField) for r in runs.allocate_population_own_zones(spark, tables).select("bSecField").distinct().collect()}
    assert len(found) > 2 and found <= cities


def test_pick_rule(spark, tables):
    candidates = defaultdict(set)
    for r in steps.gq_candidates(spark, tables).collect():
        candidates[r.GEOID10].add(tuple(r[k] for k in KEYS))
    hand, zones = set(), set()
    for r in spark.read.parquet(f"{tables}/gq_picks.parquet").where("gqyes = 1").collect():
        hand.add((r.GEOID10, *(r[k] for k in KEYS)))
    for r in spark.read.parquet(f"{tables}/centroid_zones.parquet").collect():
        zones.add((r.GEOID10, *("Not Available" if v is None else str(v) for v in (r.CNTYNAME, r.code, r.CityID))))
    expected = {}
    for block, keys in candidates.items():
        if not any((block, *k) in hand for k in keys):
            near = [k for k in keys if (block, *k) in zones]
            expected[block] = (*min(near or keys), "centroid" if near else "smallest")
    rows = steps.gq_pick_rule(spark, tables).collect()
    assert len(rows) == len(expected) and {r.GEOID10: (*(r[k] for k in KEYS), r.basis) for r in rows} == expected


def test_zone_housing(spark, tables):
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0, 0])
    allocated = runs.allocate_population_all_years(spark, tables)
    picked = {r.GEOID10 for r in spark.read.parquet(f"{tables}/gq_picks.parquet").where("gqyes = 1").groupBy(
        "GEOID10", *KEYS).count().where("count > 1").collect()}  # repeated picks repeat rows of the allocation only
    skipped = set()
    for r in allocated.collect():
        zone = sums[r.year, r.bCOUNTY, r.bSecField, r.bSecField2]
        if r.GEOID10 in picked:
            skipped.add((r.year, r.bCOUNTY, r.bSecField, r.bSecField2))
        if None in (r.HHP, r.HU, r.OHU, r.rxHHpop):
            zone[3] += 1
        else:
            zone[4] += 1
            for i, v in enumerate((r.HU, r.OHU, r.HHP)):
                zone[i] += v * r.rxHHpop
    rows = reports.zone_housing_by_year(spark, tables).collect()
    assert len(rows) == len(sums)
    for r in rows:
        if tuple(r[:4]) in skipped:
            continue
        units, occupied, people, incomplete, complete = sums[tuple(r[:4])]
        assert r.incomplete == incomplete
        if not complete:
            assert (r.housing_units, r.occupied_units, r.household_size) == (None, None, None)
        else:
            assert (r.housing_units, r.occupied_units) == pytest.approx((units, occupied))
            assert r.household_size == (pytest.approx(people / occupied) if occupied else None)
