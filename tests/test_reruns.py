"""Reruns of a finished year: nothing is lost when they fail, and only what changed is reported."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from compare import data_dir

from apportion.config import settings_for
from apportion.plans import runs

KEYS = ("GEOID10", "bCOUNTY", "bSecField", "bSecField2")


def _rows(df):
    return Counter(map(str, df.collect()))


def test_no_run_yet(spark):
    with pytest.raises(ValueError, match="nobody"):
        runs.latest_allocation(spark, project="nobody")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rerun_lists_changed_zones(spark, scale):
    tables = data_dir(scale)
    changed = runs.rerun_allocation(spark, tables, project=f"rerun-{scale}").collect()
    earlier, new = defaultdict(list), defaultdict(list)
    corrected = runs._one_count_per_building(runs.load_inputs(spark, tables, aoi=False))
    again = runs.write_run(runs._checkpointed(corrected, settings_for(6, 2010)), project=f"rerun-{scale}").allocation
    for sums, rows in ((earlier, runs.allocate_population_mode6(spark, tables)), (new, again)):
        for r in rows.collect():
            sums[tuple(r[k] for k in KEYS)].append((r.rxHHpop, r.splitblkHHpop))
    total = lambda values: None if any(v is None for v in values) else sum(values)
    expected = {}
    for key in earlier.keys() | new.keys():
        a, b = ([total(x) for x in zip(*sums[key])] for sums in (earlier, new))
        if (a[0] is None) != (b[0] is None) or a[0] is not None and round(a[0], 3) != round(b[0], 3):
            expected[key] = (a[0], b[0], a[1], b[1])
    assert expected and {tuple(r[:4]) for r in changed} == set(expected) and len(changed) == len(expected)
    for r in changed:
        assert tuple(r[4:]) == pytest.approx(expected[tuple(r[:4])])
    assert runs.changed_zones(runs.latest_allocation(spark, project=f"rerun-{scale}"), again, list(KEYS[1:])).count() == 0
    buildings = spark.read.parquet(f"{tables}/buildings.parquet")
    repeated = buildings.groupBy("building_id", "parcel_id").count().where("count > 1").select("parcel_id")
    touched = spark.read.parquet(f"{tables}/parcels.parquet").join(repeated, "parcel_id", "left_semi").select("GEOID10").distinct()
    assert {r.GEOID10 for r in changed} <= {r.GEOID10 for r in touched.collect()}
