"""Large tables are dealt out to more tasks as they grow, so that the memory of a task doesn't grow."""

from __future__ import annotations

import re

import pytest

from apportion.config import ESTIMATE_YEARS
from apportion.plans import housing, reports
from apportion.sources import tables

ROWS = 3000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two blocks side by side, with parcels and buildings that share ids now and then."""
    root = tmp_path_factory.mktemp("large")
    measures = ", ".join(f"cast({n} as double) as {m}{y}" for y in ESTIMATE_YEARS for n, m in enumerate(("POP", "HHP", "GQ", "HU", "OHU"), 1))
    square = "array(array({}))".format(", ".join(f"named_struct('x', x0 + {x}D, 'y', {y}D)" for x, y in ((0, 0), (50, 0), (50, 50), (0, 50), (0, 0))))
    block = "concat('53033000100100', cast({} as string))"
    for name, sql in {
        "block_estimates": f"select {block.format('id')} as GEOID10, {measures} from range(2)",
        "parcels": f"select id - id % 10 div 9 as parcel_id, {block.format('id % 3')} as GEOID10 from range({ROWS})",
        "buildings": f"select id as building_id, if(id % 4 = 0, 77, id) as parcel_id, if(id % 7 = 0, null, 2L) as residential_units, "
                     f"cast(2005 + id % 12 as int) as year_built from range({ROWS})",
        "centroid_zones": f"select {block.format('id')} as GEOID10 from range(2)",
        "gq_picks": f"select {block.format('id')} as GEOID10, 1 as gqyes from range(2)",
        "parcel_points": f"select id as parcel_id, id % 120D as x, id % 49 + 0.5D as y from range({ROWS})",
        "block_shapes": f"select {block.format('id')} as GEOID10, {square} as rings from (select id, id * 50D as x0 from range(2))",
        "zone_shapes": f"select id as zone_id, 'Casis' as CNTYNAME, cast(id as string) as code, id as CityID, {square} as rings "
                       "from (select id, id * 25D as x0 from range(2))",
    }.items():
        spark.sql(sql).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query", [reports.validate_inputs, housing.housing_stock_by_year,
                                   ])
def test_tasks_follow_the_table(spark, folder, monkeypatch, query):
    rows = lambda df: sorted(map(str, df.collect()))
    few = rows(query(spark, folder))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    df = query(spark, folder)
    dealt = re.findall(r"hashpartitioning\(parcel_id#[^)]*, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())
    assert dealt and {int(n) for n in dealt} == {ROWS // 100}
    assert rows(df) == few


def test_input_check_counts(spark, folder):
    """Every tenth parcel repeats the id before it, every third lies in no known block."""
    got = {(r.table, r.check): r.failing for r in reports.validate_inputs(spark, folder).collect()}
    assert got == {
        ("block_estimates", "null_measure"): 0, ("block_estimates", "hhp_without_units"): 0,
        ("parcels", "unmatched_block"): ROWS // 3, ("parcels", "repeated_row"): 0, ("parcels", "repeated_id"): ROWS // 10,
        ("buildings", "null_units"): len(range(0, ROWS, 7)), ("buildings", "repeated_row"): 0,
        ("buildings", "unmatched_parcel"): len([i for i in range(9, ROWS, 10) if i % 4]),
        ("centroid_zones", "repeated_block"): 0, ("gq_picks", "bad_pick_count"): 0,
    }
