"""Plan shape checks and properties of the allocation on generated inputs.

Generated rows are made up for the test.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir
from test_worked_example import example_inputs

from apportion.config import settings_for
from apportion.operators.group_quarters import choose_gq_pieces
from apportion.plans import allocation as A
from apportion.plans import steps
from apportion.sources.tables import load_inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("mode", [1, 5, 6])
def test_allocation_plan_shape(spark, mode):
    d = data_dir("sf0.001")
    s = settings_for(mode)
    df = A.allocate(load_inputs(spark, d, aoi=s.restrict_to_aoi), s).result()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
    # every window is partitioned (by the block id)
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(GEOID10" in line or "windowspecdefinition(lk_GEOID10" in line, line


def test_picks_join_keyed_on_block_only(spark):
    d = data_dir("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = A.allocate(load_inputs(spark, d, aoi=False), settings_for(6)).result()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(GEOID10" in plan
    assert "coalesce(bCOUNTY" not in plan     # no reshuffle on the zone keys


def test_pick_rule(spark):
    d = data_dir("odd")
    picked = steps.pick_gq_piece(spark, d)
    per_block = picked.groupBy("GEOID10").agg(F.sum("gqyes").alias("n")).collect()
    assert per_block and all(r.n == 1 for r in per_block)
    # a hand pick naming a candidate is honoured
    hand = (spark.read.parquet(f"{d}/gq_picks.parquet").where("gqyes = 1")
            .select("GEOID10", "bCOUNTY", "bSecField", "bSecField2").distinct())
    cand = picked.join(hand, ["GEOID10", "bCOUNTY", "bSecField", "bSecField2"], "left_semi")
    blocks_with_hand = {r.GEOID10 for r in cand.select("GEOID10").distinct().collect()}
    chosen = picked.where("gqyes = 1").join(hand, ["GEOID10", "bCOUNTY", "bSecField", "bSecField2"], "left_semi")
    assert {r.GEOID10 for r in chosen.collect()} == blocks_with_hand


def test_rule_based_picks_conserve_gq(spark):
    """With one pick per split block, only blocks with repeated candidate keys can miss."""
    d = data_dir("sf0.001")
    s = settings_for(6)
    inputs = load_inputs(spark, d, aoi=False)
    prep = A.prepare(inputs, s)
    resolved = A.resolve_household(prep, inputs.centroid_zones)
    cand = A.gq_candidates(A.Allocation(prep, resolved, resolved, s))
    picks = choose_gq_pieces(cand, inputs.gq_picks, inputs.centroid_zones, s)
    rows = A.apply_picks(resolved, picks.where("gqyes = 1"), s)
    sums = rows.where("GQ > 0").groupBy("GEOID10").agg(
        F.sum("rxGQpop").alias("r"), F.countDistinct("bCOUNTY", "bSecField", "bSecField2").alias("k"),
        F.count(F.lit(1)).alias("n")).collect()
    for r in sums:
        if r.k == r.n:           # no repeated candidate keys: exactly one GQ ratio of 1
            assert r.r == 1.0, r


# --- properties on generated inputs ---------------------------------------------------

ZONES = [("K", "A", 1), ("K", "B", 1), ("P", "A", 2), ("P", "C", 3)]

parcel_rows = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from(ZONES), st.lists(st.integers(0, 30), max_size=3)),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=parcel_rows, gq=st.lists(st.integers(0, 20), min_size=6, max_size=6),
       shuffle_seed=st.integers(0, 3))
def test_allocation_properties(spark, rows, gq, shuffle_seed):
    blocks = {f"G{i}": (5, 20.0, float(gq[i])) for i in range(6)}
    parcels = [(pid, f"G{b}", z[0], z[1], z[2], units) for pid, (b, z, units) in enumerate(rows)]
    centroids = [(f"G{i}", *ZONES[i % len(ZONES)]) for i in range(6)]
    inputs = example_inputs(spark, parcels=parcels, centroids=centroids, picks=[], blocks=blocks)
    s = settings_for(6)
    base = A.allocate(inputs, s).result().collect()

    by_block = defaultdict(list)
    for r in base:
        assert r.rxHHpop is not None and 0.0 <= r.rxHHpop <= 1.0
        assert 0.0 <= r.splitblkHHpop <= r.HHP2010 + 1e-9
        by_block[r.GEOID10].append(r)
    for g, rs in by_block.items():
        total_units = sum(sum(p[5]) for p in parcels if p[1] == g)
        if total_units > 0:
            assert math.isclose(sum(r.rxHHpop for r in rs), 1.0, abs_tol=0.0005 * len(rs) + 1e-12)

    # row order and partitioning of the inputs do not change the result
    shuffled = type(inputs)(
        inputs.estimates.repartition(3 + shuffle_seed),
        inputs.parcels.orderBy(F.rand(shuffle_seed)).repartition(2 + shuffle_seed),
        inputs.buildings.orderBy(F.rand(shuffle_seed + 1)),
        inputs.centroid_zones, inputs.gq_picks, None)
    again = A.allocate(shuffled, s).result().collect()
    assert sorted(map(repr, base)) == sorted(map(repr, again))
