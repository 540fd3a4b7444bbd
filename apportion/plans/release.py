"""Allocations made ready for release, and what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import NOT_AVAILABLE, Settings, settings_for
from apportion.operators.group_quarters import pick_by_rule
from apportion.plans import allocation as A
from apportion.sources.tables import CENTROID_ZONES, GQ_PICKS, load_inputs, read_table
from apportion.sources.versions import Run
from apportion.sources.workspace import output_root

MEASURES = ("HHP", "GQ", "HU", "OHU")


def reconciled(rows: DataFrame, choices: DataFrame, s: Settings) -> DataFrame:
    """One row per block and zone whose ratios sum to 1 in each block.

    Household ratios are the largest ones of equal zones over their sum; a block without
    any goes to the zone whose keys all carry the label, added where missing.  Group quarters go to
    the first zone that the allocation marked, else to that of ``choices``.
    """
    keys = s.report_names
    zone = F.struct(*keys)
    unknown = F.struct(*[F.lit(NOT_AVAILABLE).alias(k) for k in keys])
    block = Window.partitionBy("GEOID10")
    zones = rows.groupBy("GEOID10", *keys).agg(
        F.max(F.coalesce("rxHHpop", F.lit(0.0))).alias("weight"), F.max("rxGQpop").alias("marked"), *[F.max(m).alias(m) for m in MEASURES])
    known = zones.join(choices.select("GEOID10", zone.alias("chosen")), "GEOID10", "left").select(
        "GEOID10", zone.alias("zone"), "weight", *MEASURES, F.sum("weight").over(block).alias("total"),
        (F.min(zone).over(block) == zone).alias("first"), F.max((zone == unknown).cast("int")).over(block).alias("has_unknown"),
        F.coalesce(F.min(F.when(F.col("marked") == 1, zone)).over(block), F.col("chosen")).alias("gq_zone"))
    added = F.col("first") & (F.col("total") == 0) & (F.col("has_unknown") == 0)
    every = known.withColumn("zone", F.explode(F.when(added, F.array("zone", unknown)).otherwise(F.array("zone"))))
    ratio = F.when(F.col("total") > 0, F.col("weight") / F.col("total")).when(F.col("zone") == unknown, 1.0).otherwise(0.0)
    gq_ratio = F.when((F.col("GQ") > 0) & (F.col("zone") == F.col("gq_zone")), 1.0).otherwise(0.0)
    return every.select("GEOID10", "zone.*", ratio.alias("household_ratio"), gq_ratio.alias("gq_ratio"), *MEASURES)


def _reconciled_2010(spark: SparkSession, tables_dir: str) -> tuple[Settings, DataFrame]:
    s = settings_for(6, 2010)
    alloc = A.allocate(load_inputs(spark, tables_dir, aoi=False), s)
    choices = pick_by_rule(A.gq_candidates(alloc), read_table(spark, tables_dir, GQ_PICKS), read_table(spark, tables_dir, CENTROID_ZONES), s)
    return s, reconciled(alloc.rows, choices, s)


def reconcile_allocation(spark: SparkSession, tables_dir: str, project: str = "release") -> DataFrame:
    """The 2010 allocation with everybody placed once.

    It is written under its project and year, with a list of the blocks whose household
    population has no known zone (``unplaced``).
    """
    s, rows = _reconciled_2010(spark, tables_dir)
    run = Run(f"{output_root(spark)}/{s.prefix}/released", {"project": project, "year": s.year})
    run.write(rows.select("GEOID10", *s.report_names, "household_ratio", "gq_ratio", (F.col("HHP") * F.col("household_ratio")).alias("household_population"),
                          (F.col("GQ") * F.col("gq_ratio")).alias("gq_population")), "allocation")
    released = run.read(spark, "allocation").drop("project", "year")
    nowhere = F.lit(True)
    for k in s.report_names:
        nowhere = nowhere & (F.col(k) == NOT_AVAILABLE)
    run.write(released.where(nowhere & (F.col("household_population") > 0)).select("GEOID10", "household_population"), "unplaced")
    run.finish(spark)
    return released


def tract_zone_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's share of every census tract by residents, household residents, households and homes."""
    s, rows = _reconciled_2010(spark, tables_dir)
    hhp, gq, hu, ohu = (F.coalesce(m, F.lit(0.0)) for m in MEASURES)
    people = hhp * F.col("household_ratio")
    parts = {"population_share": people + gq * F.col("gq_ratio"), "household_population_share": people,
             "household_share": ohu * F.col("household_ratio"), "housing_share": hu * F.col("household_ratio")}
    sums = rows.groupBy(F.substring("GEOID10", 1, 11).alias("tract"), *s.report_names).agg(*[F.sum(c).alias(n) for n, c in parts.items()])
    tract = Window.partitionBy("tract")
    return sums.select("tract", *s.report_names, *[F.try_divide(F.col(n), F.sum(n).over(tract)).alias(n) for n in parts])
