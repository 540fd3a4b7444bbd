"""Audit and report queries over the crossed-geography allocation (mode 6, 2010).

Each function takes a Spark session and the folder of input tables and returns a
lazy DataFrame.  They plan the allocation and aggregate its rows; a job that has
already written the allocation runs the same operators on the written table
(see :mod:`apportion.plans.runs`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import ESTIMATE_YEARS, settings_for
from apportion.functions.columns import half_even_share, strict_sum
from apportion.operators import audit as V
from apportion.operators import prepare as P
from apportion.plans import allocation as A
from apportion.sources.tables import (
    BUILDINGS,
    CENTROID_ZONES,
    ESTIMATES,
    GQ_PICKS,
    PARCELS,
    load_inputs,
    read_table,
    task_count,
)

YEAR = 2010


def _allocation(spark: SparkSession, tables_dir: str, years=None) -> A.Allocation:
    s = settings_for(6, YEAR)
    return A.allocate(load_inputs(spark, tables_dir, aoi=False), s, years=years)


def _result(spark, tables_dir) -> DataFrame:
    return _allocation(spark, tables_dir).result()


def audit_household_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose allocated household population, rounded to 3 places, differs from HHP."""
    return V.audit_totals(_result(spark, tables_dir), "splitblkHHpop", "HHP2010", "sum_splitblkHHpop")


def audit_gq_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose allocated GQ population differs from GQ: missing or doubled picks."""
    return V.audit_totals(_result(spark, tables_dir), "splitblkGQpop", "GQ2010", "sum_splitblkGQpop")


def ratio_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household ratio sum per block, largest first and missing last."""
    return V.ratio_sums(_result(spark, tables_dir))


def audit_null_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of blocks that have a missing household ratio."""
    return V.audit_null_ratios(_result(spark, tables_dir))


def zero_null_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation with missing household ratios repaired to 0."""
    return V.zero_null_ratios(_result(spark, tables_dir), "HHP2010")


def source_county_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source household and GQ totals of inhabited blocks by county code."""
    s = settings_for(6, YEAR)
    blocks = P.inhabited_blocks(P.select_year(read_table(spark, tables_dir, ESTIMATES), s), s)
    return V.source_county_totals(blocks, "HHP2010", "GQ2010")


def allocated_county_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated household and GQ totals by reporting county name."""
    return V.allocated_county_totals(_result(spark, tables_dir))


def audit_ratio_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block: do the ratios sum to 1 within 0.01?"""
    return V.audit_ratio_closure(_result(spark, tables_dir), "GQ2010", tolerance=0.01)


def worklist_blocks(prep: A.Prepared) -> DataFrame:
    """The two household worklists as (kind, GEOID10)."""
    kind = (F.when(A.no_parcels(), F.lit("no_parcels"))
            .when(A.undeveloped_split(), F.lit("undeveloped_split")))
    return prep.profile.select(kind.alias("kind"), "GEOID10").where(F.col("kind").isNotNull())


def audit_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worklist blocks whose centroid lookup is missing, repeated or lacks county or code."""
    s = settings_for(6, YEAR)
    prep = A.prepare(load_inputs(spark, tables_dir, aoi=False), s)
    return V.audit_lookup_keys(worklist_blocks(prep), read_table(spark, tables_dir, CENTROID_ZONES))


def zone_household_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household residents per reporting zone, from blocks whose parcels carry units.

    Only the unit-share path is planned: pieces of developed blocks with their
    rounded shares, aggregated by reporting zone.
    """
    s = settings_for(6, YEAR)
    prep = A.prepare(load_inputs(spark, tables_dir, aoi=False), s)
    rows = prep.frame.where(A.developed()).select(
        "GEOID10",
        *[F.coalesce(F.col(k), F.lit("Not Available")).alias("b" + k) for k in s.key_names],
        (F.col("HHP") * half_even_share(P.LABEL_UNITS, P.BLOCK_UNITS)).alias("_pop"),
    )
    return rows.groupBy(*s.report_names).agg(
        strict_sum("_pop", exact=True).alias("hh_pop"),
        F.countDistinct("GEOID10").alias("blocks"),
    )


def zone_population_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated household and GQ population and row count per reporting zone."""
    return V.zone_totals(_result(spark, tables_dir), ["bCOUNTY", "bSecField", "bSecField2"])


def zone_population_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated household and GQ population per year and reporting zone, 2010 to 2020."""
    rows = _allocation(spark, tables_dir, years=ESTIMATE_YEARS).result(year_suffix=False)
    return V.zone_totals(rows, ["year", "bCOUNTY", "bSecField", "bSecField2"], with_pieces=False)


def zone_housing_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Housing units, occupied units and household size per year and reporting zone.

    Units are split like household population.  Rows that lack a figure or a ratio
    are counted as incomplete and enter no sum; group-quarters picks play no part.
    """
    s = settings_for(6, YEAR)
    inputs = replace(load_inputs(spark, tables_dir, aoi=False), gq_picks=None)
    rows = A.allocate(inputs, s, years=ESTIMATE_YEARS).result(year_suffix=False)
    complete = F.lit(True)
    for c in ("HHP", "HU", "OHU", "rxHHpop"):
        complete = complete & F.col(c).isNotNull()
    share = lambda c: F.sum(F.when(complete, F.col(c) * F.col("rxHHpop")).cast(V.EXACT)).cast("double")
    return rows.groupBy("year", *s.report_names).agg(
        share("HU").alias("housing_units"), share("OHU").alias("occupied_units"), share("HHP").alias("_people"),
        F.count_if(~complete).alias("incomplete"),
    ).select("year", *s.report_names, "housing_units", "occupied_units",
             F.when(F.col("occupied_units") != 0, F.col("_people") / F.col("occupied_units")).alias("household_size"),
             "incomplete")


def county_conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source against allocated household and GQ totals per county code."""
    a = _allocation(spark, tables_dir)
    return V.county_conservation(a.prepared.blocks, a.rows, "HHP", "GQ")


# Classes of inhabited blocks in the order they are reported.
BLOCK_CLASSES = ("inhabited", "no_parcels", "developed_split", "developed_whole",
                 "undeveloped_split", "undeveloped_whole", "gq_split")


def block_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of inhabited blocks per allocation class, zero counts included.

    One pass over the block profile counts every class; the counts are then
    turned into rows with ``stack``.
    """
    s = settings_for(6, YEAR)
    prep = A.prepare(load_inputs(spark, tables_dir, aoi=False), s)
    split = F.coalesce(A.split(), F.lit(False))
    conds = {
        "inhabited": F.lit(True),
        "no_parcels": A.no_parcels(),
        "developed_split": A.developed() & split,
        "developed_whole": A.developed() & ~split,
        "undeveloped_split": F.coalesce(A.undeveloped_split(), F.lit(False)),
        "undeveloped_whole": F.coalesce(A.undeveloped_whole(), F.lit(False)),
        "gq_split": A.gq_split(),
    }
    counts = prep.profile.agg(*[
        F.sum(F.coalesce(c, F.lit(False)).cast("long")).alias(name) for name, c in conds.items()
    ])
    stack = "stack({}, {}) as (class, blocks)".format(
        len(BLOCK_CLASSES), ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in BLOCK_CLASSES))
    return counts.selectExpr(stack)


def equal_rows(df: DataFrame, tasks: int, *by: str) -> DataFrame:
    """Distinct rows and how often each occurs (``_n``), dealt out by the columns ``by``."""
    return df.repartition(tasks, *by).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of input defects that change or hide results, one row per table and check.

    Parcels and buildings are each read once: equal rows are counted, then both tables'
    counts are summed by parcel id.  Repeated rows are rows minus distinct rows.  Every task
    gets a bounded number of rows, however large the tables are.
    """
    s = settings_for(6, YEAR)
    est = read_table(spark, tables_dir, ESTIMATES)
    parcels = read_table(spark, tables_dir, PARCELS)
    buildings = read_table(spark, tables_dir, BUILDINGS)
    lookup = read_table(spark, tables_dir, CENTROID_ZONES)
    picks = read_table(spark, tables_dir, GQ_PICKS)

    m = [s.measure(x) for x in ("POP", "HHP", "GQ", "HU", "OHU")]
    null_measure = F.lit(False)
    for c in m:
        null_measure = null_measure | F.col(c).isNull()
    hhp_no_units = (F.coalesce(F.col(s.measure("HHP")) > 0, F.lit(False))
                    & ~P.inhabited(s.measure("HU"), s.measure("GQ")))
    est_counts = est.agg(
        F.sum(null_measure.cast("long")).alias("null_measure"),
        F.sum(hhp_no_units.cast("long")).alias("hhp_without_units"),
    )

    tasks = task_count(parcels, buildings)
    # equal parcels name the same block, so they are grouped where their block is looked up
    block_ids = est.select(F.col("GEOID10").alias("_block")).repartition(tasks, "_block").distinct()
    placed = equal_rows(parcels, tasks, "GEOID10").join(block_ids, F.col("GEOID10") == F.col("_block"), "left")
    # an id that very many buildings share, such as one for unknown parcels, is summed in shares first
    shares = buildings.withColumn("_share", F.pmod(F.xxhash64(*buildings.columns), F.lit(tasks)))
    by_parcel = (placed.select("parcel_id", F.col("_n").alias("p_rows"), (F.col("_n") - 1).alias("p_repeats"),
                               F.when(F.col("_block").isNull(), F.col("_n")).alias("p_flagged"))
                 .unionByName(equal_rows(shares, tasks, "parcel_id", "_share").groupBy("parcel_id", "_share")
                              .agg(F.sum("_n").alias("b_rows"), F.sum(F.col("_n") - 1).alias("b_repeats"),
                                   F.sum(F.when(F.col("residential_units").isNull(), F.col("_n"))).alias("b_flagged"))
                              .drop("_share"), allowMissingColumns=True)
                 .repartition(tasks, "parcel_id").groupBy("parcel_id")
                 .agg(*[F.sum(f"{t}_{c}").alias(f"{t}_{c}") for t in "pb" for c in ("rows", "repeats", "flagged")]))
    inventory = by_parcel.agg(
        F.sum("p_flagged").alias("unmatched_block"),
        F.sum("p_repeats").alias("parcel_repeats"),
        F.sum((F.col("p_rows") > 1).cast("long")).alias("repeated_id"),
        F.sum("b_flagged").alias("null_units"),
        F.sum(F.when(F.col("p_rows").isNull() | F.col("parcel_id").isNull(), F.col("b_rows"))).alias("unmatched_parcel"),
        F.sum("b_repeats").alias("building_repeats"),
    )

    repeated_block = (lookup.groupBy("GEOID10").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
                      .agg(F.count(F.lit(1)).alias("repeated_block")))
    bad_pick = (picks.groupBy("GEOID10")
                .agg(F.sum((F.col("gqyes") == 1).cast("long")).alias("c"))
                .where(F.coalesce(F.col("c"), F.lit(0)) != 1)
                .agg(F.count(F.lit(1)).alias("bad_pick_count")))

    def rows(counts, checks):
        """One row per check from a single row of counts."""
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table"), F.lit(check).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failing"))
            for c, (table, check) in checks.items()])).alias("x")).select("x.*")

    parts = [
        rows(est_counts, {"null_measure": (ESTIMATES, "null_measure"), "hhp_without_units": (ESTIMATES, "hhp_without_units")}),
        rows(inventory, {
            "unmatched_block": (PARCELS, "unmatched_block"),
            "parcel_repeats": (PARCELS, "repeated_row"),
            "repeated_id": (PARCELS, "repeated_id"),
            "null_units": (BUILDINGS, "null_units"),
            "unmatched_parcel": (BUILDINGS, "unmatched_parcel"),
            "building_repeats": (BUILDINGS, "repeated_row"),
        }),
        rows(repeated_block, {"repeated_block": (CENTROID_ZONES, "repeated_block")}),
        rows(bad_pick, {"bad_pick_count": (GQ_PICKS, "bad_pick_count")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
