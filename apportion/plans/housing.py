"""Checks of the parcel weights against what the estimates say per census tract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import ESTIMATE_YEARS, settings_for
from apportion.operators import prepare as P
from apportion.operators import spatial as S
from apportion.plans import allocation as A
from apportion.plans.steps import block_development
from apportion.sources.tables import BLOCK_SHAPES, BUILDINGS, ESTIMATES, PARCELS, read_table, task_count

TRACT = 11


def housing_stock_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes per tract and year: estimated, standing by then, built later, and without a year.

    Buildings are summed per parcel before they meet the tracts, so a parcel that holds
    very many of them counts as one row.  Every task gets a bounded number of parcels,
    however large the tables are.
    """
    tract = F.substring("GEOID10", 1, TRACT).alias("tract")
    estimates = read_table(spark, tables_dir, ESTIMATES)
    estimated = estimates.select(tract, F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"HU{y}").alias("units")) for y in ESTIMATE_YEARS]))).groupBy("tract", "year").agg(
            F.coalesce(F.sum("units"), F.lit(0.0)).alias("estimated_units"))
    buildings, parcels = read_table(spark, tables_dir, BUILDINGS), read_table(spark, tables_dir, PARCELS)
    tasks = task_count(buildings, parcels)
    once = (buildings.select("building_id", "parcel_id", "year_built", "residential_units")
            .repartition(tasks, "building_id").dropDuplicates(["building_id"]))
    built, units = F.col("year_built"), F.coalesce("residential_units", F.lit(0))
    sums = {"undated": built.isNull() | (built == 0), "dated": built != 0} | {f"by{y}": (built != 0) & (built <= y) for y in ESTIMATE_YEARS}
    per_parcel = once.where("parcel_id is not null").repartition(tasks, "parcel_id").groupBy("parcel_id").agg(*[F.sum(F.when(c, units).otherwise(0)).alias(n) for n, c in sums.items()])
    within = (parcels.join(estimates.select("GEOID10"), "GEOID10", "left_semi").select("parcel_id", tract)
              .repartition(tasks, "parcel_id").distinct())
    per_tract = within.join(per_parcel, "parcel_id").groupBy("tract").agg(*[F.sum(n).alias(n) for n in sums])
    standing = F.create_map(*[x for y in ESTIMATE_YEARS for x in (F.lit(y), F.col(f"by{y}"))])[F.col("year")]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return estimated.join(per_tract, "tract", "left").select(
        "tract", F.col("year").cast("int").alias("year"), "estimated_units", count(standing).alias("standing_units"),
        count(F.col("undated")).alias("undated_units"), count(F.col("dated") - standing).alias("later_units"))


def weight_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People that tract totals put into the wrong block when split by homes, and by land area."""
    s = settings_for(6, 2010)
    blocks = A.run_blocks(A.year_blocks(read_table(spark, tables_dir, ESTIMATES), s), None, s).where("HHP is not null")
    weighed = (blocks.join(block_development(spark, tables_dir).select("GEOID10", F.col(P.BLOCK_UNITS).cast("double").alias("units")), "GEOID10", "left")
               .join(S.centroids(read_table(spark, tables_dir, BLOCK_SHAPES)).select("GEOID10", "area"), "GEOID10", "left")
               .select(F.substring("GEOID10", 1, TRACT).alias("tract"), "HHP", *[F.coalesce(w, F.lit(0.0)).alias(w) for w in ("units", "area")]))
    tract = Window.partitionBy("tract")
    off = lambda w: F.abs(F.try_divide(F.col(w), F.sum(w).over(tract)) * F.sum("HHP").over(tract) - F.col("HHP"))
    return weighed.select("tract", "HHP", off("units").alias("by_units"), off("area").alias("by_area")).groupBy("tract").agg(
        F.count("*").alias("blocks"), F.sum("HHP").alias("household_population"), (F.sum("by_units") / 2).alias("misplaced_by_units"),
        (F.sum("by_area") / 2).alias("misplaced_by_area"))
