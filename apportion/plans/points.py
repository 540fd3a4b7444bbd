"""Population on parcels: points that any area can be summed from, and two uses of them.

The places of a block's residents don't depend on the year: its parcels with homes, each
with its part of them, and its centroid for everybody else.  A year's measures are
joined to them by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import ESTIMATE_YEARS, settings_for
from apportion.operators import prepare as P
from apportion.operators import spatial as S
from apportion.plans import allocation as A
from apportion.sources.tables import (
    BLOCK_SHAPES,
    BUILDINGS,
    ESTIMATES,
    OVERLAY_POINTS,
    OVERLAY_ZONES,
    PARCELS,
    ZONE_SHAPES,
    read_table,
)
from apportion.sources.versions import Run
from apportion.sources.workspace import output_root

POPULATION = ("household_population", "gq_population", "housing_units")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def residence_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a block's residents can be: GEOID10, parcel_id, x, y, share, has_homes.

    Every parcel with homes has its share of the block's; each building counts once.  One
    more row per block, without parcel_id, is its centroid.
    """
    s = settings_for(6)
    once = read_table(spark, tables_dir, BUILDINGS).select("building_id", s.building_parcel_id, s.units).dropDuplicates(["building_id"])
    homes = P.units_per_parcel(once, s, keep_null_id=False).where(F.col(P.UNITS) > 0)
    parcels = read_table(spark, tables_dir, PARCELS).select("GEOID10", "parcel_id").where("GEOID10 is not null").distinct()
    points = read_table(spark, tables_dir, OVERLAY_POINTS).where("x is not null and y is not null").select("parcel_id", "x", "y")
    on_parcels = parcels.join(homes, "parcel_id").join(points, "parcel_id", "left")
    centres = (read_table(spark, tables_dir, ESTIMATES).select("GEOID10")
               .join(S.centroids(read_table(spark, tables_dir, BLOCK_SHAPES)), "GEOID10", "left")
               .join(on_parcels.groupBy("GEOID10").agg(F.sum(P.UNITS).alias("total")), "GEOID10", "left"))
    place = lambda own, centre: F.when(F.col("x").isNull(), F.col(centre)).otherwise(F.col(own)).alias(own)
    return on_parcels.join(centres, "GEOID10").select(
        "GEOID10", "parcel_id", place("x", "cx"), place("y", "cy"), (F.col(P.UNITS) / F.col("total")).alias("share"), F.lit(True).alias("has_homes"),
    ).unionByName(centres.select(
        "GEOID10", F.lit(None).cast("long").alias("parcel_id"), F.col("cx").alias("x"), F.col("cy").alias("y"),
        F.lit(None).cast("double").alias("share"), F.col("total").isNotNull().alias("has_homes")))


def points_of_blocks(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """The blocks' measures on their places: block id, parcel_id, x, y and POPULATION."""
    on_parcel, alone = F.col("parcel_id").isNotNull(), ~F.col("has_homes")
    spread = lambda m: F.when(on_parcel, F.col(m) * F.col("share")).when(alone, F.col(m)).otherwise(0.0)
    return blocks.join(places, "GEOID10").where(on_parcel | alone | (F.col("GQ") > 0)).select(
        *[c for c in blocks.columns if c == "year"], "GEOID10", "parcel_id", "x", "y", spread("HHP").alias(POPULATION[0]),
        F.when(on_parcel, 0.0).otherwise(F.col("GQ")).alias(POPULATION[1]), spread("HU").alias(POPULATION[2]))


def population_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents and homes of every inhabited block in 2010, placed on its parcels; written for later runs."""
    s = settings_for(6, 2010)
    blocks = A.run_blocks(A.year_blocks(read_table(spark, tables_dir, ESTIMATES), s), None, s)
    run = Run(f"{output_root(spark)}/points", {"year": 2010})
    run.write(points_of_blocks(blocks, residence_places(spark, tables_dir)), "population_points")
    run.finish(spark)
    return run.read(spark, "population_points").drop("year")


def city_boundary_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents and homes by their city in the older and in the newer boundaries (null: no city)."""
    points = population_points(spark, tables_dir)
    for layer, name in ((OVERLAY_ZONES, "old_city"), (ZONE_SHAPES, "new_city")):
        points = S.tag_smallest(points, read_table(spark, tables_dir, layer), "CityID", name)
    return points.groupBy("old_city", "new_city").agg(
        F.count("*").alias("points"), *[F.sum(_zero(F.col(c))).alias(c) for c in POPULATION])


def transit_area_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents and homes in the polygons of each code per year, and in any of them (null code).

    A block's places in each area are summed once; all years then share these sums.
    """
    s = settings_for(6)
    zones = read_table(spark, tables_dir, ZONE_SHAPES).where("code is not null")
    places = residence_places(spark, tables_dir)
    tagged = S.tag_points(places, None, zones).where("code is not null").select(*places.columns, "code").distinct()
    every = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("code"))
    areas = tagged.withColumn("area", F.explode(F.array(F.struct(F.lit(False).alias("all"), "code"), every))).drop("code").distinct()
    held = areas.groupBy("GEOID10", "area").agg(F.sum(_zero(F.col("share"))).alias("homes"), F.max(F.col("parcel_id").isNull().cast("int")).alias("centre"))

    alone = places.where("parcel_id is null").select("GEOID10", "has_homes")
    blocks = A.run_blocks(A.all_year_blocks(read_table(spark, tables_dir, ESTIMATES), s, ESTIMATE_YEARS), None, s).join(alone, "GEOID10")
    hhp, gq, hu = (_zero(F.col(m)) for m in ("HHP", "GQ", "HU"))
    part = F.when(F.col("has_homes"), F.col("homes")).otherwise(F.col("centre"))
    inside = blocks.join(held, "GEOID10").groupBy("year", "area").agg(
        F.sum(hhp * part + gq * F.col("centre")).alias("residents"), F.sum(hu * part).alias("housing_units"))
    codes = zones.select(F.struct(F.lit(False).alias("all"), "code").alias("area")).distinct().union(spark.range(1).select(every))
    region = blocks.groupBy("year").agg(F.sum(hhp + gq).alias("everybody"))
    years = spark.range(1).select(F.explode(F.array(*map(F.lit, ESTIMATE_YEARS))).alias("year")).join(region, "year", "left")
    grid = codes.withColumn("year", F.explode(F.array(*map(F.lit, ESTIMATE_YEARS)))).join(years, "year")
    return grid.join(inside, ["year", "area"], "left").select(
        F.col("year").cast("int").alias("year"), "area.code", _zero(F.col("residents")).alias("residents"),
        _zero(F.col("housing_units")).alias("housing_units"),
        F.when(F.col("everybody") > 0, _zero(F.col("residents")) / F.col("everybody")).alias("resident_share"))
