"""Ingest and staging jobs: raw extracts in, typed Parquet tables out.

Raw inputs arrive as a headed CSV estimates extract, a headed CSV buildings
inventory and dBASE attribute tables from GIS.  Each ingest job parses its input
in parallel, writes the typed table to a staging folder (replacing an earlier
copy) and returns the staged table read back, so later runs read Parquet with
column pruning and filter pushdown instead of parsing text again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.sources import sinks
from apportion.sources.dbf import read_dbf
from apportion.sources.shapefile import read_shapefile
from apportion.sources.tables import (
    AOI_BLOCKS,
    BLOCK_SHAPES,
    BUILDINGS,
    CENTROID_ZONES,
    ESTIMATES,
    GQ_PICKS,
    PARCELS,
    ZONE_SHAPES,
    read_table,
    scan_inputs as scan_staged,
    table_path,
)
from apportion.sources.text import read_buildings_csv, read_estimates_csv
from apportion.sources.workspace import output_root

# Columns and types of the parcel overlay attribute table, in export order.
PARCEL_COLUMNS = [
    ("parcel_id", "bigint"),
    ("GEOID10", "string"),
    ("CNTYNAME", "string"),
    ("code", "string"),
    ("CityID", "bigint"),
    ("Filter", "int"),
    ("land_use_type_id", "int"),
    ("parcel_sqft", "double"),
]

# Attributes of the polygon layers, in export order.
BLOCK_COLUMNS = [("GEOID10", "string")]
ZONE_COLUMNS = [("zone_id", "bigint"), ("CNTYNAME", "string"), ("code", "string"), ("CityID", "bigint")]

# Tables a run reads, in the order they are staged.
STAGED_TABLES = (ESTIMATES, PARCELS, BUILDINGS, AOI_BLOCKS, CENTROID_ZONES, GQ_PICKS)


def staged_path(spark: SparkSession, name: str) -> str:
    return table_path(f"{output_root(spark)}/staged", name)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a typed table to its staging folder (replacing it) and read it back."""
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def ingest_estimates(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Parse the estimates extract (ids as text, measures as numbers) and stage it."""
    return stage(spark, read_estimates_csv(spark, csv_path), out_path)


def ingest_buildings(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Parse the buildings inventory into integer columns and stage it."""
    return stage(spark, read_buildings_csv(spark, csv_path), out_path)


def ingest_parcels_dbf(spark: SparkSession, dbf_path: str, out_path: str,
                       columns=PARCEL_COLUMNS) -> DataFrame:
    """Read the parcel overlay exported as dBASE (deleted records skipped) and stage it."""
    return stage(spark, read_dbf(spark, dbf_path, columns), out_path)


def ingest_polygon_layers(spark: SparkSession, blocks_path: str, zones_path: str, out_dir: str) -> DataFrame:
    """Read the block and zone shapefiles and stage them as the tables of a geometry run.

    Returns both staged layers together, with ``layer`` 'blocks' or 'zones'.
    """
    blocks = stage(spark, read_shapefile(spark, blocks_path, BLOCK_COLUMNS), table_path(out_dir, BLOCK_SHAPES))
    zones = stage(spark, read_shapefile(spark, zones_path, ZONE_COLUMNS), table_path(out_dir, ZONE_SHAPES))
    both = blocks.select(F.lit("blocks").alias("layer"), "*").unionByName(
        zones.select(F.lit("zones").alias("layer"), "*"), allowMissingColumns=True)
    return both.select("layer", *[name for name, _ in BLOCK_COLUMNS + ZONE_COLUMNS], "rings")


def stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the six input tables of a run and report the rows of each staged copy.

    Runs can read the folder ``staged`` below the output root as their tables.

    Every table is copied to its own folder below the staging root (a rerun
    replaces the copy); the copies are written as concurrent jobs, and the
    counts are taken from the staged copies in one union of single-row
    aggregations.
    """
    paths = {name: staged_path(spark, name) for name in STAGED_TABLES}
    with ThreadPoolExecutor(max_workers=3) as pool:
        jobs = [pool.submit(sinks.write_table, read_table(spark, tables_dir, name), path)
                for name, path in paths.items()]
        for j in jobs:
            j.result()
    parts = []
    for name, path in paths.items():
        back = spark.read.parquet(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), F.col("rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the staged estimates, buildings and parcels and confirm the needed columns.

    Fails before reading any data when a required column is missing.
    """
    return scan_staged(spark, tables_dir)
