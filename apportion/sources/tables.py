"""Reading the staged input tables of an allocation run.

Every table is a Parquet dataset named after the table inside one folder.  The
readers are lazy: Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of a run, by role.
ESTIMATES = "block_estimates"
PARCELS = "parcels"
BUILDINGS = "buildings"
AOI_BLOCKS = "aoi_blocks"
CENTROID_ZONES = "centroid_zones"
GQ_PICKS = "gq_picks"
PARCEL_POINTS = "parcel_points"
BLOCK_SHAPES = "block_shapes"
ZONE_SHAPES = "zone_shapes"
OVERLAY_POINTS = "overlay_points"
OVERLAY_ZONES = "overlay_zones"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# Rows of a large table that one task groups or joins at once.
ROWS_PER_TASK = 250_000


def task_count(*tables: DataFrame) -> int:
    """Tasks to deal the largest of these stored tables out to, so that none gets more as they grow.

    Spark merges the partitions of its own shuffles down to one per core or 64 MB compressed,
    which groups of many short rows unpack to several GB.  Counting a stored table reads only
    its file footers.
    """
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, *(math.ceil(t.count() / ROWS_PER_TASK) for t in tables))


@dataclass(frozen=True)
class Inputs:
    """The tables one allocation run reads.  Optional ones are None when absent."""

    estimates: DataFrame
    parcels: DataFrame
    buildings: DataFrame
    centroid_zones: DataFrame | None = None
    gq_picks: DataFrame | None = None
    aoi_blocks: DataFrame | None = None


def load_inputs(spark: SparkSession, tables_dir: str, *, aoi: bool = True) -> Inputs:
    """Lazily open the estimates, parcels, buildings, lookups and picks of a folder."""
    return Inputs(
        estimates=read_table(spark, tables_dir, ESTIMATES),
        parcels=read_table(spark, tables_dir, PARCELS),
        buildings=read_table(spark, tables_dir, BUILDINGS),
        centroid_zones=read_table(spark, tables_dir, CENTROID_ZONES),
        gq_picks=read_table(spark, tables_dir, GQ_PICKS),
        aoi_blocks=read_table(spark, tables_dir, AOI_BLOCKS) if aoi else None,
    )


# Columns the allocation needs from each staged table, for year 2010.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    ESTIMATES: ("GEOID10", "COUNTYFP10", "POP2010", "HHP2010", "GQ2010", "HU2010", "OHU2010"),
    BUILDINGS: ("parcel_id", "residential_units"),
    PARCELS: ("parcel_id", "GEOID10", "CNTYNAME", "code", "CityID", "Filter"),
}


def missing_columns(df: DataFrame, required: tuple[str, ...]) -> list[str]:
    """Required columns absent from ``df``, in the order given; names match exactly."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def scan_inputs(spark: SparkSession, tables_dir: str,
                required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """Open the staged estimates, buildings and parcels and check their columns.

    Returns one row per table with its row count and the list of required
    columns it lacks.  The check uses only the file schemas and raises before any
    data is read when a list is not empty; the row counts are one aggregation per
    table, unioned into a single job.
    """
    parts = []
    problems = {}
    for name, cols in required.items():
        df = read_table(spark, tables_dir, name)
        missing = missing_columns(df, cols)
        if missing:
            problems[name] = missing
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"),
                F.col("rows"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing"),
            )
        )
    if problems:
        detail = "; ".join(f"{t}: {', '.join(m)}" for t, m in problems.items())
        raise ValueError(f"input tables lack required columns: {detail}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
