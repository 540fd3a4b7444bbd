"""Preparing a run: scoping, key normalisation, units per parcel and block profiles.

Each function maps DataFrames to a DataFrame and stays lazy.  The allocation plan
in :mod:`apportion.plans.allocation` reuses the same builders, so a single-step
query and the full run compute a step the same way.

Scale notes.  Buildings are the largest table and one parcel may hold a large
share of them; ``units_per_parcel`` is a hash aggregate whose partial (map-side)
step collapses that parcel to one row per task before the shuffle.  Everything
downstream is keyed by parcel or by block and carries at most one row per parcel
and zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import Settings
from apportion.functions.columns import as_text, label, positive, strict_sum

# Internal column names.
UNITS = "edunits"            # residential units of one parcel row
PARCEL_ROWS = "parcels"      # parcels rows of a block
BLOCK_UNITS = "exdunits"     # residential units of a block
PIECE_ROWS = "piece_parcels"
PIECE_UNITS = "piece_units"
N_PIECES = "n_pieces"
LABEL_UNITS = "juris_units"  # units of a block's parcels with equal reporting keys


# --- parcels -----------------------------------------------------------------

def scope_parcels(parcels: DataFrame, s: Settings) -> DataFrame:
    """Keep parcels rows flagged as lying in blocks that touch the area of interest.

    A null flag drops the row.  All columns are kept.
    """
    return parcels.where(F.col(s.filter_flag) == 1)


def normalize_zone_keys(parcels: DataFrame, s: Settings) -> DataFrame:
    """parcel id, block id and the configured zone columns as text under standard names."""
    return parcels.select(
        F.col(s.parcel_id).alias("parcel_id"),
        F.col(s.block_id).alias("GEOID10"),
        *[as_text(src).alias(dst) for src, dst in s.zone_keys],
    )


def run_parcels(parcels: DataFrame, s: Settings) -> DataFrame:
    """Parcels rows in the run's scope with normalised keys."""
    if s.scope_parcels:
        parcels = scope_parcels(parcels, s)
    return normalize_zone_keys(parcels, s)


def label_missing_zones(scoped: DataFrame, s: Settings) -> DataFrame:
    """Reporting keys of each normalised parcel row; a missing key becomes the label."""
    return scoped.select(
        "parcel_id", "GEOID10",
        *[label(k, s.missing_label).alias("b" + k) for k in s.key_names],
    )


def flag_parcels_in_blocks(parcels: DataFrame, aoi_blocks: DataFrame, s: Settings) -> DataFrame:
    """Set the scope flag to 1 on parcels rows of listed blocks, else 0.

    The block list is reduced to distinct ids and joined on the block id; a
    parcel with a null block id gets 0.
    """
    listed = aoi_blocks.select(F.col(s.block_id).alias("_listed_block")).distinct()
    out = parcels.join(listed, parcels[s.block_id] == listed["_listed_block"], "left")
    return out.select(
        *[F.col(c) if c != s.filter_flag
          else F.col("_listed_block").isNotNull().cast("int").alias(s.filter_flag)
          for c in parcels.columns]
    )


# --- buildings and units -----------------------------------------------------

def units_per_parcel(buildings: DataFrame, s: Settings, *, keep_null_id: bool = True) -> DataFrame:
    """Residential units per building parcel id; missing if any building lacks a count.

    Repeated building rows count again.  With ``keep_null_id`` the null parcel id
    forms a group of its own; the allocation drops it, as it joins no parcel.
    """
    b = buildings
    if not keep_null_id:
        b = b.where(F.col(s.building_parcel_id).isNotNull())
    return b.groupBy(F.col(s.building_parcel_id).alias("parcel_id")).agg(
        strict_sum(s.units).alias(UNITS)
    )


def parcel_units(scoped: DataFrame, units: DataFrame) -> DataFrame:
    """Attach each parcel row's units; no building or a missing sum gives 0."""
    return (
        scoped.join(units, "parcel_id", "left")
        .withColumn(UNITS, F.coalesce(F.col(UNITS), F.lit(0)).cast("bigint"))
    )


# --- blocks ------------------------------------------------------------------

def select_year(estimates: DataFrame, s: Settings) -> DataFrame:
    """Block id, county code and the five measures of the run's year."""
    from apportion.config import MEASURES
    return estimates.select(s.block_id, s.county_code, *[s.measure(m) for m in MEASURES])


def inhabited(hu: str, gq: str):
    """Blocks with housing units or group-quarters population; missing counts as false."""
    return positive(hu) | positive(gq)


def inhabited_blocks(year_estimates: DataFrame, s: Settings) -> DataFrame:
    return year_estimates.where(inhabited(s.measure("HU"), s.measure("GQ")))


def scope_estimates(estimates: DataFrame, aoi_blocks: DataFrame, s: Settings) -> DataFrame:
    """Estimate rows of blocks listed in the area of interest, each once."""
    return estimates.join(
        aoi_blocks.select(s.block_id), s.block_id, "left_semi"
    )


def block_zone_pairs(scoped: DataFrame, s: Settings) -> DataFrame:
    """Distinct (block, zone keys) seen on parcels; null is a value of its own."""
    return scoped.select("GEOID10", *s.key_names).distinct()


def split_blocks(pairs: DataFrame) -> DataFrame:
    """Blocks with more than one zone, most zones first, then by block id (nulls last)."""
    return (
        pairs.groupBy("GEOID10").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.desc("n"), F.asc_nulls_last("GEOID10"))
    )


def block_development(pu: DataFrame) -> DataFrame:
    """Parcel rows and total units per block of the parcels (null block id kept)."""
    return pu.groupBy("GEOID10").agg(
        F.count(F.lit(1)).alias(PARCEL_ROWS),
        F.sum(UNITS).cast("bigint").alias(BLOCK_UNITS),
    )


def piece_units(pu: DataFrame, s: Settings) -> DataFrame:
    """Units per block and reporting keys: the numerators of the household shares."""
    labelled = [label(k, s.missing_label).alias("b" + k) for k in s.key_names]
    return (
        pu.select("GEOID10", *labelled, UNITS)
        .groupBy("GEOID10", *s.report_names)
        .agg(F.sum(UNITS).cast("bigint").alias(LABEL_UNITS))
    )


def pieces(pu: DataFrame, s: Settings) -> DataFrame:
    """One row per (block, raw zone keys) with block-level figures attached.

    The parcel rows are aggregated once to pieces (map-side combine first, so a
    block holding a large share of the parcels shuffles one row per piece and
    task), then windows on the block add its parcel count, unit total and number
    of pieces, and the units of all pieces sharing the reporting keys.  The
    second window is partitioned by block and reporting keys, which the block
    partitioning already satisfies; both shuffles carry piece-sized data, and
    the result stays partitioned by block id for the joins that follow.
    Parcels without a block id are dropped: they cannot reach any block.
    """
    agg = (
        pu.where(F.col("GEOID10").isNotNull())
        .groupBy("GEOID10", *s.key_names)
        .agg(F.count(F.lit(1)).alias(PIECE_ROWS), F.sum(UNITS).cast("bigint").alias(PIECE_UNITS))
    )
    block = Window.partitionBy("GEOID10")
    labelled = [label(k, s.missing_label) for k in s.key_names]
    same_label = Window.partitionBy("GEOID10", *labelled)
    return agg.select(
        "GEOID10", *s.key_names,
        F.sum(PIECE_ROWS).over(block).cast("bigint").alias(PARCEL_ROWS),
        F.sum(PIECE_UNITS).over(block).cast("bigint").alias(BLOCK_UNITS),
        F.count(F.lit(1)).over(block).alias(N_PIECES),
        F.sum(PIECE_UNITS).over(same_label).cast("bigint").alias(LABEL_UNITS),
    )


def block_summary(piece_rows: DataFrame) -> DataFrame:
    """One row per block of the parcels: parcel rows, units and number of pieces."""
    return piece_rows.select("GEOID10", PARCEL_ROWS, BLOCK_UNITS, N_PIECES).dropDuplicates(["GEOID10"])


def normalize_lookup(lookup: DataFrame, s: Settings, prefix: str = "b") -> DataFrame:
    """Centroid lookup as block id plus zone keys as text, named ``prefix + key``."""
    return lookup.select(
        F.col(s.block_id).alias("GEOID10"),
        *[as_text(src).alias(prefix + dst) for src, dst in s.zone_keys],
    )
