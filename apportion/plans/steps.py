"""Single steps of the allocation, each readable on its own.

Every function takes a Spark session and the folder holding the input tables,
and returns a lazy DataFrame for one step of the crossed-geography run (mode 6,
year 2010) unless its docstring names another mode.  The steps share the
builders of :mod:`apportion.plans.allocation`, so each computes exactly what the
full run computes at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import MEASURES, settings_for
from apportion.functions.columns import half_even_share
from apportion.operators import prepare as P
from apportion.operators.group_quarters import choose_gq_pieces, pick_by_rule
from apportion.plans import allocation as A
from apportion.sources.tables import (
    AOI_BLOCKS,
    BUILDINGS,
    CENTROID_ZONES,
    ESTIMATES,
    PARCELS,
    load_inputs,
    read_table,
)

YEAR = 2010


def _mode(spark: SparkSession, tables_dir: str, mode: int = 6):
    s = settings_for(mode, YEAR)
    return s, load_inputs(spark, tables_dir, aoi=s.restrict_to_aoi)


def _allocation(spark: SparkSession, tables_dir: str, mode: int = 6) -> A.Allocation:
    s, inputs = _mode(spark, tables_dir, mode)
    return A.allocate(inputs, s)


def _year(cols=MEASURES):
    return [F.col(m).alias(f"{m}{YEAR}") for m in cols]


def _all_parcel_units(spark: SparkSession, tables_dir: str):
    """Every parcels row (whatever its flag) with normalised keys and units."""
    s = settings_for(6, YEAR)
    scoped = P.normalize_zone_keys(read_table(spark, tables_dir, PARCELS), s)
    units = P.units_per_parcel(read_table(spark, tables_dir, BUILDINGS), s, keep_null_id=False)
    return s, P.parcel_units(scoped, units)


# --- parcels and blocks --------------------------------------------------------

def scope_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels rows flagged Filter = 1, all columns unchanged."""
    return P.scope_parcels(read_table(spark, tables_dir, PARCELS), settings_for(5))


def normalize_zone_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels with county, code and city as text under COUNTY, SecField, SecField2."""
    return P.normalize_zone_keys(read_table(spark, tables_dir, PARCELS), settings_for(6))


def select_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block id, county code and the five 2010 measures of every block."""
    return P.select_year(read_table(spark, tables_dir, ESTIMATES), settings_for(6, YEAR))


def inhabited_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks with 2010 housing units or group-quarters population."""
    s = settings_for(6, YEAR)
    return P.inhabited_blocks(P.select_year(read_table(spark, tables_dir, ESTIMATES), s), s)


def scope_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2010 estimate rows of blocks listed in the area of interest, each once."""
    s = settings_for(5, YEAR)
    est = P.select_year(read_table(spark, tables_dir, ESTIMATES), s)
    return P.scope_estimates(est, read_table(spark, tables_dir, AOI_BLOCKS), s)


def normalize_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid lookup as block id and keys as text, named bCOUNTY, bSecField, bSecField2."""
    return P.normalize_lookup(read_table(spark, tables_dir, CENTROID_ZONES), settings_for(6))


def label_missing_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting keys of each parcels row; a missing key becomes 'Not Available'."""
    s = settings_for(6)
    return P.label_missing_zones(P.normalize_zone_keys(read_table(spark, tables_dir, PARCELS), s), s)


def units_per_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residential units per building parcel id; missing if any building lacks a count."""
    return P.units_per_parcel(read_table(spark, tables_dir, BUILDINGS), settings_for(6))


def parcel_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcels row with the units of its buildings (0 when none are usable)."""
    s = settings_for(6)
    parcels = read_table(spark, tables_dir, PARCELS)
    units = P.units_per_parcel(read_table(spark, tables_dir, BUILDINGS), s, keep_null_id=False)
    return parcels.join(units, "parcel_id", "left").select(
        "parcel_id", "GEOID10", "CNTYNAME", "code", "CityID",
        F.coalesce(F.col(P.UNITS), F.lit(0)).cast("bigint").alias(P.UNITS),
    )


def block_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct block and zone key combinations over all parcels rows."""
    s = settings_for(6)
    return P.block_zone_pairs(P.normalize_zone_keys(read_table(spark, tables_dir, PARCELS), s), s)


def split_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose parcels fall in more than one zone, most zones first."""
    s = settings_for(6)
    return P.split_blocks(P.block_zone_pairs(P.normalize_zone_keys(read_table(spark, tables_dir, PARCELS), s), s))


def block_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel rows and total units per parcels block id."""
    _, pu = _all_parcel_units(spark, tables_dir)
    return P.block_development(pu)


def piece_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per block and reporting keys: the numerators of the household shares."""
    s, pu = _all_parcel_units(spark, tables_dir)
    return P.piece_units(pu, s)


def unit_share_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded share of a block's units in each reporting zone, for blocks with units."""
    s, pu = _all_parcel_units(spark, tables_dir)
    pu = pu.where(F.col("GEOID10").isNotNull())
    shares = P.piece_units(pu, s).join(P.block_development(pu), "GEOID10")
    return shares.where(F.col(P.BLOCK_UNITS) > 0).select(
        "GEOID10", *s.report_names, P.LABEL_UNITS, P.BLOCK_UNITS,
        half_even_share(P.LABEL_UNITS, P.BLOCK_UNITS).alias("bs_rxHHpop"),
    )


def block_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabited blocks with their parcel rows and units; both missing without parcels."""
    a = A.prepare(_mode(spark, tables_dir)[1], settings_for(6, YEAR))
    return a.profile.select("GEOID10", P.PARCEL_ROWS, P.BLOCK_UNITS, *_year(["HU", "GQ"]))


def piece_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per inhabited block and zone, ratios starting at 0."""
    s = settings_for(6, YEAR)
    prep = A.prepare(_mode(spark, tables_dir)[1], s)
    return prep.frame.select(
        "GEOID10", *s.key_names, *_year(),
        F.lit(0.0).alias("rxHHpop"), F.lit(0.0).alias("rxGQpop"),
    )


def _profile(spark, tables_dir):
    return A.prepare(_mode(spark, tables_dir)[1], settings_for(6, YEAR)).profile


def blocks_without_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabited blocks without any parcels row: the first centroid worklist."""
    return _profile(spark, tables_dir).where(A.no_parcels()).select("GEOID10", *_year(["HU", "GQ"]))


def undeveloped_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabited blocks with parcels but no residential units."""
    return _profile(spark, tables_dir).where(A.undeveloped()).select(
        "GEOID10", P.PARCEL_ROWS, *_year(["HU", "GQ"]))


def undeveloped_split_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeveloped blocks in several zones, with the zone count: the second worklist."""
    return _profile(spark, tables_dir).where(A.undeveloped_split()).select(
        "GEOID10", P.PARCEL_ROWS, P.BLOCK_UNITS, *_year(["HU", "GQ"]),
        F.col(P.N_PIECES).cast("bigint").alias("n"))


def undeveloped_whole_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeveloped blocks in one zone; they take all household population there."""
    return _profile(spark, tables_dir).where(A.undeveloped_whole()).select(
        "GEOID10", F.lit(1).alias("nosplit"))


# --- household ratios ----------------------------------------------------------

def assign_no_parcel_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks without parcels: keys and ratio from each centroid lookup row."""
    a = _allocation(spark, tables_dir)
    return a.resolved.where(A.no_parcels()).select(
        "GEOID10", "COUNTY", "SecField", "SecField2", "rxHHpop")


def assign_centroid_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction rule (county and code zones, all parcels): the centroid's code decides."""
    a = _allocation(spark, tables_dir, mode=1)
    return a.resolved.where(A.undeveloped_split()).select(
        "GEOID10", "COUNTY", "SecField", "lookup_code", "rxHHpop")


def assign_centroid_all_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-key rule: fill missing keys from the centroid zone, then require all equal."""
    a = _allocation(spark, tables_dir)
    return a.resolved.where(A.undeveloped_split()).select(
        "GEOID10", "COUNTY", "SecField", "SecField2", "rxHHpop")


def assign_centroid_partial_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial-coverage rule (mode 5 scope): county must match, label may stand for a key."""
    a = _allocation(spark, tables_dir, mode=5)
    return a.resolved.where(A.undeveloped_split()).select("GEOID10", "COUNTY", "SecField", "rxHHpop")


def assign_undeveloped_whole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeveloped blocks in one zone get ratio 1 there."""
    a = _allocation(spark, tables_dir)
    return a.resolved.where(A.undeveloped_whole()).select(
        "GEOID10", "COUNTY", "SecField", "SecField2", "rxHHpop")


def apply_unit_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Developed blocks: each piece's rounded share of the block's units."""
    a = _allocation(spark, tables_dir)
    return a.resolved.where(A.developed()).select(
        "GEOID10", "bCOUNTY", "bSecField", "bSecField2", "rxHHpop")


def allocate_household_pop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated household population of every piece: HHP times the rounded ratio."""
    r = _allocation(spark, tables_dir).result()
    return r.select("GEOID10", "bCOUNTY", "bSecField", "bSecField2", "HHP2010", "rxHHpop", "splitblkHHpop")


def final_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation as exported: reporting keys, measures, ratios and populations."""
    return _allocation(spark, tables_dir).result()


# --- group quarters ------------------------------------------------------------

def gq_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of split blocks with group quarters, to pick one from (gqyes 0)."""
    return A.gq_candidates(_allocation(spark, tables_dir))


def assign_gq_no_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks with group quarters and no parcels get all of it."""
    prep = A.prepare(_mode(spark, tables_dir)[1], settings_for(6, YEAR))
    return prep.profile.where(A.no_parcels() & (F.col("GQ") > 0)).select(
        "GEOID10", F.col("GQ").alias("GQ2010"), F.lit(1.0).alias("rxGQpop"),
        (F.col("GQ") * F.lit(1.0)).alias("splitblkGQpop"))


def _single_piece_gq(spark, tables_dir):
    a = _allocation(spark, tables_dir)
    return a.resolved.where(F.col("_single_row") & (F.col("GQ") > 0))


def assign_gq_single_piece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-quarters blocks with a single allocation row get all of it there."""
    return _single_piece_gq(spark, tables_dir).select(
        "GEOID10", F.col("GQ").alias("GQ2010"), F.lit(1.0).alias("rxGQpop"),
        (F.col("GQ") * F.lit(1.0)).alias("splitblkGQpop"))


def single_piece_gq_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-quarters blocks that end up with exactly one allocation row."""
    return _single_piece_gq(spark, tables_dir).select("GEOID10", F.lit(1).cast("bigint").alias("gqnosplit"))


def apply_gq_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pieces with ratio 1 where a hand pick names them (one copy per pick)."""
    a = _allocation(spark, tables_dir)
    return a.rows.where(A.gq_split()).select("GEOID10", "bCOUNTY", "bSecField", "bSecField2", "rxGQpop")


def allocate_gq_pop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-quarters ratio and allocated population of every piece."""
    r = _allocation(spark, tables_dir).result()
    return r.select("GEOID10", "bCOUNTY", "bSecField", "bSecField2", "GQ2010", "rxGQpop", "splitblkGQpop")


def pick_gq_piece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark one candidate piece per split group-quarters block, honouring hand picks.

    A hand pick naming a candidate wins, then a candidate in the zone of one of
    the block's centroid lookup rows, then the first candidate by keys.
    """
    s = settings_for(6, YEAR)
    cand = A.gq_candidates(_allocation(spark, tables_dir))
    return choose_gq_pieces(cand, read_table(spark, tables_dir, "gq_picks"),
                            read_table(spark, tables_dir, CENTROID_ZONES), s)


def gq_pick_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone that gets a split block's group quarters where no hand pick names one, and why."""
    s = settings_for(6, YEAR)
    return pick_by_rule(A.gq_candidates(_allocation(spark, tables_dir)), read_table(spark, tables_dir, "gq_picks"),
                        read_table(spark, tables_dir, CENTROID_ZONES), s)
