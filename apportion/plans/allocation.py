"""The allocation of block population to zones, as one lazy DataFrame plan.

Household population of a block is divided among the zones ("pieces") its
parcels fall in, in proportion to residential units.  Blocks without usable
weights fall back to the zone holding their centroid, and group-quarters
population goes whole to one piece.  The plan is:

1. units per parcel from buildings (map-side combined, so a parcel holding a
   large share of the buildings costs one row per task);
2. parcel rows with units, aggregated once to pieces, with block totals from a
   window on the block id;
3. inhabited blocks left-joined to their pieces, giving one row per piece, or
   one row with missing keys for a block without parcels;
4. one conditional left join to the centroid lookup for the two block classes
   that use it, and one to the group-quarters picks for split blocks;
5. each key and ratio chosen by one ``CASE`` over the block's class.

The block classes are disjoint: no parcels; developed (units > 0); undeveloped
in one zone; undeveloped in several zones.  Missing values follow the rules of
:mod:`apportion.functions.columns`: a test on a missing value gives a missing
ratio, zone keys match missing to missing, and shares are rounded half to even
before they are multiplied and never renormalised, so audits can report blocks
whose population is not conserved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import (
    ALL_KEYS_RULE,
    MEASURES,
    NOT_AVAILABLE,
    PARTIAL_COVERAGE_RULE,
    ZONE_RULE,
    Settings,
)
from apportion.functions.columns import choose, half_even_share, label, positive, same_keys_residual
from apportion.operators import prepare as P
from apportion.sources.tables import Inputs

# Output columns besides the keys and measures.
RATIO_COLUMNS = ("rxHHpop", "rxGQpop", "splitblkHHpop", "splitblkGQpop")

# Internal names of the lookup columns joined to the frame.
LK = "lk_"      # first (or only) centroid lookup join
LK2 = "lk2_"    # second lookup join of the partial-coverage rule
PK = "pk_"      # group-quarters picks


@dataclass(frozen=True)
class Prepared:
    """Intermediate tables of a run, shared by the allocation and its worklists."""

    settings: Settings
    scoped: DataFrame        # scoped parcel rows with normalised keys
    units: DataFrame       # residential units per parcel id
    pu: DataFrame          # parcel rows with units
    pieces: DataFrame      # one row per (block, raw keys) with block figures
    blocks: DataFrame      # inhabited blocks in scope; measures named POP, HHP, ...
    frame: DataFrame       # blocks left-joined to pieces
    profile: DataFrame     # one row per block: blocks with parcel rows, units, pieces


# --- blocks ------------------------------------------------------------------

def year_blocks(estimates: DataFrame, s: Settings) -> DataFrame:
    """Block id, county code and the year's five measures under plain names."""
    return estimates.select(
        F.col(s.block_id).alias("GEOID10"),
        F.col(s.county_code).alias("COUNTYFP10"),
        *[F.col(s.measure(m)).alias(m) for m in MEASURES],
    )


def all_year_blocks(estimates: DataFrame, s: Settings, years) -> DataFrame:
    """One row per block and year, measures under plain names.

    The wide table is unpivoted with a generator in the scan's stage, so the
    estimates are read once for all years and no shuffle is added.
    """
    rows = F.array(*[
        F.struct(F.lit(y).alias("year"), *[F.col(f"{m}{y}").alias(m) for m in MEASURES])
        for y in years
    ])
    return estimates.select(
        F.col(s.block_id).alias("GEOID10"),
        F.col(s.county_code).alias("COUNTYFP10"),
        F.inline(rows),
    ).select("year", "GEOID10", "COUNTYFP10", *MEASURES)


def run_blocks(blocks: DataFrame, aoi_blocks: DataFrame | None, s: Settings) -> DataFrame:
    """Inhabited blocks of the run, limited to the area of interest when the mode asks."""
    if s.restrict_to_aoi:
        if aoi_blocks is None:
            raise ValueError(f"mode {s.mode} needs the list of blocks in the area of interest")
        blocks = blocks.join(
            aoi_blocks.select(F.col(s.block_id).alias("GEOID10")), "GEOID10", "left_semi"
        )
    return blocks.where(positive("HU") | positive("GQ"))


# --- preparation -------------------------------------------------------------

def prepare(inputs: Inputs, s: Settings, *, years=None) -> Prepared:
    """Build the shared intermediate tables of a run (still lazy)."""
    scoped = P.run_parcels(inputs.parcels, s)
    units = P.units_per_parcel(inputs.buildings, s, keep_null_id=False)
    pu = P.parcel_units(scoped, units)
    piece_rows = P.pieces(pu, s)
    blocks = (all_year_blocks(inputs.estimates, s, years) if years is not None
              else year_blocks(inputs.estimates, s))
    blocks = run_blocks(blocks, inputs.aoi_blocks, s)
    frame = blocks.join(piece_rows, "GEOID10", "left")
    profile = blocks.join(P.block_summary(piece_rows), "GEOID10", "left")
    return Prepared(s, scoped, units, pu, piece_rows, blocks, frame, profile)


def checkpoint_pieces(prep: Prepared) -> Prepared:
    """The same tables with the piece table checkpointed to the shared folder.

    The pieces hold the work on the largest inputs (buildings and parcels);
    plans that read them more than once start from the checkpoint instead of
    recomputing them, and the lineage is cut for recovery.
    """
    pieces = prep.pieces.checkpoint(eager=True)
    frame = prep.blocks.join(pieces, "GEOID10", "left")
    profile = prep.blocks.join(P.block_summary(pieces), "GEOID10", "left")
    return Prepared(prep.settings, prep.scoped, prep.units, prep.pu, pieces, prep.blocks, frame, profile)


# --- block classes -----------------------------------------------------------

def no_parcels() -> Column:
    return F.col(P.PARCEL_ROWS).isNull()


def developed() -> Column:
    return F.col(P.PARCEL_ROWS).isNotNull() & (F.col(P.BLOCK_UNITS) > 0)


def undeveloped() -> Column:
    return F.col(P.PARCEL_ROWS).isNotNull() & (F.coalesce(F.col(P.BLOCK_UNITS), F.lit(0)) == 0)


def split() -> Column:
    return F.col(P.N_PIECES) > 1


def undeveloped_split() -> Column:
    return undeveloped() & split()


def undeveloped_whole() -> Column:
    return undeveloped() & (F.col(P.N_PIECES) == 1)


def gq_split() -> Column:
    """Split blocks with group-quarters population: the pick candidates."""
    return F.coalesce(split(), F.lit(False)) & positive("GQ")


# --- centroid lookup ---------------------------------------------------------

def lookup_table(lookup: DataFrame, s: Settings, prefix: str) -> DataFrame:
    """Lookup keys as text under ``prefix + key``, with the block's row count."""
    lk = P.normalize_lookup(lookup, s, prefix=prefix).withColumnRenamed("GEOID10", prefix + "GEOID10")
    return lk.withColumn(prefix + "rows", F.count(F.lit(1)).over(Window.partitionBy(prefix + "GEOID10")))


def lookup_by_worklist(prep: Prepared, without_parcels: DataFrame, undeveloped_split: DataFrame) -> DataFrame:
    """One lookup from a table for each household worklist, both with the run's source key columns.

    A block is on one list at most, and only the rows of its own list's table are kept.
    """
    s = prep.settings
    with_parcels = prep.pieces.select(F.col("GEOID10").alias(s.block_id)).distinct()
    columns = [s.block_id, *s.source_keys]
    return (without_parcels.select(*columns).join(with_parcels, s.block_id, "left_anti")
            .unionByName(undeveloped_split.select(*columns).join(with_parcels, s.block_id, "left_semi")))


def join_lookup(frame: DataFrame, lookup: DataFrame, s: Settings, when: Column,
                prefix: str = LK, county_match: Column | None = None) -> DataFrame:
    """Left-join lookup rows of the block to the frame rows selected by ``when``.

    Each matching lookup row makes its own copy of the frame row; other rows are
    kept once with missing lookup columns.  Only the blocks that use the lookup
    are matched, so a general centroid table can be passed as it is.
    """
    lk = lookup_table(lookup, s, prefix)
    cond = (frame["GEOID10"] == lk[prefix + "GEOID10"]) & when
    if county_match is not None:
        cond = cond & county_match
    return frame.join(lk, cond, "left")


def lookup_keys(s: Settings, prefix: str = LK) -> list[Column]:
    return [F.col(prefix + k) for k in s.key_names]


# --- household ratio rules ---------------------------------------------------

def no_parcel_rule(s: Settings) -> tuple[list[Column], Column]:
    """Keys and ratio of a block without parcels, from its centroid zone.

    County and code come from the lookup when its code is present, which also
    sets the ratio to 1; a third key is taken whenever the lookup has it.
    """
    lk = lookup_keys(s)
    has_code = lk[1].isNotNull()
    keys = [F.when(has_code, lk[0]), lk[1], *lk[2:]]
    return keys, F.when(has_code, F.lit(1.0)).otherwise(F.lit(0.0))


def all_keys_rule(s: Settings) -> tuple[list[Column], Column]:
    """Fill each missing key from the centroid zone, then require every key equal.

    The ratio is 1 when the lookup has a county and all keys are equal, 0 when
    one differs or the lookup has no county (or there is no lookup), and missing
    when a comparison involves a missing key.
    """
    raw = [F.col(k) for k in s.key_names]
    lk = lookup_keys(s)
    filled = [F.coalesce(r, l) for r, l in zip(raw, lk)]
    test = lk[0].isNotNull()
    for f, l in zip(filled, lk):
        test = test & (l == f)
    return filled, choose(test, 1.0, F.lit(0.0))


def zone_rule(s: Settings) -> tuple[list[Column], Column]:
    """Second key of the centroid zone must equal the piece's; county is ignored."""
    raw = [F.col(k) for k in s.key_names]
    lk = lookup_keys(s)
    test = lk[1].isNotNull() & (lk[1] == raw[1])
    return raw, choose(test, 1.0, F.lit(0.0))


def partial_coverage_fill(s: Settings) -> list[Column]:
    """A missing key becomes the label when the lookup holds exactly the label there."""
    raw = [F.col(k) for k in s.key_names]
    lk = lookup_keys(s)
    return [F.coalesce(r, F.when(l == F.lit(NOT_AVAILABLE), l)) for r, l in zip(raw, lk)]


def partial_coverage_ratio(s: Settings) -> Column:
    lk2 = lookup_keys(s, LK2)
    test = lk2[1].isNotNull() & (lk2[1] == F.col(s.key_names[1]))
    return choose(test, 1.0, F.lit(0.0))


# --- the allocation ----------------------------------------------------------

@dataclass(frozen=True)
class Allocation:
    """Result of a run with the intermediate tables worth reporting."""

    prepared: Prepared
    resolved: DataFrame     # frame rows with final keys and household ratio, before picks
    rows: DataFrame         # one row per piece copy, all internal columns
    settings: Settings

    def result(self, *, year_suffix: bool = True) -> DataFrame:
        """The allocation table: block id, reporting keys, measures, ratios, populations."""
        return final_projection(self.rows, self.settings, year_suffix=year_suffix)


def resolve_household(prep: Prepared, lookup: DataFrame | None) -> DataFrame:
    """Frame rows with keys filled and the household ratio, before the GQ picks.

    The lookup is joined once for blocks without parcels and undeveloped split
    blocks; the partial-coverage rule joins it a second time on the county.
    """
    s = prep.settings
    f = prep.frame
    needs_lookup = no_parcels() | F.coalesce(undeveloped_split(), F.lit(False))
    if lookup is None:
        lookup = f.sparkSession.createDataFrame([], "GEOID10 string").select(
            "GEOID10", *[F.lit(None).cast("string").alias(src) for src in s.source_keys])
    f = join_lookup(f, lookup, s, needs_lookup)

    np_keys, np_ratio = no_parcel_rule(s)
    if s.centroid_rule == ALL_KEYS_RULE:
        sp_keys, sp_ratio = all_keys_rule(s)
    elif s.centroid_rule == ZONE_RULE:
        sp_keys, sp_ratio = zone_rule(s)
    elif s.centroid_rule == PARTIAL_COVERAGE_RULE:
        sp_keys = partial_coverage_fill(s)
        f = f.select(
            *[c for c in f.columns if c not in s.key_names],
            *[F.when(undeveloped_split(), k).otherwise(F.col(name)).alias(name)
              for k, name in zip(sp_keys, s.key_names)],
        )
        sp_keys = [F.col(k) for k in s.key_names]
        lk2 = lookup_table(lookup, s, LK2)
        cond = ((f["GEOID10"] == lk2[LK2 + "GEOID10"]) & F.coalesce(undeveloped_split(), F.lit(False))
                & same_keys_residual([f[s.key_names[0]]], [lk2[LK2 + s.key_names[0]]]))
        f = f.join(lk2, cond, "left")
        sp_ratio = partial_coverage_ratio(s)
    else:
        raise ValueError(f"unknown centroid rule {s.centroid_rule!r}")

    share = half_even_share(P.LABEL_UNITS, P.BLOCK_UNITS)
    ratio = (
        F.when(no_parcels(), np_ratio)
        .when(developed(), share)
        .when(undeveloped_split(), sp_ratio)
        .otherwise(F.lit(1.0))
    )
    keys = [
        F.when(no_parcels(), npk).when(undeveloped_split(), spk).otherwise(F.col(name))
        for npk, spk, name in zip(np_keys, sp_keys, s.key_names)
    ]
    single_row = (
        (no_parcels() & (F.coalesce(F.col(LK + "rows"), F.lit(0)) <= 1))
        | (~no_parcels() & (F.col(P.N_PIECES) == 1))
    )
    extra = ["year"] if "year" in f.columns else []
    return f.select(
        *extra, "GEOID10", "COUNTYFP10",
        *[k.alias(name) for k, name in zip(keys, s.key_names)],
        *[label(k, s.missing_label).alias("b" + name) for k, name in zip(keys, s.key_names)],
        *MEASURES,
        P.PARCEL_ROWS, P.BLOCK_UNITS, P.N_PIECES,
        ratio.alias("rxHHpop"),
        single_row.alias("_single_row"),
        F.col(LK + s.key_names[1]).alias("lookup_code"),
    )


def picks_table(picks: DataFrame, s: Settings) -> DataFrame:
    """Chosen pieces (gqyes = 1) with their reporting keys under ``pk_`` names.

    Without a label (mode 1) the pick's label text stands for a missing key.
    """
    chosen = picks.where(F.col("gqyes") == 1)
    keys = []
    for column, b in zip(s.pick_keys or s.report_names, s.report_names):
        c = F.col(column)
        if s.missing_label is None:
            c = F.when(c != F.lit(NOT_AVAILABLE), c)
        keys.append(c.alias(PK + b))
    return chosen.select(F.col(s.block_id).alias(PK + "GEOID10"), *keys)


def apply_picks(resolved: DataFrame, picks: DataFrame | None, s: Settings) -> DataFrame:
    """Group-quarters ratio of every row, and both allocated populations.

    A block with GQ population gets ratio 1 on all its rows when it has no
    parcels, on its single row when it has one, and on each row of a split block
    matched by a pick.  A row matched by several picks is repeated, once per
    pick, as a left join does, also in years without GQ population; the GQ audit reports such blocks.  Where the rows
    carry a ``gqyes`` mark (see ``choose_gq_pieces``), it decides in place of picks.
    """
    f = resolved
    if picks is not None:
        pk = picks_table(picks, s)
        cond = ((f["GEOID10"] == pk[PK + "GEOID10"]) & F.coalesce(split(), F.lit(False))
                & same_keys_residual([f[b] for b in s.report_names], [pk[PK + b] for b in s.report_names]))
        f = f.join(pk, cond, "left")
        picked = F.col(PK + "GEOID10").isNotNull()
    elif "gqyes" in f.columns:
        picked = gq_split() & (F.col("gqyes") == 1)
    else:
        picked = F.lit(False)
    gq_ratio = F.when(
        positive("GQ") & (no_parcels() | F.col("_single_row") | picked), F.lit(1.0)
    ).otherwise(F.lit(0.0))
    extra = ["year"] if "year" in f.columns else []
    return f.select(
        *extra, "GEOID10", "COUNTYFP10", *s.key_names, *s.report_names, *MEASURES,
        P.PARCEL_ROWS, P.BLOCK_UNITS, P.N_PIECES,
        "rxHHpop", gq_ratio.alias("rxGQpop"),
    ).select(
        "*",
        (F.col("HHP") * F.col("rxHHpop")).alias("splitblkHHpop"),
        (F.col("GQ") * F.col("rxGQpop")).alias("splitblkGQpop"),
    )


def allocate(inputs: Inputs, s: Settings, *, years=None) -> Allocation:
    """Plan the whole run for one year (or several, given ``years``)."""
    prep = prepare(inputs, s, years=years)
    resolved = resolve_household(prep, inputs.centroid_zones)
    rows = apply_picks(resolved, inputs.gq_picks, s)
    return Allocation(prep, resolved, rows, s)


def final_projection(rows: DataFrame, s: Settings, *, year_suffix: bool = True) -> DataFrame:
    """Block id, reporting keys, the five block measures, ratios and allocations.

    Raw keys and helper columns are dropped; rows are neither merged nor
    deduplicated.  With ``year_suffix`` the measures carry the year in their
    names (POP2010, ...); otherwise a ``year`` column leads.
    """
    if year_suffix:
        measures = [F.col(m).alias(s.measure(m)) for m in MEASURES]
        lead = []
    else:
        measures = [F.col(m) for m in MEASURES]
        lead = [F.col("year").cast("int").alias("year")]
    return rows.select(*lead, "GEOID10", *s.report_names, *measures, *RATIO_COLUMNS)


def gq_candidates(alloc: Allocation) -> DataFrame:
    """Every piece row of split blocks with group-quarters population; gqyes is 0 unless already marked.

    Rows come after the centroid step, so undeveloped split blocks show one copy
    per lookup row with missing keys filled.
    """
    s = alloc.settings
    extra = ["year"] if "year" in alloc.resolved.columns else []
    return alloc.resolved.where(gq_split()).select(
        *extra, "GEOID10", *s.report_names, F.col("GQ").alias(s.measure("GQ")),
        (F.col("gqyes") if "gqyes" in alloc.resolved.columns else F.lit(0)).alias("gqyes"),
    )
