"""Complete allocation runs: plan, write, review lists and audits.

A run plans the allocation lazily, then performs a few actions:

1. the piece table (buildings aggregated to parcels, parcels to pieces) is
   checkpointed to the shared folder, so the largest scan happens once and the
   later actions start from it, also after an executor is lost;
2. the allocation is written to a folder of the run below ``allocation/project=<p>/year=<y>``;
3. the three review lists are written, one dataset per kind named by the mode
   prefix and the kind, together with the source county totals (these writes
   run as concurrent jobs);
4. the audits and the allocated county totals are computed from the written
   allocation (a cheap scan that also cuts the lineage) and written next to it;
5. the run is entered as the latest of its project and year.  Until then readers get the
   earlier run, which no rerun ever changes (:mod:`apportion.sources.versions`).

The returned DataFrame reads the written allocation back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import ESTIMATE_YEARS, MEASURES, Settings, settings_for
from apportion.functions.columns import strict_sum
from apportion.operators import audit as V
from apportion.plans import allocation as A
from apportion.sources.tables import CENTROID_ZONES, Inputs, load_inputs, read_table
from apportion.sources.versions import Run, latest
from apportion.sources.workspace import output_root, shared_dir


WORKLISTS = ("bnoprcl", "bnoed_split", "gqsplit")


@dataclass(frozen=True)
class RunOutput:
    allocation: DataFrame      # the written allocation, read back
    run: Run                   # where all tables of the run lie
    worklists: dict[str, str]  # kind -> dataset path
    audits: dict[str, str]     # audit name -> dataset path


def _checkpointed(inputs, s: Settings, years=None, lookups=None) -> A.Allocation:
    """Plan the run with the piece table checkpointed once to the shared folder."""
    shared_dir(inputs.estimates.sparkSession)
    prep = A.checkpoint_pieces(A.prepare(inputs, s, years=years))
    lookup = A.lookup_by_worklist(prep, *lookups) if lookups else inputs.centroid_zones
    resolved = A.resolve_household(prep, lookup)
    rows = A.apply_picks(resolved, inputs.gq_picks, s)
    return A.Allocation(prep, resolved, rows, s)


def worklists(alloc: A.Allocation) -> dict[str, DataFrame]:
    """The three review lists of a run, in a common shape.

    bnoprcl: blocks without parcels; bnoed_split: undeveloped blocks in several
    zones with their zone count; gqsplit: candidate pieces of split blocks with
    group quarters, with gqyes 0 for the analyst to mark.  Block-level kinds carry missing keys.
    """
    s = alloc.settings
    prep = alloc.prepared
    nulls = [F.lit(None).cast("string").alias(b) for b in _report3(s)]
    bnoprcl = prep.profile.where(A.no_parcels()).select(
        F.lit("bnoprcl").alias("kind"), "GEOID10", *nulls, F.lit(None).cast("bigint").alias("pieces"))
    bnoed = prep.profile.where(A.undeveloped_split()).select(
        F.lit("bnoed_split").alias("kind"), "GEOID10", *nulls,
        F.col("n_pieces").cast("bigint").alias("pieces"))
    cand = A.gq_candidates(alloc)
    keys = [F.col(b) if b in cand.columns else F.lit(None).cast("string").alias(b) for b in _report3(s)]
    gqsplit = cand.select(F.lit("gqsplit").alias("kind"), "GEOID10", *keys,
                          F.lit(None).cast("bigint").alias("pieces"), "gqyes")
    return {"bnoprcl": bnoprcl, "bnoed_split": bnoed, "gqsplit": gqsplit}


def _report3(s: Settings) -> list[str]:
    """Reporting key columns of the review lists; two-key modes leave the third empty."""
    return ["bCOUNTY", "bSecField", "bSecField2"]


def _write_all(run: Run, writes: dict[str, DataFrame]) -> None:
    """Write independent tables of a run as concurrent Spark jobs and wait for all of them.

    Each write is its own job; submitting them from driver threads lets the
    scheduler overlap small jobs instead of running them one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(writes), 4))) as pool:
        for f in [pool.submit(run.write, df, table) for table, df in writes.items()]:
            f.result()


def run_allocation(spark: SparkSession, tables_dir: str, mode: int | Settings, *, year: int = 2010,
                   project: str | None = None, out_dir: str | None = None,
                   lookups: tuple[DataFrame, DataFrame] | None = None) -> RunOutput:
    """Run one mode, or own settings, for one year and write the allocation, review lists and audits.

    ``lookups`` gives each household worklist its own centroid lookup: blocks without
    parcels, then undeveloped split blocks.  Both have the settings' source key columns.
    Own settings name their year themselves.
    """
    s = mode if isinstance(mode, Settings) else settings_for(mode, year)
    return write_run(_checkpointed(load_inputs(spark, tables_dir, aoi=s.restrict_to_aoi), s, lookups=lookups),
                     project=project, out_dir=out_dir)


def write_run(alloc: A.Allocation, *, project: str | None = None, out_dir: str | None = None) -> RunOutput:
    """Write a planned allocation with its review lists and audits."""
    s, spark = alloc.settings, alloc.rows.sparkSession
    root = (out_dir or output_root(spark)).rstrip("/")
    run = Run(f"{root}/{s.prefix}", {"project": project or s.prefix, "year": s.year})
    hhp, gq = s.measure("HHP"), s.measure("GQ")

    # first wave: everything that reads the checkpointed pieces
    source = V.source_county_totals(
        alloc.prepared.blocks.select("COUNTYFP10", F.col("HHP").alias(hhp), F.col("GQ").alias(gq)), hhp, gq)
    lists = {f"worklists/{s.prefix}{kind}": df for kind, df in worklists(alloc).items()}
    _write_all(run, {"allocation": alloc.result(), "audits/source_county_totals": source, **lists})

    # second wave: audits of the written allocation
    written = run.read(spark, "allocation").drop("project", "year")
    audits = {"audits/household_totals": V.audit_totals(written, "splitblkHHpop", hhp, "sum_splitblkHHpop"),
              "audits/gq_totals": V.audit_totals(written, "splitblkGQpop", gq, "sum_splitblkGQpop"),
              "audits/null_ratios": V.audit_null_ratios(written),
              "audits/allocated_county_totals": V.allocated_county_totals(written)}
    _write_all(run, audits)
    run.finish(spark)
    return RunOutput(written, run, {kind: run.path(f"worklists/{s.prefix}{kind}") for kind in WORKLISTS},
                     {table.split("/")[1]: run.path(table) for table in ("audits/source_county_totals", *audits)})


def latest_allocation(spark: SparkSession, mode: int = 6, *, year: int = 2010, project: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The allocation of the last complete run of a project and year, with those two as columns."""
    prefix = settings_for(mode, year).prefix
    run = latest(spark, f"{(out_dir or output_root(spark)).rstrip('/')}/{prefix}", project=project or prefix, year=year)
    if run is None:
        raise ValueError(f"no complete run of project {project or prefix} for {year}")
    return run.read(spark, "allocation")


def allocate_population_mode1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional jurisdictions by county and code; missing keys stay missing."""
    return run_allocation(spark, tables_dir, 1).allocation


def allocate_population_mode2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annexation areas by county and code, within blocks touching the area of interest."""
    return run_allocation(spark, tables_dir, 2).allocation


def allocate_population_mode3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urban growth area change zones; computed exactly as the annexation mode."""
    return run_allocation(spark, tables_dir, 3).allocation


def allocate_population_mode4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rural-to-city annexation zones by county, code and city, in the area of interest."""
    return run_allocation(spark, tables_dir, 4).allocation


def allocate_population_mode5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial-coverage zones (centres, buffers) by county and code."""
    return run_allocation(spark, tables_dir, 5).allocation


def allocate_population_mode6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossed geography: county x transit-area code x city."""
    return run_allocation(spark, tables_dir, 6).allocation


def allocate_population_own_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and city as zones: the jurisdiction rules with key columns that the caller names."""
    s = replace(settings_for(1), zone_keys=(("CNTYNAME", "COUNTY"), ("CityID", "SecField")),
                pick_keys=("bCOUNTY", "bSecField2"), prefix="city")
    lookup = read_table(spark, tables_dir, CENTROID_ZONES)
    return run_allocation(spark, tables_dir, s, lookups=(lookup, lookup)).allocation


def write_allocation(spark: SparkSession, tables_dir: str, project: str = "hctjur_2010") -> DataFrame:
    """Run mode 6 for 2010 under a project and read back what readers of that project and year get."""
    run_allocation(spark, tables_dir, 6, project=project)
    return latest_allocation(spark, project=project)


def write_worklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three review lists that the 2010 mode 6 run has written, together."""
    lists = [spark.read.parquet(path).drop("gqyes") for path in run_allocation(spark, tables_dir, 6).worklists.values()]
    return reduce(DataFrame.unionByName, lists)


def _one_count_per_building(inputs: Inputs) -> Inputs:
    """Inputs whose building inventory has each building once."""
    return replace(inputs, buildings=inputs.buildings.select("building_id", "parcel_id", "residential_units").dropDuplicates(["building_id"]))


def changed_zones(earlier: DataFrame, new: DataFrame, keys: list[str], hhp: str = "splitblkHHpop") -> DataFrame:
    """Blocks and zones whose household ratio, rounded to three places, differs between two allocations."""
    def sums(rows: DataFrame, run: str) -> DataFrame:
        return rows.groupBy("GEOID10", *keys).agg(strict_sum("rxHHpop", exact=True).alias(f"{run}_ratio"),
                                                  strict_sum(hhp, exact=True).alias(f"{run}_hhp"))

    both = sums(earlier, "earlier").join(sums(new, "new"), ["GEOID10", *keys], "full")
    return both.where(~F.round("earlier_ratio", 3).eqNullSafe(F.round("new_ratio", 3))).select(
        "GEOID10", *keys, "earlier_ratio", "new_ratio", "earlier_hhp", "new_hhp")


def rerun_allocation(spark: SparkSession, tables_dir: str, project: str = "corrected_inventory") -> DataFrame:
    """Run 2010, correct repeated buildings, run again under the same project, and list what changed.

    Both runs stay stored; readers of the project get the first until the second is complete.
    """
    s = settings_for(6, 2010)
    earlier = run_allocation(spark, tables_dir, s, project=project)
    corrected = _one_count_per_building(load_inputs(spark, tables_dir, aoi=False))
    new = write_run(_checkpointed(corrected, s), project=project)
    return changed_zones(earlier.allocation, new.allocation, s.report_names)


def allocate_population_all_years(spark: SparkSession, tables_dir: str,
                                  project: str = "hctjur_all_years") -> DataFrame:
    """Mode 6 for every estimate year in one job, written one partition per year.

    The estimates are unpivoted to one row per block and year and joined once
    to the year-independent pieces, lookups and picks, so the parcel and
    building work is shared by all years.
    """
    s = settings_for(6, 2010)
    root = output_root(spark)
    inputs = load_inputs(spark, tables_dir, aoi=False)
    alloc = _checkpointed(inputs, s, years=ESTIMATE_YEARS)
    table = alloc.result(year_suffix=False)
    run = Run(f"{root}/{s.prefix}/all_years", {"project": project})
    run.write(table, "allocation", partition_by=("year",))
    run.finish(spark)
    back = run.read(spark, "allocation")
    return back.select(F.col("year").cast("int").alias("year"), "GEOID10", *s.report_names,
                       *MEASURES, *A.RATIO_COLUMNS)
