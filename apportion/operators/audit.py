"""Audits and summaries of a finished allocation.

The allocation does not renormalise rounded shares and keeps the gaps of its
fallback rules, so population can be lost or counted twice.  These operators
list where that happens.  All sums are strict (missing as soon as one term is
missing) and add doubles as decimals, so the figures do not depend on row order.
Every audit is a single aggregation over the allocation rows; the few that
compare with the source are joined on a small aggregated side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.columns import positive, strict_sum

EXACT = "decimal(38,9)"


def rounded_strict_sum(c: str, places: int = 3):
    """Strict sum rounded half to even; the rounding is done on the exact decimal sum."""
    total = F.sum(F.col(c).cast(EXACT))
    return F.when(F.count(F.lit(1)) == F.count(c), F.bround(total, places).cast("double"))


def audit_totals(rows: DataFrame, part: str, source: str, out_sum: str) -> DataFrame:
    """Blocks whose rounded allocated total differs from the block's source value.

    ``part`` is the allocated column (e.g. splitblkHHpop) and ``source`` the
    block measure carried on every row of the block.  Blocks with a missing sum
    or a missing source value are not listed.
    """
    per_block = rows.groupBy("GEOID10").agg(
        rounded_strict_sum(part).alias(out_sum),
        F.max(source).alias(source),
    )
    return per_block.where(
        F.col(out_sum).isNotNull() & F.col(source).isNotNull() & (F.col(out_sum) != F.col(source))
    )


def ratio_sums(rows: DataFrame) -> DataFrame:
    """Sum of household ratios per block, largest first, missing last, then by block."""
    return (
        rows.groupBy("GEOID10")
        .agg(strict_sum("rxHHpop", exact=True).alias("srxHHpop"))
        .orderBy(F.desc_nulls_last("srxHHpop"), F.asc("GEOID10"))
    )


def audit_null_ratios(rows: DataFrame) -> DataFrame:
    """Every row of each block that has a missing household ratio.

    A window over the block marks them, so the rows are made once; they keep their
    multiplicity.
    """
    missing = F.max(F.col("rxHHpop").isNull()).over(Window.partitionBy("GEOID10"))
    return rows.withColumn("_missing", missing).where("_missing").drop("_missing")


def zero_null_ratios(rows: DataFrame, hhp: str) -> DataFrame:
    """Optional repair: a missing household ratio becomes 0 and its population HHP * 0."""
    missing = F.col("rxHHpop").isNull()
    return rows.select(*[
        F.when(missing, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c == "rxHHpop"
        else F.when(missing, F.col(hhp) * F.lit(0.0)).otherwise(F.col(c)).alias(c) if c == "splitblkHHpop"
        else F.col(c)
        for c in rows.columns
    ])


def source_county_totals(blocks: DataFrame, hhp: str, gq: str) -> DataFrame:
    """Source household and GQ totals of the inhabited blocks by county code."""
    return blocks.groupBy("COUNTYFP10").agg(
        strict_sum(hhp, exact=True).alias("OFM_HHP"),
        strict_sum(gq, exact=True).alias("OFM_GQ"),
    )


def allocated_county_totals(rows: DataFrame) -> DataFrame:
    """Allocated household and GQ totals by reporting county name."""
    return rows.groupBy("bCOUNTY").agg(
        strict_sum("splitblkHHpop", exact=True).alias("HHP"),
        strict_sum("splitblkGQpop", exact=True).alias("GQ"),
    )


def audit_ratio_closure(rows: DataFrame, gq: str, tolerance: float = 0.01) -> DataFrame:
    """Per block, whether household ratios (and GQ ratios where there is GQ) sum to 1.

    status is 'missing' when a needed sum is missing, 'ok' within the tolerance,
    else 'off'.  Blocks without group quarters are not judged on their GQ sum.
    """
    per_block = rows.groupBy("GEOID10").agg(
        strict_sum("rxHHpop", exact=True).alias("hh_sum"),
        strict_sum("rxGQpop", exact=True).alias("gq_sum"),
        F.max(gq).alias(gq),
    )
    has_gq = positive(gq)
    # as decimals, so that sums of exactly 0.99 and 1.01 are within 0.01
    near_one = lambda c: F.abs(F.col(c).cast(EXACT) - 1) <= F.lit(Decimal(str(tolerance)))
    hh_ok, gq_ok = near_one("hh_sum"), near_one("gq_sum")
    status = (
        F.when(F.col("hh_sum").isNull() | (has_gq & F.col("gq_sum").isNull()), F.lit("missing"))
        .when(hh_ok & (~has_gq | gq_ok), F.lit("ok"))
        .otherwise(F.lit("off"))
    )
    return per_block.select("GEOID10", "hh_sum", "gq_sum", gq, status.alias("status"))


def audit_lookup_keys(worklists: DataFrame, lookup: DataFrame, block_id: str = "GEOID10") -> DataFrame:
    """Worklist blocks whose centroid lookup is missing, repeated or lacks a key.

    ``worklists`` holds (kind, GEOID10).  The lookup is aggregated per block first
    (rows, rows lacking county or code), then left-joined to the worklist.
    """
    per_block = lookup.groupBy(F.col(block_id).alias("GEOID10")).agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        F.sum((F.col("CNTYNAME").isNull() | F.col("code").isNull()).cast("long")).alias("null_keys"),
    )
    out = worklists.join(per_block, "GEOID10", "left").select(
        "kind", "GEOID10",
        F.coalesce("lookup_rows", F.lit(0)).cast("bigint").alias("lookup_rows"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
    )
    return out.where((F.col("lookup_rows") != 1) | (F.col("null_keys") > 0))


def zone_totals(rows: DataFrame, keys: list[str], *, with_pieces: bool = True) -> DataFrame:
    """Allocated household and GQ population per reporting zone (and year, if keyed)."""
    aggs = [
        strict_sum("splitblkHHpop", exact=True).alias("hh_pop"),
        strict_sum("splitblkGQpop", exact=True).alias("gq_pop"),
    ]
    if with_pieces:
        aggs.append(F.count(F.lit(1)).alias("pieces"))
    return rows.groupBy(*keys).agg(*aggs)


def county_conservation(blocks: DataFrame, rows: DataFrame, hhp: str, gq: str) -> DataFrame:
    """Source against allocated totals per county code of the blocks.

    Both sides are aggregated to one row per county before they are joined.
    """
    source = blocks.groupBy("COUNTYFP10").agg(
        strict_sum(hhp, exact=True).alias("source_hhp"),
        strict_sum(gq, exact=True).alias("source_gq"),
    )
    alloc = rows.groupBy("COUNTYFP10").agg(
        strict_sum("splitblkHHpop", exact=True).alias("alloc_hhp"),
        strict_sum("splitblkGQpop", exact=True).alias("alloc_gq"),
    )
    j = source.join(alloc, "COUNTYFP10", "left")
    return j.select(
        "COUNTYFP10",
        "source_hhp", "alloc_hhp", (F.col("alloc_hhp") - F.col("source_hhp")).alias("diff_hhp"),
        "source_gq", "alloc_gq", (F.col("alloc_gq") - F.col("source_gq")).alias("diff_gq"),
    )
