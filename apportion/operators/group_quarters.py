"""Choosing the piece that receives a split block's group-quarters population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import Settings
from apportion.functions.columns import as_text, label, same_keys_residual


def _flagged(rows: DataFrame, keys: DataFrame | None, flag: str, s: Settings) -> DataFrame:
    """``rows`` with ``flag`` 1 where the block and reporting keys are among ``keys``, else missing.

    The keys are made distinct first, so no row is multiplied.
    """
    if keys is None:
        return rows.withColumn(flag, F.lit(None).cast("int"))
    other = keys.select(F.col("GEOID10").alias("_block"), *[F.col(b).alias("_" + b) for b in s.report_names]).distinct()
    match = (rows["GEOID10"] == other["_block"]) & same_keys_residual(
        [rows[b] for b in s.report_names], [other["_" + b] for b in s.report_names])
    return rows.join(other.withColumn(flag, F.lit(1)), match, "left").select(*[rows[c] for c in rows.columns], flag)


def _with_claims(candidates: DataFrame, hand_picks: DataFrame | None, lookup: DataFrame | None, s: Settings) -> DataFrame:
    """Candidates with ``_hand`` (named by a hand pick) and ``_centroid`` (zone of a lookup row of the block)."""
    if hand_picks is not None:
        hand_picks = hand_picks.where(F.col("gqyes") == 1).withColumnRenamed(s.block_id, "GEOID10")
    if lookup is not None:
        lookup = lookup.select(F.col(s.block_id).alias("GEOID10"),
                               *[label(as_text(src), s.missing_label).alias("b" + dst) for src, dst in s.zone_keys])
    return _flagged(_flagged(candidates, hand_picks, "_hand", s), lookup, "_centroid", s)


def choose_gq_pieces(candidates: DataFrame, hand_picks: DataFrame | None,
                     lookup: DataFrame | None, s: Settings) -> DataFrame:
    """Mark exactly one candidate row per block with gqyes = 1.

    A candidate named by a hand pick (gqyes = 1, same block and reporting keys)
    wins; otherwise one lying in the zone of a centroid lookup row of the block
    (keys labelled like the candidates); otherwise the first by keys.  A window per
    block (a handful of rows) ranks them, so of equal candidates only one is marked.
    """
    order = Window.partitionBy("GEOID10").orderBy(
        F.desc_nulls_last("_hand"), F.desc_nulls_last("_centroid"),
        *[F.asc_nulls_first(k) for k in s.report_names])
    return _with_claims(candidates, hand_picks, lookup, s).select(
        *[c for c in candidates.columns if c != "gqyes"],
        F.when(F.row_number().over(order) == 1, F.lit(1)).otherwise(F.lit(0)).alias("gqyes"),
    )


def pick_by_rule(candidates: DataFrame, hand_picks: DataFrame | None,
                 lookup: DataFrame | None, s: Settings) -> DataFrame:
    """The piece that :func:`choose_gq_pieces` marks in each block without a usable hand pick, and why.

    ``basis`` is 'centroid' for a piece in the zone of the block's centroid, and
    'smallest' for the first piece by keys where no candidate lies there.
    """
    gq = s.measure("GQ")
    first = F.min(F.struct(F.col("_centroid").isNull().alias("elsewhere"), *s.report_names, gq)).alias("pick")
    return (_with_claims(candidates, hand_picks, lookup, s)
            .groupBy("GEOID10").agg(first, F.max("_hand").alias("_hand")).where(F.col("_hand").isNull())
            .select("GEOID10", *[F.col(f"pick.{c}").alias(c) for c in (*s.report_names, gq)],
                    F.when(F.col("pick.elsewhere"), "smallest").otherwise("centroid").alias("basis")))
