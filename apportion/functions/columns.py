"""Column builders shared by every step of an allocation.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.  They encode the missing-value rules the allocation depends on:

* a sum is missing when any of its terms is missing (``strict_sum``);
* a test on a missing value leaves the result missing, not false
  (``choose``);
* zone keys match missing to missing (``same_keys_residual``);
* shares are rounded half to even on the exact fraction (``half_even_share``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add doubles so that a sum does not depend on row order.
EXACT_SUM_TYPE = "decimal(38,9)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column, exact: bool = False) -> Column:
    """Sum that is null as soon as one term is null (an empty group gives null too).

    With ``exact`` the terms are added as decimals and the total cast back to
    double, so the result is the same whatever the order of the rows.
    """
    c = col(c)
    total = F.sum(c.cast(EXACT_SUM_TYPE)).cast("double") if exact else F.sum(c)
    return F.when(F.count(F.lit(1)) == F.count(c), total)


def choose(test: Column, if_true: Column | float, otherwise: Column) -> Column:
    """``if test then a else b`` where a missing test gives a missing result.

    ``F.when(test, a).otherwise(b)`` would treat a missing test as false.
    """
    a = if_true if isinstance(if_true, Column) else F.lit(if_true)
    return F.when(test, a).when(~test, otherwise)


def same_keys_residual(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Keys equal pairwise (missing matching missing), kept out of the join keys.

    Spark turns every equality between the two sides of a join into a join key
    and repartitions both sides on all keys.  For a join already keyed on the
    block id, the extra zone keys are compared as one struct looked up in a
    one-element array, which is not an equality, so the join stays partitioned
    by the block id alone (the partitioning the larger side already has) and
    the comparison runs per pair of rows of the same block.  Struct comparison
    treats two missing fields as equal.
    """
    def as_struct(cols):
        return F.struct(*[c.cast("string").alias(f"k{i}") for i, c in enumerate(cols)])
    return F.array_contains(F.array(as_struct(left)), as_struct(right))


def as_text(c: str | Column) -> Column:
    """Zone keys as text; integers are written in plain decimal."""
    return col(c).cast("string")


def label(c: str | Column, missing_label: str | None) -> Column:
    """Reporting form of a zone key: a missing key becomes the label, if any."""
    c = col(c)
    return c if missing_label is None else F.coalesce(c, F.lit(missing_label))


def half_even_share(num: str, den: str, places: int = 3) -> Column:
    """``num / den`` rounded to ``places`` decimals, exact ties to even.

    Both arguments name non-negative integer columns.  The rounding works on the
    exact fraction with integer arithmetic, so 1/16 gives 0.062 and no binary
    representation error can move a value across a rounding boundary.  A zero or
    missing denominator gives null.
    """
    scale = 10 ** places
    scaled = f"(CAST({num} AS BIGINT) * {scale})"
    q = f"({scaled} div {den})"
    r = f"pmod({scaled}, {den})"
    return F.expr(
        f"CASE WHEN {den} > 0 THEN ({q} + CASE WHEN 2 * {r} > {den} "
        f"OR (2 * {r} = {den} AND pmod({q}, 2) = 1) THEN 1 ELSE 0 END) / {float(scale)} END"
    )


def positive(c: str | Column) -> Column:
    """``c > 0`` with a missing value counting as false."""
    return F.coalesce(col(c) > 0, F.lit(False))
