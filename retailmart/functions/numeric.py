"""Exact sums, half-up rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Decimal type of usual amounts, which are summed exactly: up to 10^12 values below USUAL fit in.
SUM_DECIMAL = "decimal(38,8)"
USUAL = 1e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column in two ranges of magnitude; to_double gives the total.

    NULL, NaN and infinite values are skipped; the total is NULL when nothing
    is summed. The part of usual amounts down to the eighth decimal place is summed as
    decimals, so it depends neither on partitioning nor on the order of rows.
    Larger values, and what finer ones hold beyond that place, are summed as doubles.
    """
    c = _col(c)
    usual = F.when(finite(c) & (F.abs(c) < USUAL), c.try_cast(SUM_DECIMAL))
    scaled = c * 1e8
    # Scaling itself is off by less than this share.
    finer = F.abs(scaled - F.rint(scaled)) > F.abs(scaled) * 2.0**-50
    rest = F.when(finite(c), F.when(F.abs(c) >= USUAL, c).when(finer, c - usual.cast("double")))
    return F.struct(F.sum(usual).alias("usual"), F.sum(rest).alias("rest"))


def sum_of_sums(c: Column | str, window: WindowSpec | None = None) -> Column:
    """exact_sum over columns that exact_sum gave, in groups or in a window."""
    sums = {part: F.sum(_col(c)[part]) for part in ("usual", "rest")}
    return F.struct(*[(s if window is None else s.over(window)).alias(part) for part, s in sums.items()])


def to_double(c: Column | str) -> Column:
    """The total of an exact_sum."""
    usual, rest = _col(c)["usual"].cast("double"), _col(c)["rest"]
    return F.when(rest.isNull(), usual).otherwise(F.coalesce(usual, F.lit(0.0)) + rest)


def round2(c: Column | str) -> Column:
    """Round half away from zero to 2 places on the shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(c), 2)


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100 rounded to 2 places; NULL for a zero or NULL denominator."""
    return round2(F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0))
