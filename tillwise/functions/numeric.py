"""Column expressions for sums, ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts that are equal to this many decimal places tie in all rankings.
MONEY_DECIMALS = 4


def stable_sum(col_name: str) -> Column:
    """Sum a double column reproducibly, regardless of row order or partitioning.

    Each value is split into a multiple of 2**-16, which sums exactly, and a small remainder
    (Demmel and Nguyen, 2013). This discards no precision, is much cheaper than decimal arithmetic,
    and makes models fitted on the sums deterministic across runs. The guarantee holds for sums below
    2**37 (about 1.4e11); larger sums are as accurate as a plain sum of doubles.
    """
    high_part = f"rint(`{col_name}` * 65536D) / 65536D"
    return F.expr(f"sum({high_part}) + sum(`{col_name}` - {high_part})")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def money_total(col_name: str) -> Column:
    """Sum a column as a decimal rounded half-even to ``MONEY_DECIMALS`` places, or 0 if there are no values."""
    # Cast to eight decimal places first so that floating-point error does not hide exact rounding ties.
    return F.bround(
        coalesce_zero(stable_sum(col_name)).cast("decimal(27, 8)"), MONEY_DECIMALS
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator).cast("double") * 100


def rounded_ratio(numerator: Column, count: Column, decimals: int) -> Column:
    """Return ``numerator / count`` with half-even rounding, or 0 if ``count`` is 0.

    Uses decimal division because floating point cannot distinguish an exact rounding tie from a near tie.
    """
    quotient = F.try_divide(
        numerator.cast(f"decimal(23, {MONEY_DECIMALS})"), count.cast("decimal(15, 0)")
    )
    return coalesce_zero(F.bround(quotient, decimals).cast("double"))


def money_sort_key(col_name: str) -> Column:
    """Return a sort key that compares amounts to ``MONEY_DECIMALS`` decimal places."""
    return F.expr(f"rint(`{col_name}` * 1e{MONEY_DECIMALS})")


def is_non_constant(col_name: str) -> Column:
    """Return an aggregate that is true if a column has more than one distinct value.

    Compares min and max because a floating-point variance is rarely exactly 0.
    """
    return F.expr(f"min(`{col_name}`) < max(`{col_name}`)")


def pearson(col_a: str, col_b: str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant.

    The built-in ``corr`` raises on a constant column under ANSI mode.
    """
    r = F.expr(
        f"try_divide(covar_pop(`{col_a}`, `{col_b}`), sqrt(var_pop(`{col_a}`) * var_pop(`{col_b}`)))"
    )
    return F.when(
        is_non_constant(col_a) & is_non_constant(col_b),
        F.lit(1.0) if col_a == col_b else r,
    )
