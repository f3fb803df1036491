"""Money arithmetic that does not depend on partitioning.

Summing doubles gives results that change with the order of the rows, and so
with the number of partitions. Amounts are therefore taken at six decimals as
DECIMAL, summed exactly, rounded half away from zero to cents and only then
returned as DOUBLE. A NaN amount makes a sum NaN, as it would with doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input amounts are held at 6 decimals; 22 integer digits leave room for sums
# of billions of rows without overflow.
AMOUNT_TYPE = "decimal(28,6)"
CENTS = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nan(c: Column | str) -> Column:
    """True for NaN, false for numbers and NULL."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))


def is_present_amount(c: Column | str) -> Column:
    """True when an amount is neither NULL nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def to_exact(c: Column | str) -> Column:
    """The amount as DECIMAL(28,6); NULL for NULL and NaN."""
    col = _col(c)
    return F.when(~F.isnan(col), col).cast(AMOUNT_TYPE)


def round_cents(exact: Column) -> Column:
    """Round an exact DECIMAL half away from zero to cents, as DOUBLE."""
    return F.round(exact, CENTS).cast("double")


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact DECIMAL sum of the non-NULL, non-NaN amounts."""
    return F.sum(to_exact(c))


def sum_cents(c: Column | str) -> Column:
    """Aggregate: sum of the non-NULL amounts at 6 decimals, rounded to cents.

    NULL when the group has no non-NULL amount; NaN when any amount is NaN.
    """
    col = _col(c)
    return (
        F.when(F.count_if(is_nan(col)) > 0, F.lit(float("nan")))
        .otherwise(round_cents(exact_sum(col)))
    )


MICROS = 1_000_000
MICROS_PER_CENT = 10_000


def exact_mean_cents(exact_total: Column, count: Column) -> Column:
    """``exact_total / count`` rounded half away from zero to cents, as DOUBLE.

    Computed on integers (micro-units divided by count x 10,000 with
    integral division), so a mean that lies exactly on half a cent rounds
    away from zero instead of going whichever way floating-point error
    pushes it. NULL when the count is 0.
    """
    micros = (exact_total * F.lit(MICROS)).cast("decimal(38,0)")
    unit = (count.cast("long") * F.lit(MICROS_PER_CENT)).cast("decimal(38,0)")
    num = (F.abs(micros) * F.lit(2) + unit).cast("decimal(38,0)")
    den = (unit * F.lit(2)).cast("decimal(38,0)")
    # num - num % den is a multiple of den, so this division is exact.
    whole = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(micros < 0, -whole).otherwise(whole)
    return F.when(count > 0, signed.cast("double") / F.lit(100.0))


def mean_cents(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL amounts, rounded half away from zero
    to cents from the exact sum.

    NULL when the group has no non-NULL amount; NaN when any amount is NaN.
    """
    col = _col(c)
    return (
        F.when(F.count_if(is_nan(col)) > 0, F.lit(float("nan")))
        .otherwise(exact_mean_cents(exact_sum(col), F.count(col)))
    )
