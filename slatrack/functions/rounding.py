"""Half-to-even rounding and percentages.

Spark's `round` rounds half up; compliance rates round half to even, so
6.25 is 6.2. `rint` on the scaled double does that, as NumPy does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 1) -> Column:
    """Round a double half to even at `places` decimals."""
    scale = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def round_exact(x: Column) -> Column:
    """The one-decimal number nearest to a double's exact binary value, half to even on a true tie.

    0.15 is stored a little below itself and gives 0.1, while 6.25 is a tie and
    gives 6.2. The error of multiplying by ten tells the two cases apart.
    """
    eight, two = x * 8.0, x * 2.0  # exact in binary
    tens = eight + two
    back = tens - eight
    error = (eight - (tens - back)) + (two - back)
    half = tens - F.floor(tens) == 0.5
    return (F.when(half & (error > 0), F.floor(tens) + 1.0)
            .when(half & (error < 0), F.floor(tens).cast("double")).otherwise(F.rint(tens)) / 10.0)


def ratio_pct(num: Column, den: Column) -> Column:
    """num / den * 100 as an unrounded double, in that order; null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double") * F.lit(100.0))


def compliance_rate(met: Column, total: Column) -> Column:
    """met / total * 100, rounded to one decimal by its exact binary value; 0 when total is 0."""
    return F.coalesce(round_exact(ratio_pct(met, total)), F.lit(0.0))


def pct(num: Column, den: Column, places: int = 1) -> Column:
    """num / den * 100 rounded half to even; 0 when den is 0."""
    return F.coalesce(round_half_even(ratio_pct(num, den), places), F.lit(0.0))


def mean_or_zero(total: Column, n: Column, places: int = 1) -> Column:
    """total / n rounded half to even; 0 when n is 0."""
    return F.coalesce(round_half_even(F.when(n != 0, total.cast("double") / n.cast("double")),
                                      places), F.lit(0.0))
