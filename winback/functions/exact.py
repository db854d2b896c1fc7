"""Order-independent sums and means of doubles.

Spark adds doubles in whatever order the partitions arrive, so a sum can differ
in the last bits between runs, which can flip a quintile or a `< 0` test.
Inputs are therefore rounded to a fixed number of decimals and summed as
decimals, which is exact, then turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum of the values rounded to `scale` decimals, as a double; NULL when all are NULL."""
    return F.sum(_col(c).cast(f"decimal(18,{scale})")).cast("double")


def exact_mean(c: Column | str, scale: int = 6) -> Column:
    """Mean of the non-NULL values rounded to `scale` decimals; NULL when there are none."""
    c = _col(c)
    return exact_sum(c, scale) / F.count(c)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
