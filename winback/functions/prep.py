"""Restaurant preparation-time bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preparation-time bands and their levels, fastest first.
PREP_BANDS = (("<=15", 1), ("16-25", 2), ("26-40", 3), (">40", 4))


def prep_time_level(c: Column | str) -> Column:
    """Level 1 to 4 for an exact band; 0 for any other text ('16 - 25', 'unknown', '')."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for band, level in PREP_BANDS:
        out = (F.when(c == F.lit(band), F.lit(level)) if out is None
               else out.when(c == F.lit(band), F.lit(level)))
    return out.otherwise(F.lit(0))
