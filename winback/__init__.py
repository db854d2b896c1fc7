"""Customer recovery analytics on Spark.

An online ordering business went through a service breakdown in June 2025.
This package turns its order, line, review, delivery and dimension tables into
per-customer recency / frequency / monetary features before and after the
breakdown, exact quintile scores, recovery segments, and the trend, delivery,
complaint and campaign reports built on them.  Every step is a DataFrame
transformation; nothing is collected to the driver.
"""

from winback.config import RecoveryConfig

__all__ = ["RecoveryConfig"]
