"""Crisis phase of an order time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from winback.config import DEFAULT_CONFIG, RecoveryConfig

PRE_CRISIS = "Pre-Crisis"
CRISIS = "Crisis"
RECOVERY = "Recovery"
PHASES = (PRE_CRISIS, CRISIS, RECOVERY)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def crisis_phase(ts: Column | str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> Column:
    """'Pre-Crisis' before crisis_start, 'Recovery' strictly after crisis_end, else 'Crisis'."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.when(ts < _ts(cfg.crisis_start), F.lit(PRE_CRISIS))
            .when(ts > _ts(cfg.crisis_end), F.lit(RECOVERY))
            .otherwise(F.lit(CRISIS)))


def pre_crisis(ts: Column | str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> Column:
    """1 for an order placed before crisis_start, else 0.  'Post' means Crisis and Recovery."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts < _ts(cfg.crisis_start), F.lit(1)).otherwise(F.lit(0))


def is_pre(ts: Column | str, cfg: RecoveryConfig = DEFAULT_CONFIG) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts < _ts(cfg.crisis_start)
