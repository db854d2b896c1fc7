"""BI exports and SQL views: exact round trips of what they publish."""

from __future__ import annotations

import datetime
import os

from winback.session import apply_job_settings


def _same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_are_not_sorted_to_be_split_by_phase(spark, scratch_dir):
    apply_job_settings(spark)
    spark.sql(f"CREATE TABLE made_up_phases (n bigint, crisis_phase string) USING parquet "
              f"PARTITIONED BY (crisis_phase) LOCATION '{scratch_dir}/phases'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO made_up_phases SELECT id, IF(id > 2, 'Crisis', 'Recovery') FROM range(9)")
        text = plan.first()[0]
        assert "WriteFiles" in text and "Sort" not in text
    finally:
        spark.sql("DROP TABLE made_up_phases")
