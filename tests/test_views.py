"""The KPI views against their DuckDB statements on the sf0.01 feeds and on the odd copy."""

from __future__ import annotations

import pytest

from carepulse.plans import readmissions


def test_pairs_of_a_window_equal_the_full_pairs_of_its_stays(spark, odd_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from carepulse.functions.exprs import where_admitted_between
    from carepulse.operators.stays import stays
    from carepulse.sources.tables import Tables

    t = Tables(spark, odd_dir)
    window = stays(where_admitted_between(t.admissions, dt.date(2026, 1, 1), dt.date(2026, 3, 31)), t.discharges)
    restricted = readmissions.readmission_pairs(t, stays=window).collect()
    ids = window.select(F.col("admission_id").alias("previous_admission_id"))
    full = readmissions.readmission_pairs(t).join(ids, "previous_admission_id", "left_semi").collect()
    assert restricted and sorted(restricted) == sorted(full)
