"""Long stays, expected discharges, the stay table, the bill audit, patient mix and benchmarks against their SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.plans import benchmarks, billing, inpatients
from tests.compare import assert_same_rows

CASES = [
    (inpatients.long_stay_patient_list, inpatients.LONG_STAY_PATIENT_LIST_SQL),
    (inpatients.expected_discharges, inpatients.EXPECTED_DISCHARGES_SQL),
    (billing.stay_fact_table, billing.STAY_FACT_TABLE_SQL),
    (billing.billing_audit, billing.BILLING_AUDIT_SQL),
    (billing.patient_mix_by_branch, billing.PATIENT_MIX_BY_BRANCH_SQL),
    (benchmarks.case_mix_adjusted_stay, benchmarks.CASE_MIX_ADJUSTED_STAY_SQL),
    (benchmarks.emergency_surge_periods, benchmarks.EMERGENCY_SURGE_PERIODS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    rel = duck.sql(sql)
    assert_same_rows(query(spark, sf_dir), rel, columns=rel.columns, tol=1e-6)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    rel = duck_odd.sql(sql)
    assert_same_rows(query(spark, odd_dir), rel, columns=rel.columns, tol=1e-6)


def test_expected_discharges_never_exceed_the_patients(spark, sf_dir):
    branches = inpatients.expected_discharges(spark, sf_dir).groupBy("branch_id").agg(
        F.max("patients_in_hospital").alias("patients"), F.sum("expected_discharges").alias("leaving")
    )
    assert all(r.leaving <= r.patients + 1e-9 for r in branches.collect())


def test_long_stay_list_is_split_by_branch_and_replaced(spark, sf_dir, tmp_path):
    full = inpatients.long_stay_patient_list(spark, sf_dir, out_dir=str(tmp_path)).collect()
    branch = full[0].branch_id
    assert (tmp_path / "long_stays" / f"branch_id={branch}").is_dir()
    one = inpatients.long_stay_patient_list(spark, sf_dir, branch_ids=[branch], out_dir=str(tmp_path)).collect()
    assert sorted(one) == sorted(r for r in full if r.branch_id == branch)
