"""Approximate aggregates (checked against exact values), top-k, scorecard, derivations and quality."""

from __future__ import annotations

import math

import pytest

from carepulse.plans import analytics, derive, quality, readmissions
from tests.compare import assert_same_rows

CASES = [
    (analytics.top_procedures_by_branch, analytics.TOP_PROCEDURES_BY_BRANCH_SQL),
    (analytics.department_monthly_scorecard, analytics.DEPARTMENT_MONTHLY_SCORECARD_SQL),
    (derive.derive_bed_inventory, derive.DERIVE_BED_INVENTORY_SQL),
    (derive.fill_bill_patient_share, derive.FILL_BILL_PATIENT_SHARE_SQL),
    (quality.integrity_report, quality.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    rel = duck.sql(sql)
    assert_same_rows(query(spark, sf_dir), rel, columns=rel.columns)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    rel = duck_odd.sql(sql)
    assert_same_rows(query(spark, odd_dir), rel, columns=rel.columns)


def test_integrity_report_finds_the_known_dirt(spark, odd_dir):
    found = {(r.table_name, r.rule): r.violations for r in quality.integrity_report(spark, odd_dir).collect()}
    assert found[("procedures", "duplicate_row")] > 0
    assert found[("discharges", "duplicate_admission")] > 0
    assert found[("procedures", "orphan_procedure_code")] > 0
    assert len(found) == 12 * 2 + 1 + 13 + 1


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_distinct_patients_within_five_percent(spark, sf):
    from tests.conftest import data_root, duck_over

    folder = f"{data_root()}/{sf}"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_over(folder).sql(analytics.APPROX_DISTINCT_PATIENTS_EXACT_SQL).fetchall()}
    got = analytics.approx_distinct_patients(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        admissions, patients = exact[(row.branch_id, row.period_month)]
        assert row.admissions == admissions
        assert abs(row.approx_patients - patients) <= 0.05 * patients


def test_approx_los_quantiles_rank_error(spark, sf_dir, duck):
    los = duck.sql(
        """WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC,
                        discharge_id DESC) AS rn FROM discharges) WHERE rn = 1)
           SELECT a.department_id, (epoch_us(c.discharge_at) - epoch_us(a.admission_at)) / 86400000000.0 AS los
           FROM admissions a JOIN cur c USING (admission_id)"""
    ).df()
    groups = {k: sorted(g.los) for k, g in los.groupby("department_id")}
    for row in analytics.approx_los_quantiles(spark, sf_dir).collect():
        values = groups[row.department_id]
        n = len(values)
        assert row.stays == n
        for q, got in ((0.5, row.median_los_days), (0.9, row.p90_los_days)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=0, abs_tol=1e-9)]
            assert ranks, got
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_bed_inventory_rows_equal_bed_counts(spark, sf_dir):
    beds = derive.derive_bed_inventory(spark, sf_dir).groupBy("department_id").count().collect()
    counts = {r.department_id: r.bed_count for r in spark.read.parquet(f"{sf_dir}/departments.parquet").collect()}
    assert all(counts[r.department_id] == r["count"] for r in beds)
    assert sum(r["count"] for r in beds) == sum(c for c in counts.values() if c > 0)


def test_readmission_chains_law(spark, sf_dir):
    chains = readmissions.readmission_chains(spark, sf_dir).collect()
    pairs = readmissions.derive_readmissions(spark, sf_dir).count()
    assert chains
    assert all(c.readmissions >= c.admissions_in_chain - 1 and c.admissions_in_chain >= 2 for c in chains)
    assert sum(c.readmissions for c in chains) == pairs
    assert all(c.first_admission_at <= c.last_admission_at for c in chains)


def test_audit_sample_is_repeatable_and_exact(spark, sf_dir):
    first = readmissions.readmission_audit_sample(spark, sf_dir, sample_size=50, seed=7).collect()
    again = readmissions.readmission_audit_sample(spark, sf_dir, sample_size=50, seed=7).collect()
    other = readmissions.readmission_audit_sample(spark, sf_dir, sample_size=50, seed=8).collect()
    assert len(first) == 50 and sorted(first) == sorted(again) and sorted(first) != sorted(other)
    everything = readmissions.readmission_audit_sample(spark, sf_dir, sample_size=10**9).count()
    assert everything == readmissions.derive_readmissions(spark, sf_dir).count()


def test_readmission_chains_equal_union_find(spark, odd_dir):
    pairs = readmissions.derive_readmissions(spark, odd_dir).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        a, b = find(p.previous_admission_id), find(p.new_admission_id)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), set()).add(v)
    links = {}
    for p in pairs:
        links[find(p.previous_admission_id)] = links.get(find(p.previous_admission_id), 0) + 1
    admitted = {r.admission_id: r.admission_at for r in spark.read.parquet(f"{odd_dir}/admissions.parquet").collect()}
    want = set()
    for root, members in groups.items():
        first = min(members, key=lambda m: (admitted[m], m))
        last = max(members, key=lambda m: (admitted[m], m))
        want.add((first, last, len(members), links[root]))
    got = {(c.first_admission_id, c.last_admission_id, c.admissions_in_chain, c.readmissions)
           for c in readmissions.readmission_chains(spark, odd_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_added_queries_match_sql(spark, request, folder):
    from tests.conftest import duck_over

    path = request.getfixturevalue(folder)
    duck = duck_over(path)
    for query, sql in (
        (analytics.readmission_rate_by_department, analytics.READMISSION_RATE_BY_DEPARTMENT_SQL),
        (analytics.inpatient_census_reconciliation, analytics.INPATIENT_CENSUS_RECONCILIATION_SQL),
    ):
        rel = duck.sql(sql)
        assert_same_rows(query(spark, path), rel, columns=rel.columns)
