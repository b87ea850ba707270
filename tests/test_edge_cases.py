"""Hand-made rows for the edges: day limits, ties, corrections, zero capacity, boundaries of windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carepulse.plans import alerts, readmissions, summary, trends
from carepulse.sources.schemas import SCHEMAS
from carepulse.sources.tables import Tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 8, 0, tzinfo=UTC)


def frame(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def admission(i, patient, at, branch=1, dept=11, kind="Emergency"):
    return dict(admission_id=i, patient_id=patient, branch_id=branch, department_id=dept, admission_type=kind,
                admission_at=at, created_at=at)


def discharge(i, adm, at, code="Recovered", created=None):
    return dict(discharge_id=i, admission_id=adm, discharge_at=at, outcome_code=code, created_at=created or at)


def brute_force_pairs(adms, dis):
    """Readmission pairs by definition, straight from the rows."""
    current = {}
    for d in dis:
        best = current.get(d["admission_id"])
        if best is None or (d["created_at"], d["discharge_id"]) > (best["created_at"], best["discharge_id"]):
            current[d["admission_id"]] = d
    by_id = {a["admission_id"]: a for a in adms}
    out = set()
    for adm_id, d in current.items():
        stay = by_id.get(adm_id)
        if stay is None:
            continue
        later = [a for a in adms if a["patient_id"] == stay["patient_id"] and a["admission_id"] != adm_id
                 and a["admission_at"] > d["discharge_at"]]
        if not later:
            continue
        nxt = min(later, key=lambda a: (a["admission_at"], a["admission_id"]))
        days = int((nxt["admission_at"] - d["discharge_at"]).total_seconds() // 86400)
        if 1 <= days <= 30:
            out.add((adm_id, nxt["admission_id"], stay["patient_id"], days))
    return out


def pairs_of(spark, adms, dis):
    t = Tables(spark, frames={"admissions": frame(spark, "admissions", adms), "discharges": frame(spark, "discharges", dis)})
    return {tuple(r) for r in readmissions.readmission_pairs(t).collect()}


def test_readmission_day_limits_and_ties(spark):
    d_at = T0
    cases = {  # patient: gap from discharge to the next admission
        1: dt.timedelta(hours=23),
        2: dt.timedelta(hours=24),
        3: dt.timedelta(days=30, hours=23),
        4: dt.timedelta(days=31),
        5: dt.timedelta(0),
    }
    adms, dis = [], []
    for p, gap in cases.items():
        adms.append(admission(p * 10, p, d_at - dt.timedelta(days=3)))
        dis.append(discharge(p * 10, p * 10, d_at))
        adms.append(admission(p * 10 + 1, p, d_at + gap))
    # two candidates at the same instant: the smaller id wins
    adms += [admission(60, 6, d_at - dt.timedelta(days=2)), admission(62, 6, d_at + dt.timedelta(days=2)),
             admission(61, 6, d_at + dt.timedelta(days=2))]
    dis.append(discharge(60, 60, d_at))
    # a first next admission within the first day hides a later one within 30 days
    adms += [admission(70, 7, d_at - dt.timedelta(days=2)), admission(71, 7, d_at + dt.timedelta(hours=5)),
             admission(72, 7, d_at + dt.timedelta(days=4))]
    dis.append(discharge(70, 70, d_at))
    got = pairs_of(spark, adms, dis)
    assert got == brute_force_pairs(adms, dis)
    assert {(p, n) for p, n, _, _ in got} == {(20, 21), (30, 31), (60, 61)}


def test_readmission_uses_the_corrected_discharge_and_skips_itself(spark):
    adms = [admission(1, 9, T0), admission(2, 9, T0 + dt.timedelta(days=10)), admission(3, 9, T0 + dt.timedelta(days=20))]
    dis = [
        discharge(1, 1, T0 + dt.timedelta(days=2), created=T0 + dt.timedelta(days=2)),
        discharge(2, 1, T0 + dt.timedelta(days=12), created=T0 + dt.timedelta(days=13)),  # later correction
        discharge(3, 3, T0 + dt.timedelta(days=5)),  # discharged before its own admission
    ]
    got = pairs_of(spark, adms, dis)
    assert got == brute_force_pairs(adms, dis)
    assert (1, 3, 9, 8) in got and (3, 2, 9, 5) in got


def test_readmission_matches_brute_force_across_time_buckets(spark):
    rng = random.Random(7)
    adms, dis, ident = [], [], 0
    for patient in range(1, 25):
        at = T0 + dt.timedelta(days=rng.uniform(0, 40))
        for _ in range(rng.randint(1, 8)):
            ident += 1
            adms.append(admission(ident, patient, at))
            if rng.random() < 0.85:
                stay = dt.timedelta(days=rng.uniform(-0.5, 12))
                dis.append(discharge(ident, ident, at + stay, created=at + stay))
                if rng.random() < 0.2:
                    fix = dt.timedelta(days=rng.uniform(0, 5))
                    dis.append(discharge(ident + 100000, ident, at + stay + fix, created=at + stay + dt.timedelta(days=1)))
            at = at + dt.timedelta(days=rng.choice([0.3, 1, 5, 20, 29.9, 30.5, 31, 45]))
    assert pairs_of(spark, adms, dis) == brute_force_pairs(adms, dis)


def test_long_stay_threshold_is_strict(spark):
    adms, dis = [], []
    for i in range(5):  # five stays of 14 days + 1 second
        adms.append(admission(i, i, T0))
        dis.append(discharge(i, i, T0 + dt.timedelta(days=14, seconds=1)))
    for i in range(5, 10):  # five stays of exactly 14 days do not count
        adms.append(admission(i, i, T0, dept=12))
        dis.append(discharge(i, i, T0 + dt.timedelta(days=14)))
    t = Tables(spark, frames={
        "admissions": frame(spark, "admissions", adms), "discharges": frame(spark, "discharges", dis),
        "hospital_branches": frame(spark, "hospital_branches", [dict(branch_id=1, name="North", bed_count=10)]),
        "departments": frame(spark, "departments", [dict(department_id=11, name="A", branch_id=1),
                                                    dict(department_id=12, name="B", branch_id=1)]),
    })
    rows = alerts.delayed_rows(t, None, dt.date(2026, 2, 1), dt.date(2026, 3, 31)).collect()
    assert [(r.department_id, r.long_stay_count) for r in rows] == [(11, 5)]


def test_half_open_admission_window_and_rounding(spark):
    late = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC)
    adms = [admission(1, 1, late), admission(2, 2, dt.datetime(2026, 7, 1, tzinfo=UTC)),
            admission(3, 3, dt.datetime(2026, 6, 28, 12, tzinfo=UTC), kind="Transfer")]
    dis = [discharge(1, 1, late + dt.timedelta(days=8.075)), discharge(2, 2, dt.datetime(2026, 7, 2, tzinfo=UTC)),
           discharge(3, 3, dt.datetime(2026, 6, 29, 12, tzinfo=UTC), code="LAMA")]
    empty = {n: frame(spark, n, []) for n in ("procedures", "resource_allocation", "doctor_schedules", "billing",
                                             "doctors", "departments", "hospital_branches")}
    t = Tables(spark, frames={"admissions": frame(spark, "admissions", adms), "discharges": frame(spark, "discharges", dis), **empty})
    row = summary.kpi_row(t, None, None, dt.date(2026, 6, 1), dt.date(2026, 6, 30)).first()
    assert row.total_admissions == 2 and row.outcome_recovered == 1 and row.outcome_other == 1
    assert row.scheduled_cases_count == 1 and row.emergency_cases_count == 1
    assert row.avg_length_of_stay_days == round((8.075 + 1) / 2 + 1e-12, 2)
    rounded = spark.range(1).select(F.round(F.lit(8.075), 2).alias("v")).first().v
    assert rounded == 8.08


def test_sunday_is_day_zero(spark):
    sunday = dt.datetime(2026, 6, 28, 10, tzinfo=UTC)
    t = Tables(spark, frames={"admissions": frame(spark, "admissions", [admission(1, 1, sunday)])})
    rows = trends.peak_weekday_hours(spark, t).collect()
    assert [(r.day_of_week, r.hour, r.admissions_count) for r in rows] == [(0, 10, 1)]


def test_readmission_pairing_for_one_very_busy_patient(spark):
    """One patient holds most rows and spans many range partitions; pairs still equal the definition."""
    from carepulse.operators.asof import next_admission_within

    rng = random.Random(11)
    adms, dis, at = [], [], T0
    for i in range(1, 400):
        patient = 1 if i % 10 else 2 + i
        adms.append(admission(i, patient, at))
        stay = dt.timedelta(days=rng.choice([-0.2, 0.5, 2, 6]))
        dis.append(discharge(i, i, at + stay))
        at = at + dt.timedelta(hours=rng.choice([0, 6, 30, 200]))
    admissions = frame(spark, "admissions", adms)
    stays = frame(spark, "discharges", dis).join(admissions.select("admission_id", "patient_id"), "admission_id")
    for parts in (1, 7, 32):
        got = next_admission_within(admissions, stays, horizon_days=31, partitions=parts)
        days = F.floor((F.unix_micros("next_admission_at") - F.unix_micros("discharge_at")) / 86400e6).cast("int")
        pairs = {
            tuple(r)
            for r in got.select("stay_id", "next_admission_id", "patient_id", days.alias("d")).filter("d between 1 and 30").collect()
        }
        assert pairs == brute_force_pairs(adms, dis), parts
