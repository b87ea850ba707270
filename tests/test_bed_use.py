"""Stay curves, inpatient peaks, roster conflicts and procedure combinations: against their SQL and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from carepulse.plans import bed_use, procedures, rosters
from carepulse.sources.schemas import SCHEMAS
from carepulse.sources.tables import Tables
from tests.compare import assert_same_rows

CASES = [
    (bed_use.length_of_stay_curve, bed_use.LENGTH_OF_STAY_CURVE_SQL),
    (bed_use.peak_inpatients, bed_use.PEAK_INPATIENTS_SQL),
    (rosters.doctor_slot_conflicts, rosters.DOCTOR_SLOT_CONFLICTS_SQL),
    (procedures.procedure_combinations, procedures.PROCEDURE_COMBINATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    rel = duck.sql(sql)
    assert_same_rows(query(spark, sf_dir), rel, columns=rel.columns, tol=1e-9)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    rel = duck_odd.sql(sql)
    assert_same_rows(query(spark, odd_dir), rel, columns=rel.columns, tol=1e-9)


def tables(spark, **rows):
    frames = {}
    for name, given in rows.items():
        fields = SCHEMAS[name].fieldNames()
        frames[name] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in given], SCHEMAS[name])
    return Tables(spark, None, frames)


def at(day, hour=0, month=6):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def stay(i, came, went=None, patient=None, branch=1, department=1):
    admission = dict(admission_id=i, patient_id=patient or i, branch_id=branch, department_id=department, admission_at=came, created_at=came)
    return admission, went and dict(discharge_id=i, admission_id=i, discharge_at=went, created_at=went)


def hospital(spark, stays, **more):
    return tables(spark, admissions=[a for a, _ in stays], discharges=[d for _, d in stays if d], **more)


def test_open_stays_count_until_their_last_night(spark):
    # nights: 1, 2, 2 finished; open for 1 and 5; the first stay of patient 9 is ended by the second, without a discharge
    stays = [stay(1, at(1), at(2)), stay(2, at(1), at(3)), stay(3, at(2), at(4)), stay(4, at(29)), stay(5, at(25)), stay(6, at(3), patient=9), stay(7, at(28), at(28, 5), patient=9)]
    rows = bed_use.length_of_stay_curve(spark, hospital(spark, stays)).orderBy("n").collect()
    assert [(r.n, r.at_risk, r.discharged) for r in rows] == [(0, 6, 1), (1, 5, 1), (2, 3, 2)]
    assert [r.share_in_hospital for r in rows] == pytest.approx([5 / 6, 5 / 6 * 4 / 5, 5 / 6 * 4 / 5 / 3])


def test_peak_ignores_a_change_of_patients_and_carries_months(spark):
    stays = [stay(1, at(20, month=5), at(3)), stay(2, at(3), at(5)), stay(3, at(4), at(4, 6)), stay(4, at(5), at(5)), stay(5, at(8), patient=8), stay(6, at(9), at(10), patient=8)]
    branches = [dict(branch_id=1, name="North", bed_count=9, icu_beds=0, ventilator_count=0)]
    found = bed_use.peak_inpatients(spark, hospital(spark, stays, hospital_branches=branches), "2026-04-01", "2026-06-30").orderBy("period_month").collect()
    naive = lambda t: t.replace(tzinfo=None)
    assert [(r.period_month.month, r.peak_patients, r.peak_at, r.bed_count) for r in found] == [
        (4, 0, naive(at(1, month=4)), 9), (5, 1, naive(at(20, month=5)), 9), (6, 2, naive(at(4)), 9)
    ]


def test_contained_chained_and_touching_slots(spark):
    def slot(i, start, end, day=1, doctor=1, booked=True):
        return dict(schedule_id=i, doctor_id=doctor, slot_date=dt.date(2026, 6, day), slot_start=start, slot_end=end, is_booked=booked)

    slots = [
        slot(1, "08:00:00", "16:00:00"), slot(2, "09:00:00", "10:00:00", booked=None), slot(3, "15:00:00", "17:00:00", booked=False),  # contained, chained
        slot(4, "17:00:00", "18:00:00"),  # only touches
        slot(5, "20:00:00", "08:00:00", day=2), slot(6, "07:59:59", "08:30:00", day=3),  # across midnight
        slot(7, "20:00:00", "25:00:00", day=2), slot(8, "08:00:00", "16:00:00", doctor=2),
    ]
    rows = rosters.doctor_slot_conflicts(spark, tables(spark, doctor_schedules=slots)).orderBy("conflict_start").collect()
    assert [(r.doctor_id, r.conflict_start.hour, r.conflict_end.day, r.conflict_end.hour, r.slots, r.booked_slots) for r in rows] == [
        (1, 8, 1, 17, 3, 1), (1, 20, 3, 8, 2, 2)
    ]


def test_combinations_of_a_stay_with_many_procedures(spark):
    codes = [f"C{i:02}" for i in range(40)]
    records = [(1, c) for c in codes] + [(s, c) for s in range(2, 12) for c in ("C00", "C01", "C01")] + [(12, "C00"), (13, "c00"), (14, "C02")]
    given = tables(
        spark, procedure_codes=[dict(procedure_code=c, description=c) for c in codes],
        procedures=[dict(procedure_record_id=i, admission_id=s, procedure_code=c) for i, (s, c) in enumerate(records)],
    )
    rows = procedures.procedure_combinations(spark, given, least_share=0.15).collect()
    assert [(r.combination, r.size, r.stays) for r in rows] == [("C00 + C01", 2, 11)]
    assert rows[0].share == pytest.approx(11 / 13) and rows[0].lift == pytest.approx(11 / 13 / (12 / 13 * 11 / 13))
    everything = procedures.procedure_combinations(spark, given, least_share=0.001)
    assert everything.count() == 40 * 39 // 2 + 40 * 39 * 38 // 6
