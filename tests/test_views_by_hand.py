"""Occupancy and utilisation views on a few made-up rows with worked-out results."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from carepulse.plans import moving
from carepulse.session import checkpoint_root
from carepulse.sources.files import write_csv
from carepulse.sources.loads import append_with_serial_keys
from carepulse.sources.schemas import SCHEMAS
from carepulse.sources.tables import Tables

DAY = dt.date(2026, 6, 29)


def frame(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def feeds(spark):
    branches = [dict(branch_id=1, name="North", bed_count=200, icu_beds=10, ventilator_count=4), dict(branch_id=2, name="South", bed_count=0, icu_beds=0, ventilator_count=0)]
    departments = [
        dict(department_id=10, code="ICU", name="Intensive care", branch_id=1, bed_count=20, is_critical_care=True),
        dict(department_id=11, code="GEN", name="General", branch_id=1, bed_count=0, is_critical_care=None),
        dict(department_id=20, code="GEN", name="General", branch_id=2, bed_count=50, is_critical_care=False),
    ]
    reading = dict(record_date=DAY, record_hour=3, beds_occupied=50, icu_occupied=5, ventilators_used=1)
    places = [(1, None), (1, 10), (1, 11), (1, 20), (2, None), (2, 20)]
    census = [dict(reading, allocation_id=i, branch_id=b, department_id=d) for i, (b, d) in enumerate(places)]
    doctors = [dict(doctor_id=1, full_name="A", department_id=10), dict(doctor_id=2, full_name="B", department_id=99)]
    slots = [dict(schedule_id=i, doctor_id=1 + i // 3, slot_date=DAY, is_booked=b) for i, b in enumerate([True, False, None, True])]
    named = dict(hospital_branches=branches, departments=departments, resource_allocation=census, doctors=doctors, doctor_schedules=slots)
    return Tables(spark, None, {name: frame(spark, name, rows) for name, rows in named.items()})


def test_no_shortage_where_no_capacity_is_entered(spark, feeds):
    days = [DAY - dt.timedelta(days=i) for i in range(40)]
    census = [dict(allocation_id=100 * b + i, branch_id=b, record_date=d, record_hour=1, beds_occupied=1, icu_occupied=12, ventilators_used=0) for i, d in enumerate(days) for b in (1, 2)]
    rows = moving.icu_demand_forecast(spark, feeds.with_frames(resource_allocation=frame(spark, "resource_allocation", census))).collect()
    assert {(r.branch_id, r.shortage_risk) for r in rows} == {(1, True), (2, False)}


def test_csv_exports_keep_texts_as_they_are(spark):
    texts = [" outer ", 'say "ward"', "two\nlines", "", None, "a,b", "back\\slash", '"', "\\"]
    rows = list(enumerate(texts))
    path = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex}"
    read = write_csv(spark.createDataFrame(rows, "i int, name string"), path)
    assert sorted(tuple(r) for r in read.collect()) == rows


def test_a_stopped_keyed_load_is_completed_by_running_it_again(spark):
    root = f"{checkpoint_root(spark)}/keyed-{uuid.uuid4().hex}"
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    stays = frame(spark, "admissions", [dict(admission_id=5, patient_id=1, admission_at=at)])
    stays.write.parquet(f"{root}/admissions")
    frame(spark, "discharges", []).write.parquet(f"{root}/discharges")
    batch = frame(spark, "admissions", [dict(patient_id=p, admission_at=at) for p in (2, 3)]).drop("admission_id")
    left = frame(spark, "discharges", [dict(discharge_id=p, discharge_at=at) for p in (2, 3)]).drop("admission_id")
    left = left.withColumn("patient_id", left.discharge_id).withColumn("admission_at", left.discharge_at)
    batch.selectExpr("patient_id + 4 AS admission_id", "*").write.mode("append").parquet(f"{root}/admissions")  # the stopped run
    for _ in range(2):
        append_with_serial_keys(spark, f"{root}/admissions", f"{root}/discharges", batch, left)
    found = spark.read.parquet(f"{root}/discharges").select("admission_id", "discharge_id").collect()
    assert sorted(tuple(r) for r in found) == [(6, 2), (7, 3)]
