"""Streaming jobs on hand-made daily files: withdrawals, corrections, restarts and redelivery."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carepulse.sources.schemas import SCHEMAS
from carepulse.streaming import tables
from carepulse.streaming.counts import run_admission_counts, run_census_alerts, run_occupancy_average
from carepulse.streaming.stays import run_discharge_corrections, run_readmission_detection, run_stay_load

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 9, tzinfo=UTC)


def land(spark, landing, name, rows, day):
    """Write one daily batch file of ``name`` rows under landing/batch_date=<day>."""
    fields = SCHEMAS[name].fieldNames()
    df = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])
    df.coalesce(1).write.mode("append").parquet(f"{landing}/batch_date={day.isoformat()}")


def adm(i, patient, at):
    return dict(admission_id=i, patient_id=patient, branch_id=1, department_id=1, admission_type="Emergency",
                admission_at=at, created_at=at)


def dis(i, adm_id, at, created):
    return dict(discharge_id=i, admission_id=adm_id, discharge_at=at, outcome_code="Recovered", created_at=created)


def test_correction_withdraws_and_replaces_pairs(spark):
    root = tempfile.mkdtemp(prefix="readm-stream-")
    a_land, d_land = f"{root}/landing/admissions", f"{root}/landing/discharges"
    day1 = dt.date(2026, 3, 20)
    land(spark, a_land, "admissions", [adm(1, 7, T0), adm(2, 7, T0 + dt.timedelta(days=10))], day1)
    land(spark, d_land, "discharges", [dis(1, 1, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=3))], day1)
    first = run_readmission_detection(spark, a_land, d_land, f"{root}/tables", f"{root}/ckpt")
    assert [tuple(r) for r in first.collect()] == [(1, 2, 7, 7)]
    # a correction moves the discharge after the next admission: the pair is withdrawn
    day2 = dt.date(2026, 3, 25)
    land(spark, d_land, "discharges", [dis(2, 1, T0 + dt.timedelta(days=12), T0 + dt.timedelta(days=24))], day2)
    second = run_readmission_detection(spark, a_land, d_land, f"{root}/tables", f"{root}/ckpt")
    assert second.collect() == []
    # a later admission within 30 days of the corrected discharge creates a new pair
    day3 = dt.date(2026, 3, 28)
    land(spark, a_land, "admissions", [adm(3, 7, T0 + dt.timedelta(days=20))], day3)
    land(spark, d_land, "discharges", [dis(2, 1, T0 + dt.timedelta(days=12), T0 + dt.timedelta(days=24))], day3)
    third = run_readmission_detection(spark, a_land, d_land, f"{root}/tables", f"{root}/ckpt")
    assert [tuple(r) for r in third.collect()] == [(1, 3, 7, 8)]
    stored = spark.read.parquet(f"{root}/tables/readmissions").filter("active")
    assert stored.count() == 1


def test_alert_withdrawn_when_late_reading_lowers_the_mean(spark):
    root = tempfile.mkdtemp(prefix="census-stream-")
    landing = f"{root}/landing"
    branches = spark.createDataFrame([(1, "North", 100)], "branch_id bigint, name string, bed_count int")
    reading = dict(branch_id=1, record_date=dt.date(2026, 4, 2), record_hour=3, icu_occupied=0, ventilators_used=0)
    land(spark, landing, "resource_allocation",
         [{**reading, "allocation_id": 1, "beds_occupied": 95, "created_at": T0 + dt.timedelta(days=32)}], dt.date(2026, 4, 2))
    alerts = run_census_alerts(spark, landing, branches, f"{root}/alerts", f"{root}/ckpt")
    assert [(r.branch_id, r.value_pct) for r in alerts.collect()] == [(1, 95.0)]
    late = {**reading, "allocation_id": 2, "beds_occupied": 50, "created_at": T0 + dt.timedelta(days=36)}
    land(spark, landing, "resource_allocation", [late], dt.date(2026, 4, 6))
    # the first file delivered again under another name must not count twice
    land(spark, landing, "resource_allocation",
         [{**reading, "allocation_id": 1, "beds_occupied": 95, "created_at": T0 + dt.timedelta(days=32)}], dt.date(2026, 4, 2))
    assert run_census_alerts(spark, landing, branches, f"{root}/alerts", f"{root}/ckpt").collect() == []
    again = {**reading, "allocation_id": 3, "beds_occupied": 130, "created_at": T0 + dt.timedelta(days=37)}
    land(spark, landing, "resource_allocation", [again], dt.date(2026, 4, 7))
    rows = run_census_alerts(spark, landing, branches, f"{root}/alerts", f"{root}/ckpt").collect()
    assert [(r.branch_id, r.record_date, round(r.value_pct, 6)) for r in rows] == [(1, dt.date(2026, 4, 2), round(275 / 3, 6))]


def test_late_reading_corrects_the_averages_of_later_days(spark):
    root = tempfile.mkdtemp(prefix="occupancy-stream-")
    landing = f"{root}/landing"
    branches = spark.createDataFrame([(1, "North", 100)], "branch_id bigint, name string, bed_count int")

    def reading(i, day, beds):
        return dict(
            allocation_id=i, branch_id=1, record_date=day, record_hour=3, beds_occupied=beds, icu_occupied=0, ventilators_used=0,
            created_at=T0 + dt.timedelta(days=60 + i),
        )

    march, april = dt.date(2026, 3, 30), dt.date(2026, 4, 2)
    land(spark, landing, "resource_allocation", [reading(1, march, 80), reading(2, april, 90)], april)
    run_occupancy_average(spark, landing, branches, f"{root}/occupancy", f"{root}/ckpt")
    land(spark, landing, "resource_allocation", [reading(3, march, 40)], dt.date(2026, 4, 20))
    rows = run_occupancy_average(spark, landing, branches, f"{root}/occupancy", f"{root}/ckpt").orderBy("record_date").collect()
    found = [(r.record_date, r.occupancy_pct, r.moving_avg_7d, r.above_threshold) for r in rows]
    assert found == [(march, 60.0, 60.0, False), (april, 90.0, 75.0, True)]


def test_discharge_corrections_keep_history(spark):
    root = tempfile.mkdtemp(prefix="dis-stream-")
    landing = f"{root}/landing"
    land(spark, landing, "discharges", [dis(1, 5, T0, T0)], dt.date(2026, 3, 1))
    land(spark, landing, "discharges", [dis(2, 5, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2))], dt.date(2026, 3, 3))
    land(spark, landing, "discharges", [dis(1, 5, T0, T0)], dt.date(2026, 3, 1))  # redelivered
    current = run_discharge_corrections(spark, landing, f"{root}/tables", f"{root}/ckpt").collect()
    assert [(r.admission_id, r.discharge_id) for r in current] == [(5, 2)]
    history = spark.read.parquet(f"{root}/tables/discharge_history")
    assert [r.discharge_id for r in history.collect()] == [1]
    assert history.filter(F.col("replaced_at").isNull()).count() == 0


def test_rows_count_once_however_late_they_are(spark):
    root = tempfile.mkdtemp(prefix="late-stream-")
    landing = f"{root}/landing"
    run = lambda: sorted(tuple(r) for r in run_admission_counts(spark, landing, f"{root}/counts", f"{root}/ckpt").collect())
    land(spark, landing, "admissions", [adm(1, 7, T0)], dt.date(2026, 3, 1))
    assert run() == [(1, dt.date(2026, 3, 1), 1)]
    old = T0 - dt.timedelta(days=100)
    land(spark, landing, "admissions", [adm(2, 8, old), adm(1, 7, T0)], dt.date(2026, 3, 2))
    assert run() == [(1, old.date(), 1), (1, dt.date(2026, 3, 1), 1)]
    land(spark, landing, "admissions", [adm(2, 8, old), adm(3, 9, old)], dt.date(2026, 3, 3))
    assert run() == [(1, old.date(), 2), (1, dt.date(2026, 3, 1), 1)]


@pytest.mark.parametrize("step", [1, 2, 4, 6])
def test_ledger_jobs_recover_from_a_stop_at_any_write(spark, monkeypatch, step):
    root = tempfile.mkdtemp(prefix="stop-stream-")
    a_land, d_land = f"{root}/landing/admissions", f"{root}/landing/discharges"
    land(spark, a_land, "admissions", [adm(1, 7, T0), adm(2, 7, T0 + dt.timedelta(days=10))], dt.date(2026, 3, 20))
    d_land_day = dt.date(2026, 3, 20)
    land(spark, d_land, "discharges", [dis(1, 1, T0 + dt.timedelta(days=2), T0), dis(2, 1, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=1))], d_land_day)
    jobs = {
        "pairs": (lambda: run_readmission_detection(spark, a_land, d_land, f"{root}/pairs", f"{root}/ckpt-pairs"), [(1, 2, 7, 7)]),
        "stays": (lambda: run_stay_load(spark, a_land, d_land, f"{root}/stays", f"{root}/ckpt-stays").select("admission_id", F.dayofmonth("discharge_at")), [(1, 4), (2, None)]),
        "current": (lambda: run_discharge_corrections(spark, d_land, f"{root}/current", f"{root}/ckpt-current").select("discharge_id"), [(2,)]),
    }
    written = tables._overwrite
    for run, expected in jobs.values():
        steps = iter(range(1, 100))

        def stopping(*args):
            if next(steps) == step:
                raise OSError("stopped for the test")
            written(*args)

        monkeypatch.setattr(tables, "_overwrite", stopping)
        try:
            run()
        except StreamingQueryException:
            pass
        monkeypatch.setattr(tables, "_overwrite", written)
        assert sorted(tuple(r) for r in run().collect()) == expected
    history = spark.read.parquet(f"{root}/current/discharge_history")
    assert [r.discharge_id for r in history.collect()] == [1]


def test_batches_with_one_feed_alone(spark):
    root = tempfile.mkdtemp(prefix="one-feed-")
    a_land, d_land = f"{root}/landing/admissions", f"{root}/landing/discharges"
    run = lambda: run_readmission_detection(spark, a_land, d_land, f"{root}/tables", f"{root}/ckpt").count()
    land(spark, d_land, "discharges", [], dt.date(2026, 3, 1))
    land(spark, a_land, "admissions", [adm(1, 7, T0), adm(2, 7, T0 + dt.timedelta(days=10))], dt.date(2026, 3, 1))
    assert run() == 0
    land(spark, d_land, "discharges", [dis(1, 1, T0 + dt.timedelta(days=3), T0)], dt.date(2026, 3, 4))
    assert run() == 1


def files_of(table):
    return {str(f) for f in pathlib.Path(table).rglob("*.parquet")}


def test_stay_load_appends_admissions_beside_the_stored_ones(spark):
    root = tempfile.mkdtemp(prefix="append-stream-")
    a_land, d_land = f"{root}/landing/admissions", f"{root}/landing/discharges"
    run = lambda: run_stay_load(spark, a_land, d_land, f"{root}/tables", f"{root}/ckpt").select("admission_id", F.dayofmonth("discharge_at"))
    land(spark, d_land, "discharges", [dis(1, 1, T0 + dt.timedelta(days=2), T0)], dt.date(2026, 3, 1))
    land(spark, a_land, "admissions", [adm(1, 7, T0)], dt.date(2026, 3, 1))
    assert [tuple(r) for r in run().collect()] == [(1, 3)]
    stored = files_of(f"{root}/tables/admissions")
    land(spark, a_land, "admissions", [adm(1, 7, T0), adm(2, 7, T0)], dt.date(2026, 3, 2))
    assert sorted(tuple(r) for r in run().collect()) == [(1, 3), (2, None)]
    assert stored and stored <= files_of(f"{root}/tables/admissions")
    audit = spark.read.parquet(f"{root}/tables/audit").orderBy("micro_batch").select("rows_read", "rows_applied")
    assert [tuple(r) for r in audit.collect()] == [(2, 2), (2, 1)]


def test_discharges_sent_again_rewrite_nothing(spark):
    root = tempfile.mkdtemp(prefix="again-stream-")
    landing = f"{root}/landing"
    run = lambda: [r.discharge_id for r in run_discharge_corrections(spark, landing, f"{root}/tables", f"{root}/ckpt").collect()]
    rows = [dis(1, 5, T0, T0), dis(2, 5, T0, T0 + dt.timedelta(days=1))]
    land(spark, landing, "discharges", rows, dt.date(2026, 3, 1))
    assert run() == [2]
    stored = files_of(f"{root}/tables")
    land(spark, landing, "discharges", rows, dt.date(2026, 3, 2))
    assert run() == [2]
    assert stored and stored <= files_of(f"{root}/tables")


def test_corrections_rewrite_only_the_month_of_the_discharge_they_replace(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="month-stream-")
    landing, table = f"{root}/landing", f"{root}/tables/current_discharges"
    later = T0 + dt.timedelta(days=40)

    def run():
        rows = run_discharge_corrections(spark, landing, f"{root}/tables", f"{root}/ckpt").select("admission_id", "discharge_id")
        return sorted(tuple(r) for r in rows.collect())

    land(spark, landing, "discharges", [dis(1, 5, T0, T0)], dt.date(2026, 3, 1))
    assert run() == [(5, 1)]
    stored = files_of(table)
    land(spark, landing, "discharges", [dis(2, 6, later, later), dis(3, 7, later, None)], dt.date(2026, 4, 10))
    assert run() == [(5, 1), (6, 2), (7, 3)]
    assert stored and stored <= files_of(table)
    # a correction and a first discharge, stopped when the replaced row is in the history and the first discharge is stored
    land(spark, landing, "discharges", [dis(4, 6, later, later + dt.timedelta(days=30)), dis(5, 8, later, later)], dt.date(2026, 5, 10))
    written, steps = tables._overwrite, iter(range(1, 100))

    def stopping(*args):
        if next(steps) == 3:
            raise OSError("stopped for the test")
        written(*args)

    monkeypatch.setattr(tables, "_overwrite", stopping)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(tables, "_overwrite", written)
    assert run() == [(5, 1), (6, 4), (7, 3), (8, 5)]
    assert stored <= files_of(table)
    assert [r.discharge_id for r in spark.read.parquet(f"{root}/tables/discharge_history").collect()] == [2]


def test_discharges_stored_by_block_alone_are_still_corrected(spark):
    root = tempfile.mkdtemp(prefix="block-stream-")
    rows = [tuple(dis(i, i, T0, T0).get(f) for f in SCHEMAS["discharges"].fieldNames()) for i in (1, 2)]
    spark.createDataFrame(rows, SCHEMAS["discharges"]).write.parquet(f"{root}/tables/current_discharges/id_block=0")
    for i, (admission, expected) in enumerate([(1, [(1, 10), (2, 2)]), (3, [(1, 10), (2, 2), (3, 11)]), (2, [(1, 10), (2, 12), (3, 11)])]):
        land(spark, f"{root}/landing", "discharges", [dis(10 + i, admission, T0, T0 + dt.timedelta(days=1))], dt.date(2026, 3, 2 + i))
        current = run_discharge_corrections(spark, f"{root}/landing", f"{root}/tables", f"{root}/ckpt")
        assert sorted((r.admission_id, r.discharge_id) for r in current.collect()) == expected


def test_readmission_detection_appends_admissions_beside_the_stored_ones(spark):
    root = tempfile.mkdtemp(prefix="append-pairs-")
    a_land, d_land = f"{root}/landing/admissions", f"{root}/landing/discharges"
    run = lambda: [tuple(r) for r in run_readmission_detection(spark, a_land, d_land, f"{root}/tables", f"{root}/ckpt").collect()]
    land(spark, d_land, "discharges", [dis(1, 1, T0 + dt.timedelta(days=3), T0)], dt.date(2026, 3, 1))
    land(spark, a_land, "admissions", [adm(1, 7, T0)], dt.date(2026, 3, 1))
    assert run() == []
    stored = files_of(f"{root}/tables/admissions") | files_of(f"{root}/tables/current_discharges")
    land(spark, a_land, "admissions", [adm(2, 7, T0 + dt.timedelta(days=10))], dt.date(2026, 3, 11))
    assert run() == [(1, 2, 7, 7)]
    assert stored <= files_of(f"{root}/tables/admissions") | files_of(f"{root}/tables/current_discharges")
