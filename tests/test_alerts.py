"""Alerts and bottlenecks against their DuckDB statements, plus message and union checks."""

from __future__ import annotations

import pytest

from carepulse.plans import alerts
from tests.compare import assert_same_rows

CASES = [
    (alerts.resource_alerts, alerts.RESOURCE_ALERTS_SQL),
    (alerts.bed_threshold_alerts, alerts.BED_THRESHOLD_ALERTS_SQL),
    (alerts.icu_threshold_alerts, alerts.ICU_THRESHOLD_ALERTS_SQL),
    (alerts.doctor_overutilization_alerts, alerts.DOCTOR_OVERUTILIZATION_ALERTS_SQL),
    (alerts.delayed_discharges, alerts.DELAYED_DISCHARGES_SQL),
    (alerts.peak_hour_surplus, alerts.PEAK_HOUR_SURPLUS_SQL),
    (alerts.occupancy_alert_days, alerts.OCCUPANCY_ALERT_DAYS_SQL),
    (alerts.high_occupancy_day_count, alerts.HIGH_OCCUPANCY_DAY_COUNT_SQL),
    (alerts.long_stay_by_department, alerts.LONG_STAY_BY_DEPARTMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    df = query(spark, sf_dir)
    rel = duck.sql(sql)
    assert_same_rows(df, rel, columns=rel.columns)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    df = query(spark, odd_dir)
    rel = duck_odd.sql(sql)
    assert_same_rows(df, rel, columns=rel.columns)


def test_doctor_alerts_fire_at_lower_threshold(spark, sf_dir, duck):
    df = alerts.doctor_overutilization_alerts(spark, sf_dir, threshold=60)
    rel = duck.sql(alerts.doctor_overutilization_sql(60))
    assert_same_rows(df, rel, columns=rel.columns)
    assert df.count() > 0


def test_delayed_discharges_over_whole_span(spark, sf_dir, duck):
    df = alerts.delayed_discharges(spark, sf_dir, date_from="2025-01-01")
    assert_same_rows(df, duck.sql(alerts.delayed_discharges_sql("2025-01-01", "2026-06-30")))
    assert df.count() > 0


def test_threshold_alerts_union_and_messages(spark, sf_dir):
    union = alerts.threshold_alerts(spark, sf_dir, doctor_threshold=60).collect()
    parts = (
        alerts.bed_threshold_alerts(spark, sf_dir).count()
        + alerts.icu_threshold_alerts(spark, sf_dir).count()
        + alerts.doctor_overutilization_alerts(spark, sf_dir, threshold=60).count()
    )
    assert len(union) == parts
    for row in union:
        if row.alert_type == "doctor_overutilization":
            assert row.record_date is None and row.message.startswith("Doctor utilization at ")
            assert row.message.endswith("% (threshold 60%).")
        elif row.alert_type == "high_bed_occupancy":
            assert f" on {row.record_date.isoformat()} was " in row.message


def test_resource_alert_messages(spark, sf_dir):
    for row in alerts.resource_alerts(spark, sf_dir).collect():
        assert row.branch_name in row.message
        value = row.message.split(" is ")[1].split("%")[0]
        assert len(value.split(".")[1]) == 1
        assert abs(float(value) - row.value_pct) <= 0.05 + 1e-9


def test_bottlenecks_is_the_union(spark, sf_dir):
    rows = alerts.bottlenecks(spark, sf_dir, date_from="2025-01-01").collect()
    delayed = alerts.delayed_discharges(spark, sf_dir, date_from="2025-01-01").count()
    surplus = alerts.peak_hour_surplus(spark, sf_dir, date_from="2025-01-01").collect()
    assert len(rows) == delayed + len(surplus)
    texts = {r.root_cause for r in rows if r.flag_type == "peak_hour_surplus"}
    assert texts == {f"Hour {s.hour} has {s.admissions_count} admissions (2x average). Consider staffing." for s in surplus}


def test_alert_digest_is_short(spark, sf_dir):
    rows = alerts.alert_digest(spark, sf_dir).collect()
    assert len(rows) == min(10, alerts.resource_alerts(spark, sf_dir).count())
    assert all(len(r.message) <= 80 for r in rows)


def test_resource_alert_thresholds(spark, sf_dir):
    wide = alerts.resource_alerts(spark, sf_dir, bed_threshold=50, utilization_threshold=50).collect()
    assert len(wide) > alerts.resource_alerts(spark, sf_dir, bed_threshold=100, utilization_threshold=100).count()
    assert all(row.value_pct >= 50 for row in wide)
    for wrong in ({"days_ahead": 0}, {"days_ahead": 31}, {"bed_threshold": 49}, {"utilization_threshold": 101}):
        with pytest.raises(ValueError):
            alerts.resource_alerts(spark, sf_dir, **wrong)
