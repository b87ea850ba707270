"""Lasting bed and ICU alarms: the stream against a plain state machine, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from carepulse.streaming import tables
from carepulse.streaming.alarms import run_capacity_alarms
from tests.test_streaming_units import land

DAY = dt.date(2026, 3, 30)
SENT = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
BRANCHES = [(1, 100, 10), (2, 50, 0), (3, 0, 5)]


def reading(i, branch, hour, beds, icu=0, created=0, **more):
    row = dict(
        allocation_id=i, branch_id=branch, record_date=DAY + dt.timedelta(days=hour // 24), record_hour=hour % 24, beds_occupied=beds,
        icu_occupied=icu, ventilators_used=0, created_at=SENT + dt.timedelta(minutes=created),
    )
    return row | more


def expected(rows):
    """Alarms by walking through the readings of each branch one at a time."""
    latest = {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["allocation_id"])):
        if r.get("department_id") is None and 0 <= r["record_hour"] <= 23:
            latest[r["branch_id"], r["record_date"], r["record_hour"]] = r
    found = []
    for branch, beds, icu in BRANCHES:
        for resource, column, capacity, threshold in (("bed", "beds_occupied", beds, 85), ("icu", "icu_occupied", icu, 90)):
            streak, was_high, alarm = 0, None, None
            for (b, day, hour), r in sorted(latest.items()):
                if b != branch or not capacity:
                    continue
                value, at = 100 * r[column] / capacity, dt.datetime(day.year, day.month, day.day, hour)
                streak = streak + 1 if (value >= threshold) == was_high else 1
                was_high = value >= threshold
                if alarm:
                    alarm[4] = max(alarm[4], value)
                if streak >= 3 and was_high and not alarm:
                    alarm = [branch, resource, at, None, value]
                elif streak >= 3 and not was_high and alarm:
                    found.append((*alarm[:3], at, alarm[4]))
                    alarm = None
            if alarm:
                found.append(tuple(alarm))
    return sorted(found, key=str)


def got(df):
    return sorted(((r.branch_id, r.resource, r.started_at, r.ended_at, r.peak_pct) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame(BRANCHES, "branch_id bigint, bed_count int, icu_beds int")


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_alarms_of_the_state_machine(spark, branches, seed):
    rng = random.Random(seed)
    rows, level = [], 80
    for hour in range(120):
        level += rng.choice((-9, -4, 0, 4, 9))
        for branch in (1, 2, 3, 4):
            if rng.random() < 0.9:
                rows.append(reading(len(rows), branch, hour, max(0, level // (1 + branch % 2)), rng.choice((8, 9, 10)), rng.randint(0, 99)))
    rows += [r | {"allocation_id": len(rows) + i, "beds_occupied": 99, "created_at": SENT} for i, r in enumerate(rows[::17])]
    rows += [reading(9000, 1, 5, 0, created=500, department_id=7), reading(9001, 1, 5, 0, created=500, record_hour=24)]
    wanted = expected(rows)
    assert {a[1] for a in wanted} == {"bed", "icu"} and any(a[3] is None for a in wanted)
    root = tempfile.mkdtemp(prefix="alarms-")
    rng.shuffle(rows)
    for i in range(4):
        land(spark, f"{root}/landing", "resource_allocation", rows[i::4] + rows[:5], DAY + dt.timedelta(days=i))
        alarms = run_capacity_alarms(spark, f"{root}/landing", branches, f"{root}/alarms", f"{root}/ckpt")
    assert got(alarms) == wanted


def test_a_late_reading_withdraws_an_alarm(spark, branches):
    root = tempfile.mkdtemp(prefix="alarms-late-")
    run = lambda: got(run_capacity_alarms(spark, f"{root}/landing", branches, f"{root}/alarms", f"{root}/ckpt"))
    start = dt.datetime(2026, 3, 30, 4)
    land(spark, f"{root}/landing", "resource_allocation", [reading(i, 1, h, 90 + h) for i, h in enumerate((0, 2, 4))], DAY)
    assert run() == [(1, "bed", start, None, 94.0)]
    land(spark, f"{root}/landing", "resource_allocation", [reading(7, 1, 3, 10, created=9)], DAY)
    assert run() == []
    land(spark, f"{root}/landing", "resource_allocation", [reading(8, 1, h, 86, created=9) for h in (5, 6)], DAY)
    assert run() == [(1, "bed", dt.datetime(2026, 3, 30, 6), None, 86.0)]


@pytest.mark.parametrize("step", [1, 2])
def test_a_stop_at_any_write_loses_nothing(spark, branches, monkeypatch, step):
    root = tempfile.mkdtemp(prefix="alarms-stop-")
    run = lambda: run_capacity_alarms(spark, f"{root}/landing", branches, f"{root}/alarms", f"{root}/ckpt")
    rows = [reading(h, 1, h, 90 if h < 5 else 20) for h in range(9)]
    land(spark, f"{root}/landing", "resource_allocation", rows[:4], DAY)
    run()
    land(spark, f"{root}/landing", "resource_allocation", rows[4:], DAY)
    written, steps = tables._overwrite, iter(range(1, 100))

    def stopping(*args):
        if next(steps) == step:
            raise OSError("stopped for the test")
        written(*args)

    monkeypatch.setattr(tables, "_overwrite", stopping)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(tables, "_overwrite", written)
    assert got(run()) == expected(rows)
