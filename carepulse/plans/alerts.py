"""Capacity alerts, threshold alerts and discharge or admission bottlenecks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date, pct, require_within, round2, ts_lit, where_date_between, where_in
from carepulse.operators.stays import stays as stays_of
from carepulse.plans.sql_parts import STAYS_CTE
from carepulse.plans.summary import filtered_admissions
from carepulse.plans.trends import census_with_branch_pct, default_window
from carepulse.sources.tables import Tables, tables_of


def one_decimal(value: "Column | str") -> Column:
    """Rounded half away from zero to one place and always printed with one decimal."""
    return F.format_string("%.1f", round2(value, 1))


# ---------------------------------------------------------------- resource_alerts
def resource_alert_rows(
    t: Tables, branch_ids=None, as_of=AS_OF, days_ahead: int = 7, bed_threshold: float = 85,
    critical_threshold: float = 95, icu_threshold: float = 90, ventilator_threshold: float = 90,
) -> DataFrame:
    day = as_date(as_of)
    census = where_date_between(
        where_in(census_with_branch_pct(t), "branch_id", branch_ids), "record_date", day - dt.timedelta(days=14), day
    )
    means = census.groupBy("branch_id", "branch_name").agg(
        F.avg("bed_pct").alias("bed"),
        F.avg(pct("icu_occupied", "icu_beds")).alias("icu"),
        F.avg(pct("ventilators_used", "ventilator_count")).alias("vent"),
    )
    name = F.col("branch_name")
    kinds = [
        (
            F.col("bed") >= bed_threshold, "high_bed_occupancy",
            F.when(F.col("bed") >= critical_threshold, "critical").otherwise("warning"), "general beds", "bed",
            F.concat(F.lit("Bed occupancy at "), name, F.lit(" is "), one_decimal("bed"),
                     F.lit(f"% (threshold {int(bed_threshold)}%). Consider capacity or discharge planning.")),
        ),
        (
            F.col("icu") >= icu_threshold, "icu_shortage_risk", F.lit("warning"), "ICU beds", "icu",
            F.concat(F.lit("ICU utilization at "), name, F.lit(" is "), one_decimal("icu"),
                     F.lit(f"%. Risk of shortage in next {int(days_ahead)} days.")),
        ),
        (
            F.col("vent") >= ventilator_threshold, "ventilator_shortage_risk", F.lit("warning"), "ventilators", "vent",
            F.concat(F.lit("Ventilator utilization at "), name, F.lit(" is "), one_decimal("vent"),
                     F.lit("%. Consider backup capacity.")),
        ),
    ]
    entries = [
        F.when(
            test,
            F.struct(
                F.lit(kind).alias("alert_type"), severity.alias("severity"), F.col(value).alias("value_pct"),
                F.lit(shortage).alias("predicted_shortage"), message.alias("message"),
            ),
        )
        for test, kind, severity, shortage, value, message in kinds
    ]
    alerts = means.select("branch_id", "branch_name", F.explode(F.array(*entries)).alias("a")).filter(F.col("a").isNotNull())
    return alerts.select(
        "a.alert_type", "a.severity", "branch_id", "branch_name", "a.value_pct", "a.predicted_shortage",
        F.lit(day).alias("period_start"), F.lit(day + dt.timedelta(days=days_ahead)).alias("period_end"), "a.message",
    )


def resource_alerts(
    spark: SparkSession, source, branch_ids=None, days_ahead: int = 7, as_of=AS_OF, bed_threshold: float = 85,
    utilization_threshold: float = 90,
) -> DataFrame:
    """Branches whose 14-day mean bed, ICU or ventilator use crosses its threshold.

    ``utilization_threshold`` is for ICU beds and ventilators. Thresholds lie in 50..100 %, ``days_ahead`` in 1..30.
    """
    if not 1 <= days_ahead <= 30:
        raise ValueError("days_ahead must lie in 1..30")
    if not (50 <= bed_threshold <= 100 and 50 <= utilization_threshold <= 100):
        raise ValueError("thresholds must lie in 50..100")
    return resource_alert_rows(
        tables_of(spark, source), branch_ids, as_of, days_ahead, bed_threshold,
        icu_threshold=utilization_threshold, ventilator_threshold=utilization_threshold,
    )


RESOURCE_ALERTS_SQL = """
WITH m AS (
  SELECT r.branch_id, b.name AS branch_name,
         avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS bed,
         avg(CAST(r.icu_occupied AS DOUBLE) * 100 / NULLIF(b.icu_beds, 0)) AS icu,
         avg(CAST(r.ventilators_used AS DOUBLE) * 100 / NULLIF(b.ventilator_count, 0)) AS vent
  FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
  WHERE r.record_date BETWEEN DATE '2026-06-16' AND DATE '2026-06-30' GROUP BY 1, 2)
SELECT 'high_bed_occupancy' AS alert_type, CASE WHEN bed >= 95 THEN 'critical' ELSE 'warning' END AS severity,
       branch_id, branch_name, bed AS value_pct, 'general beds' AS predicted_shortage
FROM m WHERE bed >= 85
UNION ALL
SELECT 'icu_shortage_risk', 'warning', branch_id, branch_name, icu, 'ICU beds' FROM m WHERE icu >= 90
UNION ALL
SELECT 'ventilator_shortage_risk', 'warning', branch_id, branch_name, vent, 'ventilators' FROM m WHERE vent >= 90"""


def alert_digest(spark: SparkSession, source, as_of=AS_OF, size: int = 10) -> DataFrame:
    """At most ``size`` resource alerts with their message cut to 80 characters, for a printed report."""
    alerts = resource_alert_rows(tables_of(spark, source), None, as_of)
    return (
        alerts.orderBy("branch_id", "alert_type")
        .limit(size)
        .select("alert_type", "severity", F.substring("message", 1, 80).alias("message"))
    )


# ---------------------------------------------------------------- threshold alerts
def alert_window(date_from, date_to, as_of) -> tuple[dt.date, dt.date]:
    end = as_date(date_to) if date_to is not None else as_date(as_of)
    start = as_date(date_from) if date_from is not None else end - dt.timedelta(days=7)
    return start, end


def bed_alert_rows(t: Tables, branch_ids, threshold: float, start: dt.date, end: dt.date) -> DataFrame:
    census = where_date_between(where_in(census_with_branch_pct(t), "branch_id", branch_ids), "record_date", start, end)
    daily = census.groupBy("branch_id", "branch_name", "record_date").agg(F.avg("bed_pct").alias("value_pct"))
    return daily.filter(F.col("value_pct") >= threshold).select(
        F.lit("high_bed_occupancy").alias("alert_type"), F.lit("warning").alias("severity"), "branch_id", "branch_name",
        "record_date", "value_pct", F.lit(float(threshold)).alias("threshold_pct"),
    )


def icu_alert_rows(t: Tables, branch_ids, threshold: float, start: dt.date, end: dt.date) -> DataFrame:
    census = where_date_between(where_in(census_with_branch_pct(t), "branch_id", branch_ids), "record_date", start, end)
    daily = (
        census.filter(F.col("icu_beds") > 0)
        .groupBy("branch_id", "branch_name", "record_date")
        .agg(F.avg(pct("icu_occupied", "icu_beds")).alias("value_pct"))
    )
    return daily.filter(F.col("value_pct") >= threshold).select(
        F.lit("high_icu_utilization").alias("alert_type"), F.lit("warning").alias("severity"), "branch_id", "branch_name",
        "record_date", "value_pct", F.lit(float(threshold)).alias("threshold_pct"),
    )


def doctor_alert_rows(t: Tables, branch_ids, threshold: float, start: dt.date, end: dt.date) -> DataFrame:
    """Mean over each branch's doctors of their booked-slot share (every doctor weighs the same)."""
    slots = where_date_between(t.doctor_schedules, "slot_date", start, end)
    per_doctor = slots.groupBy("doctor_id").agg(pct(F.count_if(F.col("is_booked")), F.count("*")).alias("util"))
    doctor_branch = t.doctors.select("doctor_id", "department_id").join(
        t.departments.select("department_id", "branch_id"), "department_id"
    )
    per_branch = (
        where_in(per_doctor.join(doctor_branch, "doctor_id"), "branch_id", branch_ids)
        .groupBy("branch_id")
        .agg(F.avg("util").alias("value_pct"))
        .join(t.hospital_branches.select("branch_id", F.col("name").alias("branch_name")), "branch_id")
    )
    return per_branch.filter(F.col("value_pct") >= threshold).select(
        F.lit("doctor_overutilization").alias("alert_type"), F.lit("info").alias("severity"), "branch_id", "branch_name",
        "value_pct", F.lit(float(threshold)).alias("threshold_pct"),
    )


def bed_threshold_alerts(
    spark: SparkSession, source, branch_ids=None, threshold: float = 85, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """Branch-days whose mean bed occupancy reaches ``threshold`` (default: the last week)."""
    start, end = alert_window(date_from, date_to, as_of)
    return bed_alert_rows(tables_of(spark, source), branch_ids, threshold, start, end)


def icu_threshold_alerts(
    spark: SparkSession, source, branch_ids=None, threshold: float = 90, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """Branch-days whose mean ICU occupancy reaches ``threshold``; branches without ICU beds are skipped."""
    start, end = alert_window(date_from, date_to, as_of)
    return icu_alert_rows(tables_of(spark, source), branch_ids, threshold, start, end)


def doctor_overutilization_alerts(
    spark: SparkSession, source, branch_ids=None, threshold: float = 95, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """Branches whose doctors' mean booked-slot share over the period reaches ``threshold``."""
    start, end = alert_window(date_from, date_to, as_of)
    return doctor_alert_rows(tables_of(spark, source), branch_ids, threshold, start, end)


def threshold_alerts(
    spark: SparkSession, source, branch_ids=None, bed_threshold: float = 85, icu_threshold: float = 90,
    doctor_threshold: float = 95, date_from=None, date_to=None, as_of=AS_OF,
) -> DataFrame:
    """Bed, ICU and doctor threshold alerts of one period in one list with readable messages. Thresholds lie in 50..100 %."""
    require_within(50, 100, bed_threshold=bed_threshold, icu_threshold=icu_threshold, doctor_threshold=doctor_threshold)
    t = tables_of(spark, source)
    start, end = alert_window(date_from, date_to, as_of)
    name, day = F.col("branch_name"), F.date_format("record_date", "yyyy-MM-dd")
    bed = bed_alert_rows(t, branch_ids, bed_threshold, start, end).withColumn(
        "message",
        F.concat(F.lit("Bed occupancy at "), name, F.lit(" on "), day, F.lit(" was "), one_decimal("value_pct"),
                 F.lit(f"% (threshold {int(bed_threshold)}%).")),
    )
    icu = icu_alert_rows(t, branch_ids, icu_threshold, start, end).withColumn(
        "message",
        F.concat(F.lit("ICU utilization at "), name, F.lit(" on "), day, F.lit(" was "), one_decimal("value_pct"), F.lit("%.")),
    )
    doctors = (
        doctor_alert_rows(t, branch_ids, doctor_threshold, start, end)
        .withColumn("record_date", F.lit(None).cast("date"))
        .withColumn(
            "message",
            F.concat(F.lit("Doctor utilization at "), name, F.lit(" averaged "), one_decimal("value_pct"),
                     F.lit(f"% (threshold {int(doctor_threshold)}%).")),
        )
    )
    return bed.unionByName(icu).unionByName(doctors)


BED_THRESHOLD_ALERTS_SQL = """
SELECT 'high_bed_occupancy' AS alert_type, 'warning' AS severity, r.branch_id, b.name AS branch_name, r.record_date,
       avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS value_pct, 85.0 AS threshold_pct
FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
WHERE r.record_date BETWEEN DATE '2026-06-23' AND DATE '2026-06-30'
GROUP BY 1, 2, 3, 4, 5 HAVING avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) >= 85"""

ICU_THRESHOLD_ALERTS_SQL = """
SELECT 'high_icu_utilization' AS alert_type, 'warning' AS severity, r.branch_id, b.name AS branch_name, r.record_date,
       avg(CAST(r.icu_occupied AS DOUBLE) * 100 / b.icu_beds) AS value_pct, 90.0 AS threshold_pct
FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
WHERE r.record_date BETWEEN DATE '2026-06-23' AND DATE '2026-06-30' AND b.icu_beds > 0
GROUP BY 1, 2, 3, 4, 5 HAVING avg(CAST(r.icu_occupied AS DOUBLE) * 100 / b.icu_beds) >= 90"""


def doctor_overutilization_sql(threshold: float) -> str:
    return f"""
WITH u AS (SELECT doctor_id, count(*) FILTER (WHERE is_booked) * 100.0 / count(*) AS util FROM doctor_schedules
           WHERE slot_date BETWEEN DATE '2026-06-23' AND DATE '2026-06-30' GROUP BY 1)
SELECT 'doctor_overutilization' AS alert_type, 'info' AS severity, d.branch_id, b.name AS branch_name,
       avg(u.util) AS value_pct, CAST({threshold} AS DOUBLE) AS threshold_pct
FROM u JOIN doctors doc USING (doctor_id) JOIN departments d ON d.department_id = doc.department_id
JOIN hospital_branches b ON b.branch_id = d.branch_id
GROUP BY 1, 2, 3, 4 HAVING avg(u.util) >= {threshold}"""


DOCTOR_OVERUTILIZATION_ALERTS_SQL = doctor_overutilization_sql(95)


# ---------------------------------------------------------------- bottlenecks
def delayed_rows(t: Tables, branch_ids, start: dt.date, end: dt.date, min_cases: int = 5) -> DataFrame:
    admissions = filtered_admissions(t, branch_ids, None, start, end)
    long_stays = stays_of(admissions, t.discharges).filter(F.col("los_days") > 14)
    groups = (
        long_stays.groupBy("branch_id", "department_id")
        .agg(F.count("*").alias("long_stay_count"), F.avg("los_days").alias("los"))
        .filter(F.col("long_stay_count") >= min_cases)
    )
    return (
        groups.join(t.hospital_branches.select("branch_id", F.col("name").alias("branch_name")), "branch_id")
        .join(t.departments.select("department_id", F.col("name").alias("department_name")), "department_id")
        .select(
            F.lit("delayed_discharge").alias("flag_type"), "branch_id", "branch_name", "department_id", "department_name",
            "long_stay_count", round2("los").alias("avg_los_days"),
        )
    )


def surplus_rows(t: Tables, branch_ids, start: dt.date, end: dt.date) -> DataFrame:
    """Hours whose admissions exceed twice total / 24 (the total spreads over the ≤ 24 hour rows)."""
    hours = (
        filtered_admissions(t, branch_ids, None, start, end)
        .groupBy(F.hour("admission_at").alias("hour"))
        .agg(F.count("*").alias("admissions_count"))
    )
    avg_per_hour = F.sum("admissions_count").over(Window.partitionBy()) / F.lit(24.0)
    return (
        hours.withColumn("avg_per_hour", avg_per_hour)
        .filter(F.col("admissions_count") > F.lit(2) * F.col("avg_per_hour"))
        .select(F.lit("peak_hour_surplus").alias("flag_type"), "hour", "admissions_count", "avg_per_hour")
    )


def delayed_discharges(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Departments with at least five stays over 14 days admitted in the period (default: last 30 days)."""
    start, end = default_window(date_from, date_to, 30, as_of)
    return delayed_rows(tables_of(spark, source), branch_ids, start, end)


def peak_hour_surplus(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Hours of day whose admissions exceed twice the hourly average of the period."""
    start, end = default_window(date_from, date_to, 30, as_of)
    return surplus_rows(tables_of(spark, source), branch_ids, start, end)


def bottleneck_rows(t: Tables, branch_ids, start: dt.date, end: dt.date) -> DataFrame:
    delayed = delayed_rows(t, branch_ids, start, end).select(
        "flag_type", F.lit("High proportion of long-stay (>14 days) patients.").alias("root_cause"), "branch_id",
        "branch_name", "department_id", "department_name", F.col("long_stay_count").alias("count"), "avg_los_days",
        F.lit(None).cast("int").alias("hour"), F.lit(None).cast("bigint").alias("admissions_count"),
    )
    surplus = surplus_rows(t, branch_ids, start, end).select(
        "flag_type",
        F.concat(F.lit("Hour "), F.col("hour").cast("string"), F.lit(" has "), F.col("admissions_count").cast("string"),
                 F.lit(" admissions (2x average). Consider staffing.")).alias("root_cause"),
        F.lit(None).cast("bigint").alias("branch_id"), F.lit(None).cast("string").alias("branch_name"),
        F.lit(None).cast("bigint").alias("department_id"), F.lit(None).cast("string").alias("department_name"),
        F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("double").alias("avg_los_days"), "hour",
        "admissions_count",
    )
    return delayed.unionByName(surplus)


def bottlenecks(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Delayed-discharge departments and peak-hour surplus hours in one list."""
    start, end = default_window(date_from, date_to, 30, as_of)
    return bottleneck_rows(tables_of(spark, source), branch_ids, start, end)


def delayed_discharges_sql(date_from: str, date_to: str) -> str:
    return "WITH" + STAYS_CTE + f"""
SELECT 'delayed_discharge' AS flag_type, s.branch_id, b.name AS branch_name, s.department_id, d.name AS department_name,
       count(*) AS long_stay_count, round(avg(s.los), 2) AS avg_los_days
FROM stays s JOIN hospital_branches b ON b.branch_id = s.branch_id JOIN departments d ON d.department_id = s.department_id
WHERE s.los > 14 AND s.admission_at >= TIMESTAMPTZ '{date_from} 00:00:00+00'
  AND s.admission_at < TIMESTAMPTZ '{date_to} 00:00:00+00' + INTERVAL 1 DAY
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 5"""


DELAYED_DISCHARGES_SQL = delayed_discharges_sql("2026-05-31", "2026-06-30")
PEAK_HOUR_SURPLUS_SQL = """
WITH h AS (SELECT CAST(hour(timezone('UTC', admission_at)) AS INTEGER) AS hour, count(*) AS admissions_count
           FROM admissions WHERE admission_at >= TIMESTAMPTZ '2026-05-31 00:00:00+00'
             AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1),
t AS (SELECT sum(admissions_count) / 24.0 AS avg_per_hour FROM h)
SELECT 'peak_hour_surplus' AS flag_type, hour, admissions_count, avg_per_hour FROM h, t
WHERE admissions_count > 2 * avg_per_hour"""


# ---------------------------------------------------------------- dashboard alert datasets
def occupancy_alert_days(spark: SparkSession, source, threshold: float = 85, as_of=AS_OF) -> DataFrame:
    """Branch-days of the last 30 days with readings at or above ``threshold``; mean of those readings only."""
    t = tables_of(spark, source)
    rows = census_with_branch_pct(t).filter(
        (F.col("record_date") >= F.lit(as_date(as_of) - dt.timedelta(days=30))) & (F.col("bed_pct") >= threshold)
    )
    return rows.groupBy("branch_name", "record_date").agg(
        round2(F.avg("bed_pct")).alias("occupancy_pct"), F.lit(int(threshold)).alias("threshold_pct")
    )


OCCUPANCY_ALERT_DAYS_SQL = """
SELECT b.name AS branch_name, r.record_date,
       round(avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)), 2) AS occupancy_pct, 85 AS threshold_pct
FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
WHERE r.record_date >= DATE '2026-05-31' AND CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0) >= 85
GROUP BY 1, 2"""


def high_occupancy_day_count(spark: SparkSession, source, threshold: float = 85, as_of=AS_OF) -> DataFrame:
    """Days of the last seven whose network-wide mean bed occupancy is strictly above ``threshold``."""
    t = tables_of(spark, source)
    day = as_date(as_of)
    daily = (
        where_date_between(census_with_branch_pct(t), "record_date", day - dt.timedelta(days=6), day)
        .groupBy("record_date")
        .agg(F.avg("bed_pct").alias("daily"))
    )
    return daily.agg(F.count_if(F.col("daily") > threshold).alias("high_occupancy_days"))


HIGH_OCCUPANCY_DAY_COUNT_SQL = """
WITH d AS (SELECT r.record_date, avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS daily
           FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
           WHERE r.record_date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30' GROUP BY 1)
SELECT count(*) FILTER (WHERE daily > 85) AS high_occupancy_days FROM d"""


def long_stay_by_department(spark: SparkSession, source, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Stays over 14 days admitted since ``as_of - days``, by branch and department name; no minimum."""
    t = tables_of(spark, source)
    admissions = t.admissions.filter(F.col("admission_at") >= ts_lit(as_date(as_of) - dt.timedelta(days=days)))
    long_stays = (
        stays_of(admissions, t.discharges)
        .filter(F.col("los_days") > 14)
        .join(t.hospital_branches.select("branch_id", F.col("name").alias("branch_name")), "branch_id")
        .join(t.departments.select("department_id", F.col("name").alias("department_name")), "department_id")
    )
    return long_stays.groupBy("branch_name", "department_name").agg(
        F.count("*").alias("long_stay_count"), round2(F.avg("los_days")).alias("avg_los_days")
    )


LONG_STAY_BY_DEPARTMENT_SQL = "WITH" + STAYS_CTE + """
SELECT b.name AS branch_name, d.name AS department_name, count(*) AS long_stay_count, round(avg(s.los), 2) AS avg_los_days
FROM stays s JOIN hospital_branches b ON b.branch_id = s.branch_id JOIN departments d ON d.department_id = s.department_id
WHERE s.los > 14 AND s.admission_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2"""
